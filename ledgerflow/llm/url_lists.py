"""Judge captured URLs by the block lists that were in force when they were fetched.

List changes are dated: an entry is added one day and may be taken off on another.  They
become validity intervals, and an as-of join finds for every capture the interval of each
matching entry that began last before the fetch.

The answer depends only on entry and day, so the join runs over distinct pairs of these: a
site with a third of all captures costs no more than its number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated changes (entry, action ``add`` or ``remove``, changed_on) into entry, valid_from and valid_until.

    ``valid_until`` is the first day on which the entry no longer holds, NULL while it does.  Adding
    twice has no further effect; of two changes on one day, the removal counts.  Changes with
    a NULL or an unknown action are ignored.
    """
    known = changes.where(F.col("action").isin("add", "remove") & F.col("entry").isNotNull() & F.col("changed_on").isNotNull())
    daily = known.groupBy(F.regexp_replace(F.lower(F.trim("entry")), "/+$", "").alias("entry"), F.col("changed_on").cast("date").alias("valid_from"))
    daily = daily.agg(F.max("action").alias("action"))  # "remove" sorts after "add"
    by_day = Window.partitionBy("entry").orderBy("valid_from")
    turns = daily.withColumn("before", F.lag("action", 1, "remove").over(by_day)).where(F.col("action") != F.col("before"))
    return (
        turns.withColumn("valid_until", F.lead("valid_from").over(by_day))
        .where(F.col("action") == "add")
        .select("entry", "valid_from", "valid_until")
    )


def matching_entries(url: Column) -> Column:
    """All entries that would cover a URL: its host, every parent domain, and the host with its path or any folder above it."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://", "")
    authority = F.regexp_extract(bare, r"^[^/?#]*", 0)
    host = F.regexp_replace(authority, r"^.*@|:\d*$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(F.substr(bare, F.length(authority) + 1), r"^[^?#]*", 0)
    steps = F.filter(F.split(path, "/+"), lambda step: step != "")
    folders = F.transform(steps, lambda _, i: F.concat_ws("/", host, F.slice(steps, 1, i + 1)))
    return F.array_distinct(F.concat(domains, folders))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``blocked`` and ``blocked_by`` (the longest entry in force) to every capture.

    ``captures`` has ``url`` and ``fetched_on``; ``changes`` see :func:`validity_intervals`.  An
    entry holds from the day it is added to the day before it is removed.  A capture without
    URL or date is not blocked.  Every row comes back once, repeated ones too.
    """
    intervals = validity_intervals(changes)
    own = captures.select(F.col("url").alias("_url"), F.col("fetched_on").cast("date").alias("_day"))
    visits = own.where(F.col("_url").isNotNull() & F.col("_day").isNotNull()).distinct()
    visits = visits.withColumn("entry", F.explode(matching_entries(F.col("_url"))))

    # Pairs are folded first, dealt by both columns: by entry alone, all visits of a common one would meet in one task.
    asked = visits.select("entry", F.col("_day").alias("day")).distinct()
    asked = asked.join(intervals.select("entry").distinct(), "entry", "left_semi")
    span = F.struct("valid_from", "valid_until")
    line = intervals.select("entry", F.col("valid_from").alias("day"), F.lit(0).alias("asks"), span.alias("span"))
    line = line.union(asked.select("entry", "day", F.lit(1), F.lit(None).cast(line.schema["span"].dataType)))
    as_of = F.last("span", ignorenulls=True).over(Window.partitionBy("entry").orderBy("day", "asks"))
    active = line.withColumn("held", as_of).where("asks = 1 and held is not null")
    active = active.where(F.col("held.valid_until").isNull() | (F.col("day") < F.col("held.valid_until")))

    blocked = visits.join(active.select("entry", F.col("day").alias("_day")), ["entry", "_day"]).groupBy("_url", "_day")
    blocked = blocked.agg(F.max_by("entry", F.struct(F.length("entry"), "entry")).alias("_entry"))
    hit = (F.col("url") == F.col("_url")) & (F.col("fetched_on").cast("date") == F.col("_day"))
    return captures.join(blocked, hit, "left").select(
        *[captures[x] for x in captures.columns], F.col("_entry").isNotNull().alias("blocked"), F.col("_entry").alias("blocked_by")
    )
