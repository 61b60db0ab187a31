"""Structured Streaming jobs over delivered ledger files and transfer streams.

* ``start_bronze_stream``: CSV files landing in a folder are appended to a
  bronze Parquet table.  The file source records which files it has taken and
  the file sink commits each micro-batch in its own log, so after a stop the
  query resumes from its checkpoint and every file's rows land exactly once.

* ``start_gold_stream``: running pair totals are kept as streaming state (a
  grouped sum); each micro-batch's changed pairs are merged into pair-total and
  gold tables bucketed by user, rewriting only the buckets it touched.

* ``start_daily_volume_stream``: per business day, the lines that arrived
  within a lateness bound.  The bound is applied row by row from the delivery's
  arrival time, so the result does not depend on how files are batched or on
  dates far from the rest.  No watermark is needed to bound the state: it holds
  one row per calendar day.  A watermark on the line dates would be unsafe,
  because a single future-dated line would advance it past days that can
  still receive lines in time.  Instead, after each micro-batch the days whose
  bound lies before the latest arrival processed are emitted once, as closed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerflow.functions.parsing import DAY_FIRST, parse_amount, parse_ledger_date, utc_midnight
from ledgerflow.operators.clean import SQL_AMOUNT, SQL_DATE, to_silver
from ledgerflow.operators.mart import pair_totals, top_k_pairs
from ledgerflow.schemas import AMOUNT, COUNTERPARTY, DATE, GOLD, TOTAL, USER
from ledgerflow.session import materialize, remove_own_folder
from ledgerflow.sources.csv_ledger import SQL_LINE_FIELDS, read_blank_lines_stream, read_ledger_csv_stream
from ledgerflow.sources.stores import ParquetStore, path_exists

_BUCKETED_PAIRS = StructType(GOLD.fields + [StructField("bucket", IntegerType())])

# DuckDB: per business day, the lines whose file arrived before 00:00 UTC of
# the fourth day after the line's date.
STREAMING_DAILY_VOLUME_SQL = f"""
WITH f AS (
  SELECT delivery_id, nullif(fields[5], '') AS date, nullif(fields[6], '') AS amount
  FROM (SELECT delivery_id, {SQL_LINE_FIELDS} AS fields FROM ledger_lines WHERE line_no > 1 AND line <> '')),
t AS (SELECT delivery_id, {SQL_DATE} AS date, {SQL_AMOUNT} AS amount FROM f)
SELECT t.date, count(*) AS n_transfers, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount
FROM t JOIN ledger_deliveries AS d ON t.delivery_id = d.delivery_id
WHERE t.date IS NOT NULL AND d.arrived_at < timezone('UTC', CAST(t.date + 4 AS TIMESTAMP))
GROUP BY t.date
"""


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_bronze_stream(
    spark: SparkSession,
    landing: str,
    bronze_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the rows of every CSV file landing in ``landing`` to the Parquet table ``bronze_path``.

    With ``available_now`` the query takes every file present and stops;
    otherwise it keeps polling.  Reading ``bronze_path`` with ``spark.read``
    sees only committed batches.
    """
    rows = read_ledger_csv_stream(spark, landing, max_files_per_trigger)
    rows = rows.union(read_blank_lines_stream(spark, landing, max_files_per_trigger))
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer.option("path", bronze_path), available_now, processing_time)


def user_bucket(buckets: int) -> F.Column:
    """Bucket number of a row's user: all pairs of one user share a bucket."""
    return F.pmod(F.xxhash64(USER), F.lit(buckets)).cast("int")


def _committed_stage(spark: SparkSession, work: str) -> str | None:
    """The merged buckets an earlier attempt of this batch staged and committed, if any."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{work}/pairs-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    if not found:
        return None
    return str(sorted(m.getPath().getParent().toString() for m in found)[0])


def _buckets_of(changed: DataFrame, path: str) -> DataFrame:
    """The stored pairs in the buckets that ``changed`` touches; the folders of other buckets are not read."""
    # At most as many numbers as the table has buckets.
    touched = [r.bucket for r in changed.select("bucket").distinct().collect()]
    return changed.sparkSession.read.schema(_BUCKETED_PAIRS).parquet(path).where(F.col("bucket").isin(touched))


def _replace_buckets(df: DataFrame, path: str) -> None:
    """Replace, in the bucketed table at ``path``, exactly the buckets that ``df`` holds."""
    (
        df.hint("rebalance", "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def start_gold_stream(
    spark: SparkSession,
    bronze_stream: DataFrame,
    store: ParquetStore,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    date_pattern: str = DAY_FIRST,
    buckets: int = 64,
) -> StreamingQuery:
    """Keep gold current while bronze rows stream in; running pair totals live in the state store.

    The streaming aggregate emits, per micro-batch, only the pairs whose totals
    changed (update mode), with their new totals.  Pair totals and gold are kept
    as tables partitioned by a hash bucket of the user under ``store.root``; a
    micro-batch reads and rewrites only the buckets its users fall in (dynamic
    partition overwrite), so its cost follows the users it touched, not the
    whole ledger.  New totals replace old ones rather than adding to them, so
    a micro-batch replayed after a failure writes the same tables again; the
    merged buckets are staged under the batch id first, so a replay after a
    failure in the middle of replacing buckets starts from the staged copy.
    """
    pairs = pair_totals(to_silver(bronze_stream, date_pattern))
    pairs_path, gold_path = f"{store.root}/stream_pairs", f"{store.root}/stream_gold"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Work of this batch lives under a name fixed by the batch id: a replay
        # after a failure during the bucket replacement finds the merged buckets
        # staged there and does not read the half-replaced table.  The query's id
        # lives in its checkpoint, so a stream that starts over with a new one at
        # the same path never finds batches of the old one.
        query_key = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        work = f"{store.root}/_stream_batches/{query_key}/batch={batch_id}"
        attempt = uuid.uuid4().hex[:8]
        # Every attempt reads the whole micro-batch: that is what commits the
        # streaming state of this batch.
        changed_path = f"{work}/changed-{attempt}"
        changed = materialize(batch.withColumn("bucket", user_bucket(buckets)), changed_path)
        # A micro-batch's own session runs without adaptive execution, which would leave a file
        # for every task and bucket; the stored rows are read by the caller's session instead.
        changed = spark.read.schema(changed.schema).parquet(changed_path)
        staged = _committed_stage(spark, work)
        made_here = staged is None
        if made_here:
            if path_exists(spark, pairs_path):
                old = _buckets_of(changed, pairs_path)
                same_pair = F.col(f"o.{USER}").eqNullSafe(F.col(f"c.{USER}")) & F.col(
                    f"o.{COUNTERPARTY}"
                ).eqNullSafe(F.col(f"c.{COUNTERPARTY}"))
                kept = old.alias("o").join(changed.alias("c"), same_pair, "left_anti")
                merged = kept.unionByName(changed.select(*_BUCKETED_PAIRS.fieldNames()))
            else:
                merged = changed.select(*_BUCKETED_PAIRS.fieldNames())
            staged = f"{work}/pairs-{attempt}"
            merged = materialize(merged, staged)
        else:
            merged = spark.read.schema(_BUCKETED_PAIRS).parquet(staged)
        gold = top_k_pairs(merged, 1).select(*GOLD.fieldNames(), "bucket")
        _replace_buckets(merged, pairs_path)
        _replace_buckets(gold, gold_path)
        remove_own_folder(spark, changed_path)
        if made_here:
            remove_own_folder(spark, staged)

    writer = (
        pairs.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _start(writer, available_now, processing_time)


def read_stream_gold(spark: SparkSession, store: ParquetStore) -> DataFrame:
    """Gold as written by the finished micro-batches."""
    gold = spark.read.schema(StructType(GOLD.fields + [StructField("bucket", IntegerType())]))
    return gold.parquet(f"{store.root}/stream_gold").select(*GOLD.fieldNames())


def daily_volume_updates(
    lines: DataFrame,
    lateness_days: int = 3,
    date_pattern: str = DAY_FIRST,
) -> DataFrame:
    """Per business day, counts and totals of lines that arrived in time, as a streaming aggregate.

    ``lines`` carries the ledger columns plus ``arrived_at``, the arrival time of
    the file each line came in.  A line counts when its file arrived before
    00:00 UTC of the day ``lateness_days + 1`` after the line's date.
    """
    typed = lines.select(
        parse_ledger_date(DATE, date_pattern).alias(DATE),
        parse_amount(AMOUNT).alias(AMOUNT),
        F.col("arrived_at"),
    ).where(F.col(DATE).isNotNull())
    deadline = utc_midnight(DATE, plus_days=lateness_days + 1)
    in_time = typed.where(F.col("arrived_at") < deadline)
    return in_time.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("n_transfers"), F.sum(AMOUNT).alias(TOTAL), F.max("arrived_at").alias("last_arrival")
    )


def start_daily_volume_stream(
    spark: SparkSession,
    landing: str,
    deliveries: DataFrame,
    updates_path: str,
    checkpoint: str,
    lateness_days: int = 3,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    closed_path: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream the files landing in ``landing`` into per-day volumes, counting late lines within the bound.

    Each file is matched to its manifest row by name (a stream-static join) to
    learn when it arrived.  Every micro-batch appends the days it changed,
    tagged with the batch id; ``read_daily_volume`` keeps each day's newest row.
    Many small files are best taken by ``max_bytes_per_trigger``, since every
    micro-batch has a fixed cost.

    The manifest is listed when the query starts, and a file is matched to it
    when the file is taken.  A file whose delivery is not yet in the manifest
    fails the query, so that none of its lines are lost: record the delivery and
    restart the query, which takes the same files again from its checkpoint.

    A day can no longer change once a file arriving at or after its deadline
    (00:00 UTC of the day ``lateness_days + 1`` after it) has been processed,
    since files are taken in arrival order.  With ``closed_path``, every
    micro-batch then appends each newly closed day there, once
    (``read_closed_days``).
    """
    rows = read_ledger_csv_stream(spark, landing, max_files_per_trigger, max_bytes_per_trigger).withColumn(
        "file_name", F.col("_metadata.file_name")
    )
    manifest = deliveries.select("file_name", "arrived_at")
    unlisted = F.raise_error(F.concat(F.lit("No delivery is recorded for the file "), "file_name")).cast("timestamp")
    listed = rows.join(manifest, "file_name", "left").withColumn("arrived_at", F.coalesce("arrived_at", unlisted))
    updates = daily_volume_updates(listed, lateness_days)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(updates_path)
        if closed_path:
            close_days(spark, updates_path, closed_path, lateness_days)

    writer = (
        updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    )
    return _start(writer, available_now, processing_time)


def _latest_per_day(updates: DataFrame) -> DataFrame:
    latest = updates.groupBy(DATE).agg(F.max("batch_id").alias("batch_id"))
    return updates.join(latest, [DATE, "batch_id"]).dropDuplicates([DATE, "batch_id"])


def read_daily_volume(spark: SparkSession, updates_path: str) -> DataFrame:
    """Each day's row from the newest batch that changed it (a replayed batch writes equal rows)."""
    return _latest_per_day(spark.read.parquet(updates_path)).select(DATE, "n_transfers", TOTAL)


def close_days(spark: SparkSession, updates_path: str, closed_path: str, lateness_days: int = 3) -> None:
    """Append to ``closed_path`` the days whose bound has passed and that are not there yet.

    The horizon is the latest arrival among the lines counted so far; the
    tables involved hold one row per day and batch, not per line.
    """
    updates = spark.read.parquet(updates_path)
    horizon = updates.select(F.max("last_arrival")).scalar()
    latest = _latest_per_day(updates)
    closable = latest.where(utc_midnight(DATE, plus_days=lateness_days + 1) <= F.lit(horizon))
    if path_exists(spark, closed_path):
        closable = closable.join(spark.read.parquet(closed_path).select(DATE), DATE, "left_anti")
    closable.select(DATE, "n_transfers", TOTAL).write.mode("append").parquet(closed_path)


def read_closed_days(spark: SparkSession, closed_path: str) -> DataFrame:
    """The days emitted as closed, each once (a replayed batch may append a day again, with equal values)."""
    return spark.read.parquet(closed_path).dropDuplicates([DATE])


__all__ = [
    "close_days",
    "daily_volume_updates",
    "read_closed_days",
    "read_daily_volume",
    "read_stream_gold",
    "start_bronze_stream",
    "start_daily_volume_stream",
    "start_gold_stream",
    "user_bucket",
]
