"""The history of gold: each user's top counterparty and total on every past day, as periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.clean import SILVER_SQL
from ledgerflow.schemas import AMOUNT, COUNTERPARTY, TOTAL, TOTAL_TYPE, USER
from ledgerflow.session import materialize, scratch_path
from ledgerflow.sources.csv_ledger import delivered_rows_sql

ARRIVED_ON = "arrived_on"

_ARRIVED_SILVER_SQL = SILVER_SQL.replace("SELECT user_id", "SELECT delivery_id, user_id", 1).replace(
    "FROM transfers", f"FROM ({delivered_rows_sql().replace('SELECT ', 'SELECT delivery_id, ', 1)}) AS transfers"
)

GOLD_HISTORY_SQL = f"""
WITH arrived AS (
  SELECT s.*, CAST(timezone('UTC', d.arrived_at) AS DATE) AS arrived_on
  FROM ({_ARRIVED_SILVER_SQL}) AS s JOIN ledger_deliveries AS d USING (delivery_id)),
daily AS (SELECT user_id, counterparty_id, arrived_on, sum(amount) AS added FROM arrived GROUP BY ALL),
days AS (SELECT DISTINCT arrived_on AS day FROM daily),
gold AS (
  SELECT day, user_id, counterparty_id, CAST(sum(added) AS DECIMAL(28,2)) AS total_amount
  FROM days JOIN daily ON arrived_on <= day GROUP BY day, user_id, counterparty_id
  QUALIFY row_number() OVER (PARTITION BY day, user_id
          ORDER BY total_amount DESC NULLS LAST, counterparty_id ASC NULLS LAST) = 1),
changes AS (
  SELECT * FROM gold WINDOW w AS (PARTITION BY user_id ORDER BY day)
  QUALIFY row_number() OVER w = 1 OR counterparty_id IS DISTINCT FROM lag(counterparty_id) OVER w
          OR total_amount IS DISTINCT FROM lag(total_amount) OVER w)
SELECT user_id, counterparty_id, total_amount, day AS valid_from,
       lead(day) OVER (PARTITION BY user_id ORDER BY day) AS valid_to
FROM changes
"""

#: A block of days is named by its number shifted by this many bits, plus the logarithm of its length.
_LEVEL_BITS = 6


def gold_history(arrived: DataFrame) -> DataFrame:
    """Per user_id (NULL a group) the periods in which the top counterparty and its total stayed the same.

    ``arrived`` holds silver rows with ``arrived_on``, the day from which each one counts.  ``valid_to`` is
    the first day of the next period, NULL for the current one.  The rows valid on a day are gold as it
    was built that day.

    A pair whose total never falls stays behind its own later totals, so the best of all totals such pairs
    have had by a day is their top of that day.  It is carried along the user's days, one row each.

    The total of any other pair is fixed between two days on which rows of the pair arrive.  Each such span
    is cut into blocks of 1, 2, 4, ... days, at most two of each length, and the best pair of every (user, block)
    is kept, a partial aggregate.  Their top of a day is then the best of the few blocks around it,
    so neither a long history nor a user with very many counterparties is ever walked through in one task.
    """
    by_day = Window.partitionBy(USER, COUNTERPARTY).orderBy(ARRIVED_ON)
    whole = Window.unboundedPreceding, Window.unboundedFollowing
    daily = arrived.groupBy(USER, COUNTERPARTY, ARRIVED_ON).agg(F.sum(AMOUNT).alias("added"))
    spans = daily.select(
        USER,
        COUNTERPARTY,
        F.col(ARRIVED_ON).alias("start"),
        F.lead(ARRIVED_ON).over(by_day).alias("end"),
        F.sum("added").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(TOTAL_TYPE).alias(TOTAL),
        F.coalesce(F.min("added").over(by_day.rowsBetween(*whole)) < 0, F.lit(False)).alias("falls"),
    )
    spans = materialize(spans, scratch_path(arrived.sparkSession, "gold-spans"))
    first, last = spans.agg(F.min("start"), F.max("start")).first()
    n_days = (last - first).days + 1 if first else 1
    levels = F.sequence(F.lit(0), F.lit(n_days.bit_length()))

    def day(column: str) -> F.Column:
        return F.coalesce(F.datediff(column, F.lit(first)), F.lit(n_days)).cast("long")

    def block(number: F.Column, level: F.Column) -> F.Column:
        return number * (1 << _LEVEL_BITS) + level

    def cut(level: F.Column) -> F.Column:
        """The blocks of one length in the span: one at its start and one at its end, where longer ones don't fit."""
        length = F.pow(F.lit(2), level)
        low, high = F.ceil(F.col("_start") / length), F.floor(F.col("_end") / length)
        at_start = F.when((low < high) & (low % 2 == 1), block(low, level))
        at_end = F.when((low < high) & (high % 2 == 1), block(high - 1, level))
        return F.array(at_start, at_end)

    # Smallest first: totals before NULL, the largest ahead, ties to the smallest counterparty, NULL last.
    best = F.struct(
        F.col(TOTAL).isNull().alias("no_total"), (-F.col(TOTAL)).alias("negative"),
        F.col(COUNTERPARTY).isNull().alias("no_id"), F.col(COUNTERPARTY), F.col(TOTAL),
    )
    falling = spans.where("falls")
    blocks = falling.select(USER, best.alias("best"), day("start").alias("_start"), day("end").alias("_end"))
    blocks = blocks.select(USER, "best", F.explode(F.array_compact(F.flatten(F.transform(levels, cut)))).alias("block"))
    blocks = blocks.groupBy(F.col(USER).alias("_user"), F.col("block").alias("_block")).agg(F.min("best").alias("best"))

    def around(level: F.Column) -> F.Column:
        return block(F.floor(day("start") / F.pow(F.lit(2), level)), level)

    unsteady = falling.select(F.col(USER).alias("_user")).distinct()
    changes = spans.join(unsteady, F.col(USER).eqNullSafe(F.col("_user")), "left_semi").select(USER, "start").distinct()
    changes = changes.select(USER, "start", F.explode(F.transform(levels, around)).alias("block"))
    met = changes.join(blocks, F.col(USER).eqNullSafe(F.col("_user")) & (F.col("block") == F.col("_block")))
    steady = spans.where(~F.col("falls")).select(USER, "start", best.alias("lasting"))
    days = steady.unionByName(met.select(USER, "start", F.col("best").alias("passing")), allowMissingColumns=True)
    days = days.groupBy(USER, F.col("start").alias("valid_from")).agg(F.min("lasting").alias("lasting"), F.min("passing").alias("passing"))

    # At most one row a day for each user.
    by_user = Window.partitionBy(USER).orderBy("valid_from")
    so_far = F.min("lasting").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tops = days.select(USER, F.least(so_far, "passing").alias("best"), "valid_from")
    tops = tops.select(USER, f"best.{COUNTERPARTY}", f"best.{TOTAL}", "valid_from")
    now, before = F.struct(COUNTERPARTY, TOTAL), F.lag(F.struct(COUNTERPARTY, TOTAL)).over(by_user)
    changed = tops.withColumn("changed", before.isNull() | ~now.eqNullSafe(before)).where("changed").drop("changed")
    return changed.withColumn("valid_to", F.lead("valid_from").over(by_user))
