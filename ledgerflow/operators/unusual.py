"""Transfers far above what their user usually moves, such as amounts that lost their decimal point."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.clean import SILVER_SQL
from ledgerflow.schemas import AMOUNT, AMOUNT_TYPE, USER
from ledgerflow.session import materialize, scratch_path

UNUSUAL_TRANSFERS_SQL = f"""
WITH silver AS ({SILVER_SQL}),
sizes AS (SELECT user_id, abs(amount) AS size,
                 row_number() OVER (PARTITION BY user_id ORDER BY abs(amount)) AS place,
                 count(*) OVER (PARTITION BY user_id) AS n
          FROM silver WHERE amount IS NOT NULL)
SELECT s.*, m.size AS usual_amount
FROM silver AS s JOIN sizes AS m ON m.user_id IS NOT DISTINCT FROM s.user_id AND m.place = (m.n + 1) // 2
WHERE abs(s.amount) > 100 * m.size
"""

#: Sizes in cents have up to 60 bits, read in three digits of this many.
_DIGIT_BITS = 20


def usual_amounts(silver: DataFrame) -> DataFrame:
    """Per user_id (NULL a group) the exact median size of the valid amounts, ``usual_amount``.

    Of n sizes in ascending order it is the one at position ceil(n / 2).

    No user's amounts are ever sorted or gathered: amounts are counted by their leading digits, the digit
    that holds the middle is picked, and only amounts with that digit are counted by the next one.
    Counts are added up before they are shuffled, so a user with a large share of all rows
    is worked on by many tasks.
    """
    cents = (F.abs(F.col(AMOUNT)) * 100).cast("long").alias("cents")
    sizes = silver.where(F.col(AMOUNT).isNotNull()).select(USER, cents).groupBy(USER, "cents").agg(F.count(F.lit(1)).alias("n"))
    rows = materialize(sizes, scratch_path(silver.sparkSession, "amount-counts"))
    chosen = rows.groupBy(USER).agg(F.ceil(F.sum("n") / 2).alias("middle")).withColumn("leading", F.lit(0).cast("long"))
    below = Window.partitionBy(USER).orderBy("digits").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for shift in (2 * _DIGIT_BITS, _DIGIT_BITS, 0):
        c = chosen.withColumnRenamed(USER, "_user")
        inside = F.col(USER).eqNullSafe(F.col("_user")) & (F.shiftright("cents", shift + _DIGIT_BITS) == F.col("leading"))
        # The middle is one row per user, so the maximum only carries it along.
        digits = rows.join(c, inside).groupBy(USER, F.shiftright("cents", shift).alias("digits"))
        digits = digits.agg(F.sum("n").alias("n"), F.max("middle").alias("middle")).withColumn("until", F.sum("n").over(below))
        holds = (F.col("until") >= F.col("middle")) & (F.col("until") - F.col("n") < F.col("middle"))
        chosen = digits.where(holds).select(
            USER, (F.col("middle") - F.col("until") + F.col("n")).alias("middle"), F.col("digits").alias("leading")
        )
    return chosen.select(USER, (F.col("leading").cast("decimal(20,0)") / 100).cast(AMOUNT_TYPE).alias("usual_amount"))


def unusual_transfers(silver: DataFrame, factor: int = 100) -> DataFrame:
    """The silver rows whose size is more than ``factor`` times their user's usual amount, with that amount."""
    usual = usual_amounts(silver).withColumnRenamed(USER, "_user")
    joined = silver.join(usual, F.col(USER).eqNullSafe(F.col("_user")))
    return joined.where(F.abs(F.col(AMOUNT)) > F.col("usual_amount") * factor).drop("_user")
