"""Following money: which receipts paid for which payments, and whom a party's money can have reached."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.clean import SILVER_SQL
from ledgerflow.operators.payments import INCOMING, OUTGOING, PAYEE, PAYER, payments
from ledgerflow.schemas import ACCOUNT, AMOUNT, DATE, TOTAL_TYPE, TYPE, USER
from ledgerflow.session import materialize, scratch_path

# DuckDB: receipts and payments of an account as stretches of its running totals; overlaps are the money that went from one to the other.
SOURCE_OF_FUNDS_SQL = f"""
WITH days AS (
  SELECT user_id, account_id, transaction_type AS kind, date, sum(amount) AS total
  FROM ({SILVER_SQL}) AS silver
  WHERE date IS NOT NULL AND amount > 0 AND transaction_type IN ('incoming', 'outgoing')
  GROUP BY ALL),
spans AS (
  SELECT *, sum(total) OVER (PARTITION BY user_id, account_id, kind ORDER BY date) AS upto,
         sum(total) OVER (PARTITION BY user_id, account_id, kind) AS complete FROM days),
r AS (SELECT * FROM spans WHERE kind = 'incoming'),
p AS (SELECT * FROM spans WHERE kind = 'outgoing'),
ends AS (SELECT user_id, account_id, max(complete) FILTER (kind = 'incoming') AS received,
                max(complete) FILTER (kind = 'outgoing') AS spent FROM spans GROUP BY ALL),
found AS (
  SELECT r.user_id, r.account_id, r.date AS received_on, p.date AS spent_on,
         least(r.upto, p.upto) - greatest(r.upto - r.total, p.upto - p.total) AS amount
  FROM r JOIN p ON r.user_id IS NOT DISTINCT FROM p.user_id AND r.account_id IS NOT DISTINCT FROM p.account_id
  UNION ALL
  SELECT r.user_id, r.account_id, r.date, NULL, least(r.total, r.upto - coalesce(e.spent, 0))
  FROM r JOIN ends AS e ON r.user_id IS NOT DISTINCT FROM e.user_id AND r.account_id IS NOT DISTINCT FROM e.account_id
  UNION ALL
  SELECT p.user_id, p.account_id, NULL, p.date, least(p.total, p.upto - coalesce(e.received, 0))
  FROM p JOIN ends AS e ON p.user_id IS NOT DISTINCT FROM e.user_id AND p.account_id IS NOT DISTINCT FROM e.account_id)
SELECT user_id, account_id, received_on, spent_on, CAST(amount AS DECIMAL(28,2)) AS amount FROM found WHERE amount > 0
"""


def source_of_funds(silver: DataFrame) -> DataFrame:
    """Per account, how much of the money received on one day was sent on another: first in, first out.

    Dated incoming and outgoing transfers above 0 count.  ``spent_on`` is NULL for money not sent,
    ``received_on`` for money sent that no receipt covers.

    Receipts and payments are laid side by side along the account's running totals.  Every day's
    end on either side is a cut, and the stretch before a cut belongs to the first receipt
    and the first payment that end there or later, so one sweep finds all pairs without
    comparing any.  Transfers are summed per day before, so an account has two cuts a day at most.
    Few of them share an account and a day, so summing before the shuffle would only fill the memory
    of the tasks that scan the table.
    """

    def total(direction: str) -> Column:
        return F.sum(F.when(F.col(TYPE) == direction, F.col(AMOUNT)))

    moved = silver.where(F.col(DATE).isNotNull() & (F.col(AMOUNT) > 0) & F.col(TYPE).isin(INCOMING, OUTGOING))
    days = moved.repartition(USER, ACCOUNT, DATE).groupBy(USER, ACCOUNT, DATE).agg(total(INCOMING).alias("received"), total(OUTGOING).alias("spent"))
    so_far = Window.partitionBy(USER, ACCOUNT).orderBy(DATE).rowsBetween(Window.unboundedPreceding, 0)
    ends = days.select(
        USER, ACCOUNT, DATE,
        F.when(F.col("received").isNotNull(), F.sum("received").over(so_far)).alias("received"),
        F.when(F.col("spent").isNotNull(), F.sum("spent").over(so_far)).alias("spent"),
    )
    sides = F.array(
        F.struct(F.col("received").alias("cut"), F.col(DATE).alias("received_on"), F.lit(None).cast("date").alias("spent_on")),
        F.struct(F.col("spent").alias("cut"), F.lit(None).cast("date").alias("received_on"), F.col(DATE).alias("spent_on")),
    )
    cuts = ends.select(USER, ACCOUNT, F.inline(sides)).where(F.col("cut").isNotNull())
    cuts = cuts.groupBy(USER, ACCOUNT, "cut").agg(F.max("received_on").alias("received_on"), F.max("spent_on").alias("spent_on"))

    downward = Window.partitionBy(USER, ACCOUNT).orderBy(F.desc("cut"))
    here_or_above = downward.rowsBetween(Window.unboundedPreceding, 0)
    return cuts.select(
        USER, ACCOUNT,
        F.last("received_on", ignorenulls=True).over(here_or_above).alias("received_on"),
        F.last("spent_on", ignorenulls=True).over(here_or_above).alias("spent_on"),
        (F.col("cut") - F.coalesce(F.lead("cut").over(downward), F.lit(0))).cast(TOTAL_TYPE).alias(AMOUNT),
    )


def money_trail(silver: DataFrame, start_id: str, start_date: dt.date | None = None) -> DataFrame:
    """Every party that money of ``start_id`` can have reached, the earliest day, and who passed it on: party_id, reached_on, from_id.

    A payment on or after ``start_date`` (NULL: any day) passes the money on if its payer had it by that
    day.  Amounts do not matter.  Following ``from_id`` always leads back to ``start_id``.

    Each round looks only at payments of the parties whose day became earlier in the round before,
    and stores what it finds, so a restart of lost tasks never goes back further than one round.
    """
    spark = silver.sparkSession
    folder = scratch_path(spark, "trail")
    paid = payments(silver).where(F.col(DATE).isNotNull()).select(PAYER, PAYEE, DATE).distinct()
    paid = materialize(paid, f"{folder}/paid")
    schema = "party_id string, reached_on date, from_id string"
    latest = spark.createDataFrame([(start_id, start_date or dt.date.min, None)], schema)
    latest = materialize(latest, f"{folder}/round-0")
    rounds = [f"{folder}/round-0"]
    while not latest.isEmpty():
        holds = latest.select(F.col("party_id").alias(PAYER), F.col("reached_on").alias("since"))
        passed = paid.join(holds, PAYER).where(F.col(DATE) >= F.col("since")).groupBy(F.col(PAYEE).alias("party_id"))
        passed = passed.agg(F.min(F.struct(F.col(DATE).alias("reached_on"), F.col(PAYER).alias("from_id"))).alias("now"))
        known = spark.read.schema(schema).parquet(*rounds).groupBy("party_id").agg(F.min("reached_on").alias("before"))
        earlier = passed.join(known, "party_id", "left").where(F.col("before").isNull() | (F.col("now.reached_on") < F.col("before")))
        rounds.append(f"{folder}/round-{len(rounds)}")
        latest = materialize(earlier.select("party_id", "now.*"), rounds[-1])
    found = spark.read.schema(schema).parquet(*rounds).where(F.col("party_id") != start_id)
    # A party's later rows have earlier days, so its first day names one row.
    return found.groupBy("party_id").agg(F.min(F.struct("reached_on", "from_id")).alias("first")).select("party_id", "first.*")
