"""Activity summaries over silver: per user, account, counterparty, direction, day and month.

Nearly all are grouped aggregates with map-side partial aggregation, so hot keys (a
user holding a tenth of the rows, counterparties shared by many users) fold to
one row per task before any shuffle.  Distinct counts are planned by Spark as a
two-level aggregate on (key, value) first, which also spreads a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.clean import SILVER_SQL
from ledgerflow.operators.mart import ranking_order
from ledgerflow.schemas import ACCOUNT, AMOUNT, COUNTERPARTY, DATE, TOTAL, TOTAL_TYPE, TYPE, USER

_SUM = "CAST(sum(amount) AS DECIMAL(28,2))"

USER_TOTALS_SQL = f"""
SELECT user_id, count(*) AS n_transfers, count(DISTINCT counterparty_id) AS n_counterparties,
       count(DISTINCT account_id) AS n_accounts, {_SUM} AS total_amount
FROM ({SILVER_SQL}) AS silver GROUP BY user_id
"""

USER_DIRECTION_TOTALS_SQL = f"""
SELECT user_id, transaction_type, count(*) AS n_transfers, {_SUM} AS total_amount
FROM ({SILVER_SQL}) AS silver GROUP BY user_id, transaction_type
"""

DAILY_VOLUME_SQL = f"""
SELECT date, count(*) AS n_transfers, count(DISTINCT user_id) AS n_users, {_SUM} AS total_amount
FROM ({SILVER_SQL}) AS silver WHERE date IS NOT NULL GROUP BY date
"""

ACCOUNT_TOTALS_SQL = f"""
SELECT user_id, account_id, count(*) AS n_transfers, {_SUM} AS total_amount
FROM ({SILVER_SQL}) AS silver GROUP BY user_id, account_id
"""

USER_ACTIVITY_SPAN_SQL = f"""
SELECT user_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS active_days
FROM ({SILVER_SQL}) AS silver WHERE date IS NOT NULL GROUP BY user_id
"""

COUNTERPARTY_TOTALS_SQL = f"""
SELECT counterparty_id, count(*) AS n_transfers, count(DISTINCT user_id) AS n_users, {_SUM} AS total_amount
FROM ({SILVER_SQL}) AS silver GROUP BY counterparty_id
"""

NET_PAIR_FLOW_SQL = f"""
SELECT user_id, counterparty_id,
       CAST(coalesce(sum(amount) FILTER (transaction_type = 'incoming'), 0) AS DECIMAL(28,2)) AS incoming_total,
       CAST(coalesce(sum(amount) FILTER (transaction_type = 'outgoing'), 0) AS DECIMAL(28,2)) AS outgoing_total,
       CAST(coalesce(sum(amount) FILTER (transaction_type = 'incoming'), 0)
            - coalesce(sum(amount) FILTER (transaction_type = 'outgoing'), 0) AS DECIMAL(29,2)) AS net
FROM ({SILVER_SQL}) AS silver
WHERE transaction_type IN ('incoming', 'outgoing')
GROUP BY user_id, counterparty_id
"""

MONTHLY_PAIR_TOTALS_SQL = f"""
SELECT user_id, counterparty_id, CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) AS n_transfers, {_SUM} AS total_amount
FROM ({SILVER_SQL}) AS silver WHERE date IS NOT NULL
GROUP BY user_id, counterparty_id, month
"""

MONTHLY_TOP_COUNTERPARTY_SQL = f"""
SELECT user_id, month, counterparty_id, total_amount
FROM ({MONTHLY_PAIR_TOTALS_SQL}) AS m
QUALIFY row_number() OVER (PARTITION BY user_id, month
        ORDER BY total_amount DESC NULLS LAST, counterparty_id ASC NULLS LAST) = 1
"""

TOP_USERS_BY_VOLUME_SQL = f"""
WITH totals AS (
  SELECT user_id, {_SUM} AS total_amount FROM ({SILVER_SQL}) AS silver
  WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(amount) > 0)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, user_id ASC) AS INTEGER) AS rank,
       user_id, total_amount
FROM totals
ORDER BY total_amount DESC, user_id ASC
LIMIT 100
"""


def _total() -> F.Column:
    return F.sum(AMOUNT).alias(TOTAL)


def user_totals(silver: DataFrame) -> DataFrame:
    """Per user: transfers, distinct counterparties, distinct accounts and the sum of valid amounts.

    Most transfers of a file are the only ones there between their two parties, so summing up pairs before
    the shuffle would hold nearly every row in memory; they are summed up once they are together.
    Accounts are few, and read on their own.
    """
    # With a number given, small tasks stay apart instead of being merged until their sums no longer fit in memory.
    n_tasks = int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = silver.repartition(n_tasks, USER, COUNTERPARTY).groupBy(USER, COUNTERPARTY).agg(F.count(F.lit(1)).alias("n_transfers"), _total())
    accounts = silver.select(USER, ACCOUNT).distinct()
    return pairs.unionByName(accounts, allowMissingColumns=True).groupBy(USER).agg(
        F.sum("n_transfers").alias("n_transfers"),
        F.count(COUNTERPARTY).alias("n_counterparties"),
        F.count(ACCOUNT).alias("n_accounts"),
        F.sum(TOTAL).cast(TOTAL_TYPE).alias(TOTAL),
    )


def user_direction_totals(silver: DataFrame) -> DataFrame:
    """Per user and lower-cased direction: transfers and money."""
    return silver.groupBy(USER, TYPE).agg(F.count(F.lit(1)).alias("n_transfers"), _total())


def daily_volume(silver: DataFrame) -> DataFrame:
    """Per valid business day: transfers, active users and money."""
    return (
        silver.where(F.col(DATE).isNotNull())
        .groupBy(DATE)
        .agg(F.count(F.lit(1)).alias("n_transfers"), F.countDistinct(USER).alias("n_users"), _total())
    )


def account_totals(silver: DataFrame) -> DataFrame:
    """Per (user, account): transfers and money."""
    return silver.groupBy(USER, ACCOUNT).agg(F.count(F.lit(1)).alias("n_transfers"), _total())


def user_activity_span(silver: DataFrame) -> DataFrame:
    """Per user with a valid date: first and last business day and the number of active days."""
    return (
        silver.where(F.col(DATE).isNotNull())
        .groupBy(USER)
        .agg(
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.countDistinct(DATE).alias("active_days"),
        )
    )


def counterparty_totals(silver: DataFrame) -> DataFrame:
    """Per counterparty: transfers, distinct users and money."""
    return silver.groupBy(COUNTERPARTY).agg(
        F.count(F.lit(1)).alias("n_transfers"), F.countDistinct(USER).alias("n_users"), _total()
    )


def net_pair_flow(silver: DataFrame, incoming: str = "incoming", outgoing: str = "outgoing") -> DataFrame:
    """Per pair: money received, money sent and their difference.

    Only the two exact lower-cased directions count; other values and NULL are ignored.
    """
    zero = F.lit(0).cast(TOTAL_TYPE)
    inc = F.coalesce(F.sum(F.when(F.col(TYPE) == incoming, F.col(AMOUNT))), zero)
    out = F.coalesce(F.sum(F.when(F.col(TYPE) == outgoing, F.col(AMOUNT))), zero)
    return (
        silver.where(F.col(TYPE).isin(incoming, outgoing))
        .groupBy(USER, COUNTERPARTY)
        .agg(inc.alias("incoming_total"), out.alias("outgoing_total"))
        .withColumn("net", F.col("incoming_total") - F.col("outgoing_total"))
    )


def monthly_pair_totals(silver: DataFrame) -> DataFrame:
    """Per (user, counterparty, calendar month of a valid date): transfers and money."""
    return (
        silver.where(F.col(DATE).isNotNull())
        .groupBy(USER, COUNTERPARTY, F.trunc(DATE, "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_transfers"), _total())
    )


def monthly_top_counterparty(silver: DataFrame) -> DataFrame:
    """Per (user, month): the counterparty with the largest total that month."""
    monthly = monthly_pair_totals(silver)
    window = Window.partitionBy(USER, "month").orderBy(*ranking_order())
    return (
        monthly.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .select(USER, "month", COUNTERPARTY, TOTAL)
    )


def top_users_by_volume(silver: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users who moved the most money (NULL user and users without amounts excluded).

    The limit is planned as a top-n: each task keeps its own ``n`` best users,
    so only ``n`` rows per task reach the final ordering.
    """
    totals = (
        silver.where(F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(_total())
        .where(F.col(TOTAL).isNotNull())
    )
    order = [F.desc(TOTAL), F.asc(USER)]
    top = totals.orderBy(*order).limit(n)
    # At most n rows remain, so a global window over them is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", USER, TOTAL)


PAIR_HISTORY_SQL = f"""
SELECT user_id, counterparty_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS active_days, count(DISTINCT date_trunc('month', date)) AS active_months,
       count(*) AS n_transfers, {_SUM} AS total_amount
FROM ({SILVER_SQL}) AS silver WHERE date IS NOT NULL
GROUP BY user_id, counterparty_id
"""

COUNTERPARTY_CONCENTRATION_SQL = f"""
WITH gross AS (
  SELECT user_id, counterparty_id, sum(abs(amount)) AS gross FROM ({SILVER_SQL}) AS silver
  GROUP BY user_id, counterparty_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY gross DESC NULLS LAST,
                               counterparty_id ASC NULLS LAST) AS r FROM gross)
SELECT user_id, count(*) AS n_counterparties, CAST(sum(gross) AS DECIMAL(28,2)) AS gross_total,
       CASE WHEN sum(gross) > 0 THEN CAST(coalesce(sum(gross) FILTER (r <= 1), 0) AS DOUBLE) / CAST(sum(gross) AS DOUBLE) END AS top1_share,
       CASE WHEN sum(gross) > 0 THEN CAST(coalesce(sum(gross) FILTER (r <= 3), 0) AS DOUBLE) / CAST(sum(gross) AS DOUBLE) END AS top3_share,
       CASE WHEN sum(gross) > 0 THEN CAST(coalesce(sum(gross) FILTER (r <= 10), 0) AS DOUBLE) / CAST(sum(gross) AS DOUBLE) END AS top10_share
FROM ranked GROUP BY user_id
"""

MONTHLY_TOP_CHANGES_SQL = f"""
WITH tops AS ({MONTHLY_TOP_COUNTERPARTY_SQL}),
seq AS (
  SELECT user_id, month, counterparty_id,
         lag(counterparty_id) OVER (PARTITION BY user_id ORDER BY month) AS previous,
         row_number() OVER (PARTITION BY user_id ORDER BY month) AS nth
  FROM tops)
SELECT month, count(*) AS n_users,
       count(*) FILTER (nth = 1) AS n_first,
       count(*) FILTER (nth > 1 AND counterparty_id IS DISTINCT FROM previous) AS n_changed
FROM seq GROUP BY month
"""


def pair_history(silver: DataFrame) -> DataFrame:
    """Per (user, counterparty) with a valid date: first and last day, active days and months, transfers, money.

    Shows how long each relationship has run and whether it has gone quiet.  A pair's transfers are summed
    up by month first, with the active days as bits of one number, so no row is shuffled once for each
    distinct count.
    """
    months = (
        silver.where(F.col(DATE).isNotNull())
        .groupBy(USER, COUNTERPARTY, F.trunc(DATE, "month").alias("month"))
        .agg(
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.bit_or(F.call_function("shiftleft", F.lit(1), F.dayofmonth(DATE) - 1)).alias("days"),
            F.count(F.lit(1)).alias("n_transfers"),
            F.sum(AMOUNT).alias(AMOUNT),
        )
    )
    return months.groupBy(USER, COUNTERPARTY).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum(F.bit_count("days")).alias("active_days"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("n_transfers").alias("n_transfers"),
        _total(),
    )


def counterparty_concentration(silver: DataFrame) -> DataFrame:
    """Per user: how much of the money moved (in absolute value) goes to the top 1, 3 and 10 counterparties.

    Gross money per pair is the sum of absolute valid amounts, ranked as gold
    ranks totals.  Only each user's ten largest pairs are kept after the ranking
    (a ``WindowGroupLimit`` on both sides of the shuffle), and the user's gross
    total is a separate partial aggregate joined back, so a user with very many
    counterparties is never gathered in one task.  Shares are NULL when the
    user's gross total is zero or unknown.
    """
    gross = silver.groupBy(USER, COUNTERPARTY).agg(F.sum(F.abs(AMOUNT)).alias("gross"))
    window = Window.partitionBy(USER).orderBy(*ranking_order("gross", COUNTERPARTY))
    top = gross.withColumn("_r", F.row_number().over(window)).where(F.col("_r") <= 10)
    head = top.groupBy(USER).agg(
        *[F.sum(F.when(F.col("_r") <= k, F.col("gross"))).alias(f"_g{k}") for k in (1, 3, 10)]
    )
    totals = gross.groupBy(USER).agg(
        F.count(F.lit(1)).alias("n_counterparties"), F.sum("gross").cast(TOTAL_TYPE).alias("gross_total")
    )
    joined = totals.alias("t").join(head.alias("h"), F.col(f"t.{USER}").eqNullSafe(F.col(f"h.{USER}")))
    positive = F.col("t.gross_total") > 0
    shares = [
        F.when(positive, F.coalesce(F.col(f"h._g{k}"), F.lit(0)).cast("double") / F.col("t.gross_total").cast("double"))
        .alias(f"top{k}_share")
        for k in (1, 3, 10)
    ]
    return joined.select(F.col(f"t.{USER}").alias(USER), "t.n_counterparties", "t.gross_total", *shares)


def monthly_top_changes(silver: DataFrame) -> DataFrame:
    """Per month: users with a monthly top counterparty, users in their first active month, and users whose top changed.

    A change compares a user's top with the top of the user's previous active
    month.  The window runs over one user's months (a few dozen rows per user).
    """
    tops = monthly_top_counterparty(silver)
    by_user = Window.partitionBy(USER).orderBy("month")
    seq = tops.withColumns({"_previous": F.lag(COUNTERPARTY).over(by_user), "_nth": F.row_number().over(by_user)})
    changed = (F.col("_nth") > 1) & ~F.col(COUNTERPARTY).eqNullSafe(F.col("_previous"))
    return seq.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("_nth") == 1).alias("n_first"),
        F.count_if(changed).alias("n_changed"),
    )


DORMANT_RELATIONSHIPS_SQL = f"""
WITH h AS ({PAIR_HISTORY_SQL}),
last AS (SELECT max(date) AS d FROM ({SILVER_SQL}) AS silver)
SELECT h.user_id, h.counterparty_id, h.first_date, h.last_date, h.active_months, h.total_amount,
       CAST(last.d - h.last_date AS INTEGER) AS days_quiet
FROM h, last
WHERE h.active_months >= 3 AND last.d - h.last_date > 90
"""


def dormant_relationships(silver: DataFrame, min_active_months: int = 3, quiet_days: int = 90) -> DataFrame:
    """Pairs active in at least ``min_active_months`` months with no transfer in the last ``quiet_days`` days.

    "Now" is the ledger's last valid business day, computed once as a scalar
    subquery (no join), so the result depends only on the data.
    """
    last_day = silver.select(F.max(DATE)).scalar()
    history = pair_history(silver)
    quiet = F.datediff(last_day, F.col("last_date"))
    return (
        history.where((F.col("active_months") >= min_active_months) & (quiet > quiet_days))
        .select(USER, COUNTERPARTY, "first_date", "last_date", "active_months", TOTAL, quiet.alias("days_quiet"))
    )


ACCOUNT_STATEMENT_SQL = f"""
WITH days AS (
  SELECT user_id, account_id, date,
         CAST(coalesce(sum(amount) FILTER (transaction_type = 'incoming'), 0) AS DECIMAL(28,2)) AS incoming_total,
         CAST(coalesce(sum(amount) FILTER (transaction_type = 'outgoing'), 0) AS DECIMAL(28,2)) AS outgoing_total
  FROM ({SILVER_SQL}) AS silver
  WHERE date IS NOT NULL AND transaction_type IN ('incoming', 'outgoing')
  GROUP BY user_id, account_id, date)
SELECT *, CAST(sum(incoming_total - outgoing_total) OVER (PARTITION BY user_id, account_id ORDER BY date)
               AS DECIMAL(38,2)) AS balance
FROM days
"""


def account_statement(silver: DataFrame) -> DataFrame:
    """Per account and day with a transfer: money received, money sent and the balance since the first day.

    Only dated incoming and outgoing transfers count.  Transfers are summed per day before
    the running balance is taken, so its window holds one row per calendar day of an account.
    """

    def total(direction: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(TYPE) == direction, F.col(AMOUNT))), F.lit(0)).cast(TOTAL_TYPE)

    days = (
        silver.where(F.col(DATE).isNotNull() & F.col(TYPE).isin("incoming", "outgoing"))
        .groupBy(USER, ACCOUNT, DATE)
        .agg(total("incoming").alias("incoming_total"), total("outgoing").alias("outgoing_total"))
    )
    so_far = Window.partitionBy(USER, ACCOUNT).orderBy(DATE).rowsBetween(Window.unboundedPreceding, 0)
    balance = F.sum(F.col("incoming_total") - F.col("outgoing_total")).over(so_far)
    return days.withColumn("balance", balance.cast("decimal(38,2)"))
