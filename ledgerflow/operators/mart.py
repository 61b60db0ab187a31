"""Gold: pair totals, their ranking per user, and the top counterparty of each user.

Plan shape at scale.  ``pair_totals`` is a two-phase hash aggregate: every task
first folds its rows per (user, counterparty), so a hot user or a hot pair
shrinks to one row per task before the shuffle.  A top-k shuffles by user,
and the optimizer inserts a partial ``WindowGroupLimit`` before that exchange,
so a user with millions of counterparties still sends at most k rows per task.
The full ranking is computed over a range-partitioned global sort instead, so
no task has to hold one user's whole list of pairs.  Joins back onto per-user aggregates are equi-joins that adaptive
execution splits when one user dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.clean import SILVER_SQL
from ledgerflow.schemas import AMOUNT, COUNTERPARTY, RANK, TOTAL, TOTAL_TYPE, USER
from ledgerflow.session import materialize, scratch_path

PAIR_TOTALS_SQL = f"""
SELECT user_id, counterparty_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM ({SILVER_SQL}) AS silver
GROUP BY user_id, counterparty_id
"""

RANK_COUNTERPARTIES_SQL = f"""
SELECT user_id, counterparty_id, total_amount,
       CAST(row_number() OVER (PARTITION BY user_id
            ORDER BY total_amount DESC NULLS LAST, counterparty_id ASC NULLS LAST) AS INTEGER) AS rank
FROM ({PAIR_TOTALS_SQL}) AS pairs
"""

GOLD_SQL = f"""
SELECT user_id, counterparty_id, total_amount
FROM ({RANK_COUNTERPARTIES_SQL}) AS ranked
WHERE rank = 1
"""

PROJECT_COLUMNS_SQL = f"""
SELECT user_id, counterparty_id, total_amount FROM ({RANK_COUNTERPARTIES_SQL}) AS ranked
"""

TOP_K_COUNTERPARTIES_SQL = f"""
SELECT user_id, rank, counterparty_id, total_amount
FROM ({RANK_COUNTERPARTIES_SQL}) AS ranked
WHERE rank <= 3
"""

TIED_TOP_USERS_SQL = f"""
WITH pairs AS ({PAIR_TOTALS_SQL}),
tops AS (SELECT user_id, max(total_amount) AS top_total FROM pairs GROUP BY user_id)
SELECT p.user_id, t.top_total, count(*) AS n_tied, min(p.counterparty_id) AS winner
FROM pairs AS p JOIN tops AS t
  ON p.user_id IS NOT DISTINCT FROM t.user_id AND p.total_amount = t.top_total
GROUP BY p.user_id, t.top_total
HAVING count(*) >= 2
"""

PAIR_SHARE_SQL = f"""
WITH pairs AS ({PAIR_TOTALS_SQL})
SELECT user_id, counterparty_id, total_amount,
       CAST(sum(total_amount) OVER (PARTITION BY user_id) AS DECIMAL(28,2)) AS user_total,
       CASE WHEN sum(total_amount) OVER (PARTITION BY user_id) <> 0
            THEN CAST(total_amount AS DOUBLE) / CAST(sum(total_amount) OVER (PARTITION BY user_id) AS DOUBLE)
       END AS share
FROM pairs
"""

MUTUAL_TOP_PAIRS_SQL = f"""
WITH gold AS ({GOLD_SQL})
SELECT a.user_id, a.counterparty_id, a.total_amount, b.total_amount AS reverse_total
FROM gold AS a JOIN gold AS b
  ON a.counterparty_id = b.user_id AND b.counterparty_id = a.user_id
WHERE a.user_id <> a.counterparty_id
"""

TOP_COUNTERPARTY_DOUBLE_SQL = """
WITH pairs AS (
  SELECT user_id, counterparty_id, sum(amount) AS total_amount
  FROM pair_amounts GROUP BY user_id, counterparty_id)
SELECT user_id, counterparty_id, total_amount
FROM pairs
QUALIFY row_number() OVER (PARTITION BY user_id
        ORDER BY total_amount DESC NULLS LAST, counterparty_id ASC NULLS LAST) = 1
"""


def ranking_order(total: str = TOTAL, counterparty: str = COUNTERPARTY):
    """Largest total first, NULL totals last; ties by counterparty in binary text order, NULL last."""
    return [F.desc_nulls_last(total), F.asc_nulls_last(counterparty)]


def pair_totals(
    silver: DataFrame,
    user: str = USER,
    counterparty: str = COUNTERPARTY,
    amount: str = AMOUNT,
    total: str = TOTAL,
) -> DataFrame:
    """Sum of ``amount`` per (user, counterparty) over every other column.

    NULL keys form groups, NULL amounts are skipped, and a pair with no amount
    has a NULL total.  Directions are not netted: signs are kept as written.
    """
    return silver.groupBy(user, counterparty).agg(F.sum(amount).alias(total))


def rank_counterparties(
    pairs: DataFrame,
    user: str = USER,
    counterparty: str = COUNTERPARTY,
    total: str = TOTAL,
    rank: str = RANK,
    balanced: bool = True,
) -> DataFrame:
    """Number each user's pairs 1..n, largest total first, with a fixed tie-break.

    ``balanced`` ranks without gathering a user's pairs in one task: a global
    sort range-partitions the pairs by (user, order), so a user with millions
    of counterparties spans many tasks.  Each task numbers its rows in order;
    a small per-(task, user) count table gives every user's offset in earlier
    tasks.  The sorted rows are written once to the checkpoint folder so both
    uses see the same partitioning.  With ``balanced=False`` it is a plain
    window over each user.
    """
    if not balanced:
        window = Window.partitionBy(user).orderBy(*ranking_order(total, counterparty))
        return pairs.withColumn(rank, F.row_number().over(window))
    spark = pairs.sparkSession
    ordered = pairs.orderBy(F.asc_nulls_first(user), *ranking_order(total, counterparty))
    tagged = materialize(
        ordered.withColumns({"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}),
        scratch_path(spark, "ranked-pairs"),
    )
    counts = tagged.groupBy("_part", user).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(user).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = tagged.alias("t").join(
        offsets.alias("o"),
        (F.col("t._part") == F.col("o._part")) & F.col(f"t.{user}").eqNullSafe(F.col(f"o.{user}")),
    )
    position = F.col("o._before") + F.col("t._pos") - F.col("o._first") + F.lit(1)
    return joined.select(
        *[F.col(f"t.{c}").alias(c) for c in pairs.columns], position.cast("int").alias(rank)
    )


def project_columns(
    ranked: DataFrame, user: str = USER, counterparty: str = COUNTERPARTY, total: str = TOTAL
) -> DataFrame:
    """Keep the three gold columns in order."""
    return ranked.select(user, counterparty, total)


def top_k_pairs(
    pairs: DataFrame,
    k: int,
    user: str = USER,
    counterparty: str = COUNTERPARTY,
    total: str = TOTAL,
    rank: str = RANK,
) -> DataFrame:
    """The first ``k`` ranked pairs of each user, with their rank.

    The filter on ``row_number`` lets the optimizer plan a ``WindowGroupLimit``
    on both sides of the shuffle, so a user's pairs are cut to ``k`` per task
    before they move.
    """
    ranked = rank_counterparties(pairs, user, counterparty, total, rank, balanced=False)
    return ranked.where(F.col(rank) <= F.lit(k))


def top_counterparty(
    silver: DataFrame,
    user: str = USER,
    counterparty: str = COUNTERPARTY,
    amount: str = AMOUNT,
    total: str = TOTAL,
) -> DataFrame:
    """Gold: for each user, the counterparty with the largest pair total, exactly one row per user."""
    pairs = pair_totals(silver, user, counterparty, amount, total)
    return project_columns(top_k_pairs(pairs, 1, user, counterparty, total), user, counterparty, total)


def top_k_counterparties(silver: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` largest counterparties by pair total, ranked 1..min(k, n)."""
    top = top_k_pairs(pair_totals(silver), k)
    return top.select(USER, RANK, COUNTERPARTY, TOTAL)


def tied_top_users(pairs: DataFrame) -> DataFrame:
    """Users whose largest non-NULL pair total is reached by two or more counterparties.

    Two aggregates instead of a window: the per-user maximum is a partial
    aggregate, and the join back on (user, total) keeps only the tied pairs.
    """
    tops = pairs.groupBy(USER).agg(F.max(TOTAL).alias("top_total")).where(F.col("top_total").isNotNull())
    tied = pairs.alias("p").join(
        tops.alias("t"),
        F.col(f"p.{USER}").eqNullSafe(F.col(f"t.{USER}")) & (F.col(f"p.{TOTAL}") == F.col("t.top_total")),
    )
    return (
        tied.groupBy(F.col(f"p.{USER}").alias(USER), F.col("t.top_total").alias("top_total"))
        .agg(
            F.count(F.lit(1)).alias("n_tied"),
            # At least two pairs tie, so a non-NULL counterparty exists; min skips NULL, i.e. NULL sorts last.
            F.min(F.col(f"p.{COUNTERPARTY}")).alias("winner"),
        )
        .where(F.col("n_tied") >= 2)
    )


def pair_share(pairs: DataFrame) -> DataFrame:
    """Each pair's total, its user's total over all pairs, and the pair's share of it.

    The user totals are a separate partial aggregate joined back on the user,
    rather than a window, so one heavy user is not buffered whole in one task.
    """
    user_totals = pairs.groupBy(USER).agg(F.sum(TOTAL).cast(TOTAL_TYPE).alias("user_total"))
    joined = pairs.alias("p").join(user_totals.alias("u"), F.col(f"p.{USER}").eqNullSafe(F.col(f"u.{USER}")))
    share = F.when(
        F.col("u.user_total") != 0, F.col(f"p.{TOTAL}").cast("double") / F.col("u.user_total").cast("double")
    )
    return joined.select(
        F.col(f"p.{USER}").alias(USER),
        F.col(f"p.{COUNTERPARTY}").alias(COUNTERPARTY),
        F.col(f"p.{TOTAL}").alias(TOTAL),
        F.col("u.user_total").alias("user_total"),
        share.alias("share"),
    )


def mutual_top_pairs(gold: DataFrame) -> DataFrame:
    """Gold rows (u, c) where c's own gold row names u: users who are each other's top counterparty.

    Gold has one row per user, so both join keys are unique on each side and the
    self-join cannot fan out.
    """
    a = gold.alias("a")
    b = gold.alias("b")
    joined = a.join(
        b,
        (F.col(f"a.{COUNTERPARTY}") == F.col(f"b.{USER}")) & (F.col(f"b.{COUNTERPARTY}") == F.col(f"a.{USER}")),
    )
    return joined.where(F.col(f"a.{USER}") != F.col(f"a.{COUNTERPARTY}")).select(
        F.col(f"a.{USER}").alias(USER),
        F.col(f"a.{COUNTERPARTY}").alias(COUNTERPARTY),
        F.col(f"a.{TOTAL}").alias(TOTAL),
        F.col(f"b.{TOTAL}").alias("reverse_total"),
    )


def exact_double_sum(column: str) -> F.Column:
    """Sum of a DOUBLE column that does not depend on row order or partitioning.

    Floating-point addition is not associative, so a plain sum can change in
    its last bits with the order tasks deliver rows.  Finite values are summed
    as exact decimals (18 places) and the total is converted to DOUBLE once, so
    the result is the same however the rows are split.
    NaN, or both infinities, give NaN; one infinity gives that infinity; a
    value too large for the decimal falls back to the plain sum.  NULLs are
    skipped and a group of NULLs sums to NULL.
    """
    a = F.col(column)
    exact_type = "decimal(38,18)"
    special = F.isnan(a) | a.isin(float("inf"), float("-inf"))
    finite = a.isNotNull() & ~special
    exact = F.try_sum(F.when(finite, a.try_cast(exact_type)))
    too_big = F.count_if(finite & a.try_cast(exact_type).isNull())
    n_pos = F.count_if(a == float("inf"))
    n_neg = F.count_if(a == float("-inf"))
    return (
        F.when(F.count(a) == 0, F.lit(None).cast("double"))
        .when((F.count_if(F.isnan(a)) > 0) | ((n_pos > 0) & (n_neg > 0)), F.lit(float("nan")))
        .when(n_pos > 0, F.lit(float("inf")))
        .when(n_neg > 0, F.lit(float("-inf")))
        .when((too_big == 0) & exact.isNotNull(), exact.cast("double"))
        .otherwise(F.sum(a))
    )


def top_counterparty_double(pair_amounts: DataFrame) -> DataFrame:
    """Gold over already typed pairs with floating amounts (no date column needed).

    Pair sums use ``exact_double_sum``, so the same data gives the same totals
    and winners however it is partitioned.  Spark orders NaN above every
    number, so a pair whose sum is NaN wins.
    """
    pairs = pair_amounts.groupBy(USER, COUNTERPARTY).agg(exact_double_sum(AMOUNT).alias(TOTAL))
    return project_columns(top_k_pairs(pairs, 1))
