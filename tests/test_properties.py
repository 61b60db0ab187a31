"""Properties of the pipeline on generated ledgers, checked against plain Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.operators.clean import to_silver
from ledgerflow.operators.mart import pair_totals, top_counterparty
from ledgerflow.schemas import BRONZE

# Ledgers generated for the test, with odd ids, amounts and NULLs.
ids = st.one_of(st.none(), st.sampled_from(["u1", "u2", "U1", "u1 ", "ü", "u10"]))
amounts = st.one_of(
    st.none(),
    st.sampled_from(["", "abc", "1,250.00", " 75 ", "+40", "-5", "10.005", "0"]),
    st.integers(-1000, 1000).map(str),
)
rows = st.lists(
    st.tuples(ids, st.just("a1"), ids, st.sampled_from(["outgoing", "INCOMING", None]), st.just("1/2/2023"), amounts),
    max_size=40,
)


def _amount(text):
    if text is None:
        return None
    t = text.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    if not body or body.count(".") > 1 or not body.replace(".", "").isdigit() or body == ".":
        return None
    return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _expected_gold(data):
    totals = defaultdict(lambda: None)
    seen = set()
    for user, _, cp, _, _, amount in data:
        seen.add((user, cp))
        value = _amount(amount)
        if value is not None:
            totals[(user, cp)] = (totals[(user, cp)] or Decimal(0)) + value
    best = {}
    for user, cp in seen:
        total = totals[(user, cp)]
        key = (total is None, -(total or 0), cp is None, (cp or "").encode())
        if user not in best or key < best[user][0]:
            best[user] = (key, cp, total)
    return {(u, cp, t) for u, (_, cp, t) in best.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_gold_matches_plain_python(spark, data):
    df = spark.createDataFrame(data, BRONZE)
    assert {tuple(r) for r in top_counterparty(to_silver(df)).collect()} == _expected_gold(data)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_silver_keeps_rows_and_partitioning_changes_nothing(spark, data):
    df = spark.createDataFrame(data, BRONZE)
    assert to_silver(df).count() == len(data)
    a = sorted(map(tuple, pair_totals(to_silver(df)).collect()), key=str)
    b = sorted(map(tuple, pair_totals(to_silver(df.repartition(3))).collect()), key=str)
    c = sorted(map(tuple, pair_totals(to_silver(df.orderBy("amount"))).collect()), key=str)
    assert a == b == c


def test_no_pair_beats_its_winner(spark, small_dir):
    silver = to_silver(spark.read.parquet(f"{small_dir}/transfers.parquet"))
    gold = top_counterparty(silver).withColumnRenamed("total_amount", "best").withColumnRenamed("counterparty_id", "winner")
    pairs = pair_totals(silver)
    beaten = pairs.join(gold, pairs.user_id.eqNullSafe(gold.user_id)).where("total_amount > best OR (best IS NULL AND total_amount IS NOT NULL)")
    assert beaten.count() == 0
    assert gold.count() == silver.select("user_id").distinct().count()
