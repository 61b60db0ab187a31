"""Gold on small ledgers with known answers: a sample file, typed pairs, and rows for every edge."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerflow.operators.clean import to_silver
from ledgerflow.operators.mart import (
    pair_totals,
    rank_counterparties,
    tied_top_users,
    top_counterparty,
    top_counterparty_double,
    top_k_counterparties,
)
from ledgerflow.schemas import BRONZE

# An invented ledger: anna moves 75.50 + 24.50 + 10 = 110 with the baker and 90 with the grocer in
# one piece; omar moves 40 with the tailor and, over two accounts, 61.25 with the ferry.
SAMPLE = [
    ("anna", "anna-main", "grocer", "outgoing", "7/3/2022", "90"),
    ("anna", "anna-main", "baker", "outgoing", "8/3/2022", "75.50"),
    ("anna", "anna-save", "baker", "incoming", "9/4/2022", "24.50"),
    ("anna", "anna-main", "baker", "outgoing", "10/4/2022", "10"),
    ("omar", "omar-main", "tailor", "incoming", "11/5/2022", "40"),
    ("omar", "omar-main", "ferry", "outgoing", "12/5/2022", "30.25"),
    ("omar", "omar-work", "ferry", "outgoing", "12/6/2022", "31"),
]

# Rows made up for the test, covering what a plain ledger leaves untested: case,
# padding, ties, repeats, bad values, signs, NULLs and totals beyond the INT range.
EDGE = [
    ("tie", "a1", "c9", "OUTGOING", "13/12/2023", "50"),
    ("tie", "a1", "c10", "Incoming", "05/06/2023", "50"),
    ("dup", "a1", "c1", "outgoing", "29/2/2024", "30.25"),
    ("dup", "a1", "c1", "outgoing", "29/2/2024", "30.25"),
    ("dup", "a2", "c2", "outgoing", "1/3/2024", "60"),
    ("bad", "a1", "c1", "outgoing", "31/2/2023", "70"),
    ("bad", "a1", "c0", "outgoing", "1/2/23", "abc"),
    ("neg", "a1", "c1", "outgoing", "1/1/2023", "-5"),
    ("neg", "a1", "c2", "outgoing", "1/1/2023", "-90"),
    ("void", "a1", "c1", None, None, None),
    (None, "a1", None, "incoming", "1/1/2023", "10"),
    ("big", "a1", "c1", "incoming", "1/1/2023", "2147483647"),
    ("big", "a1", "c1", "incoming", "1/1/2023", "1"),
]

EDGE_GOLD = {
    ("tie", "c10", Decimal("50.00")),
    ("dup", "c1", Decimal("60.50")),
    ("bad", "c1", Decimal("70.00")),
    ("neg", "c1", Decimal("-5.00")),
    ("void", "c1", None),
    (None, None, Decimal("10.00")),
    ("big", "c1", Decimal("2147483648.00")),
}


def _gold(spark, rows):
    silver = to_silver(spark.createDataFrame(rows, BRONZE))
    return {tuple(r) for r in top_counterparty(silver).collect()}


def test_sample_ledger_gold(spark):
    assert _gold(spark, SAMPLE) == {("anna", "baker", Decimal("110.00")), ("omar", "ferry", Decimal("61.25"))}


def test_sample_ledger_dates_are_day_first(spark):
    silver = to_silver(spark.createDataFrame(SAMPLE, BRONZE))
    assert [r.date for r in silver.collect()] == [
        dt.date(2022, 3, 7),
        dt.date(2022, 3, 8),
        dt.date(2022, 4, 9),
        dt.date(2022, 4, 10),
        dt.date(2022, 5, 11),
        dt.date(2022, 5, 12),
        dt.date(2022, 6, 12),
    ]


def test_edge_ledger_gold(spark):
    assert _gold(spark, EDGE) == EDGE_GOLD


def test_edge_ledger_silver_keeps_every_row(spark):
    bronze = spark.createDataFrame(EDGE, BRONZE)
    silver = to_silver(bronze)
    assert silver.count() == len(EDGE)
    assert [f.name for f in silver.schema.fields] == list(BRONZE.fieldNames())
    assert str(silver.schema["amount"].dataType) == "DecimalType(18,2)"


def test_typed_pairs_gold(spark):
    rows = [("ida", "mill", 12.5), ("ida", "quarry", 7.25), ("ida", "quarry", 6.0), ("leo", "dock", 3.0), ("leo", "inn", -1.0)]
    df = spark.createDataFrame(rows, "user_id string, counterparty_id string, amount double")
    assert {tuple(r) for r in top_counterparty_double(df).collect()} == {
        ("ida", "quarry", 13.25),
        ("leo", "dock", 3.0),
    }


def test_nan_total_ranks_first(spark):
    rows = [("u", "a", 5.0), ("u", "b", float("nan")), ("u", "c", None)]
    df = spark.createDataFrame(rows, "user_id string, counterparty_id string, amount double")
    (row,) = top_counterparty_double(df).collect()
    assert row.counterparty_id == "b"


def test_ranks_have_no_gaps_and_top_k_agrees_with_gold(spark):
    silver = to_silver(spark.createDataFrame(EDGE, BRONZE))
    ranked = rank_counterparties(pair_totals(silver)).collect()
    by_user = {}
    for r in ranked:
        by_user.setdefault(r.user_id, []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_user.values())
    top1 = {(r.user_id, r.counterparty_id, r.total_amount) for r in top_k_counterparties(silver, 1).collect()}
    assert top1 == EDGE_GOLD


def test_tied_top_users(spark):
    silver = to_silver(spark.createDataFrame(EDGE, BRONZE))
    rows = [tuple(r) for r in tied_top_users(pair_totals(silver)).collect()]
    assert rows == [("tie", Decimal("50.00"), 2, "c10")]


def test_balanced_ranking_equals_window_ranking_when_one_user_spans_tasks(spark):
    # One made-up user with 3,000 counterparties (many tied), others small, NULL ids too.
    rows = [("hot", f"c{i % 1500}", "a", "outgoing", "1/1/2024", str(i % 7)) for i in range(3000)]
    rows += [(f"u{i}", f"c{i}", "a", "outgoing", "1/1/2024", str(i)) for i in range(200)]
    rows += [(None, "c1", "a", "outgoing", "1/1/2024", "5"), ("hot", None, "a", None, None, None)]
    pairs = pair_totals(to_silver(spark.createDataFrame(rows, BRONZE))).repartition(8)
    balanced = rank_counterparties(pairs)
    assert balanced.schema["rank"].dataType == rank_counterparties(pairs, balanced=False).schema["rank"].dataType
    assert sorted(map(tuple, balanced.collect()), key=str) == sorted(
        map(tuple, rank_counterparties(pairs, balanced=False).collect()), key=str
    )


def test_double_totals_do_not_depend_on_partitioning(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/pair_amounts.parquet")
    one = sorted(map(tuple, top_counterparty_double(df.coalesce(1)).collect()), key=str)
    many = sorted(map(tuple, top_counterparty_double(df.repartition(7, "amount")).collect()), key=str)
    assert one == many


def test_double_sum_special_values(spark):
    from ledgerflow.operators.mart import exact_double_sum

    inf = float("inf")
    # Made-up amounts per group: plain, NaN, both infinities, one infinity, huge, all NULL.
    rows = [("a", 0.1), ("a", 0.2), ("b", 1.0), ("b", float("nan")), ("c", inf), ("c", -inf), ("d", -inf), ("d", 5.0),
            ("e", 1e300), ("e", 1e300), ("f", None)]
    df = spark.createDataFrame(rows, "k string, amount double")
    got = {r.k: r.t for r in df.groupBy("k").agg(exact_double_sum("amount").alias("t")).collect()}
    assert abs(got["a"] - 0.3) <= 6e-17
    assert got["b"] != got["b"] and got["c"] != got["c"]
    assert got["d"] == -inf and got["e"] == 2e300 and got["f"] is None
