"""Plan shape: no Python in the hot path, no shuffle where none is needed, pruned scans, top-k limits."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.operators import graph, payments
from ledgerflow.operators.clean import to_silver
from ledgerflow.operators.history import ARRIVED_ON, gold_history
from ledgerflow.operators.mart import top_counterparty, top_k_counterparties
from ledgerflow.operators.matching import matched_transfers
from ledgerflow.plans import reports
from ledgerflow.session import materialize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_has_no_shuffle_and_no_python(spark, small_dir):
    plan = _plan(to_silver(spark.read.parquet(f"{small_dir}/transfers.parquet")))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_gold_reads_three_columns_and_limits_before_the_user_shuffle(spark, small_dir):
    plan = _plan(top_counterparty(to_silver(spark.read.parquet(f"{small_dir}/transfers.parquet"))))
    assert "ReadSchema: struct<user_id:string,counterparty_id:string,amount:string>" in plan
    assert plan.count("WindowGroupLimit") == 2
    assert "partial_sum" in plan
    assert "Python" not in plan


def test_top_k_is_limited_per_task(spark, small_dir):
    plan = _plan(top_k_counterparties(to_silver(spark.read.parquet(f"{small_dir}/transfers.parquet")), 3))
    assert plan.count("WindowGroupLimit") == 2


def test_preview_and_top_users_are_top_n(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(reports.preview(spark, small_dir))
    assert "TakeOrderedAndProject" in _plan(reports.top_users_by_volume(spark, small_dir))


def test_report_filters_reach_the_scan(spark, small_dir):
    plan = _plan(reports.late_lines(spark, small_dir))
    assert "PushedFilters: [IsNotNull(line_no), IsNotNull(line), GreaterThan(line_no,1)" in plan


def test_no_query_uses_python_udfs(spark, small_dir):
    for name in ["user_totals", "pair_share", "contract_report_by_file", "redelivered_files", "approx_amount_quantiles"]:
        plan = _plan(getattr(reports, name)(spark, small_dir))
        assert "Python" not in plan, name


def test_concentration_keeps_ten_pairs_per_user_per_task(spark, small_dir):
    plan = _plan(reports.counterparty_concentration(spark, small_dir))
    assert plan.count("WindowGroupLimit") == 2


def test_balanced_ranking_has_no_window_over_a_whole_user(spark, small_dir):
    from ledgerflow.operators.mart import pair_totals, rank_counterparties

    ranked = rank_counterparties(pair_totals(to_silver(spark.read.parquet(f"{small_dir}/transfers.parquet"))))
    plan = _plan(ranked)
    # The only window runs over the small (task, user) count table, partitioned by user
    # and ordered by task; the pairs themselves are numbered by position.
    assert plan.count("Window ") + plan.count("Window(") <= 1
    assert "rangepartitioning" not in plan  # the sorted pairs were written once and are read back


def test_pair_history_counts_days_and_months_without_copies_of_the_rows(spark, small_dir):
    assert "Expand" not in _plan(reports.pair_history(spark, small_dir))


def test_user_totals_sum_up_pairs_only_once_they_are_together(spark, small_dir):
    plan = _plan(reports.user_totals(spark, small_dir))
    assert "Expand" not in plan
    # What scans the amounts neither counts nor sums them.
    pairs = plan[: plan.index("FileScan parquet")]
    assert "Aggregate" in pairs and "Aggregate" not in pairs[pairs.rindex("Exchange") :]


def test_equal_transfers_are_counted_only_once_they_are_together(spark, small_dir):
    plan = _plan(reports.duplicate_transfers(spark, small_dir))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange") :]


def test_only_pairs_whose_total_falls_are_cut_into_blocks_of_days(spark, small_dir):
    lines = to_silver(spark.read.parquet(f"{small_dir}/transfers.parquet")).withColumn(ARRIVED_ON, F.col("date"))
    plan = _plan(gold_history(lines.where("date IS NOT NULL")))
    # Of the three reads only one leaves these pairs out; the blocks and their users come from them alone.
    assert plan.count("EqualTo(falls,true)") == 3 and plan.count("Not(EqualTo(falls,true))") == 1


def test_funds_are_summed_only_once_an_accounts_day_is_together(spark, small_dir):
    plan = _plan(reports.source_of_funds(spark, small_dir))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange") :]


def test_pairs_of_payments_that_nothing_closes_are_dropped_before_they_are_shuffled(spark, small_dir, monkeypatch):
    monkeypatch.setattr(payments, "materialize", lambda df, path: materialize(df, path).hint("merge"))
    plan = _plan(reports.transfer_rings(spark, small_dir))
    assert "getbit" in plan[plan.index("Exchange") :]


def test_matching_reads_the_books_once(spark, small_dir):
    plan = _plan(matched_transfers(to_silver(spark.read.parquet(f"{small_dir}/transfers.parquet"))))
    assert plan.count("FileScan parquet") == 1


def test_matching_shuffles_the_books_once(spark, small_dir):
    plan = _plan(matched_transfers(to_silver(spark.read.parquet(f"{small_dir}/transfers.parquet"))))
    assert plan.count("Exchange") == 1


def test_steps_towards_components_are_stored_before_they_are_read_again(spark, small_dir, monkeypatch):
    scans = []

    def stored(df, path):
        scans.append(_plan(df).count("FileScan parquet"))
        return materialize(df, path)

    monkeypatch.setattr(graph, "materialize", stored)
    reports.transfer_components(spark, small_dir)
    assert scans[0] == 1 and max(scans) <= 4
