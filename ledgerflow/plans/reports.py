"""Ready-to-run queries over a folder of ledger tables: ``query(spark, data_dir) -> DataFrame``.

Each function reads the stored tables it needs from ``data_dir`` and chains
operators from ``ledgerflow.operators``; nothing is computed until the caller
acts on the result.  Queries that store layers write them under a fresh folder
inside the session's checkpoint folder and return the stored rows read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.parsing import utc_day
from ledgerflow.operators import (
    activity, clean, deliveries, drift, graph, history, mart, overlap, payments, profile, sketches, tracing,
    unusual,
)
from ledgerflow.plans import parties, refresh, retraction, verified
from ledgerflow.schemas import BRONZE, SILVER
from ledgerflow.session import scratch_path
from ledgerflow.sources import tables
from ledgerflow.sources.stores import JdbcStore, ParquetStore


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.to_silver(tables.transfers(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.pair_totals(_silver(spark, data_dir))


# Silver normalization, column by column and whole.


def lowercase_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze with transaction_type lower-cased."""
    return clean.lowercase_type(tables.transfers(spark, data_dir))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze with date parsed day first."""
    return clean.parse_date(tables.transfers(spark, data_dir))


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date column coerced from ISO-style text without a pattern."""
    return clean.coerce_date(tables.transfers(spark, data_dir)).select("date")


def cast_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze with amount as an exact DECIMAL(18,2)."""
    return clean.cast_amount(tables.transfers(spark, data_dir))


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver normalization applied in memory."""
    return _silver(spark, data_dir)


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` silver rows in a total order."""
    return clean.preview(_silver(spark, data_dir), n)


# Gold and its building blocks.


def pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money moved per (user, counterparty)."""
    return _pairs(spark, data_dir)


def rank_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair totals ranked within each user."""
    return mart.rank_counterparties(_pairs(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold columns of every ranked pair."""
    # Only the pairs' columns are kept, so the rank is never computed.
    return mart.project_columns(mart.rank_counterparties(_pairs(spark, data_dir), balanced=False))


def top_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold computed in memory from silver."""
    return mart.top_counterparty(_silver(spark, data_dir))


def top_k_counterparties(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each user's ``k`` largest counterparties."""
    return mart.top_k_counterparties(_silver(spark, data_dir), k)


def tied_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose first place is shared."""
    return mart.tied_top_users(_pairs(spark, data_dir))


def pair_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's share of its user's total."""
    return mart.pair_share(_pairs(spark, data_dir))


def mutual_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who are each other's top counterparty."""
    return mart.mutual_top_pairs(mart.top_counterparty(_silver(spark, data_dir)))


def top_counterparty_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold over typed pairs with floating amounts."""
    return mart.top_counterparty_double(tables.pair_amounts(spark, data_dir))


# Stored layers.


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written from the stored bronze table and read back."""
    store = ParquetStore(scratch_path(spark, "silver_clean"))
    return refresh.silver_clean(spark, store, bronze=tables.transfers(spark, data_dir))


def gold_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver then gold written as layers; gold read back."""
    store = ParquetStore(scratch_path(spark, "gold_mart"))
    refresh.silver_clean(spark, store, bronze=tables.transfers(spark, data_dir))
    return refresh.gold_mart(spark, store)


def bad_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver and the quarantine of bad rows written as layers; the quarantine read back."""
    store = ParquetStore(scratch_path(spark, "quarantine"))
    return refresh.silver_with_quarantine(spark, store, tables.transfers(spark, data_dir))


def silver_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written in year/month folders and read back as one table."""
    store = ParquetStore(scratch_path(spark, "silver_by_month"))
    return refresh.write_silver_by_month(spark, store, _silver(spark, data_dir))


def _derby(spark: SparkSession, name: str) -> JdbcStore:
    """A JDBC store on an in-memory Derby database private to this JVM (a fresh one per call).

    Derby's error log goes to the JVM's standard error instead of a file in the
    working directory.
    """
    system = spark.sparkContext._jvm.java.lang.System
    if system.getProperty("derby.stream.error.field") is None:
        system.setProperty("derby.stream.error.field", "java.lang.System.err")
    db = scratch_path(spark, name).rsplit("/", 1)[-1].replace("-", "_")
    return JdbcStore(
        url=f"jdbc:derby:memory:{db};create=true",
        tables={"bronze": "bronze", "silver": "silver", "gold": "gold", "target": "target"},
        # Derby stores Spark strings as CLOB, which cannot be compared in a pushed-down filter.
        options={"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"},
        partition_columns={"silver": "date"},
        num_partitions=4,
    )


def jdbc_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver stored in a database table, read back in four parallel date ranges."""
    store = _derby(spark, "jdbc_scan")
    store.overwrite(_silver(spark, data_dir), "silver")
    return store.read(spark, "silver", schema=SILVER)


def jdbc_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold written over a database table that held other rows, read back.

    The table first holds every pair total with its rank (a wider table with
    more rows than gold), so any row or column left behind would show.
    """
    store = _derby(spark, "jdbc_overwrite")
    store.overwrite(mart.rank_counterparties(_pairs(spark, data_dir), balanced=False), "target")
    store.overwrite(mart.top_counterparty(_silver(spark, data_dir)), "target")
    return store.read(spark, "target")


# Data-contract reports.


def contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of bronze values that do not fit the silver types or the text limit."""
    return profile.contract_report(tables.transfers(spark, data_dir))


def date_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many dates read day first, month first, both or neither."""
    return profile.date_order_profile(tables.transfers(spark, data_dir))


def overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: values over the text limit and the longest length."""
    return profile.overlong_values(tables.transfers(spark, data_dir))


def duplicate_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows delivered more than once."""
    return profile.duplicate_transfers(tables.transfers(spark, data_dir))


# Activity summaries.


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: transfers, distinct counterparties and accounts, money moved."""
    return activity.user_totals(_silver(spark, data_dir))


def user_direction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and lower-cased direction: transfers and money."""
    return activity.user_direction_totals(_silver(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid business day: transfers, active users and money."""
    return activity.daily_volume(_silver(spark, data_dir))


def account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, account): transfers and money."""
    return activity.account_totals(_silver(spark, data_dir))


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: first and last business day and active days."""
    return activity.user_activity_span(_silver(spark, data_dir))


def counterparty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counterparty: transfers, distinct users and money."""
    return activity.counterparty_totals(_silver(spark, data_dir))


def net_pair_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: money received, money sent and the net."""
    return activity.net_pair_flow(_silver(spark, data_dir))


def monthly_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, counterparty, month): transfers and money."""
    return activity.monthly_pair_totals(_silver(spark, data_dir))


def monthly_top_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, month): the counterparty with the largest total."""
    return activity.monthly_top_counterparty(_silver(spark, data_dir))


def top_users_by_volume(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` users who moved the most money, ranked."""
    return activity.top_users_by_volume(_silver(spark, data_dir), n)


def pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: first and last day, active days and months, transfers and money."""
    return activity.pair_history(_silver(spark, data_dir))


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day: money received, money sent and the running balance."""
    return activity.account_statement(_silver(spark, data_dir))


def counterparty_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: share of gross money with the top 1, 3 and 10 counterparties."""
    return activity.counterparty_concentration(_silver(spark, data_dir))


def dormant_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-running pairs with no transfer in the last 90 days of the ledger."""
    return activity.dormant_relationships(_silver(spark, data_dir))


def monthly_top_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: users whose monthly top counterparty changed."""
    return activity.monthly_top_changes(_silver(spark, data_dir))


# Sketches and networks.


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: estimated distinct counterparties (HLL++) and exact transfers."""
    return sketches.approx_distinct_counterparties(tables.transfers(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per direction: approximate 50th, 90th and 99th percentile amounts."""
    return sketches.approx_amount_quantiles(_silver(spark, data_dir))


def heavy_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparties in at least one percent of all transfers, with their share."""
    return sketches.heavy_counterparties(tables.transfers(spark, data_dir))


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: its transfer network's smallest id and size."""
    return graph.transfer_components(tables.transfers(spark, data_dir))


def transfer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money going round among three users, each paying the next."""
    return payments.transfer_rings(_silver(spark, data_dir))


def unify_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The party of every id; silver and gold are stored with one id for each party."""
    return parties.unify_parties(spark, tables.transfers(spark, data_dir), ParquetStore(scratch_path(spark, "parties")))


def source_of_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: which day's receipts paid for which day's payments."""
    return tracing.source_of_funds(_silver(spark, data_dir))


def money_trail(spark: SparkSession, data_dir: str, start_id: str = "u1", start_date: dt.date | None = None) -> DataFrame:
    """Every party that money of ``start_id`` can have reached, since when and through whom."""
    return tracing.money_trail(_silver(spark, data_dir), start_id, start_date)


def counterparty_overlap(spark: SparkSession, data_dir: str, min_shared: int = 3, min_overlap: float = 0.5) -> DataFrame:
    """Pairs of users who share many of their counterparties."""
    return overlap.counterparty_overlap(tables.transfers(spark, data_dir), min_shared, min_overlap)


def unusual_transfers(spark: SparkSession, data_dir: str, factor: int = 100) -> DataFrame:
    """Transfers of more than ``factor`` times what their user usually moves."""
    return unusual.unusual_transfers(_silver(spark, data_dir), factor)


# Jobs over the delivered lines that store their result.


def gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's top counterparty and total on any past day, stored as periods."""
    arrival = tables.ledger_deliveries(spark, data_dir).select("delivery_id", utc_day("arrived_at").alias(history.ARRIVED_ON))
    silver = clean.to_silver(deliveries.ledger_fields(tables.ledger_lines(spark, data_dir)))
    store = ParquetStore(scratch_path(spark, "gold_history"))
    store.overwrite(history.gold_history(silver.join(arrival, "delivery_id")), "gold_history")
    return store.read(spark, "gold_history")


def verified_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze from the files whose size and checksum agree with what their senders state."""
    lines, manifest, checksums = (
        read(spark, data_dir) for read in (tables.ledger_lines, tables.ledger_deliveries, tables.delivery_checksums)
    )
    store = ParquetStore(scratch_path(spark, "verified_landing"))
    return verified.verified_landing(spark, lines, manifest, checksums, store)


def retract_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after all deliveries were loaded and those that repeat an earlier one were taken out again."""
    lines, manifest = tables.ledger_lines(spark, data_dir), tables.ledger_deliveries(spark, data_dir)
    store = ParquetStore(scratch_path(spark, "retract_deliveries"))
    retraction.load_by_delivery(spark, deliveries.ledger_fields(lines), store)
    return retraction.retract_deliveries(spark, deliveries.redelivered_files(lines, manifest), store)


def delivery_drift(spark: SparkSession, data_dir: str, factor: float = 2.5) -> DataFrame:
    """How far each file's amounts lie from those of its sender's earlier files, judged from stored summaries."""
    store = ParquetStore(scratch_path(spark, "delivery_drift"))
    store.overwrite(drift.amount_sketches(tables.ledger_lines(spark, data_dir)), "amount_sketches")
    return drift.delivery_drift(tables.ledger_deliveries(spark, data_dir), store.read(spark, "amount_sketches"), factor)


# Delivery diagnostics.


def contract_report_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: data lines, shape errors and values that do not fit."""
    return deliveries.contract_report_by_file(
        tables.ledger_lines(spark, data_dir), tables.ledger_deliveries(spark, data_dir)
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: declared against delivered data lines."""
    return deliveries.delivery_reconciliation(
        tables.ledger_lines(spark, data_dir), tables.ledger_deliveries(spark, data_dir)
    )


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines whose field count is not six."""
    return deliveries.csv_malformed_lines(tables.ledger_lines(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that repeat an earlier delivery line for line."""
    return deliveries.redelivered_files(tables.ledger_lines(spark, data_dir), tables.ledger_deliveries(spark, data_dir))


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending system: files, resends and arrival lag in days."""
    return deliveries.delivery_lag_profile(tables.ledger_deliveries(spark, data_dir))


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines dated before their file's business day."""
    return deliveries.late_lines(tables.ledger_lines(spark, data_dir), tables.ledger_deliveries(spark, data_dir))


# Streaming gold over the stored transfers table as a file stream.


def streaming_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold kept by a streaming query over the transfers table, after the stream has taken every file."""
    from ledgerflow.streaming.ingest import read_stream_gold, start_gold_stream

    work = scratch_path(spark, "streaming_gold")
    source = tables.stream_table(spark, data_dir, tables.TRANSFERS, BRONZE)
    store = ParquetStore(f"{work}/store")
    query = start_gold_stream(spark, source, store, f"{work}/checkpoint")
    query.awaitTermination()
    return read_stream_gold(spark, store)

