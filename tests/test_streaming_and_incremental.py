"""Streams and merges over made-up delivery files: restarts neither lose nor double rows."""

from __future__ import annotations

import glob
import os
from decimal import Decimal
import shutil

import pytest

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerflow.operators.clean import to_silver
from ledgerflow.operators.mart import pair_totals, top_counterparty
from ledgerflow.schemas import BRONZE, LEDGER_HEADER
from ledgerflow.sources import tables
from ledgerflow.sources.stores import ParquetStore
from ledgerflow.streaming import ingest

# Made-up deliveries: (name, arrival, data lines).
DELIVERIES = [
    ("d1.csv", "2024-03-02 08:00:00", ["u1,u1a1,u2,outgoing,1/3/2024,10", "u1,u1a1,u3,incoming,1/3/2024,25"]),
    ("d2.csv", "2024-03-03 08:00:00", ["u1,u1a1,u2,outgoing,2/3/2024,20", "u4,u4a1,u2,outgoing,26/2/2024,7"]),
    ("d3.csv", "2024-03-05 08:00:00", ["u4,u4a1,u5,outgoing,4/3/2024,-1", ",,,,,", "u1,u1a2,u3,outgoing,bad,abc"]),
    ("d4.csv", "2024-03-09 08:00:00", ["u6,u6a1,u2,outgoing,8/3/2024,3", "u6,u6a1,u2,outgoing,5/3/2024,4"]),
]


def _land(run_dir):
    folder = os.path.join(run_dir, "all")
    os.makedirs(folder)
    for name, _, lines in DELIVERIES:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join([LEDGER_HEADER, *lines]) + "\n")
    return folder


def _manifest(spark):
    rows = [(i + 1, name, arrived) for i, (name, arrived, _) in enumerate(DELIVERIES)]
    return spark.createDataFrame(rows, "delivery_id long, file_name string, arrived_at string").withColumn(
        "arrived_at", F.to_timestamp("arrived_at")
    )


def _gold_set(df):
    return {tuple(r) for r in df.collect()}


def test_daily_volume_stream_applies_the_lateness_bound(spark, run_dir):
    source = _land(run_dir)
    inbox, updates, ckpt = (os.path.join(run_dir, p) for p in ("inbox", "updates", "ckpt"))
    os.makedirs(inbox)
    manifest = _manifest(spark)
    closed = os.path.join(run_dir, "closed")
    closed_after = []
    for name, _, _ in DELIVERIES:
        shutil.copy2(os.path.join(source, name), inbox)
        ingest.start_daily_volume_stream(spark, inbox, manifest, updates, ckpt, closed_path=closed).awaitTermination()
        if os.path.exists(closed):
            closed_after.append(sorted(r.date.isoformat() for r in ingest.read_closed_days(spark, closed).collect()))
        else:
            closed_after.append([])
    # 1/3's bound is 5/3 00:00, passed by d3 (arriving 5/3 08:00); 2/3 (bound 6/3) and
    # 4/3 (bound 8/3) close with d4 (arriving 9/3); 8/3 (bound 12/3) stays open.
    assert closed_after == [[], [], ["2024-03-01"], ["2024-03-01", "2024-03-02", "2024-03-04"]]
    closed_rows = {(r.date.isoformat(), r.n_transfers, float(r.total_amount)) for r in ingest.read_closed_days(spark, closed).collect()}
    got = {(r.date.isoformat(), r.n_transfers, float(r.total_amount)) for r in ingest.read_daily_volume(spark, updates).collect()}
    # The 26/2 line arrives on 3/3, after its bound (1/3 00:00), and is dropped; the
    # 5/3 line arrives 9/3 08:00, after its bound (9/3 00:00), and is dropped too.
    assert got == {("2024-03-01", 2, 35.0), ("2024-03-02", 1, 20.0), ("2024-03-04", 1, -1.0), ("2024-03-08", 1, 3.0)}
    assert closed_rows <= got


def test_daily_volume_stream_waits_for_unlisted_files(spark, run_dir):
    source = _land(run_dir)
    updates, ckpt = (os.path.join(run_dir, p) for p in ("updates", "ckpt"))
    manifest = _manifest(spark)
    with pytest.raises(StreamingQueryException, match="No delivery is recorded"):
        ingest.start_daily_volume_stream(spark, source, manifest.where("delivery_id > 1"), updates, ckpt).awaitTermination()
    ingest.start_daily_volume_stream(spark, source, manifest, updates, ckpt).awaitTermination()
    assert sum(r.n_transfers for r in ingest.read_daily_volume(spark, updates).collect()) == 5


def test_stream_table_reads_file_and_folder_layouts(spark, small_dir, run_dir):

    folder_layout = os.path.join(run_dir, "data")
    spark.read.parquet(f"{small_dir}/transfers.parquet").repartition(3).write.parquet(f"{folder_layout}/transfers.parquet")
    for i, data_dir in enumerate((small_dir, folder_layout)):
        stream = tables.stream_table(spark, data_dir, "transfers", BRONZE)
        store = ParquetStore(os.path.join(run_dir, f"store-{i}"))
        ingest.start_gold_stream(spark, stream, store, os.path.join(run_dir, f"ckpt-{i}")).awaitTermination()
        batch = top_counterparty(to_silver(spark.read.parquet(f"{small_dir}/transfers.parquet")))
        assert _gold_set(ingest.read_stream_gold(spark, store)) == _gold_set(batch)


def test_gold_stream_rewrites_only_touched_buckets(spark, run_dir):
    source = _land(run_dir)
    inbox, ckpt = os.path.join(run_dir, "inbox"), os.path.join(run_dir, "ckpt")
    store = ParquetStore(os.path.join(run_dir, "store"))
    os.makedirs(inbox)
    for name, _, _ in DELIVERIES:
        shutil.copy2(os.path.join(source, name), inbox)

    def start():
        stream = spark.readStream.schema(BRONZE).options(header="true", enforceSchema="false").csv(inbox)
        ingest.start_gold_stream(spark, stream, store, ckpt, buckets=16).awaitTermination()

    def files():
        root = os.path.join(store.root, "stream_gold")
        return {
            folder: sorted(f for f in os.listdir(os.path.join(root, folder)) if f.endswith(".parquet"))
            for folder in os.listdir(root)
            if folder.startswith("bucket=")
        }

    start()
    before = files()
    # A made-up later delivery touching only user u6.
    with open(os.path.join(inbox, "d5.csv"), "w", encoding="utf-8") as f:
        f.write(LEDGER_HEADER + "\nu6,u6a1,u7,outgoing,9/3/2024,100\n")
    start()
    after = files()
    u6 = spark.createDataFrame([("u6",)], "user_id string").select(ingest.user_bucket(16)).first()[0]
    changed = {k for k in after if after[k] != before.get(k)}
    assert changed == {f"bucket={u6}"}
    gold = {tuple(r) for r in ingest.read_stream_gold(spark, store).collect()}
    assert ("u6", "u7", Decimal("100.00")) in gold


def test_gold_stream_reads_only_touched_buckets(spark, run_dir):
    path = os.path.join(run_dir, "pairs")
    rows = [(f"u{i}", "c", Decimal(i), i % 4) for i in range(12)]
    schema = "user_id string, counterparty_id string, total_amount decimal(28,2), bucket int"
    pairs = spark.createDataFrame(rows, schema)
    pairs.write.partitionBy("bucket").parquet(path)
    old = ingest._buckets_of(pairs.where("user_id in ('u1', 'u5', 'u2')"), path)
    assert {r.bucket for r in old.collect()} == {1, 2} and old.count() == 6
    filters = old._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1]
    assert filters.startswith("[bucket") and " IN (" in filters.split("]")[0]
    assert ingest._buckets_of(pairs.where("false"), path).count() == 0


def test_gold_stream_takes_small_files_together_and_writes_few(spark, run_dir):
    rows = [(f"u{i}", f"u{i}a1", f"u{i % 7}", "outgoing", "1/3/2024", str(i)) for i in range(60)]
    transfers = spark.createDataFrame(rows, BRONZE)
    transfers.repartition(6).write.parquet(os.path.join(run_dir, "transfers.parquet"))
    store = ParquetStore(os.path.join(run_dir, "store"))
    query = ingest.start_gold_stream(spark, tables.stream_table(spark, run_dir, "transfers", BRONZE), store, os.path.join(run_dir, "ckpt"), buckets=4)
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
    for table in ("stream_pairs", "stream_gold"):
        for folder in glob.glob(os.path.join(run_dir, "store", table, "bucket=*")):
            assert len(glob.glob(os.path.join(folder, "*.parquet"))) == 1
    assert _gold_set(ingest.read_stream_gold(spark, store)) == _gold_set(top_counterparty(to_silver(transfers)))


def test_daily_volume_stream_takes_small_files_together(spark, run_dir):
    updates, ckpt = (os.path.join(run_dir, p) for p in ("updates", "ckpt"))
    query = ingest.start_daily_volume_stream(spark, _land(run_dir), _manifest(spark), updates, ckpt, max_bytes_per_trigger=1 << 20)
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
    volume = {r.date.isoformat(): r.n_transfers for r in ingest.read_daily_volume(spark, updates).collect()}
    assert volume == {"2024-03-01": 2, "2024-03-02": 1, "2024-03-04": 1, "2024-03-08": 1}
