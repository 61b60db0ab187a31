"""CSV deliveries, stored layers, reruns and failures, and the JDBC store on an in-process database."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerflow.operators.clean import to_silver
from ledgerflow.operators.mart import top_counterparty
from ledgerflow.operators.profile import contract_report
from ledgerflow.schemas import GOLD, LEDGER_HEADER, SILVER
from ledgerflow.sources.stores import JdbcStore
from ledgerflow.streaming.ingest import start_bronze_stream


def _write(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def _files(run_dir):
    """Two made-up delivery files with short, long, quoted, empty and overlong lines."""
    landing = os.path.join(run_dir, "landing")
    os.makedirs(landing)
    long_id = "u" + "9" * 255
    _write(
        landing,
        "a.csv",
        [
            LEDGER_HEADER,
            "rosa,rosa-1,harbour,outgoing,14/2/2021,55",
            "",
            'rosa,rosa-2,harbour, incoming ,15/2/2021,"3,480.10"',
            "emil,emil-1,sawmill,outgoing,16/2/2021",
            "emil,emil-1,tannery,outgoing,17/2/2021,71.40,see letter",
        ],
    )
    _write(landing, "b.csv", [LEDGER_HEADER, f"{long_id},depot-7,weaver,incoming,18/2/2021,33", ",,,,,"])
    _write(landing, "empty.csv", [LEDGER_HEADER])
    return landing, long_id


def _derby():
    db = "t" + uuid.uuid4().hex[:10]
    return JdbcStore(
        url=f"jdbc:derby:memory:{db};create=true",
        tables={"silver": "silver", "gold": "gold"},
        options={"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"},
        partition_columns={"silver": "date"},
        num_partitions=4,
    )


def test_jdbc_round_trip_in_date_ranges(spark, small_dir):
    silver = to_silver(spark.read.parquet(f"{small_dir}/transfers.parquet"))
    store = _derby()
    store.overwrite(silver, "silver")
    back = store.read(spark, "silver", schema=SILVER)
    assert back.rdd.getNumPartitions() == 4
    assert back.where(F.col("date").isNull()).count() == silver.where(F.col("date").isNull()).count()
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, silver.collect()), key=str)


def test_jdbc_overwrite_replaces_rows(spark, small_dir):
    store = _derby()
    store.overwrite(spark.createDataFrame([("x", "y", 1)], "a string, b string, c int"), "gold")
    gold = top_counterparty(to_silver(spark.read.parquet(f"{small_dir}/transfers.parquet")))
    store.overwrite(gold, "gold")
    back = store.read(spark, "gold", schema=GOLD)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, gold.collect()), key=str)


def test_command_line_report(spark, small_dir, run_dir):
    from ledgerflow.__main__ import main

    out = os.path.join(run_dir, "report")
    assert main(["report", "contract_report", "--data", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).first().n_rows == spark.read.parquet(f"{small_dir}/transfers.parquet").count()


def test_jdbc_read_by_predicates_covers_every_row_once(spark, small_dir):
    silver = to_silver(spark.read.parquet(f"{small_dir}/transfers.parquet"))
    store = JdbcStore(
        url=f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true",
        tables={"silver": "silver"},
        options={"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"},
        predicates={
            "silver": [
                '"amount" < 0',
                '"amount" >= 0 AND "amount" < 100',
                '"amount" >= 100',
                '"amount" IS NULL',
            ]
        },
    )
    store.overwrite(silver, "silver")
    back = store.read(spark, "silver", schema=SILVER)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, silver.collect()), key=str)
