"""Comparing a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("transfers", "ledger_lines", "ledger_deliveries", "delivery_checksums", "pair_amounts")


def duckdb_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return ("nan",) if math.isnan(f) else ("n", f)
    if isinstance(v, dt.datetime):
        return ("t", v.astimezone(dt.UTC).replace(tzinfo=None) if v.tzinfo else v)
    return ("v", v)


def _sort_key(row):
    return tuple((x[0], str(x[1:])) for x in row)


def _close(a, b) -> bool:
    if a[0] == "n" and b[0] == "n":
        return a[1] == b[1] or abs(a[1] - b[1]) <= 1e-9 * max(1.0, abs(a[1]), abs(b[1]))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    cols, expected = duckdb_result(data_dir, sql)
    assert list(spark_df.columns) == cols
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected)
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    for a, b in zip(g, e):
        assert all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
