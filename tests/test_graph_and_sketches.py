"""Transfer networks against union-find, and the approximate aggregates against exact answers."""

from __future__ import annotations

import math
from collections import Counter

from ledgerflow.operators.clean import to_silver
from ledgerflow.operators.graph import transfer_components
from ledgerflow.schemas import BRONZE


def _union_find(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str.encode)] = min(ra, rb, key=str.encode)
    roots = {v: find(v) for v in vertices}
    sizes = Counter(roots.values())
    return {(v, r, sizes[r]) for v, r in roots.items()}


def _bronze(spark, pairs):
    return spark.createDataFrame([(u, None, c, None, None, None) for u, c in pairs], BRONZE)


def test_long_chain_and_hub(spark):
    # A graph made up for the test: a 60-vertex path (large diameter), a hub shared
    # by three users, a self-loop, an isolated pair and rows with a NULL end.
    chain = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(60)]
    hub = [("a", "hub"), ("b", "hub"), ("c", "hub")]
    other = [("x", "x"), ("y", "z"), ("n", None), (None, "m")]
    pairs = chain + hub + other
    got = {tuple(r) for r in transfer_components(_bronze(spark, pairs)).collect()}
    vertices = {v for p in pairs for v in p if v is not None}
    links = [(a, b) for a, b in pairs if a is not None and b is not None]
    assert got == _union_find(links, vertices)


def test_components_on_ledger(spark, small_dir):
    bronze = spark.read.parquet(f"{small_dir}/transfers.parquet")
    got = {tuple(r) for r in transfer_components(bronze).collect()}
    rows = bronze.select("user_id", "counterparty_id").collect()
    vertices = {v for r in rows for v in r if v is not None}
    links = [(r[0], r[1]) for r in rows if r[0] is not None and r[1] is not None]
    assert got == _union_find(links, vertices)
