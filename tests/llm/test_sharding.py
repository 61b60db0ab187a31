"""Shards on a ring: balance, gapless slots, few moves and odd rows."""

from __future__ import annotations

import collections
import zlib

import numpy as np
import pytest

from ledgerflow.llm import sharding

SCHEMA = "doc_id long, text string, shard string, row int, place int, position string"


def _placed(spark, ids, **options):
    rows = spark.createDataFrame([(i, f"text {i}", "own", 1, 2, "x") for i in ids], SCHEMA).repartition(3)
    return sharding.shard_rows(rows, **options).collect()


def _assert_gapless(rows):
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    return {shard: len(found) for shard, found in slots.items()}


@pytest.mark.parametrize("n_rows", [1, 7, 500, 1003])
def test_shards_differ_by_one_row_at_most(spark, n_rows):
    rows = _placed(spark, range(n_rows), shards=8)
    counts = _assert_gapless(rows)
    assert sorted(r.doc_id for r in rows) == list(range(n_rows))
    assert {r.text for r in rows} == {f"text {i}" for i in range(n_rows)}
    assert max(counts.values()) - min(counts.get(s, 0) for s in range(8)) <= 1


def test_rows_without_an_id_or_with_the_same_one_are_spread(spark):
    rows = _placed(spark, [None] * 300 + [5] * 300 + list(range(300)), shards=4)
    assert _assert_gapless(rows) == {s: 225 for s in range(4)}


def test_slack_bounds_every_shard_and_few_rows_move(spark):
    before = {r.doc_id: r.shard for r in _placed(spark, range(3000), shards=8, slack_percent=15)}
    after = {r.doc_id: r.shard for r in _placed(spark, range(3000), shards=9, slack_percent=15)}
    assert max(collections.Counter(before.values()).values()) <= 3000 * 1.15 / 8 + 1
    assert max(collections.Counter(after.values()).values()) <= 3000 * 1.15 / 9 + 1
    assert sum(before[i] != after[i] for i in before) < 0.25 * len(before)


def test_rows_go_clockwise_to_the_next_shard_with_room():
    # Arcs end at points of shards 0, 1, 0, 2; the last arc goes on to the first point.
    counts, owners = np.array([5, 1, 2, 0, 1]), np.array([0, 1, 0, 2])
    found = sharding.fill_ring(counts, owners, np.array([3, 3, 3])).to_dict("list")
    assert found == {"arc": [0, 0, 1, 2, 4], "until": [3, 5, 1, 2, 1], "shard": [0, 1, 1, 2, 2], "shift": [0, -3, 2, 0, 2]}


def test_document_shards_describe_whole_texts(spark, run_dir):
    texts = {1: "añb", 2: None, 3: "", 4: "x" * 100_000}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    documents.write.parquet(f"{run_dir}/documents.parquet")
    rows = {r.doc_id: r for r in sharding.document_shards(spark, run_dir).collect()}
    for i, text in texts.items():
        data = (text or "").encode()
        assert (rows[i]["size"], rows[i].text_crc32, rows[i].law) == (len(data) + 1, zlib.crc32(data), "rows")
    documents.limit(0).write.parquet(f"{run_dir}/none/documents.parquet")
    assert sharding.document_shards(spark, f"{run_dir}/none").collect() == []
