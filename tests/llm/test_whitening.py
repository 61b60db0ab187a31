"""Whitening against numpy's own covariance, with repeated, missing and broken vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, n string, x int"


def _frame(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 0, "n", 1) for i, v in vectors]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_equals_numpy_on_distinct_vectors(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)) + 900  # far from zero: centring must come first
    vectors = [*enumerate(base), *((1000 + i, base[7]) for i in range(200))]
    broken = [(5000, None), (5001, [1, 2, None, 4, 5, 6]), (5002, [math.nan] * 6), (5003, [math.inf] * 6), (5004, []), (5005, [1.0])]
    rows = {r.vec_id: r for r in whitening.whiten(_frame(spark, vectors + broken)).collect()}
    assert sorted(rows) == sorted(i for i, _ in vectors)

    x = np.floor(base.astype(np.float32).astype(float) * 256)
    assert len(np.unique(x, axis=0)) == 400
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ axes / np.sqrt(variances))[:, ::-1][:, :4]
    found = np.array([rows[i].whitened for i in range(400)])
    signs = np.sign((found * expected).sum(axis=0))
    np.testing.assert_allclose(found, expected * signs, atol=1e-7)
    np.testing.assert_allclose(rows[0].explained, (variances / variances.sum())[::-1][:4], rtol=1e-9)
    assert rows[1003].whitened == rows[7].whitened
    assert {r.identity_error for r in rows.values()} == {rows[0].identity_error} and rows[0].identity_error < 1e-6
    sums = [int(s) for s in x.sum(axis=0)]
    for i in (0, 399):
        assert rows[i].deviation == sum((400 * int(c) - s) ** 2 for c, s in zip(x[i], sums))
        assert rows[i].n == 400


def test_sums_beyond_64_bits_stay_exact(spark):
    vectors = [(i, [float(i * 2**31), 3.0]) for i in range(2)]
    first, second = sorted(whitening.whiten(_frame(spark, vectors), components=1).collect())
    assert [abs(first.whitened[0]), first.whitened[0] + second.whitened[0]] == pytest.approx([1, 0])
    assert first.deviation is None  # (2**39) ** 2 doesn't fit


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, []), (2, [None])]])
def test_without_usable_vectors_there_are_no_rows(spark, vectors):
    assert whitening.whiten(_frame(spark, vectors)).collect() == []


def test_directions_without_spread_are_zero(spark):
    (only,) = whitening.whiten(_frame(spark, [(1, [1, 2, 3])])).collect()
    assert (only.whitened, only.explained, only.identity_error, only.deviation) == ([0, 0, 0], [0, 0, 0], 1.0, 0)
    flat = whitening.whiten(_frame(spark, [(i, [i, 2 * i, 5]) for i in range(10)])).collect()
    assert all(abs(r.whitened[1]) == abs(r.whitened[2]) == 0 and r.explained[0] == pytest.approx(1) for r in flat)


def test_one_row_per_component(spark, run_dir):
    _frame(spark, [(i, [i % 3, i % 5]) for i in range(30)]).write.parquet(f"{run_dir}/embeddings.parquet")
    rows = whitening.whitened_embeddings(spark, run_dir).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in range(30) for c in (1, 2)]
    assert sum({r.component: r.explained for r in rows}.values()) == pytest.approx(1)
