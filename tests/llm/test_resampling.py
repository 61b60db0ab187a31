"""Importance resampling against a plain version that hashes one feature at a time."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from ledgerflow.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, weight int, place string, buckets int"


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _buckets(text):
    words = _words(text)
    return [zlib.crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def _plain(documents, target):
    corpus = collections.Counter(b for _, t in documents for b in _buckets(t))
    wanted = collections.Counter(b for t in target for b in _buckets(t))
    big, small = sum(corpus.values()) + 10_000.0, sum(wanted.values()) + 10_000.0
    rows = []
    for i, text in documents:
        found = _buckets(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * big / ((corpus[b] + 1) * small))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    drawn = sorted((r for r, (_, t) in zip(rows, documents) if len(_words(t)) >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(drawn[: 5 * len(drawn) // 100], start=1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


def _frame(spark, documents):
    return spark.createDataFrame([(i, t, "s", 1, "p", 0) for i, t in documents], SCHEMA).repartition(3)


def _found(spark, documents, target):
    target = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    rows = resampling.resample(_frame(spark, documents), target).collect()
    return sorted(map(tuple, rows), key=str)


def test_equals_plain_version(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcXYZé9", k=draw.randint(1, 6))) for _ in range(200)]

    def prose(n):
        return "".join(draw.choice(words) + draw.choice([" ", " ", ", ", "\n", "--"]) for _ in range(n))

    texts = [prose(draw.randint(0, 60)) for _ in range(150)] + [prose(3000), None, "", " .,", "one", "Two w ords", "日本語 " * 30, "z" * 5000]
    documents = [*enumerate(texts), (900, texts[3]), (900, texts[3])]
    target = [prose(50), None, "", texts[5]]
    assert _found(spark, documents, target) == _plain(documents, target)
    assert _found(spark, documents, []) == _plain(documents, [])


def test_long_texts_are_hashed_in_chunks(monkeypatch, spark):
    documents = [(i, " ".join(f"w{i}x{k % 40}" for k in range(n))) for i, n in enumerate([0, 1, 2, 3, 50, 7])]
    monkeypatch.setattr(resampling, "CHUNK_WORDS", 4)
    column = _frame(spark, documents).coalesce(1).orderBy("doc_id").toArrow().column("text").combine_chunks()
    ((_, _, block),) = resampling.text_blocks(column)
    buckets, n_features, n_words = resampling.bucket_features(block)
    assert n_words.tolist() == [0, 1, 2, 3, 50, 7]
    parts = np.split(buckets, np.cumsum(n_features)[:-1])
    assert [sorted(p.tolist()) for p in parts] == [sorted(_buckets(t)) for _, t in documents]


def test_rows_without_an_id_are_never_drawn(spark):
    text = " ".join(map(str, range(30)))
    rows = resampling.resample(_frame(spark, [(None, text)] * 40 + [(i, text) for i in range(40)]), _frame(spark, [(1, text)]))
    rows = rows.collect()
    assert len(rows) == 80 and sum(r["rank"] is not None for r in rows) == 2
    assert all(r.score is None and r["rank"] is None for r in rows if r.doc_id is None)


@pytest.mark.parametrize("target", [[], ["some text"]])
def test_empty_table(spark, target):
    assert _found(spark, [], target) == []
