"""Draw the documents that look most like a target text collection (importance resampling).

A document's features are its runs of one to three words, hashed into buckets (Xie, Santurkar, Ma
and Liang, 2023).  A bucket that is more frequent in the target than in the corpus adds to
a document's weight, one that is rarer takes away; random noise on top of the weights turns
the highest scores into a draw without replacement.

The hash is CRC-32, worked out for many features at once: the distinct features of a block of
texts are sorted by length, those of one length form a matrix of bytes, and all their checksums
move on together, column by column.  Buckets are stored per document, so that texts are
read and hashed only once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.ordering import numbered
from ledgerflow.llm.spans import LOWER, TextBlock, count_per_text, span_hashes, text_blocks
from ledgerflow.session import materialize, scratch_path

BUCKETS = 10_000
LONGEST_RUN = 3
#: Words whose features are worked out together.
CHUNK_WORDS = 150_000
#: Longer features are few of each length, so zlib takes them one by one.
LONGEST_IN_MATRIX = 128

_GAPS = np.ones(256, dtype=bool)
_GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


_CRC = _crc_table()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every span of ``data``, computed for all spans of one length together."""
    found = np.zeros(len(starts), dtype=np.uint32)
    lengths = ends - starts
    order = np.argsort(lengths, kind="stable")
    sizes, first = np.unique(lengths[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, first[1:])):
        if size > LONGEST_IN_MATRIX:
            found[rows] = [zlib.crc32(data[starts[i] : ends[i]]) for i in rows]
            continue
        columns = data[starts[rows] + np.arange(size)[:, None]]
        crc = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
        for column in columns:
            crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
        found[rows] = ~crc
    return found


def _spaced_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words in lower case with one space between them, and where each starts and ends there."""
    sizes = ends - starts
    to = np.cumsum(sizes + 1) - sizes - 1
    word_bytes = np.repeat(starts - to, sizes)
    places = np.arange(len(word_bytes)) + np.repeat(np.arange(len(sizes)), sizes)
    spaced = np.full(int(sizes.sum()) + len(sizes), 0x20, dtype=np.uint8)
    spaced[places] = LOWER[data[places + word_bytes]]
    return spaced, to, to + sizes


def bucket_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features of a block, text by text, and each text's number of features and of words.

    Features are told apart by 64-bit hashes before their checksums are taken.
    """
    starts, ends, first = block.words(_GAPS)
    last = np.repeat(first[1:], np.diff(first))  # per word, the first word of the next text
    buckets, counts = [np.zeros(0, dtype=np.uint16)], np.minimum(last - np.arange(len(last)), LONGEST_RUN)
    for at in range(0, len(starts), CHUNK_WORDS):
        until = min(at + CHUNK_WORDS, len(starts))
        ahead = min(until + LONGEST_RUN - 1, len(starts))
        spaced, begin, end = _spaced_words(block.data, starts[at:ahead], ends[at:ahead])
        begins = np.repeat(np.arange(until - at), counts[at:until])
        run = np.arange(len(begins)) - np.repeat(np.cumsum(counts[at:until]) - counts[at:until], counts[at:until])
        begin, end = begin[begins], end[begins + run]
        sums = TextBlock(spaced, np.array([0, len(spaced)])).running_hash()
        _, distinct, which = np.unique(span_hashes(sums, begin, end), return_index=True, return_inverse=True)
        crc = checksums(spaced, begin[distinct], end[distinct])
        buckets.append((crc % BUCKETS).astype(np.uint16)[which])
    return np.concatenate(buckets), count_per_text(first, counts), np.diff(first)


def text_features(texts: DataFrame) -> DataFrame:
    """Per row of ``texts`` (doc_id, text): doc_id, ``n_words`` and ``buckets``, its features' buckets as packed 16-bit integers.

    Words are runs of digits, letters a-z (A-Z lower-cased) and characters beyond ASCII.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in text_blocks(batch.column(1)):
                buckets, n_features, n_words = bucket_features(block)
                bounds = np.concatenate(([0], np.cumsum(n_features))) * buckets.itemsize
                packed = pa.Array.from_buffers(
                    pa.large_binary(), end - start, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(buckets)]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(n_words), packed.cast(pa.binary())],
                    ["doc_id", "n_words", "buckets"],
                )

    rows = texts.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(read, "doc_id long, n_words long, buckets binary")


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of a column without NULLs, and where each row's begin (and the last one's end)."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[column.offset : column.offset + len(column) + 1] // 2
    data = np.frombuffer(data or b"", dtype=np.uint16, count=offsets[-1])
    return data[offsets[0] :], offsets - offsets[0]


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch.column(0))[0], minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["bucket", "n"])

    parts = features.select("buckets").mapInArrow(count, "bucket int, n long")
    found = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # one row per bucket at most
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of how much more frequent it is in the target, rounded down.

    Every bucket counts as one feature more than it has, so that none is ever missing.
    """
    n_corpus, n_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1) * n_corpus / ((c + 1) * n_target) for c, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``least_words`` words, by their likeness to ``target``.

    Takes ``documents`` (doc_id, text) and ``target`` (text).  Returns per document doc_id,
    ``n_features``, ``weight``, ``score`` and ``rank``: 1 for the highest score, ties to the smaller
    doc_id, NULL for documents not drawn.  A NULL text has no features and a weight of 0.
    The noise depends on seed and doc_id alone, so rows that share both score alike and are drawn one by
    one; rows without a doc_id have no score and are never drawn.  An empty target or table is fine.
    """
    folder = scratch_path(documents.sparkSession, "resampling")
    features = materialize(text_features(documents), f"{folder}/features")
    wanted = text_features(target.select(F.lit(0).alias("doc_id"), "text"))
    gains = bucket_gains(bucket_counts(features), bucket_counts(wanted))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, bounds = _unpacked(batch.column(2))
            weights = pa.array(count_per_text(bounds, gains[buckets]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(np.diff(bounds).astype(np.int64)), weights], ["doc_id", "n_words", "n_features", "weight"]
            )

    weighed = features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(F.log(-F.log(even)) * -1000.0)
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise), f"{folder}/scored")

    in_draw = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    n_drawn = scored.where(in_draw).count() * percent // 100
    ranked = numbered(scored.where(in_draw), [F.col("score").desc(), F.col("doc_id")], folder)
    ranked = ranked.withColumn("rank", F.when(F.col("place") < n_drawn, F.col("place") + 1)).drop("place")
    others = scored.where(~in_draw).withColumn("rank", F.lit(None).cast("long"))
    return ranked.union(others).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with the 5 % drawn for their likeness to the benchmark texts ranked."""
    documents, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(documents, target)
