"""Remove every passage of 50 bytes or more that an earlier document already holds.

The corpus is parsed as in prefix-free parsing (Boucher et al., 2019): a rolling hash
picks trigger strings, and the triggers cut texts into overlapping phrases that come out
the same wherever the same text stands.  Here the trigger of a 50-byte window is its
24-byte substring with the smallest hash, and a phrase is a run of windows with the same
trigger, so every repeated window lies in phrases with one trigger, and no repeat is missed.

1. Texts are stored in chunks, each with the triggers it uses.
2. Triggers are counted, spread over ranges of their hash.  Only phrases whose trigger
   stands in two documents can repeat; in varied text that is a small part.
3. Those phrases form a dictionary per range.  Its suffixes are sorted by their first 50
   bytes (in hash order, which puts equal ones side by side as any order would), and each
   run of equal ones gets the smallest document that holds it.
4. Every chunk takes back, per phrase, which windows stand in an earlier document, and
   cuts the bytes they cover.

What travels is packed per chunk and range, so a passage shared by many documents of a
chunk is sent once, and no task sees more than its range of triggers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.groups import sorted_groups, together
from ledgerflow.llm.spans import TextBlock, span_hashes, text_blocks
from ledgerflow.session import materialize, scratch_path

WINDOW = 50
TRIGGER = 24
CHUNK_BYTES = 2 << 20
#: Ranges of triggers per shuffle partition; a task works on one range at a time.
RANGES = 4
NO_ID = 2**63 - 1
CHUNK_SCHEMA = "chunk long, part int, doc_ids binary, sizes binary, data binary"
_CHUNK = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), *((x, pa.binary()) for x in ("doc_ids", "sizes", "data"))])


class Parse:
    """The phrases of a chunk: hash of the trigger, first byte, number of windows and text each."""

    def __init__(self, block: TextBlock):
        self.block = block
        self.sums = block.running_hash()
        count = len(block.data) - WINDOW + 1
        if count < 1:
            self.trigger = np.zeros(0, dtype=np.uint64)
            self.start = self.windows = self.text = np.zeros(0, dtype=np.int64)
            return
        at = np.arange(len(block.data) - TRIGGER + 1)
        lowest = span_hashes(self.sums, at, at + TRIGGER)
        span, reach = 1, WINDOW - TRIGGER + 1
        while span * 2 <= reach:
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        lowest = np.minimum(lowest[:count], lowest[reach - span : reach - span + count])
        edges = np.zeros(len(block.data) + 1, dtype=np.int64)
        sizes = np.diff(block.offsets)
        np.add.at(edges, np.maximum(block.offsets[1:] - WINDOW + 1, block.offsets[:-1]), 1)
        np.subtract.at(edges, block.offsets[1:], 1)
        inside = np.cumsum(edges[:count]) == 0  # windows that do not run into the next text
        begins = np.ones(count, dtype=bool)
        begins[1:] = (lowest[1:] != lowest[:-1]) | ~inside[:-1]
        heads = block.offsets[:-1][(sizes > 0) & (block.offsets[:-1] < count)]
        begins[heads] = True
        self.start = np.flatnonzero(begins & inside)
        total = np.concatenate(([0], np.cumsum(inside)))
        self.windows = np.diff(total[np.append(self.start, count)])
        self.trigger = lowest[self.start]
        self.text = np.searchsorted(block.offsets, self.start, side="right") - 1

    def routes(self, ranges: int) -> np.ndarray:
        """Each phrase's range and trigger as one number: range in the upper half, 32 bits of the hash below."""
        part = (self.trigger >> np.uint64(32)) % np.uint64(ranges)
        return (part << np.uint64(32)) | (self.trigger & np.uint64(2**32 - 1))


def _pack(values: np.ndarray) -> bytes:
    """Length and zstd-compressed bytes."""
    raw = values.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), dtype=kind)


def _by_range(routes: np.ndarray, ranges: int) -> Iterator[tuple[int, int, int]]:
    """(range, first, last) of sorted routes, for the ranges that occur."""
    bounds = np.searchsorted(routes, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32))
    return ((r, a, b) for r, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())) if a < b)


def _used_triggers(parse: Parse, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct routes of a chunk, and whether each stands in two of its texts."""
    routes = parse.routes(ranges)
    order = np.argsort(routes, kind="stable")
    routes, text = routes[order], parse.text[order]
    first = np.flatnonzero(np.append(True, routes[1:] != routes[:-1])[: len(routes)])
    if not len(first):
        return routes, np.zeros(0, dtype=bool)
    return routes[first], text[first] != text[np.append(first[1:], len(text)) - 1]


def _chunks(documents: DataFrame, ranges: int) -> DataFrame:
    """Per chunk a row with its texts (part -1), and a row per range with the triggers it uses."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            for start, end, block in text_blocks(batch.column(1), CHUNK_BYTES):
                chunk += 1
                rows = [(chunk, -1, ids[start:end].tobytes(), np.diff(block.offsets).tobytes(), _pack(block.data))]
                routes, several = _used_triggers(Parse(block), ranges)
                short = routes.astype(np.uint32)
                for part, a, b in _by_range(routes, ranges):
                    rows.append((chunk, part, None, np.packbits(several[a:b]).tobytes(), short[a:b].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _CHUNK)], schema=_CHUNK)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, CHUNK_SCHEMA)


def _shared_triggers(chunks: DataFrame) -> DataFrame:
    """Answer every chunk and range with one bit per trigger: does it stand in two documents?"""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "part"):
            used = [np.frombuffer(x, dtype=np.uint32) for x in group.column("data").to_pylist()]
            several = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(u)) for x, u in zip(group.column("sizes").to_pylist(), used)]
            together_ = np.sort(np.concatenate([*used, *(u[s == 1] for u, s in zip(used, several))]))
            shared = np.unique(together_[1:][together_[1:] == together_[:-1]])
            bits = [np.packbits(np.isin(u, shared, assume_unique=True)).tobytes() for u in used]
            yield pa.RecordBatch.from_arrays(
                [group.column("chunk").combine_chunks(), group.column("part").combine_chunks(), pa.array(bits, pa.binary())],
                ["chunk", "part", "bits"],
            )

    used = chunks.where("part >= 0").select("chunk", "part", "sizes", "data")
    return together(used, "part").mapInArrow(count, "chunk long, part int, bits binary")


class Shared:
    """The phrases of a stored chunk whose triggers are shared, and the distinct ones among them, by range."""

    def __init__(self, texts: dict, answers: pa.Table, ranges: int):
        self.doc_ids = np.frombuffer(texts["doc_ids"], dtype=np.int64)
        offsets = np.concatenate(([0], np.cumsum(np.frombuffer(texts["sizes"], dtype=np.int64))))
        self.parse = parse = Parse(TextBlock(_unpack(texts["data"], "u1"), offsets))
        routes, _ = _used_triggers(parse, ranges)
        bits = dict(zip(answers.column("part").to_pylist(), answers.column("bits").to_pylist()))
        shared = np.zeros(len(routes), dtype=bool)
        for part, a, b in _by_range(routes, ranges):
            shared[a:b] = np.unpackbits(np.frombuffer(bits[part], np.uint8), count=b - a)
        own = parse.routes(ranges)
        self.phrases = np.flatnonzero(shared[np.searchsorted(routes, own)]) if len(own) else np.zeros(0, dtype=np.int64)
        start, windows = parse.start[self.phrases], parse.windows[self.phrases]
        text_hash = span_hashes(parse.sums, start, start + windows + WINDOW - 1)
        doc_ids = self.doc_ids[parse.text[self.phrases]]
        route = own[self.phrases]
        order = np.lexsort((doc_ids, text_hash, route))
        same = (text_hash[order][1:] == text_hash[order][:-1]) & (route[order][1:] == route[order][:-1])
        begins = np.append(True, ~same)[: len(order)]
        self.entry = np.empty(len(order), dtype=np.int64)  # of each phrase, its distinct phrase
        self.entry[order] = np.cumsum(begins) - 1
        self.first = order[begins]  # of each distinct phrase, the occurrence in the smallest document
        self.routes, self.first_ids = route[self.first], doc_ids[self.first]
        self.start, self.windows, self.ids = start, windows, doc_ids


def _dictionary(chunks: DataFrame, answers: DataFrame, ranges: int) -> DataFrame:
    """Send every chunk's distinct shared phrases to their range."""
    schema = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), *((x, pa.binary()) for x in ("windows", "first_ids", "data"))])

    def send(texts: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        for row in texts.to_pylist():
            found = Shared(row, answers, ranges)
            data = found.parse.block.data
            for part, a, b in _by_range(found.routes, ranges):
                at = found.first[a:b]
                sizes = found.windows[at] + WINDOW - 1
                place = np.repeat(found.start[at] - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
                rows.append(
                    (row["chunk"], part, _pack(found.windows[at].astype(np.int32)), _pack(found.first_ids[a:b]), _pack(data[place]))
                )
        return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows) if rows else [[]] * 5, schema)], schema=schema)

    texts = chunks.where("part = -1").groupBy("chunk")
    kinds = "chunk long, part int, windows binary, first_ids binary, data binary"
    return texts.cogroup(answers.groupBy("chunk")).applyInArrow(send, kinds)


def _earlier_windows(dictionary: DataFrame) -> DataFrame:
    """Answer every chunk and range with one bit per window of its phrases: does an earlier document hold it?"""

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "part"):
            windows = [_unpack(x, "i4").astype(np.int64) for x in group.column("windows").to_pylist()]
            first_ids = np.concatenate([_unpack(x, "i8") for x in group.column("first_ids").to_pylist()])
            data = np.concatenate([_unpack(x, "u1") for x in group.column("data").to_pylist()])
            counts = np.concatenate(windows)
            sizes = counts + WINDOW - 1
            start = np.cumsum(sizes) - sizes
            sums = TextBlock(data, np.array([0, len(data)])).running_hash()
            _, first, entry = np.unique(span_hashes(sums, start, start + sizes), return_index=True, return_inverse=True)
            smallest = np.full(len(first), NO_ID)
            np.minimum.at(smallest, entry, first_ids)

            # Suffixes of the distinct phrases, as deep as a window.
            own = counts[first]
            before = np.cumsum(own) - own
            at = np.repeat(start[first] - before, own) + np.arange(int(own.sum()))
            suffix = span_hashes(sums, at, at + WINDOW)
            rank = np.argsort(suffix)
            begins = np.append(True, suffix[rank][1:] != suffix[rank][:-1])
            holder = np.minimum.reduceat(np.repeat(smallest, own)[rank], np.flatnonzero(begins))
            earliest = np.empty(len(rank), dtype=np.int64)
            earliest[rank] = holder[np.cumsum(begins) - 1]

            done, bits = 0, []
            for mine in windows:
                rows = slice(done, done + len(mine))
                shift = before[entry[rows]] - (np.cumsum(mine) - mine)
                place = np.repeat(shift, mine) + np.arange(int(mine.sum()))
                bits.append(np.packbits(earliest[place] < np.repeat(first_ids[rows], mine)).tobytes())
                done += len(mine)
            yield pa.RecordBatch.from_arrays(
                [group.column("chunk").combine_chunks(), group.column("part").combine_chunks(), pa.array(bits, pa.binary())],
                ["chunk", "part", "earlier"],
            )

    return together(dictionary, "part").mapInArrow(order, "chunk long, part int, earlier binary")


def _cut(texts: dict, answers: pa.Table, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Doc ids, offsets and bytes of a chunk, and which bytes an earlier document covers."""
    found = Shared(texts, answers, ranges)
    earlier = dict(zip(answers.column("part").to_pylist(), answers.column("earlier").to_pylist()))
    own = found.windows[found.first]
    before = np.concatenate(([0], np.cumsum(own)))
    known = np.zeros(before[-1], dtype=bool)
    for part, a, b in _by_range(found.routes, ranges):
        known[before[a] : before[b]] = np.unpackbits(np.frombuffer(earlier[part], np.uint8), count=int(before[b] - before[a]))
    windows = found.windows
    step = np.arange(int(windows.sum()))
    ahead = np.cumsum(windows) - windows
    held = known[np.repeat(before[found.entry] - ahead, windows) + step]
    held |= np.repeat(found.ids > found.first_ids[found.entry], windows)  # repeats within the chunk
    at = (np.repeat(found.start - ahead, windows) + step)[held]
    data = found.parse.block.data
    edges = np.bincount(at, minlength=len(data) + 1) - np.bincount(at + WINDOW, minlength=len(data) + 1)
    return found.doc_ids, found.parse.block.offsets, data, np.cumsum(edges[:-1]) > 0


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, ``kept`` (the remaining bytes), and ``starts`` and ``ends`` of the removed runs.

    Texts are taken as UTF-8 bytes, NULL as empty.  A byte goes if it is covered by a 50-byte
    string that also starts in a document with a smaller doc_id, judged on the texts as given;
    repeats inside one document, or among rows that share a doc_id, stay.  Documents without
    a doc_id count as the last and come back with a NULL id.
    """
    spark = documents.sparkSession
    ranges = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = scratch_path(spark, "repeats")
    chunks = materialize(_chunks(documents, ranges), f"{folder}/chunks")
    shared = materialize(_shared_triggers(chunks), f"{folder}/shared")
    earlier = materialize(_earlier_windows(_dictionary(chunks, shared, ranges)), f"{folder}/earlier")
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))]
    )

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        for row in texts.to_pylist():
            doc_ids, offsets, data, removed = _cut(row, answers, ranges)
            for doc_id, a, b in zip(doc_ids.tolist(), offsets.tolist(), offsets[1:].tolist()):
                gone = np.zeros(b - a + 2, dtype=np.int8)
                gone[1:-1] = removed[a:b]
                turns = np.flatnonzero(np.diff(gone))
                kept = data[a:b][~removed[a:b]].tobytes()
                rows.append((None if doc_id == NO_ID else doc_id, b - a, kept, turns[::2], turns[1::2]))
        return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows) if rows else [[]] * 5, schema)], schema=schema)

    answers = shared.join(earlier, ["chunk", "part"], "left")
    texts = chunks.where("part = -1").groupBy("chunk")
    kinds = "doc_id long, n_bytes long, kept binary, starts array<long>, ends array<long>"
    return texts.cogroup(answers.groupBy("chunk")).applyInArrow(cut, kinds)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of what is left."""
    lengths = F.zip_with("starts", "ends", lambda a, b: b - a)
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, x: total + x).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
