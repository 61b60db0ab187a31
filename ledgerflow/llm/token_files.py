"""Token ids on disk: range-coded blocks that decode in parallel.

Documents are tokenized in ascending doc_id order and written as Parquet files whose rows
are segments.  A segment holds one frequency table and the blocks that share it.  A block
holds whole documents, coded by a static range asymmetric numeral system (Duda, 2013) with
many interleaved lanes, so that numpy codes a whole row of ids per step.  Blocks are
independent of each other; long ones carry checkpoints from which decoding can also start,
and each has a checksum that is tested before it is decoded.

Parquet is the container because Spark then commits, retries and splits the files on any
storage.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import WORDS, BytePairCodec, TokenizerFile, default_tokenizer
from ledgerflow.llm.pieces import ID_TYPE, PieceEncoder
from ledgerflow.llm.spans import text_blocks
from ledgerflow.session import scratch_path

END_ID = 2
LANES = 2048
BLOCK_IDS = 1 << 19
SEGMENT_IDS = 1 << 22
CHECKPOINT_STEPS = 128
SCALE = 20
LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE)

BLOCK_TYPE = (
    "struct<doc_ids: array<bigint>, sizes: array<bigint>, start: bigint, lanes: binary, words: binary, "
    "checkpoints: array<struct<step: int, word: bigint, lanes: binary>>, crc32: bigint>"
)
SEGMENT_SCHEMA = f"shard int, n_ids long, symbols binary, frequencies binary, blocks array<{BLOCK_TYPE}>"


class FrequencyTable:
    """Frequencies of the ids in use, scaled to add up to 2**SCALE with none at zero."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self.symbols, self.frequencies = symbols, frequencies
        self.frequency = np.zeros(int(symbols.max(initial=0)) + 1, dtype=np.uint64)
        self.frequency[symbols] = frequencies
        self.below = np.cumsum(self.frequency) - self.frequency

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        if len(symbols) > 1 << (SCALE - 1):
            raise ValueError(f"{len(symbols)} different ids do not fit a table of 2**{SCALE} slots")
        room = (1 << SCALE) - len(symbols)
        frequencies = 1 + counts[symbols] * room // max(1, len(ids))
        if len(symbols):
            frequencies[np.argmax(frequencies)] += (1 << SCALE) - frequencies.sum()
        return cls(symbols.astype(ID_TYPE), frequencies.astype(ID_TYPE))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> dict:
    """Code ids from the last row of lanes to the first, so that decoding runs forwards."""
    width = int(np.clip(len(ids) // CHECKPOINT_STEPS, 1, LANES))
    state = np.full(width, LOW, dtype=np.uint64)
    words: list[np.ndarray] = []
    checkpoints, written = [], 0
    for step in range(-(-len(ids) // width) - 1, -1, -1):
        row = ids[step * width : (step + 1) * width]
        frequency, lanes = table.frequency[row], state[: len(row)]
        full = lanes >= (frequency << np.uint64(63 - SCALE))
        words.append(lanes[full].astype(ID_TYPE))
        written += len(words[-1])
        lanes = np.where(full, lanes >> _WORD, lanes)
        quotient = lanes // frequency
        state[: len(row)] = (quotient << _SCALE) + (lanes - quotient * frequency) + table.below[row]
        if step and step % CHECKPOINT_STEPS == 0:
            checkpoints.append((step, written, state.tobytes()))
    packed = np.concatenate(words[::-1]).tobytes() if words else b""
    return {
        "lanes": state.tobytes(),
        "words": packed,
        "checkpoints": [{"step": s, "word": written - w, "lanes": lanes} for s, w, lanes in reversed(checkpoints)],
        "crc32": zlib.crc32(packed, zlib.crc32(state.tobytes())),
    }


def decode_block(block: dict, count: int, table: FrequencyTable, slots: np.ndarray, checkpoint: int | None = None) -> np.ndarray:
    """The ids of a block, or those from one of its checkpoints on.

    ``slots`` maps every slot of the table to its id.
    """
    if zlib.crc32(block["words"], zlib.crc32(block["lanes"])) != block["crc32"]:
        raise ValueError("a block of token ids does not match its checksum")
    words = np.frombuffer(block["words"], dtype=ID_TYPE)
    begin = {"step": 0, "word": 0, "lanes": block["lanes"]} if checkpoint is None else block["checkpoints"][checkpoint]
    state, at = np.frombuffer(begin["lanes"], dtype=np.uint64).copy(), begin["word"]
    width = len(state)
    ids = np.empty(count - begin["step"] * width, dtype=ID_TYPE)
    for place in range(0, len(ids), width):
        lanes = state[: len(ids) - place]
        slot = lanes & np.uint64((1 << SCALE) - 1)
        row = slots[slot]
        ids[place : place + width] = row
        lanes = table.frequency[row] * (lanes >> _SCALE) + slot - table.below[row]
        empty = np.flatnonzero(lanes < LOW)
        lanes[empty] = (lanes[empty] << _WORD) | words[at : at + len(empty)]
        at += len(empty)
        state[: len(lanes)] = lanes
    return ids


_ENCODERS: dict[str, PieceEncoder] = {}


def _fast_encoder(tokenizer: TokenizerFile) -> PieceEncoder:
    """The vocabulary of a tokenizer file behind the faster tiktoken library; the ids are the same."""
    if tokenizer.key not in _ENCODERS:
        spec = tokenizer.content.value
        codec = BytePairCodec(spec)
        by_rank = sorted(codec.ids, key=lambda t: codec.halves.get(codec.ids[t], (0, 0, -1))[2])
        ranks = {token: rank for rank, token in enumerate(by_rank)}
        id_of = np.array([codec.ids[token] for token in by_rank] + list(codec.special.values()), dtype=ID_TYPE)
        special = {text: len(ranks) + i for i, text in enumerate(json_special(spec))}
        library = tiktoken.Encoding("file", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=special)
        _ENCODERS[tokenizer.key] = PieceEncoder(
            lambda text: id_of[library.encode(text, allowed_special="all")].tobytes()
        )
    return _ENCODERS[tokenizer.key]


def json_special(spec: bytes) -> list[str]:
    return [x["content"] for x in json.loads(spec).get("added_tokens", [])]


def _segment(shard: int, start: int, doc_ids: list[int], packed: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(packed), dtype=ID_TYPE)
    sizes = np.array([len(x) // 4 for x in packed], dtype=np.int64)
    table = FrequencyTable.of(ids)
    ends = np.cumsum(sizes)
    blocks, row, at = [], 0, 0
    while row < len(sizes):
        last = min(len(sizes), int(np.searchsorted(ends, at + BLOCK_IDS)) + 1)
        end = int(ends[last - 1])
        blocks.append(
            {"doc_ids": doc_ids[row:last], "sizes": sizes[row:last].tolist(), "start": start + at}
            | encode_block(ids[at:end], table)
        )
        row, at = last, end
    return {
        "shard": shard,
        "n_ids": len(ids),
        "symbols": table.symbols.tobytes(),
        "frequencies": table.frequencies.tobytes(),
        "blocks": blocks,
    }


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Tokenize every whole text, end it with ``end_id`` and write the ids in ascending doc_id order to ``path``.

    A NULL text has only the end id.  Rows that share a doc_id are written side by side; rows
    without one come first.
    """
    tokenizer = TokenizerFile(documents.sparkSession, tokenizer_path)
    end = np.array([end_id], dtype=ID_TYPE).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(_ARROW_SEGMENT)
        encoder, shard = _fast_encoder(tokenizer), TaskContext.get().partitionId()
        doc_ids, packed, waiting, start = [], [], 0, 0
        for batch in batches:
            for first, last, _ in text_blocks(batch.column(1)):
                part = batch.slice(first, last - first)
                doc_ids += part.column(0).to_pylist()
                packed += (new := [encoder.pack(x or "") + end for x in part.column(1).to_pylist()])
                waiting += sum(map(len, new)) // 4
                if waiting >= SEGMENT_IDS:
                    yield pa.RecordBatch.from_pylist([_segment(shard, start, doc_ids, packed)], schema)
                    doc_ids, packed, waiting, start = [], [], 0, start + waiting
        if doc_ids:
            yield pa.RecordBatch.from_pylist([_segment(shard, start, doc_ids, packed)], schema)

    ordered = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path)


_ARROW_BLOCK = pa.struct(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("sizes", pa.list_(pa.int64())),
        ("start", pa.int64()),
        ("lanes", pa.binary()),
        ("words", pa.binary()),
        ("checkpoints", pa.list_(pa.struct([("step", pa.int32()), ("word", pa.int64()), ("lanes", pa.binary())]))),
        ("crc32", pa.int64()),
    ]
)
_ARROW_SEGMENT = [
    ("shard", pa.int32()),
    ("n_ids", pa.int64()),
    ("symbols", pa.binary()),
    ("frequencies", pa.binary()),
    ("blocks", pa.list_(_ARROW_BLOCK)),
]


def decoded_documents(segments: DataFrame) -> DataFrame:
    """Per document: shard, doc_id, its first id's place in the shard and its packed ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in range(batch.num_rows):
                row = batch.slice(segment, 1).to_pylist()[0]
                table = FrequencyTable(*(np.frombuffer(row[x], dtype=ID_TYPE) for x in ("symbols", "frequencies")))
                slots = np.repeat(table.symbols, table.frequencies)
                for block in row["blocks"]:
                    sizes = np.array(block["sizes"], dtype=np.int64)
                    ids = decode_block(block, int(sizes.sum()), table, slots)
                    ends = np.cumsum(sizes)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([row["shard"]] * len(sizes), pa.int32()),
                            pa.array(block["doc_ids"], pa.int64()),
                            pa.array(block["start"] + ends - sizes),
                            pa.array([ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary()),
                        ],
                        ["shard", "doc_id", "start", "ids"],
                    )

    return segments.mapInArrow(decode, "shard int, doc_id long, start long, ids binary")


def with_global_start(documents: DataFrame, segments: DataFrame) -> DataFrame:
    """Turn places in a shard into places in the whole corpus, by the ids in all shards before."""
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))  # one row per file
    shards = shards.select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return documents.join(shards, "shard").withColumn("start", F.col("start") + F.col("before")).drop("shard", "before")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: doc_id, ``start`` (ids of all documents before it) and its packed ``ids``."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    return with_global_start(decoded_documents(segments), segments)


def token_file_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the documents' token files to the shared scratch folder, read them back and sum up each document."""
    path = scratch_path(documents.sparkSession, "token-files")
    write_token_files(documents, tokenizer_path, path)
    segments = documents.sparkSession.read.schema(SEGMENT_SCHEMA).parquet(path)
    digests = decoded_documents(segments).select(  # before the join, which then moves no ids
        "shard",
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return with_global_start(digests, segments)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the token files of all documents."""
    return token_file_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
