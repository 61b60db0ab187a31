"""Exact byte-pair encoding in linear time, and decoding through an offset table.

Merging pairs by rank takes many steps on a long word.  The backtracking encoder walks it
once: an Aho-Corasick automaton finds the longest token at every byte, and a token may
follow another only if the merges would have left exactly these two side by side.  When
no token fits, the last one gives way to its next shorter prefix.  A prefix of the word
has only one valid encoding, so a position that failed once is never tried again.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.memory import release_memory
from ledgerflow.llm.pieces import CACHE_PIECES, ID_TYPE, PieceEncoder
from ledgerflow.llm.spans import text_blocks

#: How byte-level pre-tokenizers cut text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = 1 << 62
DECODED_ROWS = 256


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take the letters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder for a byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, spec: bytes):
        spec = json.loads(spec)
        model, letters = spec["model"], byte_letters()
        tokens = {i: bytes(letters[x] for x in text) for text, i in model["vocab"].items()}
        self.ids = {token: i for i, token in tokens.items()}
        self.tokens = tokens
        self.sizes = {i: len(token) for i, token in tokens.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (bytes(map(letters.__getitem__, x)) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = self.ids[left + right]
            pair = self.ids[left], self.ids[right]
            if whole in self.halves or any(self.halves.get(x, (0, 0, -1))[2] > rank for x in pair):
                raise ValueError(f"merge {rank} makes a token twice or before its parts; such merges cannot be walked")
            self.rank[pair], self.halves[whole] = rank, (*pair, rank)
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.forget()

        self.special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        self.cut_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def forget(self) -> None:
        """Drop all that encoding has stored; the vocabulary stays."""
        self.edges: tuple[dict, dict] = ({}, {})
        self.shorter: dict[int, int | None] = {}
        self.pair_fits: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that stood at one edge of a token while it was merged, each with the rank that ended it."""
        pieces = self.edges[side].get(token)
        if pieces is None:
            pieces, at, ended = [(token, NEVER)], token, NEVER
            while at in self.halves:
                *halves, ended = self.halves[at]
                at = halves[side]
                pieces.append((at, ended))
            self.edges[side][token] = pieces
        return pieces

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the text of both tokens gives exactly these two.

        It does not if some pair across the border would have merged before one of its pieces
        was used up.  Among merges of one rank the leftmost comes first.
        """
        pair = left << 32 | right
        found = self.pair_fits.get(pair)
        if found is None:
            if len(self.pair_fits) >= CACHE_PIECES:
                self.pair_fits.clear()
            found, rank, starts = True, self.rank, self._edge(right, 0)
            for x, x_ended in self._edge(left, 1):
                for y, y_ended in starts:
                    merged = rank.get((x, y))
                    if merged is not None and merged < x_ended and merged <= y_ended:
                        found = False
            self.pair_fits[pair] = found
        return found

    def next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.shorter:
            text = self.tokens[token]
            self.shorter[token] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)
        return self.shorter[token]

    def encode_word(self, word: bytes) -> list[int]:
        if (whole := self.ids.get(word)) is not None and (whole in self.halves or len(word) == 1):
            if self.reaches(whole):
                return [whole]
        longest = [0] * len(word)
        for end, token in self.automaton.iter(word.decode("latin-1")):
            longest[end + 1 - self.sizes[token]] = token  # longer ones come later
        found: list[int] = []
        failed: set[int] = set()
        at, token = 0, longest[0]
        while at < len(word):
            while token is not None:
                end = at + self.sizes[token]
                if end not in failed and (not found or self.fits(found[-1], token)):
                    break
                token = self.next_shorter(token)
            if token is None:
                failed.add(at)
                token = found.pop()
                at -= self.sizes[token]
                token = self.next_shorter(token)
                continue
            found.append(token)
            at = end
            token = longest[at] if at < len(word) else None
        return found

    def reaches(self, token: int) -> bool:
        """Whether merging the token's own text gives the token."""
        return token not in self.halves or self.fits(*self.halves[token][:2]) is False

    def encode(self, text: str) -> bytes:
        """Packed token ids of a text; special tokens are recognised where their text stands."""
        found, at = [], 0
        for m in self.cut_special.finditer(text):
            found += map(self._word, WORDS.findall(text[at : m.start()]))
            found.append(np.array(self.special[m[0]], dtype=ID_TYPE).tobytes())
            at = m.end()
        found += map(self._word, WORDS.findall(text[at:]))
        return b"".join(found)

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = self.older_words.get(word) or np.array(self.encode_word(word.encode()), dtype=ID_TYPE).tobytes()
            if len(self.words) >= CACHE_PIECES:
                self.older_words, self.words = self.words, {}
            self.words[word] = ids
        return ids


class OffsetTable:
    """Decodes ids: the bytes of all tokens stand in one array, and each id names a stretch of it."""

    def __init__(self, spec: bytes):
        spec, letters = json.loads(spec), byte_letters()
        tokens = {i: bytes(letters[x] for x in text) for text, i in spec["model"]["vocab"].items()}
        tokens |= {x["id"]: x["content"].encode() for x in spec.get("added_tokens", [])}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.offsets = np.concatenate(([0], np.cumsum([len(x) for x in table])))
        self.bytes = np.frombuffer(b"".join(table), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens in a row."""
        starts, ends = self.offsets[ids], self.offsets[ids + np.int64(1)]
        sizes = ends - starts
        before = np.cumsum(sizes) - sizes
        return self.bytes[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


_LOADED: dict[tuple[str, str], BytePairCodec | OffsetTable] = {}


class TokenizerFile:
    """A tokenizer file read on the driver and sent to the workers once; each worker loads what it needs once."""

    def __init__(self, spark: SparkSession, path: str):
        content = Path(path).read_bytes()
        self.key = hashlib.sha256(content).hexdigest()
        self.content = spark.sparkContext.broadcast(content)

    def codec(self) -> BytePairCodec:
        if (self.key, "codec") not in _LOADED:
            _LOADED[self.key, "codec"] = BytePairCodec(self.content.value)
        return _LOADED[self.key, "codec"]

    def table(self) -> OffsetTable:
        if (self.key, "table") not in _LOADED:
            _LOADED[self.key, "table"] = OffsetTable(self.content.value)
        return _LOADED[self.key, "table"]


def encode_texts(documents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """doc_id and ``ids``: the token ids of the whole text as little-endian unsigned 32-bit integers.

    A NULL text counts as empty and has no ids.  Every row is encoded on its own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer.codec()
        pieces = PieceEncoder(codec.encode)
        for batch in batches:
            for start, end, _ in text_blocks(batch.column(1)):
                part = batch.slice(start, end - start)
                packed = [pieces.pack(x or "") for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], ["doc_id", "ids"])
        codec.forget()  # workers outlive their tasks, and later stages need the memory
        pieces.clear()
        pieces.older.clear()
        release_memory()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary"
    )


def decode_ids(encoded: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add ``decoded``: the text of ``ids``, special tokens included; bytes that are no UTF-8 become U+FFFD."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tokenizer.table()
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):  # a batch may hold very long texts
                part = batch.slice(start, DECODED_ROWS)
                texts = [
                    table.decode(np.frombuffer(x or b"", dtype=ID_TYPE)).tobytes().decode("utf-8", "replace")
                    for x in part.column("ids").to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])
        release_memory()

    kinds = ", ".join(f"{name} {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(decode, f"{kinds}, decoded string")


def round_trip_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every text: token count and digests of the ids and of the decoded text."""
    tokenizer = TokenizerFile(documents.sparkSession, tokenizer_path)
    return decode_ids(encode_texts(documents, tokenizer), tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents after encoding and decoding them."""
    return round_trip_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
