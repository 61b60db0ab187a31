"""Words, lines and span hashes of many texts at once, computed on their bytes with numpy.

A :class:`TextBlock` holds the UTF-8 bytes of a run of texts back to back.  Words are
runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; since these are all ASCII, byte and code-point views agree.  Span hashes come
from one running polynomial sum modulo 2**64, so any span costs one subtraction and one
multiplication, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``length`` powers of the hash base and of its inverse."""
    size = max(BLOCK_BYTES * 2, 1 << (length - 1).bit_length())
    up, down = _powers(size)
    return up[:length], down[:length]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, _INVERSE):
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


class TextBlock:
    """UTF-8 bytes of consecutive texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and for each text the index of its first word (one more at the end).

        ``gaps`` tells for every byte value whether it stands between words.
        """
        inside = ~gaps[self.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        # Texts stand back to back, so a word also starts and ends where its text does.
        heads = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        tails = self.offsets[1:][self.offsets[:-1] < self.offsets[1:]] - 1
        first[heads] = inside[heads]
        last[tails] = inside[tails]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every line (without its line feed), and each text's first line index.

        A text has one line more than it has line feeds; an empty text has one empty line.
        """
        feeds = np.flatnonzero(self.data == 10)
        counts = np.diff(np.searchsorted(feeds, self.offsets)) + 1
        first = np.concatenate(([0], np.cumsum(counts)))
        starts = np.empty(first[-1], dtype=np.int64)
        ends = np.empty(first[-1], dtype=np.int64)
        is_head = np.zeros(first[-1], dtype=bool)
        is_head[first[:-1]] = True
        is_tail = np.zeros(first[-1], dtype=bool)
        is_tail[first[1:] - 1] = True
        starts[is_head], starts[~is_head] = self.offsets[:-1], feeds + 1
        ends[is_tail], ends[~is_tail] = self.offsets[1:], feeds
        return starts, ends, first

    def running_hash(self, table: np.ndarray | None = None) -> np.ndarray:
        """The running sum that :func:`span_hashes` needs; ``table`` maps bytes first (such as to lower case)."""
        values = _BYTE_VALUES if table is None else _BYTE_VALUES[table]
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(values[self.data] * powers(len(self.data))[0], out=sums[1:])
        return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def word_windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of each run's first word."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    count = len(hashes) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total += hashes[k : k + count] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    fits = np.ones(count + size, dtype=np.int8)
    for k in range(1, size):  # runs that start in the last words of a text would run into the next
        fits[np.maximum(first[1:] - k, first[:-1])[np.diff(first) > 0]] = 0
    at = np.flatnonzero(fits[:count])
    return mix(total[at]), at


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, TextBlock]]:
    """Split a column of texts (null counts as empty) into blocks of bounded size, never inside a text.

    Yields (first row, row after the last, block).  A text above the bound has a block of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        end = min(end, len(column))
        yield row, end, TextBlock(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def count_per_text(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one per word or line) over each text."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[first[1:]] - sums[first[:-1]]
