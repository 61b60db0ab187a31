"""Byte-level BPE over whole texts with a cache of pieces.

Natural text repeats its words, so texts are cut into pieces that encode alike wherever
they stand, and each distinct piece is encoded once per Python worker.  A safe cut is a
single space between two characters that are not white space: byte-level pre-tokenizers
always start a new word there.  The cache holds two generations of ``CACHE_PIECES``: when
the younger is full the older is dropped, so frequent pieces stay and memory is bounded.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

CACHE_PIECES = 200_000
LONGEST_CACHED = 64
ID_TYPE = np.dtype("<u4")
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


class _Unsafe(Exception):
    """A piece begins or ends with white space, so the space beside it is no safe cut."""


class PieceEncoder(dict):
    """Texts to token ids, packed as little-endian unsigned 32-bit integers.

    ``encode`` gives the packed ids of one piece of text.  Keys are pieces without the space that
    stands before them.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _Unsafe
        packed = self.older.get(piece) or self.encode(" " + piece)
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHE_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed

    def pack(self, text: str) -> bytes:
        """The ids of a whole text."""
        first, *rest = text.split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                raise _Unsafe
            return self.encode(first) + b"".join(map(self.__getitem__, rest))
        except _Unsafe:
            first, *rest = _SAFE_CUT.split(text)
            return self.encode(first) + b"".join(
                self.encode(" " + x) if x[0].isspace() or x[-1].isspace() else self[x] for x in rest
            )
