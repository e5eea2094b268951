"""Byte-level BPE as a tree reduction over each text.

A text is halved until the pieces are short. Neighbouring halves are then joined
by encoding a window around their seam again. The window grows until both its
ends lie between a letter or digit and a following space or line break: no match
of the split pattern crosses such a place, so the tokens outside can't change.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LEAF = 2048


class ByteBpe:
    """Encoder and decoder for a rank file (a base64 token and its rank on each line)."""

    def __init__(self, path: str, pattern: str = PATTERN, leaf: int = _LEAF):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.leaf = leaf
        self._piece = tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token

    def encode(self, text: str) -> list[int]:
        """The token ids of a whole text; strings of special tokens are ordinary text."""
        return self._encode(text, 0, len(text))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a token sequence, joined up the tree."""
        if len(ids) <= self.leaf:
            return b"".join([self._bytes[i] for i in ids])
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _encode(self, text: str, low: int, high: int) -> list[int]:
        if high - low <= self.leaf:
            return self._piece.encode_ordinary(text[low:high])
        middle = (low + high) // 2
        left, right = self._encode(text, low, middle), self._encode(text, middle, high)
        start, end = self._stable_before(text, low, middle), self._stable_after(text, middle, high)
        keep = len(left) - self._tokens(reversed(left), len(text[start:middle].encode("utf-8")))
        skip = self._tokens(right, len(text[middle:end].encode("utf-8")))
        return left[:keep] + self._piece.encode_ordinary(text[start:end]) + right[skip:]

    def _tokens(self, ids, size: int) -> int:
        """How many of the first tokens hold ``size`` bytes."""
        n = 0
        for i in ids:
            if size <= 0:
                break
            size -= len(self._bytes[i])
            n += 1
        return n

    @staticmethod
    def _stable(text: str, at: int) -> bool:
        return text[at] in " \n" and text[at - 1].isalnum()

    def _stable_before(self, text: str, low: int, middle: int) -> int:
        return next((at for at in range(middle - 1, low, -1) if self._stable(text, at)), low)

    def _stable_after(self, text: str, middle: int, high: int) -> int:
        return next((at for at in range(middle + 1, high) if self._stable(text, at)), high)


@lru_cache(maxsize=2)
def _codec(path: str, pattern: str) -> ByteBpe:
    return ByteBpe(path, pattern)


def encode_column(text: Column, path: str, pattern: str = PATTERN) -> Column:
    """Token ids of each text as little-endian unsigned 32-bit integers, four bytes each; NULL counts as empty."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        codec = _codec(path, pattern)
        return pd.Series([np.array(codec.encode(t or ""), dtype="<u4").tobytes() for t in texts], dtype=object)

    # Else Spark encodes each text again inside every expression that uses the ids.
    return encode.asNondeterministic()(text)


def decode_column(ids: Column, path: str, pattern: str = PATTERN) -> Column:
    """The bytes behind ids from :func:`encode_column`; NULL gives no bytes."""

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        codec = _codec(path, pattern)
        return pd.Series([codec.decode(np.frombuffer(p or b"", dtype="<u4").tolist()) for p in packed], dtype=object)

    return decode(ids)


def round_trip_column(text: Column, path: str, pattern: str = PATTERN) -> Column:
    """``ids`` as from :func:`encode_column` and ``decoded``, the bytes decoded from them, in one pass over the texts."""

    @F.pandas_udf("ids binary, decoded binary")
    def round_trip(texts: pd.Series) -> pd.DataFrame:
        codec = _codec(path, pattern)
        rows = []
        for t in texts:
            ids = codec.encode(t or "")
            rows.append((np.array(ids, dtype="<u4").tobytes(), codec.decode(ids)))
        return pd.DataFrame(rows, columns=["ids", "decoded"], dtype=object)

    # Else Spark encodes the texts again for every use of a field.
    return round_trip.asNondeterministic()(text)
