"""Training sequences without padding, packed in windows of several lengths.

Every task packs its own documents, so no row is shuffled. A document goes to the
shortest window that holds it (2,048 tokens, then halves of that, down to 256).
Windows are packed from the longest to the shortest: the gap that a document leaves
is filled with the longest pieces of shorter windows that fit, and only what is
then still missing is cut from another document. The last tokens of a task fill
windows of falling powers of two, so nothing is padded. Sequences of one length are
dealt to training steps of equal size.
"""

from __future__ import annotations

import json
import struct
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: The longest sequence, and the shortest window that documents are routed to.
WINDOW, SHORTEST = 2048, 256
#: Tokens of a training step.
STEP_TOKENS = 128 * WINDOW
#: Tokens that a task gathers before it packs them.
_GATHERED = 4_000_000
_BEYOND_LATIN = "\u0250"
#: Words whose ids a worker remembers.
_KNOWN = 1_000_000
#: Stands between the ids of two words; no vocabulary has an id with these bytes.
_BETWEEN = b"\xff" * 4


class WordEncoder:
    """Ids of texts by a vocabulary that composes and lower-cases texts, cuts them by a pattern and joins nothing across cuts.

    Each different word is encoded once and then looked up; the new words of a text are cut
    together. Strings of special tokens are ordinary text. Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        self._exact = Tokenizer.from_file(path)
        self._model = self._exact.model
        self._bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        with open(path, encoding="utf-8") as file:
            split = json.load(file)["pre_tokenizer"]["pretokenizers"][0]
        self._split = regex.compile(f" |{split['pattern']['Regex']}").findall
        self._words: dict[str, bytes] = {}
        self._ids: dict[str, bytes] = {}
        self._byte_level_ids: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if new := set(words).difference(self._words):
            self._learn(new)
        ids = b"".join(map(self._words.__getitem__, words))
        for known in (self._words, self._ids, self._byte_level_ids):
            if len(known) > _KNOWN:
                known.clear()
        return ids

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words without spaces."""
        if max(map(max, filter(None, words)), default="") >= _BEYOND_LATIN:
            # Libraries differ on which new or rare characters are letters.
            for word in [w for w in words if max(w, default="") >= _BEYOND_LATIN]:
                pieces = [p for p, _ in self._exact.pre_tokenizer.pre_tokenize_str(self._exact.normalizer.normalize_str(word))]
                for piece in set(pieces).difference(self._byte_level_ids):
                    self._byte_level_ids[piece] = self._piece_ids(piece)
                self._words[word] = b"".join(map(self._byte_level_ids.__getitem__, pieces))
            words = words.difference(self._words)
        # Latin texts are composed already. A space between two words stays a piece of its own.
        pieces = self._split(" ".join(words).lower())
        for piece in set(pieces).difference(self._ids):
            plain = piece.isascii() and piece.isprintable()
            self._ids[piece] = _BETWEEN if piece == " " else self._piece_ids(piece if plain else self._bytes(piece)[0][0])
        self._words.update(zip(words, b"".join(map(self._ids.__getitem__, pieces)).split(_BETWEEN)))

    def _piece_ids(self, piece: str) -> bytes:
        ids = [token.id for token in self._model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker."""
    return WordEncoder(path)


class Pieces:
    """Pieces of documents that wait for a place: (length, document, start), found by length."""

    def __init__(self):
        self._by_length = defaultdict(list)
        self._lengths = 0  # one bit for each length present
        self.tokens = 0

    def add(self, length: int, document, start: int) -> None:
        self._by_length[length].append((length, document, start))
        self._lengths |= 1 << length
        self.tokens += length

    def longest(self, most: int) -> int:
        """The greatest length up to ``most`` that a piece has, or 0."""
        return max((self._lengths & ((2 << most) - 1)).bit_length() - 1, 0)

    def take(self, length: int) -> tuple:
        same = self._by_length[length]
        piece = same.pop()
        if not same:
            self._lengths ^= 1 << length
        self.tokens -= length
        return piece

    def sequence(self, window: int) -> list[tuple]:
        """Pieces that fill one window exactly; at least as many tokens must wait."""
        chosen, gap = [], window
        while gap:
            if fitting := self.longest(gap):
                chosen.append(self.take(fitting))
            else:
                length, document, start = self.take(self.longest(WINDOW))
                chosen.append((gap, document, start))
                self.add(length - gap, document, start + gap)
            gap -= chosen[-1][0]
        return chosen


def full_sequences(waiting: Pieces, last: bool) -> Iterator[list[tuple]]:
    """Sequences of all waiting pieces; unless this is the last call, less than a window may go on waiting."""
    window = WINDOW
    while window >= SHORTEST:
        while waiting.longest(window) > (window // 2 if window > SHORTEST else 0) and waiting.tokens >= window:
            yield waiting.sequence(window)
        window //= 2
    while last and waiting.tokens:
        yield waiting.sequence(min(WINDOW, 1 << (waiting.tokens.bit_length() - 1)))


def _packed(batches: Iterable[pd.DataFrame], path: str, end: int) -> Iterator[pd.DataFrame]:
    encoder, waiting, made = _encoder(path), Pieces(), Counter()
    task = TaskContext.get().partitionId() << 36
    closing = np.array([end], "<u4").tobytes()

    def rows(last: bool) -> pd.DataFrame:
        found = []
        for pieces in full_sequences(waiting, last):
            window = sum(length for length, _, _ in pieces)
            sequence, step = task + made.total(), made[window] * window // STEP_TOKENS
            made[window] += 1
            offset = 0
            for length, (doc_id, ids), start in pieces:
                found.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset, window, task + step))
                offset += length
        return pd.DataFrame(found, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step"], dtype=object)

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = encoder.encode(text or "") + closing
            for start in range(0, len(ids) // 4, WINDOW):
                waiting.add(min(WINDOW, len(ids) // 4 - start), (doc_id, ids), start)
            if waiting.tokens >= _GATHERED:
                yield rows(last=False)
    yield rows(last=True)


def pack_documents(docs: DataFrame, vocabulary: str, end: int = 1) -> DataFrame:
    """The pieces of all ``docs`` (doc_id, text) in full sequences of at most 2,048 tokens.

    ``vocabulary`` is the file of a word-level vocabulary, and ``end`` the id that
    closes every document. A piece has the ids ``start`` to ``start + length`` of its
    document (``ids``, four little-endian bytes each) at ``offset`` of ``sequence_id``.
    ``window`` is the length of the sequence, always a power of two. Sequences with
    equal ``window`` and ``step`` make up a training step of ``STEP_TOKENS`` tokens (the last step of a
    task may be shorter).

    A missing or empty text has the closing id only. Repeated rows are packed each
    for itself, missing ids stay missing, other columns are ignored and an empty table gives
    no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step long"
    return docs.select("doc_id", "text").mapInPandas(lambda batches: _packed(batches, vocabulary, end), schema)
