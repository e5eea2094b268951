"""Benchmark items inside training documents: BM25 retrieval with block maxima, then a check of the words in order.

Documents are read in overlapping passages, and every passage is a query against
an inverted index of the benchmark. Scores are shares of an item's score for its
own text. Items lie in blocks; the sum of a passage's largest possible
contributions to a block tells whether any item in it can reach the threshold,
and only then are its items scored. An item counts as found if a passage holds
enough of its shingles, over the whole item or in question and answer each.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
MATCHES = "array<struct<item_id:bigint,score:double,question:double,answer:double>>"

#: Scripts written without spaces (Thai to Khmer, kana, Han): each character counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\W{_UNSPACED}]+|(?=\w)[{_UNSPACED}]")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of an item's question and of its answer: its last line or, on a single line, its last sentence.

    An item of one sentence is its own question and answer.
    """
    lines = [line for line in text.strip().split("\n") if _WORD.search(line)]
    if len(lines) > 1:
        return _words(" ".join(lines[:-1])), _words(lines[-1])
    sentences = [s for s in re.split(r"(?<=[.!?])\s+", text) if _WORD.search(s)]
    if len(sentences) > 1:
        return _words(" ".join(sentences[:-1])), _words(sentences[-1])
    return _words(text), _words(text)


def _shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}


def covered(part: list[str], passage: list[str]) -> float:
    """Share of a part's shingles that the passage holds; a shorter part is one shingle."""
    size = min(SHINGLE_WORDS, len(part))
    wanted = _shingles(part, size)
    return len(wanted & _shingles(passage, size)) / max(len(wanted), 1)


class BenchmarkIndex:
    """Inverted index of (item_id, text) rows; items without words can't be found and are left out."""

    def __init__(self, items: list[tuple[int | None, str]], threshold: float = 0.7, overlap: float = 0.8, block: int = 4):
        self.threshold, self.overlap, self.block = threshold, overlap, block
        parsed = [(item, (_words(text), *question_and_answer(text)), Counter(_words(text))) for item, text in items if _WORD.search(text or "")]
        frequency = Counter(t for _, _, terms in parsed for t in terms)
        n, mean = len(parsed), sum(sum(t.values()) for _, _, t in parsed) / max(len(parsed), 1)
        self.terms = {t: k for k, t in enumerate(sorted(frequency))}
        entries = []
        for item, parts, counts in parsed:
            length = sum(counts.values())
            score = {
                self.terms[t]: math.log(1 + (n - frequency[t] + 0.5) / (frequency[t] + 0.5)) * c * 2.2 / (c + 1.2 * (0.25 + 0.75 * length / mean))
                for t, c in counts.items()
            }
            own = sum(score.values())
            entries.append((own, length, item, parts, {t: s / own for t, s in score.items()}))
        # Blocks of items with similar scores have tight maxima.
        entries.sort(key=lambda e: (e[0], e[2] is None, e[2] or 0))
        self.items = [e[2:] for e in entries]
        self.stride = max((e[1] for e in entries), default=1)
        self.blocks = -(-len(entries) // block)

        largest: dict[int, dict[int, float]] = defaultdict(dict)
        for k, (_, _, impacts) in enumerate(self.items):
            for t, impact in impacts.items():
                largest[t][k // block] = max(impact, largest[t].get(k // block, 0.0))
        # Maxima of terms in many blocks are rows of a table, which is at most eight times their number; others are lists.
        common = [t for t, found in sorted(largest.items()) if 8 * len(found) > self.blocks]
        self.row = np.full(len(self.terms), -1)
        self.row[common] = np.arange(len(common))
        self.table = np.zeros((len(common), self.blocks), dtype=np.float32)
        for k, t in enumerate(common):
            self.table[k, list(largest[t])] = list(largest[t].values())
        lists = [sorted(largest[t].items()) if self.row[t] < 0 else [] for t in range(len(self.terms))]
        self.length = np.array([len(x) for x in lists], dtype=np.int64)
        self.first = np.cumsum(self.length) - self.length
        self.in_block = np.array([b for x in lists for b, _ in x], dtype=np.int64)
        self.impact = np.array([i for x in lists for _, i in x])

    def _promising(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and blocks whose bound reaches the threshold. A passage is a stride of words and the next one."""
        at = np.nonzero(terms >= 0)[0]
        strides = -(-len(terms) // self.stride)
        found = np.sort(at // self.stride * len(self.terms) + terms[at])
        found = found[np.diff(found, prepend=-1) > 0]
        stride, term = np.divmod(found, len(self.terms))
        size = self.length[term]
        entry = np.repeat(self.first[term] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        cell = np.repeat(stride, size) * self.blocks + self.in_block[entry]
        bound = np.bincount(cell, self.impact[entry], strides * self.blocks).reshape(strides, self.blocks).astype(float)
        row = self.row[term]
        stride, row = stride[row >= 0], row[row >= 0]
        if len(row):
            starts = np.nonzero(np.diff(stride, prepend=-1))[0]
            bound[stride[starts]] += np.add.reduceat(self.table[row], starts, axis=0)
        bound[:-1] += bound[1:].copy()
        return np.nonzero(bound >= self.threshold - 1e-4)

    def matches(self, text: str | None) -> list[dict]:
        """Items that stand in one passage of the text, each once.

        One changed word can take away a short answer, so the share of the whole item is enough by itself.
        """
        words = _words(text or "")
        if not words or not self.items:
            return []
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        best: dict[int, dict] = {}
        for k, b in zip(*map(np.ndarray.tolist, self._promising(terms))):
            span = slice(k * self.stride, (k + 2) * self.stride)
            present, passage = set(terms[span].tolist()), words[span]
            for n in range(b * self.block, min((b + 1) * self.block, len(self.items))):
                item, parts, impacts = self.items[n]
                score = sum(i for t, i in impacts.items() if t in present)
                if score < self.threshold or (n in best and best[n]["score"] >= score):
                    continue
                whole, question, answer = (covered(part, passage) for part in parts)
                if max(whole, min(question, answer)) >= self.overlap:
                    best[n] = {"item_id": item, "score": min(score, 1.0), "question": question, "answer": answer}
        return [best[n] for n in sorted(best)]


def benchmark_indexes(benchmark: DataFrame, threshold: float = 0.7, overlap: float = 0.8, index_bytes: int = 16 << 20) -> list[BenchmarkIndex]:
    """Indexes over all rows of ``benchmark`` (item_id, text), each of about ``index_bytes`` of text.

    Repeated rows count once; an empty table gives no index.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // index_bytes)
    part = F.pmod(F.xxhash64("text"), F.lit(max(parts, 1)))
    return [BenchmarkIndex([tuple(r) for r in items.where(part == k).orderBy("item_id", "text").collect()], threshold, overlap) for k in range(parts)]


def matches_column(text: Column, index: BenchmarkIndex) -> Column:
    """The index's items found in each text, as an array; empty for NULL and clean texts."""

    @F.pandas_udf(MATCHES)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([index.matches(t) for t in texts], dtype=object)

    # Else Spark also searches each text in a filter of its own before it unfolds the arrays.
    return found.asNondeterministic()(text)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.7, overlap: float = 0.8) -> DataFrame:
    """(doc_id, item_id, score, question, answer) for each benchmark item that a document holds.

    ``question`` and ``answer`` are the shares of their five-word shingles found.
    Clean documents give no row, repeated rows one each. Other columns are not read.
    """
    found = [matches_column(F.col("text"), index) for index in benchmark_indexes(benchmark, threshold, overlap)]
    matches = F.concat(*found) if found else F.array().cast(MATCHES)
    return docs.select("doc_id", F.explode(matches).alias("match")).select("doc_id", "match.*")
