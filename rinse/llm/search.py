"""Ranked lexical search of many items over all documents at once.

Items share many terms. Their sorted term lists are searched for neighbours that
recur, again and again, so that shared term sets become nodes of a graph whose
leaves are terms (:func:`shared_sums`). A task works out the score of every node for
a block of documents once, as the sum of two earlier nodes, and each item adds up
its few remaining nodes. Scores are integers, so the order of additions makes no
difference. Only the best documents of each task go on to the final ranking.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinse.session import scratch_path

#: Terms that the items of one pass over the documents may have together.
PASS_TERMS = 200_000
#: Bytes of node scores that a task holds at once.
_BLOCK_BYTES = 64 << 20

#: ASCII letters and digits and everything beyond ASCII belong to terms; capitals A-Z become small.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """All terms of a UTF-8 text, repeats included."""
    return (text or b"").translate(_TERM_BYTES).split()


def shared_sums(wanted: list[list]) -> tuple[list, list[tuple[int, int]], list[list[int]]]:
    """Plan the sums of many lists of summands so that shared parts are added once.

    Returns the distinct summands (nodes 0 to n-1), the pairs of earlier nodes whose sums are
    nodes n, n+1 and so on, and for each list the nodes that make up its sum.
    """
    uses = Counter(s for summands in wanted for s in summands)
    order = sorted(uses, key=lambda s: (-uses[s], s))
    node = {s: k for k, s in enumerate(order)}
    lists, pairs = [sorted(map(node.__getitem__, summands)) for summands in wanted], []
    while True:
        neighbours = Counter(p for nodes in lists for p in set(zip(nodes, nodes[1:])))
        made: dict[tuple[int, int], int] = {}
        for nodes in lists:
            kept, k = [], 0
            while k < len(nodes):
                pair = tuple(nodes[k : k + 2])
                if neighbours[pair] > 1:
                    if pair not in made:
                        made[pair] = len(order) + len(pairs)
                        pairs.append(pair)
                    kept.append(made[pair])
                else:
                    kept.append(nodes[k])
                k += 1 + (neighbours[pair] > 1)
            nodes[:] = kept
        if not made:
            return order, pairs, lists


def _occurrences(batches: Iterable[pd.DataFrame], numbers: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    """Length of each document in terms, and how often it has each numbered term."""
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            found = terms(text)
            counts = Counter(found)
            held = counts.keys() & numbers.keys()
            rows.append((doc_id, len(found), [numbers[t] for t in held], [counts[t] for t in held]))
        yield pd.DataFrame(rows, columns=["doc_id", "length", "terms", "counts"], dtype=object)


class Ranking:
    """Scores of documents for one pass of items, by a shared plan of sums.

    ``items`` has the repeats of each numbered term for every item, ``weights`` the weight of each number.
    """

    def __init__(self, items: dict[int, dict[int, int]], weights: np.ndarray, best: int):
        self.items, self.weights, self.best = list(items), weights, best
        leaves, self.pairs, self.sums = shared_sums([list(repeats.items()) for repeats in items.values()])
        self.leaf_terms, self.leaf_repeats = np.array(leaves, np.int64).reshape(-1, 2).T
        self.nodes = len(leaves) + len(self.pairs)
        self.block = max(1, _BLOCK_BYTES // (8 * (self.nodes + len(weights) + len(items) + 1)))

    def scores(self, docs: pd.DataFrame) -> np.ndarray:
        """One row for each item, one column for each document."""
        column = np.repeat(np.arange(len(docs)), docs["terms"].map(len))
        held, tf = (np.concatenate(docs[c].to_list()).astype(np.int64) for c in ("terms", "counts"))
        damping = docs["damping"].to_numpy(np.int64)[column]
        parts = np.zeros((len(self.weights), len(docs)), np.int64)
        parts[held, column] = self.weights[held] * (1_000_000_000 * tf // (1000 * tf + 12 * damping))
        nodes = np.empty((self.nodes, len(docs)), np.int64)
        leaves = self.nodes - len(self.pairs)
        np.multiply(parts[self.leaf_terms], self.leaf_repeats[:, None], out=nodes[:leaves])
        for node, (a, b) in enumerate(self.pairs, leaves):
            np.add(nodes[a], nodes[b], out=nodes[node])
        return np.array([nodes[used].sum(axis=0) for used in self.sums])

    def __call__(self, batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best documents of a task for each item; equal scores go by ascending id."""
        top: list[list[tuple]] = [[] for _ in self.items]
        least = np.ones(len(self.items), np.int64)
        for batch in batches:
            for start in range(0, len(batch), self.block):
                docs = batch.iloc[start : start + self.block]
                scores, ids = self.scores(docs), docs["doc_id"].to_list()
                if len(docs) > self.best:
                    least = np.maximum(least, np.partition(scores, -self.best, axis=1)[:, -self.best])
                for k in np.flatnonzero((scores >= least[:, None]).any(axis=1)):
                    good = np.flatnonzero(scores[k] >= least[k])
                    found = top[k] + [(-s, ids[d] is not None, ids[d]) for s, d in zip(scores[k][good].tolist(), good)]
                    top[k] = sorted(found, key=lambda f: f if f[1] else f[:2])[: self.best]
                    if len(top[k]) == self.best:
                        least[k] = max(least[k], -top[k][-1][0])
        rows = [(item, doc_id, -score) for item, found in zip(self.items, top) for score, _, doc_id in found]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"], dtype=object)


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    A term is a run of ASCII letters and digits and characters beyond ASCII. Its weight is
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``, where N counts the documents with
    terms and df those with this term. A document adds, for each term of the
    item, repeats included, its weight times a share that grows with the term's count and falls
    with the document's length. Only scores above 0 are ranked; equal ones go by ascending doc_id.

    Documents are cut into terms once, in a table that keeps only terms of the
    items. Items are taken in passes of at most ``PASS_TERMS`` terms (or one longer item), so
    neither the driver nor a task holds more. Rows with one item_id, also a missing one,
    are one item with the terms of all its different texts. Missing texts have no terms.
    Documents with repeated ids are ranked each for itself, and missing ids come first among
    equals. Empty tables give no rows.
    """
    spark = docs.sparkSession
    texts = items.select("item_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL").distinct()
    split = F.udf(lambda text: terms(text), "array<binary>")
    asked = texts.select("item_id", F.explode(split("text")).alias("term")).groupBy("item_id", "term").agg(F.count("*").alias("repeats"))
    path = scratch_path(spark, "search")
    asked.write.parquet(f"{path}/asked")
    asked = spark.read.parquet(f"{path}/asked")
    # Items in passes: each is placed by the number of terms before it.
    sizes = asked.groupBy("item_id").agg(F.count("*").alias("terms"))
    before = F.sum("terms").over(Window.orderBy(F.asc_nulls_first("item_id"))) - F.col("terms")
    passes = sizes.select("item_id", F.row_number().over(Window.orderBy(F.asc_nulls_first("item_id"))).alias("item"), F.floor(before / PASS_TERMS).cast("int").alias("pass"))
    passes.write.parquet(f"{path}/passes")
    passes = spark.read.parquet(f"{path}/passes")

    kind = docs.schema["doc_id"].dataType.simpleString()
    ranked = spark.createDataFrame([], f"item int, doc_id {kind}, score long")
    for number in range(passes.agg(F.coalesce(F.max("pass") + 1, F.lit(0))).first()[0]):
        rows = asked.join(passes.where(F.col("pass") == number), asked["item_id"].eqNullSafe(passes["item_id"])).select("item", "term", "repeats").collect()
        ranked = ranked.unionByName(_pass(docs, rows, best, kind, f"{path}/{number}"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    top = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(passes, "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def _pass(docs: DataFrame, rows: list, best: int, kind: str, path: str) -> DataFrame:
    """The best documents of every task for the items with these terms."""
    numbers = {term: k for k, term in enumerate(sorted({bytes(row["term"]) for row in rows}))}
    items: dict[int, dict[int, int]] = {}
    for row in rows:
        items.setdefault(row["item"], {})[numbers[bytes(row["term"])]] = row["repeats"]
    binary = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = f"doc_id {kind}, length long, terms array<int>, counts array<long>"
    binary.mapInPandas(lambda batches: _occurrences(batches, numbers), schema).write.parquet(path)
    held = docs.sparkSession.read.parquet(path)
    documents, length = held.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, seen in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * seen + 1)))
    # The product may pass 64 bits.
    longer = F.expr(f"CAST(length AS decimal(18)) * {25 * documents} div {max(length, 1)}")
    scored = held.where(F.size("terms") > 0).select("doc_id", (75 + longer).alias("damping"), "terms", "counts")
    return scored.mapInPandas(Ranking(items, weights, best), f"item int, doc_id {kind}, score long")
