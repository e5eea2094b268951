"""SimHash near-duplicates: exact search of all fingerprints within a bit distance, tile by tile.

A tile holds the fingerprints with the same four population counts (one for each
16 bits). Two fingerprints differ in at least as many bits as their counts do, so
a tile is compared only with the tiles whose counts lie within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinse.llm.components import connected_components
from rinse.session import materialize

#: Most fingerprints of one tile that are compared as a block.
BLOCK = 8192
_SHINGLES_AT_ONCE = 1 << 16
_CELLS_AT_ONCE = 1 << 20


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit fingerprint: each bit is set if it is set in over half the shingles' XXH64 hashes.

    Only A-Z are lower-cased, words end at ASCII white space, and repeated
    shingles count each time. A text of fewer words is one shingle; a text
    without words (or NULL) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = list(zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()))
    of = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(spans), _SHINGLES_AT_ONCE):
        part = spans[k : k + _SHINGLES_AT_ONCE]
        hashes = np.fromiter((of(joined[s:e], seed) for s, e in part), dtype="<u8", count=len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans), bitorder="little").tobytes(), "little")


def simhash_column(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.array([simhash(t, shingle_words, seed) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return fingerprint(text)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links with the same components: each linked node but one a component, with its component's smallest."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[u], root[v])
        new = root.copy()
        np.minimum.at(new, root[u], low)
        np.minimum.at(new, root[v], low)
        new = new[new]
        if (new == root).all() and (root[u] == root[v]).all():
            break
        root = new[new]
    far = root != np.arange(len(nodes))
    return nodes[far], nodes[root[far]]


def _close(home: np.ndarray, others: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two sets of fingerprints at up to ``bits`` differing bits."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    step = max(_CELLS_AT_ONCE // max(len(home), 1), 1)
    for k in range(0, len(others), step):
        part = others[k : k + step]
        i, j = np.nonzero(np.bitwise_count(home[:, None] ^ part[None, :]) <= bits)
        differ = home[i] != part[j]
        if differ.any():
            found.append(spanning_links(home[i[differ]], part[j[differ]]))
    if not found:
        return home[:0], home[:0]
    return spanning_links(np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]))


def fingerprint_links(prints: DataFrame, bits: int = 3, block: int = BLOCK) -> DataFrame:
    """(a, b) links that join all distinct ``fingerprint`` values within ``bits`` differing bits of each other.

    The links span the same components as all close pairs would, without listing
    every pair of a large group. NULL fingerprints have no links.
    """
    spark = prints.sparkSession
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(4)]
    tile = sum((c * 32**k for k, c in enumerate(counts)), F.lit(0))
    tiles = prints.where(F.col("fingerprint").isNotNull()).select("fingerprint").distinct().withColumn("tile", tile)
    tiles = materialize(tiles)
    # At most 17^4 tiles exist, whatever the input: this table is small enough to broadcast.
    blocks = materialize(tiles.groupBy("tile").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")))
    packed = (
        tiles.join(F.broadcast(blocks), "tile")
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
        .groupBy("tile", "block")
        .agg(F.collect_list("fingerprint").alias("prints"))
    )
    # Counts in base 32 never carry, so a tile's neighbours lie at fixed steps; half of the steps cover each pair once.
    near = [d for d in product(range(-bits, bits + 1), repeat=4) if sum(map(abs, d)) <= bits]
    steps = sorted(s for d in near if (s := sum(x * 32**k for k, x in enumerate(d))) >= 0)
    to = F.broadcast(blocks.withColumnRenamed("tile", "to_tile").withColumnRenamed("blocks", "to_blocks"))
    sent = (
        packed.withColumn("step", F.explode(F.array(*[F.lit(s) for s in steps])))
        .withColumn("to_tile", F.col("tile") + F.col("step"))
        .join(to, "to_tile")
        .withColumn("to_block", F.explode(F.sequence(F.lit(0), F.col("to_blocks") - 1)))
        .where("to_tile != tile or to_block >= block")
        .select("to_tile", "to_block", F.expr("to_tile != tile or to_block != block").alias("guest"), "prints")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, home = None, np.array([], dtype=np.uint64)
        for rows in batches:
            links = []
            for key, group in rows.groupby(["to_tile", "to_block"], sort=False):
                guests = [np.asarray(p, dtype=np.int64).view(np.uint64) for p in group["prints"]]
                if key != at:  # the block itself comes first, then its guests
                    at, home = key, guests[0]
                links.append(_close(home, np.concatenate(guests), bits))
            a = np.concatenate([x[0] for x in links]) if links else home[:0]
            b = np.concatenate([x[1] for x in links]) if links else home[:0]
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    return (
        sent.repartition(n, "to_tile", "to_block")
        .sortWithinPartitions("to_tile", "to_block", "guest")
        .mapInPandas(compare, "a bigint, b bigint")
    )


def near_duplicate_groups(docs: DataFrame, bits: int = 3, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints are within ``bits`` bits are linked; a component
    is named by its smallest ``doc_id``. Repeated rows each give a row. A NULL id
    joins its group but never names it; a group with no other ids has a NULL name.
    NULL and empty texts share fingerprint 0. Other columns are not read.
    """
    prints = materialize(docs.select("doc_id", simhash_column(F.col("text"), shingle_words, seed).alias("fingerprint")))
    roots = connected_components(fingerprint_links(prints, bits))
    named = (
        prints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of = named.select("fingerprint", "root").join(names, "root").drop("root")
    return prints.join(of, "fingerprint").select("doc_id", "fingerprint", "component_id")
