"""Connected components of a link table, by shrinking every component to a star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinse.session import materialize


def _state(links: DataFrame) -> tuple:
    # xor doesn't overflow and doesn't depend on order
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every linked node but the roots; a root is its component's smallest node.

    Each round first links every node's larger neighbours to its smallest one,
    then its smaller neighbours; the number of rounds grows with the logarithm of
    the component's size. Rounds are kept in the shared checkpoint folder, and
    only a count and a checksum reach the driver. NULL ends and self-links are
    ignored; an empty table gives no rows.
    """
    x, y = F.col(a), F.col(b)
    links = materialize(links.where(x != y).select(F.greatest(x, y).alias("node"), F.least(x, y).alias("root")).distinct())
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = (
            both.join(smallest, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .distinct()
        )
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (
            large.join(smallest, "node")
            .select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
            .where("node != root")
            .distinct()
        )
        links = materialize(small)
        after = _state(links)
        if after == before:
            break
        before = after
    return links
