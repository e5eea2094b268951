"""Frequency-ranked label dictionaries and their joins.

A label's index is its rank by descending row count from 0.0, ties broken by
the label in binary (code point) order, the order Spark ML's ``StringIndexer``
uses by default.

Dictionaries are ranked in Spark, never on the driver:

- Small ones (their measured size is below ``broadcast_bytes``, by default the
  session's ``spark.sql.autoBroadcastJoinThreshold``) are ranked with
  one window per column and joined with a broadcast hash join, so the data is
  not shuffled.
- Large ones are range-sorted across all tasks; each label's index is the
  number of labels in earlier partitions plus its position in its own, using
  per-partition counts (one row per partition). The data then joins the
  dictionary with a shuffle join, where adaptive execution splits labels that
  hold a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinse.functions.columns import column
from rinse.session import materialize

DEFAULT_BROADCAST_BYTES = None  # None: the session's spark.sql.autoBroadcastJoinThreshold
_ROW_OVERHEAD = 48  # bytes per dictionary row beyond the label's characters


def broadcast_limit(spark) -> int:
    """The session's broadcast-join size limit in bytes (0 when broadcasting is disabled)."""
    limit = int(spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold())
    return max(limit, 0)


def fits_broadcast(stats: DataFrame, rows: int) -> bool:
    """Whether ``rows`` rows of statistics, 16 bytes a value, stay below the session's broadcast limit."""
    return rows * (_ROW_OVERHEAD + 16 * len(stats.columns)) <= broadcast_limit(stats.sparkSession)


def rank_labels(counts: DataFrame, cids: list[int], sizes: dict[int, tuple[int, float]], broadcast_bytes: int | None) -> dict[int, tuple[DataFrame, bool]]:
    """Rank the labels of the given ``cid`` values of a ``(cid, label, count)`` table.

    ``sizes`` gives, per cid, the number of labels and their total length, used
    to decide between the broadcast and the shuffle path. Returns per cid the
    ``(label, index)`` DataFrame and whether it may be broadcast.
    """
    if broadcast_bytes is None:
        broadcast_bytes = broadcast_limit(counts.sparkSession)
    small = [c for c in cids if sizes[c][0] * _ROW_OVERHEAD + sizes[c][1] <= broadcast_bytes]
    total_small = sum(sizes[c][0] * _ROW_OVERHEAD + sizes[c][1] for c in small)
    # Joined together the small dictionaries must still fit; otherwise demote the largest.
    small.sort(key=lambda c: sizes[c][0])
    while small and total_small > broadcast_bytes:
        c = small.pop()
        total_small -= sizes[c][0] * _ROW_OVERHEAD + sizes[c][1]
    large = [c for c in cids if c not in small]
    out: dict[int, tuple[DataFrame, bool]] = {}
    if small:
        # Small dictionaries stay part of the final plan: each is computed once, as
        # the build side of its broadcast join, and Spark reuses the shared shuffle.
        order = Window.partitionBy("cid").orderBy(F.col("count").desc(), F.col("label").asc())
        ranked = counts.where(F.col("cid").isin(small)).select(
            "cid", "label", (F.row_number().over(order) - 1).cast("double").alias("index")
        )
        for c in small:
            out[c] = (ranked.where(F.col("cid") == c).select("label", "index"), True)
    if large:
        ranked = distributed_rank(counts.where(F.col("cid").isin(large)))
        for c in large:
            out[c] = (ranked.where(F.col("cid") == c).select("label", "index"), False)
    return out


def distributed_rank(counts: DataFrame) -> DataFrame:
    """Consecutive ranks over a range-sorted table, without a single-task window."""
    sorted_rows = counts.orderBy(F.col("cid").asc(), F.col("count").desc(), F.col("label").asc())
    positioned = materialize(
        sorted_rows.select(
            "cid",
            "label",
            F.spark_partition_id().alias("pid"),
            F.monotonically_increasing_id().alias("pos"),
        )
    )
    # One row per (cid, partition): how many of the cid's labels it holds and where they start.
    blocks = positioned.groupBy("cid", "pid").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("start"))
    before = Window.partitionBy("cid").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(blocks.select("cid", "pid", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    small = fits_broadcast(offsets, offsets.count())
    return positioned.join(F.broadcast(offsets) if small else offsets, ["cid", "pid"]).select(
        "cid", "label", (F.col("offset") + F.col("pos") - F.col("start")).cast("double").alias("index")
    )


def join_index(df: DataFrame, key: Column, dictionary: DataFrame, out_name: str, broadcast: bool) -> DataFrame:
    """Append ``out_name``, the dictionary index of ``key`` (NULL when absent), or replace it in place."""
    tag = f"__label_{abs(hash(out_name)) % 10**8}"
    right = dictionary.select(F.col("label").alias(tag), F.col("index").alias(tag + "_i"))
    if broadcast:
        right = F.broadcast(right)
    joined = df.join(right, key == F.col(tag), "left")
    cols = []
    replaced = False
    for c in df.columns:
        if c == out_name:
            cols.append(F.col(tag + "_i").alias(out_name))
            replaced = True
        else:
            cols.append(column(c))
    if not replaced:
        cols.append(F.col(tag + "_i").alias(out_name))
    return joined.select(*cols)
