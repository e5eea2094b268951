"""Exact rank quantiles per group, without gathering any group in one task.

For every group key and probability ``p`` the answer is the value at rank
``ceil(p * n)`` among the group's ``n`` present values (no interpolation).

1. Values collapse to ``(key, value, count)`` with partial aggregation, so
   repeated values cost one row per task.
2. The collapsed rows are range-sorted by (key, value) across all tasks; each
   task's block of a key gets its row total, and a running sum over the blocks
   (one row per key and task, a small table) says how many of the key's values
   precede each block.
3. Each target rank falls in exactly one block; only that block is scanned,
   with a running count inside it. A block is at most one sorted partition, so
   a key holding a third of the rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinse.session import materialize


def _keys_equal(keys: list[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def grouped_quantiles(values: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """Per key: ``n`` (present values) and one column ``q{i}`` per probability.

    ``values`` holds one row per value; NULL values are ignored. Keys may be NULL.
    """
    present = values.where(F.col(value).isNotNull())
    counted = present.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))
    ordered = counted.orderBy(*[F.col(k).asc_nulls_first() for k in keys], F.col(value).asc())
    sorted_rows = materialize(
        ordered.select(*keys, F.col(value).alias("v"), "c", F.spark_partition_id().alias("pid"),
                       F.monotonically_increasing_id().alias("pos"))
    )
    earlier = Window.partitionBy(*keys).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = materialize(
        sorted_rows.groupBy(*keys, "pid")
        .agg(F.sum("c").alias("rows"))
        .select(*keys, "pid", "rows", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    )
    totals = blocks.groupBy(*keys).agg(F.sum("rows").alias("n"))
    ranks = F.array(
        *[
            F.struct(F.lit(i).alias("qi"), F.greatest(F.ceil(F.lit(p) * F.col("n") - F.lit(1e-9)), F.lit(1)).alias("rank"))
            for i, p in enumerate(probs)
        ]
    )
    targets = totals.select(*keys, F.explode(ranks).alias("t")).select(*keys, "t.qi", "t.rank")
    located = (
        targets.alias("t")
        .join(
            blocks.alias("b"),
            _keys_equal(keys, "t", "b")
            & (F.col("t.rank") > F.col("b.before"))
            & (F.col("t.rank") <= F.col("b.before") + F.col("b.rows")),
        )
        .select(*[F.col(f"t.{k}").alias(k) for k in keys], "t.qi", "t.rank", "b.pid", "b.before")
    )
    inside = (
        sorted_rows.alias("s")
        .join(located.alias("l"), _keys_equal(keys, "s", "l") & (F.col("s.pid") == F.col("l.pid")))
        .select(*[F.col(f"l.{k}").alias(k) for k in keys], "l.qi", "l.rank", "l.before", "s.v", "s.c", "s.pos")
    )
    running = Window.partitionBy(*keys, "qi").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    hits = inside.withColumn("cum", F.col("before") + F.sum("c").over(running)).where(
        (F.col("cum") >= F.col("rank")) & (F.col("cum") - F.col("c") < F.col("rank"))
    )
    answers = hits.groupBy(*keys).agg(
        *[F.max(F.when(F.col("qi") == i, F.col("v"))).alias(f"q{i}") for i in range(len(probs))]
    )
    return (
        totals.alias("a")
        .join(answers.alias("b"), _keys_equal(keys, "a", "b"), "left")
        .select(*[F.col(f"a.{k}").alias(k) for k in keys], "a.n", *[F.col(f"b.q{i}") for i in range(len(probs))])
    )
