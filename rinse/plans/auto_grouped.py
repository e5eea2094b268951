"""Automatic cleaning with statistics per group, for all groups in one set of jobs.

The service cleans every dataset by its own statistics. Running
:func:`rinse.plans.auto.auto_clean` once per group would start a job per
group; here every statistic is a grouped aggregate instead (means, lengths,
label counts, deviations, exact quartiles), joined back to the rows, so the
number of jobs does not depend on the number of groups.

Within each group the five steps and their conditions are those of
``auto_clean``. A derived column exists when its condition holds in at least
one group, and is NULL in the rows of groups where it does not: ``<c>_index``
where the text column is not categorical in the group, ``<c>_normalized``
where the group's filled deviation is 0. The group column itself is a key and
is neither encoded nor normalized.

The rows are stored once with a number each. Statistics then travel with the
numbers and labels that need them, and whole rows, with their long texts, move
only once, to meet their results.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinse.functions.columns import column, field_type, is_missing, is_numeric, is_string, present
from rinse.operators.dictionary import fits_broadcast
from rinse.operators.grouped_quantiles import grouped_quantiles
from rinse.operators.missing import UNKNOWN
from rinse.operators.profile import CARDINALITY_SHARE, SHORT_TEXT
from rinse.session import materialize, scratch_path


def _join(left: DataFrame, right: DataFrame, rows: int | None = None, keys: tuple = ("__g",), how: str = "left") -> DataFrame:
    """Join on keys that may be NULL; a right side whose number of ``rows`` is known is broadcast if it is small."""
    right = right.withColumnsRenamed({k: f"{k}_right" for k in keys})
    if rows is not None and fits_broadcast(right, rows):
        right = F.broadcast(right)
    return left.join(right, reduce(and_, [left[k].eqNullSafe(right[f"{k}_right"]) for k in keys]), how).drop(*[f"{k}_right" for k in keys])


def auto_clean_by_group(df: DataFrame, group: str, *, outliers: bool = True) -> DataFrame:
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "grouped-rows")
    fields = [f for f in df.schema.fields if f.name != group]
    text = [f.name for f in fields if is_string(f.dataType)]
    numbers = [f.name for f in fields if is_numeric(f.dataType)]

    df.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    rows = stored.select(
        "__row", column(group).alias("__g"), *[F.coalesce(column(c), F.lit(UNKNOWN)).alias(c) if c in text else column(c) for c in df.columns]
    )

    # Per group: rows, pre-fill means, text lengths after the fill.
    stats = materialize(
        rows.groupBy("__g").agg(
            F.count(F.lit(1)).alias("__n"),
            *[F.avg(present(column(c), field_type(df, c))).alias(f"__m{i}") for i, c in enumerate(numbers)],
            *[F.avg(F.length(column(c))).alias(f"__l{i}") for i, c in enumerate(text)],
        )
    )
    sizes = stats.agg(F.count("*").alias("groups"), *[F.count_if(F.col(f"__l{i}") <= SHORT_TEXT).alias(f"short{i}") for i in range(len(text))]).first()
    groups = sizes["groups"]

    codes, categorical = _codes(rows, stats, text, sizes)

    # Fill numbers with their group's pre-fill mean (truncated toward zero for integers).
    filled = _join(rows.select("__row", "__g", *[column(c) for c in numbers]), stats.select("__g", *[f"__m{i}" for i in range(len(numbers))]), groups)
    means = [f"__m{i}" for i in range(len(numbers))]
    fills = []
    for i, c in enumerate(numbers):
        dtype = field_type(df, c)
        fill = F.col(f"__m{i}").cast(dtype)
        fills.append(F.when(is_missing(column(c), dtype) & fill.isNotNull(), fill).otherwise(column(c)).alias(c))
    filled = filled.select("__row", "__g", *means, *fills)
    values = {c: present(column(c), field_type(df, c)).cast("double") for c in numbers}

    # Per group: filled deviations and exact quartiles.
    second = materialize(filled.groupBy("__g").agg(F.count("*").alias("__rows"), *[F.stddev_samp(values[c]).alias(f"__s{i}") for i, c in enumerate(numbers)]))
    if outliers and numbers:
        long = filled.select(
            "__g",
            F.explode(F.array(*[F.struct(F.lit(i).alias("cid"), values[c].alias("x")) for i, c in enumerate(numbers)])).alias("e"),
        ).select("__g", "e.cid", "e.x")
        quart = grouped_quantiles(long, ["__g", "cid"], "x", [0.25, 0.75])
        iqr = F.col("q1") - F.col("q0")
        fences = quart.select("__g", "cid", (F.col("q0") - 1.5 * iqr).alias("lo"), (F.col("q1") + 1.5 * iqr).alias("hi"))
        bounds = fences.groupBy("__g").agg(
            *[F.max(F.when(F.col("cid") == i, F.col("lo"))).alias(f"__lo{i}") for i in range(len(numbers))],
            *[F.max(F.when(F.col("cid") == i, F.col("hi"))).alias(f"__hi{i}") for i in range(len(numbers))],
        )
        second = materialize(_join(second, bounds))

    normalized = []
    if numbers:
        # A z-score column exists when some group has a nonzero or undefined deviation.
        wanted = second.agg(
            *[F.max(F.when(F.col(f"__s{i}").isNull() | (F.col(f"__s{i}") != 0), 1)).alias(f"w{i}") for i in range(len(numbers))]
        ).first()
        normalized = [i for i in range(len(numbers)) if wanted[f"w{i}"]]

    additions = []
    if outliers:
        total = F.lit(0)
        for i, c in enumerate(numbers):
            outside = (values[c] < F.col(f"__lo{i}")) | (values[c] > F.col(f"__hi{i}"))
            total = total + F.when(outside, 1).otherwise(0)
        additions.append(total.cast("int").alias("total_outliers"))
    for i in normalized:
        c = numbers[i]
        s = F.col(f"__s{i}")
        additions.append(F.when(s != 0, (values[c] - F.col(f"__m{i}")) / s).alias(f"{c}_normalized"))
    derived = _join(filled, second.drop("__rows"), groups).select("__row", *[column(c) for c in numbers], *additions)

    out = rows.drop("__g", *numbers).join(derived, "__row")
    if codes is not None:
        out = out.join(codes, "__row", "left")
    added = [c for c in derived.columns if c != "__row" and c not in numbers]
    return out.select(*[column(c) for c in [*df.columns, *[f"{text[cid]}_index" for cid in categorical], *added]])


def _codes(rows: DataFrame, stats: DataFrame, text: list[str], sizes) -> tuple[DataFrame | None, list[int]]:
    """Per row number, the index of each label that is categorical in its group; and the columns that have such."""
    entries = []
    for i, c in enumerate(text):
        labels = rows.select("__row", "__g", F.lit(i).alias("cid"), column(c).alias("label"))
        if 0 < sizes[f"short{i}"] < sizes["groups"]:
            # Long texts of other groups never enter the label shuffle.
            labels = _join(labels, stats.where(F.col(f"__l{i}") <= SHORT_TEXT).select("__g"), sizes[f"short{i}"], how="left_semi")
        if sizes[f"short{i}"]:
            entries.append(labels)
    if not entries:
        return None, []
    labels = reduce(DataFrame.unionAll, entries)
    counts = materialize(labels.groupBy("__g", "cid", "label").agg(F.count(F.lit(1)).alias("count")))
    distinct = counts.groupBy("__g", "cid").agg(F.count(F.lit(1)).alias("d"))
    flags = materialize(
        _join(distinct, stats.select("__g", "__n"), sizes["groups"]).where(F.col("d") <= F.lit(CARDINALITY_SHARE) * F.col("__n")).select("__g", "cid")
    )
    found = {r["cid"]: r["count"] for r in flags.groupBy("cid").count().collect()}
    if not found:
        return None, []
    key, flagged = ("__g", "cid"), sum(found.values())
    ranked = _rank_per_group(materialize(_join(counts, flags, flagged, key, "left_semi")))
    if fits_broadcast(flags, flagged):
        labels = _join(labels, flags, flagged, key, "left_semi")
    codes = _join(labels, ranked, keys=(*key, "label"), how="inner")
    return codes.groupBy("__row").agg(*[F.max(F.when(F.col("cid") == i, F.col("index"))).alias(f"{text[i]}_index") for i in sorted(found)]), sorted(found)


def _rank_per_group(counts: DataFrame) -> DataFrame:
    """Frequency rank per (group, column) with the same distributed ranking as whole-table dictionaries."""
    from rinse.operators.dictionary import distributed_rank

    keyed = counts.select(F.struct("__g", "cid").alias("key"), "label", "count")
    ranked = distributed_rank(keyed.withColumnRenamed("key", "cid"))
    return ranked.select(F.col("cid.__g").alias("__g"), F.col("cid.cid").alias("cid"), "label", "index")
