"""Whole-table statistics and column profiles.

Every function here computes all requested columns in one aggregate (or one
shuffle), never one Spark job per column. Results that are one row per column
are returned as DataFrames; only the scalars needed to build them reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinse.functions.columns import (
    column,
    field_type,
    is_numeric,
    is_string,
    numeric_columns,
    present,
    string_columns,
)
from rinse.operators.quantiles import approx_quantiles, exact_quantiles

UNKNOWN = "UNKNOWN"
SHORT_TEXT = 50  # average length up to which a text column may be categorical
LONG_TEXT = 100  # average length above which a text column is long
CARDINALITY_SHARE = 0.9  # categorical columns have at most this share of distinct values


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``rows``: the number of rows, duplicates and all-NULL rows included."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def _present_values(df: DataFrame, names: list[str]) -> dict[str, Column]:
    return {n: present(column(n), field_type(df, n)) for n in names}


def _per_column(df: DataFrame, names: list[str], stat: str, value: Column, alias: str) -> DataFrame:
    """Unpivot a one-row aggregate into one row per column."""
    spark = df.sparkSession
    if not names:
        return spark.createDataFrame([], f"column_name string, {alias} double")
    aggregated = df.agg(*[value(n).alias(f"c{i}") for i, n in enumerate(names)])
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}").cast("double").alias(alias)) for i, n in enumerate(names)])
    return aggregated.select(F.inline(pairs))


def column_mean(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Mean of the present values (NULL and NaN ignored) of each numeric column."""
    names = columns or numeric_columns(df)
    values = _present_values(df, names)
    return _per_column(df, names, "mean", lambda n: F.avg(values[n]), "mean")


def column_stddev(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Sample standard deviation (n - 1) of the present values; NULL below two values."""
    names = columns or numeric_columns(df)
    values = _present_values(df, names)
    return _per_column(df, names, "stddev", lambda n: F.stddev_samp(values[n]), "stddev")


def column_min(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Smallest present value of each numeric column, as a double."""
    names = columns or numeric_columns(df)
    values = _present_values(df, names)
    return _per_column(df, names, "min", lambda n: F.min(values[n]), "min")


def label_counts(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``(cid, label, count)`` for every non-NULL label of several text expressions.

    ``cid`` is the position of the expression in ``values``. All columns share
    one shuffle, and partial aggregation collapses repeated labels before it.
    """
    entries = [F.struct(F.lit(i).alias("cid"), v.alias("label")) for i, v in enumerate(values.values())]
    exploded = df.select(F.explode(F.array(*entries)).alias("e")).select("e.cid", "e.label")
    return exploded.where(F.col("label").isNotNull()).groupBy("cid", "label").agg(F.count(F.lit(1)).alias("count"))


def _short_key(label: Column) -> Column:
    """At most 32 bytes that tell a text from all others: short texts themselves, a digest of longer ones."""
    return F.when(F.octet_length(label) < 32, label.cast("binary")).otherwise(F.unhex(F.sha2(label, 256)))


def _label_profile(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Per expression: ``column_name, avg_length, distinct_count`` (a row even when all NULL).

    Only short keys are shuffled, however long the texts are.
    """
    spark = df.sparkSession
    names = list(values)
    entries = [F.struct(F.lit(i).alias("cid"), _short_key(v).alias("key"), F.length(v).alias("length")) for i, v in enumerate(values.values())]
    exploded = df.select(F.inline(F.array(*entries))).where(F.col("key").isNotNull())
    counts = exploded.groupBy("cid", "key").agg(F.count(F.lit(1)).alias("count"), F.sum("length").alias("characters"))
    per_cid = counts.groupBy("cid").agg(
        (F.sum("characters") / F.sum("count")).alias("avg_length"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.sum("count").alias("present_rows"),
    )
    catalog = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "cid int, column_name string")
    return (
        catalog.join(F.broadcast(per_cid), "cid", "left")
        .select(
            "cid",
            "column_name",
            F.col("avg_length").cast("double").alias("avg_length"),
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
            F.coalesce(F.col("present_rows"), F.lit(0)).cast("long").alias("present_rows"),
        )
    )


def string_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Average length in characters and exact distinct count of each text column."""
    names = columns or string_columns(df)
    return _label_profile(df, {n: column(n) for n in names}).orderBy("cid").drop("cid", "present_rows")


def approx_string_profile(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.0125) -> DataFrame:
    """Exact average length and a HyperLogLog distinct count with relative standard error ``rsd``.

    The default puts a 5% error bound four standard errors out; smaller
    ``rsd`` values cost markedly more per row.
    """
    names = columns or string_columns(df)
    return _per_column_pairs(
        df,
        names,
        [
            ("avg_length", lambda n: F.avg(F.length(column(n))).cast("double")),
            ("approx_distinct", lambda n: F.approx_count_distinct(column(n), rsd).cast("long")),
        ],
    )


def _per_column_pairs(df: DataFrame, names: list[str], stats: list) -> DataFrame:
    aggs = []
    for i, n in enumerate(names):
        for k, (_, fn) in enumerate(stats):
            aggs.append(fn(n).alias(f"c{i}_{k}"))
    aggregated = df.agg(*aggs)
    structs = [
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"c{i}_{k}").alias(s) for k, (s, _) in enumerate(stats)])
        for i, n in enumerate(names)
    ]
    return aggregated.select(F.inline(F.array(*structs)))


def class_expr(avg_length: Column, distinct: Column, rows: Column) -> Column:
    return (
        F.when((avg_length <= SHORT_TEXT) & (distinct <= F.lit(CARDINALITY_SHARE) * rows), "categorical")
        .when((avg_length > SHORT_TEXT) & (avg_length <= LONG_TEXT), "moderate")
        .otherwise("long")
    )


def classify_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Label each text column as the automatic cleaning does, after the UNKNOWN fill."""
    names = columns or string_columns(df)
    filled = {n: F.coalesce(column(n), F.lit(UNKNOWN)) for n in names}
    profile = _label_profile(df, filled)
    # After the fill no value is NULL, so every column's present rows equal the row count.
    return profile.select(
        "cid",
        "column_name",
        "avg_length",
        "distinct_count",
        class_expr(F.col("avg_length"), F.col("distinct_count"), F.col("present_rows")).alias("class"),
    ).orderBy("cid").drop("cid")


def quartile_fences(
    df: DataFrame, columns: list[str] | None = None, *, max_candidates: int | None = None
) -> DataFrame:
    """Exact Q1, Q3, IQR and 1.5 x IQR fences of each numeric column."""
    names = columns or numeric_columns(df)
    kwargs = {} if max_candidates is None else {"max_candidates": max_candidates}
    quart, _, _ = exact_quantiles(df, _present_values(df, names), [0.25, 0.75], **kwargs)
    rows = []
    for n in names:
        q1, q3 = quart[n]
        rows.append((n, *fences(q1, q3)))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, q1 double, q3 double, iqr double, lower_fence double, upper_fence double"
    )


def fences(q1: float | None, q3: float | None) -> tuple:
    if q1 is None or q3 is None:
        return (None, None, None, None, None)
    iqr = q3 - q1
    return (float(q1), float(q3), float(iqr), q1 - 1.5 * iqr, q3 + 1.5 * iqr)


def approx_quartile_fences(df: DataFrame, columns: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Quartiles with rank error at most ``n / accuracy`` and their fences, in one scan."""
    names = columns or numeric_columns(df)
    quart = approx_quantiles(df, _present_values(df, names), [0.25, 0.75], accuracy)
    rows = []
    for n in names:
        q1, q3 = quart[n]
        f = fences(q1, q3)
        rows.append((n, f[0], f[1], f[3], f[4]))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, q1 double, q3 double, lower_fence double, upper_fence double"
    )


def role(dtype: T.DataType) -> str:
    """``string`` for text, ``numerical`` for numbers, ``other`` for everything else."""
    if is_string(dtype):
        return "string"
    if is_numeric(dtype):
        return "numerical"
    return "other"


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, lower-case type name and role."""
    rows = [(i, f.name, f.dataType.simpleString().lower(), role(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string, role string")


_SIMPLE_AGG = {
    "count": F.count,
    "sum": F.sum,
    "avg": F.avg,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "stddev": F.stddev_samp,
    "stddev_samp": F.stddev_samp,
    "stddev_pop": F.stddev_pop,
    "count_distinct": F.count_distinct,
}


def aggregate_expr(df: DataFrame, spec: str) -> Column:
    """An aggregate from text such as ``count(*)``, ``sum(reads)`` or ``max(x)``.

    Simple ``fn(column)`` forms treat NaN as missing, like every statistic in
    the library; anything else is parsed as a Spark SQL aggregate expression.
    """
    import re

    m = re.fullmatch(r"\s*([A-Za-z_]+)\s*\(\s*(.*?)\s*\)\s*", spec)
    if m:
        fn, arg = m.group(1).lower(), m.group(2)
        if arg == "*" and fn == "count":
            return F.count(F.lit(1))
        name = arg[1:-1].replace("``", "`") if arg.startswith("`") and arg.endswith("`") else arg
        if fn in _SIMPLE_AGG and name in df.columns:
            return _SIMPLE_AGG[fn](present(column(name), field_type(df, name)))
    return F.expr(spec)
