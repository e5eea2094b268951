"""Projections, filters, casts, grouping and sorting rules.

Names are matched exactly, case included. Dropping or renaming a column that
does not exist changes nothing; every other rule that names an absent column
raises :class:`RuleError` while the plan is built.
"""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinse.functions.columns import (
    column,
    field_type,
    is_numeric,
    is_string,
    lenient_cast,
    parse_type,
    sql_expression,
)
from rinse.operators.errors import RuleError
from rinse.operators.profile import aggregate_expr


def require(df: DataFrame, *names: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise RuleError(f"no column named {missing[0]!r}; columns are {df.columns}")


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep only ``columns``, in that order."""
    if isinstance(columns, str):
        columns = [columns]
    require(df, *columns)
    return df.select(*[column(c) for c in columns])


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Remove column ``name``; an absent name changes nothing."""
    if name not in df.columns:
        return df
    return df.select(*[column(c) for c in df.columns if c != name])


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename ``old`` to ``new`` in place; an absent ``old`` changes nothing.

    The renamed column takes the place of another column that has the new name.
    """
    if old not in df.columns:
        return df
    if not isinstance(new, str) or not new:
        raise RuleError(f"rename of {old!r} needs a new name")
    return df.select(*[column(c).alias(new) if c == old else column(c) for c in df.columns if c == old or c != new])


def cast_column(df: DataFrame, name: str, type_name: str) -> DataFrame:
    """Convert ``name`` in place to the named type; bad values become NULL."""
    require(df, name)
    try:
        target = parse_type(type_name)
    except ValueError as exc:
        raise RuleError(str(exc)) from None
    source = field_type(df, name)
    converted = lenient_cast(column(name), source, target).alias(name)
    return df.select(*[converted if c == name else column(c) for c in df.columns])


def with_column(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add ``name`` computed from a SQL expression, or replace it in place."""
    try:
        value = sql_expression(expression)
    except ValueError as exc:
        raise RuleError(f"withColumn: {exc}") from None
    if name in df.columns:
        return df.select(*[value.alias(name) if c == name else column(c) for c in df.columns])
    return df.select(*[column(c) for c in df.columns], value.alias(name))


def filter_expression(df: DataFrame, condition: str) -> DataFrame:
    """Keep rows for which a Spark SQL predicate is true (NULL counts as false)."""
    return df.where(predicate(condition))


def predicate(condition: str) -> Column:
    """Parse a SQL predicate now, so that bad text fails before any data is read."""
    try:
        return sql_expression(condition)
    except ValueError as exc:
        raise RuleError(f"filter: {exc}") from None


def _number(value) -> int | float | Decimal:
    if isinstance(value, bool):
        raise RuleError(f"{value!r} is not a number")
    if isinstance(value, (int, float)):
        return value
    if isinstance(value, str):
        text = value.strip()
        try:
            return int(text)
        except ValueError:
            pass
        try:
            return float(Decimal(text))
        except (InvalidOperation, ValueError):
            raise RuleError(f"{value!r} is not a number") from None
    raise RuleError(f"{value!r} is not a number")


def compare_value(df: DataFrame, name: str, value) -> tuple[Column, Column]:
    """The column and the literal to compare it with, by the column's type.

    A text column compares as text with a text value (binary order), and as a
    number with a numeric value. A numeric column compares numerically with the
    value as written (``1.5`` stays 1.5 on an integer column).
    """
    require(df, name)
    dtype = field_type(df, name)
    c = column(name)
    if value is None:
        raise RuleError(f"filter on {name!r} needs a value")
    if is_string(dtype):
        if isinstance(value, str):
            return c, F.lit(value)
        return c.try_cast("double"), F.lit(float(_number(value)))
    if is_numeric(dtype):
        return c, F.lit(_number(value))
    if isinstance(dtype, T.BooleanType):
        text = str(value).strip().lower()
        if text not in ("true", "false"):
            raise RuleError(f"{value!r} is not a boolean")
        return c, F.lit(text == "true")
    return c, F.lit(str(value)).try_cast(dtype)


def filter_equals(df: DataFrame, name: str, value) -> DataFrame:
    c, v = compare_value(df, name, value)
    return df.where(c == v)


def filter_greater_than(df: DataFrame, name: str, value) -> DataFrame:
    c, v = compare_value(df, name, value)
    return df.where(c > v)


def filter_less_than(df: DataFrame, name: str, value) -> DataFrame:
    c, v = compare_value(df, name, value)
    return df.where(c < v)


FILTER_CONDITIONS = {
    "equals": filter_equals,
    "greater_than": filter_greater_than,
    "less_than": filter_less_than,
}


def group_by(df: DataFrame, columns: list[str], aggregates: dict[str, str] | list[str] | None = None) -> DataFrame:
    """Grouped aggregates; without aggregates, a row count named ``count``.

    NULL keys form one group. Partial aggregation runs before the shuffle, so a
    key holding a third of the rows costs no more than any other.
    """
    if isinstance(columns, str):
        columns = [columns]
    require(df, *columns)
    keys = [column(c) for c in columns]
    if not aggregates:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    if isinstance(aggregates, dict):
        exprs = [aggregate_expr(df, spec).alias(out) for out, spec in aggregates.items()]
    else:
        exprs = [aggregate_expr(df, spec).alias(spec) for spec in aggregates]
    return df.groupBy(*keys).agg(*exprs)


def aggregate(df: DataFrame, aggregates: dict[str, str] | list[str]) -> DataFrame:
    """Whole-table aggregates in one row."""
    if isinstance(aggregates, dict):
        return df.agg(*[aggregate_expr(df, spec).alias(out) for out, spec in aggregates.items()])
    return df.agg(*[aggregate_expr(df, spec).alias(spec) for spec in aggregates])


def order_by(df: DataFrame, columns: list[str] | str, direction: str = "ascending") -> DataFrame:
    """Global sort: ascending with NULLs first by default, descending with NULLs last.

    Spark range-partitions the rows by sampled bounds, so the sort is spread over
    all tasks. Rows with equal keys may come in any order, so a unique row id
    breaks ties: the range bounds can then split a value shared by a third of
    the rows across many tasks instead of sorting it in one. Writing the result
    keeps the order only with ``keep_order`` (see
    :func:`rinse.sources.files.write_single_csv`).
    """
    if isinstance(columns, str):
        columns = [columns]
    require(df, *columns)
    desc = str(direction).lower() in ("desc", "descending")
    keys = [column(c).desc_nulls_last() if desc else column(c).asc_nulls_first() for c in columns]
    tie = "__tie"
    while tie in df.columns:
        tie += "_"
    with_tie = df.withColumn(tie, F.monotonically_increasing_id())
    return with_tie.orderBy(*keys, F.col(tie)).drop(tie)


def dedupe_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """One row per distinct row with the number of copies.

    NULL equals NULL and NaN equals NaN, as in Spark's grouping. Copies collapse
    in the map-side partial aggregate, so one row repeated a billion times is
    shuffled once per task.
    """
    return df.groupBy(*[column(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(count_name))
