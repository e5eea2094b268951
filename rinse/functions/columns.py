"""Column naming, type roles, missing values and lenient conversions.

Headers of uploaded files may contain dots, spaces or backticks, so every
reference to a user column goes through :func:`column`, which quotes the name.

Missing numbers take two forms, SQL NULL and floating NaN. Every statistic in
the library treats both as missing (:func:`present`), otherwise one NaN would
turn a mean or a deviation into NaN.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote a column name for use inside SQL text."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """A reference to the column called exactly ``name`` (dots and spaces allowed)."""
    return F.col(quote(name))


def field_type(df: DataFrame, name: str) -> T.DataType:
    """The data type of column ``name``; raises ``KeyError`` when it is absent."""
    for field in df.schema.fields:
        if field.name == name:
            return field.dataType
    raise KeyError(name)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StringType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.IntegralType)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """True where the value is NULL, or NaN for floating columns."""
    if is_float(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(c: Column, dtype: T.DataType) -> Column:
    """The value where it is present, NULL where it is NULL or NaN."""
    if is_float(dtype):
        return F.when(~F.isnan(c), c)
    return c


# A whole number written with optional surrounding ASCII spaces, an optional
# sign and an optional fraction that is discarded: " 42", "-3", "1.9", "07".
_LENIENT_INTEGER = r"^ *([+-]?[0-9]+)(\.[0-9]+)? *\z"

_TYPE_ALIASES = {
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "integertype": T.IntegerType(),
    "long": T.LongType(),
    "bigint": T.LongType(),
    "longtype": T.LongType(),
    "short": T.ShortType(),
    "smallint": T.ShortType(),
    "shorttype": T.ShortType(),
    "byte": T.ByteType(),
    "tinyint": T.ByteType(),
    "bytetype": T.ByteType(),
    "double": T.DoubleType(),
    "doubletype": T.DoubleType(),
    "float": T.FloatType(),
    "real": T.FloatType(),
    "floattype": T.FloatType(),
    "string": T.StringType(),
    "str": T.StringType(),
    "stringtype": T.StringType(),
    "boolean": T.BooleanType(),
    "bool": T.BooleanType(),
    "booleantype": T.BooleanType(),
    "date": T.DateType(),
    "datetype": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamptype": T.TimestampType(),
    "decimal": T.DecimalType(10, 0),
    "decimaltype": T.DecimalType(10, 0),
}

_DECIMAL = re.compile(r"^decimal\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)$")


def parse_type(name: str) -> T.DataType:
    """Map a type name from a recipe to a Spark type.

    Accepts SQL names (``int``, ``bigint``, ``decimal(10,2)``) and the class
    names of ``pyspark.sql.types`` (``IntegerType``), case-insensitively.
    Raises ``ValueError`` for anything else.
    """
    if not isinstance(name, str):
        raise ValueError(f"type must be text, got {name!r}")
    key = name.strip().lower()
    if key.endswith("()"):
        key = key[:-2]
    if key in _TYPE_ALIASES:
        return _TYPE_ALIASES[key]
    m = _DECIMAL.match(key)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unknown type {name!r}")


def lenient_cast(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert ``c`` to ``target`` without ever failing: bad values become NULL.

    Text to a whole-number type accepts surrounding ASCII spaces, a sign, ASCII
    digits and a fraction that is discarded ("1.9" gives 1); values outside the
    target range become NULL. Parsing the digits directly (rather than going
    through double) keeps large longs exact. Other conversions use ``try_cast``.
    """
    if is_string(source) and is_integral(target):
        digits = F.regexp_extract(c, _LENIENT_INTEGER, 1)
        return F.when(c.rlike(_LENIENT_INTEGER), digits.try_cast(target))
    if is_float(source) and is_integral(target):
        return F.when(~F.isnan(c), c.try_cast(target))
    return c.try_cast(target)


def sql_expression(text: str) -> Column:
    """A column from SQL expression text, parsed now so that bad text fails before any job.

    ``F.expr`` defers parsing until the plan is analysed; the session's parser
    checks the syntax immediately and raises ``ValueError`` on failure.
    """
    from pyspark.sql import SparkSession

    if not isinstance(text, str) or not text.strip():
        raise ValueError("expression is empty")
    # The active session is per thread; jobs started from worker threads use the default one.
    spark = SparkSession.getActiveSession() or SparkSession._instantiatedSession
    if spark is not None:
        try:
            spark._jsparkSession.sessionState().sqlParser().parseExpression(text)
        except Exception as exc:  # the JVM ParseException arrives wrapped by py4j
            message = str(exc).splitlines()[0] if str(exc) else type(exc).__name__
            raise ValueError(f"cannot parse {text!r}: {message}") from None
    return F.expr(text)
