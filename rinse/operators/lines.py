"""Operators on landed text files: line cleaning, admission, delivery log, parsing.

A landed file is identified by its bucket and generation (the object version).
Storage notifications may arrive twice or days late; every operator here counts
a written file once, whatever its notifications look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinse.functions.text import clean_line, contains_keyword, nan_field_count, strip_spaces

OUTPUT_PREFIX = "Out_"
KEYWORD = "input"


def clean_lines(lines: DataFrame, value: str = "value", keep_positions: bool = False) -> DataFrame:
    """Replace ``value`` by its cleaned line; all other columns unchanged."""
    return lines.withColumn(value, clean_line(F.col(value), keep_positions=keep_positions))


def output_name(file_name: Column) -> Column:
    return F.concat(F.lit(OUTPUT_PREFIX), file_name)


def admit_input_files(events: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """One row per written file (bucket, generation) whose name contains ``keyword``.

    Redelivered notifications are copies of the same row, so grouping by the
    file's identity collapses them; the name test uses Unicode lower case.
    """
    admitted = events.where(contains_keyword(F.col("file_name"), keyword))
    return admitted.groupBy("bucket", "generation").agg(
        F.min("file_name").alias("file_name"),
        output_name(F.min("file_name")).alias("output_name"),
        F.min("written_at").alias("written_at"),
    )


def notification_log(events: DataFrame) -> DataFrame:
    """One record per written file with its first delivery and delivery delay in seconds."""
    return events.groupBy("bucket", "generation").agg(
        F.min("file_name").alias("file_name"),
        F.min("size_bytes").alias("size_bytes"),
        F.min("written_at").alias("written_at"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.count(F.lit(1)).alias("deliveries"),
        ((F.unix_micros(F.min("delivered_at")) - F.unix_micros(F.min("written_at"))) / F.lit(1_000_000.0)).alias(
            "delay_seconds"
        ),
    )


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: line count, NaN fields removed by cleaning, lines that clean to nothing, longest line."""
    return lines.groupBy("generation").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(nan_field_count(F.col("value"))).cast("long").alias("nan_fields"),
        F.count(F.when(clean_line(F.col("value")) == "", 1)).alias("empty_lines"),
        F.max(F.length("value")).alias("max_length"),
    )


# The columns of a landed reads file, in header order.
READ_FIELDS = ["sequence_id", "experiment_type", "reads", "signal_to_noise", "comment"]
# Field texts that mean "no value".
NULL_TOKENS = ["", "NaN", "nan", "NULL", "N/A"]
# One field and the comma before it: commas count as text between double quotes.
_FIELD = r',([^,"]*+(?:"[^"]*+(?:"|\z)[^,"]*+)*+)'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _unquote(f: Column) -> Column:
    s = strip_spaces(f)
    quoted = s.startswith('"') & s.endswith('"') & (F.length(s) >= 2)
    inner = F.regexp_replace(F.substring(s, F.lit(2), F.length(s) - 2), '""', '"')
    return strip_spaces(F.when(quoted, inner).otherwise(s))


def parse_read_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines (``line_no > 0``) of landed reads files into typed columns.

    Fields are split on commas outside double quotes, unquoted and stripped;
    ``''``, ``NaN``, ``nan``, ``NULL`` and ``N/A`` mean NULL. ``error`` names the
    first problem (``field_count``, ``bad_reads``, ``bad_signal``) and the typed
    fields are NULL on such lines.
    """
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), F.col("value")), F.lit(_FIELD), 1), _unquote)
    parsed = lines.where(F.col("line_no") > 0).select("generation", "line_no", fields.alias("f"))

    def field(i: int) -> Column:
        v = F.element_at(F.col("f"), i + 1)
        return F.when(~v.isin(*NULL_TOKENS), v)

    reads_text, signal_text = field(2), field(3)
    reads = reads_text.try_cast("int")
    error = (
        F.when(F.size("f") != len(READ_FIELDS), "field_count")
        .when(reads_text.isNotNull() & (~reads_text.rlike(_INTEGER) | reads.isNull()), "bad_reads")
        .when(signal_text.isNotNull() & ~signal_text.rlike(_DECIMAL), "bad_signal")
    )
    ok = error.isNull()
    return parsed.select(
        "generation",
        "line_no",
        error.alias("error"),
        F.when(ok, field(0)).alias("sequence_id"),
        F.when(ok, field(1)).alias("experiment_type"),
        F.when(ok, reads).alias("reads"),
        F.when(ok, signal_text.try_cast("double")).alias("signal_to_noise"),
        F.when(ok, field(4)).alias("comment"),
    )


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good lines as a typed table and bad lines (with their error) for quarantine."""
    good = parsed.where(F.col("error").isNull()).drop("error")
    bad = parsed.where(F.col("error").isNotNull()).select("generation", "line_no", "error")
    return good, bad


def write_parsed_reads(parsed: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Write good lines and quarantined lines as two Parquet tables, replacing earlier output."""
    good, bad = split_parsed(parsed)
    good.write.mode("overwrite").parquet(good_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
