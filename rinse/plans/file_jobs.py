"""Jobs that read an uploaded file, clean it and write the result as files.

Each job returns the table it wrote, read back from the output folder with the
written schema, so callers see exactly what landed on storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinse.operators.features import zscore_in_place
from rinse.operators.missing import drop_incomplete_rows
from rinse.operators.relational import select_columns
from rinse.plans.recipe import apply_recipe
from rinse.sources.files import (
    read_csv,
    read_tsv,
    write_csv,
    write_single_csv,
    write_text,
    write_tsv,
)


def zscore_csv_job(
    spark: SparkSession, input_path: str, output_path: str, column: str = "reads", schema=None
) -> DataFrame:
    """Replace ``column`` by its z-score and write sharded CSV parts with a header."""
    df = read_csv(spark, input_path, schema=schema)
    out = zscore_in_place(df, column)
    write_csv(out, output_path, header=True)
    return read_csv(spark, output_path, schema=out.schema)


def drop_incomplete_rows_job(spark: SparkSession, input_path: str, output_path: str, schema=None) -> DataFrame:
    """Drop rows with any missing value and write the rest as text lines, comma-separated and without a header."""
    df = read_csv(spark, input_path, schema=schema)
    out = drop_incomplete_rows(df)
    write_text(out, output_path)
    return read_csv(spark, output_path, schema=out.schema, header=False)


def tsv_projection_job(
    spark: SparkSession, input_path: str, output_path: str, columns: list[str], schema=None
) -> DataFrame:
    """Keep ``columns`` of a tab-separated file and write them tab-separated with a header."""
    df = read_tsv(spark, input_path, schema=schema)
    out = select_columns(df, columns)
    write_tsv(out, output_path, header=True)
    return read_tsv(spark, output_path, schema=out.schema)


def recipe_csv_job(
    spark: SparkSession, input_path: str, output_path: str, recipe, schema=None, header: bool = False
) -> DataFrame:
    """Apply a recipe to a CSV file and write CSV parts (without a header by default), overwriting."""
    df = read_csv(spark, input_path, schema=schema)
    out = apply_recipe(df, recipe)
    write_csv(out, output_path, header=header)
    return read_csv(spark, output_path, schema=out.schema, header=header)


def single_csv_export(df: DataFrame, output_path: str, keep_order: bool = False) -> DataFrame:
    """Write ``df`` as exactly one CSV file with a header, replacing earlier output."""
    write_single_csv(df, output_path, keep_order=keep_order)
    return read_csv(df.sparkSession, output_path, schema=df.schema)


def plate_log_export(wells: DataFrame, output_path: str) -> DataFrame:
    """Write one CSV record per plate, with the notes of its wells on separate lines of one cell, and read the log back.

    A plate's notes must fit into one cell, so one task gathers them; other values are added up before
    the shuffle. A plate without notes has none, and a plate without a name reads as missing.
    """
    note = F.when(F.col("note").isNotNull(), F.struct("well", "well_id", F.concat("well", F.lit(": "), "note").alias("line")))
    lines = F.transform(F.array_sort(F.collect_list(note)), lambda n: n["line"])
    log = wells.groupBy("plate").agg(F.min("run_date").alias("run_date"), F.count("*").alias("wells"), lines.alias("lines"))
    out = log.select("plate", "run_date", "wells", F.when(F.size("lines") > 0, F.array_join("lines", "\n")).alias("notes"))
    write_csv(out, output_path)
    return read_csv(wells.sparkSession, output_path, schema=out.schema)
