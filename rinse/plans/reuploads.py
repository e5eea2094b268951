"""Clean re-uploads by statistics of their dataset's first upload.

Codes and scales then mean the same in every version of a dataset. Statistics
and label codes are stored as tables, so later uploads can be cleaned without
reading the first one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinse.functions.columns import column, field_type, present
from rinse.operators.dictionary import distributed_rank

PAIR = ["user_name", "dataset"]


def first_uploads(uploads: DataFrame) -> DataFrame:
    """Per (user_name, dataset), the earliest upload (ties: the smaller ``upload_id``) as ``first_upload``."""
    return uploads.groupBy(*PAIR).agg(F.min(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("first_upload"))


def _value(df: DataFrame, name: str):
    return present(column(name), field_type(df, name)).cast("double")


def store_first_statistics(reads: DataFrame, uploads: DataFrame, label: str, values: list[str], path: str) -> None:
    """Write each first upload's means and sample deviations (``statistics``) and label codes (``codes``) below ``path``.

    A label's code is its rank by descending row count from 0.0, ties in code point order.
    """
    first = first_uploads(uploads)
    rows = reads.join(first, reads["upload_id"] == first["first_upload"])
    moments = [f(_value(reads, c)).alias(f"{c}_{n}") for c in values for n, f in (("mean", F.avg), ("deviation", F.stddev_samp))]
    rows.groupBy("first_upload").agg(*moments).write.parquet(f"{path}/statistics")
    counts = rows.where(column(label).isNotNull()).groupBy(F.col("first_upload").alias("cid"), column(label).alias("label")).count()
    distributed_rank(counts).select(F.col("cid").alias("first_upload"), "label", "index").write.parquet(f"{path}/codes")


def clean_reuploads(spark: SparkSession, reads: DataFrame, uploads: DataFrame, label: str, values: list[str], path: str) -> DataFrame:
    """Every re-upload's reads with ``<label>_index`` and ``<value>_normalized`` by the statistics stored below ``path``.

    Labels that the first upload lacks have no code. A value's z-score is NULL
    where the value is missing or the first upload's deviation is 0 or undefined.
    """
    statistics, codes = spark.read.parquet(f"{path}/statistics"), spark.read.parquet(f"{path}/codes")
    again = uploads.join(first_uploads(uploads), PAIR).where("upload_id != first_upload").select("upload_id", *PAIR, "first_upload")
    known = again.join(statistics, "first_upload", "left")
    rows = reads.join(known, "upload_id")
    coded = rows.join(codes.withColumnRenamed("label", "__label"), (rows["first_upload"] == codes["first_upload"]) & (column(label) == F.col("__label")), "left")
    scaled = [
        F.when(F.col(f"{c}_deviation") != 0, (_value(reads, c) - F.col(f"{c}_mean")) / F.col(f"{c}_deviation")).alias(f"{c}_normalized")
        for c in values
    ]
    kept = [column(c) for c in reads.columns if c != "upload_id"]
    return coded.select(*PAIR, "upload_id", *kept, F.col("index").alias(f"{label}_index"), *scaled)
