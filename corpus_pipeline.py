"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

``run(spark, root)`` reads documents, labels and benchmark below ``root``. Every
stage's result is written as Parquet and read again by the next one, so a lost
executor costs at most the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinse.llm.byte_bpe import round_trip_column
from rinse.llm.contamination import benchmark_indexes, matches_column
from rinse.llm.quality import fit_quality, quality_score
from rinse.llm.simhash import near_duplicate_groups
from rinse.llm.toxicity import fit_toxicity, toxicity_score
from rinse.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity."""
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(toxicity_score(model, F.col("text")) < 0.7)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score at least 0.3 for quality."""
    model = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(quality_score(model, F.col("text")) >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints lie within three bits.

    Rows are told apart by their place, so repeated and missing ids make no
    difference; the first row of a group stays. Places depend on how files are
    split, which can change between two scans, so they are stored with the rows.
    """
    path = scratch_path(spark, "placed")
    docs.select(F.struct(*docs.columns).alias("_document"), F.monotonically_increasing_id().alias("_place")).write.parquet(path)
    placed = spark.read.parquet(path)
    groups = near_duplicate_groups(placed.select(F.col("_place").alias("doc_id"), "_document.text"), bits=3, shingle_words=3)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_copy"))
    return placed.join(copies, F.col("_place") == F.col("_copy"), "left_anti").select("_document.*")


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    for index in benchmark_indexes(spark.read.parquet(f"{root}/benchmark.parquet")):
        docs = docs.where(F.size(matches_column(F.col("text"), index)) == 0)
    return docs


def encode_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, n_tokens, ids (four little-endian bytes each) and whether decoding gives the text back."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = docs.select("doc_id", "text", round_trip_column(F.col("text"), ranks).alias("tokens"))
    same = F.col("tokens.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", (F.length("tokens.ids") / 4).cast("long").alias("n_tokens"), "tokens.ids", same.alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_items),
    ("tokens", encode_text),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root`` and return the tokens."""
    docs, path = spark.read.parquet(f"{root}/documents.parquet"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
