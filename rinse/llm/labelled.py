"""Bounded training samples of labelled documents, and folds by document id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document's id falls into one of ``folds`` folds; a NULL id never does."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents, spread evenly by a hash of the id.

    Only ids for which ``usable`` (a condition on ``doc_id``) holds are taken.
    Repeated labels of an id count once, by their largest value. The sample of
    ids is bounded by ``rows`` (16 bytes each), so it is broadcast.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & usable)
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("int")).alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").withColumnRenamed("_label", "label")


def feature_matrix(rows: list, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Collected (label, features) rows as arrays, in an order that doesn't depend on the cluster."""
    rows = sorted((int(r["label"]), tuple(r["features"])) for r in rows)
    x = np.array([f for _, f in rows], dtype=np.float64).reshape(len(rows), width)
    return x, np.array([y for y, _ in rows], dtype=np.float64)
