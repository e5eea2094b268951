"""Text quality: boosted trees over statistics of the whole document."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinse.llm.boosting import BoostedTrees, fit_boosted_trees
from rinse.llm.labelled import feature_matrix, training_sample

FEATURES = (
    "log_chars", "log_words", "word_length", "distinct_words", "words_a_line", "distinct_lines",
    "upper", "lower", "digit", "blank", "stop", "exclaim", "quote", "bracket", "symbol", "rule", "beyond_ascii", "control",
)

#: Byte classes whose shares of a text are features, in the order of FEATURES from "upper" on.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b" \t\n\r",
    b".,;:?",
    b"!",
    b"'\"`",
    b"()[]{}<>",
    b"#$%&*@^~+=",
    b"|\\/_-",
    bytes(range(0xC0, 0x100)),
    bytes(b for b in range(0x20) if b not in b"\t\n\r"),
)
_BY_CLASS = np.zeros((256, len(_BYTE_CLASSES)))
for _k, _bytes in enumerate(_BYTE_CLASSES):
    _BY_CLASS[list(_bytes), _k] = 1.0

_SLICE = 1 << 20


def byte_counts(data: bytes) -> np.ndarray:
    """How often each byte value occurs, a slice at a time so that long texts need little memory."""
    whole = np.frombuffer(data, dtype=np.uint8)
    return sum(
        (np.bincount(whole[k : k + _SLICE], minlength=256) for k in range(0, len(whole), _SLICE)),
        np.zeros(256, dtype=np.int64),
    )


def document_statistics(text: str | None) -> np.ndarray:
    """The features of one text, in the order of FEATURES; NULL counts as empty."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    counts = byte_counts(text.encode("utf-8", "replace"))
    n = max(len(text), 1)
    head = (
        np.log1p(len(text)),
        np.log1p(len(words)),
        sum(map(len, words)) / max(len(words), 1),
        len(set(words)) / max(len(words), 1),
        len(words) / len(lines),
        len(set(lines)) / len(lines),
    )
    return np.concatenate([head, counts @ _BY_CLASS / n])


def statistics_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([document_statistics(t) for t in texts])

    return statistics(text)


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample_rows: int = 20_000) -> BoostedTrees:
    """Learn ``labels.quality`` from at most ``sample_rows`` labelled documents.

    ``usable`` is a condition on ``doc_id`` that training rows must meet. Without
    labels every text scores 0.5.
    """
    sample = training_sample(docs, labels, "quality", F.lit(True) if usable is None else usable, sample_rows)
    rows = sample.select("label", statistics_column(F.col("text")).alias("features")).collect()
    return fit_boosted_trees(*feature_matrix(rows, len(FEATURES)))


def quality_score(model: BoostedTrees, text: Column) -> Column:
    """Probability from 0 to 1 that a text is good; NULL and empty texts are scored as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(model.probability(np.stack([document_statistics(t) for t in texts])))

    return score(text)
