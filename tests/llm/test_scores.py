"""Quality and toxicity models: held-out accuracy on made-up texts, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinse.llm.boosting import fit_boosted_trees, fit_isotonic
from rinse.llm.quality import fit_quality, quality_score
from rinse.llm.toxicity import fit_toxicity, toxicity_score


def made_up_texts(n: int) -> list[tuple[int, str, int, int]]:
    """(doc_id, text, quality, toxic), invented for the test: junk marks are bad, two insults are toxic."""
    rng = np.random.default_rng(7)
    words = ["river", "stone", "cloud", "paper", "garden", "light", "winter", "table"]
    rows = []
    for k in range(n):
        text = rng.choice(words, rng.integers(20, 60)).tolist()
        good, toxic = int(k % 4 != 0), int(k % 5 == 0)
        if not good:
            text = [w + "%%%" for w in text]
        if toxic:
            text[3:3] = ["you", "numskull"]
            text[9:9] = ["nitwit"]
        rows.append((k, " ".join(text), good, toxic))
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    rows = made_up_texts(600)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows], "doc_id bigint, quality int, toxic int")
    return docs, labels


@pytest.mark.parametrize(("label", "fit", "score"), [("quality", fit_quality, quality_score), ("toxic", fit_toxicity, toxicity_score)])
def test_held_out_documents_are_told_apart(corpus, label, fit, score):
    docs, labels = corpus
    model = fit(docs, labels, F.col("doc_id") < 400)
    rows = docs.join(labels, "doc_id").where("doc_id >= 400").select(label, score(model, F.col("text")).alias("p")).collect()
    assert np.mean([(r["p"] > 0.5) == bool(r[label]) for r in rows]) > 0.97


@pytest.mark.parametrize(("fit", "score"), [(fit_quality, quality_score), (fit_toxicity, toxicity_score)])
def test_odd_texts_have_scores(spark, corpus, fit, score):
    docs, labels = corpus
    model = fit(docs, labels)
    odd = spark.createDataFrame([(None, None, 1), (1, "", 1), (1, "", 1), (2, "word " * 200_000, 1)], "doc_id bigint, text string, score int")
    found = [r["p"] for r in odd.select(score(model, F.col("text")).alias("p")).collect()]
    assert len(found) == 4 and all(0 <= p <= 1 for p in found) and found[0] == found[1] == found[2]
    nothing = fit(docs.limit(0), labels.limit(0))
    assert [r["p"] for r in odd.limit(1).select(score(nothing, F.col("text")).alias("p")).collect()] == [0.5]
    assert odd.limit(0).select(score(model, F.col("text"))).count() == 0


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_boosted_trees(x[:1500], y[:1500])
    assert ((model.probability(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95


def test_calibration_rises():
    knots, shares = fit_isotonic(np.array([1.0, 2, 3, 4, 5, 6]), np.array([0.0, 1, 0, 1, 1, 1]))
    assert (np.diff(knots) > 0).all() and (np.diff(shares) >= 0).all()
