"""Vectors for Spark ML: estimators fit on them, and any number of labels works."""

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from rinse.operators import features
from rinse.operators.errors import RuleError


def test_an_estimator_fits_on_assembled_features(spark):
    rows = [(1.0, 2, "a"), (float("nan"), 3, "b"), (3.0, None, "a"), (4.0, 5, None)]
    df = spark.createDataFrame(rows, "x double, n int, label string")
    assembled = features.assemble_features(df, ["x", "n"], vector=True, missing=-1)
    assert [r["features"].toArray().tolist() for r in assembled.collect()] == [[1, 2], [-1, 3], [3, -1], [4, 5]]
    assert KMeans(k=2, seed=1).fit(assembled).transform(assembled).count() == 4


def test_labels_become_sparse_vectors(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("b", 1.5), (None, 9.0), ("c", 3.0)], "kind string, y double")
    found = features.one_hot_vectors(df, "kind")
    assert {r["kind"]: r["kind_vector"].toArray().tolist() for r in found.collect()} == {"b": [1, 0, 0], "a": [0, 1, 0], "c": [0, 0, 1], None: [0, 0, 0]}
    model = LinearRegression(featuresCol="kind_vector", labelCol="y").fit(found)
    assert len(model.coefficients) == 3


def test_very_many_labels_stay_off_the_driver(spark):
    df = spark.range(300_000).select(F.concat(F.lit("label "), F.col("id")).alias("kind"))
    with pytest.raises(RuleError):
        features.one_hot(df, "kind")
    vectors = features.one_hot_vectors(df, "kind", broadcast_bytes=0).limit(3).collect()
    assert all(r["kind_vector"].size == 300_000 and r["kind_vector"].numNonzeros() == 1 for r in vectors)
