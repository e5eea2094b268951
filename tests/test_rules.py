"""Single rules and recipes on small tables built here, including odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from rinse.functions.columns import lenient_cast
from rinse.functions.text import clean_line
from rinse.operators import features, profile, relational
from rinse.operators.errors import RuleError
from rinse.plans.recipe import PEOPLE_SAMPLE_RECIPE, RecipeError, apply_recipe, parse_recipe


@pytest.fixture()
def people(spark):
    # Made-up people rows for the test.
    return spark.createDataFrame([("a", "4"), ("b", "30"), ("c", "31"), ("d", "100"), ("e", None)], "name string, age string")


def test_people_recipe_compares_text(people):
    out = apply_recipe(people, PEOPLE_SAMPLE_RECIPE)
    assert out.columns == ["Age", "Age_normalized"]
    got = sorted((r["Age"], round(r["Age_normalized"], 6)) for r in out.collect())
    assert got == [(4, -1.35), (31, 1.35)]


def test_people_recipe_on_inferred_numbers(spark):
    people = spark.createDataFrame([("a", 4), ("b", 30), ("c", 31), ("d", 100), ("e", None)], "name string, age int")
    got = sorted((r["Age"], round(r["Age_normalized"], 6)) for r in apply_recipe(people, PEOPLE_SAMPLE_RECIPE).collect())
    assert got == [(31, -3.45), (100, 3.45)]


@pytest.mark.parametrize(
    "body,status",
    [
        (None, "null_body"),
        ("[{", "not_json"),
        ('"text"', "unknown_shape"),
        ('[{"operation": "explode"}]', "unknown_operation"),
        ('[{"type": "filter", "condition": "reads >"}]', "invalid_rule"),
        ('[{"operation": "filter", "column": "reads", "condition": "greater_than"}]', "invalid_rule"),
        ('[{"operation": "cast", "column": "reads", "type": "Integer32"}]', "invalid_rule"),
        ('[{"operation": "drop", "column": "x"}, {"operation": "cast", "column": "reads", "type": "Integer32"}]', "invalid_rule"),
        ('[{"operation": "withColumn", "column": "x", "expression": "length("}]', "invalid_rule"),
    ],
)
def test_recipes_rejected_before_reading(body, status, spark):
    with pytest.raises(RecipeError) as err:
        parse_recipe(body)
    assert err.value.status == status


def test_filters_compare_by_column_type(spark):
    df = spark.createDataFrame([(1, 1.0, "4"), (2, float("nan"), "100"), (None, 2.0, None)], "i int, d double, s string")
    assert [r["i"] for r in relational.filter_greater_than(df, "i", "1").collect()] == [2]
    assert [r["i"] for r in relational.filter_less_than(df, "i", "1.5").collect()] == [1]
    assert [r["i"] for r in relational.filter_less_than(df, "d", "1.5").collect()] == [1]
    assert [r["s"] for r in relational.filter_greater_than(df, "s", "30").collect()] == ["4"]
    with pytest.raises(RuleError):
        relational.filter_greater_than(df, "i", "abc")


def test_lenient_int_cast(spark):
    # Made-up age texts for the test, covering every accepted and rejected form.
    values = [" 42", "42.0", "1.9", "", "NaN", "abc", "-3", "2147483648", "٣٥", "1e2", "07", "+5", None, "42 ", "-2.9"]
    df = spark.createDataFrame([(v,) for v in values], "age string")
    from pyspark.sql import types as T

    got = [r[0] for r in df.select(lenient_cast(F.col("age"), T.StringType(), T.IntegerType())).collect()]
    assert got == [42, 42, 1, None, None, None, -3, None, None, None, 7, 5, None, 42, -2]


def test_zscore_edges(spark):
    one = spark.createDataFrame([(5.0,)], "x double")
    assert features.mean_normalization(one, "x").first()["x_normalized"] is None
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert features.mean_normalization(const, "x").columns == ["x"]
    twice = features.mean_normalization(features.mean_normalization(const.union(one.select(F.lit(1.0))), "x"), "x")
    assert twice.columns == ["x", "x_normalized"]


def test_log_skips_non_positive(spark):
    df = spark.createDataFrame([(0, 1.0), (3, 2.0)], "a int, b double")
    out = features.log_transformation(df, ["a", "b"])
    assert out.columns == ["a", "b", "b_log"]


def test_encoding_ties_and_nulls(spark):
    df = spark.createDataFrame([("a",), ("Z",), ("10",), ("9",), (None,), ("a",)], "c string")
    got = {r["c"]: r["c_index"] for r in features.categorical_encoding(df, "c").collect()}
    assert got == {"a": 0.0, "10": 1.0, "9": 2.0, "Z": 3.0, None: None}
    big = {r["c"]: r["c_index"] for r in features.categorical_encoding(df, "c", broadcast_bytes=0).collect()}
    assert big == got


def test_string_classes(spark):
    short = spark.createDataFrame([(f"v{i % 9}",) for i in range(10)], "c string")
    assert profile.classify_strings(short).first()["class"] == "categorical"
    unique = spark.createDataFrame([(f"v{i}",) for i in range(10)], "c string")
    assert profile.classify_strings(unique).first()["class"] == "long"
    for n, cls in [(50, "categorical"), (51, "moderate"), (100, "moderate"), (101, "long")]:
        df = spark.createDataFrame([("x" * n,)] * 4, "c string")
        assert profile.classify_strings(df).first()["class"] == cls, n


def test_dotted_and_spaced_headers(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, None)], "`a.b` double, `unit price` double")
    out = apply_recipe(df, '[{"operation": "mean_normalization", "column": "a.b"}, {"operation": "fillna", "column": "unit price", "value": 0}]')
    assert out.columns == ["a.b", "unit price", "a.b_normalized"]
    assert [r["unit price"] for r in out.collect()] == [2.0, 0.0]


def test_clean_line_examples(spark):
    lines = ["a , NaN ,b", "NaN,NaN", "a,,nan,", '"x, y",\tz', " NaN　,c", ""]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    assert [r[0] for r in df.select(clean_line(F.col("value"))).collect()] == ["a,b", "", "a,,nan,", '"x,y",z', "c", ""]


def test_outliers_ignore_user_flag_columns(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 1), (100, 1)], "v int, is_outlier_v int")
    out = features.detect_outliers(df, ["v"])
    assert out.columns == ["v", "is_outlier_v", "total_outliers"]
    assert [r["total_outliers"] for r in out.collect()] == [0, 0, 0, 0, 1]


def test_group_by_and_aggregates(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", float("nan")), (None, 2.0)], "k string, x double")
    assert sorted(relational.group_by(df, ["k"]).collect(), key=str) == sorted([("a", 2), (None, 1)], key=str)
    row = relational.aggregate(df, {"n": "count(*)", "top": "max(x)"}).first()
    assert (row["n"], row["top"]) == (3, 2.0)
