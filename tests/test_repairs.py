"""Results that are easy to get wrong: stored one-hot columns, odd recipes, quoted fields, merged uploads."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rinse.functions.columns import lenient_cast
from rinse.operators.features import one_hot
from rinse.operators.lines import parse_read_lines, write_parsed_reads
from rinse.plans import recipe
from rinse.plans.current_reads import CurrentReadsStore


def test_one_hot_survives_a_parquet_round_trip(spark, scratch):
    df = spark.createDataFrame([("a b",), ("A B",), (None,), ("é",)], "kind string")
    one_hot(df, "kind").write.parquet(f"{scratch}/wide")
    rows = spark.read.parquet(f"{scratch}/wide").collect()
    assert sorted(tuple(r)[1:] for r in rows) == [(0, 0, 0), (0, 0, 1), (0, 1, 0), (1, 0, 0)]
    assert sorted(str(r["kind_labels"]) for r in one_hot(df, "kind", sparse=True).collect()) == ["{'A B': 1}", "{'a b': 1}", "{'é': 1}", "{}"]


def test_fields_split_at_commas_outside_quotes(spark, scratch):
    # Made-up lines for the test: an empty first field, quotes inside a field, an open quote, a long quoted text.
    lines = [",k,1,2.5,c", 'a "b,c" d,k,1,2,x', 'a,k,1,2,"open, end', "a,k,1,2," + '"x,y" ' * 5000, "a,b", ""]
    table = spark.createDataFrame([(1, k + 1, v) for k, v in enumerate(lines)], "generation bigint, line_no int, value string")
    write_parsed_reads(parse_read_lines(table), f"{scratch}/good", f"{scratch}/bad")
    good = {r["line_no"]: r["sequence_id"] for r in spark.read.parquet(f"{scratch}/good").collect()}
    assert good == {1: None, 2: 'a "b,c" d', 3: "a", 4: "a"}
    assert sorted((r["line_no"], r["error"]) for r in spark.read.parquet(f"{scratch}/bad").collect()) == [(5, "field_count"), (6, "field_count")]


def test_a_line_break_after_a_number_is_not_a_number(spark):
    df = spark.createDataFrame([("42",), ("42\n",)], "s string")
    source, target = df.schema["s"].dataType, spark.range(1).selectExpr("1 as i").schema["i"].dataType
    assert [r[0] for r in df.select(lenient_cast(F.col("s"), source, target)).collect()] == [42, None]


def test_uploads_of_an_all_digit_dataset_merge(spark, scratch):
    schema = "upload_id bigint, user_name string, dataset string, uploaded_at timestamp, sequence_id string, sequence string, experiment_type string, dataset_name string, reads int, signal_to_noise double, SN_filter int"
    upload = lambda n: spark.createDataFrame([(n, "u", "007", dt.datetime(2026, 1, n), "s", "ACGU", "k", "d", n, 1.0, 1)], schema)
    store = CurrentReadsStore(spark, f"{scratch}/current", buckets=4)
    assert store.merge(upload(1)) == store.merge(upload(2)) == 1
    assert [(r["dataset"], r["reads"]) for r in store.table().collect()] == [("007", 2)]


def test_a_damaged_table_stops_the_merge(spark, scratch):
    store = CurrentReadsStore(spark, scratch)
    os.makedirs(f"{scratch}/manifests")
    (open(f"{scratch}/manifests/000000001", "w")).write("not a manifest")  # made up for the test
    with pytest.raises(Exception):
        store.merge(spark.createDataFrame([(1,)], "upload_id bigint"))


def test_a_stopped_merge_loses_nothing(spark, scratch, monkeypatch):
    schema = "upload_id bigint, user_name string, dataset string, uploaded_at timestamp, sequence_id string, sequence string, experiment_type string, dataset_name string, reads int, signal_to_noise double, SN_filter int"
    upload = lambda n, names: spark.createDataFrame([(n, "u", d, dt.datetime(2026, 1, n), "s", "ACGU", "k", "d", n, 1.0, 1) for d in names], schema)
    store = CurrentReadsStore(spark, f"{scratch}/current", buckets=4)
    current = lambda: sorted((r["dataset"], r["reads"]) for r in store.table().collect())
    store.merge(upload(1, "abcdef"))
    before = current()

    def stop(state):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(store.manifest, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            store.merge(upload(2, "ab"))
    assert current() == before and store.merged_uploads().count() == 6
    assert store.merge(upload(2, "ab")) == 2
    assert current() == [("a", 2), ("b", 2), *before[2:]]


def test_a_merge_leaves_other_datasets_where_they_are(spark, scratch):
    store = CurrentReadsStore(spark, f"{scratch}/current")
    first = spark.range(300).selectExpr(
        "id as upload_id", "'u' as user_name", "concat('d', id) as dataset", "timestamp'2026-01-01' as uploaded_at", "'s' as sequence_id", "'ACGU' as sequence",
        "'k' as experiment_type", "'l' as dataset_name", "1 as reads", "1.0d as signal_to_noise", "1 as SN_filter",
    )
    again = first.where("upload_id = 7").withColumns({"upload_id": F.lit(300), "uploaded_at": F.expr("timestamp'2026-01-02'"), "reads": F.lit(2)})
    assert (store.merge(first), store.merge(again)) == (300, 1)
    assert spark.read.parquet(f"{store.path}/{store.manifest.read()['merges'][-1]}/rows").count() == 1
    found = {r["dataset"]: r["reads"] for r in store.table().collect()}
    assert found == {f"d{n}": 1 + (n == 7) for n in range(300)} and store.table().count() == 300


def test_five_recipe_shapes_prepare_reads(spark):
    rows = [("s1", "ACGU", "k", "d", 10, 1.0, 1, 1), ("s2", "", "k", "d", 5, 2.0, 1, 1), ("s3", "A", None, "d", 1, 3.0, 0, 1), ("s4", "A", "k", "d", 0, 9.0, 0, 1)]
    df = spark.createDataFrame(rows, "sequence_id string, sequence string, experiment_type string, dataset_name string, reads int, signal_to_noise double, SN_filter int, upload_id bigint")
    for body in recipe.READS_PREPARATION:
        df = recipe.apply_recipe(df, body)
    assert sorted(r["sequence_id"] for r in df.collect()) == ["s1", "s3"]
    assert "passed" in df.columns
