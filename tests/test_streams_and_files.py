"""Streaming jobs, file round trips and the per-dataset service job on small inputs."""

import datetime as dt
import glob
import json
import os
import random

from pyspark.sql import functions as F
from rinse.plans.file_jobs import plate_log_export, single_csv_export
from rinse.streaming import landing


def _land(root, bucket, generation, name, lines):
    path = os.path.join(root, landing.landed_path(bucket, generation, name))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("" if lines is None else "\n".join(lines) + "\n")


def test_clean_on_arrival(spark, tmp_path):
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")
    # Made-up landed files for the test.
    _land(land, "b", 10, "inputtest.csv", ["h1,h2", "a , NaN ,b", "NaN,NaN", ""])
    _land(land, "b", 11, "My_Input.csv", ['"x, y",\tz'])
    _land(land, "b", 12, "other.csv", ["a,NaN"])
    # Readers skip names that begin so, unless the landing layout hides it.
    _land(land, "_c", 14, "_input+1.csv", ["x"])
    _land(land, "_c", 15, ".hidden/.input%2.csv", ["y"])
    _land(land, "b", 13, "dir/batch 1/İNPUT.csv", ["q"])
    landing.clean_on_arrival(spark, land, out, ck).awaitTermination()
    first = sorted(tuple(r) for r in landing.read_cleaned_outputs(spark, out).collect())
    assert first == [
        ("_c", "Out_.hidden/.input%2.csv", 0, "y"),
        ("_c", "Out__input+1.csv", 0, "x"),
        ("b", "Out_My_Input.csv", 0, '"x,y",z'),
        ("b", "Out_inputtest.csv", 0, "h1,h2"),
        ("b", "Out_inputtest.csv", 1, "a,b"),
        ("b", "Out_inputtest.csv", 2, ""),
        ("b", "Out_inputtest.csv", 3, ""),
    ]
    # A restart from the same checkpoint adds nothing.
    landing.clean_on_arrival(spark, land, out, ck).awaitTermination()
    assert sorted(tuple(r) for r in landing.read_cleaned_outputs(spark, out).collect()) == first
    # A newer generation of the same name replaces the old lines; an older one arriving late does not.
    _land(land, "b", 20, "inputtest.csv", ["new"])
    landing.clean_on_arrival(spark, land, out, ck).awaitTermination()
    _land(land, "b", 5, "inputtest.csv", ["old"])
    landing.clean_on_arrival(spark, land, out, ck).awaitTermination()
    rows = landing.read_cleaned_outputs(spark, out).where(F.col("output_name") == "Out_inputtest.csv").collect()
    assert [r["value"] for r in rows] == ["new"]


def test_a_task_lists_many_landed_files(spark, tmp_path):
    land, out, ck = (str(tmp_path / n) for n in ("land", "out", "ck"))
    for generation in range(100):
        _land(land, "b", generation, f"input {generation}.csv", ["x"])  # made-up landed files for the test
    query = landing.clean_on_arrival(spark, land, out, ck)
    query.awaitTermination()
    assert landing.read_cleaned_outputs(spark, out).count() == 100
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(query.runId) for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage is not None) < 50


def test_landed_files_of_a_bucket_share_a_folder(spark, tmp_path):
    names = ["a,name=b.csv", "dir/ü 1.csv", "long " + "ü" * 38]
    for generation, name in enumerate(names):
        _land(str(tmp_path), "b", generation, name, ["x"])
    # Files in the layout of Spark's writer, with a folder for each generation and name, are read as well.
    os.makedirs(tmp_path / "bucket=b/generation=7/name=old.csv")
    (tmp_path / "bucket=b/generation=7/name=old.csv/part-0.txt").write_text("x\n")
    found = sorted((r["generation"], r["file_name"]) for r in landing.landed_lines(spark, str(tmp_path)).where("bucket = 'b'").collect())
    assert found == [*enumerate(names), (7, "old.csv")]
    assert sum(entry.is_file() for entry in os.scandir(tmp_path / "bucket=b")) == 2, "only a very long name has its own folder"


def test_compacted_outputs_leave_history_behind(spark, tmp_path):
    land, out, ck = (str(tmp_path / n) for n in ("land", "out", "ck"))

    def run(generation, name, lines):
        _land(land, "b", generation, name, lines)  # made-up landed files for the test
        landing.clean_on_arrival(spark, land, out, ck).awaitTermination()

    def lines():
        return sorted(tuple(r)[1:] for r in landing.read_cleaned_outputs(spark, out).collect())

    run(1, "input.csv", ["old 1", "old 2"])
    run(3, "input.csv", ["new"])
    run(2, "other_input.csv", ["x"])
    expected = [("Out_input.csv", 0, "new"), ("Out_other_input.csv", 0, "x")]
    assert lines() == expected
    os.remove(f"{out}/files/batch=2/_SUCCESS")  # as if the last batch had been stopped
    landing.compact_outputs(spark, out)
    assert lines() == expected
    [copy] = glob.glob(f"{out}/compacted-*")
    assert [r["value"] for r in spark.read.parquet(f"{copy}/lines").collect()] == ["new"]
    run(2, "input.csv", ["late"])  # older than what the copy holds
    run(4, "other_input.csv", ["y"])
    landing.compact_outputs(spark, out)
    assert lines() == [expected[0], ("Out_other_input.csv", 0, "y")]


def test_an_empty_newer_file_replaces_the_lines(spark, tmp_path):
    land, out, ck, notices = (str(tmp_path / n) for n in ("land", "out", "ck", "notices"))
    schema = "bucket string, generation long, file_name string"

    def run(generation, name, lines):
        # Made-up landed files for the test; each notification is delivered twice.
        _land(land, "b", generation, name, lines)
        spark.createDataFrame([("b", generation, name)] * 2, schema).write.mode("append").parquet(notices)
        told = spark.readStream.schema(schema).parquet(notices)
        landing.clean_on_arrival(spark, land, out, ck, notifications=told).awaitTermination()
        return sorted(tuple(r)[1:] for r in landing.read_cleaned_outputs(spark, out).collect())

    other = ("Out_input2.csv", 0, "x")
    assert run(1, "input2.csv", ["x"]) == [other]
    assert run(2, "input.csv", ["a", "b"]) == [("Out_input.csv", 0, "a"), ("Out_input.csv", 1, "b"), other]
    assert run(3, "input.csv", None) == [other]


def test_lines_are_numbered_across_tasks(spark, tmp_path):
    land = str(tmp_path / "land")
    _land(land, "b", 1, "input.csv", [f"line {k}" for k in range(5000)])
    _land(land, "b", 2, "input.csv", ["line 0", "line 1"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = landing.landed_lines(spark, land)
        assert lines.select("block").distinct().count() > 5
        rows = landing.numbered(lines).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 5002 and all(r["value"] == f"line {r['line_no']}" for r in rows)


def test_outputs_outside_landing(spark, tmp_path):
    import pytest

    with pytest.raises(ValueError):
        landing.clean_on_arrival(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "ck"))


def test_single_csv_export_overwrites(spark, tmp_path):
    path = str(tmp_path / "one")
    df = spark.range(100).select(F.col("id").cast("int").alias("n"))
    single_csv_export(df.repartition(4), path)
    out = single_csv_export(df.where("n < 10").repartition(4), path)
    files = [f for f in glob.glob(path + "/*.csv")]
    assert len(files) == 1
    with open(files[0]) as fh:
        assert fh.readline().strip() == "n"
    assert sorted(r["n"] for r in out.collect()) == list(range(10))


def test_single_csv_export_is_written_by_many_tasks(spark, tmp_path):
    df = spark.range(0, 4000, 1, 8).select("id", F.concat(F.lit("é, "), F.col("id").cast("string")).alias("a, b"))
    spark.sparkContext.setJobGroup("single-csv", "one file")
    try:
        out = single_csv_export(df, str(tmp_path / "one"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [r["id"] for r in out.collect()] == list(range(4000))
    assert out.where("`a, b` = concat('é, ', id)").count() == 4000
    (file,) = glob.glob(str(tmp_path / "one" / "*.csv"))
    with open(file, encoding="utf-8") as lines:
        assert sum(line == 'id,"a, b"\n' for line in lines) == 1
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("single-csv")]
    assert sum(tracker.getStageInfo(stage).numCompletedTasks == 8 for job in jobs for stage in job.stageIds) == 2, "eight tasks write, eight join"


def test_sort_spreads_a_hot_value(spark):
    from rinse.operators.relational import order_by

    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.when(F.col("id") < 2000, 7).otherwise(F.col("id"))).alias("k"))
    ordered = order_by(df, ["k"])
    values = [r["k"] for r in ordered.collect()]
    nulls = sum(v is None for v in values)
    assert values[:nulls] == [None] * nulls and values[nulls:] == sorted(values[nulls:])
    # Small outputs are merged into one partition by adaptive execution; look at the split itself.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = order_by(df, ["k"]).rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 1333


def test_sorted_result_survives_single_file_write(spark, tmp_path):
    from rinse.operators.relational import order_by

    df = spark.range(500).select(((F.col("id") * 7919) % 101).cast("int").alias("k")).repartition(5)
    out = single_csv_export(order_by(df, ["k"]), str(tmp_path / "sorted"), keep_order=True)
    values = [r["k"] for r in out.collect()]
    assert values == sorted(values) and len(values) == 500


def test_lenient_recipe_skips_unknown_rules(reads_like):
    from rinse.plans.recipe import apply_recipe

    out = apply_recipe(reads_like, '[{"operation": "explode"}, {"operation": "drop", "column": "b"}]', strict=False)
    assert out.columns == ["a"]


def test_plate_log_keeps_notes_in_one_cell(spark, tmp_path):
    day = dt.date(2026, 3, 1)
    # Made-up notes with everything that a cell could trip over.
    notes = ['two\nlines', 'a "quote", a comma', "\\ back\\", "carriage\r\nreturn", " outer ", "", "Größe"]
    rows = [("p1", f"A{9 - k}", k, day, n) for k, n in enumerate(notes)] + [("p2", "A1", 50, day, None), ("", "A1", 51, None, "x"), ("p1", "A0", 52, None, None)]
    log = plate_log_export(spark.createDataFrame(rows, "plate string, well string, well_id int, run_date date, note string"), f"{tmp_path}/log")
    text = "\n".join(f"{w}: {n}" for _, w, _, _, n in sorted(rows[:7], key=lambda r: r[1]))
    assert sorted(map(tuple, log.collect()), key=str) == sorted([("p1", day, 8, text), ("p2", day, 1, None), (None, None, 1, "A1: x")], key=str)
