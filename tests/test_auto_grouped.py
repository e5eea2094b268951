"""Grouped automatic cleaning equals automatic cleaning run on each group alone."""

import contextlib
import io
import math

import pytest
from pyspark.sql import functions as F

from rinse.operators.grouped_quantiles import grouped_quantiles
from rinse.plans.auto_grouped import auto_clean_by_group


def test_grouped_quantiles_match_brute_force(spark):
    rows = [("a", float(v)) for v in [5, 1, 3, 3, 9, 7]] + [("b", 2.0), ("b", None)] + [(None, 4.0), (None, 8.0)]
    rows += [("hot", float(v % 17)) for v in range(500)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    got = {r["g"]: (r["n"], r["q0"], r["q1"]) for r in grouped_quantiles(df, ["g"], "x", [0.25, 0.75]).collect()}
    for key in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == key and v is not None)
        n = len(vals)
        want = (n, vals[math.ceil(0.25 * n) - 1], vals[math.ceil(0.75 * n) - 1])
        assert got[key] == want, key


@pytest.fixture()
def uploads_table(spark):
    # Made-up rows for the test: two uploads with different statistics and one with a single row.
    rows = []
    for i in range(12):
        rows.append((1, f"id{i}", ["x", "y", "y"][i % 3], None if i == 4 else i * 2, float(i) if i != 3 else float("nan")))
    for i in range(9):
        rows.append((2, f"id{i}", ["p", "q", None][i % 3], 100 + i * i, 5.0))
    rows.append((3, "only", "z", 7, 1.0))
    return spark.createDataFrame(rows, "upload_id long, sequence_id string, kind string, reads int, snr double")


def test_long_texts_move_once_and_may_be_labels_in_some_groups(spark, uploads_table):
    # Made-up sequences: long in two uploads, short and repeated in another.
    sequence = F.when(F.col("upload_id") == 2, F.lit("ACGU")).otherwise(F.concat(F.repeat(F.lit("ACGU"), F.lit(20)), "sequence_id"))
    table = uploads_table.withColumn("sequence", sequence)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        grouped = auto_clean_by_group(table, "upload_id")
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            grouped.select("upload_id", "sequence", "kind_index", "reads_normalized").explain("formatted")
        moved = [step for step in plan.getvalue().split("\n\n") if ") Exchange\n" in step and "upload_id#" in step and " sequence#" in step]
        assert len(moved) == 1
        assert {(r["upload_id"], r["sequence_index"]) for r in grouped.collect()} == {(1, None), (2, 0.0), (3, None)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
