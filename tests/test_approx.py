"""Approximate statistics stay within their stated error on the real tables."""

import math

import duckdb
import pytest

from rinse.plans import table_jobs as jobs


def _values(root, column, where="true"):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT {column}::DOUBLE FROM read_parquet('{root}/seq_reads.parquet') "
        f"WHERE {column} IS NOT NULL AND NOT isnan({column}::DOUBLE) AND {where}"
    ).fetchall()
    return sorted(r[0] for r in rows)


def _rank_ok(values, answer, p, tolerance=0.01):
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return any(abs(r - target) <= tolerance * n for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quartiles_rank_error(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    for row in jobs.reads_approx_quartile_fences(spark, root).collect():
        values = _values(root, row["column_name"])
        assert _rank_ok(values, row["q1"], 0.25) and _rank_ok(values, row["q3"], 0.75), row["column_name"]
        iqr = row["q3"] - row["q1"]
        assert math.isclose(row["lower_fence"], row["q1"] - 1.5 * iqr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    con = duckdb.connect()
    for row in jobs.reads_approx_string_profile(spark, root).collect():
        c = row["column_name"]
        exact, length = con.execute(
            f"SELECT count(DISTINCT {c}), avg(length({c})) FROM read_parquet('{root}/seq_reads.parquet')"
        ).fetchone()
        assert abs(row["approx_distinct"] - exact) <= 0.05 * exact, c
        assert math.isclose(row["avg_length"], length, rel_tol=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_median_per_dataset(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    con = duckdb.connect()
    counts = dict(
        con.execute(f"SELECT dataset_name, count(*) FROM read_parquet('{root}/seq_reads.parquet') GROUP BY 1").fetchall()
    )
    got = jobs.reads_approx_median_per_dataset(spark, root).collect()
    assert len(got) == len(counts)
    for row in got:
        name = row["dataset_name"]
        assert row["rows"] == counts[name]
        where = "dataset_name IS NULL" if name is None else f"dataset_name = '{name}'"
        values = _values(root, "reads", where)
        if not values:
            assert row["median_reads"] is None
        else:
            assert _rank_ok(values, row["median_reads"], 0.5), name
