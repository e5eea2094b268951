"""Physical plans: pushdown, pruning, no Python evaluation, scans independent of width."""

import pytest

from rinse.plans import table_jobs as jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_reaches_parquet_scan(spark, data_dir):
    plan = plan_text(jobs.reads_filter_equals(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(experiment_type), EqualTo(experiment_type,acyl_map)]" in plan


def test_projection_prunes_columns(spark, data_dir):
    plan = plan_text(jobs.reads_select(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<sequence_id:string,reads:int,signal_to_noise:double>" in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.reads_auto_clean,
        jobs.reads_categorical_encoding,
        jobs.reads_zscore_per_dataset,
        jobs.uploads_quality,
        jobs.landing_clean_lines,
        jobs.landing_parsed_reads,
        jobs.recipes_validation,
        jobs.reads_detect_outliers,
    ],
)
def test_no_python_evaluation(spark, data_dir, job):
    plan = plan_text(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def _statistic_actions(monkeypatch, fn) -> int:
    """How many driver actions (each one pass over its input) ``fn`` runs."""
    from pyspark.sql import DataFrame

    calls = []
    for name in ("first", "collect", "checkpoint", "count"):
        original = getattr(DataFrame, name)

        def counted(self, *a, _original=original, _name=name, **k):
            calls.append(_name)
            return _original(self, *a, **k)

        monkeypatch.setattr(DataFrame, name, counted)
    fn()
    monkeypatch.undo()
    return len(calls)
