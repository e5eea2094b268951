"""Table jobs agree with the SQL statement of their result, run by DuckDB over the same Parquet files.

Runs on the 0.01 scale tables and on the small tables with NULLs, NaNs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import duckdb
import pytest

from rinse.plans import result_sql as sql
from rinse.plans import table_jobs as jobs

from .compare import assert_same_rows

TABLES = ["seq_reads", "uploads", "recipes", "landing_events", "landing_lines", "people", "plate_wells"]

CASES = {
    "row_count": (jobs.reads_row_count, sql.READS_ROW_COUNT_SQL),
    "column_mean": (jobs.reads_column_mean, sql.READS_COLUMN_MEAN_SQL),
    "column_stddev": (jobs.reads_column_stddev, sql.READS_COLUMN_STDDEV_SQL),
    "column_min": (jobs.reads_column_min, sql.READS_COLUMN_MIN_SQL),
    "string_profile": (jobs.reads_string_profile, sql.READS_STRING_PROFILE_SQL),
    "classify_strings": (jobs.reads_classify_strings, sql.READS_CLASSIFY_STRINGS_SQL),
    "quartile_fences": (jobs.reads_quartile_fences, sql.READS_QUARTILE_FENCES_SQL),
    "select": (jobs.reads_select, sql.READS_SELECT_SQL),
    "drop": (jobs.reads_drop_sequence, sql.READS_DROP_SEQUENCE_SQL),
    "rename": (jobs.reads_rename_reads, sql.READS_RENAME_READS_SQL),
    "filter_equals": (jobs.reads_filter_equals, sql.READS_FILTER_EQUALS_SQL),
    "filter_greater_than": (jobs.reads_filter_greater_than, sql.READS_FILTER_GREATER_THAN_SQL),
    "filter_less_than": (jobs.reads_filter_less_than, sql.READS_FILTER_LESS_THAN_SQL),
    "filter_expression": (jobs.reads_filter_expression, sql.READS_FILTER_EXPRESSION_SQL),
    "fill_signal": (jobs.reads_fill_signal, sql.READS_FILL_SIGNAL_SQL),
    "fill_unknown": (jobs.reads_fill_unknown, sql.READS_FILL_UNKNOWN_SQL),
    "impute_mean": (jobs.reads_impute_mean, sql.READS_IMPUTE_MEAN_SQL),
    "dropna": (jobs.reads_dropna_signal, sql.READS_DROPNA_SIGNAL_SQL),
    "with_column": (jobs.reads_with_sequence_length, sql.READS_WITH_SEQUENCE_LENGTH_SQL),
    "group_by_count": (jobs.reads_count_by_experiment, sql.READS_COUNT_BY_EXPERIMENT_SQL),
    "table_aggregates": (jobs.reads_table_aggregates, sql.READS_TABLE_AGGREGATES_SQL),
    "dedupe": (jobs.reads_dedupe, sql.READS_DEDUPE_SQL),
    "mean_normalization": (jobs.reads_mean_normalization, sql.READS_MEAN_NORMALIZATION_SQL),
    "zscore_values": (jobs.reads_zscore_values, sql.READS_ZSCORE_VALUES_SQL),
    "normalize_fixed": (jobs.reads_normalize_fixed, sql.READS_NORMALIZE_FIXED_SQL),
    "standard_scale": (jobs.reads_standard_scale, sql.READS_STANDARD_SCALE_SQL),
    "min_max_scale": (jobs.reads_min_max_scale, sql.READS_MIN_MAX_SCALE_SQL),
    "categorical_encoding": (jobs.reads_categorical_encoding, sql.READS_CATEGORICAL_ENCODING_SQL),
    "detect_outliers": (jobs.reads_detect_outliers, sql.READS_DETECT_OUTLIERS_SQL),
    "per_dataset_zscore": (jobs.reads_zscore_per_dataset, sql.READS_ZSCORE_PER_DATASET_SQL),
    "assemble_features": (jobs.plate_wells_features, sql.PLATE_WELLS_FEATURES_SQL),
    "plate_quality": (jobs.plate_wells_quality, sql.PLATE_WELLS_QUALITY_SQL),
    "cast_age": (jobs.people_cast_age, sql.PEOPLE_CAST_AGE_SQL),
    "latest_upload": (jobs.uploads_latest, sql.UPLOADS_LATEST_SQL),
    "current_reads": (jobs.reads_current_upsert, sql.READS_CURRENT_SQL),
    "uploads_per_user_month": (jobs.uploads_per_user_month, sql.UPLOADS_PER_USER_MONTH_SQL),
    "upload_quality": (jobs.uploads_quality, sql.UPLOADS_QUALITY_SQL),
    "notification_log": (jobs.landing_notifications, sql.LANDING_NOTIFICATIONS_SQL),
    "admitted_files": (jobs.landing_admitted_files, sql.LANDING_ADMITTED_FILES_SQL),
    "clean_lines": (jobs.landing_clean_lines, sql.LANDING_CLEAN_LINES_SQL),
    "file_summary": (jobs.landing_file_summary, sql.LANDING_FILE_SUMMARY_SQL),
    "parsed_reads": (jobs.landing_parsed_reads, sql.LANDING_PARSED_READS_SQL),
    "people_recipe": (jobs.people_sample_recipe, sql.PEOPLE_SAMPLE_RECIPE_SQL),
    "recipe_rules": (jobs.recipes_rules, sql.RECIPES_RULES_SQL),
    "recipe_validation": (jobs.recipes_validation, sql.RECIPES_VALIDATION_SQL),
    "merged_spellings": (jobs.reads_merged_spellings, sql.READS_MERGED_SPELLINGS_SQL),
    "run_history": (jobs.recipes_run_history, sql.RECIPES_RUN_HISTORY_SQL),
    "merge_report": (jobs.reads_merge_report, sql.READS_MERGE_REPORT_SQL),
    "clean_reuploads": (jobs.reads_clean_reuploads, sql.READS_CLEAN_REUPLOADS_SQL),
    "plate_log": (jobs.plate_wells_log, sql.PLATE_WELLS_LOG_SQL),
    "change_log": (jobs.uploads_change_log, sql.UPLOADS_CHANGE_LOG_SQL),
    "signals_by_probe": (jobs.reads_signals_by_probe, sql.READS_SIGNALS_BY_PROBE_SQL),
    "operation_usage": (jobs.recipes_operation_usage, sql.RECIPES_OPERATION_USAGE_SQL),
}


def run_sql(root: str, text: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(text).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_result_sql(spark, data_dir, scale, name):
    job, text = CASES[name]
    root = f"{data_dir}/{scale}"
    got = job(spark, root).collect()
    want = run_sql(root, text)
    assert_same_rows(got, want)


def test_order_by_is_a_global_order(spark, data_dir):
    root = f"{data_dir}/odd"
    got = [r["reads"] for r in jobs.reads_order_by_reads(spark, root).collect()]
    nulls = [v for v in got if v is None]
    assert got[: len(nulls)] == nulls
    assert got[len(nulls):] == sorted(got[len(nulls):])
    want = run_sql(root, sql.READS_ORDER_BY_READS_SQL)
    assert_same_rows(jobs.reads_order_by_reads(spark, root).collect(), want)
