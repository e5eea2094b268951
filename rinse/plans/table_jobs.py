"""Named jobs over the service's tables, each taking ``(spark, root)``.

``root`` is the folder holding one Parquet file per table (``seq_reads``,
``uploads``, ``recipes``, ``landing_events``, ``landing_lines``, ``people``,
``plate_wells``). Each job reads the whole tables it needs and returns a lazy
DataFrame; the parameters a job fixes are the ones the service uses for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinse.operators import features, history, labels, lines, missing, profile, relational, uploads, versions
from rinse.plans import auto, current_reads, recipe, recipe_table, reuploads
from rinse.session import materialize, scratch_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _reads(spark, root):
    return read_table(spark, root, "seq_reads")


# Automatic cleaning


def reads_auto_clean(spark: SparkSession, root: str) -> DataFrame:
    """Automatic cleaning of the reads table, with outlier counts."""
    return auto.auto_clean(_reads(spark, root))


def reads_auto_basic_clean(spark: SparkSession, root: str) -> DataFrame:
    """Automatic cleaning of the reads table without outlier counts."""
    return auto.auto_basic_clean(_reads(spark, root))


def plate_wells_auto_clean(spark: SparkSession, root: str) -> DataFrame:
    """Automatic cleaning of plate-reader results; booleans, dates, times and lists pass through."""
    return auto.auto_clean(read_table(spark, root, "plate_wells"))


# Single rules on the reads table


def reads_select(spark: SparkSession, root: str) -> DataFrame:
    return relational.select_columns(_reads(spark, root), ["sequence_id", "reads", "signal_to_noise"])


def reads_drop_sequence(spark: SparkSession, root: str) -> DataFrame:
    return relational.drop_column(_reads(spark, root), "sequence")


def reads_rename_reads(spark: SparkSession, root: str) -> DataFrame:
    return relational.rename_column(_reads(spark, root), "reads", "read_count")


def reads_filter_equals(spark: SparkSession, root: str) -> DataFrame:
    return relational.filter_equals(_reads(spark, root), "experiment_type", "acyl_map")


def reads_filter_greater_than(spark: SparkSession, root: str) -> DataFrame:
    return relational.filter_greater_than(_reads(spark, root), "reads", "16")


def reads_filter_less_than(spark: SparkSession, root: str) -> DataFrame:
    return relational.filter_less_than(_reads(spark, root), "signal_to_noise", "1.5")


def reads_filter_expression(spark: SparkSession, root: str) -> DataFrame:
    return relational.filter_expression(_reads(spark, root), "reads > 100 AND signal_to_noise > 0.5")


def reads_fill_signal(spark: SparkSession, root: str) -> DataFrame:
    return missing.fill_missing(_reads(spark, root), "signal_to_noise", 0)


def reads_fill_unknown(spark: SparkSession, root: str) -> DataFrame:
    return missing.fill_unknown(_reads(spark, root))


def reads_impute_mean(spark: SparkSession, root: str) -> DataFrame:
    return missing.impute_mean(_reads(spark, root), ["reads", "signal_to_noise", "SN_filter"])


def reads_dropna_signal(spark: SparkSession, root: str) -> DataFrame:
    return missing.dropna_column(_reads(spark, root), "signal_to_noise")


def reads_with_sequence_length(spark: SparkSession, root: str) -> DataFrame:
    return relational.with_column(_reads(spark, root), "sequence_length", "length(sequence)")


def reads_count_by_experiment(spark: SparkSession, root: str) -> DataFrame:
    return relational.group_by(_reads(spark, root), ["experiment_type"])


def reads_table_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return relational.aggregate(
        _reads(spark, root),
        {"row_count": "count(*)", "reads_sum": "sum(reads)", "signal_to_noise_max": "max(signal_to_noise)"},
    )


def reads_order_by_reads(spark: SparkSession, root: str) -> DataFrame:
    return relational.order_by(_reads(spark, root), ["reads"], "ascending")


def reads_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return relational.dedupe_rows(_reads(spark, root))


# Statistics and profiles


def reads_row_count(spark: SparkSession, root: str) -> DataFrame:
    return profile.row_count(_reads(spark, root))


def reads_column_mean(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_mean(_reads(spark, root))


def reads_column_stddev(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_stddev(_reads(spark, root))


def reads_column_min(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_min(_reads(spark, root))


def reads_string_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.string_profile(_reads(spark, root))


def reads_approx_string_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_string_profile(_reads(spark, root))


def reads_classify_strings(spark: SparkSession, root: str) -> DataFrame:
    return profile.classify_strings(_reads(spark, root))


def reads_quartile_fences(spark: SparkSession, root: str) -> DataFrame:
    return profile.quartile_fences(_reads(spark, root))


def reads_approx_quartile_fences(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_quartile_fences(_reads(spark, root), ["reads", "signal_to_noise"])


# Feature transforms


def reads_mean_normalization(spark: SparkSession, root: str) -> DataFrame:
    return features.mean_normalization(_reads(spark, root), "signal_to_noise")


def reads_zscore_values(spark: SparkSession, root: str) -> DataFrame:
    return features.zscore_values(_reads(spark, root), "reads")


def reads_categorical_encoding(spark: SparkSession, root: str) -> DataFrame:
    return features.categorical_encoding(_reads(spark, root), "experiment_type")


def reads_detect_outliers(spark: SparkSession, root: str) -> DataFrame:
    return features.detect_outliers(_reads(spark, root), ["reads", "signal_to_noise"])


def reads_normalize_fixed(spark: SparkSession, root: str) -> DataFrame:
    return features.normalize_fixed(_reads(spark, root), "reads", 10)


def reads_one_hot_experiment(spark: SparkSession, root: str) -> DataFrame:
    return features.one_hot(_reads(spark, root), "experiment_type")


def reads_standard_scale(spark: SparkSession, root: str) -> DataFrame:
    return features.standard_scale(_reads(spark, root), "signal_to_noise")


def reads_min_max_scale(spark: SparkSession, root: str) -> DataFrame:
    return features.min_max_scale(_reads(spark, root), "reads")


def plate_wells_log_transformation(spark: SparkSession, root: str) -> DataFrame:
    return features.log_transformation(
        read_table(spark, root, "plate_wells"), ["temperature_c", "absorbance", "cell_count"]
    )


def plate_wells_features(spark: SparkSession, root: str) -> DataFrame:
    wells = read_table(spark, root, "plate_wells")
    return features.assemble_features(wells, ["temperature_c", "absorbance", "cell_count"]).select(
        "well_id", "features"
    )


def reads_merged_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Probe kinds and library labels in one spelling each, so that encoding doesn't split a category."""
    return labels.merge_spellings(_reads(spark, root), ["experiment_type", "dataset_name"])


# Uploads compared


def uploads_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Reads that each re-upload added, removed or changed against the upload before it."""
    return versions.change_log(_reads(spark, root), read_table(spark, root, "uploads"))


def reads_signals_by_probe(spark: SparkSession, root: str) -> DataFrame:
    """Every molecule's best signal under each kind of probe, across all uploads."""
    return versions.signals_by_probe(_reads(spark, root))


# Grouped statistics


def reads_zscore_per_dataset(spark: SparkSession, root: str) -> DataFrame:
    reads = _reads(spark, root).select("sequence_id", "dataset_name", "upload_id", "reads")
    return uploads.per_group_zscore(reads, "dataset_name", "reads")


def reads_approx_median_per_dataset(spark: SparkSession, root: str) -> DataFrame:
    return uploads.approx_median_per_group(_reads(spark, root), "dataset_name", "reads")


# Recipes


def people_sample_recipe(spark: SparkSession, root: str) -> DataFrame:
    """The eight-rule sample recipe on the people table read as text."""
    people = read_table(spark, root, "people")
    as_text = people.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in people.columns])
    return recipe.apply_recipe(as_text, recipe.PEOPLE_SAMPLE_RECIPE)


def people_cast_age(spark: SparkSession, root: str) -> DataFrame:
    return relational.cast_column(read_table(spark, root, "people"), "age", "int")


def recipes_rules(spark: SparkSession, root: str) -> DataFrame:
    return recipe_table.recipe_rules(read_table(spark, root, "recipes"))


def recipes_validation(spark: SparkSession, root: str) -> DataFrame:
    """Judge every saved recipe, and write the rejected ones to a quarantine table in the shared checkpoint folder."""
    recipes = read_table(spark, root, "recipes")
    verdicts = materialize(recipe_table.validate_recipes(recipes))
    recipe_table.write_quarantine(verdicts, recipes, scratch_path(spark, "rejected-recipes"))
    return verdicts


def recipes_operation_usage(spark: SparkSession, root: str) -> DataFrame:
    return recipe_table.operation_usage(read_table(spark, root, "recipes"))


def reads_recipe_per_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Prepare the whole reads table by five recipes, one in each shape that a recipe can have."""
    reads = _reads(spark, root)
    for body in recipe.READS_PREPARATION:
        reads = recipe.apply_recipe(reads, body)
    return reads


def recipes_run_history(spark: SparkSession, root: str) -> DataFrame:
    """The upload that each saved recipe cleaned, and which outputs are out of date."""
    return history.recipe_runs(read_table(spark, root, "recipes"), read_table(spark, root, "uploads"), _reads(spark, root))


# Uploads


def uploads_latest(spark: SparkSession, root: str) -> DataFrame:
    return uploads.latest_upload_per_dataset(read_table(spark, root, "uploads"))


def uploads_quality(spark: SparkSession, root: str) -> DataFrame:
    return uploads.upload_quality_report(_reads(spark, root), read_table(spark, root, "uploads"))


def uploads_per_user_month(spark: SparkSession, root: str) -> DataFrame:
    return uploads.uploads_per_user_month(read_table(spark, root, "uploads"))


# Landing zone


def landing_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    return lines.clean_lines(read_table(spark, root, "landing_lines")).select("generation", "line_no", "value")


def landing_admitted_files(spark: SparkSession, root: str) -> DataFrame:
    return lines.admit_input_files(read_table(spark, root, "landing_events"))


def landing_notifications(spark: SparkSession, root: str) -> DataFrame:
    return lines.notification_log(read_table(spark, root, "landing_events"))


def landing_file_summary(spark: SparkSession, root: str) -> DataFrame:
    return lines.file_summary(read_table(spark, root, "landing_lines"))


def landing_parsed_reads(spark: SparkSession, root: str) -> DataFrame:
    """Parse landed read lines into a typed table and a quarantine table, and return both together."""
    good, bad = scratch_path(spark, "landed-reads"), scratch_path(spark, "landed-rejects")
    parsed = lines.parse_read_lines(read_table(spark, root, "landing_lines"))
    lines.write_parsed_reads(parsed, good, bad)
    return spark.read.parquet(good).unionByName(spark.read.parquet(bad), allowMissingColumns=True).select(*parsed.columns)


# Exports


def reads_single_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the reads table as one CSV file in a fresh folder of the shared checkpoint folder."""
    from rinse.plans.file_jobs import single_csv_export

    return single_csv_export(_reads(spark, root), scratch_path(spark, "reads-export"))


def plate_wells_log(spark: SparkSession, root: str) -> DataFrame:
    """Write a log of all plates with their wells' notes in a fresh folder of the shared checkpoint folder."""
    from rinse.plans.file_jobs import plate_log_export

    return plate_log_export(read_table(spark, root, "plate_wells"), scratch_path(spark, "plate-log"))


def reads_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge every upload, in time order, into a current-reads table in the shared checkpoint folder."""
    store = current_reads.CurrentReadsStore(spark, scratch_path(spark, "current-reads"))
    return current_reads.merge_in_time_order(store, _reads(spark, root), read_table(spark, root, "uploads"))


def reads_merge_report(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, the rows before and after its uploads are merged, and why the others went."""
    return current_reads.merge_report(_reads(spark, root), read_table(spark, root, "uploads"))


def reads_clean_reuploads(spark: SparkSession, root: str) -> DataFrame:
    """Re-uploads encoded and scaled by statistics of each dataset's first upload, stored in the shared checkpoint folder."""
    reads = _reads(spark, root).select("upload_id", "sequence_id", "experiment_type", "reads", "signal_to_noise")
    uploaded, path = read_table(spark, root, "uploads"), scratch_path(spark, "first-uploads")
    reuploads.store_first_statistics(reads, uploaded, "experiment_type", ["reads", "signal_to_noise"], path)
    return reuploads.clean_reuploads(spark, reads, uploaded, "experiment_type", ["reads", "signal_to_noise"], path)


def reads_auto_clean_per_upload(spark: SparkSession, root: str) -> DataFrame:
    """Automatic cleaning of every upload's reads with that upload's own statistics."""
    from rinse.plans.auto_grouped import auto_clean_by_group

    reads = _reads(spark, root).join(read_table(spark, root, "uploads").select("upload_id"), "upload_id", "left_semi")
    return auto_clean_by_group(reads, "upload_id")


def plate_wells_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per plate: wells and dirty values (missing temperatures, early reads, missing or zero counts)."""
    return uploads.plate_quality_report(read_table(spark, root, "plate_wells"))
