"""Which upload each saved recipe cleaned, and whether its output is still up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["user_name", "dataset"]


def recipe_runs(recipes: DataFrame, uploads: DataFrame, reads: DataFrame) -> DataFrame:
    """One row per recipe with the upload that was current when it was saved.

    Saving a recipe runs it on its dataset's file of that moment. ``rows_in`` are
    that upload's reads, ``newer_uploads`` the uploads that came later,
    ``is_last_run`` marks the dataset's latest recipe, and ``is_outdated`` a
    latest recipe whose dataset has newer uploads.

    Recipes and uploads are put in time order within each dataset and day; what
    earlier days add is carried over from one row per dataset and day, so a
    dataset with many saves is still spread over its days.
    """
    saved = recipes.select(*PAIR, F.col("saved_at").alias("at"), F.lit(1).alias("kind"), F.col("recipe_id").alias("id"))
    stored = uploads.select(*PAIR, F.col("uploaded_at").alias("at"), F.lit(0).alias("kind"), F.col("upload_id").alias("id"))
    events = saved.unionByName(stored).withColumn("day", F.floor(F.unix_micros("at") / F.lit(86_400_000_000)))
    is_upload, moment = F.col("kind") == 0, F.struct("at", "id")

    days = events.groupBy(*PAIR, "day").agg(
        F.max(F.when(is_upload, moment)).alias("upload"),
        F.count(F.when(is_upload, 1)).alias("uploads"),
        F.max(F.when(~is_upload, moment)).alias("recipe"),
    )
    dataset = Window.partitionBy(*PAIR)
    earlier = dataset.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        *PAIR,
        "day",
        F.max("upload").over(earlier)["id"].alias("upload_before"),
        F.coalesce(F.sum("uploads").over(earlier), F.lit(0)).alias("uploads_before"),
        F.sum("uploads").over(dataset).alias("all_uploads"),
        F.max("recipe").over(dataset)["id"].alias("last_recipe"),
    )
    # An upload at the moment of saving comes before the recipe.
    so_far = Window.partitionBy(*PAIR, "day").orderBy("at", "kind", "id").rowsBetween(Window.unboundedPreceding, 0)
    placed = events.select(
        "*",
        F.last(F.when(is_upload, F.col("id")), ignorenulls=True).over(so_far).alias("upload_today"),
        F.count(F.when(is_upload, 1)).over(so_far).alias("uploads_today"),
    ).where(~is_upload)
    runs = placed.join(days, [*PAIR, "day"]).select(
        F.col("id").alias("recipe_id"),
        *PAIR,
        F.col("at").alias("saved_at"),
        F.coalesce("upload_today", "upload_before").alias("upload_id"),
        (F.col("all_uploads") - F.col("uploads_before") - F.col("uploads_today")).alias("newer_uploads"),
        (F.col("id") == F.col("last_recipe")).alias("is_last_run"),
    )
    sizes = reads.groupBy("upload_id").agg(F.count("*").alias("rows"))
    return runs.join(sizes, "upload_id", "left").select(
        "recipe_id",
        *PAIR,
        "saved_at",
        "upload_id",
        F.when(F.col("upload_id").isNotNull(), F.coalesce("rows", F.lit(0))).alias("rows_in"),
        "newer_uploads",
        "is_last_run",
        (F.col("is_last_run") & (F.col("newer_uploads") > 0)).alias("is_outdated"),
    )
