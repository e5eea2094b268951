"""The current reads of every dataset, maintained by merging uploads in time order.

Each read row belongs to the (user_name, dataset) of its upload. Uploads apply
in ``uploaded_at`` order (ties: ``upload_id``): for every (user_name, dataset,
sequence_id) the current rows are that id's rows in the latest upload of the
dataset that contains it. Later uploads replace values, ids missing from later
uploads keep their last values, nothing is deleted, exact duplicate rows
collapse and different rows of one id in one upload are all kept.

"Latest upload wins" is computed per key with a grouped maximum and a join on
the same key, so whole rows move once. Because the rule only asks which upload is
latest, merging is idempotent and independent of batch order: merging an upload
twice, or an older upload after a newer one, changes nothing.

:class:`CurrentReadsStore` keeps the table on shared storage. Datasets fall into a fixed
number of hash buckets, many enough to hold a dataset or few each. A merge writes the buckets
it touches anew, and the last merge that touched a bucket holds its current rows; the others stay
where they are. Then a manifest names the merges, so a stopped run resumes without losing or
repeating an upload.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinse.session import materialize
from rinse.sources.manifest import Manifest

KEY = ["user_name", "dataset", "sequence_id"]
DATA = ["sequence_id", "sequence", "experiment_type", "dataset_name", "reads", "signal_to_noise", "SN_filter"]


def with_upload_info(reads: DataFrame, uploads: DataFrame) -> DataFrame:
    """Reads with the (user_name, dataset) and time of their upload."""
    return reads.join(uploads.select("upload_id", "user_name", "dataset", "uploaded_at"), "upload_id")


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per (user_name, dataset, sequence_id), the distinct rows of the latest upload containing the id."""
    keyed = rows.where(F.col("sequence_id").isNotNull())
    order = F.struct("uploaded_at", "upload_id")
    latest = keyed.groupBy(*KEY).agg(F.max(order).alias("__latest"))
    # An equality would become part of the join's key; then the distinct rows would have to move again.
    winners = keyed.join(latest, KEY).where(order >= F.col("__latest")).drop("__latest")
    return winners.select("user_name", "dataset", *DATA, "upload_id", "uploaded_at").distinct()


def merge_report(reads: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per (user_name, dataset), the rows before and after its uploads are merged, and why the others went.

    A row that is lost counts once: it has no ``sequence_id``, else it copies
    another row, else a later upload of the dataset holds its id. Equal rows
    collapse first; then one row per id and upload suffices.
    """
    distinct = reads.groupBy("upload_id", *DATA).agg(F.count("*").alias("copies"))
    per_upload = distinct.groupBy("upload_id", "sequence_id").agg(F.sum("copies").alias("rows"), F.count("*").alias("distinct"))
    per_id = (
        with_upload_info(per_upload, uploads)
        .groupBy(*KEY)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("distinct").alias("distinct"),
            F.max(F.struct("uploaded_at", "upload_id", "distinct"))["distinct"].alias("latest"),
        )
    )
    named = F.col("sequence_id").isNotNull()
    measures = {
        "rows_before": F.col("rows"),
        "rows_after": F.when(named, F.col("latest")),
        "no_id_rows": F.when(~named, F.col("rows")),
        "duplicate_rows": F.when(named, F.col("rows") - F.col("distinct")),
        "replaced_rows": F.when(named, F.col("distinct") - F.col("latest")),
    }
    merged = per_id.groupBy("user_name", "dataset").agg(*[F.sum(v).alias(k) for k, v in measures.items()])
    pairs = uploads.groupBy("user_name", "dataset").agg(F.count("*").alias("uploads"))
    return pairs.join(merged, ["user_name", "dataset"], "left").select(
        "user_name", "dataset", "uploads", *[F.coalesce(k, F.lit(0)).alias(k) for k in measures]
    )


class CurrentReadsStore:
    """A stored current-reads table that uploads are merged into."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 1 << 20):
        """``buckets`` must stay the same for the life of a table; a list of them is sent to every executor."""
        self.spark = spark
        self.buckets = buckets
        self.path = path.rstrip("/")
        self.manifest = Manifest(spark, f"{self.path}/manifests")

    def merged_uploads(self) -> DataFrame | None:
        """The uploads merged so far, or None."""
        merges = self.manifest.read().get("merges")
        return self.spark.read.parquet(*[f"{self.path}/{merge}/uploads" for merge in merges]) if merges else None

    def _rows(self, state: dict, touched: DataFrame | None = None) -> DataFrame:
        """Stored rows, or those of some buckets, each bucket from the merge that wrote it last."""
        holders = self.merged_uploads().groupBy("bucket").agg(F.max("merge").alias("merge"))
        merges = range(len(state["merges"]))
        if touched is not None:
            holders = materialize(holders.join(touched, "bucket", "left_semi"))
            merges = [r["merge"] for r in holders.select("merge").distinct().collect()]
        schema = T.StructType.fromJson(state["schema"])
        if not merges:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*[f"{self.path}/{state['merges'][merge]}/rows" for merge in merges])
        return rows.join(F.broadcast(holders), ["bucket", "merge"])

    def merge(self, rows: DataFrame) -> int:
        """Merge read rows carrying user_name, dataset, upload_id and uploaded_at; returns uploads merged."""
        merged, state = self.merged_uploads(), self.manifest.read()
        pending = rows if merged is None else rows.join(merged.select("upload_id"), "upload_id", "left_anti")
        bucket = F.pmod(F.xxhash64("user_name", "dataset"), F.lit(self.buckets)).cast("int").alias("bucket")
        number = F.lit(len(state.get("merges", []))).alias("merge")
        uploads = materialize(pending.select("upload_id", "user_name", "dataset", "uploaded_at").distinct().select("*", bucket, number))
        count = uploads.count()
        if count == 0:
            return 0
        columns = ["user_name", "dataset", *DATA, "upload_id", "uploaded_at"]
        combined = pending.select(columns)
        if state:
            combined = combined.unionByName(self._rows(state, uploads.select("bucket").distinct()).select(columns))
        updated, name = latest_rows(combined).select("*", bucket, number), f"merge-{uuid.uuid4().hex}"
        updated.write.parquet(f"{self.path}/{name}/rows")
        uploads.write.parquet(f"{self.path}/{name}/uploads")
        self.manifest.publish({"schema": updated.schema.jsonValue(), "merges": [*state.get("merges", []), name]})
        return count

    def table(self) -> DataFrame:
        """The current rows of all datasets; at least one merge must have been made."""
        return self._rows(self.manifest.read()).select("user_name", "dataset", *DATA, "upload_id")


def merge_in_time_order(store: CurrentReadsStore, reads: DataFrame, uploads: DataFrame, batches: int = 4) -> DataFrame:
    """Merge all uploads into ``store`` in ``batches`` rounds of consecutive upload times."""
    rows = with_upload_info(reads, uploads)
    bounds = uploads.select(
        F.percentile_approx(F.unix_micros("uploaded_at"), [i / batches for i in range(1, batches)], 10_000).alias("b")
    ).first()["b"] or []
    t = F.unix_micros("uploaded_at")
    lower = None
    for b in list(bounds) + [None]:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (t > F.lit(lower))
        if b is not None:
            cond = cond & (t <= F.lit(b))
        store.merge(rows.where(cond))
        lower = b if b is not None else lower
    return store.table()
