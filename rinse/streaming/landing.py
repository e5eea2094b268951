"""Clean landed text files as they arrive.

Files land under ``<landing>/bucket=<bucket>/generation=<generation>,name=<file name>``,
with bucket and name percent-encoded (see :func:`landed_path`): readers skip files
whose names begin with ``_`` or ``.``, and no part of such a path does. All files of a
bucket share one folder, as listing a folder for each file takes longer than reading it.
The generation may also be a folder of its own, and the last part a folder that
holds the file. A file is admitted when its name, in
Unicode lower case, contains ``input``. Each of its lines is cleaned (see
:func:`rinse.functions.text.clean_line`) and stored under the output name
``Out_<file name>``.

The output lives outside the landing folder, so outputs never trigger the job
again. Each batch adds its lines and the list of its files, in folders named by
the batch, so a batch that is replayed after a restart replaces its own output.
For every (bucket, output name) only the latest generation counts, however late
it arrives: :func:`read_cleaned_outputs` leaves out the lines of earlier ones, and
:func:`compact_outputs` drops them.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rinse.functions.text import clean_line, contains_keyword
from rinse.operators.lines import output_name
from rinse.session import path_exists
from rinse.sources.manifest import Manifest

FILE = ["bucket", "generation", "file_name"]
_SEGMENTS = r"/bucket=([^/]+)/generation=([0-9]+)[,/]name=([^/]+)"

#: Most tasks that list the new files of a batch.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

#: Longest encoded name that shares a path segment with its generation; file systems allow 255 bytes.
_LONGEST_NAME = 220


def landed_path(bucket: str, generation: int, file_name: str) -> str:
    """Where a written file lands, below the landing folder."""
    name = quote(file_name, safe="")
    return f"bucket={quote(bucket, safe='')}/generation={generation}{',' if len(name) <= _LONGEST_NAME else '/'}name={name}"


def _decoded(text: Column) -> Column:
    # '+' stands for itself in a path, not for a space.
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def landed_lines(spark: SparkSession, landing_dir: str, *, stream: bool = False) -> DataFrame:
    """Every line of every landed file as ``(bucket, generation, file_name, block, value)``.

    Large files are read by many tasks; ``block`` is where a task's part of the
    file begins. Only a line break ends a line, so carriage returns and other
    separators stay in the value.
    """
    reader = spark.readStream if stream else spark.read
    lines = reader.option("lineSep", "\n").option("recursiveFileLookup", True).text(landing_dir)
    path = _decoded(F.col("_metadata.file_path"))
    return lines.select(
        _decoded(F.regexp_extract(path, _SEGMENTS, 1)).alias("bucket"),
        F.regexp_extract(path, _SEGMENTS, 2).cast("long").alias("generation"),
        _decoded(F.regexp_extract(path, _SEGMENTS, 3)).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        "value",
    )


def numbered(lines: DataFrame) -> DataFrame:
    """Add each line's number in its file, from 0, to lines as :func:`landed_lines` reads them.

    A task reads its block in order, so a line's number is its place in the
    block plus the lines of the file's earlier blocks.
    """
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    blocks = placed.groupBy(*FILE, "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy(*FILE).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(*FILE, "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(starts, [*FILE, "block"]).select(*FILE, (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "value")


def _share_listing(spark: SparkSession) -> None:
    """Let each task list many of a batch's new files; a task for each file takes longer than cleaning them."""
    tasks = min(int(spark.conf.get(_LISTING_TASKS)), 4 * spark.sparkContext.defaultParallelism)
    spark.conf.set(_LISTING_TASKS, str(tasks))


def _store_batch(output_dir: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            name = output_name(F.col("file_name")).alias("output_name")
            lines = numbered(batch.where("value is not null"))
            lines.select("bucket", name, "generation", "line_no", clean_line(F.col("value")).alias("value")).write.mode("overwrite").parquet(
                f"{output_dir.rstrip('/')}/lines/batch={batch_id}"
            )
            batch.select("bucket", name, "generation").distinct().write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/files/batch={batch_id}")
        finally:
            batch.unpersist()

    return store


def clean_on_arrival(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    notifications: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the arrival job; with ``available_now`` it processes what has landed and stops.

    ``notifications`` is a stream of written files (bucket, generation, file_name),
    repeated or not. Spark doesn't see empty files: with notifications, an empty
    file also replaces the earlier files of its name.

    The session's limit on tasks that list files is lowered to four for each core, and stays so.
    """
    if output_dir.rstrip("/").startswith(landing_dir.rstrip("/") + "/") or output_dir.rstrip("/") == landing_dir.rstrip("/"):
        raise ValueError("outputs must be written outside the landing folder")
    _share_listing(spark)
    arrived = landed_lines(spark, landing_dir, stream=True)
    if notifications is not None:
        arrived = arrived.unionByName(notifications.select(*FILE), allowMissingColumns=True)
    admitted = arrived.where(contains_keyword(F.col("file_name")))
    writer = admitted.writeStream.foreachBatch(_store_batch(output_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _current(spark: SparkSession, output_dir: str, until: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The latest file of each output name, and its lines.

    Read from the last compacted copy and the batches after it (up to ``until``).
    """
    state = Manifest(spark, f"{output_dir}/manifests").read()
    wanted = F.col("batch") > state.get("last_batch", -1)
    if until is not None:
        wanted &= F.col("batch") <= until
    files, lines = (spark.read.parquet(f"{output_dir}/{part}").where(wanted).drop("batch") for part in ("files", "lines"))
    if state:
        files, lines = (t.unionByName(spark.read.parquet(f"{output_dir}/{state['folder']}/{part}")) for t, part in ((files, "files"), (lines, "lines")))
    latest = files.groupBy("bucket", "output_name").agg(F.max("generation").alias("generation"))
    return latest, lines.join(latest, ["bucket", "output_name", "generation"])


def read_cleaned_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """The cleaned lines of each output's latest generation: bucket, output name, line number and value."""
    return _current(spark, output_dir.rstrip("/"))[1].select("bucket", "output_name", "line_no", "value")


def compact_outputs(spark: SparkSession, output_dir: str) -> None:
    """Copy the current lines together and leave superseded ones behind, so that reading doesn't grow with history.

    Run it while the arrival job is stopped. Batches that the copy covers are not read any more
    and may be swept. A batch that was not finished stays out of the copy, as the job will repeat it.
    """
    output_dir, folder = output_dir.rstrip("/"), f"compacted-{uuid.uuid4().hex}"
    last = spark.read.parquet(f"{output_dir}/files").agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
    while last >= 0 and not path_exists(spark, f"{output_dir}/files/batch={last}/_SUCCESS"):
        last -= 1
    latest, lines = _current(spark, output_dir, last)
    latest.write.parquet(f"{output_dir}/{folder}/files")
    lines.write.parquet(f"{output_dir}/{folder}/lines")
    Manifest(spark, f"{output_dir}/manifests").publish({"folder": folder, "last_batch": last})
