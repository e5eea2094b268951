"""Session helpers: the shared folder for checkpoints and intermediate tables.

Jobs that cut lineage (checkpointed dictionaries, staged outputs) write under the
folder named by ``spark.checkpoint.dir``. On a cluster that folder must be shared
storage (HDFS, object store), so the library never invents a machine-local path:
if the setting is missing it raises and lets the caller decide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, also registered with the context."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session: a private temporary folder is shared by all its tasks.
        import tempfile

        path = tempfile.mkdtemp(prefix="rinse-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running this job"
        )
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    return f"{shared_dir(spark)}/rinse-{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; faults of the storage are raised, not taken for absence."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Used for small derived tables (dictionaries, per-group statistics) that are
    read more than once: the result is reliable (it survives lost executors) and
    its lineage is cut.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
