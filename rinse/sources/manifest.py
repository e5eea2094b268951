"""Tables of several folders, with a manifest that says which of them count.

A change is written to new folders first. Then the next manifest, a small numbered
file, is put in place in one step. So readers see a change whole or not at all, and
a stop at any point loses nothing. Folders that the newest manifest doesn't name are
not read any more; they stay until the storage is swept. Only one job at a time may change a table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Manifest:
    """The newest of the numbered manifests in a folder, each a JSON object."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(folder)
        self._files = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._bytes = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray

    def _newest(self) -> int:
        if not self._files.exists(self._folder):
            return 0
        names = [entry.getPath().getName() for entry in self._files.listStatus(self._folder)]
        return max((int(name) for name in names if name.isdigit()), default=0)

    def read(self) -> dict:
        """What the newest manifest says; nothing if there is none."""
        if not (number := self._newest()):
            return {}
        stream = self._files.open(self._path(self._folder, f"{number:09d}"))
        try:
            return json.loads(bytes(self._bytes(stream)))
        finally:
            stream.close()

    def publish(self, state: dict) -> None:
        """Put the next manifest in place."""
        draft = self._path(self._folder, f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.write(bytearray(json.dumps(state).encode()))
        stream.close()
        target = self._path(self._folder, f"{self._newest() + 1:09d}")
        if not self._files.rename(draft, target):
            raise RuntimeError(f"{target} could not be written; is another job changing this table?")
