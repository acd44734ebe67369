"""Folders of tables that grow by whole batches.

A batch may add rows to several tables at once, say records, rejects and the
positions reached. Every attempt to write it goes to folders of its own; only
then does one small file, created in a single step, make all of them visible.
A job that stops anywhere before that leaves files that no reader looks at, and
a batch that is done again after it was recorded adds nothing. Nothing is ever
deleted or moved.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH, ATTEMPT = "batch_id", "attempt"


class Batches:
    """The tables under ``path``, each below its name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _hadoop(self, path: str):
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        target = jvm.org.apache.hadoop.fs.Path(path)
        return target, target.getFileSystem(conf)

    def recorded(self, before: int | None = None) -> dict[int, str]:
        """The attempt that counts for each recorded batch (before batch
        ``before``), by batch: the first one, should two have been recorded."""
        pattern, fs = self._hadoop(f"{self.path}/recorded/*")
        found: dict[int, str] = {}
        for status in fs.globStatus(pattern) or []:
            batch, attempt = status.getPath().getName().split("-", 1)
            if before is None or int(batch) < before:
                found[int(batch)] = min(attempt, found.get(int(batch), attempt))
        return dict(sorted(found.items()))

    def write(self, batch_id: int, partition_by: dict[str, list[str]] | None = None, **tables: DataFrame) -> bool:
        """Add the rows of ``tables`` as batch ``batch_id``, all or none. False,
        and nothing is written, if that batch is already recorded."""
        if batch_id in self.recorded():
            return False
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        for name, df in tables.items():
            df.write.partitionBy(*(partition_by or {}).get(name, [])).parquet(self._folder(name, batch_id, attempt))
        record, fs = self._hadoop(f"{self.path}/recorded/{batch_id}-{attempt}")
        fs.create(record, False).close()
        return True

    def _folder(self, name: str, batch_id: int, attempt: str) -> str:
        return f"{self.path}/{name}/{BATCH}={batch_id}/{ATTEMPT}={attempt}"

    def read(self, name: str, schema: T.StructType | None = None, before: int | None = None, last: bool = False) -> DataFrame | None:
        """The rows of table ``name`` with their ``batch_id``, of all recorded
        batches or the ``last`` one; None without any."""
        found = list(self.recorded(before).items())[-1 if last else 0:]
        if not found:
            return None
        reader = self.spark.read.option("basePath", f"{self.path}/{name}")
        if schema is not None:
            reader = reader.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
        return reader.parquet(*[self._folder(name, b, a) for b, a in found]).drop(ATTEMPT)
