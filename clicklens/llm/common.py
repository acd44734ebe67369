"""Small helpers that the operators of this package share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from sys import getsizeof
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklens.config import scratch_path

ROWS = 1_000  # that a function of record batches gets at a time


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint store and read it
    back: later steps, and tasks run again after a lost executor, start from
    the files and not from the work that led to them."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, from its id alone."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


class Cache(dict):
    """Results of ``fn`` for single words, each computed once. It is emptied
    when words and results take more than about ``room`` bytes."""

    def __init__(self, fn: Callable[[Any], Any], room: int = 40 * 2**20):
        self.fn, self.room, self.held = fn, room, 0

    def __missing__(self, word: Any) -> Any:
        result = self.fn(word)
        self.held += getsizeof(word) + getsizeof(result) + 100
        if self.held > self.room:
            self.clear()
            self.held = 0
        self[word] = result
        return result


def give_memory_back() -> None:
    """Return memory that is free again to the system. Python workers live on
    from task to task and share the memory of their executor."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow``: ``fn`` turns the record batches of one partition, of
    ``ROWS`` rows at most, into others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from fn(b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS))
        give_memory_back()

    return df.mapInArrow(run, schema)


def texts_of(column: pa.Array) -> list[str]:
    """The strings of a column; null counts as empty."""
    return [t or "" for t in column.to_pylist()]


def known_labels(labels: DataFrame, column: str) -> DataFrame:
    """One row (doc_id, label 0 or 1) for each labelled document. Rows without
    id or label are left out; of contradicting rows the smaller label counts."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
        .groupBy("doc_id").agg(F.min(F.col(column)).cast("int").alias("label"))
    )
