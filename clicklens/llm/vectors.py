"""Vector columns as matrices, and sums of matrices over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.common import map_batches


def usual_length(vectors: DataFrame, column: str) -> int:
    """The most common length of the vectors (0 without any); the larger of two equally common ones."""
    size = F.size(column)
    found = vectors.where(size > 0).groupBy(size.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.length if found else 0


def sound_vectors(column: pa.Array, length: int, limit: float = 2.0**60) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the vectors of ``length`` components, all of them
    known, finite and smaller in size than ``limit``."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), length), False)
    parts = column.filter(fits).flatten().cast(pa.float64())
    x = parts.to_numpy(zero_copy_only=False).reshape(-1, length)
    ok = (np.abs(x) < limit).all(1)
    return np.flatnonzero(fits.to_numpy(zero_copy_only=False))[ok], x[ok]


def sum_of_matrices(df: DataFrame, matrix: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``matrix(batch)``, ``size`` by ``size``, over all batches of
    ``df``. Each task adds up its own; Spark adds the entries of the tasks."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for b in batches:
            if b.num_rows:
                total += matrix(b)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size, dtype=np.int32)), pa.array(total.ravel())], names=["at", "value"])

    found = np.zeros(size * size)
    for r in map_batches(df, entries, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        found[r.at] = r.value
    return found.reshape(size, size)
