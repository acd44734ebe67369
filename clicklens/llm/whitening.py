"""Whitening of embeddings: uncorrelated components of equal variance.

Two passes over the table give the sums of all components and then the centred
covariance, which tasks add up in parts. Only that matrix, as wide as a vector
is long, reaches the driver, where its leading eigenvectors are found; a last
pass projects every vector on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import map_batches, read_table, stored
from clicklens.llm.eigen import leading_pairs
from clicklens.llm.vectors import sound_vectors, sum_of_matrices, usual_length

SCALE, SHIFT = 1024, 100_000


@dataclass(frozen=True)
class Whitening:
    """Number of vectors, sums of their whole-number entries, and of each kept
    component its unit vector (a column), variance and share of all variance."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def whole_entries(x: np.ndarray) -> np.ndarray:
    """``floor(1024 * x) + 100000``, exact at any size."""
    y = np.floor(x * SCALE)
    if (np.abs(y) < 2.0**40).all():
        return y.astype(np.int64) + SHIFT
    return np.array([int(v) + SHIFT for v in y.ravel()], object).reshape(y.shape)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums`` without rounding."""
    whole = whole_entries(x)
    if n * int(np.abs(whole).max(initial=0)) >= 2**62:
        whole = whole.astype(object)
    return n * whole - sums.astype(whole.dtype)


def _sums(vectors: DataFrame, length: int) -> tuple[int, np.ndarray]:
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(length, object)
        for b in batches:
            _, x = sound_vectors(b.column(0), length)
            n, total = n + len(x), total + whole_entries(x).sum(0)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.arange(length, dtype=np.int32)), pa.array(np.full(length, n)),
            pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))], names=["at", "n", "total"])

    rows = map_batches(vectors, totals, "at int, n long, total decimal(38,0)").groupBy("at").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("at").collect()
    return (rows[0].n, np.array([int(r.total) for r in rows], object)) if rows else (0, np.zeros(length, object))


def fit(vectors: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """Learn from all sound vectors of the column; None if there are none or all are equal."""
    values = vectors.select(column)
    length = usual_length(values, column)
    n, sums = _sums(values, length) if length else (0, None)
    if not n:
        return None

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = _centred(sound_vectors(batch.column(0), length)[1], n, sums).astype(float) / n
        return centred.T @ centred / n

    covariance = sum_of_matrices(values, products, length)
    variances, axes = leading_pairs(covariance, components)
    varied = variances > 1e-12 * length * variances.max()
    if not varied.any():
        return None
    return Whitening(n, sums, axes[:, varied], variances[varied], variances[varied] / np.trace(covariance))


def project(vectors: DataFrame, id_col: str, column: str, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened array) for each sound vector. ``deviation``
    is the exact sum of ``(n * x - sums)^2``; null where a long can't hold it."""
    length, n, sums, onto = len(model.sums), model.n, model.sums, model.vectors / np.sqrt(model.variances)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at, x = sound_vectors(b.column(1), length)
            centred = _centred(x, n, sums)
            fits = (centred.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-12)
            squares = [int(s) if ok else None for s, ok in zip((centred * centred).sum(1), fits)]
            yield pa.RecordBatch.from_arrays([
                b.column(0).take(pa.array(at)), pa.array(squares, pa.int64()),
                pa.array(list(centred.astype(float) / n @ onto), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    return map_batches(vectors.select(F.col(id_col).cast("long"), column), rows, "vec_id long, deviation long, whitened array<double>")


def whiten(vectors: DataFrame, id_col: str, column: str, components: int = 8) -> DataFrame:
    """Each vector on the leading components of all: (vec_id, component from 1,
    n, deviation, whitened, explained, identity_error).

    Vectors take no part that are null, hold a null or non-finite entry (or one
    of 2**60 or more in size), or differ in length from most. Repeated rows each
    count, rows without id too. A component without variance can't be whitened
    and is left out, so equal vectors, a single one or none give no rows.
    ``identity_error`` is measured on the result: the largest difference between
    its covariance and the identity.
    """
    model = fit(vectors, column, components)
    if model is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    done = stored(project(vectors, id_col, column, model), "whitened")
    k = len(model.variances)
    of = lambda i: F.col("whitened")[i]
    error = done.agg(F.greatest(F.lit(0.0), *[F.abs(F.covar_pop(of(i), of(j)) - float(i == j)) for i in range(k) for j in range(i, k)])).first()[0]
    shares = F.array(*[F.lit(float(e)) for e in model.explained])
    return done.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight leading components."""
    return whiten(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
