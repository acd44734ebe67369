"""Exact nearest vectors by inner product: a Voronoi join.

Every vector belongs to the cell of its nearest pivot. Of each cell only a
summary is known everywhere: its pivot, its radius and how many vectors it
holds. For a query q the scores of a cell lie within |q| times the radius of
the pivot's own score, so the summaries tell which score the k-th best reaches
at least, and which cells may hold better ones. A query travels to those cells
only, where it is solved exactly; large cells are worked on in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.common import map_batches, read_table, stored

BLOCK = 20_000


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 64) -> DataFrame:
    """(vec_id, v): components as floor(scale * x). Vectors that are null or
    hold a null or a non-finite component take no part, nor do rows without id;
    rows that repeat an id count once (the smallest vector, if they differ)."""
    v = F.col(vector_col)
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & v.isNotNull() & (F.size(v) > 0) & sound).groupBy(
        F.col(id_col).cast("long").alias("vec_id")).agg(F.min(F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("long"))).alias("v"))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(float) if len(column) else np.empty((0, 0))


def _in_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the cell of the nearest pivot and the distance to it."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts:
            if b.num_rows:
                x = _matrix(b.column(1))
                far = (x * x).sum(1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(1)
                cell = far.argmin(1)
                away = np.sqrt(((x - pivots[cell]) ** 2).sum(1))
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(cell, pa.int32()), pa.array(away)], names=["vec_id", "v", "cell", "away"])

    return map_batches(rows.select("vec_id", "v"), batches, "vec_id long, v array<long>, cell int, away double")


def _needed_cells(queries: DataFrame, pivots: np.ndarray, radius: np.ndarray, count: np.ndarray, k: int) -> DataFrame:
    """One row for each query and each cell that may hold one of its best ``k``."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts:
            if not b.num_rows:
                continue
            q = _matrix(b.column(1))
            middle, reach = q @ pivots.T, np.sqrt((q * q).sum(1))[:, None] * radius * (1 + 1e-9) + 1e-6
            low, high = middle - reach, middle + reach
            order = np.argsort(-low, axis=1)
            # k + 1 vectors, as the query itself may be among them, score at least this much.
            enough = np.cumsum(count[order], axis=1) >= k + 1
            floor = np.where(enough.any(1), np.take_along_axis(low, order, 1)[np.arange(len(q)), enough.argmax(1)], -np.inf)
            row, cell = np.nonzero((high >= floor[:, None]) & (count > 0))
            taken = b.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), pa.array(cell, pa.int32())], names=["vec_id", "v", "cell"])

    return map_batches(queries.select("vec_id", "v"), batches, "vec_id long, v array<long>, cell int")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = 32) -> DataFrame:
    """The ``k`` vectors of the largest inner product with each query, other
    than itself: (query_id, rank from 1, vec_id, score), ties to the smaller id.

    Both sides have ``vec_id`` and whole-number vectors ``v`` of one length.
    Without vectors or queries the result is empty.
    """
    spark, shape = vectors.sparkSession, "query_id long, vec_id long, score long"
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    if not chosen:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    points = np.array([r.v for r in chosen], float)
    cells = stored(_in_cells(vectors, points), "cells")
    radius, count = np.zeros(len(points)), np.zeros(len(points), np.int64)
    for r in cells.groupBy("cell").agg(F.max("away").alias("r"), F.count("*").alias("n")).collect():
        radius[r.cell], count[r.cell] = r.r, r.n
    asked = _needed_cells(queries, points, radius, count, k)
    # Blocks of bounded size on either side: a query visits all blocks of a cell, a vector all parts of the queries.
    blocks, parts = [int(-(-n // BLOCK)) or 1 for n in count], int(-(-queries.count() // BLOCK)) or 1
    blocks_of = F.element_at(F.array(*map(F.lit, blocks)), F.col("cell") + 1)
    left = asked.select("vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), blocks_of - 1)).alias("block"))
    right = cells.select("vec_id", "v", "cell", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.pmod(F.xxhash64("vec_id"), blocks_of).cast("int").alias("block"))

    def solve(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(q) and len(d):
            d = d.sort_values("vec_id")
            ids, x = d.vec_id.to_numpy(), np.stack(d.v.to_numpy()).astype(float)
            for i in range(0, len(q), 256):
                some = q.iloc[i:i + 256]
                scores = np.stack(some.v.to_numpy()).astype(float) @ x.T
                for query, row in zip(some.vec_id, scores):
                    row[ids == query] = -np.inf
                    n = min(k, len(row))
                    least = np.partition(row, len(row) - n)[len(row) - n]
                    at = np.flatnonzero(row >= least)
                    at = at[np.argsort(-row[at], kind="stable")][:n]
                    at = at[np.isfinite(row[at])]
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": row[at].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})

    keys = ["cell", "block", "part"]
    local = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(solve, shape)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = stored(whole_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding"), "vectors")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
