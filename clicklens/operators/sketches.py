"""Approximate aggregates with stated error, for logs too large to count
exactly at interactive speed.

* Distinct counts use HyperLogLog++ (fixed-size state per group, mergeable,
  insensitive to duplicates).
* Heavy hitters use a Misra-Gries summary per task: each task keeps at most
  ``k`` counters whatever its input, so the shuffle carries at most ``k`` rows
  per task. A task's summary undercounts any item by at most n_task/(k+1),
  so the sum over tasks undercounts by at most N/(k+1) and never overcounts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row: ``estimate`` of the number of distinct non-null values, with
    relative standard deviation ``rsd``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("estimate"))


def _misra_gries(col: str, k: int):
    def summarise(batches):
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[col].dropna().value_counts()
            if counts.empty:
                continue
            summary = summary.add(counts, fill_value=0)
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        if len(summary):
            yield pd.DataFrame({"item": summary.index.astype(object), "c": summary.values.astype("int64")})

    return summarise


def heavy_hitters(
    df: DataFrame, col: str, support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Items holding at least ``support`` of the non-null values, with
    estimated counts within ``error`` * N.

    Every item with true count >= support*N is reported, none with count
    below (support - 2*error)*N is, and estimates undercount by at most
    error*N. Returns (item, est).
    """
    k = int(1.0 / error)
    schema = T.StructType([T.StructField("item", df.schema[col].dataType), T.StructField("c", T.LongType())])
    vals = df.select(col).where(F.col(col).isNotNull())
    total = vals.select(F.count(F.lit(1))).scalar()
    summaries = vals.mapInPandas(_misra_gries(col, k), schema)
    threshold = (support - error) * total
    return (
        summaries.groupBy("item")
        .agg(F.sum("c").cast("double").alias("est"))
        .where(F.col("est") >= threshold)
    )
