"""User functions on the vectorised path.

Scalar functions run as pandas UDFs (Arrow batches), row-producing functions
through ``mapInPandas``, and user reducers in two steps: a partial fold inside
each task (``mapInPandas``) and a final fold per key (``applyInPandas``)
over at most one partial row per key and task, so a hot key never ships its
raw rows to one task.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_scalar(fn: Callable[[pd.Series], pd.Series], return_type: T.DataType | str) -> Callable[..., Column]:
    """A vectorised scalar function usable as a Column expression."""
    return F.pandas_udf(fn, return_type)


def apply_table(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str
) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of rows; it may return any number of rows."""

    def run(batches):
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def apply_reduce(
    df: DataFrame,
    keys: list[str],
    value: str,
    fn: Callable[[object, object], object],
    value_type: T.DataType,
) -> DataFrame:
    """Fold ``value`` per key with the user's associative function ``fn``."""
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(key_fields + [T.StructField(value, value_type)])

    names = keys + [value]

    def fold_rows(rows, acc):
        for row in rows:
            key, v = tuple(row[:-1]), row[-1]
            acc[key] = fn(acc[key], v) if key in acc else v
        return acc

    def frame(acc):
        return pd.DataFrame([list(k) + [v] for k, v in acc.items()], columns=names)

    def partial(batches):
        acc = {}
        for pdf in batches:
            acc = fold_rows(zip(*[pdf[c].tolist() for c in names]), acc)
        if acc:
            yield frame(acc)

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        return frame(fold_rows(zip(*[pdf[c].tolist() for c in names]), {}))

    return df.select(*keys, value).mapInPandas(partial, schema).groupBy(*keys).applyInPandas(final, schema)


def map_reduce(
    df: DataFrame,
    mapper: Callable[[pd.DataFrame], pd.DataFrame],
    map_schema: T.StructType,
    keys: list[str],
    value: str,
    reducer: Callable[[object, object], object],
) -> DataFrame:
    """The map and reduce model: ``mapper`` emits key/value rows, which are
    combined inside each task, partitioned by key and reduced."""
    mapped = apply_table(df, mapper, map_schema)
    return apply_reduce(mapped, keys, value, reducer, map_schema[value].dataType)


def hive_function(spark: SparkSession, name: str, class_name: str) -> None:
    """Register an existing Hive UDF class for use in SQL (needs a session
    built with Hive support and the class on the classpath)."""
    spark.sql(f"CREATE TEMPORARY FUNCTION {name} AS '{class_name}'")
