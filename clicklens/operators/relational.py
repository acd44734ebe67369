"""General DataFrame operators: projection, filtering, row mapping, grouping,
ordering and merging of inputs.

They are thin on purpose: each is one or two DataFrame calls, so Catalyst
sees the whole plan and prunes, pushes down and pipelines as usual.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions.columns import col_


def project(df: DataFrame, *cols) -> DataFrame:
    """``select``: keep the given columns or expressions."""
    return df.select(*cols)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """``where``: rows satisfying the predicate (a Column or SQL text)."""
    return df.where(predicate)


def between(df: DataFrame, col: str, low, high) -> DataFrame:
    """Rows with low <= col <= high (both ends inclusive; nulls excluded)."""
    return df.where(F.col(col).between(low, high))


def map_rows(df: DataFrame, **exprs: Column) -> DataFrame:
    """One row out per row in, with the given columns added or replaced."""
    return df.withColumns(exprs)


def flat_map(df: DataFrame, array_expr: Column, name: str = "value", keep: Iterable[str] = ()) -> DataFrame:
    """Zero or more rows out per row in: one per element of ``array_expr``."""
    return df.select(*keep, F.explode(array_expr).alias(name))


def to_frame(spark: SparkSession, data, *names: str) -> DataFrame:
    """Name the columns of local rows, an RDD or a DataFrame."""
    if isinstance(data, DataFrame):
        return data.toDF(*names)
    return spark.createDataFrame(data, list(names) if names else None)


def to_typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Conform rows to a record type: columns matched by name, cast to the
    declared types, extra columns dropped."""
    return df.to(schema)


def to_rdd(df: DataFrame):
    """The rows as an RDD (for interoperation with RDD code only)."""
    return df.rdd


def fetch_rows(df: DataFrame, limit: int | None = None) -> Iterator[Row]:
    """Deliver a (small) result to the caller, streaming partition by
    partition instead of materialising it all on the driver."""
    src = df.limit(limit) if limit is not None else df
    return src.toLocalIterator()


def count_by(df: DataFrame, *keys, of: str | Column | None = None, name: str = "count") -> DataFrame:
    """``count(*)`` (or null-skipping ``count(of)``), global or per key."""
    agg = F.count(F.lit(1)) if of is None else F.count(col_(of))
    return (df.groupBy(*keys) if keys else df.groupBy()).agg(agg.alias(name))


def count_distinct(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Exact number of distinct non-null values."""
    return df.agg(F.count_distinct(col).alias(name or f"distinct_{col}"))


def reduce_by_key(df: DataFrame, keys: list[str], value: str, fn: str = "sum", name: str | None = None) -> DataFrame:
    """Associative fold of ``value`` per key (sum, min, max, product...);
    folded inside each task before the shuffle."""
    folds = {
        "sum": F.sum,
        "min": F.min,
        "max": F.max,
        "product": F.product,
        "count": F.count,
        "bit_or": F.bit_or,
        "bit_and": F.bit_and,
    }
    return df.groupBy(*keys).agg(folds[fn](value).alias(name or value))


def sort_by(df: DataFrame, key: str, ascending: bool = True) -> DataFrame:
    """Total order by ``key`` (a distributed range sort)."""
    return df.orderBy(F.col(key).asc() if ascending else F.col(key).desc())


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def top_k(df: DataFrame, by: str, k: int, tie_keys: Iterable[str] = (), descending: bool = True) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) ``by``, ties settled by
    ``tie_keys`` ascending; each task keeps only its own k rows."""
    first = F.col(by).desc() if descending else F.col(by).asc()
    return df.orderBy(first, *[F.col(c).asc_nulls_first() for c in tie_keys]).limit(k)


def fan_in(source_col: str = "source", **inputs: DataFrame) -> DataFrame:
    """Union of several inputs (batch or stream) keeping duplicates, each row
    tagged with the name of the input it came from."""
    out = None
    for name, df in inputs.items():
        tagged = df.withColumn(source_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged)
    return out
