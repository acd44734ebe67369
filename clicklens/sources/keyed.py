"""Record stores sorted by a text key and cut into regions.

Every region is a folder of its own and holds one range of keys, sorted. A small
table lists the first and last key of each, so a range of keys is read from the
few regions that can hold it; no other file is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGION = "region"


def write_keyed(df: DataFrame, path: str, key: str, regions: int) -> None:
    """Write ``df`` to a new store at ``path``, cut into about equal ``regions`` by ``key``."""
    laid = df.repartitionByRange(regions, key).sortWithinPartitions(key).withColumn(REGION, F.spark_partition_id())
    laid.write.partitionBy(REGION).parquet(f"{path}/records")
    stored = df.sparkSession.read.parquet(f"{path}/records")
    stored.groupBy(REGION).agg(F.min(key).alias("first"), F.max(key).alias("last")).write.parquet(f"{path}/regions")


def read_keys(spark: SparkSession, path: str, key: str, low: str, high: str) -> DataFrame:
    """The records with low <= key < high (binary order)."""
    holding = spark.read.parquet(f"{path}/regions").where((F.col("first") < high) & (F.col("last") >= low))
    regions = [r[REGION] for r in holding.collect()]
    records = spark.read.parquet(f"{path}/records").where(F.col(REGION).isin(regions))
    return records.where((F.col(key) >= low) & (F.col(key) < high)).drop(REGION)
