"""Streaming sources, always with a declared schema.

The collectors land rolled files in a directory; the file source picks up new
files in modification order. A micro-batch is bounded by a number of files or by
their size. Every micro-batch has a fixed cost, for each state partition too, so a
backlog of many small files is best read by size. Socket and Kafka sources are option builders for deployments
that have those services.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clicklens.sources import schemas

BATCH_BYTES = 256 * 1024 * 1024  # of files in one micro-batch of a table


def stream_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = 1,
    glob: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of files appearing under ``path``, in file modification order. Give
    one of the two bounds; a file larger than ``max_bytes_per_trigger`` is read whole."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def stream_table(spark: SparkSession, folder: str, name: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A known table of ``folder`` read as a stream; ``<name>.parquet`` may be
    one file or a folder of part files."""
    # A pattern: given a plain path, the file source only accepts a folder.
    path = f"{folder.rstrip('/')}/{name}.parque[t]"
    return stream_files(spark, path, schemas.TABLES[name], "parquet", None, max_bytes_per_trigger=max_bytes_per_trigger)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Collector line files (the ``log_lines`` layout) landing under ``path``."""
    return stream_files(spark, path, schemas.LOG_LINES, "parquet", max_files_per_trigger)


def stream_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Plain text files landing under ``path``, one row per line (``value``)."""
    return stream_files(spark, path, T.StructType([T.StructField("value", T.StringType())]), "text", max_files_per_trigger)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (testing only: not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def kafka_options(servers: str, topic: str, start: str = "latest", max_offsets_per_trigger: int | None = None) -> dict:
    """Options of the Kafka source for one topic; ``start`` is ``earliest``,
    ``latest`` or a JSON of per-partition offsets."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": start}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def stream_kafka(spark: SparkSession, servers: str, topic: str, start: str = "latest") -> DataFrame:
    """Messages of a Kafka topic (needs the Kafka connector on the classpath),
    shaped like the message log table."""
    raw = spark.readStream.format("kafka").options(**kafka_options(servers, topic, start)).load()
    return raw.selectExpr(
        "topic",
        "partition AS part_id",
        "offset AS msg_offset",
        "timestamp AS produced_at",
        "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS payload",
    )
