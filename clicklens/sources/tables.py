"""Batch readers, catalog helpers and SQL over named DataFrames.

Every reader returns a lazy DataFrame: projections and filters applied later
are pushed into the scan by Catalyst (Parquet and ORC read only the needed
columns and row groups).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.sources import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder``, typed to its schema.

    The cast is a projection over the scan, so column pruning and filter
    pushdown still reach the Parquet reader.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Columnar scan; only the columns used downstream are read."""
    return spark.read.parquet(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """Columnar ORC scan with the same pruning as Parquet."""
    return spark.read.orc(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``)."""
    return spark.read.text(path)


def split_delimited(value: Column, schema: T.StructType, sep: str = "\t") -> list[Column]:
    """Typed columns from delimited text, warehouse style.

    Field i is the i-th piece of ``value`` split on the literal ``sep``;
    missing fields are null, extra pieces are ignored, ``\\N`` is null and a
    field that does not convert to its declared type is null. Quotes have no
    meaning, unlike CSV.
    """
    parts = F.split(value, _literal_regex(sep), -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        raw = F.when(raw == F.lit("\\N"), F.lit(None)).otherwise(raw)
        if isinstance(field.dataType, T.StringType):
            typed = raw
        elif isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            # Only plain decimal integers convert; Spark's cast would trim spaces.
            typed = F.when(raw.rlike(r"^[+-]?[0-9]+\z"), raw.try_cast(field.dataType))
        else:
            typed = raw.try_cast(field.dataType)
        cols.append(typed.alias(field.name))
    return cols


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t"
) -> DataFrame:
    """Rows of delimited text files typed by ``schema`` (see split_delimited)."""
    return spark.read.text(path).select(*split_delimited(F.col("value"), schema, sep))


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines; the schema is inferred when not declared."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table, split into parallel range queries when a
    numeric partition column and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def read_hive_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table (Hive formats need a session built with Hive support)."""
    return spark.table(name)


def read_hadoop_file(
    spark: SparkSession, path: str, input_format: str, key_class: str, value_class: str
) -> DataFrame:
    """Records read through a Hadoop input format, as (key, value) strings."""
    rdd = spark.sparkContext.newAPIHadoopFile(path, input_format, key_class, value_class)
    return rdd.map(lambda kv: (str(kv[0]), str(kv[1]))).toDF(["key", "value"])


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Create an external catalog table with a declared schema at ``path``."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt}{parts} LOCATION '{path}'"
    )
    return spark.table(name)


def create_delimited_table(spark: SparkSession, name: str, schema: T.StructType, path: str, sep: str = "\t") -> None:
    """Create a table kept as text with fields terminated by ``sep``.

    Its lines are the table ``<name>_lines`` at ``path``, which files are loaded
    into as they are; ``name`` is a view that types the fields as they are read,
    by the rules of ``split_delimited`` for text and whole numbers."""
    spark.sql(rf"CREATE TABLE {name}_lines (value STRING) USING text OPTIONS (lineSep '\n') LOCATION '{path}'")
    columns = []
    for i, field in enumerate(schema.fields):
        piece = rf"nullif(get(split(value, '\\x{ord(sep):02x}', -1), {i}), '\\N')"
        if not isinstance(field.dataType, T.StringType):
            piece = rf"CASE WHEN {piece} RLIKE '^[+-]?[0-9]+\\z' THEN try_cast({piece} AS {field.dataType.simpleString()}) END"
        columns.append(f"{piece} AS `{field.name}`")
    spark.sql(f"CREATE VIEW {name} AS SELECT {', '.join(columns)} FROM {name}_lines")


def load_lines(lines: DataFrame, name: str) -> None:
    """Append text lines (one column) to the delimited table ``name``."""
    lines.write.insertInto(f"{name}_lines")


def load_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Append the rows of ``df`` to the catalog table ``name`` by position."""
    target = spark.table(name)
    df.select(*[F.col(c).cast(t) for c, t in zip(df.columns, [f.dataType for f in target.schema.fields])]).write.insertInto(name)
    return spark.table(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """``select * from name``."""
    return spark.table(name)


def describe_tables(spark: SparkSession, pattern: str = "*") -> DataFrame:
    """Name, column, type of every catalog table matching ``pattern``."""
    rows = []
    for t in spark.catalog.listTables(pattern=pattern):
        for c in spark.catalog.listColumns(t.name):
            rows.append((t.name, c.name, c.dataType, c.isPartition))
    schema = "table_name string, column_name string, data_type string, is_partition boolean"
    return spark.createDataFrame(rows, schema)


def run_sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def _literal_regex(sep: str) -> str:
    import re

    return re.escape(sep) if sep not in ("\t",) else "\t"


def write_text(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write each row as one text line, fields joined by ``sep`` (null as empty)."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_ranged(df: DataFrame, path: str, key: list[str], partitions: int, codec: str = "snappy") -> None:
    """Write key-sorted, pre-split files: range-partitioned into
    ``partitions`` files by ``key``, sorted inside each, compressed. Scans
    filtering on the key skip whole files by their min/max statistics."""
    (
        df.repartitionByRange(partitions, *key)
        .sortWithinPartitions(*key)
        .write.mode("errorifexists")
        .option("compression", codec)
        .parquet(path)
    )
