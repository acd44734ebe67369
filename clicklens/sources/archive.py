"""Monthly archives: one partition per ``yyyyMM`` month, files range-split
and sorted by a key inside each month, Snappy-compressed.

Retention is by month: a later run adds and renews months and takes those past
the retention out of the archive's table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTH = "log_month"


def retained_months(as_of: date, history: int = 3) -> list[str]:
    """The month of ``as_of`` and the ``history`` months before it, as yyyyMM."""
    out = []
    y, m = as_of.year, as_of.month
    for _ in range(history + 1):
        out.append(f"{y:04d}{m:02d}")
        m -= 1
        if m == 0:
            y, m = y - 1, 12
    return sorted(out)


def with_month(df: DataFrame, day_col: str) -> DataFrame:
    return df.withColumn(MONTH, F.date_format(F.col(day_col), "yyyyMM"))


def write_monthly(
    df: DataFrame,
    day_col: str,
    path: str,
    months: list[str],
    sort_key: list[str],
    partitions: int,
    codec: str = "snappy",
) -> None:
    """Append the rows of the given months, one partition per month; inside
    a month, files are range-split and sorted by ``sort_key``."""
    kept = with_month(df, day_col).where(F.col(MONTH).isin(months))
    (
        kept.repartitionByRange(partitions, F.col(MONTH), *[F.col(c) for c in sort_key])
        .sortWithinPartitions(MONTH, *sort_key)
        .write.mode("append")
        .option("compression", codec)
        .partitionBy(MONTH)
        .parquet(path)
    )


def archive_months(log: DataFrame, day_col: str, table: str, path: str, as_of: date, sort_key: list[str], partitions: int, history: int = 3) -> None:
    """Bring the catalog table ``table`` up to date: one partition for each
    retained month of ``log``, written to the new folder ``path``.

    A month that the table already has points to its new files from then on, and
    months past the retention leave the table. Files are never deleted here: what
    no partition names any more is for the storage's own expiry rules."""
    spark, months = log.sparkSession, retained_months(as_of, history)
    write_monthly(log, day_col, path, months, sort_key, partitions)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in log.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {MONTH} STRING) USING parquet PARTITIONED BY ({MONTH}) LOCATION '{path}'")
    found = [r[0] for r in with_month(log, day_col).select(MONTH).where(F.col(MONTH).isin(months)).distinct().collect()]
    known = [r.partition.split("=")[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    for month in sorted(set(known) - set(months) | set(known) & set(found)):
        spark.sql(f"ALTER TABLE {table} DROP PARTITION ({MONTH} = '{month}')")
    for month in sorted(found):
        spark.sql(f"ALTER TABLE {table} ADD PARTITION ({MONTH} = '{month}') LOCATION '{path}/{MONTH}={month}'")
