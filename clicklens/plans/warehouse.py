"""Warehouse-style jobs: a delimited table loaded from collector lines, the
monthly archive of the click log, and typed projections."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clicklens.config import scratch_path, shuffle_partitions
from clicklens.sources import schemas
from clicklens.sources.archive import archive_months
from clicklens.sources.tables import create_delimited_table, load, load_lines

ARCHIVE_AS_OF = date(2026, 5, 28)


def load_search_log_table(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Create a tab-delimited table of the six click fields, append the
    collector lines to it as they are, and return a scan. Missing fields are
    null, extra ones ignored, ``\\N`` is null and bad integers are null."""
    name = name or f"click_fields_{uuid.uuid4().hex[:8]}"
    create_delimited_table(spark, name, schemas.CLICK_FIELDS, scratch_path(spark, name))
    load_lines(load(spark, folder, "log_lines").select("value"), name)
    return spark.table(name)


def archive_monthly(spark: SparkSession, folder: str, table: str | None = None, as_of: date = ARCHIVE_AS_OF) -> DataFrame:
    """Archive the click log in a catalog table with one partition per month
    (key-sorted, compressed) that keeps the live month and three before it."""
    table = table or f"click_archive_{uuid.uuid4().hex[:8]}"
    archive_months(load(spark, folder, "search_log"), "log_day", table, scratch_path(spark, table), as_of, ["user_id", "stored_at"], shuffle_partitions(spark))
    return spark.table(table)


ARCHIVE_MONTHLY_SQL = """
SELECT *, strftime(log_day, '%Y%m') AS log_month FROM search_log
WHERE strftime(log_day, '%Y%m') BETWEEN '202602' AND '202605'
"""

LOAD_SEARCH_LOG_TABLE_SQL = r"""
WITH p AS (SELECT string_split(value, chr(9)) AS f FROM log_lines)
SELECT CASE WHEN f[1] = '\N' THEN NULL ELSE f[1] END AS logtime,
       CASE WHEN f[2] = '\N' THEN NULL ELSE f[2] END AS user_id,
       CASE WHEN f[3] = '\N' THEN NULL ELSE f[3] END AS keywords,
       CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS url_rank,
       CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS click_order,
       CASE WHEN f[6] = '\N' THEN NULL ELSE f[6] END AS url
FROM p
"""
