"""Warehouse table loading and the monthly archive."""

import re
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from clicklens.operators import clicklog as clicklog_ops
from clicklens.plans import clicklog
from clicklens.plans import warehouse as W
from clicklens.sources.archive import archive_months, retained_months
from clicklens.sources.tables import load, load_lines
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_load_table_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(W.load_search_log_table(spark, folder), folder, W.LOAD_SEARCH_LOG_TABLE_SQL)


def test_the_table_is_stored_as_tab_delimited_text(spark, tiny):
    name = "click_fields_raw_test"
    table = W.load_search_log_table(spark, tiny, name)
    assert [f.dataType.simpleString() for f in table.schema.fields] == ["string"] * 3 + ["int"] * 2 + ["string"]
    folder = spark.sql(f"DESCRIBE EXTENDED {name}_lines").where("col_name = 'Location'").first().data_type
    raw = sorted(r.value for r in spark.read.text(folder, lineSep="\n").collect())
    assert raw == sorted(r.value for r in spark.read.parquet(f"{tiny}/log_lines.parquet").select("value").collect())
    # Made-up lines: quotes, an escaped null, an empty line, a number out of range, a seventh field.
    odd = ['"q\t\\N\t[a "b"]\t1\t99999999999\tu\tx', "", "t\t\t[]\t +1\t-2"]
    load_lines(spark.createDataFrame([(v,) for v in odd], "value string"), name)
    rows = [tuple(r) for r in spark.table(name).collect()]
    for row in [('"q', None, '[a "b"]', 1, None, "u"), ("", None, None, None, None, None), ("t", "", "[]", None, -2, None)]:
        assert row in rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_archive_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = W.archive_monthly(spark, folder)
    assert_matches_sql(got, folder, W.ARCHIVE_MONTHLY_SQL)
    assert got.schema["log_month"].dataType.simpleString() == "string"


def test_a_later_run_drops_expired_months_and_renews_the_others(spark, scratch):
    day = lambda *ymd: (date(*ymd), "u")
    archive = lambda rows, as_of: archive_months(
        spark.createDataFrame(rows, "day date, u string"), "day", "archive_test", tempfile.mkdtemp(prefix="run-", dir=scratch) + "/a", as_of, ["u"], 2, history=1)
    content = lambda: sorted((r.log_month, r.day.day) for r in spark.table("archive_test").collect())
    archive([day(2026, 1, 5), day(2026, 2, 6), day(2026, 3, 7)], date(2026, 3, 7))
    assert content() == [("202602", 6), ("202603", 7)]
    archive([day(2026, 3, 7), day(2026, 3, 8), day(2026, 4, 1)], date(2026, 4, 1))
    assert content() == [("202603", 7), ("202603", 8), ("202604", 1)]
    assert spark.sql("SHOW PARTITIONS archive_test").count() == 2


def test_a_cookies_history_is_read_from_few_files(spark, scratch, sf):
    store = tempfile.mkdtemp(prefix="run-", dir=scratch) + "/histories"
    clicklog_ops.store_user_histories(load(spark, sf, "search_log"), store, 40)
    found = clicklog.user_history_lookup(spark, sf, store)
    assert_matches_sql(found, sf, clicklog.USER_HISTORY_LOOKUP_SQL)
    assert len(spark.read.parquet(f"{store}/records").inputFiles()) == 40
    plan = found._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(user_time_key" in plan and re.search(r"PartitionFilters: \[.*region", plan)
    regions = spark.read.parquet(f"{store}/regions").where(
        (F.col("first") < clicklog.LOOKUP_USER + "20260511") & (F.col("last") >= clicklog.LOOKUP_USER + "20260510"))
    assert 1 <= regions.count() <= 3


def test_retained_months_cross_year():
    assert retained_months(date(2026, 2, 3), 3) == ["202511", "202512", "202601", "202602"]
