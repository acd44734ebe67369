"""Click-log reports against their SQL statements, on the regular and the odd
tables, plus column types and plan shape."""

import pytest

from clicklens.plans import clicklog as P
from tests.conftest import assert_matches_sql, rows_of

REPORTS = [
    ("total_records", P.total_records, P.TOTAL_RECORDS_SQL, False),
    ("distinct_topics", P.distinct_topics, P.DISTINCT_TOPICS_SQL, False),
    ("top_topics", P.top_topics, P.TOP_TOPICS_SQL, True),
    ("busiest_periods", P.busiest_periods, P.BUSIEST_PERIODS_SQL, True),
    ("daily_click_report", P.daily_click_report, P.DAILY_CLICK_REPORT_SQL, False),
    ("daily_top_topics", P.daily_top_topics, P.DAILY_TOP_TOPICS_SQL, False),
    ("click_position_profile", P.click_position_profile, P.CLICK_POSITION_PROFILE_SQL, False),
    ("top_clicked_hosts", P.top_clicked_hosts, P.TOP_CLICKED_HOSTS_SQL, True),
    ("topic_top_urls", P.topic_top_urls, P.TOPIC_TOP_URLS_SQL, False),
    ("heavy_cookies", P.heavy_cookies, P.HEAVY_COOKIES_SQL, True),
    ("new_vs_returning_cookies", P.new_vs_returning_cookies, P.NEW_VS_RETURNING_COOKIES_SQL, False),
    ("late_arrivals_report", P.late_arrivals_report, P.LATE_ARRIVALS_REPORT_SQL, False),
    ("collector_line_gaps", P.collector_line_gaps, P.COLLECTOR_LINE_GAPS_SQL, False),
    ("dedupe_search_log", P.dedupe_search_log, P.DEDUPE_SEARCH_LOG_SQL, False),
    ("robot_share_by_day", P.robot_share_by_day, P.ROBOT_SHARE_BY_DAY_SQL, False),
    ("cookie_host_degrees", P.cookie_host_degrees, P.COOKIE_HOST_DEGREES_SQL, False),
    ("user_history_lookup", P.user_history_lookup, P.USER_HISTORY_LOOKUP_SQL, False),
    ("human_top_topics", P.human_top_topics, P.HUMAN_TOP_TOPICS_SQL, True),
    ("topic_trends", P.topic_trends, P.TOPIC_TRENDS_SQL, False),
]


@pytest.mark.parametrize("name,fn,sql,ordered", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, sf, name, fn, sql, ordered):
    assert_matches_sql(fn(spark, sf), sf, sql, ordered)


@pytest.mark.parametrize("name,fn,sql,ordered", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, odd, name, fn, sql, ordered):
    assert_matches_sql(fn(spark, odd), odd, sql, ordered)


def test_top_topics_types(spark, sf):
    df = P.top_topics(spark, sf)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("keywords", "string"),
        ("rank", "bigint"),
    ]


def test_preview_is_sub_multiset(spark, odd):
    got = rows_of(P.preview_log(spark, odd))
    assert len(got) == 10
    every = rows_of(spark.read.parquet(f"{odd}/search_log.parquet"))
    from collections import Counter

    have = Counter(every)
    for r, c in Counter(got).items():
        assert have[r] >= c


def test_top_topics_plan_has_one_shuffle_and_pruned_scan(spark, sf):
    plan = P.top_topics(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<keywords:string>" in plan


def test_user_history_pushes_user_and_key_range(spark, sf):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)  # the whole list of filters
    plan = P.user_history_lookup(spark, sf)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(user_id,0000000412093577)" in plan
    assert "GreaterThanOrEqual(user_time_key,000000041209357720260510000000)" in plan
