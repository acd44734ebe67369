"""Plan shape: pushdown and pruning reach the scan, top-k and per-group
limits are cut before shuffles, and operators without a user function keep
all work in the JVM."""

import pytest

from clicklens.plans import clicklog as P
from clicklens.plans import stores as ST
from clicklens.plans import text as TX

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [P.top_topics, P.busiest_periods, P.distinct_topics, P.daily_click_report, P.heavy_cookies,
     P.topic_top_urls, P.new_vs_returning_cookies, ST.current_cells, ST.consumer_lag, TX.word_count_by_file],
)
def test_no_python_in_builtin_operators(spark, sf, fn):
    plan = plan_of(fn(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES)


def test_busiest_periods_single_shuffle(spark, sf):
    plan = plan_of(P.busiest_periods(spark, sf))
    assert plan.count("Exchange") == 1 and "TakeOrderedAndProject" in plan


def test_daily_top_topics_limits_before_shuffle(spark, sf):
    plan = plan_of(P.daily_top_topics(spark, sf))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_cells_get_pushes_keys_and_families(spark, sf):
    plan = plan_of(ST.cells_get(spark, sf))
    assert "PushedFilters" in plan
    assert "In(row_key, [1,10,2,999999999])" in plan
    assert "In(family, [cf,ext])" in plan


def test_scan_reads_only_needed_columns(spark, sf):
    plan = plan_of(P.click_position_profile(spark, sf))
    assert "ReadSchema: struct<url_rank:int,click_order:int>" in plan
