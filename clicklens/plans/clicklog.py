"""Named click-log reports over a folder of tables.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
portable SQL (DuckDB dialect, tables as views under their own names); the test
suite compares the two.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from clicklens.config import scratch_path, shuffle_partitions
from clicklens.operators import clicklog as ops
from clicklens.operators import privacy, suggestions
from clicklens.sources.batches import Batches
from clicklens.sources.tables import load


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "search_log")


def preview_log(spark: SparkSession, folder: str) -> DataFrame:
    return ops.preview_log(_log(spark, folder), 10)


def total_records(spark: SparkSession, folder: str) -> DataFrame:
    return ops.total_records(_log(spark, folder))


TOTAL_RECORDS_SQL = "SELECT count(*)::BIGINT AS records FROM search_log"


def distinct_topics(spark: SparkSession, folder: str) -> DataFrame:
    return ops.distinct_topics(_log(spark, folder))


DISTINCT_TOPICS_SQL = "SELECT count(DISTINCT keywords)::BIGINT AS distinct_topics FROM search_log"


def top_topics(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_topics(_log(spark, folder), 10)


TOP_TOPICS_SQL = """
SELECT keywords, count(*)::BIGINT AS rank
FROM search_log GROUP BY keywords
ORDER BY rank DESC, keywords ASC NULLS FIRST LIMIT 10
"""


def busiest_periods(spark: SparkSession, folder: str) -> DataFrame:
    return ops.busiest_periods(_log(spark, folder), 5)


BUSIEST_PERIODS_SQL = """
SELECT substr(logtime, 1, 5) AS period, count(substr(logtime, 1, 5))::BIGINT AS counter
FROM search_log GROUP BY period
ORDER BY counter DESC, period ASC NULLS FIRST LIMIT 5
"""


def daily_click_report(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_click_report(_log(spark, folder))


DAILY_CLICK_REPORT_SQL = """
WITH t AS (
  SELECT log_day, keywords, count(*) AS n,
         row_number() OVER (PARTITION BY log_day ORDER BY count(*) DESC, keywords) AS r
  FROM search_log WHERE keywords IS NOT NULL GROUP BY log_day, keywords),
p AS (
  SELECT log_day, substr(logtime, 1, 5) AS period, count(*) AS n,
         row_number() OVER (PARTITION BY log_day ORDER BY count(*) DESC, substr(logtime, 1, 5)) AS r
  FROM search_log WHERE logtime IS NOT NULL GROUP BY log_day, period),
d AS (
  SELECT log_day, count(*) AS records, count(DISTINCT keywords) AS distinct_topics,
         count(DISTINCT nullif(user_id, '')) AS cookies
  FROM search_log GROUP BY log_day)
SELECT d.log_day, d.records::BIGINT AS records, d.distinct_topics::BIGINT AS distinct_topics,
       d.cookies::BIGINT AS cookies, t.keywords AS top_topic, t.n::BIGINT AS top_topic_records,
       p.period AS busiest_period, p.n::BIGINT AS busiest_period_records
FROM d LEFT JOIN t ON t.log_day = d.log_day AND t.r = 1
       LEFT JOIN p ON p.log_day = d.log_day AND p.r = 1
"""


def daily_top_topics(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_top_topics(_log(spark, folder), 10)


DAILY_TOP_TOPICS_SQL = """
SELECT log_day, pos::INTEGER AS pos, keywords, records FROM (
  SELECT log_day, keywords, count(*)::BIGINT AS records,
         row_number() OVER (PARTITION BY log_day ORDER BY count(*) DESC, keywords) AS pos
  FROM search_log WHERE keywords IS NOT NULL GROUP BY log_day, keywords)
WHERE pos <= 10
"""


def click_position_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.click_position_profile(_log(spark, folder))


CLICK_POSITION_PROFILE_SQL = """
SELECT url_rank, count(*)::BIGINT AS clicks,
       count(*) / (SELECT count(*) FROM search_log WHERE url_rank IS NOT NULL) AS share,
       avg(click_order)::DOUBLE AS mean_click_order
FROM search_log WHERE url_rank IS NOT NULL GROUP BY url_rank
"""


def top_clicked_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_clicked_hosts(_log(spark, folder), 20)


HOST_SQL = "lower(regexp_extract(regexp_replace(url, '^(http://|https://)', ''), '^([^/?]*)', 1))"

TOP_CLICKED_HOSTS_SQL = f"""
SELECT host, count(*)::BIGINT AS clicks, count(DISTINCT nullif(user_id, ''))::BIGINT AS cookies
FROM (SELECT *, {HOST_SQL} AS host FROM search_log WHERE url IS NOT NULL)
WHERE host <> '' GROUP BY host ORDER BY clicks DESC, host LIMIT 20
"""


def topic_top_urls(spark: SparkSession, folder: str) -> DataFrame:
    return ops.topic_top_urls(_log(spark, folder))


TOPIC_TOP_URLS_SQL = """
WITH c AS (
  SELECT keywords, url, count(*) AS n FROM search_log
  WHERE keywords IS NOT NULL AND url IS NOT NULL GROUP BY keywords, url),
r AS (
  SELECT *, row_number() OVER (PARTITION BY keywords ORDER BY n DESC, url) AS pos,
         sum(n) OVER (PARTITION BY keywords) AS topic_clicks FROM c)
SELECT keywords, url AS top_url, n::BIGINT AS url_clicks, topic_clicks::BIGINT AS topic_clicks,
       n / topic_clicks AS share
FROM r WHERE pos = 1
"""


def heavy_cookies(spark: SparkSession, folder: str) -> DataFrame:
    return ops.heavy_cookies(_log(spark, folder), 20)


HEAVY_COOKIES_SQL = """
SELECT user_id, count(*)::BIGINT AS records, count(DISTINCT keywords)::BIGINT AS distinct_topics,
       CASE WHEN count(url_rank) > 0 THEN count(CASE WHEN url_rank = 1 THEN 1 END) / count(url_rank) END
         AS top_rank_share,
       CASE WHEN count(logtime) > 0 THEN
         count(CASE WHEN substr(logtime, 1, 2) IN ('00','01','02','03','04','05') THEN 1 END) / count(logtime)
       END AS night_share
FROM search_log WHERE user_id IS NOT NULL AND user_id <> ''
GROUP BY user_id ORDER BY records DESC, user_id LIMIT 20
"""


def new_vs_returning_cookies(spark: SparkSession, folder: str) -> DataFrame:
    return ops.new_vs_returning_cookies(_log(spark, folder))


NEW_VS_RETURNING_COOKIES_SQL = """
WITH d AS (SELECT DISTINCT user_id, log_day FROM search_log WHERE user_id <> ''),
f AS (SELECT user_id, min(log_day) AS first_day FROM d GROUP BY user_id)
SELECT log_day, count(*)::BIGINT AS active_cookies,
       count(CASE WHEN log_day = first_day THEN 1 END)::BIGINT AS new_cookies,
       (count(*) - count(CASE WHEN log_day = first_day THEN 1 END))::BIGINT AS returning_cookies
FROM d JOIN f USING (user_id) GROUP BY log_day
"""


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    return ops.late_arrivals_report(_log(spark, folder))


EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match(logtime, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    "THEN log_day::TIMESTAMP + to_seconds(substr(logtime,1,2)::INT * 3600 + "
    "substr(logtime,4,2)::INT * 60 + substr(logtime,7,2)::INT) END"
)

LATE_ARRIVALS_REPORT_SQL = f"""
WITH e AS (SELECT log_day, stored_at, ({EVENT_TIME_SQL})::TIMESTAMPTZ AS et FROM search_log),
d AS (SELECT log_day, et, floor((epoch_us(stored_at) - epoch_us(et)) / 1000000)::BIGINT AS delay FROM e)
SELECT log_day, count(*)::BIGINT AS records, count(et)::BIGINT AS timed,
       count(CASE WHEN delay > 3600 THEN 1 END)::BIGINT AS late, max(delay)::BIGINT AS max_delay_seconds
FROM d GROUP BY log_day
"""


def collector_line_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return ops.collector_line_gaps(load(spark, folder, "log_lines"))


COLLECTOR_LINE_GAPS_SQL = """
SELECT collector, file_name, count(*)::BIGINT AS deliveries, count(DISTINCT line_no)::BIGINT AS lines,
       max(line_no)::BIGINT AS max_line, (max(line_no) - count(DISTINCT line_no))::BIGINT AS missing,
       (count(*) - count(DISTINCT line_no))::BIGINT AS redelivered
FROM log_lines GROUP BY collector, file_name
"""


def dedupe_search_log(spark: SparkSession, folder: str) -> DataFrame:
    return ops.dedupe_records(_log(spark, folder), "copies")


DEDUPE_SEARCH_LOG_SQL = """
SELECT log_day, logtime, user_id, keywords, url_rank, click_order, url, stored_at, count(*)::BIGINT AS copies
FROM search_log GROUP BY ALL
"""


def robot_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return ops.robot_share_by_day(_log(spark, folder), load(spark, folder, "cookie_labels"))


ROBOT_SHARE_BY_DAY_SQL = """
SELECT log_day, count(*)::BIGINT AS records, count(l.user_id)::BIGINT AS labeled,
       count(CASE WHEN l.is_robot = 1 THEN 1 END)::BIGINT AS robot,
       CASE WHEN count(l.user_id) > 0 THEN count(CASE WHEN l.is_robot = 1 THEN 1 END) / count(l.user_id) END
         AS robot_share
FROM search_log s LEFT JOIN cookie_labels l ON s.user_id = l.user_id GROUP BY log_day
"""


def cookie_host_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cookie_host_degrees(_log(spark, folder))


COOKIE_HOST_DEGREES_SQL = f"""
WITH e AS (
  SELECT user_id, host, count(*) AS w FROM (SELECT user_id, {HOST_SQL} AS host FROM search_log)
  WHERE user_id <> '' AND host <> '' GROUP BY user_id, host)
SELECT 'cookie' AS kind, user_id AS vertex, count(*)::BIGINT AS degree, sum(w)::BIGINT AS weight
FROM e GROUP BY user_id
UNION ALL
SELECT 'host', host, count(*)::BIGINT, sum(w)::BIGINT FROM e GROUP BY host
"""


LOOKUP_USER = "0000000412093577"
LOOKUP_START = datetime(2026, 5, 10, tzinfo=timezone.utc)
LOOKUP_END = datetime(2026, 5, 11, tzinfo=timezone.utc)


def user_history_lookup(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """One cookie's clicks of a day, from the ``store`` of user histories, which
    is made from the log first unless one is given."""
    if store is None:
        store = scratch_path(spark, "user-histories")
        ops.store_user_histories(_log(spark, folder), store, shuffle_partitions(spark))
    return ops.user_history(spark, store, LOOKUP_USER, LOOKUP_START, LOOKUP_END)


USER_HISTORY_LOOKUP_SQL = f"""
SELECT * FROM (SELECT *, ({EVENT_TIME_SQL})::TIMESTAMPTZ AS event_time FROM search_log)
WHERE user_id = '{LOOKUP_USER}'
  AND event_time >= TIMESTAMPTZ '2026-05-10 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-05-11 00:00:00+00'
"""


def human_top_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten topics without the traffic of labelled robot cookies."""
    return ops.human_top_topics(_log(spark, folder), load(spark, folder, "cookie_labels"), 10)


HUMAN_TOP_TOPICS_SQL = """
SELECT keywords, count(*)::BIGINT AS rank FROM search_log s
WHERE s.user_id IS NULL OR s.user_id NOT IN (SELECT user_id FROM cookie_labels WHERE is_robot = 1)
GROUP BY keywords ORDER BY rank DESC, keywords ASC NULLS FIRST LIMIT 10
"""


def topic_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and day: records and the change against the previous day."""
    return ops.topic_trends(_log(spark, folder))


TOPIC_TRENDS_SQL = """
WITH c AS (SELECT keywords, log_day, count(*) AS records FROM search_log
           WHERE keywords IS NOT NULL GROUP BY ALL)
SELECT c.keywords, c.log_day, c.records::BIGINT AS records,
       coalesce(p.records, 0)::BIGINT AS previous_records,
       (c.records - coalesce(p.records, 0))::BIGINT AS change
FROM c LEFT JOIN c p ON p.keywords = c.keywords AND p.log_day = c.log_day - INTERVAL 1 DAY
"""


def search_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The table behind the search box: ten searches for whatever has been typed."""
    return suggestions.search_suggestions(_log(spark, folder))


SEARCH_SUGGESTIONS_SQL = """
WITH s AS (
  SELECT trim(translate(keywords[2:length(keywords) - 1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS suggestion, user_id
  FROM search_log WHERE user_id <> '' AND keywords[1] = '[' AND suffix(keywords, ']')),
c AS (SELECT suggestion, count(DISTINCT user_id)::BIGINT AS searchers FROM s WHERE suggestion <> '' GROUP BY suggestion HAVING searchers > 1),
p AS (SELECT substr(suggestion, 1, i) AS prefix, suggestion, searchers FROM (SELECT *, unnest(range(1, length(suggestion) + 1)) AS i FROM c))
SELECT prefix, (row_number() OVER (PARTITION BY prefix ORDER BY searchers DESC, suggestion))::INTEGER AS pos, suggestion, searchers
FROM p QUALIFY pos <= 10
"""


def release_click_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write a copy of the click log for outside research to the new folder
    ``out``: no cookie ids, and no searches that fewer than five cookies made."""
    out = out or scratch_path(spark, "released-clicks")
    released = privacy.releasable_clicks(_log(spark, folder), k=5)
    released.write.parquet(out)
    return spark.read.schema(released.schema).parquet(out)


# The same rows, but with the cookie in the place of its pseudonym.
RELEASED_CLICKS_SQL = f"""
SELECT log_day, logtime, user_id AS person, keywords, url_rank, click_order, nullif({HOST_SQL}, '') AS host
FROM search_log WHERE user_id <> '' AND keywords IN (
  SELECT keywords FROM search_log WHERE user_id <> '' GROUP BY keywords HAVING count(DISTINCT user_id) >= 5)
"""


STORES = ("search_log", "log_lines", "topic_messages", "profile_cells", "profile_docs", "cookie_labels")


def forget_cookie(spark: SparkSession, folder: str, cookie: str = "0000000412093577", out: str | None = None) -> DataFrame:
    """Publish every store at ``out`` without the rows that mention ``cookie``,
    and report how many were removed and kept."""
    store = Batches(spark, out or scratch_path(spark, "stores"))
    return privacy.forget({name: load(spark, folder, name) for name in STORES}, cookie, store)
