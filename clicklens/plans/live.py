"""Live jobs over the collector lines of a folder, run as streams until they
have caught up with the lines present, with state, checkpoints and results
in new folders under the session's checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.config import scratch_path
from clicklens.plans.sequences import ACCEPTED_LINES_SQL, SALTED_CLICK_STORE_SQL
from clicklens.streaming import jobs, presence
from clicklens.streaming.sources import stream_table


def _run(spark: SparkSession, name: str):
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint", base


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "log_lines")


def live_top_topics(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, _ = _run(spark, "live-top-topics")
    return jobs.live_top_topics(_lines(spark, folder), out, ck, 10)


def live_distinct_topics(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, _ = _run(spark, "live-distinct-topics")
    return jobs.live_distinct_topics(_lines(spark, folder), out, ck)


def live_busiest_periods(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, _ = _run(spark, "live-busiest-periods")
    return jobs.live_busiest_periods(_lines(spark, folder), out, ck, 5)


def approx_live_distinct_topics(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, _ = _run(spark, "approx-live-distinct")
    return jobs.approx_live_distinct_topics(_lines(spark, folder), out, ck, 0.01)


def live_click_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, _ = _run(spark, "live-dashboard")
    return jobs.live_click_dashboard(_lines(spark, folder), out, ck)


def dedupe_redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, _ = _run(spark, "first-deliveries")
    return jobs.dedupe_redelivered_lines(_lines(spark, folder), out, ck)


def stream_lines_to_files(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, base = _run(spark, "landed-clicks")
    return jobs.stream_lines_to_files(_lines(spark, folder), out, f"{base}/rejects", ck)


def windowed_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, _ = _run(spark, "arrival-windows")
    return jobs.windowed_click_counts(_lines(spark, folder), out, ck)


def windowed_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, _ = _run(spark, "topic-windows")
    return jobs.windowed_topic_counts(_lines(spark, folder), out, ck)


def late_click_windows(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, _ = _run(spark, "late-windows")
    return jobs.late_click_windows(_lines(spark, folder), out, ck)


def cookie_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, _ = _run(spark, "cookie-totals")
    return jobs.cookie_running_totals(_lines(spark, folder), out, ck)


def batch_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, _ = _run(spark, "second-word-counts")
    return jobs.batch_word_counts(_lines(spark, folder), out, ck)


def live_click_sessions(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, _ = _run(spark, "live-sessions")
    return jobs.live_click_sessions(_lines(spark, folder), out, ck)


def collect_click_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all collectors, which land in one table, merged into the click store."""
    out, ck, base = _run(spark, "click-store")
    return jobs.collect_click_logs([_lines(spark, folder)], out, f"{base}/rejects", ck)


def live_online_cookies(spark: SparkSession, folder: str) -> DataFrame:
    """Users online by minute, with how many came and went."""
    out, ck, _ = _run(spark, "online-cookies")
    return presence.live_online_cookies(_lines(spark, folder), out, ck)


def live_session_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of session length."""
    out, ck, _ = _run(spark, "session-lengths")
    return jobs.live_session_lengths(_lines(spark, folder), out, ck, [0.5, 0.9, 0.99])


# ---- the same results stated in SQL over the whole input ----------------------

UNIQUE_CLICKS_SQL = (
    "SELECT DISTINCT ON (collector, file_name, line_no) * FROM ("
    + ACCEPTED_LINES_SQL
    + ")"
)

LIVE_TOP_TOPICS_SQL = f"""
SELECT keywords, count(*)::BIGINT AS rank FROM ({UNIQUE_CLICKS_SQL})
GROUP BY keywords ORDER BY rank DESC, keywords LIMIT 10
"""

LIVE_DISTINCT_TOPICS_SQL = f"SELECT count(DISTINCT keywords)::BIGINT AS distinct_topics FROM ({UNIQUE_CLICKS_SQL})"

LIVE_BUSIEST_PERIODS_SQL = f"""
SELECT substr(logtime, 1, 5) AS period, count(*)::BIGINT AS counter FROM ({UNIQUE_CLICKS_SQL})
GROUP BY period ORDER BY counter DESC, period LIMIT 5
"""

LIVE_CLICK_DASHBOARD_SQL = f"""
SELECT 'top_topic' AS metric, keywords AS item, rank AS figure FROM ({LIVE_TOP_TOPICS_SQL})
UNION ALL SELECT 'distinct_topics', NULL, distinct_topics FROM ({LIVE_DISTINCT_TOPICS_SQL})
UNION ALL SELECT 'busy_period', period, counter FROM ({LIVE_BUSIEST_PERIODS_SQL})
"""

DEDUPE_REDELIVERED_LINES_SQL = """
SELECT collector, file_name, line_no, min(received_at) AS received_at, arg_min(value, received_at) AS value
FROM log_lines GROUP BY collector, file_name, line_no
"""

STREAM_LINES_TO_FILES_SQL = f"""
SELECT r.* FROM (
  SELECT arg_min(a, a.received_at) AS r FROM ({ACCEPTED_LINES_SQL}) a GROUP BY collector, file_name, line_no)
"""

WINDOWED_CLICK_COUNTS_SQL = """
WITH w AS (
  SELECT e * 20 AS end_s FROM (
    SELECT unnest(range(floor(epoch(received_at) / 20)::BIGINT + 1, floor((epoch(received_at) + 30) / 20)::BIGINT + 1)) AS e
    FROM log_lines))
SELECT to_timestamp(end_s - 30) AS window_start, to_timestamp(end_s) AS window_end, count(*)::BIGINT AS lines
FROM w GROUP BY end_s
"""

WINDOWED_TOPIC_COUNTS_SQL = f"""
WITH s AS (
  SELECT keywords, unnest(range(floor(epoch(event_time) / 600)::BIGINT - 5, floor(epoch(event_time) / 600)::BIGINT + 1)) AS k
  FROM ({UNIQUE_CLICKS_SQL}))
SELECT to_timestamp(k * 600) AS window_start, to_timestamp(k * 600 + 3600) AS window_end, keywords,
       count(*)::BIGINT AS clicks
FROM s GROUP BY k, keywords
"""

COOKIE_RUNNING_TOTALS_SQL = f"""
SELECT user_id, count(*)::BIGINT AS clicks, min(event_time) AS first_click, max(event_time) AS last_click
FROM ({UNIQUE_CLICKS_SQL}) GROUP BY user_id
"""

BATCH_WORD_COUNTS_SQL = """
SELECT batch_time, word, count(*)::BIGINT AS count FROM (
  SELECT date_trunc('second', received_at) AS batch_time, unnest(string_split(value, ' ')) AS word FROM log_lines)
WHERE word <> '' GROUP BY batch_time, word
"""

LIVE_CLICK_SESSIONS_SQL = f"""
WITH e AS (SELECT user_id, epoch(event_time) AS t FROM ({UNIQUE_CLICKS_SQL}) WHERE user_id <> ''),
g AS (SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS p FROM e),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR t - p > 1800 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, to_timestamp(min(t)) AS session_start, to_timestamp(max(t)) AS last_event,
       count(*)::BIGINT AS clicks
FROM s GROUP BY user_id, sid
"""

LIVE_ONLINE_COOKIES_SQL = f"""
WITH c AS (SELECT arg_min(user_id, (received_at, user_id)) AS u, floor(epoch(min(received_at)) / 60)::BIGINT AS m
           FROM ({ACCEPTED_LINES_SQL}) WHERE user_id <> '' GROUP BY collector, file_name, line_no),
d AS (SELECT DISTINCT u, m FROM c),
g AS (SELECT *, lag(m) OVER (PARTITION BY u ORDER BY m) AS p, lead(m) OVER (PARTITION BY u ORDER BY m) AS n FROM d),
s AS (SELECT m AS minute, 1 AS came, 0 AS went FROM g WHERE p IS NULL OR m - p > 30
      UNION ALL SELECT m + 30, 0, 1 FROM g WHERE n IS NULL OR n - m > 30),
t AS (SELECT minute, sum(came)::BIGINT AS came, sum(went)::BIGINT AS went FROM s
      WHERE minute <= (SELECT floor(epoch(max(received_at)) / 60) FROM log_lines) GROUP BY minute)
SELECT to_timestamp(minute * 60) AS minute, came, went, (sum(came - went) OVER (ORDER BY minute))::BIGINT AS online FROM t
"""

LIVE_SESSION_LENGTHS_SQL = f"""
WITH l AS (SELECT epoch(last_event) - epoch(session_start) AS s FROM ({LIVE_CLICK_SESSIONS_SQL}))
SELECT unnest([0.5, 0.9, 0.99])::DOUBLE AS q, unnest(quantile_disc(s, [0.5, 0.9, 0.99]))::DOUBLE AS length_seconds FROM l
"""

COLLECT_CLICK_LOGS_SQL = SALTED_CLICK_STORE_SQL
