"""Named jobs over cookies' click sequences, keys, sketches and the site graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import clicklog, graph, keys, sessions, sketches
from clicklens.config import scratch_path, spread
from clicklens.sources.batches import Batches
from clicklens.sources.schemas import CLICK_FIELDS
from clicklens.sources.tables import load
from clicklens.plans.clicklog import EVENT_TIME_SQL, HOST_SQL


def parse_click_log(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """The accepted lines as typed clicks. All other lines are written, with
    the reason, to the new folder ``rejects`` (by default one under the
    shared checkpoint folder)."""
    accepted, rejected = clicklog.parse_click_log(load(spark, folder, "log_lines"))
    rejected.write.parquet(rejects or scratch_path(spark, "rejected-lines"))
    return accepted


VALID_LINE_SQL = r"""
SELECT *, string_split(line, chr(9)) AS f FROM (
  SELECT *, CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS line
  FROM log_lines)
"""

ACCEPTED_LINES_SQL = rf"""
WITH s AS ({VALID_LINE_SQL}),
ok AS (
  SELECT * FROM s
  WHERE len(f) = 6
    AND regexp_full_match(f[1], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND starts_with(f[3], '[') AND suffix(f[3], ']')
    AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
    AND f[6] <> '')
SELECT collector, file_name, line_no, received_at, f[1] AS logtime, f[2] AS user_id, f[3] AS keywords,
       f[4]::INTEGER AS url_rank, f[5]::INTEGER AS click_order, f[6] AS url,
       strptime(regexp_extract(file_name, '/([0-9]{{8}})/', 1), '%Y%m%d')::DATE AS log_date,
       (strptime(regexp_extract(file_name, '/([0-9]{{8}})/', 1), '%Y%m%d') + to_seconds(
          f[1][1:2]::INT * 3600 + f[1][4:5]::INT * 60 + f[1][7:8]::INT))::TIMESTAMPTZ AS event_time
FROM ok
"""

PARSE_CLICK_LOG_SQL = ACCEPTED_LINES_SQL


def salted_row_key(spark: SparkSession, folder: str) -> DataFrame:
    return keys.keyed_lines(load(spark, folder, "log_lines")).select(
        "collector", "file_name", "line_no", "row_key"
    )


SALTED_ROW_KEY_SQL = rf"""
WITH a AS ({ACCEPTED_LINES_SQL.replace("SELECT collector, file_name, line_no, received_at,", "SELECT collector, file_name, line_no, received_at, line,", 1)})
SELECT collector, file_name, line_no,
       substr(md5(user_id), 1, 3) || user_id || strftime(event_time, '%Y%m%d%H%M%S')
       || md5(collector || chr(9) || file_name || chr(9) || line_no::VARCHAR || chr(9) || line) AS row_key
FROM a
"""


def composite_row_key(spark: SparkSession, folder: str) -> DataFrame:
    return keys.composite_row_key(load(spark, folder, "search_log"))


COMPOSITE_ROW_KEY_SQL = f"""
SELECT user_id || strftime(event_time, '%Y%m%d%H%M%S')
       || lpad((row_number() OVER (PARTITION BY user_id, event_time
            ORDER BY stored_at NULLS FIRST, keywords NULLS FIRST, url NULLS FIRST,
                     url_rank NULLS FIRST, click_order NULLS FIRST) - 1)::VARCHAR, 4, '0') AS row_key,
       user_id, event_time, keywords
FROM (SELECT *, ({EVENT_TIME_SQL})::TIMESTAMPTZ AS event_time FROM search_log)
WHERE regexp_full_match(user_id, '[0-9]{{16}}') AND event_time IS NOT NULL
"""


def click_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.click_sessions(load(spark, folder, "search_log"))


CLICK_SESSIONS_SQL = f"""
WITH e AS (
  SELECT user_id, keywords, epoch(({EVENT_TIME_SQL})) AS t FROM search_log
  WHERE user_id <> '' AND ({EVENT_TIME_SQL}) IS NOT NULL),
g AS (SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS p FROM e),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR t - p > 1800 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, to_timestamp(min(t)) AS session_start, to_timestamp(max(t)) AS last_event,
       count(*)::BIGINT AS records, count(DISTINCT keywords)::BIGINT AS distinct_topics
FROM s GROUP BY user_id, sid
"""


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_length_quantiles(click_sessions(spark, folder))


def query_reformulations(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.query_reformulations(load(spark, folder, "search_log"))


QUERY_REFORMULATIONS_SQL = f"""
WITH e AS (
  SELECT user_id, keywords, click_order, url, epoch(({EVENT_TIME_SQL})) AS t FROM search_log
  WHERE user_id <> '' AND keywords IS NOT NULL AND ({EVENT_TIME_SQL}) IS NOT NULL),
g AS (SELECT *, lag(keywords) OVER w AS pk, lag(t) OVER w AS pt FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY t, click_order NULLS FIRST, keywords, url NULLS FIRST))
SELECT pk AS from_topic, keywords AS to_topic, count(*)::BIGINT AS transitions
FROM g WHERE pk IS NOT NULL AND pk <> keywords AND t - pt <= 300 GROUP BY pk, keywords
"""


def host_page_rank(spark: SparkSession, folder: str) -> DataFrame:
    edges = sessions.host_transitions(load(spark, folder, "search_log"))
    return graph.page_rank(edges, iterations=20).select(
        F.col("vertex").alias("host"), "page_rank"
    )


HOST_TRANSITIONS_SQL = f"""
WITH e AS (
  SELECT user_id, keywords, click_order, url, {HOST_SQL} AS host, epoch(({EVENT_TIME_SQL})) AS t
  FROM search_log WHERE user_id <> '' AND ({EVENT_TIME_SQL}) IS NOT NULL),
g AS (SELECT *, lag(host) OVER (PARTITION BY user_id
        ORDER BY t, click_order NULLS FIRST, keywords NULLS FIRST, url NULLS FIRST) AS ph
      FROM e WHERE host <> '')
SELECT ph AS src, host AS dst, count(*)::BIGINT AS w FROM g WHERE ph IS NOT NULL AND ph <> host
GROUP BY ph, host
"""


def approx_distinct_topics(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct(load(spark, folder, "search_log"), "keywords", 0.01)


def approx_topic_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    hh = sketches.heavy_hitters(spread(load(spark, folder, "search_log")), "keywords", 0.01, 0.001)
    return hh.select(F.col("item").alias("keywords"), F.col("est").alias("est_records"))


SALTED_CLICK_STORE_SQL = rf"""
WITH a AS ({ACCEPTED_LINES_SQL.replace("SELECT collector, file_name, line_no, received_at,", "SELECT collector, file_name, line_no, received_at, line,", 1)})
SELECT DISTINCT substr(md5(user_id), 1, 3) || user_id || strftime(event_time, '%Y%m%d%H%M%S')
       || md5(collector || chr(9) || file_name || chr(9) || line_no::VARCHAR || chr(9) || line) AS row_key,
       logtime, user_id, keywords, url_rank, click_order, url, event_time
FROM a
"""


SPLIT_REGIONS = 800


def presplit_click_store(spark: SparkSession, folder: str) -> DataFrame:
    """Split keys that spread the click store's load evenly over its regions."""
    return keys.region_splits(keys.keyed_lines(load(spark, folder, "log_lines")), SPLIT_REGIONS)


def bulk_load_click_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the collected lines into the click store at ``out`` (by default a
    new one) as sorted files, each of one region."""
    store = Batches(spark, out or scratch_path(spark, "click-store"))
    stored = keys.load_click_store(load(spark, folder, "log_lines"), store, SPLIT_REGIONS)
    return stored.select("region", "pos", "row_key", *CLICK_FIELDS.names)


BULK_LOAD_CLICK_STORE_SQL = f"""
WITH k AS (SELECT *, row_number() OVER (ORDER BY row_key) - 1 AS place, count(*) OVER () AS n FROM ({SALTED_CLICK_STORE_SQL})),
r AS (SELECT *, (place * least({SPLIT_REGIONS}, n) // n + 1)::INTEGER AS region FROM k)
SELECT region, row_number() OVER (PARTITION BY region ORDER BY row_key) AS pos, row_key,
       logtime, user_id, keywords, url_rank, click_order, url
FROM r
"""
