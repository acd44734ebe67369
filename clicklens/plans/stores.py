"""Named jobs over the wide-column profile table, exported profiles and the
partitioned message log."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.config import scratch_path, shuffle_partitions, spread
from clicklens.operators import cells as CE
from clicklens.operators import messagelog as ML
from clicklens.operators import profiles as PR
from clicklens.sources.batches import BATCH, Batches
from clicklens.sources.schemas import of_columns
from clicklens.sources.tables import load

PROFILE_TABLE = "user_profile"
AS_OF = datetime(2026, 5, 29, tzinfo=timezone.utc)
LOOKUP_KEYS = ["1", "10", "2", "999999999"]
SCAN_START, SCAN_STOP = "2", "3"


def _cells(spark, folder):
    return load(spark, folder, "profile_cells"), load(spark, folder, "cell_families")


def current_cells(spark: SparkSession, folder: str) -> DataFrame:
    return CE.current_cells(*_cells(spark, folder), PROFILE_TABLE)


DECLARED_SQL = """
SELECT m.* FROM profile_cells m
WHERE m.family IN (SELECT family FROM cell_families WHERE table_name = 'user_profile')
"""

CURRENT_CELLS_SQL = f"""
WITH d AS ({DECLARED_SQL}),
u AS (SELECT * FROM d WHERE NOT (op = 'put' AND value IS NULL)),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
        ORDER BY version DESC, mutation_id DESC) AS rn FROM u)
SELECT row_key, family, qualifier, version, value FROM r WHERE rn = 1 AND op = 'put'
"""


def cells_get(spark: SparkSession, folder: str) -> DataFrame:
    return CE.cells_get(*_cells(spark, folder), LOOKUP_KEYS, PROFILE_TABLE)


CELLS_GET_SQL = f"SELECT * FROM ({CURRENT_CELLS_SQL}) WHERE row_key IN ('1', '10', '2', '999999999')"


def cells_scan_range(spark: SparkSession, folder: str) -> DataFrame:
    return CE.cells_scan(*_cells(spark, folder), SCAN_START, SCAN_STOP, PROFILE_TABLE)


CELLS_SCAN_RANGE_SQL = f"""
SELECT row_number() OVER (ORDER BY row_key, family, qualifier)::BIGINT AS pos, *
FROM ({CURRENT_CELLS_SQL}) WHERE row_key >= '2' AND row_key < '3'
"""


def cells_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    return CE.cells_count_rows(*_cells(spark, folder), PROFILE_TABLE)


CELLS_COUNT_ROWS_SQL = f"SELECT count(DISTINCT row_key)::BIGINT AS row_count FROM ({CURRENT_CELLS_SQL})"


def cell_history(spark: SparkSession, folder: str) -> DataFrame:
    return CE.cell_history(*_cells(spark, folder), PROFILE_TABLE)


CELL_HISTORY_SQL = f"""
SELECT row_key, family, qualifier,
       row_number() OVER (PARTITION BY row_key, family, qualifier
                          ORDER BY version DESC, mutation_id DESC)::BIGINT AS version_rank,
       mutation_id, version, op, value
FROM ({DECLARED_SQL})
"""


def cells_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    return CE.cells_keep_last(*_cells(spark, folder), PROFILE_TABLE)


VISIBLE_PUTS_SQL = f"""
WITH d AS ({DECLARED_SQL}),
u AS (SELECT * FROM d WHERE NOT (op = 'put' AND value IS NULL)),
x AS (SELECT row_key, family, qualifier, max((version, mutation_id)) AS del FROM u
      WHERE op = 'delete' GROUP BY ALL)
SELECT u.* FROM u LEFT JOIN x USING (row_key, family, qualifier)
WHERE u.op = 'put' AND (x.del IS NULL OR (u.version, u.mutation_id) > x.del)
"""

CELLS_KEEP_LAST_SQL = f"""
SELECT row_key, family, qualifier, mutation_id, version, value FROM (
  SELECT v.*, f.max_versions, row_number() OVER (PARTITION BY v.row_key, v.family, v.qualifier
           ORDER BY v.version DESC, v.mutation_id DESC) AS rn
  FROM ({VISIBLE_PUTS_SQL}) v JOIN cell_families f
    ON f.family = v.family AND f.table_name = 'user_profile')
WHERE rn <= max_versions
"""


def cells_keep_recent(spark: SparkSession, folder: str) -> DataFrame:
    return CE.cells_keep_recent(*_cells(spark, folder), AS_OF, PROFILE_TABLE)


CELLS_KEEP_RECENT_SQL = f"""
SELECT v.row_key, v.family, v.qualifier, v.mutation_id, v.version, v.value
FROM ({VISIBLE_PUTS_SQL}) v JOIN cell_families f ON f.family = v.family AND f.table_name = 'user_profile'
WHERE f.ttl_seconds IS NULL
   OR v.version >= epoch_us(TIMESTAMPTZ '2026-05-29 00:00:00+00') - f.ttl_seconds * 1000000
"""


def cells_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the city index, write it sorted by value and read it back."""
    index = CE.cells_index(*_cells(spark, folder), "cf", "city", PROFILE_TABLE)
    out = out or scratch_path(spark, "city-index")
    CE.write_sorted(index, out, ["value", "row_key"], shuffle_partitions(spark))
    return spark.read.parquet(out)


CELLS_INDEX_SQL = f"""
SELECT value, row_key FROM ({CURRENT_CELLS_SQL}) WHERE family = 'cf' AND qualifier = 'city'
"""


def cell_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    from clicklens.functions.columns import utc_date_of_micros

    cells = load(spark, folder, "profile_cells")
    return cells.groupBy(
        utc_date_of_micros("version").alias("change_day"), "family", "op"
    ).agg(
        F.count(F.lit(1)).alias("mutations"),
        F.count_distinct("row_key", "qualifier").alias("cells"),
    )


CELL_CHANGE_COUNTS_SQL = """
SELECT make_timestamp(version)::DATE AS change_day, family, op, count(*)::BIGINT AS mutations,
       count(DISTINCT (row_key, qualifier))::BIGINT AS cells
FROM profile_cells GROUP BY ALL
"""


def profile_table_sync(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply all profile mutations and write the current profile table (one
    row per profile, a map per family); returns the table as written."""
    cells, families = _cells(spark, folder)
    table = CE.cells_to_rows(cells, families, AS_OF, PROFILE_TABLE)
    out = out or scratch_path(spark, "profile-table")
    CE.write_sorted(table, out, ["row_key"], shuffle_partitions(spark))
    return spark.read.parquet(out)


def put_profile_docs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Convert exported profiles into puts, keep those whose family is
    declared for the profile table, append them to a cell table under
    ``out`` and return the appended puts."""
    puts = PR.profile_puts(spread(load(spark, folder, "profile_docs")))
    families = load(spark, folder, "cell_families")
    accepted = CE.only_declared(puts, families, PROFILE_TABLE)
    out = out or scratch_path(spark, "profile-cells")
    accepted.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def profile_doc_fields(spark: SparkSession, folder: str, counts: str | None = None) -> DataFrame:
    """The fields of the exported profiles. The number of bodies that are not
    JSON objects is written to the new folder ``counts``."""
    docs = spread(load(spark, folder, "profile_docs"))
    PR.invalid_bodies(docs).write.json(counts or scratch_path(spark, "invalid-profiles"))
    return PR.doc_fields(docs)


def teen_profiles_job(spark: SparkSession, folder: str, counts: str | None = None) -> DataFrame:
    """Profiles of people aged 13 to 19. The number of bodies skipped, for not
    being JSON objects or for want of an age, is written to the new folder ``counts``."""
    docs = spread(load(spark, folder, "profile_docs"))
    PR.skipped_bodies(docs).write.json(counts or scratch_path(spark, "skipped-profiles"))
    return PR.teenagers(docs, 13, 19)


# ---- partitioned message log -------------------------------------------------

def _log(spark, folder):
    return load(spark, folder, "topic_messages")


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ML.partition_summary(_log(spark, folder))


TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, part_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset,
       count(*)::BIGINT AS messages, count(msg_key)::BIGINT AS keyed,
       min(produced_at) AS first_produced, max(produced_at) AS last_produced
FROM topic_messages GROUP BY topic, part_id
"""


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    return ML.consumer_lag(_log(spark, folder), load(spark, folder, "consumer_commits"))


LATEST_COMMITS_SQL = """
SELECT group_id, topic, part_id, arg_max(committed_offset, (committed_at, committed_offset)) AS current_offset
FROM consumer_commits GROUP BY ALL
"""

CONSUMER_LAG_SQL = f"""
WITH e AS (SELECT topic, part_id, max(msg_offset) + 1 AS log_end_offset FROM topic_messages GROUP BY ALL),
g AS (SELECT DISTINCT group_id, topic FROM consumer_commits)
SELECT g.group_id, e.topic, e.part_id, c.current_offset, e.log_end_offset,
       e.log_end_offset - c.current_offset AS lag
FROM g JOIN e USING (topic) LEFT JOIN ({LATEST_COMMITS_SQL}) c
  ON c.group_id = g.group_id AND c.topic = e.topic AND c.part_id = e.part_id
"""

READ_GROUP = "hourly-loader"


def read_from_commits(spark: SparkSession, folder: str) -> DataFrame:
    return ML.read_from_commits(_log(spark, folder), load(spark, folder, "consumer_commits"), READ_GROUP)


READ_FROM_COMMITS_SQL = f"""
WITH p AS (
  SELECT m.topic, m.part_id, coalesce(c.current_offset, min(m.msg_offset)) AS position
  FROM topic_messages m LEFT JOIN (SELECT * FROM ({LATEST_COMMITS_SQL}) WHERE group_id = '{READ_GROUP}') c
    ON c.topic = m.topic AND c.part_id = m.part_id
  GROUP BY m.topic, m.part_id, c.current_offset)
SELECT m.topic, m.part_id, m.msg_offset, m.produced_at, m.msg_key, m.payload
FROM topic_messages m JOIN p USING (topic, part_id) WHERE m.msg_offset >= p.position
"""

RETENTION = timedelta(days=7)


def retain_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply retention, keeping each partition's end offset in its own table
    (written next to the retained messages) so later appends continue after it."""
    log = _log(spark, folder)
    out = out or scratch_path(spark, "retained-log")
    ML.end_offsets(log).write.mode("errorifexists").parquet(f"{out}/end_offsets")
    ML.retain(log, AS_OF, RETENTION).write.mode("errorifexists").parquet(f"{out}/messages")
    return spark.read.parquet(f"{out}/messages")


RETAIN_MESSAGES_SQL = """
SELECT * FROM topic_messages WHERE produced_at >= TIMESTAMPTZ '2026-05-22 00:00:00+00'
"""


def commit_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    return ML.commit_rewinds(load(spark, folder, "consumer_commits"))


COMMIT_REWINDS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, part_id, committed_at, committed_offset FROM consumer_commits),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, part_id
        ORDER BY committed_at, committed_offset) AS previous_offset FROM d)
SELECT * FROM l WHERE committed_offset < previous_offset
"""


def hot_message_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ML.hot_keys(_log(spark, folder), 5)


HOT_MESSAGE_KEYS_SQL = """
WITH k AS (SELECT topic, msg_key, count(*) AS messages, count(DISTINCT part_id) AS partitions
           FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY ALL),
t AS (SELECT topic, count(*) AS total FROM topic_messages GROUP BY topic),
r AS (SELECT k.*, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, msg_key) AS rn FROM k)
SELECT r.topic, r.msg_key, r.messages::BIGINT AS messages, r.messages / t.total AS share,
       r.partitions::BIGINT AS partitions
FROM r JOIN t USING (topic) WHERE rn <= 5
"""

PUBLISH_TOPIC = "search-clicks"
PUBLISH_PARTITIONS = 3


def publish_click_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the collected lines to the click topic and return the appended
    messages. A later run with the same ``out`` goes on behind their offsets."""
    store, log = Batches(spark, out or scratch_path(spark, "published")), _log(spark, folder).select("topic", "part_id", "msg_offset")
    earlier = store.read("messages", log.schema)
    if earlier is not None:
        log = log.unionByName(earlier.drop(BATCH))
    msgs = ML.publish_lines(load(spark, folder, "log_lines"), log, PUBLISH_TOPIC, PUBLISH_PARTITIONS)
    store.write(max(store.recorded(), default=-1) + 1, {"messages": ["topic", "part_id"]}, messages=msgs)
    return store.read("messages", msgs.schema, last=True).select(*msgs.columns)


PUBLISH_CLICK_MESSAGES_SQL = """
WITH d AS (
  SELECT collector, file_name, line_no, min(received_at) AS received_at, arg_min(value, received_at) AS value
  FROM log_lines GROUP BY ALL),
k AS (SELECT *, CASE WHEN len(string_split(value, chr(9))) >= 3 AND string_split(value, chr(9))[2] <> ''
                     THEN string_split(value, chr(9))[2] END AS msg_key FROM d),
u AS (SELECT *, (row_number() OVER (ORDER BY received_at, collector, file_name, line_no) - 1) % 3 AS p
      FROM k WHERE msg_key IS NULL),
r AS (SELECT collector, file_name, line_no, received_at, value, msg_key,
             (('0x' || substr(md5(msg_key), 1, 8))::UBIGINT % 3)::INTEGER AS part_id FROM k WHERE msg_key IS NOT NULL
      UNION ALL SELECT collector, file_name, line_no, received_at, value, msg_key, p::INTEGER FROM u),
e AS (SELECT part_id, max(msg_offset) + 1 AS e FROM topic_messages WHERE topic = 'search-clicks' GROUP BY part_id)
SELECT 'search-clicks' AS topic, r.part_id,
       (coalesce(e.e, 0) + row_number() OVER (PARTITION BY r.part_id
          ORDER BY received_at, collector, file_name, line_no) - 1)::BIGINT AS msg_offset,
       msg_key, value AS payload
FROM r LEFT JOIN e USING (part_id)
"""

CONSUME_GROUP = "realtime-stats"


def consume_search_clicks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the realtime-stats consumer over the click topic once and return the
    run's summary by partition.

    The summary, the messages without a valid click line and the new positions
    are added to the tables ``runs``, ``quarantine`` and ``commits`` under ``out``
    (by default a new shared folder) all at once. The next run with the same
    ``out`` goes on from those positions; one that broke off left nothing.
    """
    store = Batches(spark, out or scratch_path(spark, "consumer"))
    commits, log = load(spark, folder, "consumer_commits"), _log(spark, folder)
    own, run = store.read("commits", commits.schema), max(store.recorded(), default=-1) + 1
    if own is not None:
        commits = commits.unionByName(own.drop(BATCH))
    # One row for each partition of the topic, fixed here as the log may grow meanwhile.
    ran = ML.consume(log, commits, CONSUME_GROUP, PUBLISH_TOPIC)
    ran = spark.createDataFrame(ran.collect(), ran.schema)
    store.write(run, runs=ran, quarantine=ML.unparsable(log, ran), commits=ML.new_commits(ran, datetime.now(timezone.utc)))
    return ran


LOAD_GROUP = "hourly-loader"


def load_click_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the click messages that the hourly loader has not read yet into the
    warehouse by hour, and carry its position over to the next run with the same
    ``out``. Returns what this run added."""
    store, log = Batches(spark, out or scratch_path(spark, "hourly-clicks")), _log(spark, folder)
    before = max(store.recorded(), default=-1)
    batch = ML.load_unread(log, load(spark, folder, "consumer_commits"), LOAD_GROUP, PUBLISH_TOPIC, store)
    schema = of_columns(ML.LOADED_CLICKS)
    if batch == before:
        return spark.createDataFrame([], schema)
    return store.read("clicks", schema, last=True).select(*schema.fieldNames())


LOAD_CLICK_MESSAGES_SQL = f"""
WITH m AS (SELECT *, string_split(CASE WHEN suffix(payload, chr(13)) THEN payload[1:length(payload) - 1]
                                       ELSE payload END, chr(9)) AS f
           FROM ({READ_FROM_COMMITS_SQL}) WHERE topic = 'search-clicks')
SELECT date_trunc('hour', produced_at) AS load_hour, part_id, msg_offset, f[1] AS logtime, f[2] AS user_id, f[3] AS keywords,
       f[4]::INTEGER AS url_rank, f[5]::INTEGER AS click_order, f[6] AS url
FROM m WHERE len(f) = 6
  AND regexp_full_match(f[1], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND starts_with(f[3], '[') AND suffix(f[3], ']')
  AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
  AND f[6] <> ''
"""


CHANGES_FROM = datetime(2026, 5, 21, tzinfo=timezone.utc)
CHANGES_TO = datetime(2026, 5, 28, tzinfo=timezone.utc)


def profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in the profile table within a week, cell by cell."""
    return CE.changes_between(*_cells(spark, folder), CHANGES_FROM, CHANGES_TO, PROFILE_TABLE)


def _as_of_sql(day: str) -> str:
    return CURRENT_CELLS_SQL.replace("FROM d WHERE", f"FROM d WHERE version <= epoch_us(TIMESTAMPTZ '{day} 00:00:00+00') AND")


PROFILE_CHANGES_SQL = f"""
SELECT row_key, family, qualifier,
       CASE WHEN a.value IS NULL THEN 'added' WHEN b.value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.value AS old_value, b.value AS new_value
FROM ({_as_of_sql("2026-05-21")}) a FULL JOIN ({_as_of_sql("2026-05-28")}) b USING (row_key, family, qualifier)
WHERE a.value IS DISTINCT FROM b.value
"""

UPDATE_TOPIC = "profile-updates"


def apply_profile_updates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply the update messages to the profile table and return its current
    cells. The accepted puts and the rejected messages with their reason are kept
    under ``out``; a second run finds them there and leaves the same cells."""
    cells, families = _cells(spark, folder)
    store = Batches(spark, out or scratch_path(spark, "profile-updates"))
    messages = _log(spark, folder).where(F.col("topic") == UPDATE_TOPIC)
    # A topic's messages lie together in few files; parsing them is work for all cores.
    spread_out = messages.repartition(max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism), "part_id", "msg_offset")
    judged = PR.judged_updates(spread_out, CE.family_names(families, PROFILE_TABLE)).persist()
    puts, rejects = PR.puts_and_rejects(judged)
    seen = store.read("puts", puts.schema)
    if seen is not None:
        known = seen.select("part_id", "msg_offset").distinct()
        refused = store.read("rejects", rejects.schema).select("part_id", "msg_offset").distinct()
        puts, rejects = puts.join(known, ["part_id", "msg_offset"], "left_anti"), rejects.join(refused, ["part_id", "msg_offset"], "left_anti")
    store.write(max(store.recorded(), default=-1) + 1, puts=puts, rejects=rejects)
    judged.unpersist()
    return CE.with_message_puts(cells, families, store.read("puts", puts.schema), PROFILE_TABLE)


PROFILE_TABLE_SYNC_SQL = f"""
WITH d AS ({DECLARED_SQL}),
u AS (SELECT * FROM d WHERE NOT (op = 'put' AND value IS NULL)),
t AS (SELECT u.* FROM u JOIN cell_families f ON f.family = u.family AND f.table_name = 'user_profile'
      WHERE f.ttl_seconds IS NULL
         OR u.version >= epoch_us(TIMESTAMPTZ '2026-05-29 00:00:00+00') - f.ttl_seconds * 1000000),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
        ORDER BY version DESC, mutation_id DESC) AS rn FROM t),
l AS (SELECT * FROM r WHERE rn = 1 AND op = 'put')
SELECT row_key,
       CASE WHEN count(*) FILTER (WHERE family = 'cf') > 0 THEN
         map_from_entries(list({{'k': qualifier, 'v': value}}) FILTER (WHERE family = 'cf')) END AS cf,
       CASE WHEN count(*) FILTER (WHERE family = 'ext') > 0 THEN
         map_from_entries(list({{'k': qualifier, 'v': value}}) FILTER (WHERE family = 'ext')) END AS ext
FROM l GROUP BY row_key
"""

TEEN_PROFILES_JOB_SQL = r"""
WITH v AS (SELECT doc_id, body FROM profile_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
a AS (
  SELECT doc_id,
         CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS name,
         CASE WHEN json_type(body, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract_string(body, '$.age')::DOUBLE
              WHEN json_type(body, '$.age') = 'VARCHAR'
                   AND regexp_full_match(trim(json_extract_string(body, '$.age')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN trim(json_extract_string(body, '$.age'))::DOUBLE END AS age
  FROM v)
SELECT doc_id, name, age FROM a WHERE age BETWEEN 13 AND 19
"""

CONSUME_SEARCH_CLICKS_SQL = rf"""
WITH m AS (SELECT * FROM topic_messages WHERE topic = 'search-clicks'),
c AS (SELECT part_id, arg_max(committed_offset, (committed_at, committed_offset)) AS pos
      FROM consumer_commits WHERE group_id = 'realtime-stats' AND topic = 'search-clicks' GROUP BY part_id),
p AS (SELECT m.part_id, coalesce(any_value(c.pos), min(m.msg_offset)) AS from_offset,
             max(m.msg_offset) + 1 AS to_offset
      FROM m LEFT JOIN c USING (part_id) GROUP BY m.part_id),
s AS (SELECT m.part_id, string_split(CASE WHEN suffix(payload, chr(13)) THEN payload[1:length(payload) - 1]
                                          ELSE payload END, chr(9)) AS f
      FROM m JOIN p USING (part_id) WHERE m.msg_offset >= p.from_offset),
k AS (SELECT part_id, len(f) = 6
        AND regexp_full_match(f[1], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        AND starts_with(f[3], '[') AND suffix(f[3], ']')
        AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
        AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
        AND f[6] <> '' AS ok FROM s)
SELECT 'realtime-stats' AS group_id, 'search-clicks' AS topic, p.part_id, p.from_offset, p.to_offset,
       count(k.part_id)::BIGINT AS messages, count(*) FILTER (WHERE k.ok)::BIGINT AS parsed,
       count(*) FILTER (WHERE NOT k.ok)::BIGINT AS rejected
FROM p LEFT JOIN k USING (part_id) GROUP BY p.part_id, p.from_offset, p.to_offset
"""


def consumer_catch_up_eta(spark: SparkSession, folder: str) -> DataFrame:
    """Lag, recent consumption rate (last day of commits) and time to catch
    up, per consumer group and partition."""
    return ML.catch_up_eta(_log(spark, folder), load(spark, folder, "consumer_commits"), 86_400)


CONSUMER_CATCH_UP_ETA_SQL = f"""
WITH l AS ({CONSUMER_LAG_SQL}),
c AS (SELECT DISTINCT group_id, topic, part_id, committed_at, committed_offset FROM consumer_commits),
t AS (SELECT group_id, topic, part_id, max(committed_at) AS t1 FROM c GROUP BY ALL),
w AS (SELECT c.* FROM c JOIN t USING (group_id, topic, part_id) WHERE c.committed_at >= t.t1 - INTERVAL 1 DAY),
e AS (SELECT group_id, topic, part_id,
             min((committed_at, committed_offset)) AS a, max((committed_at, committed_offset)) AS b
      FROM w GROUP BY ALL),
r AS (SELECT group_id, topic, part_id,
             CASE WHEN epoch_us(b[1]) > epoch_us(a[1])
                  THEN (b[2] - a[2]) / ((epoch_us(b[1]) - epoch_us(a[1])) / 1e6) END AS rate_per_second
      FROM e)
SELECT l.group_id, l.topic, l.part_id, l.lag, r.rate_per_second,
       CASE WHEN l.lag = 0 THEN 0.0 WHEN r.rate_per_second > 0 THEN l.lag / r.rate_per_second END AS eta_seconds
FROM l LEFT JOIN r USING (group_id, topic, part_id)
"""


def cell_compaction_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What a compaction with each family's version limit and time-to-live
    would keep and remove from the profile table."""
    return CE.compaction_plan(*_cells(spark, folder), AS_OF, PROFILE_TABLE)


CELL_COMPACTION_PLAN_SQL = f"""
WITH m AS ({DECLARED_SQL}),
v AS (SELECT x.*, f.max_versions, f.ttl_seconds,
             row_number() OVER (PARTITION BY x.row_key, x.family, x.qualifier
                                ORDER BY x.version DESC, x.mutation_id DESC) AS rn
      FROM ({VISIBLE_PUTS_SQL}) x JOIN cell_families f ON f.family = x.family AND f.table_name = 'user_profile'),
k AS (SELECT * FROM v WHERE rn <= max_versions
        AND (ttl_seconds IS NULL OR version >= epoch_us(TIMESTAMPTZ '2026-05-29 00:00:00+00') - ttl_seconds * 1000000)),
ks AS (SELECT family, count(*) AS kept, count(DISTINCT (row_key, qualifier)) AS cells_left FROM k GROUP BY family),
ms AS (SELECT family, count(*) AS mutations FROM m GROUP BY family)
SELECT ms.family, ms.mutations::BIGINT AS mutations, coalesce(ks.kept, 0)::BIGINT AS kept,
       (ms.mutations - coalesce(ks.kept, 0))::BIGINT AS removed, coalesce(ks.cells_left, 0)::BIGINT AS cells_left
FROM ms LEFT JOIN ks USING (family)
"""
