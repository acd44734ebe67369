"""Live jobs: stream equals batch, across micro-batch sizes and a restart
from the checkpoint halfway through the input."""

import os
import tempfile

import duckdb
import pytest

from clicklens.plans import live as LV
from clicklens.streaming import jobs, presence, sinks
from clicklens.streaming.sources import stream_lines, stream_table
from tests.conftest import assert_same_rows, duck, rows_of

SINGLE_RUN = [
    ("live_top_topics", LV.live_top_topics, LV.LIVE_TOP_TOPICS_SQL),
    ("live_distinct_topics", LV.live_distinct_topics, LV.LIVE_DISTINCT_TOPICS_SQL),
    ("live_busiest_periods", LV.live_busiest_periods, LV.LIVE_BUSIEST_PERIODS_SQL),
    ("live_click_dashboard", LV.live_click_dashboard, LV.LIVE_CLICK_DASHBOARD_SQL),
    ("dedupe_redelivered_lines", LV.dedupe_redelivered_lines, LV.DEDUPE_REDELIVERED_LINES_SQL),
    ("stream_lines_to_files", LV.stream_lines_to_files, LV.STREAM_LINES_TO_FILES_SQL),
    ("windowed_click_counts", LV.windowed_click_counts, LV.WINDOWED_CLICK_COUNTS_SQL),
    ("windowed_topic_counts", LV.windowed_topic_counts, LV.WINDOWED_TOPIC_COUNTS_SQL),
    ("cookie_running_totals", LV.cookie_running_totals, LV.COOKIE_RUNNING_TOTALS_SQL),
    ("batch_word_counts", LV.batch_word_counts, LV.BATCH_WORD_COUNTS_SQL),
    ("live_click_sessions", LV.live_click_sessions, LV.LIVE_CLICK_SESSIONS_SQL),
    ("live_online_cookies", LV.live_online_cookies, LV.LIVE_ONLINE_COOKIES_SQL),
    ("collect_click_logs", LV.collect_click_logs, LV.COLLECT_CLICK_LOGS_SQL),
]


def _land(src_folder: str, parts: int) -> list[str]:
    """Split the collector lines into ``parts`` files in arrival order."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    staging = tempfile.mkdtemp(prefix="run-")
    n = con.execute(f"SELECT count(*) FROM '{src_folder}/log_lines.parquet'").fetchone()[0]
    size = n // parts + 1
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        con.execute(
            f"""COPY (SELECT * FROM '{src_folder}/log_lines.parquet'
                      ORDER BY received_at, collector, file_name, line_no
                      LIMIT {size} OFFSET {i * size}) TO '{path}' (FORMAT PARQUET)"""
        )
        files.append(path)
    return files


RESTARTED = [
    ("live_top_topics", lambda s, o, c: jobs.live_top_topics(s, o, c, 10), LV.LIVE_TOP_TOPICS_SQL),
    ("live_click_dashboard", lambda s, o, c: jobs.live_click_dashboard(s, o, c), LV.LIVE_CLICK_DASHBOARD_SQL),
    ("live_distinct_topics", lambda s, o, c: jobs.live_distinct_topics(s, o, c), LV.LIVE_DISTINCT_TOPICS_SQL),
    ("dedupe_redelivered_lines", lambda s, o, c: jobs.dedupe_redelivered_lines(s, o, c), LV.DEDUPE_REDELIVERED_LINES_SQL),
    ("cookie_running_totals", lambda s, o, c: jobs.cookie_running_totals(s, o, c), LV.COOKIE_RUNNING_TOTALS_SQL),
    ("live_click_sessions", lambda s, o, c: jobs.live_click_sessions(s, o, c), LV.LIVE_CLICK_SESSIONS_SQL),
    ("live_online_cookies", lambda s, o, c: presence.live_online_cookies(s, o, c), LV.LIVE_ONLINE_COOKIES_SQL),
    ("windowed_topic_counts", lambda s, o, c: jobs.windowed_topic_counts(s, o, c), LV.WINDOWED_TOPIC_COUNTS_SQL),
    ("windowed_click_counts", lambda s, o, c: jobs.windowed_click_counts(s, o, c), LV.WINDOWED_CLICK_COUNTS_SQL),
    ("batch_word_counts", lambda s, o, c: jobs.batch_word_counts(s, o, c), LV.BATCH_WORD_COUNTS_SQL),
    ("live_busiest_periods", lambda s, o, c: jobs.live_busiest_periods(s, o, c, 5), LV.LIVE_BUSIEST_PERIODS_SQL),
    (
        "stream_lines_to_files",
        lambda s, o, c: jobs.stream_lines_to_files(s, o, o + "-rejects", c),
        LV.STREAM_LINES_TO_FILES_SQL,
    ),
    (
        "collect_click_logs",
        lambda s, o, c: jobs.collect_click_logs([s], o, o + "-rejects", c),
        LV.COLLECT_CLICK_LOGS_SQL,
    ),
]


@pytest.mark.parametrize("name,job,sql", RESTARTED, ids=[c[0] for c in RESTARTED])
def test_restart_halfway_equals_batch(spark, tiny, name, job, sql):
    files = _land(tiny, 6)
    landing = tempfile.mkdtemp(prefix="run-")
    work = tempfile.mkdtemp(prefix="run-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for f in files[:3]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    job(stream_lines(spark, landing, 1), out, ck)
    for f in files[3:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    final = job(stream_lines(spark, landing, 2), out, ck)
    assert_same_rows(rows_of(final), duck(tiny, sql))


@pytest.mark.parametrize("name,job,sql", RESTARTED, ids=[c[0] for c in RESTARTED])
def test_no_input_gives_empty_result(spark, name, job, sql):
    landing = tempfile.mkdtemp(prefix="run-")
    work = tempfile.mkdtemp(prefix="run-")
    got = job(stream_lines(spark, landing, 1), os.path.join(work, "out"), os.path.join(work, "ck"))
    assert got.count() == 0


def test_tables_of_part_files_that_overlap_in_time(spark, tiny):
    """Collectors that land files side by side lose no line, and a line counts
    as first received, also where its redelivery is read first: each file
    holds deliveries of the whole period."""
    folder = tempfile.mkdtemp(prefix="run-")
    os.mkdir(os.path.join(folder, "log_lines.parquet"))
    for i in range(4):
        duckdb.sql(f"COPY (SELECT * FROM '{tiny}/log_lines.parquet' WHERE hash(received_at) % 4 = {i}) TO '{folder}/log_lines.parquet/part-{i}.parquet' (FORMAT PARQUET)")
    assert_same_rows(rows_of(LV.windowed_click_counts(spark, folder)), duck(tiny, LV.WINDOWED_CLICK_COUNTS_SQL))
    assert_same_rows(rows_of(LV.dedupe_redelivered_lines(spark, folder)), duck(tiny, LV.DEDUPE_REDELIVERED_LINES_SQL))
    assert_same_rows(rows_of(LV.live_top_topics(spark, folder)), duck(tiny, LV.LIVE_TOP_TOPICS_SQL))
    assert_same_rows(rows_of(LV.live_online_cookies(spark, folder)), duck(tiny, LV.LIVE_ONLINE_COOKIES_SQL))
    assert_same_rows(rows_of(LV.stream_lines_to_files(spark, folder)), duck(tiny, LV.STREAM_LINES_TO_FILES_SQL))


def rank_errors(found, lengths):
    """How far each returned length's rank is from the wanted one, in sessions."""
    lengths = sorted(lengths)
    ranks = lambda x: [i for i, v in enumerate(lengths, 1) if v == x]
    return {r.q: min(abs(i - r.q * len(lengths)) for i in ranks(r.length_seconds)) for r in found}


def test_session_lengths_after_late_clicks_and_a_restart(spark, tiny):
    """Files read newest first, so that older clicks keep joining sessions."""
    files = _land(tiny, 6)
    landing, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for part in (files[3:], files[:3]):
        for f in part:
            os.link(f, os.path.join(landing, os.path.basename(f)))
        found = jobs.live_session_lengths(stream_lines(spark, landing, 1), out, ck, [0.5, 0.9, 0.99]).collect()
    lengths = [(e - s).total_seconds() for _, s, e, _ in duck(tiny, LV.LIVE_CLICK_SESSIONS_SQL)]
    errors = rank_errors(found, lengths)
    assert set(errors) == {0.5, 0.9, 0.99} and max(errors.values()) <= 1
    assert sorted(map(tuple, found)) == sorted(duck(tiny, LV.LIVE_SESSION_LENGTHS_SQL))


def test_a_crawler_takes_few_rows_in_the_search_for_sessions(spark):
    """A made-up cookie that clicks every second for two hours."""
    clicks = spark.range(7200).selectExpr("'crawler' AS user_id", "id + 1000 AS second")
    assert jobs.click_spans(clicks, 1800).count() <= 5
    (session,) = jobs.session_changes(clicks, None, 1800).collect()
    assert (session.start_s, session.end_s, session.clicks) == (1000, 8199, 7200)


def test_sessions_are_emitted_when_they_close(spark):
    """A made-up cookie whose session ends; another cookie's clicks move time on."""
    landing, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    emitted = []
    for i, (user, clock) in enumerate([("a", "10:00:00"), ("b", "10:30:00"), ("b", "10:30:01"), ("a", "10:30:00")]):
        duckdb.sql(f"""COPY (SELECT 'host' AS collector, '/logs/20260501/x.log' AS file_name, {i}::BIGINT AS line_no, now() AS received_at,
            concat_ws(chr(9), '{clock}', '{user}', '[q]', '1', '1', 'u') AS value) TO '{landing}/{i}.parquet' (FORMAT PARQUET)""")
        jobs.live_click_sessions(stream_lines(spark, landing, 1), out, ck)
        emitted.append(sorted((r.user_id, r.clicks) for r in jobs.closed_sessions(spark, out).collect()))
    assert emitted == [[], [], [("a", 1)], [("a", 1)]]


def test_small_files_share_a_micro_batch_and_state_stays_on_disk(spark, tiny):
    """The fixed cost of a micro-batch is not paid for every file, and the
    session's own settings are left as they were."""
    folder, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    os.mkdir(os.path.join(folder, "log_lines.parquet"))
    for f in _land(tiny, 6):
        os.link(f, os.path.join(folder, "log_lines.parquet", os.path.basename(f)))
    before = {k: spark.conf.get(k, None) for k in sinks.STATE_STORE}
    sizes = []
    lines = jobs.unique_lines(stream_table(spark, folder, "log_lines"))
    sinks.run_until_caught_up(lines, os.path.join(work, "ck"), "append", lambda batch, _: sizes.append(batch.count()))
    assert sizes == [duck(tiny, "SELECT count(DISTINCT (collector, file_name, line_no)) FROM log_lines")[0][0]]
    assert {k: spark.conf.get(k, None) for k in sinks.STATE_STORE} == before
    stored = [f for _, _, files in os.walk(os.path.join(work, "ck", "state")) for f in files]
    assert any(f.endswith(".changelog") for f in stored)


@pytest.mark.parametrize("name", ["batch_word_counts", "live_click_sessions", "windowed_topic_counts", "live_click_dashboard", "live_top_topics"])
def test_newest_files_first_lose_nothing(spark, tiny, name):
    """Each run reads older lines than the one before."""
    job, sql = next((job, sql) for n, job, sql in RESTARTED if n == name)
    landing, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for f in reversed(_land(tiny, 3)):
        os.link(f, os.path.join(landing, os.path.basename(f)))
        found = job(stream_lines(spark, landing, 1), os.path.join(work, "out"), os.path.join(work, "ck"))
    assert_same_rows(rows_of(found), duck(tiny, sql))


def _state_folders(checkpoint, *below):
    """Names under the state of a query, the first level being its operators."""
    folder = os.path.join(checkpoint, "state", *below)
    return sorted(n for n in os.listdir(folder) if n.isdigit()) if os.path.isdir(folder) else []


def test_state_has_as_many_partitions_as_cores_need(spark, tiny):
    """Each one costs time in every micro-batch, however little it holds."""
    landing, work = os.path.dirname(_land(tiny, 1)[0]), tempfile.mkdtemp(prefix="run-")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        found = jobs.live_busiest_periods(stream_lines(spark, landing, 1), os.path.join(work, "out"), os.path.join(work, "ck"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "400"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(rows_of(found), duck(tiny, LV.LIVE_BUSIEST_PERIODS_SQL))
    assert len(_state_folders(os.path.join(work, "ck"), "0")) == max(24, 2 * spark.sparkContext.defaultParallelism)


def test_distinct_topics_keep_no_state_per_line(spark, tiny):
    landing, work = os.path.dirname(_land(tiny, 1)[0]), tempfile.mkdtemp(prefix="run-")
    jobs.live_distinct_topics(stream_lines(spark, landing, 1), os.path.join(work, "out"), os.path.join(work, "ck"))
    assert _state_folders(os.path.join(work, "ck")) == ["0", "1"]  # the topics and their number


def test_arrival_windows_keep_no_state(spark, tiny):
    landing, work = os.path.dirname(_land(tiny, 3)[0]), tempfile.mkdtemp(prefix="run-")
    found = jobs.windowed_click_counts(stream_lines(spark, landing, 1), os.path.join(work, "out"), os.path.join(work, "ck"))
    assert_same_rows(rows_of(found), duck(tiny, LV.WINDOWED_CLICK_COUNTS_SQL))
    assert _state_folders(os.path.join(work, "ck")) == []


def test_only_lines_of_the_same_files_are_compared(spark):
    """Made-up lines; one has no file name, and could come again with any batch."""
    landed = spark.createDataFrame([("20260501/a",), ("20260502/a",), ("20260502/b",), ("20260503/a",), (None,)], "file_name string")
    near = jobs.of_same_files(landed, "20260502/a", "20260502/b")
    assert_same_rows(rows_of(near), [("20260502/a",), ("20260502/b",), (None,)])
    assert rows_of(jobs.of_same_files(landed, None, None)) == [(None,)]


def test_click_store_is_read_with_one_shuffle(spark):
    """Made-up cells, of which the newer value of a cell counts."""
    cells = spark.createDataFrame([("r", "url", 1, "old"), ("r", "url", 2, "new"), ("r", "url_rank", 1, "3")], "row_key string, qualifier string, version long, value string")
    rows = jobs.click_store_rows(cells)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [(r.url, r.url_rank, r.keywords) for r in rows.collect()] == [("new", 3, None)]


def test_topic_windows_are_summed_where_their_panes_are_read(spark, tiny):
    """Each pane lies in six windows; only the panes are shuffled."""
    windows = LV.windowed_topic_counts(spark, tiny)
    assert windows._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
