"""Parsing, keys, sessions, reformulations, site graph, sketches and word
counts against SQL statements or brute-force checks."""

import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clicklens.operators import sessions
from clicklens.operators.clicklog import parse_click_log
from clicklens.plans import sequences as S
from clicklens.plans import text as TX
from clicklens.sources.tables import load
from tests.conftest import assert_matches_sql, duck

CASES = [
    ("parse_click_log", S.parse_click_log, S.PARSE_CLICK_LOG_SQL),
    ("salted_row_key", S.salted_row_key, S.SALTED_ROW_KEY_SQL),
    ("composite_row_key", S.composite_row_key, S.COMPOSITE_ROW_KEY_SQL),
    ("click_sessions", S.click_sessions, S.CLICK_SESSIONS_SQL),
    ("query_reformulations", S.query_reformulations, S.QUERY_REFORMULATIONS_SQL),
    ("word_count_by_file", TX.word_count_by_file, TX.WORD_COUNT_BY_FILE_SQL),
    ("ranked_words", TX.ranked_words, TX.RANKED_WORDS_SQL),
    ("word_count_job", TX.word_count_job, TX.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, name, fn, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, folder), folder, sql)


def test_word_pairs_counts(spark, sf):
    got = TX.word_pairs(spark, sf)
    assert got.schema.simpleString() == "struct<word:string,count:int>"
    assert got.count() == duck(sf, f"SELECT count(*) FROM ({TX.WORD_PAIRS_SQL})")[0][0]


def test_every_line_parsed_or_rejected(spark, odd):
    lines = load(spark, odd, "log_lines")
    ok, bad = parse_click_log(lines)
    assert ok.count() + bad.count() == lines.count()
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_parse_edge_lines(spark):
    # Made-up lines covering the malformed cases.
    rows = [
        ("c", "/x/20260501/a.log", 1, "12:00:00\tu\t[a]\t1\t2\thttp://a\r"),
        ("c", "/x/20260501/a.log", 2, "12:00:00\tu\t[a]\t1\t2"),
        ("c", "/x/20260501/a.log", 3, "12:00:00\tu\t[a]\t1\t2\tu\textra"),
        ("c", "/x/20260501/a.log", 4, "7:5:9\tu\t[a]\t1\t2\thttp://a"),
        ("c", "/x/20260501/a.log", 5, "12:00:00\tu\ta]\t1\t2\thttp://a"),
        ("c", "/x/20260501/a.log", 6, "12:00:00\tu\t[]\tr1\t2\thttp://a"),
        ("c", "/x/20260501/a.log", 7, "12:00:00\tu\t[]\t1\t99999999999\thttp://a"),
        ("c", "/x/20260501/a.log", 8, "12:00:00\tu\t[]\t1\t2\t"),
        ("c", "/x/20260501/a.log", 9, ""),
        ("c", "/x/20260501/a.log", 10, "\"12:00:00\tu\t[ x ]\t1\t2\thttp://a"),
        ("c", "/x/20260501/a.log", 11, "24:00:00\tu\t[]\t1\t2\thttp://a"),
        ("c", "/x/20260501/a.log", 12, "23:59:59\t\t[天气]\t 1\t2\thttp://a"),
    ]
    df = spark.createDataFrame(
        [(c, f, n, None, v) for c, f, n, v in rows],
        "collector string, file_name string, line_no bigint, received_at timestamp, value string",
    )
    ok, bad = parse_click_log(df)
    assert [r.line_no for r in ok.orderBy("line_no").collect()] == [1]
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {
        2: "field_count", 3: "field_count", 4: "bad_logtime", 5: "bad_keywords",
        6: "bad_url_rank", 7: "bad_click_order", 8: "empty_url", 9: "field_count",
        10: "bad_logtime", 11: "bad_logtime", 12: "bad_url_rank",
    }
    first = ok.first()
    assert first.url == "http://a" and str(first.log_date) == "2026-05-01"


def test_sessions_gap_exactly_limit_stays(spark):
    from datetime import date

    def row(t):
        return (date(2026, 5, 1), t, "0000000000000001", "[a]", 1, 1, "u", None)

    log = spark.createDataFrame(
        [row("00:00:00"), row("00:30:00"), row("01:00:01"), row("01:00:01"), row("23:59:59")],
        "log_day date, logtime string, user_id string, keywords string, url_rank int, "
        "click_order int, url string, stored_at timestamp",
    )
    got = sorted((str(r.session_start), r.records) for r in sessions.click_sessions(log).collect())
    assert got == [("2026-05-01 00:00:00", 2), ("2026-05-01 01:00:01", 2), ("2026-05-01 23:59:59", 1)]


CLICKS = "log_day date, logtime string, user_id string, keywords string"


def _clicks(user, seconds, topic="[a]"):
    """A click of ``user`` for each number of seconds since the first of May."""
    times = [datetime(2026, 5, 1) + timedelta(seconds=s) for s in seconds]
    return [(t.date(), t.strftime("%H:%M:%S"), user, topic) for t in times]


def test_sessions_equal_a_pass_over_each_cookie(spark):
    r = random.Random(5)
    rows = []
    for user in range(40):
        t = r.randrange(86400)
        while t < 4 * 86400:
            rows += _clicks(f"u{user}", [t] * r.choice([1, 1, 2]), r.choice(["[a]", "[b]", "[]", None]))
            t += r.choice([1, 600, 1799, 1800, 1801, 9000, 40000][: 4 + user % 4])  # the first ones never pause
    for edge in range(1795, 1806):  # pauses around midnight
        rows += _clicks(f"e{edge}", [86400 - 900, 86400 - 900 + edge, 2 * 86400 - edge, 2 * 86400, 3 * 86400 - 1, 3 * 86400 - 1 + edge])
    expected, open_session = [], None
    for day, time, user, topic in sorted(rows, key=lambda c: (c[2], c[0], c[1])):
        t = datetime.fromisoformat(f"{day} {time}")
        if not open_session or open_session[0] != user or t - open_session[2] > timedelta(minutes=30):
            open_session = [user, t, t, 0, set()]
            expected.append(open_session)
        open_session[2:4] = t, open_session[3] + 1
        open_session[4] |= {topic} - {None}
    odd = [(None, "12:00:00", "u1", "[a]"), (date(2026, 5, 1), "7:5:9", "u1", "[a]"), (date(2026, 5, 1), None, "u1", "[a]")]
    odd += _clicks(None, [5]) + _clicks("", [5])
    found = sessions.click_sessions(spark.createDataFrame(rows + odd, CLICKS)).collect()
    assert sorted(map(tuple, found)) == sorted((u, a, b, n, len(topics)) for u, a, b, n, topics in expected)
    assert sessions.click_sessions(spark.createDataFrame([], CLICKS)).collect() == []


def test_sessions_inside_a_day_are_complete_without_the_others(spark, monkeypatch):
    """Only sessions that may go on beyond midnight are put together from slots."""
    given, starts = [], sessions.session_starts
    monkeypatch.setattr(sessions, "session_starts", lambda points, *a: given.append(points) or starts(points, *a))
    noon, midnight = 43200, 86400
    rows = [c for u in range(50) for c in _clicks(f"u{u}", [noon, noon + 60, noon + 7200])] + _clicks("u1", [midnight - 60, midnight + 60])
    assert sessions.click_sessions(spark.createDataFrame(rows, CLICKS)).count() == 101
    assert given[0].count() == 2


def test_session_quantiles_within_rank_error(spark, sf):
    q = {r.q: r.length_seconds for r in S.approx_session_length_quantiles(spark, sf).collect()}
    lengths = sorted(
        r[0] for r in duck(sf, f"SELECT epoch(last_event) - epoch(session_start) FROM ({S.CLICK_SESSIONS_SQL})")
    )
    n = len(lengths)
    for p, v in q.items():
        lo = sum(1 for x in lengths if x < v)
        hi = sum(1 for x in lengths if x <= v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_heavy_hitters_guarantees(spark, sf):
    got = {r.keywords: r.est_records for r in S.approx_topic_heavy_hitters(spark, sf).collect()}
    counts = dict(duck(sf, "SELECT keywords, count(*) FROM search_log WHERE keywords IS NOT NULL GROUP BY 1"))
    n = sum(counts.values())
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, e in got.items():
        assert abs(e - counts[k]) <= 0.001 * n


def test_approx_distinct_within_five_percent(spark, sf):
    est = S.approx_distinct_topics(spark, sf).first().estimate
    exact = duck(sf, "SELECT count(DISTINCT keywords) FROM search_log")[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_page_rank_matches_reference_iteration(spark, sf):
    got = {r.host: r.page_rank for r in S.host_page_rank(spark, sf).collect()}
    edges = duck(sf, S.HOST_TRANSITIONS_SQL)
    verts = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    n = len(verts)
    out_w = {}
    for a, _, w in edges:
        out_w[a] = out_w.get(a, 0) + w
    r = {v: 1.0 / n for v in verts}
    for _ in range(20):
        d = sum(r[v] for v in verts if v not in out_w)
        nxt = {v: 0.0 for v in verts}
        for a, b, w in edges:
            nxt[b] += r[a] * w / out_w[a]
        r = {v: 0.15 / n + 0.85 * (nxt[v] + d / n) for v in verts}
    assert set(got) == set(r)
    assert all(math.isclose(got[v], r[v], rel_tol=1e-9, abs_tol=1e-12) for v in verts)


def test_parse_click_log_loses_no_line(spark, sf, tmp_path):
    accepted = S.parse_click_log(spark, sf, str(tmp_path / "rejects"))
    rejected = spark.read.parquet(str(tmp_path / "rejects"))
    assert rejected.where("reason is null").isEmpty() and not rejected.isEmpty()
    assert accepted.count() + rejected.count() == load(spark, sf, "log_lines").count()
