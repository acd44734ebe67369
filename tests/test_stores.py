"""Cell table, JSON profiles and message log jobs against SQL statements and
hand-made cases."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from clicklens.operators import cells as CE
from clicklens.operators import profiles as PR
from clicklens.plans import stores as ST
from clicklens.sources.batches import Batches
from tests.conftest import assert_matches_sql, duck, rows_of

CASES = [
    ("current_cells", ST.current_cells, ST.CURRENT_CELLS_SQL),
    ("cells_get", ST.cells_get, ST.CELLS_GET_SQL),
    ("cells_scan_range", ST.cells_scan_range, ST.CELLS_SCAN_RANGE_SQL),
    ("cells_count_rows", ST.cells_count_rows, ST.CELLS_COUNT_ROWS_SQL),
    ("cell_history", ST.cell_history, ST.CELL_HISTORY_SQL),
    ("cells_keep_last", ST.cells_keep_last, ST.CELLS_KEEP_LAST_SQL),
    ("cells_keep_recent", ST.cells_keep_recent, ST.CELLS_KEEP_RECENT_SQL),
    ("cells_index", ST.cells_index, ST.CELLS_INDEX_SQL),
    ("cell_change_counts", ST.cell_change_counts, ST.CELL_CHANGE_COUNTS_SQL),
    ("topic_partition_summary", ST.topic_partition_summary, ST.TOPIC_PARTITION_SUMMARY_SQL),
    ("consumer_lag", ST.consumer_lag, ST.CONSUMER_LAG_SQL),
    ("read_from_commits", ST.read_from_commits, ST.READ_FROM_COMMITS_SQL),
    ("retain_messages", ST.retain_messages, ST.RETAIN_MESSAGES_SQL),
    ("commit_rewinds", ST.commit_rewinds, ST.COMMIT_REWINDS_SQL),
    ("hot_message_keys", ST.hot_message_keys, ST.HOT_MESSAGE_KEYS_SQL),
    ("publish_click_messages", ST.publish_click_messages, ST.PUBLISH_CLICK_MESSAGES_SQL),
    ("profile_table_sync", ST.profile_table_sync, ST.PROFILE_TABLE_SYNC_SQL),
    ("teen_profiles_job", ST.teen_profiles_job, ST.TEEN_PROFILES_JOB_SQL),
    ("consume_search_clicks", ST.consume_search_clicks, ST.CONSUME_SEARCH_CLICKS_SQL),
    ("consumer_catch_up_eta", ST.consumer_catch_up_eta, ST.CONSUMER_CATCH_UP_ETA_SQL),
    ("cell_compaction_plan", ST.cell_compaction_plan, ST.CELL_COMPACTION_PLAN_SQL),
    ("load_click_messages", ST.load_click_messages, ST.LOAD_CLICK_MESSAGES_SQL),
    ("profile_changes", ST.profile_changes, ST.PROFILE_CHANGES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, name, fn, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, folder), folder, sql)


def _mutations(spark, rows):
    return spark.createDataFrame(
        rows,
        "mutation_id long, row_key string, family string, qualifier string, version long, op string, value string",
    )


def _families(spark):
    return spark.createDataFrame(
        [("user", "cf", 2, None), ("user", "ext", 1, 10)],
        "table_name string, family string, max_versions int, ttl_seconds long",
    )


def test_put_update_delete_revive(spark):
    rows = [
        (1, "1", "cf", "age", 100, "put", "24"),
        (2, "1", "cf", "name", 100, "put", "n"),
        (3, "1", "cf", "age", 200, "put", "28"),
        (4, "1", "cf", "age", 300, "delete", None),
        (5, "2", "cf", "age", 100, "put", "1"),
        (6, "2", "cf", "age", 100, "delete", None),   # equal version, higher id wins
        (7, "3", "cf", "age", 100, "delete", None),
        (8, "3", "cf", "age", 150, "put", "back"),    # later put revives
        (9, "4", "tmp", "x", 100, "put", "undeclared"),
        (10, "5", "cf", "age", 100, "put", None),     # null put ignored
    ]
    cur = CE.current_cells(_mutations(spark, rows), _families(spark), "user")
    got = sorted((r.row_key, r.qualifier, r.value) for r in cur.collect())
    assert got == [("1", "name", "n"), ("3", "age", "back")]
    assert CE.cells_count_rows(_mutations(spark, rows), _families(spark), "user").first()[0] == 2


def test_keep_last_applies_deletes_first(spark):
    rows = [
        (1, "1", "cf", "a", 100, "put", "v1"),
        (2, "1", "cf", "a", 200, "put", "v2"),
        (3, "1", "cf", "a", 250, "delete", None),
        (4, "1", "cf", "a", 300, "put", "v3"),
        (5, "1", "cf", "a", 400, "put", "v4"),
        (6, "1", "ext", "b", 100, "put", "e1"),
        (7, "1", "ext", "b", 200, "put", "e2"),
    ]
    kept = CE.cells_keep_last(_mutations(spark, rows), _families(spark), "user")
    assert sorted(r.value for r in kept.collect()) == ["e2", "v3", "v4"]


def test_keep_recent_boundary_is_kept(spark):
    as_of = datetime(1970, 1, 1, 0, 0, 20, tzinfo=timezone.utc)
    rows = [
        (1, "1", "ext", "b", 10_000_000, "put", "at-limit"),
        (2, "1", "ext", "c", 9_999_999, "put", "too-old"),
        (3, "1", "cf", "a", 1, "put", "forever"),
    ]
    kept = CE.cells_keep_recent(_mutations(spark, rows), _families(spark), as_of, "user")
    assert sorted(r.value for r in kept.collect()) == ["at-limit", "forever"]


def _python_json_object(body):
    try:
        obj = json.loads(body)
    except Exception:
        return None
    return obj if isinstance(obj, dict) else None


def _kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_profile_doc_fields_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    bodies = [r[0] for r in duck(folder, "SELECT body FROM profile_docs")]
    stats = {}
    for b in bodies:
        obj = _python_json_object(b)
        if obj is None:
            continue
        for k, v in obj.items():
            s = stats.setdefault(k, [0, 0, set()])
            if v is None:
                s[1] += 1
            else:
                s[0] += 1
                s[2].add(_kind(v))
    expected = [(k, s[0], s[1], sorted(s[2])) for k, s in stats.items()]
    got = ST.profile_doc_fields(spark, folder)
    assert sorted(rows_of(got)) == sorted((a, b, c, tuple(d)) for a, b, c, d in expected)


def _number_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_teens_and_puts_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    docs = duck(folder, "SELECT doc_id, epoch_us(exported_at), body FROM profile_docs")
    teens, puts = [], []
    for doc_id, ver, body in docs:
        obj = _python_json_object(body)
        if obj is None:
            continue
        age = obj.get("age")
        a = None
        if isinstance(age, (int, float)) and not isinstance(age, bool):
            a = float(age)
        elif isinstance(age, str):
            try:
                t = age.strip()
                if t and all(c in "0123456789.+-" for c in t):
                    a = float(t)
            except ValueError:
                a = None
        if a is not None and 13 <= a <= 19:
            name = obj.get("name")
            teens.append((doc_id, name if isinstance(name, str) else None, a))
        for f in ("name", "age", "city"):
            v = obj.get(f)
            if isinstance(v, (str, int, float, bool)):
                puts.append((str(doc_id), "cf", f, ver, "put", v if isinstance(v, str) else _number_text(v)))
    assert sorted(rows_of(ST.teen_profiles_job(spark, folder)), key=str) == sorted(teens, key=str)
    assert sorted(rows_of(ST.put_profile_docs(spark, folder)), key=str) == sorted(puts, key=str)


def test_consume_counts(spark, sf):
    got = {(r.part_id): r for r in ST.consume_search_clicks(spark, sf).collect()}
    exp = duck(
        sf,
        f"""SELECT part_id, count(*) FROM ({ST.READ_FROM_COMMITS_SQL.replace("'hourly-loader'", "'realtime-stats'")})
            WHERE topic = 'search-clicks' GROUP BY part_id""",
    )
    for part, n in exp:
        assert got[part].messages == n
        assert got[part].parsed + got[part].rejected == n
        assert got[part].group_id == "realtime-stats"


def test_profile_table_sync_maps(spark, sf):
    table = ST.profile_table_sync(spark, sf)
    assert table.schema.simpleString() == "struct<row_key:string,cf:map<string,string>,ext:map<string,string>>"
    assert table.where(F.col("cf").isNull() & F.col("ext").isNull()).count() == 0


def test_json_bodies_with_trailing_text_and_number_texts(spark):
    # Invented profiles; the first rows hold more than one JSON value.
    bodies = ['{"age":1} xyz', '{"age":1}{"b":2}', '{"age":1},{"b":2}', '{"age":1},"x":{"b":2}', "[1]", "", None] + [
        f' {{"age": {n}}} ' for n in ("17", "17.0", "17.50", "0.0001", "12345678901234567", "1e3", "-2.5e-3", "100")]
    docs = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "doc_id long, body string")
    rows = PR.parse_objects(docs).select("doc_id", PR.scalar_text(F.col("fields")["age"]).alias("age")).orderBy("doc_id").collect()
    assert [r.age for r in rows] == [None] * 7 + ["17", "17", "17.5", "0.0001", "12345678901234567", "1000", "-0.0025", "100"]


def test_rows_of_a_table_with_many_families(spark):
    families = spark.range(10_001).select(
        F.lit("wide").alias("table_name"), F.concat(F.lit("f"), "id").alias("family"), F.lit(1).alias("max_versions"), F.lit(None).cast("long").alias("ttl_seconds"))
    cells = spark.createDataFrame([(1, "r", "f10000", "q", 5, "put", "v"), (2, "r", "undeclared", "q", 5, "put", "v")], CE.MUTATION_SCHEMA)
    rows = CE.cells_to_rows(cells, families, table="wide")
    assert len(rows.columns) == 10_002
    assert [tuple(r) for r in rows.select("row_key", "f10000", "f0").collect()] == [("r", {"q": "v"}, None)]


def test_consumer_goes_on_from_its_own_commits(spark, sf, tmp_path):
    first = ST.consume_search_clicks(spark, sf, str(tmp_path / "group")).agg(F.sum("messages"), F.sum("rejected")).first()
    kept = Batches(spark, str(tmp_path / "group")).read("quarantine")
    assert first[0] > 0 and kept.where("reason is not null").count() == kept.count() == first[1]
    again = ST.consume_search_clicks(spark, sf, str(tmp_path / "group"))
    assert again.agg(F.sum("messages")).first()[0] == 0
    assert again.where("from_offset != to_offset").isEmpty()


def test_bodies_left_out_are_counted(spark, tmp_path):
    # Made up for this test: three objects, two of them with an age, and three broken bodies.
    bodies = ['{"name": "x", "age": 15}', ' {"age": "17"} ', '{"name": "y"}', '{"age": 1', "", "[1]"]
    docs = spark.createDataFrame([(i, datetime(2026, 5, 1), b) for i, b in enumerate(bodies)], "doc_id long, exported_at timestamp, body string")
    docs.write.parquet(str(tmp_path / "profile_docs.parquet"))
    invalid, skipped = str(tmp_path / "invalid"), str(tmp_path / "skipped")
    ST.profile_doc_fields(spark, str(tmp_path), invalid)
    assert spark.read.json(invalid).collect() == [(3,)]
    assert sorted(r.doc_id for r in ST.teen_profiles_job(spark, str(tmp_path), skipped).collect()) == [0, 1]
    assert spark.read.json(skipped).collect() == [(4,)]
