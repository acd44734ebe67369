"""Loading messages with positions, applying updates, region splits and related
items, against plain Python over small tables made up here."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clicklens.operators import cells as CE
from clicklens.operators import keys, profiles, similar
from clicklens.plans import stores

LOG = "topic string, part_id int, msg_offset long, produced_at timestamp, msg_key string, payload string"
COMMITS = "group_id string, topic string, part_id int, committed_offset long, committed_at timestamp"
START = datetime(2026, 5, 1, 10, 30)
GOOD = "10:00:00\tu\t[q]\t1\t2\thttp://x"


def messages(part, offsets, payload=GOOD):
    return [("t", part, o, START + timedelta(minutes=20 * o), None, payload) for o in offsets]


def test_update_messages_outrank_the_table_at_equal_versions(spark):
    put = lambda row, col, v: json.dumps({"row": row, "col": col, "v": v})
    payloads = [put("a", "cf:x", "late"), put("a", "cf:x", 1e-7), put("b", "cf:y:z", True), put("", "cf:x", 1), put("a", "x", 1), put("a", "no:x", 1),
                put("a", "cf:x", None), put("a", "cf:x", [1]), put(3, "cf:x", 1), '{"row": "a"', " " + put("c", "cf:", 17.50) + "\n"]
    log = spark.createDataFrame([("t", 0, i, START, None, p) for i, p in enumerate(payloads)], LOG)
    puts, rejects = profiles.update_messages(log, ["cf"])
    assert {r.msg_offset: r.reason for r in rejects.collect()} == {
        3: "bad_row", 4: "bad_column", 5: "undeclared_family", 6: "bad_value", 7: "bad_value", 8: "bad_row", 9: "not_an_object"}
    version = int(log.select(F.unix_micros("produced_at")).first()[0])
    cells = spark.createDataFrame([(99, "a", "cf", "x", version, "put", "table"), (98, "b", "cf", "y:z", version + 1, "put", "newer")],
                                  "mutation_id long, row_key string, family string, qualifier string, version long, op string, value string")
    families = spark.createDataFrame([("t", "cf", 3, None)], "table_name string, family string, max_versions int, ttl_seconds long")
    for applied in (puts, puts.union(puts)):
        found = {(r.row_key, r.qualifier): r.value for r in CE.with_message_puts(cells, families, applied, "t").collect()}
        assert found == {("a", "x"): "0.0000001", ("b", "y:z"): "newer", ("c", ""): "17.5"}


def test_applying_the_changes_to_the_old_state_gives_the_new_one(spark):
    r = random.Random(2)
    rows = [(i, f"r{r.randrange(6)}", "cf", f"q{r.randrange(3)}", r.randrange(100) * 10**6, r.choice(["put", "put", "delete"]), r.choice("ab")) for i in range(200)]
    cells = spark.createDataFrame(rows, "mutation_id long, row_key string, family string, qualifier string, version long, op string, value string")
    families = spark.createDataFrame([("t", "cf", 3, None)], "table_name string, family string, max_versions int, ttl_seconds long")
    start, end = (datetime.fromisoformat(f"1970-01-01T00:00:{s}+00:00") for s in (30, 59))
    state = lambda t: {(c.row_key, c.qualifier): c.value for c in CE.current_cells(cells.where(F.col("version") <= int(t.timestamp()) * 10**6), families, "t").collect()}
    old, new = state(start), state(end)
    changes = CE.changes_between(cells, families, start, end, "t").collect()
    for c in changes:
        key = (c.row_key, c.qualifier)
        assert old.get(key) == c.old_value != c.new_value and c.change == ("added" if key not in old else "removed" if c.new_value is None else "changed")
        old[key] = c.new_value
    assert changes and {k: v for k, v in old.items() if v is not None} == new


@pytest.mark.parametrize("n,regions", [(0, 7), (1, 7), (5, 7), (500, 7)])
def test_regions_share_clustered_keys_evenly(spark, n, regions):
    found = [f"hot{i:05d}" if i % 3 else f"{i * 7919 % 1000:03d}" * (1 + i % 2) for i in range(n)]
    rows = keys.region_splits(spark.createDataFrame([(k,) for k in found + found[:2]], "row_key string"), regions).orderBy("region").collect()
    distinct = set(found)
    assert [r.region for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == max(1, min(regions, len(distinct)))
    assert rows[0].start_key is None and rows[-1].end_key is None and all(a.end_key == b.start_key for a, b in zip(rows, rows[1:]))
    for r in rows:
        assert r.rows == sum((r.start_key or "") <= k and (r.end_key is None or k < r.end_key) for k in distinct)
        assert abs(r.rows - len(distinct) / len(rows)) < 1


def test_related_items_equal_all_pairs(spark, monkeypatch):
    r = random.Random(3)
    monkeypatch.setattr(similar, "BUSY", 6)  # so that ordinary users count, too
    choices = [(r.choice(["hot", f"i{r.randrange(40)}"]), f"u{min(r.randrange(60), r.randrange(60))}") for _ in range(900)]
    choices += [("pair1", u) for u in ("u0", "u1", "u2")] + [("pair2", u) for u in ("u0", "u1", "u2")] + [("alone", "u999")]
    users = {}
    for item, user in choices:
        users.setdefault(item, set()).add(user)
    expected = set()
    for a in users:
        near = [(-len(users[a] & users[b]) / len(users[a] | users[b]), b) for b in users if b != a and len(users[a] & users[b]) >= 2]
        expected |= {(a, i, b, len(users[a] & users[b]), -s) for i, (s, b) in enumerate(sorted(near)[:5], 1)}
    found = similar.related_items(spark.createDataFrame(choices, "item string, user string"), "item", "user").collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected


@pytest.mark.parametrize("busy", [1, 4, 512])
def test_related_items_of_odd_choices(spark, monkeypatch, busy):
    """An unnamed item has no relations, an unnamed user is never common, repeats don't count and ties go by bytes."""
    monkeypatch.setattr(similar, "BUSY", busy)
    choices = [(i, u) for i in ("b", "B", "", "天", None) for u in ("u1", "u2", "u2", None)] + [("alone", "u1"), ("alone", "u1")]
    found = similar.related_items(spark.createDataFrame(choices, "item string, user string"), "item", "user", n=2).collect()
    names = ["", "B", "b", "天"]
    assert sorted(map(tuple, found)) == [(a, i, b, 2, 0.5) for a in names for i, b in enumerate([x for x in names if x != a][:2], 1)]
    none = similar.related_items(spark.createDataFrame([], "item string, user string"), "item", "user")
    assert none.collect() == []


def test_related_items_are_named_only_when_they_are_near(spark, monkeypatch):
    """Of many pairs, a few for each item go on to the last steps."""
    kept, store = {}, similar._stored
    monkeypatch.setattr(similar, "_stored", lambda df, name: kept.setdefault(name, store(df, name)))
    choices = [(f"i{i}", f"u{u}") for i in range(30) for u in range(600) if (i + u) % 3]
    similar.related_items(spark.createDataFrame(choices, "item string, user string"), "item", "user")
    assert kept["pairs"].count() == 30 * 5


def test_updates_that_lie_together_are_parsed_by_all_cores(spark, tiny, monkeypatch):
    parts, parse = [], profiles.parse_objects
    monkeypatch.setattr(profiles, "parse_objects", lambda docs, body="body": parts.append(docs.rdd.getNumPartitions()) or parse(docs, body))
    stores.apply_profile_updates(spark, tiny)
    assert min(parts) >= spark.sparkContext.defaultParallelism > 1
