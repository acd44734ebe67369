"""General operators, user functions, cell table management, log appends and
streaming windows on small inputs built here."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.sources.batches import Batches
from clicklens.functions import columns as C
from clicklens.operators import cells as CE
from clicklens.operators import relational as R
from clicklens.operators import text as TX
from clicklens.operators import udfs as U
from clicklens.sources import tables as TB
from clicklens.streaming import operators as SO


def test_filter_both_ends_inclusive(spark):
    df = spark.createDataFrame([(12,), (13,), (19,), (20,), (None,)], "age int")
    assert sorted(r.age for r in R.between(df, "age", 13, 19).collect()) == [13, 19]


def test_tokenize_follows_jvm_split(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("a",)], "v string")
    got = [r[0] for r in df.select(C.tokenize("v", " ")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a"]]
    dropped = [r[0] for r in df.select(C.tokenize("v", " ", keep_empty=False)).collect()]
    assert dropped == [["a", "b"], [], [], ["a"]]


def test_words_split_on_ascii_white_space_only(spark):
    df = spark.createDataFrame([("a\tb c\x0bd\fe\r\nf  g",), (None,)], "text string")
    got = sorted((r.word, r["count"]) for r in TX.word_count(df).collect())
    assert got == [("a", 1), ("b c", 1), ("d", 1), ("e", 1), ("f", 1), ("g", 1)]


def test_reduce_by_key_and_user_reducer_agree(spark):
    rows = [("k1", 1), ("k1", 2), ("k2", 5), (None, 7), ("k1", 4)] * 50
    df = spark.createDataFrame(rows, "k string, v long").repartition(4)
    builtin = sorted(map(tuple, R.reduce_by_key(df, ["k"], "v", "sum").collect()), key=str)
    user = sorted(map(tuple, U.apply_reduce(df, ["k"], "v", lambda a, b: a + b, T.LongType()).collect()), key=str)
    assert builtin == user == sorted([("k1", 350), ("k2", 250), (None, 350)], key=str)


def test_scalar_and_table_functions(spark):
    df = spark.createDataFrame([(1,), (2,)], "x long")
    plus = U.apply_scalar(lambda s: s + 1, "long")
    assert [r[0] for r in df.select(plus("x")).collect()] == [2, 3]
    rep = U.apply_table(df, lambda pdf: pdf.loc[pdf.index.repeat(pdf.x)], "x long")
    assert sorted(r.x for r in rep.collect()) == [1, 2, 2]


def test_top_k_ties_by_key(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1)], "k string, n long")
    assert [r.k for r in R.top_k(df, "n", 2, ["k"]).collect()] == ["a", "b"]


def test_fan_in_keeps_duplicates_and_tags(spark):
    a = spark.createDataFrame([("x",), ("x",)], "v string")
    b = spark.createDataFrame([("x",)], "v string")
    got = sorted(map(tuple, R.fan_in(host_a=a, host_b=b).collect()))
    assert got == [("x", "host_a"), ("x", "host_a"), ("x", "host_b")]


def test_delimited_text_is_not_csv(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir=scratch), "stu.txt")
    with open(path, "w") as f:
        f.write('1\tann\n"2\tbob\n\\N\tcy\nx\t\n\n')
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    got = [tuple(r) for r in TB.read_delimited(spark, path, schema).collect()]
    assert got == [(1, "ann"), (None, "bob"), (None, "cy"), (None, ""), (None, None)]


def test_cell_table_lifecycle(spark, scratch):
    """Puts, overwrites at equal and at older versions, deletes, a revival and
    an undeclared family, over several rows and two families."""
    name, shape = "sensor_cells_test", "row_key string, family string, qualifier string, version long, op string, value string"
    folder = lambda: os.path.join(tempfile.mkdtemp(prefix="run-", dir=scratch), "cells")
    families = {"state": (3, None), "notes": (1, 60)}
    CE.cells_create(spark, name, folder(), families)
    declared = spark.createDataFrame([(name, f, *limits) for f, limits in families.items()], "table_name string, family string, max_versions int, ttl_seconds long")
    current = lambda: {(r.row_key, r.qualifier): (r.version, r.value) for r in CE.current_cells(spark.table(name), declared, name).collect()}

    def write(*mutations):
        return CE.cells_put(spark, name, spark.createDataFrame(mutations, shape)).count()

    assert write(("s-2", "state", "level", 50, "put", "low"), ("s-10", "state", "level", 50, "put", "high"),
                 ("s-10", "notes", "seen", 50, "put", "yes"), ("s-2", "lost", "x", 50, "put", "?")) == 1
    assert write(("s-2", "state", "level", 50, "put", "mid"), ("s-10", "state", "level", 49, "put", "old")) == 0
    assert current() == {("s-2", "level"): (50, "mid"), ("s-10", "level"): (50, "high"), ("s-10", "seen"): (50, "yes")}
    gone = CE.delete_markers(spark.table(name).where("row_key = 's-10'").select("row_key", "family", "qualifier").distinct(), F.lit(70).cast("long"))
    CE.cells_put(spark, name, gone)
    assert current() == {("s-2", "level"): (50, "mid")}
    write(("s-10", "notes", "seen", 69, "put", "too late"), ("s-10", "state", "level", 71, "put", "back"))
    assert current() == {("s-2", "level"): (50, "mid"), ("s-10", "level"): (71, "back")}
    CE.cells_truncate(spark, name, folder())
    assert current() == {} and CE.table_families(spark, name) == families
    CE.cells_drop(spark, name)
    assert not spark.catalog.tableExists(name)


def test_incremental_window_reduce_equals_plain(spark):
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(base + timedelta(seconds=7 * i), f"k{i % 3}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "ts timestamp, k string, v long")
    plain = SO.window_reduce(df, "ts", ["k"], "v", "30 seconds", "20 seconds")
    inc = SO.window_reduce(df, "ts", ["k"], "v", "30 seconds", "20 seconds", incremental=True)
    norm = lambda d: sorted((r.window.start, r.window.end, r.k, r.v) for r in d.collect())
    a, b = norm(plain), norm(inc)
    assert a == b
    assert all(int(end.timestamp()) % 20 == 0 for _, end, _, _ in a)


def test_update_state_by_key_removes_on_none(spark, scratch):
    work = tempfile.mkdtemp(prefix="run-", dir=scratch)
    src = os.path.join(work, "in")
    os.makedirs(src)
    pd.DataFrame({"k": ["a", "a", "b"], "v": [1, 2, 5]}).to_parquet(os.path.join(src, "0.parquet"))
    stream = spark.readStream.schema("k string, v long").parquet(src)

    def update(values, old):
        total = (old or 0) + sum(values)
        return None if total > 4 else total

    out = SO.update_state_by_key(stream, ["k"], update, "v", T.LongType(), "total")
    seen = []
    SO.sink_foreach_batch(out, lambda d, i: seen.extend(map(tuple, d.collect())), os.path.join(work, "ck"), "update")
    assert seen == [("a", 3)]


def test_kafka_options_builder():
    from clicklens.streaming.sources import kafka_options

    opts = kafka_options("b1:9092,b2:9092", "search-clicks", "earliest", 1000)
    assert opts == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "search-clicks",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
    }


def test_per_batch_word_counts_do_not_accumulate(spark, scratch):
    from clicklens.streaming import jobs, sinks
    from clicklens.streaming.sources import stream_text

    work = tempfile.mkdtemp(prefix="run-", dir=scratch)
    src = os.path.join(work, "in")
    os.makedirs(src)
    # Two made-up batches of lines.
    for i, text in enumerate(["a b a\n", "a  c\n"]):
        with open(os.path.join(src, f"{i}.txt"), "w") as f:
            f.write(text)
        os.utime(os.path.join(src, f"{i}.txt"), (1000 + i, 1000 + i))
    out = os.path.join(work, "out")
    sinks.run_until_caught_up(stream_text(spark, src, 1), os.path.join(work, "ck"), "append", jobs.per_batch_word_counts(out))
    got = sorted((r.batch_id, r.word, r["count"]) for r in Batches(spark, out).read(sinks.ROWS).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "a", 1), (1, "c", 1)]


def test_fan_out_text_and_typed_sinks(spark, scratch):
    from clicklens.streaming import sinks

    work = tempfile.mkdtemp(prefix="run-", dir=scratch)
    src = os.path.join(work, "in")
    os.makedirs(src)
    pd.DataFrame({"k": ["x", "y"], "v": [1, 2]}).to_parquet(os.path.join(src, "0.parquet"))
    stream = spark.readStream.schema("k string, v long").parquet(src)
    seen_a, seen_b = [], []
    fan = sinks.fan_out(lambda d, i: seen_a.append(d.count()), lambda d, i: seen_b.append(d.count()))
    sinks.run_until_caught_up(stream, os.path.join(work, "ck"), "append", fan)
    assert seen_a == seen_b == [2]
    SO.sink_text_files(stream, os.path.join(work, "text"), os.path.join(work, "ck2"))
    assert sorted(r.value for r in spark.read.text(os.path.join(work, "text")).collect()) == ["x\t1", "y\t2"]


def test_track_sessions_batch(spark):
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [("u", base), ("u", base + timedelta(minutes=20)), ("u", base + timedelta(minutes=90)), ("v", base)]
    df = spark.createDataFrame(rows, "user string, ts timestamp")
    got = sorted((r.user, r.events) for r in SO.track_sessions(df, "user", "ts").collect())
    assert got == [("u", 1), ("u", 2), ("v", 1)]


def test_null_and_console_sinks_report_progress(spark, scratch):
    from clicklens.streaming import sinks

    work = tempfile.mkdtemp(prefix="run-", dir=scratch)
    src = os.path.join(work, "in")
    os.makedirs(src)
    pd.DataFrame({"k": ["x", "y", "z"]}).to_parquet(os.path.join(src, "0.parquet"))
    stream = spark.readStream.schema("k string").parquet(src)
    q = sinks.sink_null(stream, os.path.join(work, "ck"))
    assert sum(p["numInputRows"] for p in q.recentProgress) == 3
    console = sinks.sink_console(stream, 2)
    try:
        console.processAllAvailable()
        assert sum(p["numInputRows"] for p in console.recentProgress) == 3
    finally:
        console.stop()
