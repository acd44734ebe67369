"""Batches become visible whole or not at all."""

import os
import tempfile

import pytest

from clicklens.sources.batches import Batches
from clicklens.streaming import sinks


@pytest.fixture
def folder(scratch):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir=scratch), "table")


def test_a_recorded_batch_is_written_once(spark, folder):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    sinks.write_batch(df, folder, 0)
    sinks.write_batch(df, folder, 0)
    sinks.write_batch(df.limit(1), folder, 1)
    assert sorted((r.batch_id, r.k) for r in Batches(spark, folder).read(sinks.ROWS, df.schema).collect()) == [(0, "a"), (0, "b"), (1, "a")]
    assert sorted(map(tuple, sinks.read_update_log(spark, folder, ["k"], df.schema).collect())) == [("a", 1), ("b", 2)]


def test_current_rows_are_the_same_when_read_together(spark, folder):
    schema = "topic string, pane long, n long"
    for batch, rows in enumerate([[("a", 1, 1), ("a", 2, 1), (None, 1, 1), ("b", None, None)], [("a", 1, 5), (None, 1, 7), ("c", 1, 1)], []]):
        sinks.write_batch(spark.createDataFrame(rows, schema), folder, batch)
    read = lambda **more: sinks.read_update_log(spark, folder, ["topic", "pane"], spark.createDataFrame([], schema).schema, **more)
    together = set(map(tuple, read(together=["topic"]).collect()))
    assert together == set(map(tuple, read().collect())) == {("a", 1, 5), ("a", 2, 1), (None, 1, 7), ("b", None, None), ("c", 1, 1)}


def test_an_attempt_that_stops_halfway_leaves_no_trace(spark, folder):
    store = Batches(spark, folder)
    good = spark.createDataFrame([(1,), (2,)], "v long")
    broken = good.selectExpr("assert_true(v < 2) IS NULL AS ok", "v")
    with pytest.raises(Exception):
        store.write(0, first=good, second=broken)
    assert store.read("first", good.schema) is None
    assert store.write(0, first=good, second=good) and not store.write(0, first=good, second=good)
    assert store.read("first", good.schema).count() == store.read("second", good.schema).count() == 2


def test_batches_before_and_the_last_one(spark, folder):
    store = Batches(spark, folder)
    for i in (0, 2, 10):
        store.write(i, {"t": ["v"]}, t=spark.createDataFrame([(i, "x")], "v long, s string"))
    schema = spark.createDataFrame([], "v long, s string").schema
    assert sorted(r.v for r in store.read("t", schema, before=10).collect()) == [0, 2]
    assert [(r.v, r.batch_id) for r in store.read("t", schema, last=True).collect()] == [(10, 10)]
