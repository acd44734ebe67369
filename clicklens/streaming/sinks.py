"""Streaming sinks and the runner.

Results of aggregations are kept as tables that survive restarts:

* an *update log* appends each micro-batch's changed rows, tagged with the
  batch id; a batch counts once it is complete (see ``sources.batches``), so
  one replayed after a failure leaves each row once; the current view keeps
  the newest row per key;
* a *snapshot* table stores a small result (a top-k, a count) per batch in
  the same way; the current view is the newest batch.

Both are written from ``foreachBatch``; the checkpoint of the query records
which batches are done.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicklens.config import shuffle_partitions
from clicklens.sources.batches import BATCH, Batches

ROWS = "rows"  # the one table of an update log or snapshot

# State on the executors' disks within a fixed amount of memory; a micro-batch stores
# the entries that it changed, not all of them.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


LEAST_STATE_PARTITIONS = 24


def state_partitions(spark: SparkSession) -> int:
    """Partitions of a live job's state: two for each core, at most as many as of
    other shuffles. Every micro-batch opens and commits each of them, so their
    number must not grow with the input; state on disk may be large."""
    return min(shuffle_partitions(spark), max(LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state as ``STATE_STORE`` says, in
    ``state_partitions``. A query that resumes from a checkpoint stays with the
    kind of store and the partitions it began with."""
    settings = STATE_STORE | {"spark.sql.shuffle.partitions": str(state_partitions(spark))}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Add ``df`` to the table at ``path`` as batch ``batch_id``. A batch that is
    replayed after it was complete adds nothing; what an attempt left behind
    that stopped halfway is never read."""
    Batches(df.sparkSession, path).write(batch_id, {ROWS: partition_by or []}, **{ROWS: df})


def update_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending a batch's updated rows to ``path``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    return write


def read_update_log(
    spark: SparkSession, path: str, keys: list[str], schema: T.StructType, together: list[str] | None = None
) -> DataFrame:
    """Current rows of an update log: the row of the latest batch per key.

    Rows that agree in ``together``, some of the keys, come to the same one of as
    many tasks as configured, so grouping the result by them and other columns
    moves no rows again."""
    log = Batches(spark, path).read(ROWS, schema)
    if log is None:
        return spark.createDataFrame([], schema)
    if together:
        log = log.repartition(shuffle_partitions(spark), *together)
    latest = F.max(F.struct(F.col(BATCH).alias("b"), F.struct(*[c for c in log.columns if c not in keys and c != BATCH]).alias("r")))
    return log.groupBy(*keys).agg(latest.alias("_l")).select(*keys, "_l.r.*")


def previous_snapshot(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The newest snapshot written by a batch before ``batch_id``, if any."""
    snapshot = Batches(spark, path).read(ROWS, before=batch_id, last=True)
    return snapshot.drop(BATCH) if snapshot is not None else None


class LatestSnapshot:
    """The newest snapshot a foreachBatch writer has stored, kept on the
    driver between micro-batches (a snapshot is small: a top-k or a count),
    so steady-state batches do not list the snapshot folder. After a restart
    the first batch reads it back from storage."""

    def __init__(self, path: str):
        self.path = path
        self.batch_id: int | None = None
        self.rows: list | None = None
        self.schema = None

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        if self.batch_id is not None and self.batch_id < batch_id:
            return spark.createDataFrame(self.rows, self.schema)
        return previous_snapshot(spark, self.path, batch_id)

    def store(self, df: DataFrame, batch_id: int) -> None:
        rows = df.collect()
        write_batch(df.sparkSession.createDataFrame(rows, df.schema), self.path, batch_id)
        self.batch_id, self.rows, self.schema = batch_id, rows, df.schema


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot (empty when no batch wrote one)."""
    snapshot = Batches(spark, path).read(ROWS, schema, last=True)
    return snapshot.drop(BATCH) if snapshot is not None else spark.createDataFrame([], schema)


def top_k_merge_writer(
    path: str, key: str, count: str, n: int, key_first_nulls: bool = True
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function keeping an exact top-``n`` of monotonically
    growing counts from an update-mode aggregation.

    Counts only grow, so a key that was neither in the previous top-n nor
    updated in this batch cannot enter it: the new top-n is the top-n of the
    updated rows plus the previous top-n. Each batch touches only its
    updated keys, never the whole state, and computes them once.
    """

    latest = LatestSnapshot(path)

    def write(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        prev = latest.before(spark, batch_id)
        cand = updated.select(key, count)
        order = [F.desc(count), F.asc_nulls_first(key) if key_first_nulls else F.asc(key)]
        if prev is not None:
            # At most n rows are outdated counts, so the first 2 n rows hold the top n.
            cand = cand.unionByName(prev).orderBy(*order).limit(2 * n).groupBy(key).agg(F.max(count).alias(count))
        latest.store(cand.orderBy(*order).limit(n), batch_id)

    return write


def snapshot_writer(path: str, fn: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch function storing ``fn(batch)`` (or the batch) as the
    batch's snapshot."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(fn(df) if fn else df, path, batch_id)

    return write


def run_until_caught_up(
    df: DataFrame,
    checkpoint: str,
    output_mode: str = "update",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    fmt: str | None = None,
    path: str | None = None,
    partition_by: list[str] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop.

    Re-running with the same ``checkpoint`` resumes where the last run
    ended: no input is lost or counted twice.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt or "parquet")
        if path:
            writer = writer.option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    with state_on_disk(df.sparkSession):
        q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def run_periodically(
    df: DataFrame, checkpoint: str, foreach_batch: Callable[[DataFrame, int], None], every: str = "1 second",
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a continuously running query with a fixed trigger interval."""
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(foreach_batch)
        .trigger(processingTime=every)
        .start()
    )


def sink_console(df: DataFrame, n: int = 10, output_mode: str = "append") -> StreamingQuery:
    """Print the first ``n`` rows of every micro-batch."""
    return df.writeStream.outputMode(output_mode).format("console").option("numRows", n).start()


def sink_null(df: DataFrame, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Consume and discard (measures the pipeline without a sink cost)."""
    return run_until_caught_up(df, checkpoint, output_mode, fmt="noop")


def sink_files(
    df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", partition_by: list[str] | None = None
) -> StreamingQuery:
    """Exactly-once file sink (text, JSON, Parquet...) in append mode."""
    return run_until_caught_up(df, checkpoint, "append", fmt=fmt, path=path, partition_by=partition_by)


def fan_out(*writers: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """One foreachBatch function feeding several sinks from one micro-batch,
    computed once (persisted while the sinks run)."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for w in writers:
                w(df, batch_id)
        finally:
            df.unpersist()

    return write
