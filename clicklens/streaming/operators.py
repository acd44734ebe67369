"""Streaming building blocks: per-batch transforms, keyed state, windows and
sessions, and sinks that store events or objects.

Windows take an explicit time column. For arrival-time semantics stamp rows
with ``current_timestamp()`` (the micro-batch time) or use the time a
collector received them; for event time pass the event column and an optional
``late`` delay, which becomes the watermark.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from clicklens.functions.columns import join_fields
from clicklens.streaming import sinks


def stream_transform(df: DataFrame, fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A stateless transform of every micro-batch (row-wise operators apply
    to the stream directly)."""
    return fn(df)


def per_batch(fn: Callable[[DataFrame], DataFrame], out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function storing ``fn(batch)`` as the batch's own
    result: aggregates of one micro-batch, nothing carried over."""
    return sinks.snapshot_writer(out, fn)


def update_state_by_key(
    df: DataFrame,
    keys: list[str],
    update: Callable[[list, object], object | None],
    value: str,
    state_type: T.DataType,
    output_name: str = "state",
) -> DataFrame:
    """Keyed state across micro-batches: ``update(values, old_state)``
    returns the new state (``old_state`` is None the first time); returning
    None removes the key. The output lists each updated key with its state."""
    key_fields = [df.schema[k] for k in keys]
    out_schema = T.StructType(key_fields + [T.StructField(output_name, state_type)])
    state_schema = T.StructType([T.StructField("s", state_type)])

    def fn(key, pdfs, state):
        values = []
        for pdf in pdfs:
            values.extend(pdf[value].tolist())
        old = state.get[0] if state.exists else None
        new = update(values, old)
        if new is None:
            if state.exists:
                state.remove()
            return
        state.update((new,))
        yield pd.DataFrame([list(key) + [new]], columns=[f.name for f in out_schema.fields])

    return df.groupBy(*keys).applyInPandasWithState(
        fn, out_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )


def seconds_of(duration: str) -> int:
    n, unit = duration.split()
    mult = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600, "day": 86400, "days": 86400}
    return int(n) * mult[unit]


def window_start_offset(length: str, slide: str) -> str:
    """Offset that makes window *ends* fall on multiples of ``slide``:
    (-length) mod slide."""
    return f"{(-seconds_of(length)) % seconds_of(slide)} seconds"


def stream_window(df: DataFrame, time_col: str, length: str, slide: str | None = None, late: str | None = None) -> DataFrame:
    """Add ``window`` (start, end): windows of ``length`` every ``slide``
    (tumbling when equal or omitted) whose ends fall on slide multiples."""
    slide = slide or length
    src = df.withWatermark(time_col, late) if late else df
    return src.withColumn("window", F.window(time_col, length, slide, window_start_offset(length, slide)))


def window_count(df: DataFrame, time_col: str, length: str, slide: str | None = None, late: str | None = None) -> DataFrame:
    """Rows per window."""
    return (
        stream_window(df, time_col, length, slide, late)
        .groupBy("window")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def window_reduce(
    df: DataFrame,
    time_col: str,
    keys: list[str],
    value: str,
    length: str,
    slide: str,
    incremental: bool = False,
    late: str | None = None,
) -> DataFrame:
    """Sum of ``value`` per key and sliding window.

    ``incremental`` first sums panes of gcd(length, slide) and then adds the
    panes of each window, so a row is aggregated once instead of once per
    overlapping window; both forms give the same sums.
    """
    L, S = seconds_of(length), seconds_of(slide)
    src = df.withWatermark(time_col, late) if late else df
    offset = window_start_offset(length, slide)
    if not incremental:
        return (
            src.groupBy(F.window(time_col, length, slide, offset).alias("window"), *keys)
            .agg(F.sum(value).alias(value))
        )
    pane = math.gcd(L, S)
    panes = src.groupBy(F.window(time_col, f"{pane} seconds").alias("p"), *keys).agg(F.sum(value).alias("_v"))
    # A pane [p, p + pane) lies in the windows [e - L, e) with e a multiple
    # of the slide and p < e <= p + L.
    p_start = F.unix_seconds("p.start")
    first_end = (F.floor(p_start / S) + 1) * S
    ends = F.sequence(first_end, p_start + L, F.lit(S))
    per_window = panes.select(*keys, "_v", F.explode(ends).alias("_end"))
    return per_window.groupBy(
        F.struct(F.timestamp_seconds(F.col("_end") - L).alias("start"), F.timestamp_seconds("_end").alias("end")).alias("window"),
        *keys,
    ).agg(F.sum("_v").alias(value))


def track_sessions(df: DataFrame, user: str, time_col: str, gap: str = "30 minutes", late: str | None = None) -> DataFrame:
    """Sessions per user closed by ``gap`` of inactivity (Spark merges
    events exactly one gap apart into one session)."""
    src = df.withWatermark(time_col, late) if late else df
    return src.groupBy(user, F.session_window(time_col, gap).alias("session")).agg(
        F.count(F.lit(1)).alias("events"),
        F.min(time_col).alias("first_event"),
        F.max(time_col).alias("last_event"),
    )


def sink_foreach_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append"):
    """Run a user action on every micro-batch."""
    return sinks.run_until_caught_up(df, checkpoint, output_mode, fn)


def sink_cells(events: DataFrame, cells_path: str, checkpoint: str, to_cells: Callable[[DataFrame], DataFrame]):
    """Store events as cell mutations; a batch is written whole into its own
    partition (replays rewrite it), so an event is released only once stored."""
    return sinks.run_until_caught_up(to_cells(events), checkpoint, "append", sinks.update_log_writer(cells_path))


def sink_text_files(df: DataFrame, path: str, checkpoint: str, value: Column | None = None):
    """Land one text line per row (``value``, or the row as tab-separated text)."""
    line = value if value is not None else join_fields("\t", *df.columns)
    return sinks.sink_files(df.select(line.alias("value")), path, checkpoint, fmt="text")


def sink_object_files(df: DataFrame, path: str, checkpoint: str):
    """Land typed records (Parquet keeps the schema)."""
    return sinks.sink_files(df, path, checkpoint, fmt="parquet")


def sink_hadoop_files(df: DataFrame, path: str, checkpoint: str, output_format: str, key_class: str, value_class: str):
    """Land (key, value) text pairs through a Hadoop output format, one folder per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.select(F.col(batch.columns[0]).cast("string"), F.to_json(F.struct(*batch.columns))).rdd.map(tuple)
        pairs.saveAsNewAPIHadoopFile(f"{path}/batch={batch_id}", output_format, key_class, value_class)

    return sinks.run_until_caught_up(df, checkpoint, "append", write)


def persist_batch(fn: Callable[[DataFrame, int], None], level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Wrap a foreachBatch function so the batch is computed once and kept
    while ``fn`` uses it several times."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(level)
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return write
