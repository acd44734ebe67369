"""Live click-log jobs on Structured Streaming.

Every job reads collector lines as a stream with a declared schema, keeps its
progress and state in a checkpoint folder, and writes a result table that a
restart continues exactly where it stopped. Results equal the same
computation done at once over all input, whatever the micro-batch sizes.

Each (collector, file, line number) counts once: redelivered lines are
dropped by a streaming de-duplication on that identity. By default its state
keeps every identity seen (exact); ``redelivery_window`` bounds the state by
arrival time instead, for deployments where redeliveries arrive within a
known delay.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions import columns as C
from clicklens.operators.clicklog import parse_click_log
from clicklens.operators.keys import salted_row_key
from clicklens.sources.batches import Batches
from clicklens.sources.schemas import of_columns
from clicklens.streaming import sinks
from clicklens.streaming.operators import seconds_of

LINE_ID = ["collector", "file_name", "line_no"]


def unique_lines(lines: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """Lines with each identity once (state exact, or bounded by arrival time)."""
    if redelivery_window:
        return lines.withWatermark("received_at", redelivery_window).dropDuplicatesWithinWatermark(LINE_ID)
    return lines.dropDuplicates(LINE_ID)


def unique_clicks(lines: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """Accepted click records of a line stream, each line identity once."""
    accepted, _ = parse_click_log(lines)
    return unique_lines(accepted, redelivery_window)


def live_top_topics(lines: DataFrame, out: str, checkpoint: str, n: int = 10, redelivery_window=None) -> DataFrame:
    """Keep the ``n`` most viewed topics up to date; returns the current top."""
    counts = unique_clicks(lines, redelivery_window).groupBy("keywords").agg(F.count(F.lit(1)).alias("rank"))
    sinks.run_until_caught_up(counts, checkpoint, "update", sinks.top_k_merge_writer(out, "keywords", "rank", n))
    return sinks.read_snapshot(lines.sparkSession, out, counts.schema)


def live_busiest_periods(lines: DataFrame, out: str, checkpoint: str, n: int = 5, redelivery_window=None) -> DataFrame:
    """Keep the ``n`` busiest minutes of the day up to date."""
    counts = (
        unique_clicks(lines, redelivery_window)
        .select(C.prefix("logtime", 5).alias("period"))
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("counter"))
    )
    sinks.run_until_caught_up(counts, checkpoint, "update", sinks.top_k_merge_writer(out, "period", "counter", n))
    return sinks.read_snapshot(lines.sparkSession, out, counts.schema)


def live_distinct_topics(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep the exact number of distinct topics up to date. The state has one entry
    per topic seen, none per line: a redelivered line brings no new topic."""
    accepted, _ = parse_click_log(lines)
    distinct = (
        accepted.dropDuplicates(["keywords"])
        .groupBy()
        .agg(F.count(F.lit(1)).alias("distinct_topics"))
    )
    sinks.run_until_caught_up(distinct, checkpoint, "update", sinks.snapshot_writer(out))
    return sinks.read_snapshot(lines.sparkSession, out, distinct.schema)


def approx_live_distinct_topics(lines: DataFrame, out: str, checkpoint: str, rsd: float = 0.01) -> DataFrame:
    """Distinct topics estimated by a HyperLogLog++ sketch: the state is one
    fixed-size sketch, and redeliveries cannot change it."""
    accepted, _ = parse_click_log(lines)
    est = accepted.groupBy().agg(F.approx_count_distinct("keywords", rsd).cast("double").alias("estimate"))
    sinks.run_until_caught_up(est, checkpoint, "update", sinks.snapshot_writer(out))
    return sinks.read_snapshot(lines.sparkSession, out, est.schema)


def _dashboard_writer(path: str, topics: int, periods: int):
    latest = sinks.LatestSnapshot(path)

    def write(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        prev = latest.before(spark, batch_id)
        cand = updated.select("metric", "item", "figure")
        if prev is not None:  # figures only grow
            cand = cand.unionByName(prev).groupBy("metric", "item").agg(F.max("figure").alias("figure"))
        cand = cand.persist()
        top = cand.where(F.col("metric") == "top_topic").orderBy(F.desc("figure"), F.asc("item")).limit(topics)
        busy = cand.where(F.col("metric") == "busy_period").orderBy(F.desc("figure"), F.asc("item")).limit(periods)
        distinct = cand.where(F.col("metric") == "distinct_topics")
        latest.store(top.unionByName(busy).unionByName(distinct), batch_id)
        cand.unpersist()

    return write


def live_click_dashboard(
    lines: DataFrame, out: str, checkpoint: str, topics: int = 10, periods: int = 5, redelivery_window=None
) -> DataFrame:
    """One streaming query maintaining the top topics, the number of
    distinct topics and the busiest minutes.

    The clicks feed one aggregation over (metric, item): a count per topic,
    a count per minute, and a count of first sightings of topics (after a
    second de-duplication on the topic). Update mode hands each batch only
    the changed figures, which are merged with the previous snapshot.
    """
    clicks = unique_clicks(lines, redelivery_window)
    counted = lambda metric, item: F.struct(F.lit(metric).alias("metric"), item.alias("item"))
    per_click = clicks.select(
        F.explode(F.array(counted("top_topic", F.col("keywords")), counted("busy_period", C.prefix("logtime", 5)))).alias("c")
    ).select("c.*")
    first_seen = clicks.dropDuplicates(["keywords"]).select(
        F.lit("distinct_topics").alias("metric"), F.lit(None).cast("string").alias("item")
    )
    figures = (
        per_click.unionByName(first_seen)
        .groupBy("metric", "item")
        .agg(F.count(F.lit(1)).alias("figure"))
    )
    sinks.run_until_caught_up(figures, checkpoint, "update", _dashboard_writer(out, topics, periods))
    return sinks.read_snapshot(lines.sparkSession, out, figures.schema)


# ---- de-duplication keeping the first delivery --------------------------------

def earliest_deliveries(batch: DataFrame) -> DataFrame:
    """For each line identity the delivery with the smallest received_at (whole rows)."""
    rest = [c for c in batch.columns if c not in LINE_ID and c != "received_at"]
    best = F.min(F.struct("received_at", *rest)).alias("_d")
    return batch.groupBy(*LINE_ID).agg(best).select(*LINE_ID, "_d.received_at", *[f"_d.{c}" for c in rest]).select(*batch.columns)


def of_same_files(landed: DataFrame, first: str | None, last: str | None) -> DataFrame:
    """The landed rows that a batch with collector files from ``first`` to ``last``
    may deliver again. Collectors name files by day, so a scan passes over most of
    what landed long before."""
    return landed.where(F.col("file_name").between(F.lit(first), F.lit(last)) | F.col("file_name").isNull())


def first_delivery_writer(path: str, partition_by: list[str] | None = None, redelivery_window: str | None = None):
    """foreachBatch function landing the lines that no earlier batch has landed,
    and those that were landed with a later arrival.

    What has landed is the only memory, so a line is kept however late it
    arrives and no state grows beside the table. ``redelivery_window`` (as
    "2 days") keeps the comparison to lines that arrived at most that long
    before the batch; a line delivered again after that lands twice, and
    readers still see its first delivery only."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new = earliest_deliveries(batch)
        landed = Batches(batch.sparkSession, path).read(sinks.ROWS, batch.schema, before=batch_id)
        if landed is not None:
            if redelivery_window:
                since = batch.agg(F.min("received_at") - F.expr(f"INTERVAL {redelivery_window}")).first()[0]
                landed = landed.where(F.col("received_at") >= F.lit(since))
            new = new.persist()
            landed = of_same_files(landed, *new.agg(F.min("file_name"), F.max("file_name")).first())
            same = reduce(and_, [F.col(f"n.{c}").eqNullSafe(F.col(f"l.{c}")) for c in LINE_ID])
            known = same & (F.col("l.received_at") <= F.col("n.received_at"))
            unknown = new.alias("n").join(landed.select(*LINE_ID, "received_at").alias("l"), known, "left_anti")
            sinks.write_batch(unknown, path, batch_id, partition_by)
            new.unpersist()
        else:
            sinks.write_batch(new, path, batch_id, partition_by)

    return write


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The first delivery of each landed line (empty when nothing has landed yet)."""
    landed = Batches(spark, path).read(sinks.ROWS, schema)
    if landed is None:
        return spark.createDataFrame([], schema)
    return earliest_deliveries(landed.select(*schema.fieldNames()))


def dedupe_redelivered_lines(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Land collector lines and return each once, as its earliest delivery."""
    sinks.run_until_caught_up(lines, checkpoint, "append", first_delivery_writer(out))
    return read_landed(lines.sparkSession, out, lines.schema)


def stream_lines_to_files(lines: DataFrame, out: str, rejects: str, checkpoint: str) -> DataFrame:
    """Land parsed click records as Parquet partitioned by log date, and
    malformed lines with their reason in a reject folder, each line once as
    its first delivery, exactly once across restarts."""
    accepted, rejected = parse_click_log(lines)
    sinks.run_until_caught_up(accepted, f"{checkpoint}/accepted", "append", first_delivery_writer(out, ["log_date"]))
    sinks.run_until_caught_up(rejected, f"{checkpoint}/rejected", "append", first_delivery_writer(rejects))
    return read_landed(lines.sparkSession, out, accepted.schema)


# ---- windows and per-key state ------------------------------------------------

ARRIVALS = of_columns("window_start timestamp, window_end timestamp, lines long")


def windowed_click_counts(
    lines: DataFrame, out: str, checkpoint: str, length: str = "30 seconds", slide: str = "20 seconds",
    start: str = "10 seconds",
) -> DataFrame:
    """Lines received per sliding window of arrival time; window ends fall on
    multiples of ``slide`` (``start`` = (-length) mod slide).

    Each micro-batch adds its own counts, and a window that is spread over several
    has their sum. So nothing is carried over, and every line counts, however far
    its collector lags."""
    per_window = lambda df: (
        df.groupBy(F.window("received_at", length, slide, start).alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines")
    )
    sinks.run_until_caught_up(lines.select("received_at"), checkpoint, "append", sinks.snapshot_writer(out, per_window))
    parts = Batches(lines.sparkSession, out).read(sinks.ROWS, ARRIVALS)
    if parts is None:
        return lines.sparkSession.createDataFrame([], ARRIVALS)
    return parts.groupBy("window_start", "window_end").agg(F.sum("lines").alias("lines"))


def windowed_topic_counts(
    lines: DataFrame, out: str, checkpoint: str, length: str = "1 hour", slide: str = "10 minutes",
    late: str | None = None, redelivery_window=None,
) -> DataFrame:
    """Clicks per topic in sliding event-time windows. The state counts each click
    once, in a pane that overlapping windows share; windows are sums of panes.
    Without ``late`` no click is ever dropped (state grows with panes x topics);
    with it the watermark bounds the state and drops clicks later than that."""
    clicks = unique_clicks(lines, redelivery_window)
    if late:
        clicks = clicks.withWatermark("event_time", late)
    size, step = seconds_of(length), seconds_of(slide)
    pane = math.gcd(size, step)
    counts = (
        clicks.groupBy(F.window("event_time", f"{pane} seconds").alias("w"), "keywords")
        .agg(F.count(F.lit(1)).alias("clicks"))
        .select(F.unix_seconds("w.start").alias("pane_s"), "keywords", "clicks")
    )
    sinks.run_until_caught_up(counts, checkpoint, "update", sinks.update_log_writer(out))
    # A topic has few panes, however many clicks, so all of its windows are summed where its panes are read.
    panes = sinks.read_update_log(lines.sparkSession, out, ["pane_s", "keywords"], counts.schema, together=["keywords"])
    # The windows that hold a pane start at multiples of the slide, from the first that reaches its end.
    starts = F.sequence(F.ceil((F.col("pane_s") + pane - size) / step) * step, F.floor(F.col("pane_s") / step) * step, F.lit(step).cast("long"))
    windows = panes.select(F.explode(starts).alias("start_s"), "keywords", "clicks").groupBy("start_s", "keywords").agg(F.sum("clicks").alias("clicks"))
    return windows.select(
        F.timestamp_seconds("start_s").alias("window_start"), F.timestamp_seconds(F.col("start_s") + size).alias("window_end"), "keywords", "clicks"
    )


def late_click_windows(
    lines: DataFrame, out: str, checkpoint: str, length: str = "10 minutes", late: str = "10 minutes"
) -> DataFrame:
    """Event-time click counts per tumbling window, emitted once the
    watermark closes the window (append mode, exactly-once file sink);
    clicks arriving later than ``late`` behind the newest click are dropped."""
    accepted, _ = parse_click_log(lines)
    counts = (
        accepted.withWatermark("event_time", late)
        .dropDuplicatesWithinWatermark(LINE_ID)
        .groupBy(F.window("event_time", length).alias("w"))
        .agg(F.count(F.lit(1)).alias("clicks"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "clicks")
    )
    sinks.sink_files(counts, out, checkpoint)
    return lines.sparkSession.read.schema(
        "window_start timestamp, window_end timestamp, clicks bigint"
    ).parquet(out)


def cookie_running_totals(lines: DataFrame, out: str, checkpoint: str, redelivery_window=None) -> DataFrame:
    """Per-cookie clicks so far and first and last click time, carried
    across micro-batches in the state store."""
    totals = unique_clicks(lines, redelivery_window).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min("event_time").alias("first_click"),
        F.max("event_time").alias("last_click"),
    )
    sinks.run_until_caught_up(totals, checkpoint, "update", sinks.update_log_writer(out))
    return sinks.read_update_log(lines.sparkSession, out, ["user_id"], totals.schema).select(
        "user_id", "clicks", "first_click", "last_click"
    )


SECOND_WORDS = of_columns("batch_time timestamp, word string, count long")


def batch_word_counts(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Word counts of each one-second batch of arriving lines (split on a
    single space, empty pieces dropped), not running totals.

    Each micro-batch adds its own counts, and a second that is spread over
    several has their sum. So nothing is carried over, and no line is too late."""
    words = lines.select(
        F.date_trunc("second", "received_at").alias("batch_time"),
        F.explode(F.filter(F.split("value", " ", -1), lambda w: w != "")).alias("word"),
    )
    per_second = lambda df: df.groupBy("batch_time", "word").agg(F.count(F.lit(1)).alias("count"))
    sinks.run_until_caught_up(words, checkpoint, "append", sinks.snapshot_writer(out, per_second))
    parts = Batches(lines.sparkSession, out).read(sinks.ROWS, SECOND_WORDS)
    if parts is None:
        return lines.sparkSession.createDataFrame([], SECOND_WORDS)
    return parts.groupBy("batch_time", "word").agg(F.sum("count").alias("count"))


def per_batch_word_counts(out: str, sep: str = " "):
    """foreachBatch function writing each micro-batch's own word counts
    (nothing carried over) as that batch's partition of ``out``."""

    def write(df: DataFrame, batch_id: int) -> None:
        counts = (
            df.select(F.explode(F.filter(F.split("value", sep, -1), lambda w: w != "")).alias("word"))
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("count"))
        )
        sinks.write_batch(counts, out, batch_id)

    return write


# ---- sessions across micro-batches ----------------------------------------------

SESSIONS = of_columns("user_id string, start_s long, end_s long, clicks long, live boolean, previous_end_s long")
CLOCK = of_columns("newest_s long")


def _cookie_clicks(lines: DataFrame, redelivery_window: str | None) -> DataFrame:
    return unique_clicks(lines, redelivery_window).where(F.col("user_id") != "").select("user_id", F.unix_seconds("event_time").alias("second"))


def current_sessions(changes: DataFrame) -> DataFrame:
    """The sessions that a log of changes (``SESSIONS`` with their batch) leaves:
    the newest row of each, unless it is gone."""
    newest = F.max(F.struct(sinks.BATCH, "end_s", "clicks", "live")).alias("s")
    return changes.groupBy("user_id", "start_s").agg(newest).where("s.live").select("user_id", "start_s", "s.end_s", "s.clicks")


def click_spans(clicks: DataFrame, gap: int) -> DataFrame:
    """The clicks (user_id, second) of each cookie as (start_s, end_s, clicks), one row
    for each slot of time. Clicks of a slot are at most ``gap`` seconds apart, so they are
    in one session anyway, and the rows of a crawler are few however often it clicks."""
    return clicks.groupBy("user_id", F.floor(F.col("second") / (gap + 1)).alias("slot")).agg(
        F.min("second").alias("start_s"), F.max("second").alias("end_s"), F.count(F.lit(1)).alias("clicks")).drop("slot")


def session_changes(clicks: DataFrame, before: DataFrame | None, gap: int) -> DataFrame:
    """The sessions that the ``clicks`` (user_id, second) of a micro-batch begin,
    prolong or join to another, cut by more than ``gap`` seconds of inactivity. One
    that is gone comes with ``live`` false; ``previous_end_s`` is where it ended before.

    ``before`` is the log of earlier changes. Only sessions near the clicks' time
    are read from it.
    """
    points = click_spans(clicks, gap).withColumn("new", F.lit(True))
    if before is not None:
        first, last = clicks.agg(F.min("second"), F.max("second")).first()
        # A session's end only grows, so this keeps or drops all that matters of it.
        near = before.where((F.col("end_s") >= F.lit(first) - gap) & (F.col("start_s") <= F.lit(last) + gap))
        points = points.unionByName(current_sessions(near).withColumn("new", F.lit(False)))
    order = Window.partitionBy("user_id").orderBy("start_s")
    reached = F.max("end_s").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = points.withColumn("begins", F.when(F.col("start_s") - reached <= gap, 0).otherwise(1))
    old = F.when(~F.col("new"), F.struct("start_s", "end_s", "clicks"))
    joined = starts.withColumn("session", F.sum("begins").over(order)).groupBy("user_id", "session").agg(
        F.min("start_s").alias("first"), F.max("end_s").alias("last"), F.sum("clicks").alias("n"), F.max("new").alias("changed"), F.collect_list(old).alias("old")).where("changed")
    row = "named_struct('start_s', {}, 'end_s', {}, 'clicks', {}, 'live', {}, 'previous_end_s', {})"
    kept = row.format("first", "last", "n", "true", "get(filter(old, o -> o.start_s = first), 0).end_s")
    gone = row.format("o.start_s", "o.end_s", "o.clicks", "false", "o.end_s")
    rows = F.expr(f"explode(concat(array({kept}), transform(filter(old, o -> o.start_s > first), o -> {gone})))")
    return joined.select("user_id", rows.alias("r")).select("user_id", "r.*")


def session_writer(path: str, gap: int, tables: Callable[[Batches, DataFrame, int], dict[str, DataFrame]]):
    """foreachBatch function for clicks (user_id, second) that logs how they change
    the sessions, together with the ``tables`` made from these changes. The log is
    the state: it becomes visible with the whole batch, and a restart goes on from it."""

    def write(clicks: DataFrame, batch_id: int) -> None:
        store = Batches(clicks.sparkSession, path)
        clicks = clicks.persist()
        if not clicks.isEmpty():
            changes = session_changes(clicks, store.read(sinks.ROWS, SESSIONS, before=batch_id), gap).persist()
            store.write(batch_id, rows=changes, **tables(store, changes, batch_id))
            changes.unpersist()
        clicks.unpersist()

    return write


def _open_and_closed(gap: int):
    """Emits sessions as they close. ``open`` holds the sessions that a click could
    still prolong, with the time of the newest click; those that it leaves behind
    by more than ``gap`` move to ``closed`` in that batch, also without new clicks
    of their cookie."""

    def tables(store: Batches, changes: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        before, clock = store.read("open", SESSIONS, before=batch_id, last=True), store.read("clock", CLOCK, before=batch_id, last=True)
        times = [changes.agg(F.max("end_s")).first()[0], clock.first().newest_s if clock is not None else None]
        newest = max(t for t in times if t is not None)
        current = changes.where("live")
        if before is not None:
            current = current.unionByName(before.drop(sinks.BATCH).join(changes.select("user_id", "start_s"), ["user_id", "start_s"], "left_anti"))
        closed = F.col("end_s") + gap < newest
        return {"open": current.where(~closed), "closed": current.where(closed), "clock": store.spark.createDataFrame([(newest,)], CLOCK)}

    return tables


def _session_rows(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "user_id",
        F.timestamp_seconds("start_s").alias("session_start"),
        F.timestamp_seconds("end_s").alias("last_event"),
        "clicks",
    )


def closed_sessions(spark: SparkSession, out: str) -> DataFrame:
    """Sessions as emitted when they closed. One that a late click prolonged or
    joined after that is emitted again with its new bounds."""
    closed = Batches(spark, out).read("closed", SESSIONS)
    return _session_rows(closed if closed is not None else spark.createDataFrame([], SESSIONS))


def live_click_sessions(
    lines: DataFrame, out: str, checkpoint: str, gap_seconds: int = 1800, redelivery_window=None
) -> DataFrame:
    """Sessions per cookie across micro-batches. A late click that closes a gap
    merges sessions: the merged-away session is retracted in the result log.

    Each batch logs only the sessions that changed, and emits those that have
    closed (see ``closed_sessions``). The result view is the newest row per
    (cookie, session start) that is still live.
    """
    writer = session_writer(out, gap_seconds, _open_and_closed(gap_seconds))
    sinks.run_until_caught_up(_cookie_clicks(lines, redelivery_window), checkpoint, "append", writer)
    changes = Batches(lines.sparkSession, out).read(sinks.ROWS, SESSIONS)
    return _session_rows(current_sessions(changes) if changes is not None else lines.sparkSession.createDataFrame([], SESSIONS))


LENGTHS = of_columns("length_s long, sessions long")


def _length_summary(quantiles: list[float]):
    """Keeps quantiles of session length.

    The summary holds how many sessions have each length, so a session that a
    late click prolongs or joins to another is taken out again, without error.
    It grows with the number of different lengths, not of sessions."""

    def tables(store: Batches, changes: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        entry = lambda end, n: F.struct((F.col(end) - F.col("start_s")).alias("length_s"), F.lit(n).cast("long").alias("sessions"))
        out_of = F.when(F.col("previous_end_s").isNotNull(), entry("previous_end_s", -1))
        steps = changes.select(F.explode(F.array(out_of, F.when(F.col("live"), entry("end_s", 1)))).alias("e")).where("e IS NOT NULL").select("e.*")
        before = store.read("lengths", LENGTHS, before=batch_id, last=True)
        if before is not None:
            steps = steps.unionByName(before.drop(sinks.BATCH))
        lengths = steps.groupBy("length_s").agg(F.sum("sessions").alias("sessions")).where("sessions != 0")
        return {"lengths": lengths, "quantiles": length_quantiles(lengths, quantiles)}

    return tables


def length_quantiles(lengths: DataFrame, quantiles: list[float]) -> DataFrame:
    """(q, length_seconds): the smallest length that at least a share ``q`` of
    the sessions do not exceed, from (length_s, sessions)."""
    upto = F.sum("sessions").over(Window.orderBy("length_s"))  # one row for each length
    ranked = lengths.select("length_s", upto.alias("upto"), F.sum("sessions").over(Window.partitionBy()).alias("n"))
    wanted = ranked.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in quantiles])))
    return wanted.where(F.col("upto") >= F.col("q") * F.col("n")).groupBy("q").agg(F.min("length_s").cast("double").alias("length_seconds"))


def live_session_lengths(
    lines: DataFrame, out: str, checkpoint: str, quantiles: list[float], gap_seconds: int = 1800, redelivery_window=None
) -> DataFrame:
    """Quantiles of the length of all sessions so far, open ones included, kept
    up to date with every micro-batch. Empty without sessions."""
    writer = session_writer(out, gap_seconds, _length_summary(quantiles))
    sinks.run_until_caught_up(_cookie_clicks(lines, redelivery_window), checkpoint, "append", writer)
    found = Batches(lines.sparkSession, out).read("quantiles", of_columns("q double, length_seconds double"), last=True)
    return found.drop(sinks.BATCH) if found is not None else lines.sparkSession.createDataFrame([], "q double, length_seconds double")



# ---- collection into the wide-column click store ---------------------------------

CLICK_QUALIFIERS = ["logtime", "user_id", "keywords", "url_rank", "click_order", "url", "event_time"]


def click_cells(keyed: DataFrame, family: str = "info") -> DataFrame:
    """Put mutations of accepted, keyed click records under one family."""
    entries = F.array(
        *[F.struct(F.lit(q).alias("qualifier"), F.col(q).cast("string").alias("value")) for q in CLICK_QUALIFIERS]
    )
    return keyed.select(
        "row_key",
        F.unix_micros("received_at").alias("version"),
        F.explode(entries).alias("e"),
    ).select(
        "row_key",
        F.lit(family).alias("family"),
        F.col("e.qualifier").alias("qualifier"),
        "version",
        F.lit("put").alias("op"),
        F.col("e.value").alias("value"),
    )


def click_store_rows(cells: DataFrame) -> DataFrame:
    """The click store as typed rows: the newest value of every cell,
    pivoted back to columns."""
    v = {q: F.max(F.when(F.col("qualifier") == q, F.struct("version", "value")))["value"] for q in CLICK_QUALIFIERS}
    return cells.groupBy("row_key").agg(*[v[q].alias(q) for q in CLICK_QUALIFIERS]).select(
        "row_key",
        "logtime",
        "user_id",
        "keywords",
        F.col("url_rank").cast("int"),
        F.col("click_order").cast("int"),
        "url",
        F.col("event_time").cast("timestamp"),
    )


def collect_click_logs(collectors: list[DataFrame], store: str, rejects: str, checkpoint: str) -> DataFrame:
    """Merge the collectors' line streams, validate and parse the lines, key
    each click with its salted row key and upsert it as cells of family
    ``info``; malformed lines go to the reject folder with their reason.

    Cells are appended per micro-batch, each complete or not at all. Redeliveries share a row key, so the upsert collapses them
    without any de-duplication state, and re-running or restarting leaves
    the same store.
    """
    lines = collectors[0]
    for other in collectors[1:]:
        lines = lines.unionByName(other)
    accepted, rejected = parse_click_log(lines, keep_value=True)
    cells = click_cells(salted_row_key(accepted))
    sinks.run_until_caught_up(cells, f"{checkpoint}/cells", "append", sinks.update_log_writer(store))
    sinks.sink_files(rejected, rejects, f"{checkpoint}/rejects")
    stored = Batches(lines.sparkSession, store).read(sinks.ROWS, cells.schema)
    return click_store_rows(stored if stored is not None else lines.sparkSession.createDataFrame([], cells.schema))
