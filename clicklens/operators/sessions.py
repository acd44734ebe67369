"""Per-cookie sequences: sessions, query reformulations and site transitions.

Sessions are cut by inactivity gaps. A window over each cookie's whole history
would put a crawler into one task, so clicks are dealt out by cookie and span of
time. Nearly all sessions begin and end inside a span, and are complete in the
task that has it. Those that may go on beyond their span are put together from
slots of one gap length: no session ends inside a slot, so a cookie's sessions
follow from the first and last click of each of its slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from clicklens.config import shuffle_partitions
from clicklens.functions import columns as C
from clicklens.operators.clicklog import keep_where
from clicklens.operators.ordering import with_previous


SPAN = 48  # gaps; a day for half an hour


def session_starts(points: DataFrame, user: str, t: str, gap_seconds: int) -> DataFrame:
    """Add ``session_start``, the start of the session that a row's time ``t``
    belongs to, both in epoch seconds: a new session starts when the gap to the
    user's previous row exceeds ``gap_seconds`` (an equal gap stays in the
    session). Rows without a user are left out.
    """
    points = points.withColumn("_slot", F.floor(F.col(t) / gap_seconds))
    slots = points.groupBy(user, "_slot").agg(F.min(t).alias("_first"), F.max(t).alias("_last"))
    by_user = Window.partitionBy(user).orderBy("_slot")
    slots = _with_start(slots, by_user, "_first", "_last", gap_seconds).select(user, "_slot", "session_start")
    return points.join(slots, [user, "_slot"]).drop("_slot")


def _with_start(df: DataFrame, in_order: WindowSpec, first: str, last: str, gap_seconds: int) -> DataFrame:
    """Add the latest start of a session up to each row, which lasts from ``first`` to ``last``."""
    df = df.withColumn("_before", F.lag(last).over(in_order))
    starts = F.col("_before").isNull() | (F.col(first) - F.col("_before") > gap_seconds)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("session_start", F.max(F.when(starts, F.col(first))).over(so_far)).drop("_before")


def _valid_clicks(log: DataFrame) -> DataFrame:
    return log.where(
        F.col("user_id").isNotNull() & (F.col("user_id") != "") & C.is_hms("logtime")
    ).withColumn("_t", F.unix_seconds(C.event_time("log_day", "logtime")))


def click_sessions(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each cookie, cut by more than ``gap_seconds`` of
    inactivity: start, last event, records and distinct topics."""
    length = SPAN * gap_seconds
    span = F.floor(F.col("_t") / length)
    clicks = _valid_clicks(log).select(F.col("user_id").alias("_user"), "_t", "keywords", span.alias("_span"))
    # Clicks of an unknown day have no time. The results of both kinds of sessions start from this one
    # shuffle. Its tasks sort and group their clicks, so there are as many as configured, to keep each small.
    clicks = clicks.where(F.col("_span").isNotNull()).repartition(shuffle_partitions(log.sparkSession), "_user", "_span")
    in_span = Window.partitionBy("_user", "_span")
    clicks = _with_start(clicks, in_span.orderBy("_t"), "_t", "_t", gap_seconds)
    clicks = clicks.withColumn("_last_start", F.max("session_start").over(in_span)).withColumn("_end", F.max("_t").over(in_span))
    # Another span can only have clicks of the first session, if it starts within a gap
    # of the span's begin, and of the last one, if it ends within a gap of the span's end.
    begin = F.col("_span") * length
    goes_on = (F.col("session_start") - begin < gap_seconds) | (
        (F.col("session_start") == F.col("_last_start")) & (F.col("_end") >= begin + length - gap_seconds)
    )

    def figures(sessions: GroupedData, records: Column) -> DataFrame:
        return sessions.agg(F.max("_t").alias("_last"), records.alias("_n"), F.count_distinct("keywords").alias("distinct_topics")).select(
            F.col("_user").alias("user_id"),
            F.timestamp_seconds("session_start").alias("session_start"),
            F.timestamp_seconds("_last").alias("last_event"),
            F.col("_n").cast("long").alias("records"),
            "distinct_topics",
        )

    inside = clicks.where(~goes_on).groupBy("_user", "_span", "session_start")
    per_topic = clicks.where(goes_on).groupBy("_user", "_t", "keywords").agg(F.count(F.lit(1)).alias("_n"))
    longer = session_starts(per_topic, "_user", "_t", gap_seconds).groupBy("_user", "session_start")
    return figures(inside, F.count(F.lit(1))).unionByName(figures(longer, F.sum("_n")))


def session_length_quantiles(
    sessions: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of session length in seconds (rank error about
    1/accuracy of the number of sessions), from a mergeable sketch."""
    length = (F.unix_seconds("last_event") - F.unix_seconds("session_start")).cast("double")
    # Every merge of sketches may cost accuracy, so few tasks get the lengths, as many as their size asks for.
    qs = sessions.repartition("user_id", "session_start").agg(
        F.percentile_approx(length, list(quantiles), accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v").alias("l"))
    return qs.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.l").cast("double").alias("length_seconds")
    )


ORDER_IN_COOKIE = ["_t", "click_order", "keywords", "url"]


def query_reformulations(log: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Transitions between consecutive different queries of one cookie that
    are at most ``within_seconds`` apart, counted per (from, to) pair."""
    clicks = _valid_clicks(log).where(F.col("keywords").isNotNull()).select(
        "user_id", "_t", "click_order", "keywords", "url"
    )
    seq = with_previous(clicks, ["user_id"], ORDER_IN_COOKIE, ["keywords", "_t"])
    return (
        seq.where(
            F.col("prev_keywords").isNotNull()
            & (F.col("prev_keywords") != F.col("keywords"))
            & ((F.col("_t") - F.col("prev__t")) <= within_seconds)
        )
        .groupBy(F.col("prev_keywords").alias("from_topic"), F.col("keywords").alias("to_topic"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def host_transitions(log: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, w) of cookies moving from one host to a
    different one on consecutive clicks."""
    hosts = _valid_clicks(log).withColumn("host", C.url_host("url"))
    clicks = keep_where(
        hosts,
        F.col("host").isNotNull() & (F.col("host") != ""),
        ["user_id", "_t", "click_order", "keywords", "url", "host"],
    )
    seq = with_previous(clicks, ["user_id"], ORDER_IN_COOKIE, ["host"])
    return (
        seq.where(F.col("prev_host").isNotNull() & (F.col("prev_host") != F.col("host")))
        .groupBy(F.col("prev_host").alias("src"), F.col("host").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
