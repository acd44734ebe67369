"""Click-log analytics: parsing raw collector lines and the log reports.

Every report is a declarative DataFrame plan. Aggregations are hash
aggregates with a partial (map-side) step, so a hot key such as a crawler
cookie is combined inside each task before the shuffle; top-k cuts are
planned as ``TakeOrderedAndProject`` (global) or a ``WindowGroupLimit``
(per group), both of which keep only k rows per task before merging.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import columns as C
from clicklens.sources.keyed import read_keys, write_keyed

# Reasons a raw line is set aside, in the order they are checked.
REJECT_REASONS = (
    "field_count",
    "bad_logtime",
    "bad_keywords",
    "bad_url_rank",
    "bad_click_order",
    "empty_url",
)

ACCEPTED_COLUMNS = [
    "collector",
    "file_name",
    "line_no",
    "received_at",
    "logtime",
    "user_id",
    "keywords",
    "url_rank",
    "click_order",
    "url",
    "log_date",
    "event_time",
]

KEY = "user_time_key"


def strip_cr(value) -> Column:
    """The line without one trailing carriage return."""
    v = C.col_(value)
    return F.when(v.endswith("\r"), v.substr(F.lit(1), F.length(v) - 1)).otherwise(v)


def _int_field(c: Column) -> Column:
    return F.when(c.rlike(C.INT_PATTERN), c.try_cast("int"))


def _reason(n_fields: Column, hms_ok: Column, keywords: Column, url_rank: Column, click_order: Column, url: Column) -> Column:
    return (
        F.when(n_fields != 6, F.lit("field_count"))
        .when(~hms_ok, F.lit("bad_logtime"))
        .when(~(keywords.startswith("[") & keywords.endswith("]")), F.lit("bad_keywords"))
        .when(url_rank.isNull(), F.lit("bad_url_rank"))
        .when(click_order.isNull(), F.lit("bad_click_order"))
        .when(url == F.lit(""), F.lit("empty_url"))
    )


def click_fields(value) -> list[Column]:
    """The six typed click fields of a line plus ``reject_reason`` (null when
    the line is well-formed). Checks, in order: exactly six tab-separated
    fields; a strict HH:mm:ss time; bracketed keywords; decimal int rank and
    click order; a non-empty URL."""
    parts = F.split(strip_cr(value), "\t", -1)
    logtime, user_id, keywords = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    rank_s, order_s, url = F.get(parts, 3), F.get(parts, 4), F.get(parts, 5)
    url_rank, click_order = _int_field(rank_s), _int_field(order_s)
    reason = _reason(F.size(parts), C.is_hms(logtime), keywords, url_rank, click_order, url)
    return [
        logtime.alias("logtime"),
        user_id.alias("user_id"),
        keywords.alias("keywords"),
        url_rank.alias("url_rank"),
        click_order.alias("click_order"),
        url.alias("url"),
        reason.alias("reject_reason"),
    ]


def log_date_of(file_name) -> Column:
    """Date of the eight-digit ``yyyyMMdd`` directory in a rolled file's path."""
    digits = F.regexp_extract(C.col_(file_name), r"/([0-9]{8})/", 1)
    return F.when(digits != "", F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))


LINE_COLUMNS = ["collector", "file_name", "line_no", "received_at", "value"]


def _parsed(lines: DataFrame) -> DataFrame:
    """Parse in stages, each expensive expression once per line: the split,
    then the fields and the time-of-day check, then the reason. Spark keeps
    a stage apart instead of inlining a costly expression twice."""
    split = lines.select(*LINE_COLUMNS, F.split(strip_cr(F.col("value")), "\t", -1).alias("_parts"))
    p = F.col("_parts")
    fields = split.select(
        *LINE_COLUMNS,
        F.size(p).alias("_n"),
        F.get(p, 0).alias("logtime"),
        F.get(p, 1).alias("user_id"),
        F.get(p, 2).alias("keywords"),
        _int_field(F.get(p, 3)).alias("url_rank"),
        _int_field(F.get(p, 4)).alias("click_order"),
        F.get(p, 5).alias("url"),
    )
    checked = fields.withColumn("_hms", C.is_hms("logtime"))
    return checked.select(
        *LINE_COLUMNS,
        "logtime", "user_id", "keywords", "url_rank", "click_order", "url",
        _reason(F.col("_n"), F.col("_hms"), F.col("keywords"), F.col("url_rank"), F.col("click_order"), F.col("url")).alias("reject_reason"),
        F.when(F.col("_hms"), F.unix_date(log_date_of("file_name")).cast("long") * 86400
               + F.substring("logtime", 1, 2).cast("int") * 3600
               + F.substring("logtime", 4, 2).cast("int") * 60
               + F.substring("logtime", 7, 2).cast("int")).alias("_event_s"),
        log_date_of("file_name").alias("log_date"),
    )


def _route(df: DataFrame, keep: Column, cols: list[Column]) -> DataFrame:
    """Rows where ``keep`` holds, projected to ``cols``: a zero-or-one
    element generator instead of a filter, so the optimizer cannot push the
    condition below the parsing stages and evaluate them twice."""
    return df.select(F.inline(F.when(keep, F.array(F.struct(*cols)))))


def parse_click_log(lines: DataFrame, keep_value: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split raw collector lines into typed click records.

    Returns ``(accepted, rejected)``. Every input row lands in exactly one
    of them: accepted rows carry the six fields, ``log_date`` from the
    file's date directory and ``event_time`` (log_date plus logtime, UTC);
    rejected rows keep the raw line and the reason. Works unchanged on a
    streaming DataFrame. ``keep_value`` also keeps the raw line on
    accepted rows.
    """
    parsed = _parsed(lines)
    ok = F.col("reject_reason").isNull()
    acc_cols = [F.col(c) for c in ACCEPTED_COLUMNS[:10]] + [
        F.col("log_date"),
        F.timestamp_seconds("_event_s").alias("event_time"),
    ] + ([F.col("value")] if keep_value else [])
    accepted = _route(parsed, ok, acc_cols)
    rejected = _route(
        parsed, ~ok, [F.col(c) for c in LINE_COLUMNS] + [F.col("reject_reason").alias("reason")]
    )
    return accepted, rejected


def accepted_lines(lines: DataFrame) -> DataFrame:
    return parse_click_log(lines)[0]


def preview_log(log: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` records, unchanged (a scan that stops after n rows)."""
    return log.limit(n)


def total_records(log: DataFrame) -> DataFrame:
    """Number of records, duplicates and rows with nulls included."""
    return log.agg(F.count(F.lit(1)).alias("records"))


def distinct_topics(log: DataFrame, col: str = "keywords") -> DataFrame:
    """Exact number of distinct non-null topics (whole query strings)."""
    return log.agg(F.count_distinct(col).alias("distinct_topics"))


def topic_counts(log: DataFrame) -> DataFrame:
    """Records per exact keywords value; null keywords form one group."""
    return log.groupBy("keywords").agg(F.count(F.lit(1)).alias("rank"))


def top_topics(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed topics; ``rank`` is the record count. Ties are
    settled by keywords ascending (binary order, null first)."""
    return topic_counts(log).orderBy(F.desc("rank"), F.asc_nulls_first("keywords")).limit(n)


def busiest_periods(log: DataFrame, n: int = 5, width: int = 5) -> DataFrame:
    """The ``n`` busiest periods, a period being the first ``width``
    characters of logtime (minute of day for HH:mm:ss), pooled across days.
    ``counter`` skips null periods, so the null group counts 0."""
    return (
        log.select(C.prefix("logtime", width).alias("period"))
        .groupBy("period")
        .agg(F.count("period").alias("counter"))
        .orderBy(F.desc("counter"), F.asc_nulls_first("period"))
        .limit(n)
    )


def _best_by_count(count_col: str, key_col: str) -> Column:
    """Aggregate picking the key with the largest count, ties by smallest key."""
    return F.min(F.struct((-F.col(count_col)).alias("neg"), F.col(key_col).alias("key")))


def daily_click_report(log: DataFrame) -> DataFrame:
    """Per log day: records, distinct topics, distinct cookies, the top topic
    and the busiest minute with their counts."""
    cookie = F.when(F.col("user_id") != "", F.col("user_id"))
    totals = log.groupBy("log_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("keywords").alias("distinct_topics"),
        F.count_distinct(cookie).alias("cookies"),
    )
    topics = (
        log.where(F.col("keywords").isNotNull())
        .groupBy("log_day", "keywords")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("log_day")
        .agg(_best_by_count("n", "keywords").alias("t"))
    )
    periods = (
        log.select("log_day", C.prefix("logtime", 5).alias("period"))
        .where(F.col("period").isNotNull())
        .groupBy("log_day", "period")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("log_day")
        .agg(_best_by_count("n", "period").alias("p"))
    )
    return (
        totals.join(topics, "log_day", "left")
        .join(periods, "log_day", "left")
        .select(
            "log_day",
            "records",
            "distinct_topics",
            "cookies",
            F.col("t.key").alias("top_topic"),
            (-F.col("t.neg")).alias("top_topic_records"),
            F.col("p.key").alias("busiest_period"),
            (-F.col("p.neg")).alias("busiest_period_records"),
        )
    )


def daily_top_topics(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed non-null topics of each day with position and
    count. The rank filter lets Spark keep only n rows per day in each task
    before the per-day shuffle."""
    counts = (
        log.where(F.col("keywords").isNotNull())
        .groupBy("log_day", "keywords")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    w = Window.partitionBy("log_day").orderBy(F.desc("records"), F.asc("keywords"))
    return (
        counts.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= n)
        .select("log_day", F.col("pos").cast("int"), "keywords", "records")
    )


def click_position_profile(log: DataFrame) -> DataFrame:
    """Clicks, share of all ranked clicks and mean click order per URL rank."""
    ranked = log.where(F.col("url_rank").isNotNull())
    total = ranked.select(F.count(F.lit(1))).scalar()
    return ranked.groupBy("url_rank").agg(
        F.count(F.lit(1)).alias("clicks"),
        (F.count(F.lit(1)) / total).alias("share"),
        F.avg("click_order").alias("mean_click_order"),
    )


def with_host(log: DataFrame) -> DataFrame:
    return log.withColumn("host", C.url_host("url"))


def keep_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    Written as a zero-or-one element generator rather than a filter: a
    filter on a computed column (a host extracted by regular expressions) is
    pushed below its projection and the computation then runs twice per
    row, once in the filter and once in the projection."""
    return df.select(F.inline(F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))))


def top_clicked_hosts(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most clicked hosts with their distinct clicking cookies."""
    cookie = F.when(F.col("user_id") != "", F.col("user_id"))
    return (
        keep_where(with_host(log.where(F.col("url").isNotNull())), F.col("host") != "", ["host", "user_id"])
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct(cookie).alias("cookies"))
        .orderBy(F.desc("clicks"), F.asc("host"))
        .limit(n)
    )


def topic_top_urls(log: DataFrame) -> DataFrame:
    """For every topic its most clicked URL (ties by URL) and that URL's share."""
    per_url = (
        log.where(F.col("keywords").isNotNull() & F.col("url").isNotNull())
        .groupBy("keywords", "url")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_url.groupBy("keywords")
        .agg(_best_by_count("n", "url").alias("b"), F.sum("n").alias("topic_clicks"))
        .select(
            "keywords",
            F.col("b.key").alias("top_url"),
            (-F.col("b.neg")).alias("url_clicks"),
            "topic_clicks",
            ((-F.col("b.neg")) / F.col("topic_clicks")).alias("share"),
        )
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def heavy_cookies(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` cookies with most records, with signs of automation: topic
    variety, share of top-ranked clicks and share of night-time (00-05 h)
    activity."""
    night = C.prefix("logtime", 2).isin("00", "01", "02", "03", "04", "05")
    return (
        log.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("keywords").alias("distinct_topics"),
            _ratio(F.count(F.when(F.col("url_rank") == 1, 1)), F.count("url_rank")).alias("top_rank_share"),
            _ratio(F.count(F.when(night, 1)), F.count("logtime")).alias("night_share"),
        )
        .orderBy(F.desc("records"), F.asc("user_id"))
        .limit(n)
    )


def new_vs_returning_cookies(log: DataFrame) -> DataFrame:
    """Per day, active cookies split into first-seen and returning ones.
    Works on distinct (cookie, day) pairs, so a cookie's group holds at most
    one row per day however many clicks it makes."""
    days = (
        log.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
        .select("user_id", "log_day")
        .distinct()
    )
    first = days.withColumn("first_day", F.min("log_day").over(Window.partitionBy("user_id")))
    return (
        first.groupBy("log_day")
        .agg(
            F.count(F.lit(1)).alias("active_cookies"),
            F.count(F.when(F.col("log_day") == F.col("first_day"), 1)).alias("new_cookies"),
        )
        .withColumn("returning_cookies", F.col("active_cookies") - F.col("new_cookies"))
    )


def late_arrivals_report(log: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per day: records, records with a valid event time, records stored more
    than ``threshold_seconds`` after the click, and the worst delay."""
    et = C.event_time("log_day", "logtime")
    delay = F.floor((F.unix_micros("stored_at") - F.unix_micros(et)) / F.lit(1_000_000)).cast("long")
    return (
        log.select("log_day", et.alias("event_time"), delay.alias("delay"))
        .groupBy("log_day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("event_time").alias("timed"),
            F.count(F.when(F.col("delay") > threshold_seconds, 1)).alias("late"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def collector_line_gaps(lines: DataFrame) -> DataFrame:
    """Per collector file: deliveries, distinct lines, highest line number,
    missing line numbers and redelivered lines."""
    return (
        lines.groupBy("collector", "file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("line_no").alias("lines"),
            F.max("line_no").alias("max_line"),
        )
        .withColumn("missing", F.col("max_line") - F.col("lines"))
        .withColumn("redelivered", F.col("deliveries") - F.col("lines"))
    )


def dedupe_records(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal to nulls) with its multiplicity."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def robot_share_by_day(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Per day, records, labelled records, robot records and the robot share.
    The log is first reduced to (day, cookie) counts, so the join sees one
    row per cookie and day, even for a crawler."""
    per_cookie = log.groupBy("log_day", "user_id").agg(F.count(F.lit(1)).alias("n"))
    lab = labels.select("user_id", "is_robot")
    joined = per_cookie.join(lab, "user_id", "left")
    labelled = F.col("is_robot").isNotNull()
    return (
        joined.groupBy("log_day")
        .agg(
            F.sum("n").alias("records"),
            F.coalesce(F.sum(F.when(labelled, F.col("n"))), F.lit(0)).alias("labeled"),
            F.coalesce(F.sum(F.when(F.col("is_robot") == 1, F.col("n"))), F.lit(0)).alias("robot"),
        )
        .withColumn("robot_share", _ratio(F.col("robot"), F.col("labeled")))
        .select(
            "log_day",
            F.col("records").cast("long"),
            F.col("labeled").cast("long"),
            F.col("robot").cast("long"),
            "robot_share",
        )
    )


def cookie_host_edges(log: DataFrame) -> DataFrame:
    """Weighted cookie-to-host click edges (weight = clicks)."""
    return (
        keep_where(with_host(log), (F.col("user_id") != "") & (F.col("host") != ""), ["user_id", "host"])
        .groupBy("user_id", "host")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def cookie_host_degrees(log: DataFrame) -> DataFrame:
    """Degree (distinct neighbours) and click weight of every vertex of the
    cookie-to-host click graph."""
    edges = cookie_host_edges(log)

    def side(kind: str, key: str) -> DataFrame:
        return edges.groupBy(key).agg(
            F.count(F.lit(1)).alias("degree"), F.sum("weight").alias("weight")
        ).select(F.lit(kind).alias("kind"), F.col(key).alias("vertex"), "degree", "weight")

    return side("cookie", "user_id").unionByName(side("host", "host"))


def store_user_histories(log: DataFrame, path: str, regions: int) -> None:
    """Store all records with an event time under the key user_id and
    yyyyMMddHHmmss, so that a cookie's records lie together in time order."""
    timed = log.withColumn("event_time", C.event_time("log_day", "logtime")).where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    write_keyed(timed.withColumn(KEY, F.concat("user_id", C.compact_time_key("log_day", "logtime"))), path, KEY, regions)


def user_history(spark: SparkSession, path: str, user_id: str, start: datetime, end: datetime) -> DataFrame:
    """One cookie's records with start <= event_time < end (UTC instants, whole
    seconds), from one range of keys of the store at ``path``."""
    low, high = (f"{user_id}{_utc(t):%Y%m%d%H%M%S}" for t in (start, end))
    # A longer id that begins alike may have keys in the range.
    return read_keys(spark, path, KEY, low, high).where(F.col("user_id") == user_id).drop(KEY)


def _utc(t: datetime) -> datetime:
    if t.tzinfo is None:
        return t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc)


def topic_trends(log: DataFrame) -> DataFrame:
    """Records per non-null topic and day with the previous calendar day's
    records (0 when the topic was not searched) and the change. The
    previous day comes from an equi-join on (topic, day - 1) of the daily
    counts, one row per topic and day, however hot the topic."""
    daily = (
        log.where(F.col("keywords").isNotNull())
        .groupBy("keywords", "log_day")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    before = daily.select(
        "keywords",
        F.date_add("log_day", 1).alias("log_day"),
        F.col("records").alias("previous_records"),
    )
    return daily.join(before, ["keywords", "log_day"], "left").select(
        "keywords",
        "log_day",
        "records",
        F.coalesce("previous_records", F.lit(0)).alias("previous_records"),
        (F.col("records") - F.coalesce("previous_records", F.lit(0))).alias("change"),
    )


def human_top_topics(log: DataFrame, labels: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed topics once cookies labelled as robots are left
    out (unlabelled cookies count as human).

    The log is first reduced to (cookie, topic) counts, so a crawler holding
    a large share of the records reaches the join as one row per topic it
    searched; the robot list is joined on the cookie (broadcast when a
    bounded count shows it is small, so a crawler's many topics never meet
    in one join task) and the counts summed per topic.
    """
    per_cookie = log.groupBy("user_id", "keywords").agg(F.count(F.lit(1)).alias("n"))
    robots = labels.where(F.col("is_robot") == 1).select("user_id")
    return (
        per_cookie.join(robots, "user_id", "left_anti")
        .groupBy("keywords")
        .agg(F.sum("n").alias("rank"))
        .orderBy(F.desc("rank"), F.asc_nulls_first("keywords"))
        .limit(n)
    )
