"""Row keys for the wide-column click store.

A salted key spreads writes of one busy cookie and of neighbouring times over
the key space; a composite key keeps one cookie's records contiguous and in
time order, so a user-and-time lookup is one key range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions import columns as C
from clicklens.operators.clicklog import parse_click_log, strip_cr
from clicklens.operators.ordering import global_positions
from clicklens.sources.batches import BATCH, Batches
from clicklens.sources.schemas import CLICK_FIELDS

SIXTEEN_DIGITS = r"^[0-9]{16}\z"


def salted_row_key(accepted: DataFrame) -> DataFrame:
    """Add ``row_key``: the first 3 hex digits of MD5(user_id), user_id,
    event time as yyyyMMddHHmmss, and the MD5 of the line's identity
    (collector, file, line number, line without a trailing CR, joined by
    tabs). Redeliveries of a line share a key; different lines do not."""
    identity = F.md5(
        F.concat_ws(
            "\t",
            F.col("collector"),
            F.col("file_name"),
            F.col("line_no").cast("string"),
            strip_cr("value"),
        )
    )
    key = F.concat(
        F.substring(F.md5(F.col("user_id")), 1, 3),
        F.col("user_id"),
        C.compact_time_key("log_date", "logtime"),
        identity,
    )
    return accepted.withColumn("row_key", key)


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines with their salted row key (raw ``value`` kept)."""
    accepted, _ = parse_click_log(lines, keep_value=True)
    return salted_row_key(accepted)


def composite_row_key(log: DataFrame) -> DataFrame:
    """Key each record as user_id + yyyyMMddHHmmss + a 4-digit sequence
    numbering the records of that cookie and second (by stored_at, keywords,
    url, url_rank, click_order, nulls first). Records without a 16-digit
    cookie or a strict HH:mm:ss time get no key and are left out.

    The window group is one cookie and one second, which the key format
    itself bounds (four digits); past 9999 the sequence grows a digit rather
    than repeat a key.
    """
    valid = log.where(F.col("user_id").rlike(SIXTEEN_DIGITS) & C.is_hms("logtime"))
    valid = valid.withColumn("event_time", C.event_time("log_day", "logtime"))
    w = Window.partitionBy("user_id", "event_time").orderBy(
        *[F.col(c).asc_nulls_first() for c in ("stored_at", "keywords", "url", "url_rank", "click_order")]
    )
    seq = F.format_string("%04d", F.row_number().over(w) - 1)
    return valid.select(
        F.concat(F.col("user_id"), C.compact_time_key("log_day", "logtime"), seq).alias("row_key"),
        "user_id",
        "event_time",
        "keywords",
    )


def region_splits(keys: DataFrame, regions: int, key: str = "row_key") -> DataFrame:
    """Cut the key space into ``regions`` that hold equally many of the distinct
    ``keys``: (region, start_key, end_key, rows).

    One distributed sort gives every key its position, which names its region,
    so counts are exact and differ by one at most, however the keys cluster. A
    region starts at its first key; the first and last are open. With fewer keys
    than regions each key has its own, and without keys one region spans all.
    """
    placed = global_positions(keys.select(key).distinct(), [F.asc(key)], "pos")
    n = placed.agg(F.max("pos")).first()[0]
    if not n:
        return keys.sparkSession.createDataFrame([(1, None, None, 0)], "region int, start_key string, end_key string, rows long")
    number = F.floor((F.col("pos") - 1) * min(regions, n) / n) + 1
    counted = placed.groupBy(number.cast("int").alias("region")).agg(F.min(key).alias("first"), F.count("*").alias("rows"))
    order = Window.orderBy("region")  # one row for each region
    return counted.select(
        "region", F.when(F.col("region") > 1, F.col("first")).alias("start_key"), F.lead("first").over(order).alias("end_key"), "rows")


# The partition column comes last, where a reader puts it.
CLICK_STORE = T.StructType([
    T.StructField("pos", T.LongType()), T.StructField("row_key", T.StringType()), *CLICK_FIELDS.fields, T.StructField("region", T.IntegerType())])


def place_in_regions(rows: DataFrame, regions: int, key: str = "row_key") -> DataFrame:
    """Add ``region`` and ``pos``, the place in it, to rows with distinct keys.
    The regions are those of ``region_splits``: equal in size to within one row."""
    placed = global_positions(rows, [F.asc(key)], "_place")
    n = placed.agg(F.max("_place")).first()[0] or 1
    used = min(regions, n)
    numbered = placed.withColumn("region", F.expr(f"(_place - 1) * {used}L div {n}L + 1").cast("int"))
    before = F.expr(f"((region - 1) * {n}L + {used - 1}L) div {used}L")
    return numbered.withColumn("pos", F.col("_place") - before).drop("_place")


def load_click_store(lines: DataFrame, store: Batches, regions: int) -> DataFrame:
    """Load collector lines in bulk into a click store cut into ``regions``, and
    return all rows of the store.

    Every region has compressed files of its own, sorted by row key. Rows that
    the store already has are merged with the new ones by key, so loading lines
    again changes nothing, and the regions stay equal in size; the new state
    becomes visible all at once. Malformed lines go to the table ``rejects`` of
    the same load, with the reason.
    """
    accepted, rejected = parse_click_log(lines, keep_value=True)
    fields = ["row_key", *CLICK_FIELDS.names]
    clicks = salted_row_key(accepted).select(fields)
    held = store.read("clicks", CLICK_STORE, last=True)
    if held is not None:
        clicks = held.select(fields).unionByName(clicks)
    placed = place_in_regions(clicks.dropDuplicates(["row_key"]), regions).select(CLICK_STORE.names)
    store.write(
        max(store.recorded(), default=-1) + 1, {"clicks": ["region"]},
        clicks=placed.sortWithinPartitions("region", "row_key"), rejects=rejected)
    return store.read("clicks", CLICK_STORE, last=True).drop(BATCH)
