"""Who is online: keyed state that changes without new events.

The state is a table of the cookies online now, one row for each with its first
and last active minute, written anew with every micro-batch. As the clock of the
stream moves on, cookies that stayed quiet for too long leave it, whether or not
the batch has clicks of theirs; what leaves is kept as a finished visit.

A click that arrives out of order, or a delivery that turns out to be earlier
than the one counted before, may change visits that are finished already. The
visits of such cookies are then made anew from all their landed clicks, and
replace the earlier ones. So the result is that of all input at once, in
whatever pieces and order it came. Data and state of a batch become visible
together, and a restart goes on from the last whole batch.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.operators.clicklog import parse_click_log
from clicklens.sources.batches import BATCH, Batches
from clicklens.sources.schemas import of_columns
from clicklens.streaming import sinks
from clicklens.streaming.jobs import LINE_ID, earliest_deliveries, of_same_files

CLICKS = of_columns("collector string, file_name string, line_no long, received_at timestamp, user_id string")
VISITS = of_columns("user_id string, first long, last long")
USERS = of_columns("user_id string")
CLOCK = of_columns("minute long")


def minute_of(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / 60)


def merged(visits: DataFrame, quiet: int) -> DataFrame:
    """Join visits of a cookie that are at most ``quiet`` minutes apart. A
    cookie has one row for each minute at most, which bounds the window."""
    points = visits.groupBy("user_id", "first").agg(F.max("last").alias("last"))
    order = Window.partitionBy("user_id").orderBy("first")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = points.withColumn("new", F.when(F.col("first") <= before + quiet, 0).otherwise(1))
    return starts.withColumn("visit", F.sum("new").over(order)).groupBy("user_id", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("visit")


def presence_writer(path: str, quiet: int):
    """foreachBatch function for raw collector lines; see the module's text."""

    def write(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        store = Batches(spark, path)
        if batch_id in store.recorded():
            return
        table = lambda name, schema, **kw: found.drop(BATCH) if (found := store.read(name, schema, before=batch_id, **kw)) is not None else spark.createDataFrame([], schema)
        clicks = earliest_deliveries(parse_click_log(lines)[0].where(F.col("user_id") != "").select(*CLICKS.fieldNames()))
        landed = table("clicks", CLICKS)
        first, last, minute = lines.agg(F.min("file_name"), F.max("file_name"), F.max(minute_of("received_at"))).first()
        counted = of_same_files(landed, first, last).groupBy(*LINE_ID).agg(F.min("received_at").alias("counted"))
        same = reduce(and_, [F.col(f"n.{c}").eqNullSafe(F.col(f"l.{c}")) for c in LINE_ID])
        new = clicks.alias("n").join(counted.alias("l"), same, "left").where(
            F.col("counted").isNull() | (F.col("received_at") < F.col("counted"))).select("n.*", "counted").persist()
        clock = table("clock", CLOCK, last=True).first()
        newest = max(filter(None, [clock and clock.minute, minute]), default=0)
        early = F.col("counted").isNotNull() | (minute_of("received_at") < F.lit(clock.minute if clock else 0))
        redone = new.where(early).select("user_id").distinct().persist()
        minutes = lambda df: df.select("user_id", minute_of("received_at").alias("first"), minute_of("received_at").alias("last"))
        known = table("online", VISITS, last=True).unionByName(minutes(new))
        if not redone.isEmpty():
            history = landed.join(redone, "user_id", "left_semi").unionByName(new.drop("counted").join(redone, "user_id", "left_semi"))
            known = known.join(redone, "user_id", "left_anti").unionByName(minutes(earliest_deliveries(history)))
        visits = merged(known, quiet).persist()
        gone = F.col("last") + quiet < newest
        store.write(batch_id, clicks=new.drop("counted"), finished=visits.where(gone), online=visits.where(~gone), redone=redone,
                    clock=spark.createDataFrame([(newest,)], CLOCK))
        for df in (new, redone, visits):
            df.unpersist()

    return write


def visits(spark: SparkSession, path: str) -> DataFrame:
    """All visits so far, finished or not."""
    store = Batches(spark, path)
    finished, online = store.read("finished", VISITS), store.read("online", VISITS, last=True)
    if finished is None:
        return spark.createDataFrame([], VISITS)
    since = store.read("redone", USERS).groupBy("user_id").agg(F.max(BATCH).alias("since"))
    valid = finished.join(since, "user_id", "left").where(F.col("since").isNull() | (F.col(BATCH) >= F.col("since")))
    return valid.select(*VISITS.fieldNames()).unionByName(online.drop(BATCH))


def live_online_cookies(lines: DataFrame, out: str, checkpoint: str, quiet: int = 30) -> DataFrame:
    """Per minute in which a cookie comes online or goes: (minute, came, went,
    online). A cookie is online from a click until ``quiet`` minutes after its
    last one, by the time lines were first received."""
    sinks.run_until_caught_up(lines, checkpoint, "append", presence_writer(out, quiet))
    spark = lines.sparkSession
    clock = Batches(spark, out).read("clock", CLOCK, last=True)
    newest = clock.first().minute if clock is not None else 0
    step = lambda minute, came, went: F.struct(minute.alias("minute"), F.lit(came).alias("came"), F.lit(went).alias("went"))
    steps = visits(spark, out).select(F.explode(F.array(step(F.col("first"), 1, 0), step(F.col("last") + quiet, 0, 1))).alias("s")).select("s.*")
    changes = steps.where(F.col("minute") <= newest).groupBy("minute").agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
    so_far = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)  # one row for each minute
    return changes.select(F.timestamp_seconds(F.col("minute") * 60).alias("minute"), "came", "went", F.sum(F.col("came") - F.col("went")).over(so_far).alias("online"))
