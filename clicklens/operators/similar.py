"""Related items: those that the same users chose, by the overlap of user sets.

Forming a pair of items for every user who has both costs the square of a
user's items, so a few busy users would make up nearly all of the work. They are
kept out of the pairs: which of the ``BUSY`` busiest users an item has fits into
eight whole numbers, and counting common bits tells how many of them two items
share. Pairs come from the other users. Two items that have only busy users in
common are found in a second look, in which an item takes part if such a pair
could still be among its best, and with no more of its users than it has to.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.config import scratch_path, shuffle_partitions

WORDS = 8
BUSY = 64 * WORDS


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _common_busy(a: str, b: str) -> Column:
    return reduce(add, [F.bit_count(F.col(f"{a}.busy{i}").bitwiseAND(F.col(f"{b}.busy{i}"))) for i in range(WORDS)])


def related_items(choices: DataFrame, item: str, user: str, n: int = 5, least_common: int = 2) -> DataFrame:
    """For each item the ``n`` items of the highest similarity: (item, pos,
    related, common, similarity).

    Similarity is the number of common users divided by the number of users of
    either item; pairs with fewer than ``least_common`` common users don't count.
    Ties go to the smaller related item. Repeated choices change nothing.
    """
    chosen = _stored(choices.select(F.col(item).alias("item"), F.col(user).alias("user")).distinct(), "choices")
    busiest = chosen.groupBy("user").count().orderBy(F.desc("count"), "user").limit(BUSY)
    # A fixed number of rows, numbered from the least busy one.
    busiest = _stored(busiest.select("user", (F.row_number().over(Window.orderBy("count", "user")) - 1).alias("bit")), "busy-users")
    marked = chosen.join(F.broadcast(busiest), "user", "left")
    bits = [F.coalesce(F.bit_or(F.when(F.floor(F.col("bit") / 64) == i, F.expr("shiftleft(1L, bit % 64)"))), F.lit(0)).alias(f"busy{i}") for i in range(WORDS)]
    # Numbered in the order of their names. An item of fewer users than a pair needs in common has no pair.
    items = _stored(marked.groupBy("item").agg(F.count("*").alias("users"), F.count("bit").alias("n_busy"), *bits)
                    .where(F.col("users") >= least_common).orderBy("item").withColumn("id", F.monotonically_increasing_id()), "items")
    rest = _stored(marked.where("bit IS NULL").join(items.select("item", "id"), "item").select("id", "user"), "other-users")

    def scored(pairs: DataFrame, x: str, y: str, others: Column, *more: Column) -> DataFrame:
        """Pairs of the items ``x`` and ``y`` with their common users, ``others`` of them not busy."""
        common = (others + _common_busy(x, y)).cast("long")
        either = F.col(f"{x}.users") + F.col(f"{y}.users")
        found = pairs.select(F.col(f"{x}.id").alias("id"), F.col(f"{y}.id").alias("other"), common.alias("common"), either.alias("either"), *more)
        return found.where(F.col("common") >= least_common).withColumn("similarity", F.col("common") / (F.col("either") - F.col("common"))).drop("either")

    def nearest(pairs: DataFrame) -> DataFrame:
        order = Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
        return pairs.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= n)

    # Few bytes that make many pairs: a fixed number of tasks, which Spark does not merge by size.
    dealt = lambda df, key: df.repartition(shuffle_partitions(df.sparkSession), key)
    met = dealt(rest, "user").withColumnRenamed("id", "a").join(dealt(rest, "user").withColumnRenamed("id", "b"), "user").where("a < b").groupBy("a", "b").count()
    met = met.join(items.alias("x"), F.col("x.id") == F.col("a")).join(items.alias("y"), F.col("y.id") == F.col("b"))
    once = _stored(scored(met, "x", "y", F.col("count")), "met")
    turned = once.select(F.col("other").alias("id"), F.col("id").alias("other"), "common", "similarity")
    found = _stored(nearest(once.unionByName(turned)), "pairs")

    # What a pair without other common users has to reach, by the n-th best similarity so far.
    reached = found.where(F.col("pos") == n).select("id", F.col("similarity").alias("bar"))
    bar = F.coalesce("bar", F.lit(0.0))
    needed = F.greatest(F.lit(least_common), F.ceil(bar * F.col("users") - 1e-6))
    open_items = items.join(reached, "id", "left").withColumn("bar", bar).withColumn("needed", needed).where("n_busy >= needed")
    busy = marked.where("bit IS NOT NULL").select("item", "bit")
    # Of two sets that share k users, the first (size - k + 1) of one hold a common user.
    first = F.row_number().over(Window.partitionBy("id").orderBy("bit"))
    asked = busy.join(open_items, "item").withColumn("place", first).where("place <= n_busy - needed + 1").drop("item", "place")
    held = busy.join(items.where(F.col("n_busy") >= least_common), "item").drop("item")
    fits = (F.col("p.id") != F.col("q.id")) & (F.col("q.n_busy") >= F.col("p.needed")) & (F.col("q.n_busy") >= F.col("p.bar") * F.col("q.users") - 1e-6)
    late = dealt(asked, "bit").alias("p").join(dealt(held, "bit").alias("q"), (F.col("p.bit") == F.col("q.bit")) & fits)
    # Only pairs that reach the bar leave the task that forms them. One that also has other common
    # users gets too low a similarity here: it is among those found, or stays below the bar.
    late = scored(late, "p", "q", F.lit(0), F.col("p.bar")).where("similarity >= bar").drop("bar").distinct()
    late = late.join(found.select("id", "other"), ["id", "other"], "left_anti")

    names = items.select("id", "item")
    return nearest(found.drop("pos").unionByName(late)).join(names, "id").join(
        names.select(F.col("id").alias("other"), F.col("item").alias("related")), "other").select("item", "pos", "related", "common", "similarity")
