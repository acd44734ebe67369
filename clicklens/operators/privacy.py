"""Protecting the people behind the cookies: logs that can be given away, and
stores without the traces of one cookie."""

from __future__ import annotations

import re
from functools import reduce
from secrets import token_bytes

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions import columns as C
from clicklens.sources.batches import BATCH, Batches

BLOCK = 64  # bytes that SHA-256 takes at a time


def keyed_pseudonym(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text in hex: equal for equal texts, and of no use for
    finding the text to anyone without the secret."""
    if len(secret) > BLOCK:
        raise ValueError(f"the secret is longer than {BLOCK} bytes")
    key = secret.ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def releasable_clicks(log: DataFrame, k: int = 5, secret: bytes | None = None) -> DataFrame:
    """The clicks whose topic at least ``k`` cookies searched, with the site in
    place of the full URL and a pseudonym (``person``) in place of the cookie.

    Clicks without cookie or topic are left out; repeated rows stay. Without a
    ``secret`` a new one is drawn and forgotten, so that two releases cannot be
    linked; give the same one to continue a release.
    """
    known = log.where((F.col("user_id") != "") & F.col("keywords").isNotNull())
    common = known.groupBy("keywords").agg(F.count_distinct("user_id").alias("cookies")).where(F.col("cookies") >= k)
    host = C.url_host("url")
    return known.join(common, "keywords", "left_semi").select(
        "log_day", "logtime", keyed_pseudonym(F.col("user_id"), secret or token_bytes(32)).alias("person"),
        "keywords", "url_rank", "click_order", F.when(host != "", host).alias("host"))


def mentions(df: DataFrame, digits: str) -> Column:
    """True where any text column of ``df`` holds these digits, with no other
    digit right before or after them."""
    pattern = f"(?<![0-9]){re.escape(digits)}(?![0-9])"
    texts = [F.col(f.name) for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    # The plain search is cheap and settles nearly all rows.
    found = [F.coalesce(c.contains(digits) & c.rlike(pattern), F.lit(False)) for c in texts]
    return reduce(Column.__or__, found, F.lit(False))


def forget(tables: dict[str, DataFrame], cookie: str, store: Batches) -> DataFrame:
    """Publish all ``tables`` in ``store`` without the rows that mention
    ``cookie``; return (store, removed, kept) for each table.

    If the store already has a published state, that is what rows are removed
    from, so cookies can be forgotten one after another. The tables become
    visible together: a run that stops halfway changes nothing and can be done
    again. Files of earlier states stay until their owner deletes them.
    """
    earlier = store.recorded()
    if earlier:
        tables = {name: store.read(name, df.schema, last=True).drop(BATCH) for name, df in tables.items()}
    store.write(max(earlier, default=-1) + 1, **{name: df.where(~mentions(df, cookie)) for name, df in tables.items()})
    counts = []
    for name, df in tables.items():
        published = store.read(name, df.schema, last=True).drop(BATCH)
        counts += [
            df.select(F.lit(name).alias("store"), F.lit(1).alias("before"), F.lit(0).alias("kept"), F.lit(0).alias("left")),
            published.select(F.lit(name).alias("store"), F.lit(0), F.lit(1), mentions(published, cookie).cast("int"))]
    totals = reduce(DataFrame.union, counts).groupBy("store").agg(*[F.sum(c).alias(c) for c in ("before", "kept", "left")])
    found = {r.store: r for r in totals.collect()}  # one row for each table
    if left := [name for name, r in found.items() if r.left]:
        raise RuntimeError(f"published tables still mention the cookie: {', '.join(left)}")
    rows = [(name, found[name].before - found[name].kept, found[name].kept) if name in found else (name, 0, 0) for name in tables]
    return store.spark.createDataFrame(rows, "store string, removed long, kept long")
