"""Search suggestions: what to offer for the text typed so far."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def search_text(keywords: Column) -> Column:
    """The search between the brackets of a logged topic, with small letters for
    A to Z and no spaces at its ends; null if there are no brackets."""
    inner = F.substring(keywords, F.lit(2), F.char_length(keywords) - 2)
    small = F.translate(inner, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(keywords.startswith("[") & keywords.endswith("]"), F.trim(small))


def search_suggestions(log: DataFrame, n: int = 10, least: int = 2) -> DataFrame:
    """For each prefix of a search, the ``n`` searches with most cookies that
    begin with it: (prefix, pos, suggestion, searchers).

    A cookie counts once for a search, however often it repeats it, and searches
    of fewer than ``least`` cookies are left out, as are rows without cookie or
    brackets. Ties go to the smaller text in binary order. Every task cuts its
    prefixes to ``n`` rows before they are shuffled, so a prefix that most
    searches share reaches its final task as ``n`` rows for each task.
    """
    searches = (
        log.where(F.col("user_id") != "")
        .select(search_text(F.col("keywords")).alias("suggestion"), "user_id")
        .where(F.col("suggestion") != "")
        .groupBy("suggestion").agg(F.count_distinct("user_id").alias("searchers"))
        .where(F.col("searchers") >= least)
    )
    lengths = F.explode(F.sequence(F.lit(1), F.char_length("suggestion")))
    typed = searches.select("suggestion", "searchers", lengths.alias("typed"))
    begun = typed.select(F.substring("suggestion", F.lit(1), F.col("typed")).alias("prefix"), "suggestion", "searchers")
    best = Window.partitionBy("prefix").orderBy(F.desc("searchers"), F.asc("suggestion"))
    return begun.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= n).select("prefix", "pos", "suggestion", "searchers")
