"""Word counting over text columns.

Tokens are the maximal runs of characters other than space, tab, line feed,
carriage return, vertical tab and form feed (other Unicode spaces belong to
tokens); matching is case-sensitive. Splitting, exploding and counting are
built-in expressions, and counts are combined per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions import columns as C
from clicklens.operators.ordering import global_positions


def word_pairs(df: DataFrame, col: str = "text") -> DataFrame:
    """One (word, 1) row per token occurrence, unreduced."""
    return df.select(F.explode(C.words(col)).alias("word")).select(
        "word", F.lit(1).cast("int").alias("count")
    )


def word_count(df: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of every distinct token."""
    return (
        df.select(F.explode(C.words(col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count_by_file(df: DataFrame, file_col: str = "source", col: str = "text") -> DataFrame:
    """Partial counts per file; summing them over files gives word_count."""
    return (
        df.select(F.col(file_col), F.explode(C.words(col)).alias("word"))
        .groupBy(file_col, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def ranked_words(df: DataFrame, col: str = "text") -> DataFrame:
    """Every distinct word with its position by count descending, then word
    ascending; positions come from a distributed sort, not a one-task window."""
    counts = word_count(df, col)
    return global_positions(counts, [F.desc("count"), F.asc("word")], "pos").select(
        "pos", "word", "count"
    )


def split_words(df: DataFrame, col: str, sep: str, keep_empty: bool = False) -> DataFrame:
    """Tokens split on the regular expression ``sep`` (JVM split semantics),
    optionally dropping empty tokens."""
    return df.select(F.explode(C.tokenize(col, sep, keep_empty)).alias("word"))


def write_counts_as_text(counts: DataFrame, path: str) -> None:
    """Write (word, count) rows as text lines ``word<TAB>count``."""
    counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def read_counts_text(spark, path: str) -> DataFrame:
    """Read back ``word<TAB>count`` lines."""
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(
        F.get(parts, 0).alias("word"), F.get(parts, 1).cast("long").alias("count")
    )
