"""Named word-count jobs over the ``documents`` table (each row one file's
text, ``source`` naming the file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.config import scratch_path, spread
from clicklens.operators import text
from clicklens.sources.tables import load


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return spread(load(spark, folder, "documents"))


def word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_pairs(_docs(spark, folder))


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_count_by_file(_docs(spark, folder))


def ranked_words(spark: SparkSession, folder: str) -> DataFrame:
    return text.ranked_words(_docs(spark, folder))


def word_count_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Count words over all documents, write ``word<TAB>count`` text lines
    to ``out`` (a new folder under the checkpoint root by default) and return
    the counts as read back from the written files."""
    out = out or scratch_path(spark, "word-counts")
    text.write_counts_as_text(text.word_count(_docs(spark, folder)), out)
    return text.read_counts_text(spark, out)


# Tokens: runs of characters other than space, tab, LF, CR, VT and FF.
WORDS_SQL = r"""
SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\x0B\f]+')) AS word, source FROM documents
"""

WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS count FROM ({WORDS_SQL}) GROUP BY word"

WORD_COUNT_BY_FILE_SQL = f"SELECT source, word, count(*)::BIGINT AS count FROM ({WORDS_SQL}) GROUP BY source, word"

WORD_PAIRS_SQL = f"SELECT word, 1::INTEGER AS count FROM ({WORDS_SQL})"

RANKED_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::BIGINT AS pos, word, count
FROM ({WORD_COUNT_SQL})
"""
