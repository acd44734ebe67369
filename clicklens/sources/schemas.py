"""Declared schemas of the tables the jobs read and write.

Streams are always read with these declared schemas (no inference), and
batch readers cast to them so that every job sees the same types.
"""

from pyspark.sql import types as T


def of_columns(text: str) -> T.StructType:
    """A schema of simple types, as "name string, n long", without a session."""
    schema = T.StructType()
    for column in text.split(", "):
        name, kind = column.split(" ")
        schema.add(name, "integer" if kind == "int" else kind)
    return schema


SEARCH_LOG = T.StructType(
    [
        T.StructField("log_day", T.DateType()),
        T.StructField("logtime", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("url_rank", T.IntegerType()),
        T.StructField("click_order", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("stored_at", T.TimestampType()),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("collector", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

PROFILE_CELLS = T.StructType(
    [
        T.StructField("mutation_id", T.LongType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

CELL_FAMILIES = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("max_versions", T.IntegerType()),
        T.StructField("ttl_seconds", T.LongType()),
    ]
)

TOPIC_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("part_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("produced_at", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

CONSUMER_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("part_id", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

PROFILE_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

COOKIE_LABELS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("is_robot", T.IntegerType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

# The six tab-separated fields of a click line, typed as the warehouse
# table declares them.
CLICK_FIELDS = T.StructType(
    [
        T.StructField("logtime", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("url_rank", T.IntegerType()),
        T.StructField("click_order", T.IntegerType()),
        T.StructField("url", T.StringType()),
    ]
)

TABLES = {
    "search_log": SEARCH_LOG,
    "log_lines": LOG_LINES,
    "profile_cells": PROFILE_CELLS,
    "cell_families": CELL_FAMILIES,
    "topic_messages": TOPIC_MESSAGES,
    "consumer_commits": CONSUMER_COMMITS,
    "profile_docs": PROFILE_DOCS,
    "cookie_labels": COOKIE_LABELS,
    "documents": DOCUMENTS,
}
