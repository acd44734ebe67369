"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept, and is written before the
next begins, so a lost executor costs no finished stage:

1. quality rules - documents that the limits or the learned list reject go;
2. toxicity - documents that the learned lexicon finds toxic go;
3. near duplicates - one document of each group stays;
4. secrets - passwords, keys and tokens in the texts are masked;
5. packing - texts become token ids in sequences of 1024.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import near_duplicates, packing, quality_rules, secrets, toxicity
from clicklens.llm.common import read_table, stored
from clicklens.llm.text_stats import with_text_statistics


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed limits and the rules learned from ``labels``."""
    stats = "__stats"
    measured = stored(with_text_statistics(docs, into=stats), "measured-documents")
    rules = quality_rules.learn_from(measured.select("doc_id", F.col(stats).alias("stats")), read_table(spark, folder, "labels"))
    good = ~quality_rules.base_failed(stats) & quality_rules.accepts(rules, quality_rules.features(stats))
    return measured.where(good).select(*[f"`{c}`" for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents under the threshold of the lexicon learned from ``labels``."""
    return toxicity.without_toxic(docs, toxicity.learn_from(docs, read_table(spark, folder, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of the smallest id of each near-duplicate group (five-word shingles)."""
    return near_duplicates.without_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, in pieces with their place in a sequence."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
