"""Toxicity: a weighted lexicon, matched by one automaton over folded texts.

Letters that imitate others (Cyrillic, Greek, full-width) and digits put in the
place of letters are folded first, so disguised words match their plain form.
The lexicon holds words and beginnings of words with a weight each, learned
from labelled documents: how much likelier a toxic document contains the term.
An Aho-Corasick automaton finds all terms in one pass over a text; what lies
inside an exception phrase doesn't count, and the sum is set against the length.
"""

from __future__ import annotations

import math
import string
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import fold, known_labels, map_batches, read_table, texts_of

# Letters that look like Latin ones, digits and signs written for letters, and separators.
LOOKALIKES = str.maketrans(
    "абвгеікмнорстухѕјԁαβεικνορτυχ" + "0134578@$" + "\t\n\x0b\f\r\xa0" + "".join(c for c in string.punctuation if c not in "@$"),
    "abbreikmhopctyxsjdabeiknoptux" + "oieastbas" + " " * (6 + len(string.punctuation) - 2),
) | {0xFF21 + i: chr(97 + i) for i in range(26)} | {0xFF41 + i: chr(97 + i) for i in range(26)}
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "scum line")
STARTS = (4, 5, 6, 7)


@dataclass(frozen=True)
class Lexicon:
    """Weights of terms (a space marks where a word begins or ends), phrases in
    which terms don't count, and the normalised sum from which a text is toxic."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    threshold: float = 1.0


def folded(text: str) -> str:
    """Lower case, without disguises, words parted by spaces, a space at either end."""
    return f" {text.lower().translate(LOOKALIKES)} "


def matcher(lexicon: Lexicon):
    """A function text -> sum of the weights of its terms, for each hundred
    words of text (at least one hundred)."""
    automaton = ahocorasick.Automaton()
    for phrase in lexicon.exceptions:
        automaton.add_word(folded(phrase), (len(folded(phrase)), None))
    for term, weight in lexicon.weights.items():
        automaton.add_word(term, (len(term), weight))
    if not len(automaton):
        return lambda text: 0.0
    automaton.make_automaton()

    def value(text: str) -> float:
        text = folded(text)
        hits = [(end - n + 1, end, w) for end, (n, w) in automaton.iter(text)]
        if not hits:
            return 0.0
        # Phrases by their starts, each with the furthest end of those up to it.
        spared = sorted((a, b) for a, b, w in hits if w is None)
        starts, reach = [a for a, _ in spared], list(accumulate((b for _, b in spared), max))
        total = sum(w for a, b, w in hits if w is not None and not (a >= (starts or [a + 1])[0] and reach[bisect_right(starts, a) - 1] >= b))
        return total / math.sqrt(max(1.0, text.count(" ") / 100))

    return value


def terms_of(text: str) -> set[str]:
    """The words of a text and their beginnings, each with the space before it."""
    words = {w for w in folded(text).split() if len(w) >= 3}
    return {f" {w} " for w in words} | {f" {w[:k]}" for w in words for k in STARTS if len(w) >= k}


def learn_lexicon(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS, evidence: float = 24.0) -> Lexicon:
    """Learn from rows (label, text), a bounded number of them.

    A term enters if a log-likelihood ratio test gives it at least
    ``evidence`` (so chance finds stay out) and toxic documents hold it more
    than seven times as often; of terms that begin alike, the longer ones are
    left out if the shorter one tells as much. Without examples of both labels
    the lexicon is empty.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}

        def counted() -> pa.RecordBatch:
            terms = list(seen[0].keys() | seen[1].keys())
            return pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()), "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]})

        for b in rows:
            for label, text in zip(b.column(0).to_pylist(), texts_of(b.column(1))):
                seen[label].update(terms_of(text))
                if len(seen[0]) + len(seen[1]) > 150_000:
                    yield counted()
                    seen = {0: Counter(), 1: Counter()}
        if seen[0] or seen[1]:
            yield counted()

    counts = map_batches(labelled.select("label", "text"), batches, "term string, clean long, toxic long")
    counts = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 3")
    all_rows = labelled.groupBy("label").count().collect()
    n = {r.label: r["count"] for r in all_rows}
    if len(n) < 2:
        return Lexicon({}, exceptions)
    share = n[1] / (n[0] + n[1])
    held = F.col("clean") + F.col("toxic")
    gain = 2 * (F.col("toxic") * F.log(F.col("toxic") / (held * share))
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (held * (1 - share)))).otherwise(0.0))
    weight = F.log((F.col("toxic") + 0.5) / (n[1] + 1) / ((F.col("clean") + 0.5) / (n[0] + 1)))
    found = counts.select("term", weight.alias("weight"), gain.alias("gain")).where(
        (F.col("weight") > 2) & (F.col("gain") >= evidence)).collect()
    weights: dict[str, float] = {}
    for r in sorted(found, key=lambda r: (len(r.term), r.term)):
        if not any(weights.get(r.term[:k], -9.0) >= r.weight - 1 for k in range(2, len(r.term))):
            weights[r.term] = r.weight
    return Lexicon(weights, exceptions)


def calibrated(lexicon: Lexicon, labelled: DataFrame) -> Lexicon:
    """Set the threshold where the fewest labelled rows fall on the wrong side."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = matcher(lexicon)
        for b in rows:
            yield pa.RecordBatch.from_pydict({"label": b.column(0), "value": pa.array([value(t) for t in texts_of(b.column(1))], pa.float64())})

    rows = map_batches(labelled.select("label", "text"), batches, "label int, value double").collect()
    if len({r.label for r in rows}) < 2:
        return lexicon
    labels, values = np.array([r.label for r in rows]), np.array([r.value for r in rows])
    levels = np.unique(np.append(values, 0.0))
    cuts = (levels[:-1] + levels[1:]) / 2 if len(levels) > 1 else np.array([1.0])
    toxic, clean = np.sort(values[labels == 1]), np.sort(values[labels == 0])
    wrong = np.searchsorted(toxic, cuts) + len(clean) - np.searchsorted(clean, cuts)
    return Lexicon(lexicon.weights, lexicon.exceptions, float(cuts[np.argmin(wrong)]))


def probability(value: float, threshold: float) -> float:
    """0 to 1; 0.5 at the threshold."""
    return value / (value + threshold)


def learn_from(docs: DataFrame, labels: DataFrame, max_labelled: int = 12_000) -> Lexicon:
    """Learn from at most ``max_labelled`` labelled documents outside the
    held-out fold, those of the smallest id hashes."""
    known = known_labels(labels.where(fold(F.col("doc_id"), 5) != 0), "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("label", "text").persist()
    lexicon = calibrated(learn_lexicon(rows), rows)
    rows.unpersist()
    return lexicon


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score) for every row; null and empty texts score 0."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = matcher(lexicon)
        for b in rows:
            scores = [probability(value(t), lexicon.threshold) for t in texts_of(b.column(1))]
            yield pa.RecordBatch.from_pydict({"doc_id": b.column(0), "score": pa.array(scores, pa.float64())})

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), batches, "doc_id long, score double")


def without_toxic(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text stays under the threshold, all columns as they are."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = matcher(lexicon)
        for b in rows:
            texts = texts_of(b.column(b.schema.names.index(text_col)))
            yield b.filter(pa.array([value(t) < lexicon.threshold for t in texts], pa.bool_()))

    return map_batches(docs, batches, docs.schema)


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by its whole text, with a lexicon learned outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    scored = score_texts(docs, learn_from(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
