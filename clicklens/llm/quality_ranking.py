"""Quality scores from pairwise preferences (Bradley-Terry model).

Each pair holds a document labelled good and one labelled poor; the chance that
the first is preferred is the logistic function of the difference of their
scores, and a score is a weighted sum of text statistics. Fitting the weights is
logistic regression on differences of features. A quantile of the scores then
parts accepted from rejected documents.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import fold, known_labels, read_table, stored
from clicklens.llm.quality_rules import features
from clicklens.llm.text_stats import with_text_statistics

ACCEPT = 0.7


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the score from which documents are accepted."""

    weights: dict[str, float]
    threshold: float


def inputs(stats: str = "stats") -> dict[str, Column]:
    """Features on scales where small amounts count: logarithms of sizes, roots of shares."""
    return {n: F.log1p(c) if n == "words" else c if n == "mean_word_length" else F.sqrt(c) for n, c in features(stats).items()}


def fit_ranking(labels: np.ndarray, values: np.ndarray, names: list[str], pairs: int = 200_000, penalty: float = 1e-3, seed: int = 7) -> Ranking:
    """Fit scores by Newton steps on up to ``pairs`` random preference pairs.

    The threshold is the quantile of the scores at the share of poor documents
    (the middle between the two neighbouring scores). With one label only,
    there is no preference to learn: all weights are 0, and everything is
    accepted if that label is 1.
    """
    good, poor = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(poor):
        return Ranking(dict.fromkeys(names, 0.0), 0.0 if len(good) or not len(poor) else 1.0)
    rng = np.random.default_rng(seed)
    scale = np.maximum(values.std(axis=0), 1e-6)
    x = (values / scale)[rng.choice(good, pairs)] - (values / scale)[rng.choice(poor, pairs)]
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (1 - p) / pairs - penalty * w
        bend = (x * (p * (1 - p))[:, None]).T @ x / pairs + penalty * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    w /= scale
    scores = np.sort(values @ w)
    cut = len(poor)
    return Ranking(dict(zip(names, map(float, w))), float((scores[cut - 1] + scores[cut]) / 2))


def raw_score(model: Ranking, values: dict[str, Column]) -> Column:
    return sum((F.lit(w) * values[n] for n, w in model.weights.items()), F.lit(0.0))


def with_threshold_of(rows: DataFrame, model: Ranking) -> Ranking:
    """``model`` with the threshold that ``fit_ranking`` describes, taken from all
    ``rows`` (label, features); beyond 100,000 rows the quantile is off by a 100,000th at most."""
    n, poor = rows.agg(F.count("label"), F.count_if(F.col("label") == 0)).first()
    if not 0 < poor < n:
        return model
    places = [(poor - 0.5) / n, (poor + 0.5) / n]
    near = rows.agg(F.percentile_approx(raw_score(model, {c: F.col(c) for c in model.weights}), places, 100_000)).first()[0]
    return replace(model, threshold=sum(near) / 2)


def score(model: Ranking, values: dict[str, Column]) -> Column:
    """The score on a scale from 0 to 1, where ``ACCEPT`` is the threshold."""
    raw = raw_score(model, values) - F.lit(model.threshold)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(raw + F.lit(float(np.log(ACCEPT / (1 - ACCEPT)))))))


def rank_quality(spark: SparkSession, folder: str, max_labelled: int = 40_000) -> DataFrame:
    """Score every document by its whole text (null counts as empty).

    The weights are learned from at most ``max_labelled`` documents of each label,
    those of the smallest id hashes, and the threshold from all labelled ones;
    neither sees the held-out fold.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    measured = stored(with_text_statistics(docs).select("doc_id", "stats"), "text-statistics")
    values = inputs()
    labels = known_labels(read_table(spark, folder, "labels").where(fold(F.col("doc_id"), 4) != 2), "quality")
    rows = labels.join(measured, "doc_id").select("label", F.xxhash64("doc_id").alias("at"), *[c.alias(n) for n, c in values.items()])
    sample = [r for label in (0, 1) for r in rows.where(F.col("label") == label).orderBy("at", *values).limit(max_labelled).collect()]
    model = fit_ranking(
        np.array([r.label for r in sample]), np.array([r[2:] for r in sample], dtype=float).reshape(-1, len(values)), list(values))
    model = with_threshold_of(rows, model)
    return measured.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), score(model, values).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int"))
