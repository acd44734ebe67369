"""Learned models over the click log: robot scoring, volume forecast,
cookie clustering and topic recommendation."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.config import scratch_path
from clicklens.operators import ml
from clicklens.operators.similar import related_items
from clicklens.sources.tables import load


def classify_robot_cookies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train a robot classifier on the labelled training cookies, save it
    with its held-out area under the curve and accuracy, and score the
    held-out labelled cookies that appear in the log."""
    log = load(spark, folder, "search_log")
    labels = load(spark, folder, "cookie_labels")
    features = ml.cookie_features(log).persist()
    model = ml.train_robot_classifier(features, labels)
    test = features.join(labels.select("user_id"), "user_id").where(ml.is_test_cookie(F.col("user_id")))
    scored = ml.score_cookies(model, test)
    out = out or scratch_path(spark, "robot-model")
    model.write().save(f"{out}/model")
    metrics = ml.classifier_metrics(scored, labels)
    spark.createDataFrame([(json.dumps(metrics),)], "value string").write.mode("errorifexists").text(f"{out}/metrics")
    return scored


TRAIN_START, TRAIN_DAYS = date(2026, 5, 1), 21
TEST_START, TEST_DAYS = date(2026, 5, 22), 7


def forecast_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    counts = ml.hourly_counts(load(spark, folder, "search_log"))
    return ml.forecast_hours(counts, TRAIN_START, TRAIN_DAYS, TEST_START, TEST_DAYS)


def cluster_cookie_profiles(spark: SparkSession, folder: str) -> DataFrame:
    profiles = ml.hour_profiles(load(spark, folder, "search_log"), 20)
    return ml.cluster_profiles(profiles, k=4)


TRAIN_UNTIL = date(2026, 5, 21)


def _recommend_users(counts: DataFrame, min_rows: int = 5) -> DataFrame:
    return counts.groupBy("user_id").agg(F.sum("c").alias("n")).where(F.col("n") >= min_rows).select("user_id")


def recommend_topics(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per active cookie, the ``n`` topics that all cookies searched most in
    the training days and that it has not searched itself."""
    log = load(spark, folder, "search_log").where(F.col("log_day") <= F.lit(TRAIN_UNTIL))
    counts = ml.topic_counts_by_cookie(log)
    return ml.popular_unseen(counts, _recommend_users(counts), n)


def related_topics(spark: SparkSession, folder: str) -> DataFrame:
    """For each topic the five topics most typically searched by the same
    cookies, labelled robots left out, to offer as related searches."""
    log = load(spark, folder, "search_log").where(F.col("keywords").isNotNull() & (F.col("user_id") != ""))
    robots = load(spark, folder, "cookie_labels").where("is_robot = 1").select("user_id").distinct()
    people = log.join(robots, "user_id", "left_anti")
    return related_items(people, "keywords", "user_id").toDF("keywords", "pos", "related_topic", "common_cookies", "similarity")


RELATED_TOPICS_SQL = """
WITH u AS (
  SELECT DISTINCT keywords, user_id FROM search_log WHERE keywords IS NOT NULL AND user_id <> ''
    AND user_id NOT IN (SELECT user_id FROM cookie_labels WHERE is_robot = 1 AND user_id IS NOT NULL)),
n AS (SELECT keywords, count(*) AS n FROM u GROUP BY keywords),
p AS (SELECT a.keywords AS k, b.keywords AS r, count(*) AS c FROM u a JOIN u b USING (user_id)
      WHERE a.keywords <> b.keywords GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT k, r, c, c / (x.n + y.n - c) AS similarity FROM p JOIN n x ON x.keywords = k JOIN n y ON y.keywords = r),
o AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY similarity DESC, r) AS pos FROM s)
SELECT k AS keywords, pos::INTEGER AS pos, r AS related_topic, c::BIGINT AS common_cookies, similarity FROM o WHERE pos <= 5
"""
