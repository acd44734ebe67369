"""Learned models over click logs, trained and applied with Spark ML.

Features are built with grouped aggregations (partial aggregation per task,
so a crawler cookie costs one partial row per task). Training sets are one row
per cookie or per hour, and models are fitted by Spark ML estimators.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import columns as C

# ---- robot classification ------------------------------------------------------

FEATURES = [
    "log_records",
    "topics_per_record",
    "top_rank_share",
    "night_share",
    "mean_click_order",
    "mean_url_rank",
    "active_days",
    "records_per_day",
    "distinct_hours",
    "bad_time_share",
    "hosts_per_record",
    "max_day_share",
]


def cookie_features(log: DataFrame) -> DataFrame:
    """Behaviour features of every non-empty cookie."""
    hour = F.when(C.is_hms("logtime"), F.substring("logtime", 1, 2))
    night = hour.isin("00", "01", "02", "03", "04", "05")
    per_day = log.groupBy("user_id", "log_day").agg(F.count(F.lit(1)).alias("_d"))
    day_stats = per_day.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_days"), F.max("_d").alias("_max_day")
    )
    base = (
        log.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("keywords").alias("_topics"),
            F.count(F.when(F.col("url_rank") == 1, 1)).alias("_rank1"),
            F.count("url_rank").alias("_ranked"),
            F.count(F.when(night, 1)).alias("_night"),
            F.count(hour).alias("_timed"),
            F.avg("click_order").alias("mean_click_order"),
            F.avg("url_rank").alias("mean_url_rank"),
            F.count_distinct(hour).alias("distinct_hours"),
            F.count_distinct(C.url_host("url")).alias("_hosts"),
        )
    )
    f = base.join(day_stats, "user_id")
    n = F.col("records")
    return f.select(
        "user_id",
        "records",
        F.log1p(n).alias("log_records"),
        (F.col("_topics") / n).alias("topics_per_record"),
        F.coalesce(F.col("_rank1") / F.nullif(F.col("_ranked"), F.lit(0)), F.lit(0.0)).alias("top_rank_share"),
        F.coalesce(F.col("_night") / F.nullif(F.col("_timed"), F.lit(0)), F.lit(0.0)).alias("night_share"),
        F.coalesce("mean_click_order", F.lit(0.0)).alias("mean_click_order"),
        F.coalesce("mean_url_rank", F.lit(0.0)).alias("mean_url_rank"),
        F.col("active_days").cast("double").alias("active_days"),
        (n / F.col("active_days")).alias("records_per_day"),
        F.col("distinct_hours").cast("double").alias("distinct_hours"),
        (1 - F.col("_timed") / n).alias("bad_time_share"),
        (F.col("_hosts") / n).alias("hosts_per_record"),
        (F.col("_max_day") / n).alias("max_day_share"),
    )


def is_test_cookie(user_id: Column) -> Column:
    """Held-out cookies: the MD5 of the id starts with 0, 1, 2 or 3."""
    return F.substring(F.md5(user_id), 1, 1).isin("0", "1", "2", "3")


def train_robot_classifier(features: DataFrame, labels: DataFrame, seed: int = 7):
    """Fit a random forest on the training cookies (trees grow in parallel,
    one pass over the data per tree level)."""
    train = features.join(labels.select("user_id", F.col("is_robot").cast("double").alias("label")), "user_id").where(
        ~is_test_cookie(F.col("user_id"))
    )
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            RandomForestClassifier(
                labelCol="label", featuresCol="features", numTrees=100, maxDepth=6, seed=seed
            ),
        ]
    )
    return pipe.fit(train)


def score_cookies(model, features: DataFrame) -> DataFrame:
    """p_robot and the 0.5-threshold prediction for every cookie given."""
    scored = model.transform(features)
    p = vector_to_array("probability")[1]
    return scored.select(
        "user_id",
        p.alias("p_robot"),
        F.when(p >= 0.5, 1).otherwise(0).cast("int").alias("predicted"),
    )


def classifier_metrics(scored: DataFrame, labels: DataFrame) -> dict:
    """Area under the ROC curve and accuracy of scored cookies."""
    joined = scored.join(labels.select("user_id", F.col("is_robot").cast("double").alias("label")), "user_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_robot", labelCol="label").evaluate(joined)
    acc = joined.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    return {"auc": auc, "accuracy": acc}


# ---- hourly volume forecast ---------------------------------------------------------

def hourly_counts(log: DataFrame) -> DataFrame:
    """Rows per UTC hour of event time (rows without a valid time left out)."""
    et = C.event_time("log_day", "logtime")
    return (
        log.select(F.timestamp_seconds(F.floor(F.unix_seconds(et) / 3600) * 3600).alias("hour_start"))
        .where(F.col("hour_start").isNotNull())
        .groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def hour_grid(spark, start: date, days: int) -> DataFrame:
    """Every hour of ``days`` days from ``start`` (UTC)."""
    first = datetime(start.year, start.month, start.day, tzinfo=timezone.utc)
    return spark.range(days * 24).select(
        F.timestamp_seconds(F.lit(int(first.timestamp())) + F.col("id") * 3600).alias("hour_start")
    )


def _calendar(df: DataFrame) -> DataFrame:
    secs = F.unix_seconds("hour_start")
    return df.withColumn("hod", F.pmod(F.floor(secs / 3600), 24).cast("int")).withColumn(
        "dow", F.pmod(F.floor(secs / 86400) + 4, 7).cast("int")
    )


def _seasonal_predictions(train: DataFrame, target: DataFrame, weekly_weight: float) -> DataFrame:
    """Hour-of-day mean scaled by a shrunken weekday factor."""
    t = _calendar(train)
    hod = t.groupBy("hod").agg(F.avg("n").alias("hod_mean"))
    daily = t.withColumn("day", F.floor(F.unix_seconds("hour_start") / 86400)).groupBy("day", "dow").agg(
        F.sum("n").alias("d")
    )
    overall = daily.agg(F.avg("d").alias("all")).first()["all"] or 0.0
    dow = daily.groupBy("dow").agg(
        (F.lit(1.0) + F.lit(weekly_weight) * (F.avg("d") / F.lit(overall if overall else 1.0) - 1.0)).alias("f")
    )
    return (
        _calendar(target)
        .join(F.broadcast(hod), "hod", "left")
        .join(F.broadcast(dow), "dow", "left")
        .select(
            "hour_start",
            (F.coalesce("hod_mean", F.lit(0.0)) * F.coalesce("f", F.lit(1.0))).alias("predicted"),
        )
    )


def forecast_hours(
    counts: DataFrame, train_start: date, train_days: int, test_start: date, test_days: int
) -> DataFrame:
    """Forecast hourly counts of the test days from the training days.

    Model: hour-of-day mean times a weekday factor, the factor shrunk toward
    1 by a weight chosen on the last training week (fitted on the weeks
    before it), then refitted on all training hours.
    """
    spark = counts.sparkSession
    grid = hour_grid(spark, train_start, train_days)
    train = grid.join(counts, "hour_start", "left").select("hour_start", F.coalesce("n", F.lit(0)).alias("n"))
    valid_days = 7 if train_days > 7 else 0
    best_w = 0.0
    if valid_days:
        cut = datetime(train_start.year, train_start.month, train_start.day, tzinfo=timezone.utc) + timedelta(
            days=train_days - valid_days
        )
        fit_part = train.where(F.col("hour_start") < F.lit(cut))
        val_part = train.where(F.col("hour_start") >= F.lit(cut))
        best_err = None
        for w in (0.0, 0.25, 0.5, 0.75, 1.0):
            pred = _seasonal_predictions(fit_part, val_part.select("hour_start"), w)
            err = (
                pred.join(val_part, "hour_start")
                .agg(F.sum(F.abs(F.col("predicted") - F.col("n"))))
                .first()[0]
            )
            if best_err is None or err < best_err:
                best_err, best_w = err, w
    test = hour_grid(spark, test_start, test_days)
    pred = _seasonal_predictions(train, test, best_w)
    return pred.join(counts, "hour_start", "left").select(
        "hour_start", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("actual")
    )


# ---- clustering -----------------------------------------------------------------------

def hour_profiles(log: DataFrame, min_rows: int = 20) -> DataFrame:
    """Share of each cookie's timed rows in each of the 24 hours, for
    non-empty cookies with at least ``min_rows`` timed rows."""
    timed = log.where(C.is_hms("logtime") & (F.col("user_id") != "")).select(
        "user_id", F.substring("logtime", 1, 2).cast("int").alias("h")
    )
    counts = timed.groupBy("user_id", "h").agg(F.count(F.lit(1)).alias("c"))
    per_user = counts.groupBy("user_id").agg(
        F.sum("c").alias("total"), F.map_from_entries(F.collect_list(F.struct("h", "c"))).alias("m")
    )
    vec = F.array(*[F.coalesce(F.col("m")[h], F.lit(0)) / F.col("total") for h in range(24)])
    return per_user.where(F.col("total") >= min_rows).select("user_id", vec.alias("profile"))


def _sq_dist(a: Column, centre: list[float]) -> Column:
    c = F.array(*[F.lit(float(x)) for x in centre])
    return F.aggregate(F.zip_with(a, c, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x)


def _assign(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    dists = F.array(*[F.struct(_sq_dist(F.col("profile"), c).alias("d"), F.lit(i).alias("k")) for i, c in enumerate(centres)])
    best = F.array_min(dists)
    return points.withColumn("cluster_id", best["k"].cast("int")).withColumn("_d2", best["d"])


def _means(assigned: DataFrame, k: int, dims: int) -> dict[int, list[float]]:
    rows = assigned.groupBy("cluster_id").agg(
        *[F.avg(F.col("profile")[i]).alias(f"m{i}") for i in range(dims)]
    ).collect()
    return {r.cluster_id: [r[f"m{i}"] for i in range(dims)] for r in rows}


def settled_centres(points: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """Move ``centres`` until each is the mean of the points (user_id, profile)
    nearest to it. A centre without points moves to the point that lies farthest
    from its own, so no cluster stays empty unless there are fewer different
    points than centres."""
    seen = set()
    # Every move brings the points closer to their centres, so it ends; a state
    # that comes back differs from the one before by rounding only.
    while (state := tuple(round(x, 12) for c in centres for x in c)) not in seen:
        seen.add(state)
        assigned = _assign(points, centres)
        means = _means(assigned, len(centres), len(centres[0]))
        centres = [means.get(i, c) for i, c in enumerate(centres)]
        empty = [i for i in range(len(centres)) if i not in means]
        farthest = assigned.where("_d2 > 0").orderBy(F.desc("_d2"), "user_id").select("profile").first() if empty else None
        if farthest:
            centres[empty[0]] = list(map(float, farthest.profile))
    return centres


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """k-means clustering of profile vectors, refined until stable so that
    every centroid is the mean of its members and every point's centroid is
    a nearest one. Only the k centroids travel to the driver."""
    from pyspark.ml.functions import array_to_vector

    points = profiles.select("user_id", "profile").persist()
    model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=50).fit(points.withColumn("features", array_to_vector("profile")))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    # Fewer may come back than were asked for; the others start without points.
    centres += [centres[0]] * (k - len(centres))
    return _assign(points, settled_centres(points, centres)).select("user_id", "cluster_id", F.sqrt("_d2").alias("distance"))


# ---- topic recommendation ----------------------------------------------------------------

def topic_counts_by_cookie(log: DataFrame) -> DataFrame:
    """(user_id, keywords, c): searches of a topic by a non-empty cookie."""
    return (
        log.where((F.col("user_id") != "") & F.col("keywords").isNotNull())
        .groupBy("user_id", "keywords")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def popular_unseen(counts: DataFrame, users: DataFrame, n: int) -> DataFrame:
    """Per user, the ``n`` most searched topics overall (ties by topic) that
    the user has not searched.

    A user who searched s_u topics needs at most the first n + s_u places
    of the popularity list, so the list is cut at n + max(s_u) places
    (positions from a distributed sort) and each user expands to at most
    n + s_u candidate places, linear in the user's own data; no
    user-by-topic product is formed and nothing is capped.
    """
    from clicklens.operators.ordering import global_positions

    pop = counts.groupBy("keywords").agg(F.sum("c").alias("pop"))
    max_seen = counts.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    ranked = global_positions(pop, [F.desc("pop"), F.asc("keywords")], "r").where(F.col("r") <= n + max_seen)
    listed = ranked
    seen = counts.select("user_id", "keywords").join(listed, "keywords").select("user_id", "r")
    s_u = users.join(seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("s")), "user_id", "left").select(
        "user_id", F.coalesce("s", F.lit(0)).alias("s")
    )
    cand = s_u.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("s") + n)).alias("r"))
    unseen = cand.join(seen, ["user_id", "r"], "left_anti").join(listed, "r")
    w = Window.partitionBy("user_id").orderBy("r")
    return unseen.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n).select(
        "user_id", F.col("pos").cast("int"), "keywords", F.col("pop").cast("double").alias("score")
    )


def _dense_ids(df: DataFrame, col: str, name: str) -> DataFrame:
    from clicklens.operators.ordering import global_positions

    return global_positions(df.select(col).distinct(), [F.asc(col)], name).withColumn(name, F.col(name).cast("int"))


def als_recommend(counts: DataFrame, users: DataFrame, n: int, seed: int = 3) -> DataFrame:
    """Per user, the ``n`` best unseen topics by an implicit-feedback ALS
    model of all cookies' topic counts (score = predicted preference), padded
    with popular unseen topics when the model offers fewer."""
    uid = _dense_ids(counts, "user_id", "u")
    iid = _dense_ids(counts, "keywords", "i")
    ratings = counts.join(uid, "user_id").join(iid, "keywords").select(
        "u", "i", F.log1p("c").alias("rating")
    )
    als = ALS(
        userCol="u", itemCol="i", ratingCol="rating", implicitPrefs=True, rank=16, maxIter=10,
        regParam=0.05, alpha=20.0, seed=seed, coldStartStrategy="drop",
    )
    model = als.fit(ratings)
    # Users are asked for in groups by how many topics they searched, rounded up
    # to a power of two, so that n unseen ones remain for each.
    searched = counts.groupBy("user_id").agg(F.ceil(F.log2(F.count("keywords"))).cast("int").alias("size"))
    subset = users.join(uid, "user_id").join(searched, "user_id").select("u", "size")
    recs = None
    for (size,) in subset.select("size").distinct().collect() or [(0,)]:
        some = model.recommendForUserSubset(subset.where(F.col("size") == size).select("u"), n + 2**size)
        recs = some if recs is None else recs.union(some)
    recs = recs.select("u", F.explode("recommendations").alias("x"))
    recs = recs.select("u", F.col("x.i").alias("i"), F.col("x.rating").alias("score"))
    named = recs.join(uid, "u").join(iid, "i").select("user_id", "keywords", "score")
    unseen = named.join(counts.select("user_id", "keywords"), ["user_id", "keywords"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("keywords"))
    best = unseen.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)
    # Popular unseen topics follow where the model offers fewer than n.
    low = best.groupBy("user_id").agg(F.min("score").alias("low"))
    more = popular_unseen(counts, users, n).join(best.select("user_id", "keywords"), ["user_id", "keywords"], "left_anti")
    more = more.join(low, "user_id", "left").select(
        "user_id", "keywords", (F.coalesce("low", F.lit(0.0)) - F.col("pos")).alias("score"), (F.col("pos") + n).alias("pos")
    )
    ranked = best.select("user_id", "keywords", "score", "pos").unionByName(more).withColumn(
        "pos", F.row_number().over(Window.partitionBy("user_id").orderBy("pos"))
    )
    return ranked.where(F.col("pos") <= n).select("user_id", "pos", "keywords", F.col("score").cast("double"))


# ---- general estimators over feature columns ---------------------------------------------

def _assembled(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip").transform(df)


def classify(df: DataFrame, features: list[str], label: str, max_iter: int = 100):
    """Logistic regression on standardised feature columns; returns the model."""
    from pyspark.ml.classification import LogisticRegression

    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="skip"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(labelCol=label, featuresCol="features", maxIter=max_iter),
        ]
    )
    return pipe.fit(df)


def regress(df: DataFrame, features: list[str], label: str):
    """Least-squares linear regression; returns the model."""
    from pyspark.ml.regression import LinearRegression

    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip"),
            LinearRegression(labelCol=label, featuresCol="features"),
        ]
    )
    return pipe.fit(df)


def cluster(df: DataFrame, features: list[str], k: int, seed: int = 1):
    """k-means on feature columns; returns the model."""
    return KMeans(k=k, seed=seed, featuresCol="features").fit(_assembled(df, features))


def recommend(counts: DataFrame, user: str, item: str, weight: str, n: int, seed: int = 1) -> DataFrame:
    """Top ``n`` unseen items per user from an implicit ALS model of
    (user, item, weight) rows; ids may be any type."""
    renamed = counts.select(
        F.col(user).alias("user_id"), F.col(item).alias("keywords"), F.col(weight).alias("c")
    )
    users = renamed.select("user_id").distinct()
    out = als_recommend(renamed, users, n, seed)
    return out.select(F.col("user_id").alias(user), "pos", F.col("keywords").alias(item), "score")


def evaluate(predictions: DataFrame, metric: str, label: str = "label", prediction: str = "prediction") -> float:
    """Evaluate predictions: areaUnderROC/areaUnderPR (binary), rmse/mae/r2
    (regression) or accuracy/f1 (multiclass)."""
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

    if metric in ("areaUnderROC", "areaUnderPR"):
        return BinaryClassificationEvaluator(rawPredictionCol=prediction, labelCol=label, metricName=metric).evaluate(predictions)
    if metric in ("rmse", "mae", "r2", "mse"):
        return RegressionEvaluator(predictionCol=prediction, labelCol=label, metricName=metric).evaluate(predictions)
    return MulticlassClassificationEvaluator(predictionCol=prediction, labelCol=label, metricName=metric).evaluate(predictions)
