"""Quality checks of the learned models on held-out data, and the laws the
clustering must satisfy."""

import math
from collections import defaultdict

import pytest

from clicklens.operators.ml import settled_centres
from clicklens.plans import learning as LR
from tests.conftest import assert_matches_sql, duck


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_robot_classifier_auc(spark, sf):
    got = {r.user_id: (r.p_robot, r.predicted) for r in LR.classify_robot_cookies(spark, sf).collect()}
    labels = dict(duck(sf, "SELECT user_id, is_robot FROM cookie_labels"))
    assert got
    for u, (p, pred) in got.items():
        assert 0.0 <= p <= 1.0 and pred == (1 if p >= 0.5 else 0)
    pairs = [(p, labels[u]) for u, (p, _) in got.items()]
    if len({y for _, y in pairs}) == 2:
        assert _auc(pairs) >= 0.75


def test_forecast_beats_hour_of_day_mean(spark, sf):
    got = {r.hour_start.replace(tzinfo=None): (r.predicted, r.actual) for r in LR.forecast_hourly_volume(spark, sf).collect()}
    assert len(got) == 168
    counts = dict(
        duck(
            sf,
            """SELECT date_trunc('hour', (log_day::TIMESTAMP + to_seconds(substr(logtime,1,2)::INT*3600
                      + substr(logtime,4,2)::INT*60 + substr(logtime,7,2)::INT))), count(*)
               FROM search_log
               WHERE regexp_full_match(logtime, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') GROUP BY 1""",
        )
    )
    from datetime import datetime, timedelta

    base = datetime(2026, 5, 1)
    by_hod = defaultdict(list)
    for h in range(21 * 24):
        t = base + timedelta(hours=h)
        by_hod[t.hour].append(counts.get(t, 0))
    mean = {h: sum(v) / len(v) for h, v in by_hod.items()}
    model_err = sum(abs(p - a) for p, a in got.values())
    base_err = sum(abs(mean[t.hour] - a) for t, (_, a) in got.items())
    for t, (_, a) in got.items():
        assert a == counts.get(t, 0)
    assert model_err <= 1.1 * base_err


def test_clusters_satisfy_laws(spark, sf):
    rows = LR.cluster_cookie_profiles(spark, sf).collect()
    prof = defaultdict(lambda: [0] * 24)
    tot = defaultdict(int)
    for u, h, c in duck(
        sf,
        """SELECT user_id, substr(logtime,1,2)::INT, count(*) FROM search_log
           WHERE user_id <> '' AND regexp_full_match(logtime, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
           GROUP BY 1, 2""",
    ):
        prof[u][h] += c
        tot[u] += c
    vec = {u: [x / tot[u] for x in v] for u, v in prof.items() if tot[u] >= 20}
    assert {r.user_id for r in rows} == set(vec)
    members = defaultdict(list)
    for r in rows:
        members[r.cluster_id].append(r.user_id)
    assert sorted(members) == [0, 1, 2, 3]
    cent = {k: [sum(vec[u][i] for u in us) / len(us) for i in range(24)] for k, us in members.items()}

    def dist(a, b):
        return math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b)))

    for r in rows:
        d = dist(vec[r.user_id], cent[r.cluster_id])
        assert abs(d - r.distance) < 1e-6
        assert d <= min(dist(vec[r.user_id], c) for c in cent.values()) + 1e-9


def test_recommendations_beat_popularity(spark, sf):
    rows = LR.recommend_topics(spark, sf).collect()
    train = duck(
        sf,
        """SELECT user_id, keywords, count(*) FROM search_log
           WHERE log_day <= DATE '2026-05-21' AND user_id <> '' AND keywords IS NOT NULL GROUP BY 1, 2""",
    )
    later = defaultdict(set)
    for u, k in duck(sf, "SELECT user_id, keywords FROM search_log WHERE log_day > DATE '2026-05-21'"):
        later[u].add(k)
    seen = defaultdict(set)
    n_rows = defaultdict(int)
    pop = defaultdict(int)
    for u, k, c in train:
        seen[u].add(k)
        n_rows[u] += c
        pop[k] += c
    users = {u for u, n in n_rows.items() if n >= 5}
    recs = defaultdict(list)
    for r in rows:
        recs[r.user_id].append((r.pos, r.keywords, r.score))
    assert set(recs) == users
    for u, items in recs.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(1, 11))
        assert len({k for _, k, _ in items}) == 10
        assert not any(k in seen[u] for _, k, _ in items)
        scores = [s for _, _, s in items]
        assert all(a >= b for a, b in zip(scores, scores[1:]))
    order = sorted(pop, key=lambda k: (-pop[k], k))
    base_hits = 0
    for u in users:
        top = [k for k in order if k not in seen[u]][:10]
        base_hits += any(k in later[u] for k in top)
    hits = sum(any(k in later[u] for _, k, _ in recs[u]) for u in users)
    assert hits >= base_hits


def test_recommendations_for_users_of_many_topics_come_from_the_model(spark):
    from clicklens.operators import ml

    rows = [("many", f"t{i:03}", 5) for i in range(100)] + [(f"u{j}", f"t{i:03}", 1) for j in range(12) for i in range(j, 120, 7)]
    found = ml.als_recommend(spark.createDataFrame(rows, "user_id string, keywords string, c long"), spark.createDataFrame([("many",)], "user_id string"), 5).collect()
    # Topics that only popularity suggests are scored at least 1 below the model's.
    assert len(found) == 5 and min(r.score for r in found) > -0.5
    assert all(r.keywords >= "t100" for r in found)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_related_topics_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(LR.related_topics(spark, folder), folder, LR.RELATED_TOPICS_SQL)


def test_pairs_of_topics_are_formed_once(spark, tiny):
    """The result starts from the stored pairs, not from the choices that they were formed of."""
    read = LR.related_topics(spark, tiny).inputFiles()
    assert any("/pairs-" in f for f in read) and not any("/other-users-" in f for f in read)


def test_no_cluster_stays_empty(spark):
    points = spark.createDataFrame([(str(i), [float(x), 0.0]) for i, x in enumerate((0, 1, 2, 50, 51, 90))], "user_id string, profile array<double>")
    centres = settled_centres(points, [[1.0, 0.0], [1000.0, 0.0], [-1000.0, 0.0]])
    assert sorted(c[0] for c in centres) == [1.0, 50.5, 90.0]
    alike = points.where("user_id < 2")
    assert {c[0] for c in settled_centres(alike, [[0.0, 0.0], [9.0, 0.0], [1000.0, 0.0]])} >= {0.0, 1.0}
