"""Churn model accuracy on held-out users, PageRank against a brute-force
power iteration, and the shape of recommendations and segments."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tunestar import jobs
from tunestar.ml import recommend
from tunestar.plans import activity


def _auc(scores, labels) -> float:
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_churn_model_beats_chance_on_held_out_users(spark):
    scored = jobs.churn_prediction(spark, data_dir("sf0.1")).collect()
    users = {r.user_id for r in scored}
    assert len(users) == len(scored)
    held = [r for r in scored if r.is_holdout]
    assert 0.1 < len(held) / len(scored) < 0.3
    assert all(0.0 <= r.churn_score <= 1.0 for r in scored)
    churned = sum(r.label for r in held)
    assert churned >= 20
    assert _auc([r.churn_score for r in held], [r.label for r in held]) >= 0.65


def test_pagerank_matches_power_iteration(spark):
    events = jobs.T.listen_events(spark, data_dir("sf0.01"))
    got = {r.artist: r.rank for r in jobs.artist_influence_rank(spark, data_dir("sf0.01")).collect()}
    nodes, edges = activity.artist_transition_graph(events)
    names = sorted(r.node for r in nodes.collect())
    ix = {a: i for i, a in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for r in edges.collect():
        w[ix[r.src], ix[r.dst]] += r.weight
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        done = np.abs(new - r).sum() < 1e-12
        r = new
        if done:
            break
    assert set(got) == set(names)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[a] - r[ix[a]]) for a in names) < 1e-8


def test_recommendations_are_unplayed_catalogue_songs(spark):
    recs = jobs.song_recommendations(spark, data_dir("sf0.01"))
    fact = jobs.build_ft_songplays(spark, data_dir("sf0.01"))
    assert recs.join(fact.select("user_id", "song_id").distinct(), ["user_id", "song_id"], "left_semi").count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("song_id").alias("d"))
    assert per_user.where("n > 10 or n <> d").count() == 0
    assert per_user.count() == fact.select("user_id").distinct().count()


def test_segments_cover_every_user_once(spark):
    seg = jobs.user_segments(spark, data_dir("sf0.01"))
    users = jobs.T.listen_events(spark, data_dir("sf0.01")).where("userId is not null and ts is not null").select("userId").distinct().count()
    assert seg.count() == users == seg.select("user_id").distinct().count()
    assert seg.select("segment").distinct().count() == 4


def test_segments_repeat_with_the_same_seed(spark):
    first = {r.user_id: r.segment for r in jobs.user_segments(spark, data_dir("sf0.01")).collect()}
    second = {r.user_id: r.segment for r in jobs.user_segments(spark, data_dir("sf0.01")).collect()}
    assert first == second


def test_recommendations_read_the_songplays_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(user):
        read.add(1)
        return user

    plays = [(u, f"s{(u * k) % 11}") for u in range(1, 9) for k in range(1, 6)]
    fact = spark.createDataFrame(plays, "user_id int, song_id string").select(counted.asNondeterministic()("user_id").alias("user_id"), "song_id")
    assert recommend.recommend_songs(fact, k=2, max_iter=1).count() > 0
    assert read.value == len(plays)
