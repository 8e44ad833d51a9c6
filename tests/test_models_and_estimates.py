"""Learned models and estimates checked against held-out accuracy and exact counts."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewmart import queries as Q
from reviewmart.plans import models as ML
from reviewmart.plans import purchases as P
from reviewmart.plans import staging
from reviewmart.sources import files


def auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_classifier_quality_on_held_out_reviews(spark, medium):
    out = Q.review_sentiment_classifier(spark, medium).collect()
    raw = spark.read.parquet(f"{medium}/movie_review.parquet")
    held = raw.filter(F.col("id_review").isNotNull() & (F.col("id_review") % 5 == 0)).count()
    assert len(out) == held
    labels = [r.label for r in out]
    accuracy = sum(r.predicted == r.label for r in out) / len(out)
    assert accuracy >= 0.95
    assert auc(labels, [r.score for r in out]) >= 0.97
    assert all(0.0 <= r.score <= 1.0 and r.predicted == int(r.score >= 0.5) for r in out)


def test_segments_are_a_stable_clustering(spark, medium):
    rfm = P.customer_rfm(staging.stg_user_purchase(spark.read.parquet(f"{medium}/user_purchase.parquet")))
    seg = ML.customer_segments(rfm)
    points = {r.customer_id: (r.f_recency, r.f_frequency, r.f_monetary) for r in ML._standardized_features(rfm).collect()}
    assigned = {r.customer_id: (r.segment, r.distance) for r in seg.collect()}
    assert set(assigned) == set(points)
    members = {}
    for cid, (s, _) in assigned.items():
        members.setdefault(s, []).append(points[cid])
    assert len(members) == 4
    centers = {s: tuple(sum(p[i] for p in ps) / len(ps) for i in range(3)) for s, ps in members.items()}
    for cid, (s, d) in assigned.items():
        dists = {j: math.dist(points[cid], c) for j, c in centers.items()}
        assert d == pytest.approx(dists[s], abs=1e-9)
        best = min(dists.values())
        assert dists[s] <= best + 1e-9
        assert s == min(j for j, v in dists.items() if v <= best + 1e-9)


def test_recommendations_are_unbought(spark, small):
    purchases = staging.stg_user_purchase(spark.read.parquet(f"{small}/user_purchase.parquet"))
    recs = ML.product_recommendations(purchases).collect()
    bought = {
        (r.customer_id, r.stock_code)
        for r in purchases.filter(F.col("customer_id").isNotNull() & (F.col("quantity") > 0)).collect()
        if not (r.invoice_number or "").startswith("C")
    }
    per_customer = Counter(r.customer_id for r in recs)
    assert recs and max(per_customer.values()) <= 10
    assert not any((r.customer_id, r.stock_code) in bought for r in recs)
    for cid in per_customer:
        ranks = sorted(r.rank for r in recs if r.customer_id == cid)
        assert ranks == list(range(1, len(ranks) + 1))


def test_topics_give_a_mixture_per_review(spark, small):
    out = Q.review_topics(spark, small).collect()
    assert len(out) == spark.read.parquet(f"{small}/movie_review.parquet").count()
    mixed = [r for r in out if r.topic_weights is not None]
    assert len(mixed) >= 0.9 * len(out)
    for r in mixed:
        assert sum(r.topic_weights) == pytest.approx(1.0, abs=1e-6)
        assert r.topic_weights[r.topic] == max(r.topic_weights)
    assert all(r.topic is None for r in out if r.topic_weights is None)


def test_forecast_extends_each_country(spark, small):
    out = Q.monthly_revenue_forecast(spark, small).collect()
    countries = {r.country for r in out}
    assert all(sum(1 for r in out if r.country == c) == 3 for c in countries)
    assert all(r.months_ahead in (1, 2, 3) for r in out)


def likeliest_mixtures(texts: list[list[int]], n_words: int, k: int) -> np.ndarray:
    """The best of several plain searches for the mixtures under which the texts are likeliest."""
    counts = np.zeros((len(texts), n_words))
    for row, text in zip(counts, texts):
        np.add.at(row, text, 1)
    best = (-np.inf, None)
    for seed in range(12):
        topics = np.random.default_rng(seed).dirichlet(np.ones(n_words), k)
        mixtures = np.full((len(texts), k), 1 / k)
        for _ in range(400):
            ratio = counts / np.maximum(mixtures @ topics, 1e-300)
            mixtures, topics = mixtures * (ratio @ topics.T), topics * (mixtures.T @ ratio)
            mixtures, topics = (x / x.sum(axis=1, keepdims=True) for x in (mixtures, topics))
        best = max(best, (float((counts * np.log(np.maximum(mixtures @ topics, 1e-300))).sum()), mixtures), key=lambda b: b[0])
    return best[1]


def test_stable_topics_are_the_likeliest_in_any_order(spark):
    rng, k = np.random.default_rng(4), 3
    # Made-up texts: words of three subjects, and one word that stands everywhere.
    texts = []
    for _ in range(240):
        mixture = rng.dirichlet(np.full(k, 0.2))
        texts.append([int(rng.choice(k, p=mixture)) * 30 + int(rng.integers(30)) for _ in range(25)])
    rows = [(i, "common " + " ".join(f"w{w}" for w in text)) for i, text in enumerate(texts)]
    rows += [(900, None), (901, ""), (902, "Common!"), (3, rows[3][1].upper())]
    best = likeliest_mixtures(texts, 30 * k, k)
    for partitions in (1, 7):
        order = rng.permutation(len(rows))
        table = spark.createDataFrame([rows[i] for i in order], "id_critique long, critique_str string").repartition(partitions)
        got = ML.review_topics_stable(table, k).collect()
        assert len(got) == len(rows)
        assert all((r.mixture is None) == (r.id_critique >= 900) for r in got)
        found = {r.id_critique: r.mixture for r in got}
        mixtures = np.array([found[i] for i in range(len(texts))])
        assert np.allclose(mixtures.sum(axis=1), 1) and mixtures.min() >= 0
        close = max((np.abs(mixtures[:, list(p)] - best).max(axis=1) <= 0.1).mean() for p in itertools.permutations(range(k)))
        assert close >= 0.9
    assert ML.review_topics_stable(table.limit(0)).count() == 0


def test_models_on_empty_tables(spark, odd):
    reviews, purchases = (files.read_table(spark, odd, t).limit(0) for t in ("movie_review", "user_purchase"))
    for found in (
        ML.review_sentiment_classifier(reviews),
        ML.review_topics(reviews),
        ML.review_topic_terms(reviews),
        ML.product_recommendations(staging.stg_user_purchase(purchases)),
    ):
        assert found.count() == 0


def test_rare_words_count_in_topics(spark):
    rows = [(1, i, f"unheard{i} film plot") for i in range(20)]
    reviews = spark.createDataFrame([*rows, (1, 99, "onlyhere")], "cid long, id_review long, review_str string")
    assert all(r.topic_weights is not None for r in ML.review_topics(reviews, k=2).collect())
