"""Topics of reviews: inference against plain steps, planted subjects, and no influence of partitions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from reviewmart.operators import lda
from reviewmart.plans import models as ML


def test_digamma_and_trigamma():
    assert lda.digamma(np.array([0.125, 1.0, 10.0])) == pytest.approx([-8.3884926633, -0.5772156649, 2.2517525891])
    assert lda.trigamma(np.array([1.0, 10.0])) == pytest.approx([np.pi**2 / 6, 0.1051663357])


def test_texts_settle_in_few_steps_where_plain_steps_do(monkeypatch):
    rng, k, n_words = np.random.default_rng(3), 4, 60
    topics = rng.dirichlet(np.full(n_words, 0.1), k).T + 1e-6
    prior = np.full(k, 1 / k)
    texts = [rng.choice(n_words, 80, p=(p := topics @ rng.dirichlet(np.full(k, 0.3))) / p.sum()) for _ in range(50)] + [np.array([], int)]
    steps = []
    digamma = lda.digamma
    monkeypatch.setattr(lda, "digamma", lambda x: steps.append(len(x)) or digamma(x))
    sums = np.zeros((n_words, k))
    found = lda.infer(pa.array(texts, pa.list_(pa.int64())), np.arange(n_words), topics.astype(np.float32), prior, sums)
    assert sum(steps) <= 30 * len(texts)
    assert not found[-1].any() and sums.sum() == pytest.approx(50 * 80, rel=1e-4)
    for text, mixture in zip(texts[:-1], found):
        plain = np.full(k, 1 / k + len(text) / k)
        for _ in range(3000):
            shares = topics[text] * np.exp(digamma(plain))
            plain = prior + (shares / shares.sum(axis=1, keepdims=True)).sum(axis=0)
        assert np.abs(plain - mixture).max() < 0.1


def test_topics_tell_subjects_apart_in_any_partitions(spark):
    rng = np.random.default_rng(8)
    # Made-up reviews, each of words of one of two subjects.
    rows = [(1, i, " ".join(f"{'ab'[i % 2]}{w}" for w in rng.integers(0, 15, 30))) for i in range(400)]
    found = []
    for partitions in (1, 5):
        reviews = spark.createDataFrame(rows, "cid long, id_review long, review_str string").repartition(partitions)
        found.append({r.id_review: r.topic_weights for r in ML.review_topics(reviews, k=2).collect()})
        terms = ML.review_topic_terms(reviews, k=2, terms=5).collect()
        assert [len({t[0] for t in r.terms}) for r in terms] == [1, 1]
    first, second = (np.array([f[i] for i in range(len(rows))]) for f in found)
    assert np.allclose(first, second, atol=0.01)
    assert len(set(first[::2].argmax(axis=1))) == 1 and set(first[::2].argmax(axis=1)) != set(first[1::2].argmax(axis=1))
