"""Latent Dirichlet allocation by online variational Bayes, with texts inferred in blocks.

The model and its updates are those of Spark ML's online ``LDA``. Nearly all of
its time goes into finding each text's mixture, which takes a few hundred small
steps a text. Here a task takes many texts through a step at once, and Newton's
method replaces most steps, so about fifteen are enough.

Texts are dealt over the rounds by a hash of their row, so each counts in
exactly one round, and neither the order of rows nor partitions matter. A task
holds ``k`` numbers for every distinct word; texts stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint, spread

ROUNDS = 20
# A round's weight is (_DELAY + round) ** -_DECAY.
_DELAY, _DECAY = 1024, 0.51
# Words, about, that are worked on at once, padding included.
_CELLS = 1 << 17
# A text is settled when a step changes its parameters by less than this on average; more for very long texts, whose sums are less exact.
_SETTLED, _SETTLED_A_WORD = 1e-3, 1e-6
# Leaps after which only plain steps follow, which always settle.
_LEAPS = 60
_LEAST_PIVOT = 0.02
_TINY = np.float32(1e-30)


def digamma(x: np.ndarray) -> np.ndarray:
    """The logarithmic derivative of the gamma function, for positive numbers."""
    # Six steps up, their reciprocals added in pairs, then the asymptotic series.
    q, y = x * (x + 5), x + 6
    i = 1 / (y * y)
    return np.log(y) - 0.5 / y - i * (1 / 12 - i * (1 / 120 - i / 252)) - (2 * x + 5) * (1 / q + 1 / (q + 4) + 1 / (q + 6))


def trigamma(x: np.ndarray) -> np.ndarray:
    """The derivative of :func:`digamma`."""
    y = x + 6
    i = 1 / (y * y)
    return sum(1 / (x + n) ** 2 for n in range(6)) + 1 / y + i / 2 + i / y * (1 / 6 - i * (1 / 30 - i / 42))


@dataclass
class Topics:
    """A fitted model: for each word (by hash, ascending) its weight in each topic, and the mixtures' prior."""

    vocabulary: np.ndarray
    weights: np.ndarray
    prior: np.ndarray
    words: DataFrame

    def likely(self) -> np.ndarray:
        """How strongly each word speaks for each topic; only a word's own proportions matter."""
        logs = digamma(self.weights) - digamma(self.weights.sum(axis=0))
        return np.exp(logs - logs.max(axis=1, keepdims=True)).astype(np.float32)


def _leap(way: np.ndarray, found: np.ndarray, hold: np.ndarray) -> np.ndarray:
    """Where Newton's method leads from ``found``; ``hold`` is the identity less the symmetric derivative of a step.

    Where the bound curves upwards, pivots turn their sign, so the leap still climbs instead of heading for a saddle.
    """
    root = np.sqrt(trigamma(found))
    leap, pivots = root * way, np.empty_like(way)
    topics = way.shape[1]
    for i in range(topics):
        pivots[:, i] = np.maximum(np.abs(hold[:, i, i]), _LEAST_PIVOT)
        share = hold[:, i + 1 :, i] / pivots[:, i, None]
        leap[:, i + 1 :] -= share * leap[:, i, None]
        hold[:, i + 1 :, i + 1 :] -= share[:, :, None] * hold[:, None, i, i + 1 :]
    leap /= pivots
    for i in range(topics - 1, 0, -1):
        leap[:, :i] -= hold[:, i, :i] / pivots[:, :i] * leap[:, i, None]
    return leap / root


def _settle(likely: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Dirichlet parameters of texts' mixtures; ``likely`` is (text, topic, word), ``counts`` (text, word)."""
    length = counts.sum(axis=1, dtype=float)
    found = prior + length[:, None] / len(prior)
    settled, left = np.empty_like(found), np.arange(len(found))
    enough = _SETTLED + _SETTLED_A_WORD * length
    diagonal, leaps = np.arange(len(prior)), 0
    while len(left):
        shares = np.exp(digamma(found)).astype(np.float32)
        chance = (shares[:, None, :] @ likely)[:, 0] + _TINY
        expected = shares * (likely @ (counts / chance)[:, :, None])[:, :, 0]
        after = prior + expected
        settled[left] = after
        way = after - found
        moving = np.abs(way).mean(axis=1) >= enough
        if leaps < _LEAPS:
            leaps += 1
            bend = trigamma(found)
            scale = shares * np.sqrt(bend)
            parts = likely * (np.sqrt(counts) / chance)[:, None, :]
            hold = (parts @ parts.transpose(0, 2, 1)) * (scale[:, :, None] * scale[:, None, :])
            hold[:, diagonal, diagonal] += 1 - expected * bend
            leap = _leap(way, found, hold)
            # Parameters stay near or above the prior, below which none can settle.
            room = np.where(leap < 0, (0.9 * prior - found) / np.minimum(leap, -1e-30), np.inf).min(axis=1, keepdims=True)
            after = found + np.minimum(1, 0.9 * room) * leap
        found = after
        # Settled texts are taken out when they are many; until then they only get more exact.
        if moving.sum() <= 0.8 * len(left):
            left, found, enough, likely, counts = (a[moving] for a in (left, found, enough, likely, counts))
    return settled


def infer(words: pa.ListArray, vocabulary: np.ndarray, likely: np.ndarray, prior: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """Each text's Dirichlet parameters, zeros for texts without words; ``sums`` gains the words' expected counts by topic."""
    sizes = words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    numbers = np.searchsorted(vocabulary, words.flatten().to_numpy())
    text = np.repeat(np.arange(len(sizes)), sizes)
    pairs, repeats = np.unique(text * len(vocabulary) + numbers, return_counts=True)
    text, numbers = np.divmod(pairs, len(vocabulary))
    sizes = np.bincount(text, minlength=len(sizes))
    begins, order = np.cumsum(sizes) - sizes, np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
    found = np.zeros((len(sizes), len(prior)))
    while len(order):
        # Texts of like length together; the longest one sets the width.
        width = sizes[order[0]]
        rows, order = np.split(order, [max(1, _CELLS // width)])
        inside = np.arange(width) < sizes[rows][:, None]
        cells = begins[rows][:, None] + np.where(inside, np.arange(width), 0)
        counts = np.where(inside, repeats[cells], 0).astype(np.float32)
        block = np.ascontiguousarray(likely[numbers[cells]].transpose(0, 2, 1))
        found[rows] = _settle(block, counts, prior)
        if sums is not None:
            shares = np.exp(digamma(found[rows])).astype(np.float32)
            expected = counts / ((shares[:, None, :] @ block)[:, 0] + _TINY)
            for topic in range(len(prior)):
                weights = block[:, topic] * shares[:, topic, None] * expected
                sums[:, topic] += np.bincount(numbers[cells].ravel(), weights.ravel(), len(sums))
    return found


def _hashed(words: str) -> Column:
    # Words are told apart by 64-bit hashes, so their texts never leave the JVM.
    return F.transform(words, lambda w: F.xxhash64(w)).alias("__words")


def fit_topics(docs: DataFrame, words: str, place: str, k: int, seed: int) -> Topics | None:
    """``k`` topics of the arrays ``words``, every word counted; None without any word.

    ``place`` is a hash of the row, which decides in which round the text counts.
    """
    spark = docs.sparkSession
    # A plain explode makes Spark work out the arrays again to filter out empty ones.
    found = docs.select(F.explode_outer(words).alias("word")).distinct().filter(F.col("word").isNotNull())
    known = checkpoint(found.select("word", F.xxhash64("word").alias("hash")))
    vocabulary = np.sort(known.select("hash").toArrow()["hash"].to_numpy())
    if not len(vocabulary):
        return None
    start = np.random.default_rng(seed).gamma(100, 0.01, (len(vocabulary), k))
    model = Topics(vocabulary, start, np.full(k, 1 / k), known)
    names = [f"t{i}" for i in range(k)]
    for turn in range(ROUNDS):
        held = spark.sparkContext.broadcast((vocabulary, model.likely(), model.prior))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, logs, texts = np.zeros(held.value[1].shape), np.zeros(k), 0
            for batch in batches:
                found = infer(batch.column(0), *held.value, sums)
                found = found[found.any(axis=1)]
                logs += (digamma(found) - digamma(found.sum(axis=1, keepdims=True))).sum(axis=0)
                texts += len(found)
            used = np.flatnonzero(sums.any(axis=1))
            # The mixtures' logarithms and the number of texts travel as words of their own.
            columns = [pa.array([*used, -1, -2]), *[pa.array([*sums[used, i], logs[i], float(texts)]) for i in range(k)]]
            yield pa.RecordBatch.from_arrays(columns, names=["word", *names])

        part = spread(docs.filter(F.pmod(F.col(place), F.lit(ROUNDS)) == turn).select(_hashed(words)))
        partial = part.mapInArrow(expect, ", ".join(["word bigint", *[f"{n} double" for n in names]]))
        sums = partial.groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toPandas().sort_values("word")
        held.unpersist()
        found = sums[names].to_numpy()
        if not len(found) or not found[0, 0]:
            continue
        texts, logs, weight = found[0, 0], found[1], (_DELAY + turn + 1) ** -_DECAY
        # A round's texts stand for all texts.
        learned = np.zeros_like(model.weights)
        learned[sums["word"].to_numpy()[2:]] = found[2:] * ROUNDS
        model.weights = (1 - weight) * model.weights + weight * (learned + 1 / k)
        model.prior = _next_prior(model.prior, logs / texts, weight)
    return model


def _next_prior(prior: np.ndarray, logs: np.ndarray, weight: float) -> np.ndarray:
    """A weighted Newton step towards the prior under which mixtures with these mean logarithms are likeliest."""
    slope = digamma(prior.sum()) - digamma(prior) + logs
    bend = -trigamma(prior)
    shift = (slope / bend).sum() / (1 / trigamma(prior.sum()) + (1 / bend).sum())
    moved = prior - weight * (slope - shift) / bend
    return moved if (moved > 0).all() else prior


def mixtures(docs: DataFrame, words: str, out: str, model: Topics) -> DataFrame:
    """``docs``, which ``model`` was fitted to, with each row's mixture ``out`` in place of ``words``; NULL without words."""
    others = [c for c in docs.columns if c != words]
    held = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.likely(), model.prior))

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = infer(batch.column(len(others)), *held.value)
            total = found.sum(axis=1, keepdims=True)
            rows = [m if t else None for m, (t,) in zip((found / np.where(total, total, 1)).tolist(), total)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, pa.list_(pa.float64()))], names=[*others, out])

    schema = T.StructType([*docs.select(*others).schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))])
    return docs.select(*others, _hashed(words)).mapInArrow(mix, schema)


def leading_words(model: Topics, n: int) -> list[tuple[int, list[str], list[float]]]:
    """Each topic's number, its ``n`` leading words and their shares of the topic."""
    shares = model.weights / model.weights.sum(axis=0)
    leading = np.argsort(-shares, axis=0, kind="stable")[:n].T
    hashes = [int(h) for h in np.unique(model.vocabulary[leading])]
    # Only these words are looked up.
    words = {r["hash"]: r["word"] for r in model.words.filter(F.col("hash").isin(hashes)).collect()}
    return [(t, [words[int(h)] for h in model.vocabulary[at]], shares[at, t].tolist()) for t, at in enumerate(leading)]
