"""Text quality by support vectors on naive Bayes features.

A text's features say which n-grams it has: runs of one and two words, and runs
of one to three word shapes. A shape tells letter case and the signs around a
word, and whether the word repeats the one before; it shows shouting, stray
symbols, tables and repetition in any language. Each feature is scaled by the
log of how much more often good texts have it than bad ones, and a linear model
with hinge loss is fitted to the scaled features by dual coordinate descent.
Margins of texts that were kept out of the fit turn into probabilities.

The model is fitted to a bounded sample of labelled texts. NULL text counts as
empty; empty texts have no features and lie on the border between good and bad.
Very long texts are read whole. Repeated rows are scored each for itself; an
empty table gives an empty one; other columns pass through. Without texts of
both labels all texts get one score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labels import fit_logistic
from .word_ids import REMEMBERED_WORDS, Remembered

# Documents of either label, about, that a model is fitted to.
LABELLED_DOCUMENTS = 6_000
_BUCKETS = 1 << 18
# Every so many texts of the sample are kept out of the fit, to turn margins into probabilities.
_KEPT_OUT = 5
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")
_REPEATED = re.compile(r"(.)\1+")
# Intercept and slope of the probability, from which fitting starts and strays as the kept-out texts ask.
_COEFFICIENTS = np.array([0.0, 3.0])
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shape(word: str) -> str:
    """The word with each run of letters as A, Aa or a, each number as 0, and each sign once."""
    cases = _LETTERS.sub(lambda m: "a" if m[0].islower() else "A" if m[0].isupper() and len(m[0]) > 1 else "Aa", word)
    return _REPEATED.sub(r"\1", _DIGITS.sub("0", cases))


def _hashed(word: str) -> tuple[int, int]:
    return zlib.crc32(word.lower().encode()), zlib.crc32(shape(word).encode(), 1)


def _runs(ids: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all runs of up to ``longest`` ids."""
    runs = [ids * _MIX]
    for size in range(1, min(longest, len(ids))):
        runs.append((runs[-1][:-1] ^ ids[size:]) * _MIX)
    return runs


def features(text: str | None, known: Remembered) -> np.ndarray:
    """Buckets of the n-grams that ``text`` has, each once."""
    words = (text or "").split()
    if not words:
        return np.zeros(0, dtype=np.int64)
    ids = np.array([known[w] for w in words], dtype=np.uint64)
    plain, shapes = ids[:, 0], ids[:, 1]
    shapes[1:] += plain[1:] == plain[:-1]
    found = np.concatenate([*_runs(plain, 2), *_runs(shapes, 3)])
    return np.unique(found >> np.uint64(64 - 18)).astype(np.int64)


@dataclass
class QualityModel:
    """The weight of each bucket, its squared scale, and what turns margins into probabilities."""

    weights: np.ndarray
    squares: np.ndarray
    coefficients: np.ndarray

    def margin(self, found: np.ndarray) -> float:
        """Distance from the border between good and bad texts; features have unit length."""
        return float(self.weights[found].sum() / np.sqrt(max(self.squares[found].sum(), 1e-12)))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each bucket, the log of how much more often good rows have it than bad ones."""
    counts = [np.ones(_BUCKETS), np.ones(_BUCKETS)]
    for found, label in zip(rows, good, strict=True):
        counts[label][found] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_hinge(rows: list[np.ndarray], values: np.ndarray, signs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Weights of the linear model with least norm and hinge loss, by dual coordinate descent.

    Row i has the ``values`` of its buckets, brought to unit length; ``signs`` are
    1 and -1; a row's dual variable lies between 0 and its cost. Rounds end when
    none moves a variable by more than a hundredth of the largest cost.
    """
    weights, duals, order = np.zeros(len(values)), np.zeros(len(rows)), np.random.default_rng(0)
    scaled = [values[found] / max(np.linalg.norm(values[found]), 1e-12) for found in rows]
    used = np.array([i for i, x in enumerate(scaled) if np.any(x)], dtype=np.int64)
    while len(used):
        worst = 0.0
        for i in order.permutation(used):
            gradient = signs[i] * (weights[rows[i]] @ scaled[i]) - 1
            dual = min(max(duals[i] - gradient, 0.0), costs[i])
            worst = max(worst, abs(dual - duals[i]))
            if dual != duals[i]:
                weights[rows[i]] += (dual - duals[i]) * signs[i] * scaled[i]
                duals[i] = dual
        if worst <= 0.01 * costs.max():
            break
    return weights


def learn(labelled: DataFrame) -> QualityModel:
    """Fit a model to ``labelled`` (text, quality, weight), a bounded sample of texts with quality 0 or 1."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(_hashed)
        for batch in batches:
            found = [features(text, known).astype(np.int32) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), *batch.columns[1:]], names=["found", "quality", "weight"])

    # The order decides which texts are kept out, so it must not depend on how the sample was read.
    ordered = labelled.select("text", F.col("quality").cast("int"), F.col("weight").cast("double"), F.xxhash64("text").alias("place"))
    sample = ordered.orderBy("place", "text").drop("place").mapInArrow(extract, "found array<int>, quality int, weight double").toArrow()
    rows = [row.values.to_numpy() for row in sample["found"]]
    good, stands_for = sample["quality"].to_numpy(), sample["weight"].to_numpy()
    kept_out = np.arange(len(rows)) % _KEPT_OUT == 0
    fitted = np.flatnonzero(~kept_out)
    scales, weights = np.zeros(_BUCKETS), np.zeros(_BUCKETS)
    if len(set(good[fitted].tolist())) == 2:
        some = [rows[i] for i in fitted]
        scales = log_count_ratios(some, good[fitted])
        # Both labels count alike, however many texts each has.
        costs = len(fitted) / (2 * np.bincount(good[fitted]))[good[fitted]]
        weights = fit_hinge(some, scales, 2.0 * good[fitted] - 1, costs)
    model = QualityModel((weights * scales).astype(np.float32), (scales**2).astype(np.float32), _COEFFICIENTS)
    margins = np.array([model.margin(rows[i]) for i in np.flatnonzero(kept_out)])
    model.coefficients = fit_logistic(margins[:, None], good[kept_out], stands_for[kept_out], _COEFFICIENTS)
    return model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` without its text, with score, the probability that a text is good."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in ("text", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = held.value, Remembered(_hashed)
        intercept, slope = model.coefficients.tolist()
        for batch in batches:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            margins = np.array([model.margin(features(text, known)) for text in batch.column(len(others)).to_pylist()])
            scores = pa.array(1 / (1 + np.exp(-intercept - slope * margins)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names=[*others, "score"])

    kept = docs.select(*others, "text")
    return kept.mapInArrow(run, kept.select(*others).schema.add("score", "double"))
