"""Topic mixtures that do not depend on a seed: maximum likelihood from a start that word co-occurrence gives.

Each text's words are taken as drawn from a mixture of ``k`` word
distributions. Expectation maximisation finds the distributions and mixtures
that make all texts likeliest, but only the best ones near its start, so the
start decides. Here it comes from a bounded sample of texts: words whose
neighbours differ most from each other stand for one topic each, and their
neighbours are its first distribution. All texts and all words, however rare,
count in the rounds that follow; each round is one pass over the texts.

A task holds ``k`` numbers for every distinct word (64 bytes a word for eight
topics); texts and mixtures stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint

# Texts, about, that the start is worked out from, and the most frequent words that may stand for a topic.
START_TEXTS = 10_000
_START_WORDS = 2_000
# Rounds end when the likelihood's logarithm gains less than this share of itself.
_GAIN = 1e-7
_MIXING_ROUNDS = 30
_TINY = 1e-300


class Texts:
    """Word numbers and counts of a batch of texts in a row, all texts with at least one word."""

    def __init__(self, words: pa.ListArray, counts: pa.ListArray):
        sizes = words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        self.filled = np.flatnonzero(sizes)
        self.words, self.counts = words.flatten().to_numpy(), counts.flatten().to_numpy()
        self.starts = np.concatenate([[0], np.cumsum(sizes[self.filled])[:-1]]).astype(np.int64)
        self.text = np.repeat(np.arange(len(self.filled)), sizes[self.filled])

    def mix(self, topics: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """The likeliest mixture of each text, each word's expected count by topic, and the log likelihood."""
        weights = topics[self.words]
        mixtures = np.full((len(self.filled), topics.shape[1]), 1 / topics.shape[1])
        for _ in range(_MIXING_ROUNDS):
            shares = mixtures[self.text] * weights
            chance = np.maximum(shares.sum(axis=1), _TINY)
            shares *= (self.counts / chance)[:, None]
            mixtures = np.add.reduceat(shares, self.starts)
            mixtures /= mixtures.sum(axis=1, keepdims=True)
        return mixtures, shares, float(self.counts @ np.log(chance))


def first_topics(texts: list[tuple[np.ndarray, np.ndarray]], n_words: int, k: int) -> np.ndarray:
    """Word distributions (one column a topic) from the neighbours of ``k`` words that differ most."""
    frequent = np.zeros(n_words)
    for words, _ in texts:
        frequent[words] += 1
    able = np.flatnonzero(frequent >= max(2, min(20, len(texts) / 100)))
    able = np.sort(able[np.argsort(-frequent[able], kind="stable")][:_START_WORDS])
    together, place = np.zeros((len(able), len(able))), np.full(n_words, -1)
    place[able] = np.arange(len(able))
    for words, counts in texts:
        known = place[words] >= 0
        at, n, total = place[words[known]], counts[known], counts.sum()
        if total > 1:
            together[np.ix_(at, at)] += (np.outer(n, n) - np.diag(n)) / (total * (total - 1))
    neighbours = together / np.maximum(together.sum(axis=1, keepdims=True), _TINY)
    chosen, rest = [], neighbours - neighbours.mean(axis=0) if len(able) else neighbours
    while len(chosen) < min(k, len(able)):
        chosen.append(int((rest**2).sum(axis=1).argmax()))
        # After the first word, distances count from it; then from all that the chosen ones span.
        rest = neighbours - neighbours[chosen[0]] if len(chosen) == 1 else rest
        length = np.linalg.norm(rest[chosen[-1]])
        if len(chosen) > 1 and length > 0:
            rest = rest - np.outer(rest @ (rest[chosen[-1]] / length), rest[chosen[-1]] / length)
    topics = np.full((n_words, k), 1e-3 / max(n_words, 1))
    # Topics beyond the number of words start apart from each other.
    topics[np.arange(n_words), np.arange(n_words) % k] += 1e-4 / max(n_words, 1)
    for topic, word in enumerate(chosen):
        topics[able, topic] += neighbours[word]
    return topics / topics.sum(axis=0)


def topic_mixtures(docs: DataFrame, words: str, out: str, k: int = 8, common: float = 0.4) -> DataFrame:
    """``docs`` with ``out``, each row's mixture of ``k`` topics, in place of its array of ``words``.

    Words in more than the share ``common`` of the rows are stop words. Rows
    without other words get NULL. The order of rows and words has no influence.
    """
    others = [c for c in docs.columns if c != words]
    # Words are told apart by 64-bit hashes, so their texts never leave the JVM.
    hashed = checkpoint(docs.select(*others, F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w)).alias("__words")))
    rows = hashed.count()
    seen = hashed.select(F.explode(F.array_distinct("__words")).alias("word")).groupBy("word").count()
    vocabulary = np.sort(seen.filter(F.col("count") <= common * rows).select("word").toArrow()["word"].to_numpy())
    spark = docs.sparkSession
    if not len(vocabulary):
        return hashed.select(*others, F.lit(None).cast("array<double>").alias(out))
    known = spark.sparkContext.broadcast(vocabulary)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = []
            for found in batch.column(len(others)):
                unique, counts = np.unique(np.asarray(found.values), return_counts=True)
                at = np.minimum(np.searchsorted(known.value, unique), len(known.value) - 1)
                kept = known.value[at] == unique
                counted.append((at[kept], counts[kept].astype(float)))
            columns = [pa.array([c[i] for c in counted], pa.list_(t)) for i, t in enumerate((pa.int64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*others, "__words", "__counts"])

    schema = hashed.select(*others).schema.add("__words", T.ArrayType(T.LongType())).add("__counts", T.ArrayType(T.DoubleType()))
    texts = checkpoint(hashed.mapInArrow(number, schema))
    some = texts.filter(F.size("__words") > 1).select("__words", "__counts", F.xxhash64("__words", "__counts").alias("place"))
    some = some.filter(F.pmod("place", F.lit(max(rows, 1))) < START_TEXTS).orderBy("place").toArrow()
    topics = first_topics([(np.asarray(w.values), np.asarray(c.values)) for w, c in zip(some["__words"], some["__counts"])], len(vocabulary), k)

    likelihood = -np.inf
    while True:
        held = spark.sparkContext.broadcast(topics)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, total = np.zeros_like(held.value), 0.0
            for batch in batches:
                some = Texts(*batch.columns)
                if len(some.filled):
                    _, shares, gained = some.mix(held.value)
                    np.add.at(sums, some.words, shares)
                    total += gained
            used = np.flatnonzero(sums.any(axis=1))
            # The likelihood travels as a word of its own.
            columns = [pa.array([*used, -1]), *[pa.array([*sums[used, i], total]) for i in range(k)]]
            yield pa.RecordBatch.from_arrays(columns, names=["word", *names])

        names = [f"t{i}" for i in range(k)]
        partial = texts.select("__words", "__counts").mapInArrow(expect, ", ".join(["word bigint", *[f"{n} double" for n in names]]))
        sums = partial.groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toPandas().sort_values("word")
        gained = float(sums[names[0]].iloc[0])
        topics = np.zeros_like(topics)
        topics[sums["word"].to_numpy()[1:]] = sums[names].to_numpy()[1:]
        topics /= np.maximum(topics.sum(axis=0), _TINY)
        if gained - likelihood <= _GAIN * abs(gained):
            break
        likelihood = gained
    held = spark.sparkContext.broadcast(topics)

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some, found = Texts(*batch.columns[-2:]), [None] * batch.num_rows
            if len(some.filled):
                for row, mixture in zip(some.filled, some.mix(held.value)[0].tolist()):
                    found[row] = mixture
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(found, pa.list_(pa.float64()))], names=[*others, out])

    return texts.mapInArrow(mix, hashed.select(*others).schema.add(out, T.ArrayType(T.DoubleType())))
