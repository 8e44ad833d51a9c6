"""Importance resampling: documents drawn so that their words resemble a target corpus.

Texts are lower-cased (A-Z only) and split into words with their offsets by an
untrained split of the tokenizers library. Pairs of offsets cut out runs of up
to ``longest_run`` words, whose checksums fall into buckets. A bucket gains as
much as target texts have it more often than all documents; a document's weight
is the sum of its runs' gains. Adding Gumbel noise from a hash of the id and
taking the highest scores draws without replacement in proportion to the
weights, alike on every run.

Gains and noise are whole thousandths, so sums don't depend on their order.
NULL text counts as empty, has no runs and weight 0; very long texts are read
whole. Documents below ``least_words`` words are never drawn. Equal scores go
to the smaller id, rows without an id last; repeated rows are drawn each for
itself. Empty tables give an empty one; an empty target gains everywhere alike.
Other columns are ignored.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ..operators.keys import number_rows
from ..session import checkpoint
from .word_ids import REMEMBERED_WORDS, Remembered

# What separates words: all of ASCII but digits and lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP = re.compile(_BETWEEN)
_SCALE = 1000


class Runs:
    """Cuts texts into runs of words and tells a run's bucket."""

    def __init__(self, longest: int, buckets: int):
        self._split = Split(Regex(_BETWEEN), "removed")
        self._longest = longest
        self.bucket = Remembered(lambda run: zlib.crc32(_GAP.sub(" ", run).encode()) % buckets)

    def __call__(self, text: str | None) -> tuple[int, list[str]]:
        """Number of words, and all runs, as they stand in the lower-cased text."""
        lowered = (text or "").encode().lower().decode()
        offsets = [span for _, span in self._split.pre_tokenize_str(lowered)] if lowered else []
        windows = (zip(offsets, offsets[size:]) for size in range(self._longest))
        return len(offsets), [lowered[first[0] : last[1]] for pairs in windows for first, last in pairs]


def cut_runs(docs: DataFrame, longest_run: int, buckets: int) -> DataFrame:
    """``docs`` with n_words and the buckets of all runs, as unsigned 32-bit integers, in place of its text."""
    others = [c for c in docs.columns if c != "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = Runs(longest_run, buckets)
        for batch in batches:
            if len(runs.bucket) > REMEMBERED_WORDS:
                runs.bucket.clear()
            found = [(n, np.array([runs.bucket[run] for run in some], "<u4").tobytes()) for n, some in map(runs, batch.column(len(others)).to_pylist())]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*others, "n_words", "runs"])

    kept = docs.select(*others, "text")
    return kept.mapInArrow(cut, kept.select(*others).schema.add("n_words", "long").add("runs", "binary"))


def histogram(cut: DataFrame, buckets: int) -> np.ndarray:
    """How many of all ``runs`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            found += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=buckets)
        filled = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(found[filled])], names=["bucket", "n"])

    # At most ``buckets`` rows come back.
    sums = cut.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, dtype=np.int64)
    total[sums["bucket"].to_numpy(dtype=np.int64)] = sums["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log of how much likelier each bucket is in the target."""
    everywhere, wanted = float(source.sum() + len(source)), float(target.sum() + len(target))
    pairs = zip(source.tolist(), target.tolist(), strict=True)
    return [math.floor(_SCALE * math.log((t + 1) * everywhere / ((s + 1) * wanted))) for s, t in pairs]


def weigh(cut: DataFrame, gains: list[int]) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of cut documents: the number of runs and the sum of their gains."""
    held = cut.sparkSession.sparkContext.broadcast(np.array(gains))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(runs, "<u4") for runs in batch.column(2).to_pylist()]
            columns = [pa.array([len(f) for f in found], pa.int64()), pa.array([int(held.value[f].sum()) for f in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["doc_id", "n_words", "n_features", "weight"])

    return cut.select("doc_id", "n_words", "runs").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int, doc_id: Column) -> Column:
    """Thousandths of Gumbel noise from a hash of the seed and the id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.left(F.sha2(key, 256), F.lit(8)), 16, 10).cast("double")
    return F.floor(-_SCALE * F.log(-F.log((drawn + 0.5) / float(1 << 32)))).cast("long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    seed: int = 2024,
    longest_run: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (doc_id, text) of ``least_words`` or more to resemble ``target`` (text).

    Returns every document: doc_id, n_words, n_features, weight, score and
    rank, which numbers the drawn ones from 1 and is NULL for all others.
    """
    # Splitting texts takes most of the time, so it happens once, between the two passes over the runs.
    cut = checkpoint(cut_runs(docs.select(F.col("doc_id").cast("long"), "text"), longest_run, buckets))
    gains = bucket_gains(histogram(cut, buckets), histogram(cut_runs(target.select("text"), longest_run, buckets), buckets))
    scored = weigh(cut, gains).withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("doc_id")))
    scored = checkpoint(scored)
    eligible = scored.filter(F.col("n_words") >= least_words)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ranked, n = number_rows(eligible, order, "rank", single_task_rows=0)
    drawn = F.when(F.col("rank") <= n * percent // 100, F.col("rank"))
    others = scored.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", drawn).unionByName(others)
