"""Bounded samples of labelled documents, and the probabilities fitted to them.

Which documents are drawn depends on a hash of their ids alone, so a sample is
the same on every run and the texts of all other documents are never moved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint

_STEPS = 1 << 30


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """Distinct (text, ``label``, weight) of about ``per_label`` documents with each value of ``label``.

    ``labels`` has (doc_id, ``label``), where ``label`` is 0 or 1; a document
    with both counts as 1. ``weight`` is how many labelled documents a drawn one
    stands for. NULL ids and labels are left out, as are labels without a
    document; NULL texts count as empty.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias(label))
    weights = {row[label]: max(1.0, row["count"] / per_label) for row in known.groupBy(label).count().collect()}
    weight = F.lit(1.0)
    for value, each in weights.items():
        weight = F.when(F.col(label) == value, each).otherwise(weight)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) / float(_STEPS)
    drawn = known.withColumn("weight", weight).filter(draw * F.col("weight") < 1)
    # About 2 * per_label ids, whatever the number of labels.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id")
    return checkpoint(texts.groupBy("text").agg(F.max(label).alias(label), F.sum("weight").alias("weight")))


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Intercept and slopes of a weighted logistic regression held near ``start``, by Newton's method."""
    x, found = np.column_stack([np.ones(len(features)), features]), start
    # Only the proportions of the weights count, so more labels still outweigh the start.
    weights = weights * (len(weights) / max(weights.sum(), 1e-12))
    while True:
        p = 1 / (1 + np.exp(-x @ found))
        slope = x.T @ (weights * (labels - p)) - (found - start)
        step = np.linalg.solve((x.T * (weights * p * (1 - p))) @ x + np.eye(len(start)), slope)
        found = found + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            return found
