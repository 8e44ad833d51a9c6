"""Frequent items, counted in bounded memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Items tracked at once; estimates are off by at most 3.5 / 2^14 of all occurrences.
TRACKED = 10_000


def approx_top_words(words: Column, df: DataFrame, top: int = 50, counters: int = TRACKED) -> DataFrame:
    """(rank, word, occurrences) for the ``top`` most frequent words of ``words``, an array<string> column of ``df``.

    Spark's sketch of frequent items keeps at most ``counters`` of them in each
    task and merges the tasks' sketches; with fewer distinct words it is exact.
    """
    sketch = F.call_function("approx_top_k", F.col("word"), F.lit(top), F.lit(max(counters, top)))
    found = df.select(F.explode(words).alias("word")).agg(sketch.alias("top"))
    order = F.array_sort("top", lambda a, b: F.when(a["count"] != b["count"], F.when(a["count"] > b["count"], -1).otherwise(1)).when(a["item"] < b["item"], -1).otherwise(F.when(a["item"] > b["item"], 1).otherwise(0)))
    return found.select(F.posexplode(order).alias("place", "found")).select(
        (F.col("place") + 1).alias("rank"), F.col("found.item").alias("word"), F.col("found.count").alias("occurrences")
    )
