"""Market-basket mining: baskets, frequent itemsets, rules and top co-occurring pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small, checkpoint
from .keys import number_rows
from .ranking import top_rows

# Pairs that a task holds before it adds up equal ones.
_HELD_PAIRS = 1 << 22


def baskets(lines: DataFrame, basket: Column, item: Column, keep: Column) -> DataFrame:
    """(basket, items): the sorted distinct non-NULL items of each non-NULL basket whose lines pass ``keep``.

    A basket's items are bounded by the catalogue, so collecting one basket's
    set in one task is safe.
    """
    rows = lines.filter(basket.isNotNull() & item.isNotNull() & keep).select(
        basket.alias("basket"), item.alias("item")
    )
    return rows.groupBy("basket").agg(F.array_sort(F.collect_set("item")).alias("items"))


def frequent_itemsets(basket_items: DataFrame, min_support: float) -> tuple[DataFrame, int, "FPGrowth"]:
    """(items, size, count, support) of every itemset in at least ``min_support`` of the baskets.

    Mined with Spark's parallel FP-growth; also returns the number of baskets and the model.
    """
    n = basket_items.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.0).fit(basket_items)
    sets = model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("count"),
        (F.col("freq") / F.lit(float(n) if n else 1.0)).alias("support"),
    )
    return sets, n, model


def association_rules(model, min_confidence: float) -> DataFrame:
    """Rules antecedent -> consequent (one item) with support, confidence and lift."""
    rules = model.associationRules.filter(F.col("confidence") >= F.lit(min_confidence))
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.get(F.col("consequent"), 0).alias("consequent"),
        F.col("support").cast("double"),
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
    )


def _count_pairs(limit: int):
    """Counts of the pairs (low, high) of different numbers up to ``limit`` within each array of distinct numbers."""

    def counted(pairs: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(pairs), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (found // (limit + 1), found % (limit + 1), counts)], names=["low", "high", "invoices"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            items = batch.column(0).flatten().to_numpy()
            basket = np.repeat(np.arange(batch.num_rows), batch.column(0).value_lengths().to_numpy())
            basket, items = basket[items <= limit], items[items <= limit]
            # Each item with the next one of its basket, then with the one after that, and so on.
            first, step = np.arange(len(items)), 1
            while len(first := first[first < len(items) - step]) and len(first := first[basket[first] == basket[first + step]]):
                one, other = items[first], items[first + step]
                held.append(np.minimum(one, other) * (limit + 1) + np.maximum(one, other))
                n, step = n + len(first), step + 1
                if n >= _HELD_PAIRS:
                    yield counted(held)
                    held, n = [], 0
        if held:
            yield counted(held)

    return run


def top_pairs(basket_items: DataFrame, k: int) -> tuple[DataFrame, int]:
    """The ``k`` item pairs in the most baskets, ties by (a, b); also the number of baskets.

    Exact without emitting every pair of every basket: a pair with count >= T
    needs both items with count >= T, so each round counts pairs among items
    at or above the threshold only, halving T until at least ``k`` pairs reach
    it (T = 1 counts all pairs, which is then the exact answer). Items are
    numbered by falling count, and tasks count the pairs of their own baskets.
    """
    held = checkpoint(basket_items)
    n = held.count()
    exploded = held.select("basket", F.explode("items").alias("item"))
    item_counts = exploded.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    numbered, size = number_rows(item_counts, [F.col("n").desc(), F.col("item").asc()], "number")
    numbered = checkpoint(numbered)
    numbers = checkpoint(
        exploded.join(broadcast_if_small(numbered.select("item", "number"), size), "item")
        .groupBy("basket")
        .agg(F.collect_list("number").alias("numbers"))
        .select("numbers")
    )
    # Fewer than m items above T allow fewer than m(m-1)/2 < k pairs, so start at
    # the count of the m-th most frequent item.
    m = math.ceil((1 + math.sqrt(1 + 8 * k)) / 2)
    threshold = numbered.filter(F.col("number") <= m).agg(F.min("n")).first()[0] or 1
    while True:
        frequent = numbered.filter(F.col("n") >= threshold).count()
        pairs = numbers.mapInArrow(_count_pairs(frequent), "low bigint, high bigint, invoices bigint")
        counted = checkpoint(pairs.groupBy("low", "high").agg(F.sum("invoices").alias("invoices")).filter(F.col("invoices") >= threshold))
        if threshold == 1 or counted.count() >= k:
            break
        threshold = max(1, threshold // 2)
    for number, name in (("low", "one"), ("high", "other")):
        names = numbered.select(F.col("number").alias(number), F.col("item").alias(name))
        counted = counted.join(broadcast_if_small(names, size), number)
    named = counted.select(F.least("one", "other").alias("stock_a"), F.greatest("one", "other").alias("stock_b"), "invoices")
    order = [F.col("invoices").desc(), F.col("stock_a").asc(), F.col("stock_b").asc()]
    return top_rows(named, order, k), n
