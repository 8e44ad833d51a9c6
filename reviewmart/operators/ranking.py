"""Top-k selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps k
    rows, then one merge of those); the rank window then runs over k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_frequent(df: DataFrame, key: str, value: str, rows: Column | None = None) -> DataFrame:
    """(key, value): each key's most frequent non-NULL value, ties to the smallest.

    ``rows`` is the aggregate that counts a value's rows, if a row stands for several.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg((F.count(F.lit(1)) if rows is None else rows).alias("__n"))
    return counted.groupBy(key).agg(F.min_by(value, F.struct(-F.col("__n"), F.col(value))).alias(value))
