"""Ordered scans (previous row, running maximum) that never put one group in one task.

A window partitioned by a key sends the whole key to one task; with one key
holding a third of the rows that task is the job. Here the rows are
range-partitioned on (key, order), so a hot key spreads over many
partitions. Each partition is scanned locally, and the values that cross a
partition boundary come from a per-partition summary -- one row per
partition, bounded by the partition count -- broadcast back as a carry-in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint

_PART = "__part"


def _range_tagged(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    ordered = df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in sort_cols])
    return checkpoint(ordered.withColumn(_PART, F.spark_partition_id()))


def lag_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    prefix: str = "previous_",
) -> DataFrame:
    """Add ``prefix + c`` holding ``c`` of the previous row of the same key in ``order``.

    The first row of each key gets NULL. ``order`` should be unique within a key.
    """
    sort_cols = [*keys, *order]
    tagged = _range_tagged(df, sort_cols)
    position = F.struct(*[F.col(c) for c in sort_cols])
    summary = tagged.groupBy(_PART).agg(
        F.min_by(F.struct(*[F.col(k) for k in keys]), position).alias("__first"),
        F.max_by(F.struct(*[F.col(c).alias(f"__k_{c}") for c in keys], *[F.col(c).alias(f"__v_{c}") for c in columns]), position).alias("__last"),
    )
    carry = summary.select(
        _PART,
        F.col("__first"),
        F.lag("__last").over(Window.orderBy(_PART)).alias("__prev"),
    )
    within = Window.partitionBy(_PART, *keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = tagged.select(
        "*",
        F.row_number().over(within).alias("__rn"),
        *[F.lag(c).over(within).alias(f"__lag_{c}") for c in columns],
    )
    joined = local.join(F.broadcast(carry), _PART, "left")
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"__prev.__k_{k}"))
    from_previous_partition = (F.col("__rn") == 1) & F.col("__prev").isNotNull() & same_key
    out = joined
    for c in columns:
        out = out.withColumn(
            prefix + c,
            F.when(from_previous_partition, F.col(f"__prev.__v_{c}")).otherwise(F.col(f"__lag_{c}")),
        )
    return out.drop(_PART, "__first", "__prev", "__rn", *[f"__lag_{c}" for c in columns])


def running_max_before(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows whose integral ``order`` is strictly smaller.

    Rows sharing an ``order`` value never see each other: range partitioning
    keeps equal values in one partition, and the local frame is a RANGE frame
    ending one below the current value. NULL values are ignored.
    """
    tagged = _range_tagged(df, [order])
    part_max = tagged.groupBy(_PART).agg(F.max(value).alias("__pmax"))
    earlier_parts = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = part_max.select(_PART, F.max("__pmax").over(earlier_parts).alias("__carry"))
    earlier_rows = Window.partitionBy(_PART).orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("__local", F.max(value).over(earlier_rows))
    joined = local.join(F.broadcast(carry), _PART, "left")
    return joined.withColumn(out, F.greatest(F.col("__local"), F.col("__carry"))).drop(
        _PART, "__local", "__carry"
    )


def latest_match(left: DataFrame, right: DataFrame, keys: Sequence[str], at: str, columns: dict[str, str]) -> DataFrame:
    """``left`` with values of the latest row of ``right`` that has the same ``keys`` and is not after it (an as-of join).

    ``at`` orders the rows of both. ``columns`` maps columns of ``right`` to
    their names in the result; among rows with equal keys and ``at`` the one with
    the greatest values counts. Rows of ``left`` without a match, or with a NULL
    key or ``at``, get NULLs. Both sides are scanned as one ordered sequence, so
    a key with any number of rows spreads over many tasks.
    """
    names = F.struct(*[F.col(c).alias(name) for c, name in columns.items()])
    complete = F.lit(True)
    for c in [*keys, at]:
        complete &= F.col(c).isNotNull()
    matches = right.filter(complete).groupBy(*keys, at).agg(F.max(names).alias("__match"))
    asking = left.filter(complete).select(*keys, at, F.struct(*left.columns).alias("__row"))
    both = asking.withColumn("__asks", F.lit(1)).unionByName(matches.withColumn("__asks", F.lit(0)), allowMissingColumns=True)
    tagged = _range_tagged(both, [*keys, at, "__asks"])

    key, place = F.struct(*keys), F.struct(*keys, at, "__asks")
    found = F.col("__match").isNotNull()
    edges = tagged.groupBy(_PART).agg(
        F.min_by(key, place).alias("first"),
        F.max_by(F.when(found, F.struct(key.alias("key"), "__match")), F.when(found, place)).alias("last"),
    )
    # What the rows of a partition's first key take over: the latest match of that key in the partitions before.
    first = F.struct(F.col("first").alias("key"), F.lit(0).alias("order"), F.lit(None).cast(matches.schema["__match"].dataType).alias("match"))
    last = F.struct(F.col("last.key").alias("key"), F.lit(1).alias("order"), F.col("last.__match").alias("match"))
    ends = edges.select(_PART, F.explode(F.array(first, last)).alias("end")).select(_PART, "end.*")
    before = Window.partitionBy("key").orderBy(_PART, "order").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("__carried", F.last("match", ignorenulls=True).over(before)).filter("order = 0")
    carried = carried.select(_PART, F.col("key").alias("__first"), "__carried")

    so_far = Window.partitionBy(_PART, *keys).orderBy(at, "__asks").rowsBetween(Window.unboundedPreceding, 0)
    scanned = tagged.withColumn("__latest", F.last("__match", ignorenulls=True).over(so_far)).filter("__asks = 1")
    joined = scanned.join(F.broadcast(carried), _PART, "left")
    latest = F.coalesce("__latest", F.when(key == F.col("__first"), F.col("__carried")))
    matched = joined.select("__row", latest.alias("__latest")).select("__row.*", *[f"__latest.{name}" for name in columns.values()])
    return matched.unionByName(left.filter(~complete), allowMissingColumns=True)
