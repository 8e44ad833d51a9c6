"""Surrogate keys: gap-free 1..N numbering.

A global ``row_number()`` moves every row into one task, which is only
acceptable for a table of checked, bounded size. Larger tables are
range-partitioned and sorted (a distributed sort), each row is tagged with
its partition and position, the tagged rows are checkpointed so the tags are
stable, and a running total of the per-partition counts -- one row per
partition, a table bounded by the partition count -- is broadcast back as
each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint

_SEQ = "__seq"
_PART = "__part"
_OFFSET = "__offset"
_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


# Row count up to which numbering runs as one ordered window in one task.
SINGLE_TASK_ROWS = 1_000_000


def number_rows(
    df: DataFrame, order: list[Column], name: str, single_task_rows: int = SINGLE_TASK_ROWS
) -> tuple[DataFrame, int]:
    """Add ``name`` numbering the rows 1..N in ``order``; also return N.

    The rows are checkpointed and counted first. Up to ``single_task_rows``
    rows -- a proven bound -- one ordered window numbers them; beyond it the
    distributed numbering below is used. Ties get distinct consecutive
    numbers in an unspecified order, so pass an order unique over the rows.
    """
    staged = checkpoint(df)
    total = staged.count()
    if total <= single_task_rows:
        numbered = staged.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        return numbered, total
    return _number_rows_distributed(staged, order, name), total


def _number_rows_distributed(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    tagged = checkpoint(df.orderBy(*order).withColumn(_SEQ, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(_SEQ), _PARTITION_SHIFT)
    counts = tagged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = checkpoint(
        counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    )
    local = F.col(_SEQ) - F.shiftleft(F.col(_PART), _PARTITION_SHIFT)
    return (
        tagged.withColumn(_PART, part)
        .join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_OFFSET) + local + F.lit(1)).cast("bigint"))
        .drop(_SEQ, _PART, _OFFSET)
    )


def rank_distinct_values(values: DataFrame, column: str, key: str) -> tuple[DataFrame, int]:
    """Number the distinct values of ``column`` 1..N ascending, NULL first; return (key, column) and N."""
    distinct = values.select(column).distinct()
    numbered, n = number_rows(distinct, [F.col(column).asc_nulls_first()], key)
    return numbered.select(key, column), n
