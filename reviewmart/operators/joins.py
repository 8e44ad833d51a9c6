"""Join operators that keep NULL keys out of the shuffle and check broadcast sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import BROADCAST_ROW_LIMIT, broadcast_if_small, checkpoint

# A join key with at least this many rows on the probing side is salted.
HOT_KEY_ROWS = 1_000_000
# A group with more than this share of all rows is broadcast; fewer than 1,000 groups can be.
LARGE_GROUP_SHARE = 1e-3


def join_groups(rows: DataFrame, groups: DataFrame, key: str | list[str], size: str) -> DataFrame:
    """``rows`` LEFT JOIN ``groups`` on ``key``, of which ``groups`` has unique values.

    ``size`` counts a group's rows. The rows of large groups stay where they
    are and get their group by a broadcast, whose size the share bounds; all
    other rows meet their groups in a shuffle. Pass materialised tables: both
    are read more than once.
    """
    keys = [key] if isinstance(key, str) else key
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = groups.filter(F.col(size) > total * LARGE_GROUP_SHARE)
    small = groups.filter(F.col(size) <= total * LARGE_GROUP_SHARE)
    in_large = rows.join(F.broadcast(large), keys)
    others = rows.join(F.broadcast(large.select(*keys)), keys, "left_anti").join(small, keys, "left")
    return in_large.unionByName(others)


def left_join_nonnull_key(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    right_columns: Sequence[str],
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, adding ``right_columns``.

    Rows whose key is NULL can never match; they skip the join and get NULLs,
    so they neither travel through the shuffle nor pile up in one task.
    """
    r = right.select(F.col(right_key).alias("__rk"), *right_columns)
    matched = left.filter(F.col(left_key).isNotNull()).join(
        r, F.col(left_key) == F.col("__rk"), "left"
    ).drop("__rk")
    nulls = left.filter(F.col(left_key).isNull())
    for name in right_columns:
        nulls = nulls.withColumn(name, F.lit(None).cast(right.schema[name].dataType))
    return matched.unionByName(nulls)


def left_join_salted(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    right_columns: Sequence[str],
    hot_rows: int | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` like :func:`left_join_nonnull_key`, safe for hot keys on the left.

    Keys with at least ``hot_rows`` left rows are found with one aggregation
    (combined map-side); there are at most (left rows / ``hot_rows``) of them,
    so that list is broadcast. A hot key's left rows are spread over salts by
    a hash of the whole row, one salt for every ``hot_rows / 4`` of them, and
    its right rows are copied once per salt, so every left/right pair still
    meets exactly once while no task receives a whole hot key. NULL keys
    bypass the join.

    Where ``left`` takes work to make, pass as ``counted`` the rows it is made
    from, one for each of its own and with the same keys, to count those.
    """
    threshold = HOT_KEY_ROWS if hot_rows is None else hot_rows
    keyed = left.filter(F.col(left_key).isNotNull())
    probing = keyed if counted is None else counted.filter(F.col(left_key).isNotNull())
    hot = probing.groupBy(F.col(left_key).alias("__hk")).agg(F.count(F.lit(1)).alias("__n")).filter(
        F.col("__n") >= threshold
    ).select("__hk", F.ceil(F.col("__n") * 4 / threshold).cast("int").alias("__salts"))
    hot = checkpoint(hot)
    hot_count = hot.count()
    if hot_count == 0:
        return left_join_nonnull_key(left, right, left_key, right_key, right_columns)
    hot_flag = broadcast_if_small(hot, hot_count)
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = keyed.join(hot_flag, F.col(left_key) == F.col("__hk"), "left").select(
        *[F.col(c) for c in left.columns],
        F.coalesce(F.pmod(row_hash, F.col("__salts")), F.lit(0)).alias("__salt"),
    )
    r = right.select(F.col(right_key).alias("__rk"), *right_columns)
    salted_right = r.join(hot_flag, F.col("__rk") == F.col("__hk"), "left").select(
        "__rk",
        *right_columns,
        F.explode(
            F.sequence(F.lit(0), F.coalesce(F.col("__salts") - 1, F.lit(0)))
        ).alias("__rsalt"),
    )
    matched = salted_left.join(
        salted_right,
        (F.col(left_key) == F.col("__rk")) & (F.col("__salt") == F.col("__rsalt")),
        "left",
    ).drop("__rk", "__salt", "__rsalt")
    nulls = left.filter(F.col(left_key).isNull())
    for name in right_columns:
        nulls = nulls.withColumn(name, F.lit(None).cast(right.schema[name].dataType))
    return matched.unionByName(nulls)


def lookup_keys(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, int, str, str]],
) -> DataFrame:
    """Attach surrogate keys from small dimension tables.

    Each lookup is ``(dimension, rows, value_column, key_column)``: rows of ``df``
    take the key whose value equals their own; a NULL value matches nothing and
    gets a NULL key. Dimensions within the broadcast limit join map-side.
    """
    out = df
    for dim, rows, value_col, key_col in lookups:
        d = broadcast_if_small(
            dim.select(F.col(value_col).alias(f"__v_{key_col}"), key_col), rows
        )
        out = out.join(d, F.col(value_col) == F.col(f"__v_{key_col}"), "left").drop(f"__v_{key_col}")
    return out


def exists_in(df: DataFrame, key: Column | str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` whose key equals some non-NULL ``other_key`` (a semi join)."""
    k = F.col(key) if isinstance(key, str) else key
    o = other.select(F.col(other_key).alias("__ok")).filter(F.col("__ok").isNotNull())
    return df.join(o, k == F.col("__ok"), "left_semi")


def not_exists_in(
    df: DataFrame, key: Column | str, other: DataFrame, other_key: str, other_rows: int | None = None
) -> DataFrame:
    """Rows of ``df`` whose key equals no non-NULL ``other_key``; NULL keys always qualify.

    When ``other_rows``, the known size of ``other``, is within the broadcast limit, ``df`` is
    read once and not shuffled. Otherwise its rows with a NULL key are read apart, so that
    they stay out of the shuffle.
    """
    k = F.col(key) if isinstance(key, str) else key
    o = other.select(F.col(other_key).alias("__ok")).filter(F.col("__ok").isNotNull())
    if other_rows is not None and other_rows <= BROADCAST_ROW_LIMIT:
        return df.join(F.broadcast(o), k == F.col("__ok"), "left_anti")
    return df.filter(k.isNotNull()).join(o, k == F.col("__ok"), "left_anti").unionByName(df.filter(k.isNull()))
