"""Fact roll-ups and the partial fact refresh.

Partial refresh: instead of rebuilding the fact from every log, only the
combinations of (date, location, device, OS, browser) touched by newly
arrived data are recomputed:

* combinations of the new logs;
* combinations of logs whose id matches a new review;
* combinations of logs whose reviews belong to a customer with new purchases
  (that customer's all-time spend changed).

The dimensions are rebuilt in full (they are small, and their keys follow
the full-rebuild rule). Untouched fact rows are carried over, translated
from old keys to values to new keys, so the result equals a full rebuild;
carried rows keep their load time and recomputed rows get the new one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import dates
from ..operators.keys import number_rows
from ..session import broadcast_if_small, checkpoint
from . import dimensions as D
from . import facts

VALUE_COLUMNS = ["log_date", "location", "device", "os", "browser"]


def fact_rollup_region_device(fact: DataFrame, dims: facts.DimensionSet) -> DataFrame:
    """Fact measures per (region, device), per region, and in total (levels 0, 1, 2)."""
    location, location_rows = dims["location"]
    devices, device_rows = dims["devices"]
    labelled = (
        fact.join(broadcast_if_small(location.select("id_dim_location", "region"), location_rows), "id_dim_location", "left")
        .join(broadcast_if_small(devices.select("id_dim_device", "device"), device_rows), "id_dim_device", "left")
    )
    rolled = labelled.rollup("region", "device").agg(
        F.grouping_id().alias("gid"),
        F.sum("review_count").cast("bigint").alias("review_count"),
        F.sum("review_score").cast("bigint").alias("review_score"),
        F.sum("amount_collected").cast(schemas.AMOUNT).alias("amount_collected"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(
        level.cast("int").alias("grouping_level"), "region", "device", "review_count", "review_score", "amount_collected"
    )


def region_monthly_summary(fact: DataFrame, dims: facts.DimensionSet) -> DataFrame:
    """Fact measures per calendar month of the log date and region (NULL month for undated logs)."""
    date, date_rows = dims["date"]
    location, location_rows = dims["location"]
    labelled = fact.join(
        broadcast_if_small(date.select("id_dim_date", "year", "month"), date_rows), "id_dim_date", "left"
    ).join(broadcast_if_small(location.select("id_dim_location", "region"), location_rows), "id_dim_location", "left")
    region = F.coalesce(F.col("region"), F.lit("East"))
    per_month = labelled.groupBy(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), region.alias("region")
    ).agg(
        F.sum("review_count").cast("bigint").alias("reviews"),
        F.coalesce(F.sum("review_score"), F.lit(0)).cast("bigint").alias("positive"),
        F.sum("amount_collected").cast(schemas.AMOUNT).alias("reviewer_spend"),
    )
    rate = F.when(F.col("reviews") > 0, F.col("positive").cast("double") / F.col("reviews"))
    return per_month.withColumn("positive_rate", rate).select(
        "year", "month", "region", "reviews", "positive", "positive_rate", "reviewer_spend"
    )


def _values_of(fact: DataFrame, dims: facts.DimensionSet) -> DataFrame:
    """Fact rows with the dimension values in place of their keys."""
    out = fact
    for name, (dim, rows) in dims.items():
        spec = D.DIMENSIONS[name]
        out = out.join(broadcast_if_small(dim.select(spec.key, spec.column), rows), spec.key, "left").drop(spec.key)
    return out


def _null_safe_match(left: DataFrame, right: DataFrame, columns: list[str], how: str) -> DataFrame:
    r = right.select([F.col(c).alias(f"__r_{c}") for c in columns])
    cond: Column | None = None
    for c in columns:
        part = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        cond = part if cond is None else cond & part
    return left.join(r, cond, how)


def touched_combinations(
    logs: DataFrame,
    reviews: DataFrame,
    new_logs: DataFrame,
    new_reviews: DataFrame,
    new_purchases: DataFrame,
) -> DataFrame:
    """Distinct value combinations whose fact row new data can change."""
    from_logs = new_logs.select(*VALUE_COLUMNS)
    new_ids = new_reviews.select(F.col("id_review").alias("__id")).filter(F.col("__id").isNotNull()).distinct()
    customers = new_purchases.select(F.col("customer_id").alias("__c")).filter(F.col("__c").isNotNull()).distinct()
    spent_ids = (
        reviews.join(customers, F.col("cid") == F.col("__c"), "left_semi")
        .select(F.col("id_review").alias("__id"))
        .filter(F.col("__id").isNotNull())
    )
    ids = new_ids.unionByName(spent_ids).distinct()
    from_reviews = logs.join(ids, F.col("log_id") == F.col("__id"), "left_semi").select(*VALUE_COLUMNS)
    return from_logs.unionByName(from_reviews).distinct()


def refresh_fact(
    old_fact: DataFrame,
    old_dims: facts.DimensionSet,
    logs: DataFrame,
    reviews: DataFrame,
    purchases: DataFrame,
    new_logs: DataFrame,
    new_reviews: DataFrame,
    new_purchases: DataFrame,
    as_of: dt.datetime | None = None,
) -> tuple[DataFrame, facts.DimensionSet]:
    """The refreshed fact and the rebuilt dimensions.

    ``logs``, ``reviews`` and ``purchases`` are the full staged tables after
    the arrival; ``new_*`` are the staged rows that arrived.
    """
    dims = D.build_dimensions(logs)
    touched = checkpoint(touched_combinations(logs, reviews, new_logs, new_reviews, new_purchases))
    touched_rows = touched.count()
    # The affected logs and reviews are stored, since several steps below read them.
    affected_logs = checkpoint(
        _null_safe_match(logs.select("log_id", *VALUE_COLUMNS), broadcast_if_small(touched, touched_rows), VALUE_COLUMNS, "left_semi")
    )
    affected_ids = affected_logs.select(F.col("log_id").alias("__id")).filter(F.col("__id").isNotNull()).distinct()
    affected_reviews = checkpoint(reviews.join(affected_ids, F.col("id_review") == F.col("__id"), "left_semi"))
    cids = affected_reviews.select(F.col("cid").alias("__c")).filter(F.col("__c").isNotNull()).distinct()
    spend = facts.customer_spend(purchases.join(cids, F.col("customer_id") == F.col("__c"), "left_semi"))
    recomputed = facts.fact_measures(affected_logs, affected_reviews, spend, dims).withColumn(
        "insert_date", dates.load_timestamp(as_of)
    )
    carried_values = _null_safe_match(
        _values_of(old_fact.drop("id_fact_movie_analytics"), old_dims),
        broadcast_if_small(touched, touched_rows),
        VALUE_COLUMNS,
        "left_anti",
    )
    carried = carried_values
    for name, (dim, rows) in dims.items():
        spec = D.DIMENSIONS[name]
        carried = carried.join(
            broadcast_if_small(dim.select(F.col(spec.column).alias(f"__v_{spec.key}"), spec.key), rows),
            # As in the full build, a NULL value matches no key.
            F.col(spec.column) == F.col(f"__v_{spec.key}"),
            "left",
        ).drop(f"__v_{spec.key}", spec.column)
    columns = [*schemas.FACT_KEYS, "amount_collected", "review_score", "review_count", "insert_date"]
    both = carried.select(columns).unionByName(recomputed.select(columns))
    numbered, _ = number_rows(both, [F.col(k).asc_nulls_first() for k in schemas.FACT_KEYS], "id_fact_movie_analytics")
    return numbered.select("id_fact_movie_analytics", *columns), dims


MEASURES = {"amount_collected": "old_amount", "review_score": "old_score", "review_count": "old_count"}


def fact_changes(old_fact: DataFrame, old_dims: facts.DimensionSet, fact: DataFrame, dims: facts.DimensionSet) -> DataFrame:
    """Each fact row after a refresh, by its dimension values, with its measures before and after and what changed.

    ``change`` is 'added' for rows that did not exist, 'changed' where a
    measure differs (NULL differs from a number), else 'unchanged'.
    """
    before = _values_of(old_fact, old_dims).select(
        *[F.col(c).alias(f"__{c}") for c in VALUE_COLUMNS], *[F.col(c).alias(name) for c, name in MEASURES.items()], F.lit(True).alias("__known")
    )
    after = _values_of(fact, dims).select(*VALUE_COLUMNS, *MEASURES)
    same_row, same_measures = F.lit(True), F.lit(True)
    for c in VALUE_COLUMNS:
        same_row &= F.col(c).eqNullSafe(F.col(f"__{c}"))
    for c, name in MEASURES.items():
        same_measures &= F.col(c).eqNullSafe(F.col(name))
    change = F.when(F.col("__known").isNull(), "added").when(same_measures, "unchanged").otherwise("changed")
    joined = after.join(before, same_row, "left")
    return joined.select(*VALUE_COLUMNS, *MEASURES.values(), *MEASURES, change.alias("change"))
