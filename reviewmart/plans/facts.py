"""Customer spend and the fact table.

Fact semantics: logs drive the fact. Each log takes each dimension's key whose
value equals its own (NULL matches nothing), joins every review with the same
id, and each joined review joins its reviewer's all-time spend. Measures per
combination of the five keys: summed spend (added once per joined review, so
it is not revenue), summed positive flags and the count of joined reviews.

Plan: reviews are first reduced to one row per review id (spend, flags and
count summed), so the join with the logs is one-to-one and no hot review id
can fan out. Keys that are hot on the probing side (a log id repeated very
often, a reviewer with a large share of the reviews) are salted, because
adaptive execution cannot split a skewed join partition whose other side is
an aggregate.
Dimension keys join map-side from size-checked broadcasts; NULL join keys
bypass the shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import business, dates
from ..functions.tokens import keyed_token
from ..operators.joins import left_join_salted, lookup_keys
from ..operators.keys import number_rows
from ..sources import files
from . import dimensions as D
from . import layout as L

DimensionSet = dict[str, tuple[DataFrame, int]]


def customer_spend(purchases: DataFrame) -> DataFrame:
    """All-time spend per customer_id (NULL is one customer): sum of quantity x unit_price."""
    return purchases.groupBy("customer_id").agg(
        F.sum(business.line_amount()).cast(schemas.AMOUNT).alias("amount_collected")
    )


def reviews_with_spend(reviews: DataFrame, spend: DataFrame) -> DataFrame:
    """Staged reviews with their reviewer's spend (NULL for a NULL or unknown cid)."""
    return left_join_salted(
        reviews.select("cid", "id_review", "positive_review"),
        spend,
        "cid",
        "customer_id",
        ["amount_collected"],
    )


def keyed_logs(logs: DataFrame, dims: DimensionSet) -> DataFrame:
    """Staged logs with the five dimension keys."""
    lookups = []
    for name, (dim, rows) in dims.items():
        spec = D.DIMENSIONS[name]
        lookups.append((dim, rows, spec.column, spec.key))
    return lookup_keys(logs, lookups)


def review_measures(reviews: DataFrame, spend: DataFrame) -> DataFrame:
    """One row per non-NULL review id: summed spend, summed flags and number of reviews."""
    joined = reviews_with_spend(reviews.filter(F.col("id_review").isNotNull()), spend)
    return joined.groupBy("id_review").agg(
        F.sum("amount_collected").alias("r_amount"),
        F.sum("positive_review").alias("r_score"),
        F.count(F.lit(1)).alias("r_count"),
    )


def fact_measures(logs: DataFrame, reviews: DataFrame, spend: DataFrame, dims: DimensionSet) -> DataFrame:
    """The fact's five keys and three measures, before numbering."""
    keyed = keyed_logs(logs.select("log_id", "log_date", "location", "device", "os", "browser"), dims)
    keyed = keyed.select("log_id", *schemas.FACT_KEYS)
    measured = left_join_salted(
        keyed, review_measures(reviews, spend), "log_id", "id_review", ["r_amount", "r_score", "r_count"], counted=logs
    )
    return measured.groupBy(*schemas.FACT_KEYS).agg(
        F.sum("r_amount").cast(schemas.AMOUNT).alias("amount_collected"),
        F.sum("r_score").cast("bigint").alias("review_score"),
        F.coalesce(F.sum("r_count"), F.lit(0)).cast("bigint").alias("review_count"),
    )


def fact_movie_analytics(
    logs: DataFrame,
    reviews: DataFrame,
    spend: DataFrame,
    dims: DimensionSet,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """The fact table, numbered 1..N by the five keys ascending, NULLs first."""
    measures = fact_measures(logs, reviews, spend, dims)
    order = [F.col(k).asc_nulls_first() for k in schemas.FACT_KEYS]
    numbered, _ = number_rows(measures, order, "id_fact_movie_analytics")
    return numbered.select(
        "id_fact_movie_analytics",
        *schemas.FACT_KEYS,
        "amount_collected",
        "review_score",
        "review_count",
        dates.load_timestamp(as_of).alias("insert_date"),
    )


def review_log_detail(logs: DataFrame, reviews: DataFrame, spend: DataFrame, dims: DimensionSet) -> DataFrame:
    """Each log paired with each of its reviews (or one row without), with keys and spend."""
    keyed = keyed_logs(logs, dims)
    detailed = left_join_salted(
        keyed,
        reviews_with_spend(reviews.filter(F.col("id_review").isNotNull()), spend),
        "log_id",
        "id_review",
        ["id_review", "cid", "positive_review", "amount_collected"],
    )
    return detailed.select(
        "log_id",
        "log_date",
        "location",
        "device",
        "os",
        *schemas.FACT_KEYS,
        "id_review",
        "cid",
        "positive_review",
        "amount_collected",
    )


def shared_copy(logs: DataFrame, reviews: DataFrame, secret: str) -> DataFrame:
    """Each log with each of its reviews (or one row without), with tokens for ids, customers, addresses and phones.

    Analysts can count and join by the tokens, also across copies made with the same secret.
    """
    detailed = left_join_salted(logs, reviews.filter(F.col("id_review").isNotNull()), "log_id", "id_review", ["cid", "positive_review"])
    private = {"log_token": "log_id", "reviewer_token": "cid", "ip_token": "ip", "phone_token": "phone_number"}
    tokens = [keyed_token(F.col(c), secret, c).alias(name) for name, c in private.items()]
    return detailed.select("log_date", "location", "device", "os", "positive_review", *tokens)


def publish_fact(
    spark: SparkSession,
    logs: DataFrame,
    reviews: DataFrame,
    purchases: DataFrame,
    dims: DimensionSet,
    layout: L.WarehouseLayout,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Write the fact table, replacing earlier contents; return it read back."""
    fact = fact_movie_analytics(logs, reviews, customer_spend(purchases), dims, as_of)
    path = layout.path(L.FACT)
    files.parquet_overwrite(fact, path)
    return files.parquet_scan(spark, path)
