"""Basket mining over purchases and reviewer linkage over logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.business import is_cancellation
from ..operators import baskets as B
from ..operators.graph import connected_components

DEFAULT_MIN_SUPPORT = 0.01
DEFAULT_MIN_CONFIDENCE = 0.3


def invoice_baskets(purchases: DataFrame) -> DataFrame:
    """Distinct stock codes of each non-cancellation invoice."""
    return B.baskets(
        purchases,
        basket=F.col("invoice_number"),
        item=F.col("stock_code"),
        keep=~is_cancellation(),
    )


def basket_item_pairs(purchases: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` product pairs bought together in the most invoices, with their support."""
    top, n = B.top_pairs(invoice_baskets(purchases), k)
    return top.select(
        "rank", "stock_a", "stock_b", "invoices", (F.col("invoices") / F.lit(float(max(n, 1)))).alias("support")
    )


def frequent_itemsets(purchases: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Every product set in at least ``min_support`` of the invoices."""
    sets, _, _ = B.frequent_itemsets(invoice_baskets(purchases), min_support)
    return sets


def association_rules(
    purchases: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Rules 'these products -> that product' from the frequent sets, with confidence and lift."""
    _, _, model = B.frequent_itemsets(invoice_baskets(purchases), min_support)
    return B.association_rules(model, min_confidence)


def shared_phone_clusters(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewers linked through logs that share a phone number, grouped transitively."""
    phones = logs.filter(F.col("log_id").isNotNull() & F.col("phone_number").isNotNull()).select("log_id", "phone_number").distinct()
    reviewers = reviews.filter(F.col("id_review").isNotNull() & F.col("cid").isNotNull()).select("id_review", "cid").distinct()
    edges = phones.join(reviewers, F.col("log_id") == F.col("id_review")).select("cid", "phone_number").distinct()
    components = connected_components(edges, "cid", "phone_number")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        "cid", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )
