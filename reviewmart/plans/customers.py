"""What the warehouse knows about each customer: one profile, and where reviewers wrote from over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import most_frequent
from ..session import checkpoint
from ..sources import catalog, files
from . import layout as L
from .facts import customer_spend


def customer_profile(
    purchases: DataFrame, orders: DataFrame, reviews: DataFrame, critiques: DataFrame, logs: DataFrame
) -> DataFrame:
    """One row per customer found in purchases, club orders, reviews or critiques.

    A sale is a club order line or a purchase line that cancels nothing. The
    usual product and location are the most frequent ones, ties to the
    smallest. Every table is reduced to a row per customer before the rows
    meet, and logs and reviews meet as counts per id, so neither a hot id nor
    a customer with a large share of the rows fans out.
    """
    customer = F.col("cid").cast("bigint").alias("customer_id")
    bought = purchases.filter(~F.coalesce(F.col("invoice_number").startswith("C"), F.lit(False)))
    sales = bought.select("customer_id", "invoice_number", "stock_code", F.col("invoice_date").alias("at")).unionByName(
        orders.select(F.col("customer_id").cast("bigint").alias("customer_id"), "order_id", "stock_code", F.col("ordered_at").cast("timestamp_ntz").alias("at")),
        allowMissingColumns=True,
    )
    sold = sales.groupBy("customer_id").agg(
        F.count_distinct("invoice_number").alias("invoices"),
        F.count_distinct("order_id").alias("club_orders"),
        F.max("at").alias("last_bought"),
    )
    written = reviews.groupBy(customer).agg(F.count(F.lit(1)).alias("reviews"), F.sum("positive_review").alias("positive_reviews"))
    critiqued = critiques.groupBy(customer).agg(F.count(F.lit(1)).alias("critiques"))
    logged = logs.filter(F.col("location").isNotNull()).groupBy("log_id", "location").agg(F.count(F.lit(1)).alias("logs"))
    per_id = reviews.groupBy(customer, "id_review").agg(F.count(F.lit(1)).alias("reviews"))
    places = logged.join(per_id, F.col("log_id") == F.col("id_review")).withColumn("rows", F.col("logs") * F.col("reviews"))
    facets = [
        customer_spend(purchases),
        sold,
        written,
        critiqued,
        most_frequent(sales, "customer_id", "stock_code").withColumnRenamed("stock_code", "usual_product"),
        most_frequent(places, "customer_id", "location", F.sum("rows")).withColumnRenamed("location", "usual_location"),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facets).filter(F.col("customer_id").isNotNull())
    # Each column comes from one facet, so the largest value is the only one.
    counts = ["invoices", "club_orders", "reviews", "positive_reviews", "critiques"]
    return together.groupBy("customer_id").agg(
        F.max("amount_collected").alias("amount_collected"),
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.max(c).alias(c) for c in ("last_bought", "usual_product", "usual_location")],
    )


# ---------------------------------------------------------------- reviewers over time

DAY_COLUMNS = ["cid", "log_date", "log_id", "location"]


def _last_of_day(places: DataFrame) -> DataFrame:
    """The location of each reviewer's largest log id on each date, ties to the smallest location."""
    last = F.struct((-F.col("log_id")).alias("order"), "location", "log_id")
    return places.groupBy("cid", "log_date").agg(F.min(last).alias("last")).select("cid", "log_date", "last.log_id", "last.location")


def reviewer_days(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """(cid, log_date, log_id, location): where each reviewer wrote from on each date.

    Repeats change nothing, so both sides lose theirs before they meet.
    """
    placed = logs.filter(F.col("log_date").isNotNull() & F.col("location").isNotNull())
    placed = placed.groupBy("log_id", "log_date").agg(F.min("location").alias("location"))
    known = reviews.filter(F.col("cid").isNotNull()).select("cid", "id_review").distinct()
    return _last_of_day(placed.join(known, F.col("log_id") == F.col("id_review")))


def location_periods(days: DataFrame) -> DataFrame:
    """Runs of a reviewer's dates with one location, each lasting until the next begins.

    The windows span one reviewer's dates, which the calendar bounds.
    """
    dates = Window.partitionBy("cid").orderBy("log_date")
    before = F.lag("location").over(dates)
    starts = days.withColumn("before", before).filter(F.col("before").isNull() | (F.col("before") != F.col("location")))
    next_start = F.lead("log_date").over(dates)
    return starts.select(
        "cid",
        "location",
        F.col("log_date").alias("valid_from"),
        F.date_sub(next_start, 1).alias("valid_to"),
        next_start.isNull().alias("is_current"),
    )


def _publish(spark: SparkSession, df: DataFrame, layout: L.WarehouseLayout, name: str) -> DataFrame:
    catalog.create_namespace(spark, "dw", layout.namespace_path("dw"))
    files.parquet_overwrite(df, layout.path(name))
    return catalog.external_table(spark, name, layout.path(name))


def build_reviewer_history(spark: SparkSession, logs: DataFrame, reviews: DataFrame, layout: L.WarehouseLayout) -> DataFrame:
    """Write and register the reviewer dimension with history, and the days it comes from."""
    days = _publish(spark, reviewer_days(logs, reviews), layout, L.REVIEWER_DAYS)
    return _publish(spark, location_periods(days), layout, L.DIM_REVIEWER_HISTORY)


def update_reviewer_history(
    spark: SparkSession, logs: DataFrame, reviews: DataFrame, new_logs: DataFrame, new_reviews: DataFrame, layout: L.WarehouseLayout
) -> DataFrame:
    """Take a delivery into the stored history, which may change earlier periods.

    ``logs`` and ``reviews`` are all staged rows after the delivery, ``new_*``
    the delivered ones. Only pairs with a delivered row are joined. The result
    is the same as from all rows at once, and a repeated delivery changes
    nothing, so a run that stopped midway can be started again.
    """
    stored = files.parquet_scan(spark, layout.path(L.REVIEWER_DAYS))
    arrived = reviewer_days(new_logs, reviews).unionByName(reviewer_days(logs, new_reviews))
    days = checkpoint(_last_of_day(stored.select(DAY_COLUMNS).unionByName(arrived)))
    return _publish(spark, location_periods(_publish(spark, days, layout, L.REVIEWER_DAYS)), layout, L.DIM_REVIEWER_HISTORY)
