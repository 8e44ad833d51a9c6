"""Predictions that are measured against what customers did later.

Both jobs learn only from what was known before a customer's later purchases,
so their figures show what to expect of the next campaign.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.business import is_cancellation
from ..session import checkpoint
from .models import recommend_new_products

RETURN_AS_OF = dt.datetime(2011, 9, 10)
RETURN_DAYS = 90
# Days before the date of the prediction at which the customers of the past are looked at, to learn from.
_LEARN_AT = (RETURN_DAYS, RETURN_DAYS + 30, RETURN_DAYS + 60)
_RECENT = (30, 60, 120)


def _history(sales: DataFrame, cuts: list[dt.datetime], until: dt.datetime) -> DataFrame:
    """Each customer's history before each cut, and whether they bought within the days after it and before ``until``.

    ``sales`` has one row for each (customer_id, invoice_number, invoice_date).
    """
    rows = sales.withColumn("cut", F.explode(F.array(*[F.lit(c).cast("timestamp_ntz") for c in cuts])))
    days = F.timestamp_diff("SECOND", F.col("invoice_date"), F.col("cut")) / 86_400.0
    known, end = F.col("days") > 0, F.lit(until).cast("timestamp_ntz")
    later = (F.col("days") <= 0) & (F.col("days") > -RETURN_DAYS) & (F.col("invoice_date") < end)

    def bought(within: int | None = None) -> Column:
        return F.log1p(F.count(F.when(known & (F.col("days") <= within) if within else known, 1)))

    grouped = rows.withColumn("days", days).groupBy("customer_id", "cut").agg(
        F.max(later.cast("int")).alias("returned"),
        F.log1p(F.min(F.when(known, F.col("days")))).alias("since_last"),
        F.log1p(F.max(F.when(known, F.col("days")))).alias("since_first"),
        bought().alias("bought"),
        *[bought(n).alias(f"bought_{n}") for n in _RECENT],
    )
    return grouped.filter(F.col("since_last").isNotNull())


_FEATURES = ["since_last", "since_first", "bought", *[f"bought_{n}" for n in _RECENT]]


def customer_return_prediction(purchases: DataFrame, as_of: dt.datetime = RETURN_AS_OF) -> DataFrame:
    """Per customer who bought before ``as_of``: whether they bought again within 90 days, and the predicted probability.

    A logistic regression on recency, frequency and age of the customer learns
    from three earlier dates, whose following 90 days end by ``as_of``. No line
    dated later is ever learned from. Without such history everybody gets 0.5.
    """
    sold = purchases.filter(~is_cancellation() & F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    sales = checkpoint(sold.select("customer_id", "invoice_number", "invoice_date").distinct())
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    past = checkpoint(_history(sales, [as_of - dt.timedelta(days=d) for d in _LEARN_AT], as_of))
    now = _history(sales, [as_of], as_of + dt.timedelta(days=RETURN_DAYS))
    if past.isEmpty():
        return now.select("customer_id", "returned", F.lit(0.5).alias("score"))
    learner = LogisticRegression(labelCol="returned", regParam=0.01, maxIter=100)
    scored = learner.fit(assembler.transform(past)).transform(assembler.transform(now))
    return scored.select("customer_id", "returned", vector_to_array("probability").getItem(1).alias("score"))


def product_recommendations_holdout(orders: DataFrame, k: int = 10) -> DataFrame:
    """``k`` new products for each customer from past orders, and whether the held-out last order holds them.

    ``orders`` has (order_id, customer_id, ordered_at, stock_code) for each line.
    The last order of every customer with two or more is kept out of the history.
    """
    columns = ["customer_id", "order_id", "stock_code"]
    known = orders.dropna(subset=[*columns, "ordered_at"])
    lines = known.groupBy(*columns).agg(F.max("ordered_at").alias("ordered_at"))
    lines = checkpoint(lines)
    by_order = lines.groupBy("customer_id", "order_id").agg(F.max("ordered_at").alias("at"))
    last = by_order.groupBy("customer_id").agg(F.max(F.struct("at", "order_id")).alias("last"), F.count("*").alias("orders"))
    last = checkpoint(last.filter("orders > 1").select("customer_id", F.col("last.order_id").alias("order_id")))
    history = lines.join(last, ["customer_id", "order_id"], "left_anti")
    strengths = history.groupBy("customer_id", "stock_code").agg(F.log1p(F.count("*")).alias("strength"))
    recommended = recommend_new_products(strengths, k, last.select("customer_id"))
    held_out = lines.join(last, ["customer_id", "order_id"], "left_semi").select("customer_id", "stock_code", F.lit(True).alias("held"))
    found = recommended.join(held_out, ["customer_id", "stock_code"], "left")
    return found.select("customer_id", "rank", "stock_code", F.coalesce("held", F.lit(False)).alias("hit"))
