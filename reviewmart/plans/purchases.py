"""Purchase analytics over the staged (validated, typed) purchase lines.

Every function takes the staged purchase DataFrame. A line's amount is
quantity x unit_price, exact, NULL when either is NULL; a cancellation is a
line whose invoice number starts with upper-case 'C'. Repeated lines count
each time they occur. Aggregations combine map-side before their shuffle,
so a customer or country holding a large share of the lines costs one
partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.business import is_cancellation, line_amount
from ..operators.ordered import lag_within, latest_match
from ..operators.ranking import top_rows

DEFAULT_RFM_AS_OF = dt.date(2011, 12, 10)


def _amount() -> F.Column:
    return line_amount()


def _sum_amount(c: F.Column | None = None) -> F.Column:
    return F.sum(_amount() if c is None else c).cast(schemas.AMOUNT)


def invoice_totals(purchases: DataFrame) -> DataFrame:
    """One row per invoice number: customer, earliest time, lines, units, amount, cancellation."""
    return (
        purchases.filter(F.col("invoice_number").isNotNull())
        .groupBy("invoice_number")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("invoice_date").alias("invoice_date"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            _sum_amount().alias("amount"),
        )
        .withColumn("is_cancellation", is_cancellation())
    )


def monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Net, gross and cancelled amounts and invoices per calendar month and country."""
    cancel = is_cancellation()
    amount = _amount()
    return (
        purchases.filter(F.col("invoice_date").isNotNull())
        .groupBy(
            F.year("invoice_date").cast("int").alias("year"),
            F.month("invoice_date").cast("int").alias("month"),
            "country",
        )
        .agg(
            F.count_distinct("invoice_number").alias("invoices"),
            _sum_amount().alias("net_amount"),
            F.coalesce(_sum_amount(F.when(~cancel & (amount > 0), amount)), F.lit(0)).cast(schemas.AMOUNT).alias("gross_amount"),
            F.coalesce(_sum_amount(F.when(cancel, amount)), F.lit(0)).cast(schemas.AMOUNT).alias("cancelled_amount"),
        )
    )


def country_customer_summary(purchases: DataFrame) -> DataFrame:
    """Per country: distinct customers and invoices, guest lines and net amount."""
    return purchases.groupBy("country").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_number").alias("invoices"),
        F.count(F.when(F.col("customer_id").isNull(), 1)).alias("guest_lines"),
        _sum_amount().alias("net_amount"),
    )


def top_customers_by_spend(spend: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` known customers with the highest all-time spend, ties by customer id."""
    known = spend.filter(F.col("customer_id").isNotNull() & F.col("amount_collected").isNotNull())
    top = top_rows(known, [F.col("amount_collected").desc(), F.col("customer_id").asc()], k)
    return top.select("rank", "customer_id", "amount_collected")


def top_products_by_quantity(purchases: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stock codes with the most net units, ties by code."""
    per_code = (
        purchases.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(F.sum("quantity").cast("bigint").alias("net_units"), F.count(F.lit(1)).alias("lines"))
    )
    top = top_rows(per_code, [F.col("net_units").desc_nulls_last(), F.col("stock_code").asc()], k)
    return top.select("rank", "stock_code", "net_units", "lines")


def product_cancellation_rates(purchases: DataFrame) -> DataFrame:
    """Per stock code: units sold, units cancelled and cancelled / sold."""
    cancel = is_cancellation()
    q = F.col("quantity")
    per_code = (
        purchases.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(
            F.coalesce(F.sum(F.when(~cancel & (q > 0), q)), F.lit(0)).cast("bigint").alias("sold_units"),
            F.coalesce(F.sum(F.when(cancel, F.abs(q))), F.lit(0)).cast("bigint").alias("cancelled_units"),
        )
    )
    rate = F.when(F.col("sold_units") != 0, F.col("cancelled_units").cast("double") / F.col("sold_units"))
    return per_code.withColumn("cancel_rate", rate)


def customer_rfm(purchases: DataFrame, as_of: dt.date = DEFAULT_RFM_AS_OF) -> DataFrame:
    """Recency (days), frequency (invoices) and monetary value per known customer."""
    cancel = is_cancellation()
    per_customer = (
        purchases.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(F.when(~cancel, F.col("invoice_date"))).alias("last_purchase"),
            F.count_distinct(F.when(~cancel, F.col("invoice_number"))).alias("frequency"),
            _sum_amount().alias("monetary"),
        )
    )
    recency = F.datediff(F.lit(as_of), F.to_date("last_purchase")).cast("int")
    return per_customer.select("customer_id", "last_purchase", recency.alias("recency_days"), "frequency", "monetary")


def customer_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """For each customer's invoice, the previous invoice and the whole days between them."""
    invoices = (
        purchases.filter(
            ~is_cancellation()
            & F.col("customer_id").isNotNull()
            & F.col("invoice_number").isNotNull()
            & F.col("invoice_date").isNotNull()
        )
        .select("customer_id", "invoice_number", "invoice_date")
        .distinct()
    )
    with_previous = lag_within(
        invoices,
        keys=["customer_id"],
        order=["invoice_date", "invoice_number"],
        columns=["invoice_number", "invoice_date"],
    )
    gap = F.datediff(F.to_date("invoice_date"), F.to_date("previous_invoice_date")).cast("int")
    return with_previous.select(
        "customer_id",
        "invoice_number",
        "invoice_date",
        F.col("previous_invoice_number").alias("previous_invoice"),
        F.col("previous_invoice_date").alias("previous_date"),
        gap.alias("gap_days"),
    )


def product_price_changes(purchases: DataFrame) -> DataFrame:
    """Days on which a product's lowest selling price differs from its previous selling day.

    The window runs over one product's selling days, a group bounded by the
    calendar span of the data rather than by the number of lines.
    """
    daily = (
        purchases.filter(
            ~is_cancellation()
            & F.col("stock_code").isNotNull()
            & F.col("invoice_date").isNotNull()
            & F.col("unit_price").isNotNull()
        )
        .groupBy("stock_code", F.to_date("invoice_date").alias("sale_date"))
        .agg(F.min("unit_price").alias("price"))
    )
    w = Window.partitionBy("stock_code").orderBy("sale_date")
    with_prev = daily.withColumn("previous_price", F.lag("price").over(w))
    return with_prev.filter(F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price"))).select(
        "stock_code",
        "sale_date",
        "price",
        "previous_price",
        (F.col("price") - F.col("previous_price")).cast("decimal(9,3)").alias("change"),
    )


def customer_monthly_cohorts(purchases: DataFrame) -> DataFrame:
    """Active customers per first-purchase-month cohort and months since the cohort month."""
    active = (
        purchases.filter(~is_cancellation() & F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
        .select("customer_id", F.trunc("invoice_date", "month").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    counts = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(F.broadcast(sizes), "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size"
    )


def stock_code_description_conflicts(purchases: DataFrame) -> DataFrame:
    """Stock codes sold under two or more descriptions, with the most used description."""
    per_pair = (
        purchases.filter(F.col("stock_code").isNotNull() & F.col("detail").isNotNull())
        .groupBy("stock_code", "detail")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The usual description has the most lines, then the smallest text in code-point order.
    per_code = per_pair.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("descriptions"),
        F.sum("n").alias("lines"),
        F.min_by(F.col("detail"), F.struct((-F.col("n")).alias("neg"), F.col("detail"))).alias("usual_detail"),
    )
    return per_code.filter(F.col("descriptions") >= 2).select(
        "stock_code", "descriptions", F.col("lines").cast("bigint"), "usual_detail"
    )


def hourly_purchase_pattern(purchases: DataFrame) -> DataFrame:
    """Invoices, lines and net amount by weekday (1 = Monday) and hour of the invoice time."""
    weekday = ((F.dayofweek("invoice_date") + F.lit(5)) % 7 + 1).cast("int")
    amount = F.when(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull(), _amount())
    return (
        purchases.filter(F.col("invoice_date").isNotNull())
        .groupBy(weekday.alias("weekday"), F.hour("invoice_date").cast("int").alias("hour"))
        .agg(
            F.count_distinct("invoice_number").alias("invoices"),
            F.count(F.lit(1)).alias("lines"),
            _sum_amount(amount).alias("net_amount"),
        )
    )


def cancellation_matches(purchases: DataFrame) -> DataFrame:
    """Each cancelled line with the customer's latest earlier sale of the same product, to set returns against sales."""
    cancelled = purchases.filter(is_cancellation()).select("invoice_number", "stock_code", "customer_id", "invoice_date", "quantity")
    sales = purchases.filter(~is_cancellation() & F.col("invoice_number").isNotNull())
    sales = sales.select("customer_id", "stock_code", "invoice_date", "invoice_number", F.col("invoice_date").alias("sold_at"))
    columns = {"invoice_number": "sale_invoice", "sold_at": "sale_date"}
    return latest_match(cancelled, sales, ["customer_id", "stock_code"], "invoice_date", columns)
