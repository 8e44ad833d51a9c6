"""The sales star: a fact row for each staged purchase line, with products, customers and countries.

The review star knows purchases only as customer totals. Here each line keeps
its amount and points to the dimensions of the same run; NULL is a row of each
dimension, but a line's NULL points to none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.business import line_amount
from ..operators.joins import lookup_keys
from ..operators.keys import number_rows
from ..session import broadcast_if_small, checkpoint
from ..sources import catalog, files
from . import layout as L

# Dimension table, its key, the column of a purchase line that it lists, and what it says about it.
DIMENSIONS = [
    (L.DIM_PRODUCT, "id_dim_product", "stock_code", "product_name"),
    (L.DIM_CUSTOMER, "id_dim_customer", "customer_id", "customer_since"),
    (L.DIM_COUNTRY, "id_dim_country", "country", None),
]


def product_names(purchases: DataFrame) -> DataFrame:
    """(stock_code, product_name): the description on most of a product's lines, ties to the smallest."""
    lines = purchases.groupBy("stock_code", "detail").agg(F.count(F.lit(1)).alias("n"))
    order = F.when(F.col("detail").isNotNull(), F.struct(-F.col("n"), F.col("detail")))
    return lines.groupBy("stock_code").agg(F.min_by("detail", order).alias("product_name"))


def _publish(spark: SparkSession, df: DataFrame, layout: L.WarehouseLayout, name: str) -> DataFrame:
    files.parquet_overwrite(df, layout.path(name))
    return catalog.external_table(spark, name, layout.path(name))


def build_sales_star(spark: SparkSession, purchases: DataFrame, layout: L.WarehouseLayout) -> DataFrame:
    """Write and register the three dimensions and the fact; return the fact's rows with the attributes they point to."""
    staged = checkpoint(purchases)
    catalog.create_namespace(spark, "dw", layout.namespace_path("dw"))
    values = {
        L.DIM_PRODUCT: product_names(staged),
        L.DIM_CUSTOMER: staged.groupBy("customer_id").agg(F.min("invoice_date").alias("customer_since")),
        L.DIM_COUNTRY: staged.select("country").distinct(),
    }
    dims = {}
    for table, key, column, _ in DIMENSIONS:
        numbered, n = number_rows(values[table], [F.col(column).asc_nulls_first()], key)
        dims[table] = (_publish(spark, numbered.select(key, *values[table].columns), layout, table), n)
    keyed = lookup_keys(staged, [(*dims[table], column, key) for table, key, column, _ in DIMENSIONS])
    amount = line_amount().cast(schemas.AMOUNT).alias("amount")
    fact = keyed.select("invoice_number", "invoice_date", *[key for _, key, *_ in DIMENSIONS], "quantity", amount)
    rows = _publish(spark, fact, layout, L.FACT_SALES)
    shown = ["invoice_number", "invoice_date"]
    for table, key, column, about in DIMENSIONS:
        rows = rows.join(broadcast_if_small(*dims[table]), key, "left")
        shown += [key, column, *([about] if about else [])]
    return rows.select(*shown, "quantity", "amount")
