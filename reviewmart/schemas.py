"""Declared schemas of the raw inputs, the staging tables and the warehouse."""

from pyspark.sql import types as T

# Raw inputs, as delivered.
RAW_PURCHASE = T.StructType(
    [
        T.StructField("invoice_number", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DecimalType(8, 3)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

RAW_REVIEW = T.StructType(
    [
        T.StructField("cid", T.LongType()),
        T.StructField("id_review", T.LongType()),
        T.StructField("review_str", T.StringType()),
    ]
)

RAW_LOG = T.StructType(
    [
        T.StructField("id_review", T.LongType()),
        T.StructField("log", T.StringType()),
    ]
)

# Declared character limits of the purchase table's text columns.
PURCHASE_TEXT_LIMITS = {
    "invoice_number": 10,
    "stock_code": 20,
    "detail": 1000,
    "country": 20,
}

# Staging tables.
STG_PURCHASE = T.StructType(
    [
        T.StructField("invoice_number", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(8, 3)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

STG_REVIEW = T.StructType(
    [
        T.StructField("cid", T.LongType()),
        T.StructField("id_review", T.LongType()),
        T.StructField("positive_review", T.IntegerType()),
    ]
)

STG_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("device", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("phone_number", T.StringType()),
    ]
)

# Money columns of the warehouse.
AMOUNT = T.DecimalType(38, 3)

FACT_KEYS = ["id_dim_date", "id_dim_location", "id_dim_device", "id_dim_os", "id_dim_browser"]
