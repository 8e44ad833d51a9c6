"""Erasing customers from a built warehouse: their purchases, reviews and logs, and what was made of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import exists_in, not_exists_in
from ..session import broadcast_if_small, checkpoint
from ..sources import catalog, files
from . import layout as L
from . import staging
from .dimensions import DIMENSIONS
from .warehouse import WAREHOUSE_TABLES, build_dimensions_and_fact

# Each quarantine with the name that reports give it.
QUARANTINES = {"purchase_quarantine": L.QUARANTINE_PURCHASE, "log_quarantine": L.QUARANTINE_LOG}
REPORT_SCHEMA = "table_name string, rows_before bigint, rows_after bigint"


def _row_counts(spark: SparkSession, layout: L.WarehouseLayout) -> dict[str, int]:
    tables = {name: name for name in WAREHOUSE_TABLES} | QUARANTINES
    return {name: files.parquet_scan(spark, layout.path(table)).count() for name, table in tables.items()}


def _stored_ids(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The distinct non-NULL values of ``column`` as ``id``, worked out once and stored, and their number."""
    ids = checkpoint(df.select(F.col(column).alias("id")).filter(F.col("id").isNotNull()).distinct())
    return ids, ids.count()


def erase_customers(
    spark: SparkSession, customers: DataFrame, layout: L.WarehouseLayout, as_of: dt.datetime | None = None
) -> DataFrame:
    """Erase every ``customer_id`` of ``customers``; return each table's row counts before and after.

    Removed are a customer's purchase lines and reviews, and the logs that
    carry the id of a removed review, from the staging tables, the quarantines
    and the JSON export. Dimensions and fact are rebuilt from what remains.
    A NULL matches nothing.

    No file of these tables keeps a removed row. Logs go first, since only the
    reviews tell whose they are; so a run that stopped anywhere can be started
    again with the same customers. Checkpoints of earlier jobs are not tables:
    let Spark clean them up (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    before = _row_counts(spark, layout)

    def remove(table: str, column: str, gone: DataFrame, gone_rows: int) -> None:
        kept = not_exists_in(files.parquet_scan(spark, layout.path(table)), column, gone, "id", gone_rows)
        files.parquet_replace(kept, layout.path(table))

    # Several tables are filtered by each of these two lists.
    asking, asking_rows = _stored_ids(customers, "customer_id")
    reviews = files.parquet_scan(spark, layout.path(L.STG_REVIEW))
    theirs, their_rows = _stored_ids(exists_in(reviews, "cid", broadcast_if_small(asking, asking_rows), "id"), "id_review")
    remove(L.QUARANTINE_LOG, "id_review", theirs, their_rows)
    remove(L.STG_LOG, "log_id", theirs, their_rows)
    remove(L.STG_REVIEW, "cid", asking, asking_rows)
    remove(L.QUARANTINE_PURCHASE, "customer_id", asking, asking_rows)
    remove(L.STG_PURCHASE, "customer_id", asking, asking_rows)
    logs, reviews, purchases = (catalog.external_table(spark, t, layout.path(t)) for t in (L.STG_LOG, L.STG_REVIEW, L.STG_PURCHASE))
    staging.export_purchases_json(spark, purchases, layout.path(L.STG_PURCHASE_JSON))
    build_dimensions_and_fact(spark, logs, reviews, purchases, layout, as_of)
    # The rebuilt tables' earlier rows lie in their other folders; write over those too.
    for table in [*(spec.table for spec in DIMENSIONS.values()), L.FACT]:
        path = layout.path(table)
        files.parquet_overwrite(files.parquet_scan(spark, path), path)
        catalog.external_table(spark, table, path)
    after = _row_counts(spark, layout)
    return spark.createDataFrame([(name, n, after[name]) for name, n in before.items()], REPORT_SCHEMA)
