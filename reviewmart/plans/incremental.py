"""Incremental loads: resumable log staging, daily purchase partitions and upserts.

* :func:`stage_new_log_files` -- a Structured Streaming query over the raw
  log folder with an ``availableNow`` trigger: each run flattens only files
  its checkpoint has not seen, and each micro-batch overwrites its own epoch
  folder, so a run restarted after a stop neither loses nor doubles rows.
* :func:`load_purchase_days` -- validates raw lines and replaces only the
  invoice-day partitions present in the load (dynamic partition overwrite).
* :func:`merge_spend_batch`, :func:`merge_location_batch` -- upserts into
  :class:`~reviewmart.operators.versioned.VersionedTable` tables, where a
  replayed batch id changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators.versioned import VersionedTable, sum_by_key
from . import dimensions as D
from . import facts, staging

SPEND_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("amount_collected", schemas.AMOUNT)]
)


def _epoch_folders(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of all ``epoch=<n>`` folders under ``path`` (empty when there are none)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return spark.createDataFrame([], schema)
    with_epoch = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    return spark.read.schema(with_epoch).parquet(path).select([f.name for f in schema.fields])


def stage_new_log_files(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flatten raw log files not processed before and append them; return the whole table.

    ``source_dir`` holds raw (id_review, log) Parquet files, possibly in
    ``key=value`` sub-folders. Malformed documents give NULL fields and are
    listed in ``quarantine_dir`` with their reason.
    """
    reader = spark.readStream.schema(schemas.RAW_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    raw = reader.parquet(source_dir).select("id_review", "log")

    def write_batch(batch: DataFrame, epoch: int) -> None:
        parsed = staging.parse_logs(batch)
        staging.staged_logs(parsed).write.mode("overwrite").parquet(f"{table_dir}/epoch={epoch}")
        staging.log_quarantine(parsed).write.mode("overwrite").parquet(f"{quarantine_dir}/epoch={epoch}")

    query = (
        raw.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _epoch_folders(spark, table_dir, schemas.STG_LOG)


PURCHASE_DAY_SCHEMA = T.StructType([*schemas.STG_PURCHASE.fields, T.StructField("invoice_day", T.DateType())])
_CHECKED_LINES = T.StructType(
    [
        *schemas.RAW_PURCHASE.fields,
        T.StructField("invoice_time", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("invoice_day", T.DateType()),
    ]
)


def load_purchase_days(raw_lines: DataFrame, table_dir: str) -> None:
    """Validate raw purchase lines and replace the invoice-day partitions they fall in.

    Valid and rejected lines of a day lie in one ``invoice_day=<date>``
    partition (lines without a valid date in the default one), so a reloaded day
    loses its earlier rows even where none of the new ones is valid. Days not in
    the load are untouched.
    """
    checked = staging.typed_purchases(raw_lines).withColumn("invoice_day", F.to_date("invoice_time"))
    # A day's lines meet before they are written, or every task would write a file for every day.
    (
        checked.hint("rebalance", "invoice_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("invoice_day")
        .parquet(table_dir)
    )


def read_purchase_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """The valid lines of the day-partitioned purchase table."""
    checked = spark.read.schema(_CHECKED_LINES).parquet(table_dir)
    valid = checked.filter(F.col("reason").isNull()).withColumn("invoice_date", F.col("invoice_time"))
    return valid.select([f.name for f in PURCHASE_DAY_SCHEMA.fields])


def read_rejected_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rejected lines of the day-partitioned purchase table, each with the first rule it breaks."""
    return staging.rejected_purchases(spark.read.schema(_CHECKED_LINES).parquet(table_dir))


def spend_table(spark: SparkSession, root: str) -> VersionedTable:
    """The stored per-customer spend table."""
    return VersionedTable(spark, root, SPEND_SCHEMA)


def merge_spend_batch(table: VersionedTable, batch_id: str, purchases: DataFrame) -> bool:
    """Add a batch of staged purchase lines to the stored per-customer spend."""
    return table.merge(batch_id, facts.customer_spend(purchases), sum_by_key("customer_id", "amount_collected"))


def location_table(spark: SparkSession, root: str) -> VersionedTable:
    """The stored location dimension whose keys never change."""
    return VersionedTable(spark, root, D.LOCATION_DIMENSION_SCHEMA)


def merge_location_batch(table: VersionedTable, batch_id: str, logs: DataFrame) -> bool:
    """Append the batch's new locations to the stored dimension."""
    return table.merge(batch_id, logs, D.merge_location_dimension)
