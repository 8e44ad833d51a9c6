"""Structured Streaming versions of the staging jobs and running counts.

Sources are folders of raw Parquet files that keep receiving new files;
the stream's checkpoint records which files and epochs are done, so a
restarted query resumes without loss. Results land in tables that stay
correct under replays:

* review flags -- the Parquet file sink (exactly-once through its log);
* running counts, customer spend -- each micro-batch's counts or sums are added
  to a :class:`VersionedTable`, one version per epoch; a replayed epoch is
  skipped by its id. The table is the only state, so no other store has to be
  written for every partition of every batch.

Counts keep every late row (no watermark) unless ``watermark_delay`` is
given; rows later than the watermark are then dropped, which takes an
aggregation with a state of its own, whose changed rows replace the stored ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators.versioned import VersionedTable, sum_by_key
from ..plans import facts, staging

DAILY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("log_date", T.DateType()),
        T.StructField("location", T.StringType()),
        T.StructField("logs", T.LongType()),
    ]
)

WEEKLY_DEVICE_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("device", T.StringType()),
        T.StructField("logs", T.LongType()),
    ]
)

SPEND_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("amount_collected", schemas.AMOUNT)]
)


def _source(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source_dir).select([f.name for f in schema.fields])


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def replace_by_key(keys: Sequence[str]):
    """Combine rule: rows of the batch replace stored rows with equal keys (NULLs equal)."""

    def combine(stored: DataFrame, batch: DataFrame) -> DataFrame:
        cond = None
        for k in keys:
            c = F.col(f"s.{k}").eqNullSafe(F.col(f"b.{k}"))
            cond = c if cond is None else cond & c
        kept = stored.alias("s").join(batch.alias("b"), cond, "left_anti")
        return kept.unionByName(batch.select(stored.columns))

    return combine


def _versioned_sink(table: VersionedTable, keys: Sequence[str]):
    combine = replace_by_key(keys)

    def write(batch: DataFrame, epoch: int) -> None:
        # The batch comes from stateful operators; keep it so the merge reads it once.
        rows = batch.persist()
        try:
            table.merge(f"epoch-{epoch}", rows, combine)
        finally:
            rows.unpersist()

    return write


def _add_counts(table: VersionedTable, keys: Sequence[str]):
    """Batch writer that adds the number of the batch's rows with each key to the stored counts."""
    combine = sum_by_key(keys, "logs")

    def write(batch: DataFrame, epoch: int) -> None:
        table.merge(f"epoch-{epoch}", batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("logs")), combine)

    return write


def log_daily_counts(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Running number of flattened logs per (log_date, location)."""
    staged = staging.stg_log_review(_source(spark, source_dir, schemas.RAW_LOG, files_per_batch))
    table = VersionedTable(spark, table_root, DAILY_COUNTS_SCHEMA)
    writer = staged.writeStream.foreachBatch(_add_counts(table, ["log_date", "location"])).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def log_weekly_device_counts(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint_dir: str,
    watermark_delay: str | None = None,
    available_now: bool = True,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Logs per device in weekly windows starting on Mondays, by the log's own date."""
    staged = staging.stg_log_review(_source(spark, source_dir, schemas.RAW_LOG, files_per_batch))
    # The week comes from the date itself: windows over timestamps would start on UTC Mondays only.
    monday = F.trunc("log_date", "week").cast("timestamp")
    dated = staged.filter(F.col("log_date").isNotNull()).withColumn("week", monday)
    table, keys = VersionedTable(spark, table_root, WEEKLY_DEVICE_SCHEMA), ["week_start", "device"]
    if watermark_delay:
        weekly = dated.withWatermark("week", watermark_delay).groupBy("week", "device").agg(F.count(F.lit(1)).alias("logs"))
        rows = weekly.select(F.to_date("week").alias("week_start"), "device", "logs")
        writer = rows.writeStream.outputMode("update").foreachBatch(_versioned_sink(table, keys))
    else:
        writer = dated.select(F.to_date("week").alias("week_start"), "device").writeStream.foreachBatch(_add_counts(table, keys))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def review_flags(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Flag streamed reviews and append them to a Parquet staging folder."""
    flagged = staging.stg_movie_review(_source(spark, source_dir, schemas.RAW_REVIEW, files_per_batch))
    writer = flagged.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start(output_dir)


def purchase_customer_spend(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Validate streamed purchase lines and add their amounts to each customer's total."""
    raw = _source(spark, source_dir, schemas.RAW_PURCHASE, files_per_batch)
    table = VersionedTable(spark, table_root, SPEND_SCHEMA)
    combine = sum_by_key("customer_id", "amount_collected")

    def write(batch: DataFrame, epoch: int) -> None:
        staging.purchase_quarantine(batch).write.mode("overwrite").parquet(f"{quarantine_dir}/epoch={epoch}")
        table.merge(f"epoch-{epoch}", facts.customer_spend(staging.stg_user_purchase(batch)), combine)

    writer = raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()
