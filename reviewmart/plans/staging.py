"""Staging jobs: raw logs, reviews and purchases into typed staging tables.

Each job has a pure transform (DataFrame in, DataFrame out, no shuffle) and a
``publish_*`` step that writes the Parquet folder, its quarantine where there
is one, and registers the folder by name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import dates, text
from ..functions import xml as xmlf
from ..session import checkpoint
from ..sources import catalog, files
from ..sources.jdbc import JdbcTarget, jdbc_scan, jdbc_truncate_load
from . import layout as L

# ---------------------------------------------------------------- logs


def parse_logs(raw_logs: DataFrame) -> DataFrame:
    """Raw (id_review, log) rows with the parsed document fields and a ``problem`` reason.

    Columns: id_review, log, problem, log_date_text and the staged columns.
    """
    parsed = raw_logs.select(F.col("id_review").cast("bigint").alias("id_review"), "log", xmlf.parse_document(F.col("log")).alias("_doc"))
    return parsed.select("id_review", "log", "_doc.*").withColumn("log_date", dates.parse_log_date(F.col("log_date_text")))


def staged_logs(parsed_logs: DataFrame, strict: bool = False) -> DataFrame:
    """The eight staging columns, one row per input row.

    With ``strict`` a document that is not well-formed fails the job;
    otherwise its fields are NULL (and :func:`log_quarantine` lists it).
    """
    log_id = F.col("id_review")
    if strict:
        log_id = F.when(
            F.col("problem") == F.lit(xmlf.NOT_WELL_FORMED),
            F.raise_error(F.concat(F.lit("log document is not well-formed: "), F.col("log"))),
        ).otherwise(log_id)
    return parsed_logs.select(
        log_id.cast("bigint").alias("log_id"),
        F.col("log_date"),
        F.col("device"),
        F.col("os"),
        F.col("location"),
        F.col("os").alias("browser"),
        F.col("ip"),
        F.col("phone_number"),
    )


def stg_log_review(raw_logs: DataFrame, strict: bool = False) -> DataFrame:
    """Flatten raw XML logs into the log staging columns."""
    return staged_logs(parse_logs(raw_logs), strict=strict)


def log_quarantine(parsed_logs: DataFrame) -> DataFrame:
    """Raw logs whose document or date cannot be used, with the first reason."""
    reason = F.coalesce(
        F.col("problem"),
        F.when(F.col("log_date_text").isNotNull() & F.col("log_date").isNull(), F.lit("bad_date")),
    )
    return parsed_logs.select("id_review", "log", reason.alias("reason")).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- reviews


def stg_movie_review(
    raw_reviews: DataFrame,
    positive_words: Iterable[str] = text.DEFAULT_POSITIVE_WORDS,
    stop_words: Iterable[str] = text.DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Replace the review text by a 0/1 positive flag; columns bound by name."""
    return raw_reviews.select(
        F.col("cid").cast("bigint").alias("cid"),
        F.col("id_review").cast("bigint").alias("id_review"),
        text.positive_flag(F.col("review_str"), positive_words, stop_words).cast("int").alias("positive_review"),
    )


REVIEW_CSV_TYPES = {f.name: f.dataType for f in schemas.RAW_REVIEW.fields}


def read_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw reviews delivered as headed CSV, columns bound by name, quoted texts kept exactly."""
    return files.csv_scan_by_name(spark, path, REVIEW_CSV_TYPES)


def review_tokens(raw_reviews: DataFrame, stop_words: Iterable[str] = text.DEFAULT_STOP_WORDS) -> DataFrame:
    """Each review's distinct lower-case token list."""
    return raw_reviews.select(
        F.col("cid").cast("bigint").alias("cid"),
        F.col("id_review").cast("bigint").alias("id_review"),
        text.review_tokens(F.col("review_str"), stop_words).alias("tokens"),
    )


# ---------------------------------------------------------------- purchases

PURCHASE_RULES = [
    "invoice_number_too_long",
    "stock_code_too_long",
    "detail_too_long",
    "country_too_long",
    "bad_invoice_date",
]


def purchase_rule_checks() -> dict[str, F.Column]:
    """Boolean column per blocking rule; a NULL value breaks no rule."""
    checks = {}
    for column, limit in schemas.PURCHASE_TEXT_LIMITS.items():
        checks[f"{column}_too_long"] = F.coalesce(F.length(F.col(column)) > F.lit(limit), F.lit(False))
    checks["bad_invoice_date"] = F.coalesce(dates.is_bad_invoice_time(F.col("invoice_date")), F.lit(False))
    return checks


def purchase_reason() -> F.Column:
    """The first blocking rule a raw purchase line breaks, or NULL."""
    checks = purchase_rule_checks()
    reason = F.lit(None).cast("string")
    for rule in reversed(PURCHASE_RULES):
        reason = F.when(checks[rule], F.lit(rule)).otherwise(reason)
    return reason


def typed_purchases(raw_purchases: DataFrame) -> DataFrame:
    """Raw lines in declared types plus ``reason`` (NULL for valid lines) and the raw date text."""
    raw = raw_purchases.select(
        F.col("invoice_number").cast("string"),
        F.col("stock_code").cast("string"),
        F.col("detail").cast("string"),
        F.col("quantity").cast("int"),
        F.col("invoice_date").cast("string").alias("invoice_date"),
        F.col("unit_price").cast("decimal(8,3)"),
        F.col("customer_id").cast("bigint"),
        F.col("country").cast("string"),
    )
    return raw.select(
        "*",
        dates.parse_invoice_time(F.col("invoice_date")).alias("invoice_time"),
        purchase_reason().alias("reason"),
    )


def valid_purchases(typed: DataFrame) -> DataFrame:
    """Lines of :func:`typed_purchases` that break no rule, in the declared staging schema."""
    return typed.filter(F.col("reason").isNull()).select(
        "invoice_number",
        "stock_code",
        "detail",
        "quantity",
        F.col("invoice_time").alias("invoice_date"),
        "unit_price",
        "customer_id",
        "country",
    )


def rejected_purchases(typed: DataFrame) -> DataFrame:
    """Lines of :func:`typed_purchases` that break a rule, as they were, with the first rule each breaks."""
    return typed.filter(F.col("reason").isNotNull()).select([f.name for f in schemas.RAW_PURCHASE.fields] + ["reason"])


def stg_user_purchase(raw_purchases: DataFrame) -> DataFrame:
    """Valid purchase lines in the declared staging schema."""
    return valid_purchases(typed_purchases(raw_purchases))


def purchase_quarantine(raw_purchases: DataFrame) -> DataFrame:
    """Raw purchase lines the typed load rejects, with the first rule each breaks."""
    return rejected_purchases(typed_purchases(raw_purchases))


# ---------------------------------------------------------------- publishing


class MalformedLogs(ValueError):
    """Raw logs hold documents that are not well-formed, and the run was not told to put up with them."""


def _publish(spark: SparkSession, df: DataFrame, layout: L.WarehouseLayout, name: str) -> DataFrame:
    path = layout.path(name)
    files.parquet_overwrite(df, path)
    catalog.create_namespace(spark, name.split(".")[0], layout.namespace_path(name.split(".")[0]))
    return catalog.external_table(spark, name, path)


def publish_logs(
    spark: SparkSession, raw_logs: DataFrame, layout: L.WarehouseLayout, strict: bool = True
) -> DataFrame:
    """Write the log staging table and its quarantine; return the staged rows read back.

    A document that is not well-formed raises :class:`MalformedLogs` before
    any table is touched; with ``strict=False`` it is quarantined and its
    fields are NULL. Each document is parsed once: check and both outputs
    read the parsed rows from a checkpoint.
    """
    parsed = checkpoint(parse_logs(raw_logs))
    if strict:
        malformed = parsed.filter(F.col("problem") == xmlf.NOT_WELL_FORMED).count()
        if malformed:
            raise MalformedLogs(f"{malformed} log documents are not well-formed; stage with strict=False to quarantine them")
    files.parquet_overwrite(log_quarantine(parsed), layout.path(L.QUARANTINE_LOG))
    return _publish(spark, staged_logs(parsed), layout, L.STG_LOG)


STRICT_CHECK_SCHEMA = "setting string, malformed bigint, failed boolean, table_rows bigint"


def check_strict_staging(spark: SparkSession, raw_logs: DataFrame, layout: L.WarehouseLayout) -> DataFrame:
    """Stage ``raw_logs`` by default and permissively, starting from an empty table; report both runs.

    Shows that the default setting refuses malformed documents and that a
    refused run leaves the table as it was. Any other error is raised.
    """
    _publish(spark, spark.createDataFrame([], schemas.STG_LOG), layout, L.STG_LOG)
    runs = []
    for setting, options in (("default", {}), ("permissive", {"strict": False})):
        failed = False
        try:
            publish_logs(spark, raw_logs, layout, **options)
        except MalformedLogs:
            failed = True
        runs.append((setting, failed, catalog.table_scan(spark, L.STG_LOG).count()))
    quarantined = files.parquet_scan(spark, layout.path(L.QUARANTINE_LOG))
    malformed = quarantined.filter(F.col("reason") == xmlf.NOT_WELL_FORMED).count()
    return spark.createDataFrame([(setting, malformed, failed, rows) for setting, failed, rows in runs], STRICT_CHECK_SCHEMA)


def publish_reviews(
    spark: SparkSession,
    raw_reviews: DataFrame,
    layout: L.WarehouseLayout,
    positive_words: Iterable[str] = text.DEFAULT_POSITIVE_WORDS,
    stop_words: Iterable[str] = text.DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Write the review staging table; return it read back."""
    return _publish(spark, stg_movie_review(raw_reviews, positive_words, stop_words), layout, L.STG_REVIEW)


def publish_purchases(
    spark: SparkSession,
    raw_purchases: DataFrame,
    layout: L.WarehouseLayout,
    relational: JdbcTarget | None = None,
) -> DataFrame:
    """Validate, pass through the relational store (when given) and JSON, and publish.

    Steps: quarantine invalid lines; truncate-and-load the valid lines into the
    relational table; export that table as JSON lines; read the export back in
    the declared types; write the staging table. Without a relational target
    the valid lines go straight to the JSON export.
    """
    typed = checkpoint(typed_purchases(raw_purchases))
    files.parquet_overwrite(rejected_purchases(typed), layout.path(L.QUARANTINE_PURCHASE))
    valid = valid_purchases(typed)
    if relational is not None:
        jdbc_truncate_load(valid, relational)
        valid = jdbc_scan(spark, relational).select([f.name for f in schemas.STG_PURCHASE.fields])
    exported = export_purchases_json(spark, valid, layout.path(L.STG_PURCHASE_JSON))
    return _publish(spark, exported, layout, L.STG_PURCHASE)


def export_purchases_json(spark: SparkSession, purchases: DataFrame, path: str) -> DataFrame:
    """Write purchases as JSON lines and read them back with the declared schema."""
    files.json_sink(purchases, path)
    return files.json_scan(spark, path, schemas.STG_PURCHASE)
