"""Data-quality reports: duplicates, orphans, rule violations and field profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import positive_flag
from ..operators.joins import left_join_salted, not_exists_in
from ..operators.ordered import running_max_before
from ..session import checkpoint
from . import staging

_WS = "[ \\t\\n\\x0B\\f\\r]"


def distinct_with_null(c: str) -> Column:
    """Number of distinct values of ``c`` counting NULL as one value."""
    return F.count_distinct(F.col(c)) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def _rows(items: Sequence[tuple[Column, ...]], names: Sequence[str]) -> Column:
    """Explode a list of column tuples into rows with the given names."""
    return F.explode(F.array(*[F.struct(*[c.alias(n) for c, n in zip(item, names)]) for item in items]))


def duplicate_log_ids(raw_logs: DataFrame) -> DataFrame:
    """Review ids logged more than once, with how many different documents they carry."""
    per_id = (
        raw_logs.filter(F.col("id_review").isNotNull())
        .groupBy(F.col("id_review").cast("bigint").alias("id_review"))
        .agg(F.count(F.lit(1)).alias("row_count"), distinct_with_null("log").cast("bigint").alias("distinct_documents"))
    )
    return per_id.filter(F.col("row_count") > 1).withColumn(
        "exact_repeats", F.col("row_count") - F.col("distinct_documents")
    )


def duplicate_purchase_lines(raw_purchases: DataFrame) -> DataFrame:
    """Raw purchase lines occurring more than once with all columns equal (NULL equal to NULL)."""
    columns = [f.name for f in schemas.RAW_PURCHASE.fields]
    return (
        raw_purchases.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def duplicate_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Review ids shared by several rows; conflicting when texts or customers differ."""
    per_id = (
        raw_reviews.filter(F.col("id_review").isNotNull())
        .groupBy(F.col("id_review").cast("bigint").alias("id_review"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            distinct_with_null("review_str").cast("bigint").alias("distinct_texts"),
            distinct_with_null("cid").cast("bigint").alias("distinct_cids"),
        )
    )
    return per_id.filter(F.col("row_count") > 1).withColumn(
        "conflicting", (F.col("distinct_texts") > 1) | (F.col("distinct_cids") > 1)
    )


def orphan_reviews(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Staged reviews whose id equals no log id (NULL ids always)."""
    return not_exists_in(reviews, "id_review", logs, "log_id").select("cid", "id_review", "positive_review")


def logs_without_review(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per log date: logs, logs with no review of their id, and that share."""
    review_ids = reviews.select("id_review").filter(F.col("id_review").isNotNull()).distinct()
    # Counted per id and date first, so an id that many logs share is a row per date in the join.
    counted = logs.groupBy("log_id", "log_date").agg(F.count(F.lit(1)).alias("__n"))
    per_date = counted.join(review_ids, F.col("log_id") == F.col("id_review"), "left").groupBy("log_date").agg(
        F.sum("__n").alias("logs"),
        F.sum(F.when(F.col("id_review").isNull(), F.col("__n")).otherwise(0)).alias("unmatched"),
    )
    return per_date.withColumn("unmatched_share", F.col("unmatched").cast("double") / F.col("logs"))


def reviewers_without_purchases(raw_reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """Reviewers (non-NULL cid) with no staged purchase line, and their number of reviews."""
    reviewers = raw_reviews.filter(F.col("cid").isNotNull()).groupBy(F.col("cid").cast("bigint").alias("cid"))
    counts = reviewers.agg(F.count(F.lit(1)).alias("reviews"))
    return not_exists_in(counts, "cid", purchases, "customer_id")


VALIDATION_RULES = staging.PURCHASE_RULES + [
    "null_invoice_date",
    "null_customer_id",
    "null_quantity",
    "null_unit_price",
    "negative_quantity",
    "repeated_line",
]


def purchase_validation_report(raw_purchases: DataFrame) -> DataFrame:
    """Rows breaking each data-quality rule; the five quarantine rules are blocking."""
    checks = staging.purchase_rule_checks()
    checks["null_invoice_date"] = F.col("invoice_date").isNull() | (F.col("invoice_date") == F.lit(""))
    checks["null_customer_id"] = F.col("customer_id").isNull()
    checks["null_quantity"] = F.col("quantity").isNull()
    checks["null_unit_price"] = F.col("unit_price").isNull()
    checks["negative_quantity"] = F.coalesce(F.col("quantity") < 0, F.lit(False))
    # One grouping pass: each group of equal lines contributes its size and its surplus copies.
    columns = [f.name for f in schemas.RAW_PURCHASE.fields]
    per_line = raw_purchases.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    sums = [F.sum(F.when(checks[r], F.col("__n")).otherwise(0)).alias(r) for r in staging.PURCHASE_RULES + VALIDATION_RULES[5:10]]
    sums.append(F.sum(F.col("__n") - 1).alias("repeated_line"))
    totals = per_line.agg(*sums)
    blocking = set(staging.PURCHASE_RULES)
    items = [(F.lit(r), F.coalesce(F.col(r), F.lit(0)).cast("bigint"), F.lit(r in blocking)) for r in VALIDATION_RULES]
    return totals.select(_rows(items, ["rule", "rows", "blocking"]).alias("r")).select("r.*")


LOG_PROFILE_FIELDS = ["log_date", "device", "os", "location", "ip", "phone_number"]


def log_field_profile(logs: DataFrame) -> DataFrame:
    """Per staged log field: rows, NULLs, distinct non-NULL values and padded text values."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in LOG_PROFILE_FIELDS:
        aggs.append(F.count(F.when(F.col(f).isNull(), 1)).alias(f"{f}__nulls"))
        aggs.append(F.count_distinct(F.col(f)).alias(f"{f}__distinct"))
        if f == "log_date":
            aggs.append(F.lit(0).cast("bigint").alias(f"{f}__padded"))
        else:
            padded = F.col(f).rlike(f"^{_WS}|{_WS}$")
            aggs.append(F.count(F.when(padded, 1)).alias(f"{f}__padded"))
    totals = logs.agg(*aggs)
    items = [
        (F.lit(f), F.col("__rows"), F.col(f"{f}__nulls"), F.col(f"{f}__distinct"), F.col(f"{f}__padded").cast("bigint"))
        for f in LOG_PROFILE_FIELDS
    ]
    return totals.select(_rows(items, ["field", "rows", "nulls", "distinct_values", "padded"]).alias("r")).select("r.*")


def review_text_profile(raw_reviews: DataFrame) -> DataFrame:
    """Per positive flag value (0 and 1): counts of texts, missing and empty ones, lengths, HTML breaks."""
    text = F.col("review_str")
    flagged = raw_reviews.select(text, positive_flag(text).alias("flag"))
    aggs = []
    for v in (0, 1):
        mine = F.col("flag") == v
        length = F.when(mine, F.length(text))
        aggs += [
            F.count(F.when(mine, 1)).alias(f"reviews{v}"),
            F.count(F.when(mine & text.isNull(), 1)).alias(f"null{v}"),
            F.count(F.when(mine & (F.length(text) == 0), 1)).alias(f"empty{v}"),
            F.avg(length).alias(f"avg{v}"),
            F.max(length).cast("bigint").alias(f"max{v}"),
            F.count(F.when(mine & text.contains("<br />"), 1)).alias(f"br{v}"),
        ]
    totals = flagged.agg(*aggs)
    items = [
        (F.lit(v), F.col(f"reviews{v}"), F.col(f"null{v}"), F.col(f"empty{v}"), F.col(f"avg{v}"), F.col(f"max{v}"), F.col(f"br{v}"))
        for v in (0, 1)
    ]
    names = ["positive_review", "reviews", "null_texts", "empty_texts", "avg_chars", "max_chars", "with_html_breaks"]
    return totals.select(_rows(items, names).alias("r")).select("r.*")


def late_logs(logs: DataFrame, allowance_days: int = 7) -> DataFrame:
    """Logs dated more than ``allowance_days`` before the latest date among smaller log ids.

    The ordered scan runs over distinct log ids (the latest date before an id
    does not depend on its repeats), so an id logged very many times is one
    row in the scan; the result then joins back to every staged row, a hot
    id's rows spread over tasks. Logs are parsed once, into a checkpoint.
    """
    dated = checkpoint(logs.filter(F.col("log_id").isNotNull() & F.col("log_date").isNotNull()).select("log_id", "log_date"))
    per_id = dated.groupBy("log_id").agg(F.max("log_date").alias("id_latest"))
    scanned = running_max_before(per_id, "log_id", "id_latest", "latest_before").select("log_id", "latest_before")
    days = F.datediff(F.col("latest_before"), F.col("log_date"))
    return (
        left_join_salted(dated, scanned.withColumnRenamed("log_id", "__id"), "log_id", "__id", ["latest_before"])
        .filter(days > allowance_days)
        .select("log_id", "log_date", "latest_before", days.cast("int").alias("days_late"))
    )
