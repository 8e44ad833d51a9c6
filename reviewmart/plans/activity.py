"""Review and log activity analytics.

Most reports count logged reviews per some log attribute. Reviews are first
reduced to one row per review id (number of reviews, number of positives) and
logs to one row per id and attributes, so counts come out as sums of products,
with no fan-out of repeated ids through the shuffle. Each log is parsed once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.business import region_bucket
from ..operators.joins import left_join_nonnull_key
from ..operators.ranking import top_rows
from .quality import _rows


def reviews_per_id(reviews: DataFrame) -> DataFrame:
    """One row per non-NULL review id: its number of review rows and of positive ones."""
    return (
        reviews.filter(F.col("id_review").isNotNull())
        .groupBy("id_review")
        .agg(F.count(F.lit(1)).alias("r_count"), F.sum("positive_review").alias("r_positive"))
    )


def logged_reviews(logs: DataFrame, reviews: DataFrame, *attributes: str | Column, how: str = "inner") -> DataFrame:
    """The logs' ``attributes`` with counts: logs, their reviews and the positive ones (NULL without a review).

    Logs are counted per id and attributes before they meet their reviews, so
    an id, or its absence, that many logs share is a few rows in the join.
    With ``how="left"`` logs without a review stay.
    """
    counted = logs.groupBy("log_id", *attributes).agg(F.count(F.lit(1)).alias("logs"))
    joined = counted.join(reviews_per_id(reviews), F.col("log_id") == F.col("id_review"), how)
    return joined.withColumn("r_count", F.col("logs") * F.col("r_count")).withColumn("r_positive", F.col("logs") * F.col("r_positive"))


def _review_sums() -> list[Column]:
    return [
        F.coalesce(F.sum("r_count"), F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce(F.sum("r_positive"), F.lit(0)).cast("bigint").alias("positive"),
    ]


def daily_reviews_by_region(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per log date and region: logs, joined reviews and positive reviews."""
    counted = logged_reviews(logs, reviews, "log_date", region_bucket(F.col("location")).alias("region"), how="left")
    return counted.groupBy("log_date", "region").agg(F.sum("logs").alias("logs"), *_review_sums())


def _positive_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("positive_rate", F.col("positive").cast("double") / F.col("reviews"))


def positive_rate_by_location(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Share of positive reviews among logged reviews per location as written in the logs."""
    return _positive_rate(logged_reviews(logs, reviews, "location").groupBy("location").agg(*_review_sums()))


def positive_rate_by_device_os(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Share of positive reviews per (device, os) of the logs."""
    return _positive_rate(logged_reviews(logs, reviews, "device", "os").groupBy("device", "os").agg(*_review_sums()))


def top_locations_by_reviews(logs: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations with the most logged reviews, ties by location."""
    counted = logged_reviews(logs.filter(F.col("location").isNotNull()), reviews, "location")
    per_location = counted.groupBy("location").agg(*_review_sums())
    top = top_rows(per_location, [F.col("reviews").desc(), F.col("location").asc()], k)
    return top.select("rank", "location", "reviews", "positive")


def review_running_totals(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per location and log date: reviews logged that day and the running total.

    The window runs over one location's dates, bounded by the calendar span.
    """
    counted = logged_reviews(logs.filter(F.col("log_date").isNotNull()), reviews, "location", "log_date")
    daily = counted.groupBy("location", "log_date").agg(F.sum("r_count").cast("bigint").alias("reviews"))
    w = Window.partitionBy("location").orderBy("log_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_reviews", F.sum("reviews").over(w).cast("bigint"))


def monthly_review_trend(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per month of log date: logged reviews, positive ones and distinct reviewers.

    Both sides are reduced before they meet -- logs to (id, month) counts,
    reviews to (id, reviewer) counts -- and the join multiplies counts, so
    an id repeated on both sides never fans out row by row.
    """
    year = F.year("log_date").cast("int").alias("year")
    month = F.month("log_date").cast("int").alias("month")
    dated = logs.filter(F.col("log_date").isNotNull())
    log_counts = (
        dated.filter(F.col("log_id").isNotNull())
        .groupBy("log_id", year, month)
        .agg(F.count(F.lit(1)).alias("nl"))
    )
    review_counts = (
        reviews.filter(F.col("id_review").isNotNull())
        .groupBy("id_review", "cid")
        .agg(F.count(F.lit(1)).alias("nr"), F.sum("positive_review").alias("np"))
    )
    per_month = (
        log_counts.join(review_counts, F.col("log_id") == F.col("id_review"))
        .groupBy("year", "month")
        .agg(
            F.sum(F.col("nl") * F.col("nr")).alias("reviews"),
            F.sum(F.col("nl") * F.col("np")).alias("positive"),
            F.count_distinct("cid").alias("reviewers"),
        )
    )
    months = dated.select(year, month).distinct()
    out = months.join(per_month, ["year", "month"], "left")
    return out.select(
        "year",
        "month",
        F.quarter(F.make_date(F.col("year"), F.col("month"), F.lit(1))).cast("int").alias("season"),
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce("positive", F.lit(0)).cast("bigint").alias("positive"),
        F.coalesce("reviewers", F.lit(0)).cast("bigint").alias("reviewers"),
    )


def reviewer_activity(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Per reviewer: reviews, positive ones, logged ones and first / last log dates."""
    per_log_id = (
        logs.filter(F.col("log_id").isNotNull())
        .groupBy("log_id")
        .agg(F.min("log_date").alias("__first"), F.max("log_date").alias("__last"))
        .withColumn("__logged", F.lit(1))
    )
    # Counted per reviewer and id first, so an id that many reviews share is a row per reviewer in the join.
    mine = reviews.filter(F.col("cid").isNotNull()).groupBy("cid", "id_review").agg(
        F.count(F.lit(1)).alias("__n"), F.count(F.when(F.col("positive_review") == 1, 1)).alias("__positive")
    )
    joined = mine.join(per_log_id, F.col("id_review") == F.col("log_id"), "left")
    return joined.groupBy("cid").agg(
        F.sum("__n").alias("reviews"),
        F.sum("__positive").alias("positive"),
        F.coalesce(F.sum(F.col("__n") * F.col("__logged")), F.lit(0)).alias("logged"),
        F.min("__first").alias("first_log_date"),
        F.max("__last").alias("last_log_date"),
    )


SPEND_BANDS = ["no_purchase", "under_100", "100_to_1000", "1000_plus"]


def spend_band(amount: Column) -> Column:
    """Band of an all-time spend amount; NULL means no purchase."""
    return (
        F.when(amount.isNull(), F.lit("no_purchase"))
        .when(amount < 100, F.lit("under_100"))
        .when(amount < 1000, F.lit("100_to_1000"))
        .otherwise(F.lit("1000_plus"))
    )


def reviewer_spend_vs_sentiment(reviews: DataFrame, spend: DataFrame) -> DataFrame:
    """Per spend band (always all four): reviewers, reviews and the share that is positive."""
    known = reviews.filter(F.col("cid").isNotNull()).groupBy("cid").agg(
        F.count(F.lit(1)).alias("reviews"), F.count(F.when(F.col("positive_review") == 1, 1)).alias("positive")
    )
    banded = left_join_nonnull_key(known, spend, "cid", "customer_id", ["amount_collected"]).withColumn(
        "band", spend_band(F.col("amount_collected"))
    )
    aggs = []
    for i, band in enumerate(SPEND_BANDS):
        mine = F.col("band") == band
        aggs += [
            F.count(F.when(mine, 1)).alias(f"reviewers{i}"),
            F.coalesce(F.sum(F.when(mine, F.col("reviews"))), F.lit(0)).alias(f"reviews{i}"),
            F.coalesce(F.sum(F.when(mine, F.col("positive"))), F.lit(0)).alias(f"positive{i}"),
        ]
    totals = banded.agg(*aggs)
    items = [
        (
            F.lit(band),
            F.col(f"reviewers{i}"),
            F.col(f"reviews{i}"),
            F.when(F.col(f"reviews{i}") > 0, F.col(f"positive{i}").cast("double") / F.col(f"reviews{i}")),
        )
        for i, band in enumerate(SPEND_BANDS)
    ]
    return totals.select(_rows(items, ["band", "reviewers", "reviews", "positive_rate"]).alias("r")).select("r.*")


def ip_activity(logs: DataFrame) -> DataFrame:
    """Per IP address: logs, distinct locations, first and last date and active days."""
    return (
        logs.filter(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("logs"),
            F.count_distinct("location").alias("locations"),
            F.min("log_date").alias("first_date"),
            F.max("log_date").alias("last_date"),
            F.count_distinct("log_date").alias("active_days"),
        )
    )


def device_share_by_month(logs: DataFrame) -> DataFrame:
    """Each device's share of its month's logs (the window spans one month's few devices)."""
    per_device = (
        logs.filter(F.col("log_date").isNotNull())
        .groupBy(
            F.year("log_date").cast("int").alias("year"),
            F.month("log_date").cast("int").alias("month"),
            "device",
        )
        .agg(F.count(F.lit(1)).alias("logs"))
    )
    month_total = F.sum("logs").over(Window.partitionBy("year", "month"))
    return per_device.withColumn("share", F.col("logs").cast("double") / month_total)


def positive_word_hits(raw_reviews: DataFrame, words: Iterable[str] = T.DEFAULT_POSITIVE_WORDS) -> DataFrame:
    """How many reviews contain each positive word as a whole word (every listed word appears)."""
    listed = [w.lower() for w in words]
    text = F.col("review_str")
    aggs = [F.count(F.when(text.rlike(T.word_pattern([w])), 1)).alias(f"w{i}") for i, w in enumerate(listed)]
    totals = raw_reviews.agg(*aggs)
    items = [(F.lit(w), F.col(f"w{i}").cast("bigint")) for i, w in enumerate(listed)]
    return totals.select(_rows(items, ["word", "reviews"]).alias("r")).select("r.*")


# Every byte that is no ASCII letter or digit separates words.
_WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isascii() and chr(b).isalnum() else 32 for b in range(256))
# Distinct words that a task counts before it hands its counts on.
_COUNTED_WORDS = 1_000_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    occurrences, reviews = Counter(), Counter()

    def counted() -> pa.RecordBatch:
        names = list(occurrences)
        columns = [pa.array([w.decode() for w in names], pa.string()), *[pa.array([c[w] for w in names], pa.int64()) for c in (occurrences, reviews)]]
        return pa.RecordBatch.from_arrays(columns, names=["word", "occurrences", "reviews"])

    for batch in batches:
        for text in batch.column(0):
            found = text.as_py().encode().translate(_WORD_BYTES).split()
            occurrences.update(found)
            reviews.update(set(found))
            if len(occurrences) > _COUNTED_WORDS:
                yield counted()
                occurrences.clear()
                reviews.clear()
    yield counted()


def review_word_counts(raw_reviews: DataFrame) -> DataFrame:
    """Vocabulary: each word's occurrences and number of reviews containing it.

    Tasks count the words of their own texts; only these counts are shuffled.
    """
    texts = raw_reviews.filter(F.col("review_str").isNotNull()).select(F.col("review_str").cast("string"))
    counts = texts.mapInArrow(_count_words, "word string, occurrences bigint, reviews bigint")
    return counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"), F.sum("reviews").alias("reviews"))


# What reviewers may talk about, and the words that show it.
ASPECTS = {
    "story": ("story", "plot", "script", "ending"),
    "acting": ("cast", "actor", "actress", "character"),
    "music": ("music", "score", "soundtrack"),
    "picture": ("camera", "effects", "lighting", "editing"),
}


def review_aspect_sentiment(raw_reviews: DataFrame, aspects: Mapping[str, Iterable[str]] = ASPECTS) -> DataFrame:
    """Per aspect (always all of them): the reviews that mention one of its words, and how many of those are positive.

    Each text is split into words once and compared with all lists; four sums
    leave each task. Words compare in any case, and repeats count once.
    """
    text, lists = F.col("review_str"), {name: T.literal_array(w.lower() for w in words) for name, words in aspects.items()}
    read = raw_reviews.select(T.words(text).alias("words"), T.positive_flag(text).alias("positive"))
    mentions = [T.boolean_flag(T.lexicon_match("words", words)).alias(f"m{i}") for i, words in enumerate(lists.values())]
    flagged = read.select("positive", *mentions)
    sums = [F.sum(F.col(f"m{i}") * by).alias(f"{name}{i}") for i in range(len(lists)) for name, by in (("n", 1), ("p", F.col("positive")))]
    totals = flagged.agg(*sums)

    def total(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    items = [(F.lit(name), total(f"n{i}"), total(f"p{i}"), F.try_divide(total(f"p{i}").cast("double"), total(f"n{i}").cast("double"))) for i, name in enumerate(lists)]
    return totals.select(_rows(items, ["aspect", "reviews", "positive", "positive_share"]).alias("r")).select("r.*")
