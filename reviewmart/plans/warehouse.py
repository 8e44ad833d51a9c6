"""The warehouse refresh: three staging jobs, five dimensions, then the fact.

Every step replaces its table's contents, so a run restarted after a stop,
or run twice, leaves the same tables (apart from the fact's load time). Any
failing step raises and fails the whole run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..sources import catalog, files
from ..session import spread
from ..sources.jdbc import JdbcTarget
from . import dimensions as D
from . import facts
from . import layout as L
from . import staging


@dataclass(frozen=True)
class RawInputs:
    """The three raw inputs."""

    logs: DataFrame
    reviews: DataFrame
    purchases: DataFrame


def read_raw_inputs(spark: SparkSession, input_dir: str) -> RawInputs:
    """Raw inputs delivered as Parquet tables log_reviews, movie_review and user_purchase."""
    return RawInputs(
        logs=spread(files.read_table(spark, input_dir, "log_reviews")),
        reviews=spread(files.read_table(spark, input_dir, "movie_review")),
        purchases=spread(files.read_table(spark, input_dir, "user_purchase")),
    )


def read_raw_csv_inputs(spark: SparkSession, input_dir: str) -> RawInputs:
    """Raw inputs delivered as headed CSV files ``log_reviews.csv``, ``movie_review.csv``
    and ``user_purchase.csv`` (files or folders of files).

    Columns are bound by header name and cast to the raw types; quoted fields
    may hold commas, quotes and line breaks (pretty-printed XML, review
    text). A value that does not fit its type fails the read.
    """
    base = input_dir.rstrip("/")

    def typed(schema: T.StructType) -> dict[str, T.DataType]:
        return {f.name: f.dataType for f in schema.fields}

    return RawInputs(
        logs=spread(files.csv_scan_by_name(spark, f"{base}/log_reviews.csv", typed(schemas.RAW_LOG))),
        reviews=spread(files.csv_scan_by_name(spark, f"{base}/movie_review.csv", typed(schemas.RAW_REVIEW))),
        purchases=spread(files.csv_scan_by_name(spark, f"{base}/user_purchase.csv", typed(schemas.RAW_PURCHASE))),
    )


TABLE_COUNTS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


@dataclass
class BuiltWarehouse:
    """Tables of one refresh, read back from their folders."""

    logs: DataFrame
    reviews: DataFrame
    purchases: DataFrame
    dims: facts.DimensionSet
    fact: DataFrame


def build_dimensions_and_fact(
    spark: SparkSession,
    logs: DataFrame,
    reviews: DataFrame,
    purchases: DataFrame,
    layout: L.WarehouseLayout,
    as_of: dt.datetime | None = None,
) -> BuiltWarehouse:
    """Dimensions from the staged logs, then the fact from the same run's dimensions."""
    dims = D.publish_dimensions(spark, logs, layout)
    fact = facts.publish_fact(spark, logs, reviews, purchases, dims, layout, as_of)
    catalog.external_table(spark, L.FACT, layout.path(L.FACT))
    return BuiltWarehouse(logs, reviews, purchases, dims, fact)


def refresh_warehouse(
    spark: SparkSession,
    raw: RawInputs,
    layout: L.WarehouseLayout,
    relational: JdbcTarget | None = None,
    as_of: dt.datetime | None = None,
    strict_logs: bool = True,
) -> BuiltWarehouse:
    """Rebuild all nine tables from the raw inputs, in dependency order.

    A malformed log document fails the run unless ``strict_logs`` is false.
    """
    logs = staging.publish_logs(spark, raw.logs, layout, strict=strict_logs)
    reviews = staging.publish_reviews(spark, raw.reviews, layout)
    purchases = staging.publish_purchases(spark, raw.purchases, layout, relational)
    return build_dimensions_and_fact(spark, logs, reviews, purchases, layout, as_of)


WAREHOUSE_TABLES = [
    L.STG_LOG,
    L.STG_REVIEW,
    L.STG_PURCHASE,
    L.DIM_LOCATION,
    L.DIM_BROWSER,
    L.DIM_DATE,
    L.DIM_DEVICES,
    L.DIM_OS,
    L.FACT,
]


def table_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """(table_name, row_count) of named tables, counted from their Parquet files."""
    counts = [(name, spark.table(name).count()) for name in names]
    return spark.createDataFrame(counts, TABLE_COUNTS_SCHEMA)


def register_staging_tables(spark: SparkSession, layout: L.WarehouseLayout) -> DataFrame:
    """Expose the three staging folders as named tables; report the rows each name shows."""
    catalog.create_namespace(spark, "stg", layout.namespace_path("stg"))
    names = [L.STG_LOG, L.STG_REVIEW, L.STG_PURCHASE]
    for name in names:
        catalog.external_table(spark, name, layout.path(name))
    return table_row_counts(spark, names)


def _dense_violations(per_id: DataFrame) -> int:
    """Rows whose ``id`` lies outside 1..``n``, plus surplus rows repeating an id; ``c`` is the number of an id's rows."""
    bad = F.when(F.col("id").isNull() | (F.col("id") < 1) | (F.col("id") > F.col("n")), F.col("c")).when(
        F.col("c") > 1, F.col("c") - 1
    )
    return int(per_id.agg(F.coalesce(F.sum(bad), F.lit(0))).first()[0])


def _dimension_ids(dims: facts.DimensionSet) -> DataFrame:
    """Each id of each dimension with the number ``c`` of its rows and the number ``n`` of the dimension's rows."""
    ids = [dim.select(F.lit(name).alias("dim"), F.col(D.DIMENSIONS[name].key).alias("id")) for name, (dim, _) in dims.items()]
    per_id = reduce(DataFrame.unionByName, ids).groupBy("dim", "id").agg(F.count(F.lit(1)).alias("c"))
    return per_id.join(F.broadcast(per_id.groupBy("dim").agg(F.sum("c").alias("n"))), "dim")


def invariant_checks(
    dims: facts.DimensionSet, fact: DataFrame, logs: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One row per invariant with its number of violations and whether it passed."""
    spark = fact.sparkSession
    results: list[tuple[str, int]] = []
    results.append(("dimension_ids_dense", _dense_violations(_dimension_ids(dims))))
    per_key = fact.groupBy(*schemas.FACT_KEYS).agg(F.count(F.lit(1)).alias("c"))
    results.append(
        ("fact_keys_unique", int(per_key.agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0))).first()[0]))
    )
    row = fact.agg(
        F.count(F.when(F.col("review_score") > F.col("review_count"), 1)),
        F.count(F.when(~F.col("id_dim_os").eqNullSafe(F.col("id_dim_browser")), 1)),
        F.coalesce(F.sum("review_count"), F.lit(0)),
        F.count(F.lit(1)),
    ).first()
    results.append(("score_within_count", int(row[0])))
    results.append(("os_equals_browser", int(row[1])))
    fact_ids = fact.groupBy(F.col("id_fact_movie_analytics").alias("id")).agg(F.count(F.lit(1)).alias("c"))
    results.append(("fact_ids_dense", _dense_violations(fact_ids.withColumn("n", F.lit(row[3])))))
    log_counts = logs.filter(F.col("log_id").isNotNull()).groupBy("log_id").agg(F.count(F.lit(1)).alias("nl"))
    review_counts = (
        reviews.filter(F.col("id_review").isNotNull()).groupBy("id_review").agg(F.count(F.lit(1)).alias("nr"))
    )
    pairs = (
        log_counts.join(review_counts, F.col("log_id") == F.col("id_review"))
        .agg(F.coalesce(F.sum(F.col("nl") * F.col("nr")), F.lit(0)))
        .first()[0]
    )
    results.append(("count_matches_join", abs(int(pairs) - int(row[2]))))
    schema = "check_name string, violations bigint, passed boolean"
    return spark.createDataFrame([(name, v, v == 0) for name, v in results], schema)
