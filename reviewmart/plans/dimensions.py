"""The five dimensions: distinct logged values numbered 1..N, NULL first.

Keys are rebuilt on every run (a new value renumbers later ones); values
compare exactly and order by code point. ``merge_location_dimension`` is the
alternative whose existing keys never change.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import business, dates
from ..operators.keys import SINGLE_TASK_ROWS, number_rows, rank_distinct_values
from ..session import checkpoint
from ..sources import catalog, files
from . import layout as L


@dataclass(frozen=True)
class DimensionSpec:
    table: str
    key: str
    column: str
    extras: Callable[[Column], dict[str, Column]] | None = None


def _region(c: Column) -> dict[str, Column]:
    return {"region": business.region_bucket(c)}


DIMENSIONS = {
    "location": DimensionSpec(L.DIM_LOCATION, "id_dim_location", "location", _region),
    "browser": DimensionSpec(L.DIM_BROWSER, "id_dim_browser", "browser"),
    "date": DimensionSpec(L.DIM_DATE, "id_dim_date", "log_date", dates.date_parts),
    "devices": DimensionSpec(L.DIM_DEVICES, "id_dim_device", "device"),
    "os": DimensionSpec(L.DIM_OS, "id_dim_os", "os"),
}


def build_dimension(logs: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, int]:
    """One dimension from staged logs: (key, value, extras...) and its row count."""
    numbered, n = rank_distinct_values(logs, spec.column, spec.key)
    extras = spec.extras(F.col(spec.column)) if spec.extras else {}
    return numbered.select(spec.key, spec.column, *[c.alias(k) for k, c in extras.items()]), n


def build_dimensions(logs: DataFrame) -> dict[str, tuple[DataFrame, int]]:
    """All five dimensions from one pass over the logs.

    Each log contributes one (dimension, value) pair per dimension; the
    distinct pairs (combined map-side) are checkpointed once, their sizes
    checked, and numbered per dimension -- in one ordered window per
    dimension while every dimension is within the single-task bound,
    otherwise dimension by dimension with the distributed numbering.
    """
    pairs = [
        F.struct(
            F.lit(name).alias("dim"),
            (F.lit(None).cast("string") if spec.column == "log_date" else F.col(spec.column)).alias("text"),
            (F.col(spec.column) if spec.column == "log_date" else F.lit(None).cast("date")).alias("day"),
        )
        for name, spec in DIMENSIONS.items()
    ]
    values = checkpoint(logs.select(F.explode(F.array(*pairs)).alias("p")).select("p.*").distinct())
    sizes = {r["dim"]: r["n"] for r in values.groupBy("dim").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = [F.col("text").asc_nulls_first(), F.col("day").asc_nulls_first()]
    if max(sizes.values(), default=0) <= SINGLE_TASK_ROWS:
        numbered = checkpoint(
            values.withColumn("key", F.row_number().over(Window.partitionBy("dim").orderBy(*order)).cast("bigint"))
        )
        parts = {name: numbered.filter(F.col("dim") == name) for name in DIMENSIONS}
    else:
        parts = {
            name: number_rows(values.filter(F.col("dim") == name), order, "key")[0] for name in DIMENSIONS
        }
    out = {}
    for name, spec in DIMENSIONS.items():
        value = F.col("day") if spec.column == "log_date" else F.col("text")
        dim = parts[name].select(F.col("key").alias(spec.key), value.alias(spec.column))
        extras = spec.extras(F.col(spec.column)) if spec.extras else {}
        out[name] = (dim.select(spec.key, spec.column, *[c.alias(k) for k, c in extras.items()]), sizes.get(name, 0))
    return out


def publish_dimension(
    spark: SparkSession, logs: DataFrame, spec: DimensionSpec, layout: L.WarehouseLayout
) -> tuple[DataFrame, int]:
    """Write one dimension, replacing earlier contents, and register it; return it by name and its size."""
    dim, n = build_dimension(logs, spec)
    path = layout.path(spec.table)
    files.parquet_overwrite(dim, path)
    namespace = spec.table.split(".")[0]
    catalog.create_namespace(spark, namespace, layout.namespace_path(namespace))
    return catalog.external_table(spark, spec.table, path), n


def publish_dimensions(
    spark: SparkSession, logs: DataFrame, layout: L.WarehouseLayout
) -> dict[str, tuple[DataFrame, int]]:
    """All five dimensions of one run, each written replacing earlier contents and registered by name."""
    out = {}
    catalog.create_namespace(spark, "dw", layout.namespace_path("dw"))
    for name, (dim, n) in build_dimensions(logs).items():
        table = DIMENSIONS[name].table
        files.parquet_overwrite(dim, layout.path(table))
        out[name] = (catalog.external_table(spark, table, layout.path(table)), n)
    return out


def dimension_rows(spark: SparkSession) -> DataFrame:
    """What a reader of the dimensions' names sees: (table_name, id, value), a row for each row of each table."""
    tables = [
        catalog.table_scan(spark, spec.table).select(
            F.lit(spec.table).alias("table_name"), F.col(spec.key).alias("id"), F.col(spec.column).cast("string").alias("value")
        )
        for spec in DIMENSIONS.values()
    ]
    return reduce(DataFrame.unionByName, tables)


def merge_location_dimension(existing: DataFrame, logs: DataFrame) -> DataFrame:
    """Append locations not yet in ``existing`` with keys after its largest, ascending, NULL first.

    Existing rows are kept unchanged, so a key once given never changes;
    merging the same logs again adds nothing. ``existing`` may be empty.
    """
    spec = DIMENSIONS["location"]
    incoming = logs.select(spec.column).distinct()
    base_max = existing.agg(F.max(spec.key)).first()[0] or 0
    known = existing.select(F.col(spec.column).alias("__known"))
    new_values = incoming.join(known, F.col(spec.column).eqNullSafe(F.col("__known")), "left_anti")
    numbered, _ = number_rows(new_values, [F.col(spec.column).asc_nulls_first()], "__n")
    added = numbered.select(
        (F.col("__n") + F.lit(base_max)).cast("bigint").alias(spec.key),
        spec.column,
        business.region_bucket(F.col(spec.column)).alias("region"),
    )
    return existing.select(spec.key, spec.column, "region").unionByName(added)


LOCATION_DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("id_dim_location", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)
