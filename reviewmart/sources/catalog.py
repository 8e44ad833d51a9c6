"""Catalog tables: namespaces, external Parquet tables and materialised results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .files import current_folder


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a namespace if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def _ensure_namespace_near(spark: SparkSession, name: str, path: str) -> None:
    """Create the table's namespace if absent, located beside the table's folder
    (so no folder appears under the process's working directory)."""
    if "." not in name:
        return
    namespace = name.split(".")[0]
    if not spark.catalog.databaseExists(namespace):
        parent = path.rstrip("/").rsplit("/", 1)[0]
        create_namespace(spark, namespace, f"{parent}/_catalog/{namespace}.db")


def _table_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    return None


def _plain_path(p: str) -> str:
    return p.replace("file:", "").rstrip("/")


def _same_path(a: str | None, b: str) -> bool:
    return a is not None and _plain_path(a) == _plain_path(b)


def external_table(spark: SparkSession, name: str, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Expose the ``*.parquet`` files of a folder as a named table, without copying.

    Registering the same folder again only refreshes the name, so a rewritten
    folder shows its new contents; a different folder replaces the registration.
    For a dataset that :func:`.files.parquet_overwrite` replaces, the name
    moves to its current rows.
    """
    _ensure_namespace_near(spark, name, path)
    path = current_folder(spark, path)
    if _same_path(_table_location(spark, name), path):
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        kwargs = {"pathGlobFilter": "*.parquet"}
        if schema is not None:
            spark.catalog.createTable(name, path=path, source="parquet", schema=schema, **kwargs)
        else:
            spark.catalog.createTable(name, path=path, source="parquet", **kwargs)
    return spark.table(name)


def create_table_if_absent(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Create a namespace and a typed Parquet table at ``path`` unless the table exists."""
    _ensure_namespace_near(spark, name, path)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by name, as it is now, whatever this session knew of it before."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def materialize_table(df: DataFrame, name: str, path: str) -> None:
    """Store a result as a named table at ``path``, creating it or replacing its contents."""
    _ensure_namespace_near(df.sparkSession, name, path)
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
