"""Relational tables over JDBC: truncate-and-load and partitioned reads.

These need a reachable database and its driver on the classpath; the
connection comes in as a :class:`JdbcTarget`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTarget:
    """Where a relational table lives."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)


def jdbc_truncate_load(df: DataFrame, target: JdbcTarget, num_partitions: int | None = None) -> None:
    """Empty the table and bulk-load ``df``, keeping the table's definition.

    Truncation happens before any row is inserted, in the same write.
    """
    writer = df.write.mode("overwrite").option("truncate", "true")
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(target.url, target.table, properties=dict(target.properties))


def jdbc_scan(
    spark: SparkSession,
    target: JdbcTarget,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table; with a numeric partition column the read runs in parallel ranges."""
    props = dict(target.properties)
    props.setdefault("preferTimestampNTZ", "true")
    if partition_column is not None:
        return spark.read.jdbc(
            target.url,
            target.table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(target.url, target.table, properties=props)
