"""A versioned Parquet table with a ledger of merged batches.

Parquet files cannot be updated in place, so every merge writes a complete
new version next to the old one: ``data/v=<n>`` holds the rows and
``batches/v=<n>`` the ids of all batches merged so far. A version counts
once both folders carry Spark's ``_SUCCESS`` marker, so a merge that stops
half-way leaves the previous version current, and merging a batch whose id
is in the ledger changes nothing. Older versions stay in place (they are
the table's history); removing them is left to the table's owner.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LEDGER = T.StructType([T.StructField("batch_id", T.StringType())])


class VersionedTable:
    """Rows under ``root`` replaced version by version through :meth:`merge`."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    # -- file system access through Hadoop, so any cluster store works
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def _versions(self, kind: str) -> set[int]:
        fs, path = self._fs(f"{self.root}/{kind}")
        if not fs.exists(path):
            return set()
        found = set()
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.add(int(name[2:]))
        return found

    def current_version(self) -> int | None:
        """The latest complete version, or None before the first merge."""
        complete = self._versions("data") & self._versions("batches")
        return max(complete) if complete else None

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of a version (default: the current one); empty before the first merge."""
        v = self.current_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/data/v={v}")

    def merged_batches(self, version: int | None = None) -> set[str]:
        """Ids of the batches merged into a version (a small ledger)."""
        v = self.current_version() if version is None else version
        if v is None:
            return set()
        rows = self.spark.read.schema(_LEDGER).parquet(f"{self.root}/batches/v={v}").collect()
        return {r["batch_id"] for r in rows}

    def merge(self, batch_id: str, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Write ``combine(current rows, batch)`` as the next version; skip known batch ids.

        Returns True when a new version was written.
        """
        current = self.current_version()
        done = self.merged_batches(current)
        if batch_id in done:
            return False
        nxt = 0 if current is None else current + 1
        rows = combine(self.read(current), batch).select([f.name for f in self.schema.fields])
        rows.write.mode("overwrite").parquet(f"{self.root}/data/v={nxt}")
        ledger = self.spark.createDataFrame([(b,) for b in sorted(done | {batch_id})], _LEDGER)
        ledger.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/batches/v={nxt}")
        return True


def sum_by_key(key: str | Sequence[str], value: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Combine rule: add the batch's per-key totals to the stored ones (NULL + NULL stays NULL)."""
    keys = [key] if isinstance(key, str) else list(key)

    def combine(stored: DataFrame, batch: DataFrame) -> DataFrame:
        both = stored.select(*keys, value).unionByName(batch.select(*keys, value))
        return both.groupBy(*keys).agg(F.sum(value).cast(stored.schema[value].dataType).alias(value))

    return combine
