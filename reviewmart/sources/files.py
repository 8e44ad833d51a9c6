"""File sources and sinks: CSV, JSON lines and Parquet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .records import csv_records

# Stands for an unquoted empty field while reading CSV, so that only such a
# field becomes NULL and a quoted empty field stays the empty string.
NULL_SENTINEL = "\u0000null\u0000"

# Largest CSV file with fields that span lines that one task reads whole.
WHOLE_FILE_BYTES = 128 << 20


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """One raw or derived table delivered as Parquet under ``input_dir``."""
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def csv_scan_inferred(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """A headed CSV with inferred column types (an extra pass over the data)."""
    return spark.read.options(header="true", inferSchema="true", **options).csv(path)


def csv_scan_by_name(
    spark: SparkSession,
    path: str,
    types: Mapping[str, T.DataType],
    multi_line: bool = True,
) -> DataFrame:
    """A headed CSV whose columns are bound by header name and cast to ``types``.

    Fields are double-quoted with inner quotes doubled; quoted fields may span
    lines (``multi_line``). An unquoted empty field is NULL and a quoted empty
    field is the empty string. Spark reads a file with such fields in one task;
    above ``WHOLE_FILE_BYTES`` files are read in parts instead.
    """
    options = {
        "quote": '"',
        "escape": '"',
        "multiLine": "true" if multi_line else "false",
        "nullValue": NULL_SENTINEL,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }
    raw = spark.read.options(header="true", **options).csv(path)
    missing = [name for name in types if name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}; header has {raw.columns}")
    if multi_line and _largest_file(spark, path) > WHOLE_FILE_BYTES:
        columns = ", ".join(f"`{name.replace('`', '``')}` string" for name in raw.columns)
        raw = csv_records(spark, path).select(F.from_csv("record", columns, options).alias("fields")).select("fields.*")
    return raw.select([F.col(name).cast(dtype).alias(name) for name, dtype in types.items()])


def _largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest uncompressed file at ``path``; contents are not read."""
    found = spark.read.format("binaryFile").load(path).filter(~F.col("path").rlike(r"\.(gz|bz2|zst|lz4|snappy|deflate)$"))
    return found.agg(F.max("length")).first()[0] or 0


def csv_scan_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multi_line: bool = True,
    timestamp_ntz_format: str | None = None,
    max_lengths: Mapping[str, int] | None = None,
) -> DataFrame:
    """A headed CSV loaded by position into a declared schema; a bad value fails the read.

    ``max_lengths`` declares character limits of text columns (like
    ``VARCHAR(n)``); a longer value fails the job when the rows are read.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "FAILFAST")
    )
    if timestamp_ntz_format:
        reader = reader.option("timestampNTZFormat", timestamp_ntz_format)
    df = reader.csv(path)
    for column, limit in (max_lengths or {}).items():
        too_long = F.length(F.col(column)) > F.lit(limit)
        message = F.concat(F.lit(f"{column} exceeds {limit} characters: "), F.col(column))
        df = df.withColumn(column, F.when(too_long, F.raise_error(message)).otherwise(F.col(column)))
    return df


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder, replacing earlier contents.

    Fields holding quotes, separators or line breaks are quoted with inner
    quotes doubled; NULL is an empty unquoted field and the empty string ``""``.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def json_sink(df: DataFrame, path: str) -> None:
    """Export rows as JSON lines, replacing earlier contents; NULL fields are written as nulls."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def json_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON lines, with the declared schema when given (exact decimals), else inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    return reader.json(path)


# What ends the names of a replaced dataset's two folders; the one written last and whole is current.
_SLOTS = (".a", ".b")


def _hadoop_path(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def current_folder(spark: SparkSession, path: str) -> str:
    """Where the rows of the dataset at ``path`` lie now: ``path`` itself unless it was written by :func:`parquet_overwrite`."""
    path = path.rstrip("/")
    written = {}
    for slot in _SLOTS:
        fs, marker = _hadoop_path(spark, f"{path}{slot}/_SUCCESS")
        if fs.exists(marker):
            written[slot] = fs.getFileStatus(marker).getModificationTime()
    return path + max(written, key=written.get) if written else path


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet dataset; a write that fails leaves the earlier rows readable.

    New rows go to the one of two folders that is not current, and become
    current when Spark marks them complete. :func:`parquet_scan` and the
    catalog find the current folder. Rows may come from the dataset itself.
    """
    path = path.rstrip("/")
    current = current_folder(df.sparkSession, path)
    slot = _SLOTS[1] if current.endswith(_SLOTS[0]) else _SLOTS[0]
    df.write.mode("overwrite").parquet(path + slot)


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset, only its ``*.parquet`` files."""
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(current_folder(spark, path))


def parquet_replace(df: DataFrame, path: str) -> None:
    """Replace a dataset like :func:`parquet_overwrite`, and leave no file that holds earlier rows.

    The rows are written a second time, over the folder with the earlier ones.
    """
    parquet_overwrite(df, path)
    parquet_overwrite(parquet_scan(df.sparkSession, path), path)
