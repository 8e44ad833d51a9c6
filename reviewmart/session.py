"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 500_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their intermediate and output tables below it, so every
    executor sees them and a lost executor loses nothing.
    """
    path = None
    try:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    except Exception:
        path = None
    if not path:
        try:
            path = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            path = None
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def stored_secret(spark: SparkSession) -> str:
    """The secret kept in the shared folder for tokens; the first call draws it at random."""
    path = f"{shared_dir(spark)}/reviewmart/token_secret"
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath):
        spark.createDataFrame([(secrets.token_hex(32),)], "secret string").write.mode("overwrite").text(path)
    return spark.read.text(path).first()[0]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below :func:`shared_dir`."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")


def job_root(spark: SparkSession, input_dir: str, job: str) -> str:
    """Output folder of one job run over one input folder, below the shared folder."""
    tag = os.path.basename(os.path.normpath(input_dir)) or "input"
    digest = hashlib.sha1(os.path.abspath(input_dir).encode()).hexdigest()[:8]
    return f"{shared_dir(spark)}/reviewmart/{tag}-{digest}/{job}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the known row count is within ``limit``.

    Beyond the limit the table joins through a shuffle instead.
    """
    return F.broadcast(df) if rows <= limit else df


def spread(df: DataFrame) -> DataFrame:
    """Spread an input over the cluster's cores when it arrives in fewer partitions.

    A raw table delivered as one file with one row group is one task; the
    per-row parsing that follows (XML, regular expressions) then runs on a
    single core. Inputs that already have enough partitions -- any large
    table -- are left untouched, so this adds no shuffle at scale.
    """
    wanted = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)
