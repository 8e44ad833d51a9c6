"""Running counts over streamed logs: right after restarts, with the stored table as their only state."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.plans import staging
from reviewmart.streaming import jobs


@pytest.mark.parametrize(
    ("count_logs", "schema", "columns"),
    [
        (jobs.log_daily_counts, jobs.DAILY_COUNTS_SCHEMA, ["log_date", "location"]),
        (jobs.log_weekly_device_counts, jobs.WEEKLY_DEVICE_SCHEMA, ["week_start", "device"]),
    ],
)
def test_running_counts_keep_no_second_state(spark, scratch, count_logs, schema, columns):
    # Made-up logs, some of them without a date, a place or a document.
    entry = "<reviewlog><log><logDate>{}</logDate><device>{}</device><location>{}</location></log></reviewlog>"
    dates, places = ["01-04-2021", "01-05-2021", "12-31-2021", "bad"], ["Ohio", "Utah", ""]
    rows = [(i, entry.format(dates[i % 4], ["Mobile", ""][i % 2], places[i % 3])) for i in range(60)] + [(60, None), (61, None)]
    for part in (0, 1):
        spark.createDataFrame(rows[part::2], schemas.RAW_LOG).write.mode("append").parquet(f"{scratch}/source")
        count_logs(spark, f"{scratch}/source", f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
    staged = staging.stg_log_review(spark.read.parquet(f"{scratch}/source")).withColumn("week_start", F.trunc("log_date", "week"))
    if "week_start" in columns:
        staged = staged.filter(F.col("log_date").isNotNull())
    expected = staged.groupBy(*columns).count().collect()
    assert sorted(map(str, map(tuple, jobs.VersionedTable(spark, f"{scratch}/table", schema).read().collect()))) == sorted(
        map(str, map(tuple, expected))
    )
    assert not os.path.exists(f"{scratch}/checkpoint/state")
