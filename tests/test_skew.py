"""The fact stays exact when hot join keys are salted (a log id and a reviewer holding large shares)."""

from __future__ import annotations

import random
from decimal import Decimal

import duckdb
import pandas as pd

from compare import diff, normalize_rows
from reviewmart import schemas
from reviewmart.plans import dimensions as D
from reviewmart.plans import facts, staging

SKEW_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def made_up_inputs(spark):
    """Made-up logs, reviews and purchases with hot keys: log id 1 repeated, reviewer 7 and NULL reviewers dominant."""
    rng = random.Random(23)
    devices, states = ["Mobile", "Tablet", None], ["Oregon", "Texas", "California", None]
    logs = []
    for i in range(3000):
        log_id = 1 if i < 1200 else rng.randint(2, 600)
        parts = [("logDate", f"0{rng.randint(1, 9)}-1{rng.randint(0, 9)}-2021"), ("device", rng.choice(devices)), ("location", rng.choice(states)), ("os", rng.choice(["Linux", "iOS"]))]
        inner = "".join(f"<{k}>{v}</{k}>" for k, v in parts if v is not None)
        logs.append((log_id, f"<reviewlog><log>{inner}</log></reviewlog>"))
    reviews = []
    for i in range(2500):
        cid = 7 if i < 1000 else (None if i < 1500 else rng.randint(8, 60))
        reviews.append((cid, rng.choice([1, 1, 1, *range(2, 700)]), rng.choice(["good film", "dull", "GREAT", "meh"])))
    purchases = []
    for i in range(4000):
        cid = 7 if i < 1500 else rng.choice([None, *range(8, 80)])
        purchases.append((f"{100 + i // 5}", f"S{rng.randint(1, 40)}", "thing", rng.randint(-2, 9), "3/4/2011 10:00", Decimal(f"{rng.randint(0, 999)}.5"), cid, "UK"))
    return (
        spark.createDataFrame(logs, schemas.RAW_LOG),
        spark.createDataFrame(reviews, schemas.RAW_REVIEW),
        spark.createDataFrame(purchases, schemas.RAW_PURCHASE),
    )


def test_fact_exact_under_split_skewed_joins(spark, monkeypatch):
    from reviewmart.operators import joins

    # Keys with 200 or more rows count as hot here, so the salted path runs.
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
    old = {k: spark.conf.get(k) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        raw_logs, raw_reviews, raw_purchases = made_up_inputs(spark)
        logs = staging.stg_log_review(raw_logs)
        reviews = staging.stg_movie_review(raw_reviews)
        purchases = staging.stg_user_purchase(raw_purchases)
        dims = D.build_dimensions(logs)
        measures = facts.fact_measures(logs, reviews, facts.customer_spend(purchases), dims)
        got = normalize_rows(measures.collect())
        con = duckdb.connect()
        con.register("l", pd.DataFrame(logs.collect(), columns=logs.columns))
        con.register("r", pd.DataFrame(reviews.collect(), columns=reviews.columns))
        con.register("s", pd.DataFrame(facts.customer_spend(purchases).collect(), columns=["customer_id", "amount_collected"]))
        for name, (dim, _) in dims.items():
            con.register(f"d_{name}", pd.DataFrame(dim.collect(), columns=dim.columns))
        expected = normalize_rows(
            con.sql(
                """SELECT dd.id_dim_date, dl.id_dim_location, dv.id_dim_device, dos.id_dim_os, db.id_dim_browser,
                          CAST(sum(CAST(s.amount_collected AS DECIMAL(38,3))) AS DECIMAL(38,3)),
                          CAST(sum(r.positive_review) AS BIGINT), CAST(count(r.id_review) AS BIGINT)
                   FROM l
                   LEFT JOIN d_date dd ON CAST(l.log_date AS DATE) = CAST(dd.log_date AS DATE)
                   LEFT JOIN d_location dl ON l.location = dl.location
                   LEFT JOIN d_devices dv ON l.device = dv.device
                   LEFT JOIN d_os dos ON l.os = dos.os
                   LEFT JOIN d_browser db ON l.browser = db.browser
                   LEFT JOIN r ON l.log_id = r.id_review
                   LEFT JOIN s ON r.cid = s.customer_id
                   GROUP BY ALL"""
            ).fetchall()
        )
        assert got == expected, diff(expected, got)
        assert "__salt" in measures._jdf.queryExecution().analyzed().toString()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_reports_read_logs_once_and_count_a_hot_id_first(spark):
    """A log id with over a third of the logs reaches the join as one row per region and date."""
    from pyspark.sql import functions as F

    from reviewmart.plans import activity

    raw_logs, raw_reviews, _ = made_up_inputs(spark)
    logs, reviews = staging.stg_log_review(raw_logs), staging.stg_movie_review(raw_reviews)
    report = activity.daily_reviews_by_region(logs, reviews)
    assert report._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    pairs = logs.join(reviews, F.col("log_id") == F.col("id_review")).count()
    totals = report.agg(F.sum("logs"), F.sum("reviews")).first()
    assert tuple(totals) == (3000, pairs)
    counted = activity.logged_reviews(logs, reviews, "log_date", how="left").filter("log_id = 1")
    assert counted.count() == logs.filter("log_id = 1").select("log_date").distinct().count()
