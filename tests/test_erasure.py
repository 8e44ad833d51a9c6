"""Erasing customers from a built warehouse leaves nothing of them, and nothing else is lost."""

from __future__ import annotations

import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewmart.plans import erasure
from reviewmart.plans import layout as L
from reviewmart.plans import warehouse as W
from reviewmart.sources import files

KEYS = {L.STG_REVIEW: "cid", L.STG_PURCHASE: "customer_id", L.QUARANTINE_PURCHASE: "customer_id", L.STG_LOG: "log_id", L.QUARANTINE_LOG: "id_review"}


def _tables(spark, layout):
    names = [*W.WAREHOUSE_TABLES, L.QUARANTINE_LOG, L.QUARANTINE_PURCHASE]
    return {n: Counter(map(tuple, files.parquet_scan(spark, layout.path(n)).drop("insert_date").collect())) for n in names}


def _customers(spark, ids):
    return spark.createDataFrame([(i,) for i in [*ids, None]], "customer_id bigint")


def test_nothing_of_an_erased_customer_is_left(spark, odd, tmp_path_factory, monkeypatch):
    whole, parts = (L.WarehouseLayout(str(tmp_path_factory.mktemp("warehouse"))) for _ in range(2))
    raw = W.read_raw_inputs(spark, odd)
    built = W.refresh_warehouse(spark, raw, whole, strict_logs=False)
    people = sorted(r[0] for r in built.reviews.select("cid").union(built.purchases.select("customer_id")).distinct().collect() if r[0] is not None)
    gone = set(people[::5])
    ids = {r.id_review for r in built.reviews.collect() if r.cid in gone} - {None}
    rows = {name: files.parquet_scan(spark, whole.path(name)).collect() for name in KEYS}
    before = _tables(spark, whole)
    report = {r.table_name: (r.rows_before, r.rows_after) for r in erasure.erase_customers(spark, _customers(spark, gone), whole).collect()}
    after = _tables(spark, whole)
    for name, key in KEYS.items():
        banned = ids if name in (L.STG_LOG, L.QUARANTINE_LOG) else gone
        assert after[name] == Counter(tuple(r) for r in rows[name] if r[key] not in banned)
        for folder in glob.glob(f"{whole.path(name)}.*"):
            assert not {r[0] for r in spark.read.parquet(folder).select(key).collect()} & banned
    assert len(glob.glob(f"{whole.path(L.FACT)}.*")) == 2
    for folder in glob.glob(f"{whole.path(L.FACT)}.*"):
        assert Counter(map(tuple, spark.read.parquet(folder).drop("insert_date").collect())) == after[L.FACT]
    exported = spark.read.json(whole.path(L.STG_PURCHASE_JSON))
    assert exported.count() == sum(after[L.STG_PURCHASE].values())
    named = {"purchase_quarantine": L.QUARANTINE_PURCHASE, "log_quarantine": L.QUARANTINE_LOG}
    assert report == {n: tuple(sum(t[named.get(n, n)].values()) for t in (before, after)) for n in report} and len(report) == 11

    # Dimensions and fact are those of a warehouse that never knew the removed rows.
    fresh = L.WarehouseLayout(str(tmp_path_factory.mktemp("warehouse")))
    W.build_dimensions_and_fact(spark, *[files.parquet_scan(spark, whole.path(n)) for n in (L.STG_LOG, L.STG_REVIEW, L.STG_PURCHASE)], fresh)
    for name in W.WAREHOUSE_TABLES[3:]:
        assert Counter(map(tuple, files.parquet_scan(spark, fresh.path(name)).drop("insert_date").collect())) == after[name]

    # Two batches, the first of which stops midway and runs again, end with the same tables.
    W.refresh_warehouse(spark, raw, parts, strict_logs=False)
    first = set(sorted(gone)[::2])
    with monkeypatch.context() as patch:
        patch.setattr(erasure.staging, "export_purchases_json", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_customers(spark, _customers(spark, first), parts)
    erasure.erase_customers(spark, _customers(spark, first), parts)
    erasure.erase_customers(spark, _customers(spark, gone - first), parts)
    assert _tables(spark, parts) == after


def test_the_list_of_customers_is_worked_out_once(spark, small, tmp_path_factory):
    layout = L.WarehouseLayout(str(tmp_path_factory.mktemp("warehouse")))
    built = W.refresh_warehouse(spark, W.read_raw_inputs(spark, small), layout, strict_logs=False)
    people = [r.cid for r in built.reviews.select("cid").filter("cid IS NOT NULL").distinct().limit(3).collect()]
    asked = spark.sparkContext.accumulator(0)

    def counted(row):
        asked.add(1)
        return row

    customers = _customers(spark, people * 2)
    erasure.erase_customers(spark, spark.createDataFrame(customers.rdd.map(counted), customers.schema), layout)
    assert asked.value == customers.count() == 7
    assert files.parquet_scan(spark, layout.path(L.STG_REVIEW)).filter(F.col("cid").isin(people)).count() == 0
