"""The whole refresh on a tiny hand-made warehouse whose every value was worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.plans import dimensions as D
from reviewmart.plans import layout as L
from reviewmart.plans import warehouse as W

AS_OF = dt.datetime(2024, 1, 1, 12, 0, 0)


def log_doc(date, device, location, os):
    parts = [("logDate", date), ("device", device), ("location", location), ("os", os)]
    inner = "".join(f"<{k}>{v}</{k}>" for k, v in parts if v is not None)
    # Made-up addresses and phone numbers.
    return f"<reviewlog><log>{inner}<ipAddress>192.0.2.1</ipAddress><phoneNumber>555-0101</phoneNumber></log></reviewlog>"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    logs = [
        (1, log_doc("01-15-2021", "Mobile", "Oregon", "Linux")),
        (2, log_doc("01-15-2021", "Mobile", "Oregon", "Linux")),
        (3, log_doc("04-01-2021", "Tablet", "Texas", "Android")),
        (4, log_doc("12-31-2021", "Mobile", "oregon", "Android")),
        (5, log_doc("04-01-2021", "Computer", "Texas", "Linux")),
        (6, log_doc("13-45-2021", None, None, "Linux")),
    ]
    # Made-up review texts.
    reviews = [
        (10, 1, "GOOD, really."),
        (10, 2, "not great<br />at all"),
        (20, 3, "excellent goodness"),
        (30, 4, 'They said "excelent", twice'),
        (None, 6, "so_good"),
        (20, 7, "good2"),
    ]
    purchases = [
        ("INV1", "SKU1", "mug", 2, "12/1/2010 8:26", Decimal("2.55"), 10, "France"),
        ("INV2", "SKU2", "lamp, red", 3, "1/2/2011 13:05", Decimal("10"), 10, "France"),
        ("INV3", "SKU2", "lamp, red", -1, "1/3/2011 9:00", Decimal("10"), 10, "France"),
        ("INV4", "SKU3", None, 1, "2/1/2011 10:00", Decimal("0.002"), 20, "Spain"),
        ("INV5", "SKU1", "mug", 4, "2/2/2011 11:30", Decimal("2.55"), None, "Spain"),
    ]
    raw = W.RawInputs(
        logs=spark.createDataFrame(logs, schemas.RAW_LOG),
        reviews=spark.createDataFrame(reviews, schemas.RAW_REVIEW),
        purchases=spark.createDataFrame(purchases, schemas.RAW_PURCHASE),
    )
    layout = L.WarehouseLayout(str(tmp_path_factory.mktemp("golden")))
    built = W.refresh_warehouse(spark, raw, layout, as_of=AS_OF)
    return raw, layout, built


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_flags(golden):
    _, _, built = golden
    assert rows(built.reviews, "id_review", "positive_review") == [(1, 1), (2, 1), (3, 0), (4, 1), (6, 1), (7, 0)]


def test_spend_keeps_first_row(golden, spark):
    from reviewmart.plans.facts import customer_spend

    _, _, built = golden
    spend = {r.customer_id: r.amount_collected for r in customer_spend(built.purchases).collect()}
    assert spend == {10: Decimal("25.100"), 20: Decimal("0.002"), None: Decimal("10.200")}


def test_dimensions(golden):
    _, _, built = golden
    d = {name: dim for name, (dim, _) in built.dims.items()}
    assert rows(d["date"], "id_dim_date", "log_date", "day", "month", "year", "season") == sorted(
        [
            (1, None, None, None, None, None),
            (2, dt.date(2021, 1, 15), 15, 1, 2021, 1),
            (3, dt.date(2021, 4, 1), 1, 4, 2021, 2),
            (4, dt.date(2021, 12, 31), 31, 12, 2021, 4),
        ],
        key=lambda t: t[0],
    )
    assert rows(d["location"], "id_dim_location", "location", "region") == [
        (1, None, "East"),
        (2, "Oregon", "West"),
        (3, "Texas", "East"),
        (4, "oregon", "East"),
    ]
    assert rows(d["devices"], "id_dim_device", "device") == [(1, None), (2, "Computer"), (3, "Mobile"), (4, "Tablet")]
    assert rows(d["os"], "id_dim_os", "os") == [(1, "Android"), (2, "Linux")]
    assert rows(d["browser"], "id_dim_browser", "browser") == [(1, "Android"), (2, "Linux")]


def test_fact(golden):
    _, _, built = golden
    got = sorted(
        (tuple(r) for r in built.fact.drop("insert_date").collect()), key=lambda t: t[0]
    )
    assert got == [
        (1, None, None, None, 2, 2, None, 1, 1),
        (2, 2, 2, 3, 2, 2, Decimal("50.200"), 2, 2),
        (3, 3, 3, 2, 2, 2, None, None, 0),
        (4, 3, 3, 4, 1, 1, Decimal("0.002"), 0, 1),
        (5, 4, 4, 3, 1, 1, None, 1, 1),
    ]
    stamps = {r.insert_date for r in built.fact.select("insert_date").collect()}
    assert len(stamps) == 1


def test_invariants_pass(golden):
    _, _, built = golden
    checks = {r.check_name: r.violations for r in W.invariant_checks(built.dims, built.fact, built.logs, built.reviews).collect()}
    assert checks == {
        "dimension_ids_dense": 0,
        "fact_keys_unique": 0,
        "score_within_count": 0,
        "os_equals_browser": 0,
        "fact_ids_dense": 0,
        "count_matches_join": 0,
    }


def test_violations_are_counted_and_dimensions_read_in_one_query(golden, spark):
    _, _, built = golden
    # Ids that are missing, repeated, too large or too small: 1 + 1 + 1 in one dimension, 1 in another; an empty one has none.
    ids = {"location": [None, 1, 1, 9], "os": [0, 1, 2], "browser": []}
    spoilt = {name: (dim, n) for name, (dim, n) in built.dims.items()}
    for name, values in ids.items():
        key = D.DIMENSIONS[name].key
        spoilt[name] = (spark.createDataFrame([(i,) for i in values], f"{key} bigint"), len(values))
    fact = built.fact.withColumn("id_fact_movie_analytics", F.when(F.col("id_fact_movie_analytics") != 2, F.col("id_fact_movie_analytics") + 1))
    checks = {r.check_name: r.violations for r in W.invariant_checks(spoilt, fact, built.logs, built.reviews).collect()}
    assert checks == {
        "dimension_ids_dense": 4,
        "fact_keys_unique": 0,
        "score_within_count": 0,
        "os_equals_browser": 0,
        "fact_ids_dense": 2,
        "count_matches_join": 0,
    }
    plan = W._dimension_ids(built.dims)
    plan.collect()
    final = plan._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == len(built.dims) and "ReusedExchange" in final


def test_refresh_twice_gives_same_tables(golden, spark):
    raw, layout, built = golden
    before = rows(built.fact.drop("insert_date"), *[c for c in built.fact.columns if c != "insert_date"])
    again = W.refresh_warehouse(spark, raw, layout, as_of=AS_OF)
    after = rows(again.fact.drop("insert_date"), *[c for c in again.fact.columns if c != "insert_date"])
    assert before == after
    counts = {r.table_name: r.row_count for r in W.table_row_counts(spark, W.WAREHOUSE_TABLES).collect()}
    assert counts[L.FACT] == 5 and counts[L.STG_LOG] == 6 and counts[L.DIM_DATE] == 4


def test_empty_logs_give_empty_dimensions_and_fact(spark, tmp_path):
    raw = W.RawInputs(
        logs=spark.createDataFrame([], schemas.RAW_LOG),
        reviews=spark.createDataFrame([], schemas.RAW_REVIEW),
        purchases=spark.createDataFrame([], schemas.RAW_PURCHASE),
    )
    built = W.refresh_warehouse(spark, raw, L.WarehouseLayout(str(tmp_path)))
    assert built.fact.count() == 0
    assert all(dim.count() == 0 for dim, _ in built.dims.values())


def test_catalog_names_show_rewritten_folders(golden, spark):
    _, layout, _ = golden
    counts = {r.table_name: r.row_count for r in W.register_staging_tables(spark, layout).collect()}
    assert counts == {L.STG_LOG: 6, L.STG_REVIEW: 6, L.STG_PURCHASE: 5}
    assert spark.table(L.STG_PURCHASE).filter(F.col("customer_id").isNull()).count() == 1


def test_dimensions_numbered_distributed_match(golden, monkeypatch):
    from reviewmart.plans import dimensions as D

    _, _, built = golden
    def key(row):
        return tuple((v is not None, v if v is not None else 0) for v in row)

    single = {name: sorted((tuple(r) for r in dim.collect()), key=key) for name, (dim, _) in D.build_dimensions(built.logs).items()}
    monkeypatch.setattr(D, "SINGLE_TASK_ROWS", 0)
    spread = {name: sorted((tuple(r) for r in dim.collect()), key=key) for name, (dim, _) in D.build_dimensions(built.logs).items()}
    assert single == spread
    assert single["location"][0][:2] == (1, None)


def test_refresh_from_csv_equals_refresh_from_parquet(spark, small, tmp_path):
    import csv

    import duckdb

    folder = tmp_path / "csv"
    folder.mkdir()
    for name in ("log_reviews", "movie_review", "user_purchase"):
        rel = duckdb.sql(f"SELECT * FROM read_parquet('{small}/{name}.parquet')")
        with open(folder / f"{name}.csv", "w", encoding="utf-8", newline="") as handle:
            writer = csv.writer(handle, quoting=csv.QUOTE_STRINGS)
            writer.writerow(rel.columns)
            writer.writerows(rel.fetchall())
    from_csv = W.refresh_warehouse(spark, W.read_raw_csv_inputs(spark, str(folder)), L.WarehouseLayout(str(tmp_path / "a")), as_of=AS_OF, strict_logs=False)
    from_parquet = W.refresh_warehouse(spark, W.read_raw_inputs(spark, small), L.WarehouseLayout(str(tmp_path / "b")), as_of=AS_OF, strict_logs=False)
    from compare import normalize_rows

    assert normalize_rows(from_csv.fact.collect()) == normalize_rows(from_parquet.fact.collect())
    assert normalize_rows(from_csv.purchases.collect()) == normalize_rows(from_parquet.purchases.collect())
    assert normalize_rows(from_csv.logs.collect()) == normalize_rows(from_parquet.logs.collect())
