"""File, catalog and table sources: round trips and overwrites in scratch folders."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewmart import schemas
from reviewmart.plans import layout as L
from reviewmart.plans import staging
from reviewmart.sources import catalog, files


def write_text(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    return path


def test_typed_csv_rounds_prices_and_reads_month_first_times(spark, scratch):
    # Made-up purchase lines.
    path = write_text(
        f"{scratch}/p/a.csv",
        "invoice_number,stock_code,detail,quantity,invoice_date,unit_price,customer_id,country\n"
        'INV1,SKU1,"lamp, red",3,12/1/2010 8:26,2.5555,10,France\n',
    )
    df = files.csv_scan_typed(spark, path, schemas.STG_PURCHASE, timestamp_ntz_format="M/d/yyyy H:mm")
    row = df.first()
    assert row.unit_price == Decimal("2.556")
    assert row.invoice_date == dt.datetime(2010, 12, 1, 8, 26)
    assert row.detail == "lamp, red"


def test_typed_csv_rejects_overflow_and_long_text(spark, scratch):
    header = "invoice_number,stock_code,detail,quantity,invoice_date,unit_price,customer_id,country\n"
    big = write_text(f"{scratch}/big/a.csv", header + "INV1,S,d,1,12/1/2010 8:26,123456.5,10,France\n")
    with pytest.raises(Exception):
        files.csv_scan_typed(spark, big, schemas.STG_PURCHASE, timestamp_ntz_format="M/d/yyyy H:mm").collect()
    long = write_text(f"{scratch}/long/a.csv", header + "INV1,S,d,1,12/1/2010 8:26,1.5,10," + "x" * 21 + "\n")
    df = files.csv_scan_typed(
        spark, long, schemas.STG_PURCHASE, timestamp_ntz_format="M/d/yyyy H:mm", max_lengths=schemas.PURCHASE_TEXT_LIMITS
    )
    with pytest.raises(Exception, match="country exceeds 20"):
        df.collect()


def test_inferred_csv_with_quotes_and_line_breaks(spark, scratch):
    # Made-up review texts.
    path = write_text(f"{scratch}/r/a.csv", 'cid,id_review,review_str\n1,2,"say ""hi"", fine"\n3,4,"two\nlines"\n')
    rows = files.csv_scan_inferred(spark, path, escape='"', multiLine="true").orderBy("cid").collect()
    assert [r.review_str for r in rows] == ['say "hi", fine', "two\nlines"]
    assert rows[0].cid == 1


def test_review_csv_binds_columns_by_name(spark, scratch):
    path = write_text(f"{scratch}/rv/a.csv", 'review_str,cid,id_review\n"",,7\n,5,8\n" x ",6,9\n')
    rows = {r.id_review: (r.cid, r.review_str) for r in staging.read_review_csv(spark, f"{scratch}/rv").collect()}
    assert rows == {7: (None, ""), 8: (5, None), 9: (6, " x ")}


def test_json_round_trip_keeps_all_null_columns_and_types(spark, scratch):
    rows = [
        ("INV1", "S1", None, 2, dt.datetime(2011, 1, 2, 13, 5), Decimal("10.000"), None, "é, \"q\"\nx"),
        ("INV2", "S2", None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.STG_PURCHASE)
    back = staging.export_purchases_json(spark, df, f"{scratch}/json")
    assert back.schema == schemas.STG_PURCHASE
    assert sorted(back.collect()) == sorted(df.collect())
    parts = [os.path.join(f"{scratch}/json", f) for f in os.listdir(f"{scratch}/json") if f.endswith(".json")]
    text = "".join(open(p, encoding="utf-8").read() for p in parts)
    assert '"detail":null' in text
    again = staging.export_purchases_json(spark, df, f"{scratch}/json")
    assert again.count() == 2


def test_parquet_overwrite_replaces_rows(spark, scratch):
    files.parquet_overwrite(spark.range(5), f"{scratch}/t")
    files.parquet_overwrite(spark.range(3), f"{scratch}/t")
    assert files.parquet_scan(spark, f"{scratch}/t").count() == 3


def test_external_table_ignores_stray_files_and_refreshes(spark, scratch):
    path = f"{scratch}/ext"
    files.parquet_overwrite(spark.range(4), path)
    write_text(f"{path}/notes.txt", "not data\n")
    assert catalog.external_table(spark, "stgtest.numbers", path).count() == 4
    files.parquet_overwrite(spark.range(2), path)
    write_text(f"{path}/notes.txt", "not data\n")
    assert catalog.external_table(spark, "stgtest.numbers", path).count() == 2
    assert catalog.external_table(spark, "stgtest.numbers", path).count() == 2


def test_materialize_table_replaces_contents(spark, scratch):
    catalog.materialize_table(spark.range(5).withColumn("x", F.lit(1)), "dwtest.five", f"{scratch}/five")
    catalog.materialize_table(spark.range(3).withColumn("x", F.lit(2)), "dwtest.five", f"{scratch}/five")
    rows = catalog.table_scan(spark, "dwtest.five").collect()
    assert len(rows) == 3 and {r.x for r in rows} == {2}


def test_create_table_if_absent_is_idempotent(spark, scratch):
    catalog.create_table_if_absent(spark, "stgtest.purchases", schemas.STG_PURCHASE, f"{scratch}/purchases")
    catalog.create_table_if_absent(spark, "stgtest.purchases", schemas.STG_PURCHASE, f"{scratch}/purchases")
    assert spark.table("stgtest.purchases").schema == schemas.STG_PURCHASE


def test_a_failed_write_leaves_the_earlier_rows(spark, scratch):
    path = f"{scratch}/kept"
    for rows in (5, 4, 3):
        files.parquet_overwrite(spark.range(rows), path)
    with pytest.raises(Exception):
        files.parquet_overwrite(spark.range(9).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), path)
    assert catalog.external_table(spark, "stgtest.kept", path).count() == files.parquet_scan(spark, path).count() == 3
    files.parquet_overwrite(files.parquet_scan(spark, path).filter("id > 0"), path)
    assert files.parquet_scan(spark, path).count() == 2


def test_refused_logs_leave_the_staging_table(spark, scratch):
    layout = L.WarehouseLayout(scratch)
    # Made-up documents, the second one cut off.
    good = (1, "<reviewlog><log><os>Linux</os></log></reviewlog>")
    logs = [spark.createDataFrame(rows, schemas.RAW_LOG) for rows in ([good], [good, good, (2, "<reviewlog><log>")])]
    staging.publish_logs(spark, logs[0], layout)
    with pytest.raises(staging.MalformedLogs, match="1 log documents"):
        staging.publish_logs(spark, logs[1], layout)
    assert catalog.table_scan(spark, L.STG_LOG).count() == 1
    assert staging.publish_logs(spark, logs[1], layout, strict=False).count() == 3
    for raw, malformed in zip(logs, (0, 1)):
        runs = {r.setting: r for r in staging.check_strict_staging(spark, raw, layout).collect()}
        assert runs["default"][1:] == (malformed, malformed > 0, 0 if malformed else raw.count())
        assert runs["permissive"][1:] == (malformed, False, raw.count())


def test_a_load_writes_few_files_for_each_day(spark, tmp_path):
    from decimal import Decimal

    from reviewmart import schemas
    from reviewmart.plans.incremental import load_purchase_days

    # Made-up purchase lines of two days in many partitions.
    lines = [(str(i), "S1", "lamp", 1, f"1/{2 + i % 2}/2011 8:00", Decimal("2.500"), 7, "France") for i in range(64)]
    load_purchase_days(spark.createDataFrame(lines, schemas.RAW_PURCHASE).repartition(16), str(tmp_path))
    assert len(list(tmp_path.glob("invoice_day=*/*.parquet"))) == 2


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_csv_files_are_read_in_parts(spark, tmp_path, monkeypatch, line_end):
    # Made-up texts with all that can hide where a record ends; one is longer than several parts.
    odd = ['say "hi",\n"', "\n\n", "", None, "a\r\nb", '",1,2\n', " é ,\t", "plain", '"', "\n" + 'x,"\n' * 3000]
    rows = [(i, None if i % 7 == 0 else i * 3, odd[i * i % len(odd)] if i % 50 else odd[-1]) for i in range(1, 1200)]
    for part in range(2):
        lines = [f'{"" if t is None else chr(34) + t.replace(chr(34), chr(34) * 2) + chr(34)},{i},{"" if c is None else c}' for i, c, t in rows[part::2]]
        (tmp_path / f"{part}.csv").write_bytes(line_end.join(["review_str,id_review,cid", *lines, ""]).encode())
    monkeypatch.setattr(files, "WHOLE_FILE_BYTES", 1000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        table = files.csv_scan_by_name(spark, str(tmp_path), {"id_review": T.LongType(), "cid": T.LongType(), "review_str": T.StringType()})
        assert table.rdd.getNumPartitions() > 10
        assert sorted(map(tuple, table.collect()), key=lambda r: r[0]) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
