"""Independent reference implementations used by the tests.

The log staging rules are re-implemented with Python's ElementTree, one row
at a time, and the result is handed to DuckDB so that dimensions, the fact
and the log reports can be stated in SQL over it.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET

import duckdb
import pandas as pd

ELEMENTS = [
    ("logDate", "log_date_text"),
    ("device", "device"),
    ("location", "location"),
    ("os", "os"),
    ("ipAddress", "ip"),
    ("phoneNumber", "phone_number"),
]


def parse_log(doc: str | None) -> tuple[dict, str | None]:
    """Fields of one document and its problem (None when usable)."""
    empty = {column: None for _, column in ELEMENTS}
    if doc is None:
        return empty, "null_document"
    try:
        root = ET.fromstring(doc)
    except ET.ParseError:
        return empty, "not_well_formed"
    if root.tag != "reviewlog":
        return empty, "wrong_root"
    fields = dict(empty)
    for element, column in ELEMENTS:
        for log in root.findall("log"):
            hit = next((c.text for c in log.findall(element) if c.text not in (None, "")), None)
            if hit is not None:
                fields[column] = hit
                break
    return fields, None


def parse_log_date(text: str | None) -> dt.date | None:
    if text is None or not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%m-%d-%Y").date()
    except ValueError:
        return None


def staged_logs(raw_rows) -> tuple[pd.DataFrame, pd.DataFrame]:
    """(stg_log_review rows, log_quarantine rows) from raw (id_review, log) rows."""
    staged, quarantine = [], []
    for id_review, doc in raw_rows:
        fields, problem = parse_log(doc)
        log_date = parse_log_date(fields["log_date_text"])
        staged.append(
            {
                "log_id": id_review,
                "log_date": log_date,
                "device": fields["device"],
                "os": fields["os"],
                "location": fields["location"],
                "browser": fields["os"],
                "ip": fields["ip"],
                "phone_number": fields["phone_number"],
            }
        )
        reason = problem
        if reason is None and fields["log_date_text"] is not None and log_date is None:
            reason = "bad_date"
        if reason is not None:
            quarantine.append({"id_review": id_review, "log": doc, "reason": reason})
    stg = pd.DataFrame(staged, columns=["log_id", "log_date", "device", "os", "location", "browser", "ip", "phone_number"])
    stg["log_id"] = stg["log_id"].astype("Int64")
    return stg, pd.DataFrame(quarantine, columns=["id_review", "log", "reason"])


def duckdb_with_staging(input_dir: str, raw_log_rows) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables, the brute-force log staging as ``stg_log``
    and the reference staging views of reviews and purchases."""
    from reviewmart.plans.sql import _read

    con = duckdb.connect()
    for name in ("user_purchase", "movie_review", "log_reviews"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{input_dir}/{name}.parquet')")
    stg, quarantine = staged_logs(raw_log_rows)
    con.register("stg_log_df", stg)
    con.execute(
        "CREATE TABLE stg_log AS SELECT CAST(log_id AS BIGINT) AS log_id, CAST(log_date AS DATE) AS log_date, "
        "device, os, location, browser, ip, phone_number FROM stg_log_df"
    )
    con.register("log_quarantine_df", quarantine)
    staged_sql = _read("_staged.sql")
    for view in ("stg_user_purchase", "stg_movie_review", "customer_spend_all"):
        con.execute(f"CREATE VIEW {view} AS WITH {staged_sql} SELECT * FROM {view}")
    return con
