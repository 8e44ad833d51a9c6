"""Log staging, dimensions, fact and log reports against an independent reference.

The reference flattens each XML document with ElementTree in Python and
states the downstream tables in DuckDB SQL over that result.
"""

from __future__ import annotations

import pytest

from bruteforce import duckdb_with_staging
from compare import diff, normalize_rows
from reviewmart import queries as Q

KEYS = "id_dim_date, id_dim_location, id_dim_device, id_dim_os, id_dim_browser"

DIMENSION_SQL = {
    "dim_location": """SELECT CAST(row_number() OVER (ORDER BY location NULLS FIRST) AS BIGINT) AS id_dim_location, location,
        CASE WHEN location IN ('Alaska','Arizona','California','Colorado','Hawaii','Idaho','Montana','Nevada',
             'New Mexico','Oregon','Utah','Washington','Wyoming') THEN 'West' ELSE 'East' END AS region
        FROM (SELECT DISTINCT location FROM stg_log)""",
    "dim_browser": "SELECT CAST(row_number() OVER (ORDER BY browser NULLS FIRST) AS BIGINT), browser FROM (SELECT DISTINCT browser FROM stg_log)",
    "dim_devices": "SELECT CAST(row_number() OVER (ORDER BY device NULLS FIRST) AS BIGINT), device FROM (SELECT DISTINCT device FROM stg_log)",
    "dim_os": "SELECT CAST(row_number() OVER (ORDER BY os NULLS FIRST) AS BIGINT), os FROM (SELECT DISTINCT os FROM stg_log)",
    "dim_date": """SELECT CAST(row_number() OVER (ORDER BY log_date NULLS FIRST) AS BIGINT) AS id_dim_date, log_date,
        CAST(day(log_date) AS BIGINT), CAST(month(log_date) AS BIGINT), CAST(year(log_date) AS BIGINT),
        CAST(quarter(log_date) AS BIGINT) FROM (SELECT DISTINCT log_date FROM stg_log)""",
}

DETAIL_SQL = f"""
WITH d_date AS ({DIMENSION_SQL['dim_date']}),
d_loc AS ({DIMENSION_SQL['dim_location']}),
d_dev AS (SELECT row_number() OVER (ORDER BY device NULLS FIRST) AS id, device FROM (SELECT DISTINCT device FROM stg_log)),
d_os AS (SELECT row_number() OVER (ORDER BY os NULLS FIRST) AS id, os FROM (SELECT DISTINCT os FROM stg_log)),
d_br AS (SELECT row_number() OVER (ORDER BY browser NULLS FIRST) AS id, browser FROM (SELECT DISTINCT browser FROM stg_log))
SELECT l.log_id, l.log_date, l.location, l.device, l.os,
       CAST(dd.id_dim_date AS BIGINT) AS id_dim_date, CAST(dl.id_dim_location AS BIGINT) AS id_dim_location,
       CAST(dv.id AS BIGINT) AS id_dim_device, CAST(dos.id AS BIGINT) AS id_dim_os, CAST(db.id AS BIGINT) AS id_dim_browser,
       r.id_review, r.cid, r.positive_review, s.amount_collected
FROM stg_log l
LEFT JOIN d_date dd ON l.log_date = dd.log_date
LEFT JOIN d_loc dl ON l.location = dl.location
LEFT JOIN d_dev dv ON l.device = dv.device
LEFT JOIN d_os dos ON l.os = dos.os
LEFT JOIN d_br db ON l.browser = db.browser
LEFT JOIN stg_movie_review r ON l.log_id = r.id_review
LEFT JOIN customer_spend_all s ON r.cid = s.customer_id
"""

FACT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {', '.join(k + ' NULLS FIRST' for k in KEYS.split(', '))}) AS BIGINT),
       {KEYS}, amount, score, cnt
FROM (
    SELECT {KEYS}, CAST(sum(amount_collected) AS DECIMAL(38,3)) AS amount,
           CAST(sum(positive_review) AS BIGINT) AS score, CAST(count(id_review) AS BIGINT) AS cnt
    FROM ({DETAIL_SQL}) GROUP BY ALL
)
"""

REPORT_SQL = {
    "region_monthly_summary": f"""SELECT CAST(year(dd.log_date) AS INT), CAST(month(dd.log_date) AS INT),
        CASE WHEN dl.location IN ('Alaska','Arizona','California','Colorado','Hawaii','Idaho','Montana','Nevada',
             'New Mexico','Oregon','Utah','Washington','Wyoming') THEN 'West' ELSE 'East' END AS region,
        CAST(sum(cnt) AS BIGINT) AS reviews, CAST(coalesce(sum(score), 0) AS BIGINT) AS positive,
        CASE WHEN sum(cnt) > 0 THEN CAST(coalesce(sum(score), 0) AS DOUBLE) / sum(cnt) END,
        CAST(sum(amount) AS DECIMAL(38,3))
        FROM ({FACT_SQL}) f
        LEFT JOIN ({DIMENSION_SQL['dim_date']}) dd ON f.id_dim_date = dd.id_dim_date
        LEFT JOIN ({DIMENSION_SQL['dim_location']}) dl ON f.id_dim_location = dl.id_dim_location
        GROUP BY 1, 2, 3""",
    "fact_rollup_region_device": f"""SELECT CAST(CASE grouping(region, device) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INT),
        region, device, CAST(sum(cnt) AS BIGINT), CAST(sum(score) AS BIGINT), CAST(sum(amount) AS DECIMAL(38,3))
        FROM (SELECT f.*, l.region, d.device FROM ({FACT_SQL}) f
              LEFT JOIN ({DIMENSION_SQL['dim_location']}) l ON f.id_dim_location = l.id_dim_location
              LEFT JOIN (SELECT row_number() OVER (ORDER BY device NULLS FIRST) AS id_dim_device, device FROM (SELECT DISTINCT device FROM stg_log)) d
              ON f.id_dim_device = d.id_dim_device)
        GROUP BY ROLLUP (region, device)""",
    "logs_without_review": """SELECT log_date, CAST(count(*) AS BIGINT),
        CAST(count(*) FILTER (WHERE log_id IS NULL OR log_id NOT IN (SELECT id_review FROM stg_movie_review WHERE id_review IS NOT NULL)) AS BIGINT) AS u,
        CAST(count(*) FILTER (WHERE log_id IS NULL OR log_id NOT IN (SELECT id_review FROM stg_movie_review WHERE id_review IS NOT NULL)) AS DOUBLE) / count(*)
        FROM stg_log GROUP BY log_date""",
    "orphan_reviews": """SELECT cid, id_review, positive_review FROM stg_movie_review
        WHERE id_review IS NULL OR id_review NOT IN (SELECT log_id FROM stg_log WHERE log_id IS NOT NULL)""",
    "ip_activity": """SELECT ip, CAST(count(*) AS BIGINT), CAST(count(DISTINCT location) AS BIGINT), min(log_date), max(log_date),
        CAST(count(DISTINCT log_date) AS BIGINT) FROM stg_log WHERE ip IS NOT NULL GROUP BY ip""",
    "device_share_by_month": """SELECT y, m, device, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY y, m) FROM (
        SELECT CAST(year(log_date) AS INT) y, CAST(month(log_date) AS INT) m, device, CAST(count(*) AS BIGINT) n
        FROM stg_log WHERE log_date IS NOT NULL GROUP BY 1, 2, 3)""",
    "late_logs": """SELECT log_id, log_date, latest, CAST(date_diff('day', log_date, latest) AS INT) FROM (
        SELECT l.log_id, l.log_date, (SELECT max(o.log_date) FROM stg_log o WHERE o.log_id < l.log_id) AS latest
        FROM stg_log l WHERE l.log_id IS NOT NULL AND l.log_date IS NOT NULL) WHERE date_diff('day', log_date, latest) > 7""",
    "log_field_profile": """
        SELECT 'log_date', CAST(count(*) AS BIGINT), CAST(count(*) - count(log_date) AS BIGINT), CAST(count(DISTINCT log_date) AS BIGINT), CAST(0 AS BIGINT) FROM stg_log
        UNION ALL SELECT 'device', count(*), count(*) - count(device), count(DISTINCT device), count(*) FILTER (WHERE regexp_matches(device, '^[ \\t\\n\\x0B\\f\\r]|[ \\t\\n\\x0B\\f\\r]$')) FROM stg_log
        UNION ALL SELECT 'os', count(*), count(*) - count(os), count(DISTINCT os), count(*) FILTER (WHERE regexp_matches(os, '^[ \\t\\n\\x0B\\f\\r]|[ \\t\\n\\x0B\\f\\r]$')) FROM stg_log
        UNION ALL SELECT 'location', count(*), count(*) - count(location), count(DISTINCT location), count(*) FILTER (WHERE regexp_matches(location, '^[ \\t\\n\\x0B\\f\\r]|[ \\t\\n\\x0B\\f\\r]$')) FROM stg_log
        UNION ALL SELECT 'ip', count(*), count(*) - count(ip), count(DISTINCT ip), count(*) FILTER (WHERE regexp_matches(ip, '^[ \\t\\n\\x0B\\f\\r]|[ \\t\\n\\x0B\\f\\r]$')) FROM stg_log
        UNION ALL SELECT 'phone_number', count(*), count(*) - count(phone_number), count(DISTINCT phone_number), count(*) FILTER (WHERE regexp_matches(phone_number, '^[ \\t\\n\\x0B\\f\\r]|[ \\t\\n\\x0B\\f\\r]$')) FROM stg_log""",
    "daily_reviews_by_region": f"""SELECT a.log_date, a.region, a.logs, coalesce(b.reviews, 0), coalesce(b.positive, 0)
        FROM (SELECT log_date, CASE WHEN location IN ('Alaska','Arizona','California','Colorado','Hawaii','Idaho','Montana','Nevada','New Mexico','Oregon','Utah','Washington','Wyoming') THEN 'West' ELSE 'East' END AS region, CAST(count(*) AS BIGINT) AS logs FROM stg_log GROUP BY ALL) a
        LEFT JOIN (SELECT log_date, CASE WHEN location IN ('Alaska','Arizona','California','Colorado','Hawaii','Idaho','Montana','Nevada','New Mexico','Oregon','Utah','Washington','Wyoming') THEN 'West' ELSE 'East' END AS region, CAST(count(id_review) AS BIGINT) AS reviews,
                          CAST(count(*) FILTER (WHERE positive_review = 1) AS BIGINT) AS positive
                   FROM ({DETAIL_SQL}) GROUP BY ALL) b
        ON a.log_date IS NOT DISTINCT FROM b.log_date AND a.region = b.region""",
    "positive_rate_by_location": f"""SELECT location, CAST(count(*) AS BIGINT), CAST(sum(positive_review) AS BIGINT),
        CAST(sum(positive_review) AS DOUBLE) / count(*) FROM ({DETAIL_SQL}) WHERE id_review IS NOT NULL GROUP BY location""",
    "positive_rate_by_device_os": f"""SELECT device, os, CAST(count(*) AS BIGINT), CAST(sum(positive_review) AS BIGINT),
        CAST(sum(positive_review) AS DOUBLE) / count(*) FROM ({DETAIL_SQL}) WHERE id_review IS NOT NULL GROUP BY device, os""",
    "top_locations_by_reviews": f"""SELECT CAST(row_number() OVER (ORDER BY n DESC, location) AS INT), location, n, p FROM (
        SELECT location, CAST(count(*) AS BIGINT) n, CAST(sum(positive_review) AS BIGINT) p FROM ({DETAIL_SQL})
        WHERE id_review IS NOT NULL AND location IS NOT NULL GROUP BY location) ORDER BY n DESC, location LIMIT 10""",
    "review_running_totals": f"""SELECT location, log_date, n, CAST(sum(n) OVER (PARTITION BY location ORDER BY log_date) AS BIGINT) FROM (
        SELECT location, log_date, CAST(count(*) AS BIGINT) n FROM ({DETAIL_SQL})
        WHERE id_review IS NOT NULL AND log_date IS NOT NULL GROUP BY ALL)""",
    "monthly_review_trend": f"""SELECT CAST(year(log_date) AS INT), CAST(month(log_date) AS INT), CAST(quarter(log_date) AS INT),
        CAST(count(id_review) AS BIGINT), CAST(count(*) FILTER (WHERE positive_review = 1) AS BIGINT),
        CAST(count(DISTINCT cid) FILTER (WHERE id_review IS NOT NULL) AS BIGINT)
        FROM ({DETAIL_SQL}) WHERE log_date IS NOT NULL GROUP BY 1, 2, 3""",
    "reviewer_activity": """SELECT r.cid, CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE positive_review = 1) AS BIGINT),
        CAST(count(*) FILTER (WHERE g.log_id IS NOT NULL) AS BIGINT), min(g.mn), max(g.mx)
        FROM stg_movie_review r LEFT JOIN (SELECT log_id, min(log_date) mn, max(log_date) mx FROM stg_log WHERE log_id IS NOT NULL GROUP BY log_id) g
        ON r.id_review = g.log_id WHERE r.cid IS NOT NULL GROUP BY r.cid""",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def case(request, data_dir):
    input_dir = f"{data_dir}/{request.param}"
    import duckdb

    raw = duckdb.sql(f"SELECT id_review, log FROM read_parquet('{input_dir}/log_reviews.parquet')").fetchall()
    return input_dir, duckdb_with_staging(input_dir, raw)


def check(df, con, sql):
    expected = normalize_rows(con.sql(sql).fetchall())
    actual = normalize_rows(df.collect())
    assert expected == actual, diff(expected, actual)


def test_stg_log_review(spark, case):
    input_dir, con = case
    check(Q.stg_log_review(spark, input_dir), con, "SELECT * FROM stg_log")


def test_log_quarantine(spark, case):
    input_dir, con = case
    check(Q.log_quarantine(spark, input_dir), con, "SELECT CAST(id_review AS BIGINT), log, reason FROM log_quarantine_df")


@pytest.mark.parametrize("name", sorted(DIMENSION_SQL))
def test_dimensions(spark, case, name):
    input_dir, con = case
    check(getattr(Q, name)(spark, input_dir), con, DIMENSION_SQL[name])


def test_fact(spark, case):
    input_dir, con = case
    fact = Q.fact_movie_analytics(spark, input_dir).drop("insert_date")
    check(fact, con, FACT_SQL)


def test_review_log_detail(spark, case):
    input_dir, con = case
    check(Q.review_log_detail(spark, input_dir), con, DETAIL_SQL)


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_log_reports(spark, case, name):
    input_dir, con = case
    check(getattr(Q, name)(spark, input_dir), con, REPORT_SQL[name])


def test_shared_phone_clusters(spark, case):
    input_dir, con = case
    edges = con.sql(
        """SELECT DISTINCT r.cid, l.phone_number FROM stg_log l JOIN stg_movie_review r ON l.log_id = r.id_review
           WHERE r.cid IS NOT NULL AND l.phone_number IS NOT NULL"""
    ).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_phone = {}
    for cid, phone in edges:
        find(cid)
        by_phone.setdefault(phone, []).append(cid)
    for members in by_phone.values():
        for other in members[1:]:
            a, b = find(other), find(members[0])
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    expected = {(cid, min(g), len(g)) for g in groups.values() for cid in g}
    got = {tuple(r) for r in Q.shared_phone_clusters(spark, input_dir).collect()}
    assert got == expected
