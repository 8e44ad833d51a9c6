"""Jobs compared with their reference SQL (DuckDB over the same raw tables)."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows, normalize_rows
from reviewmart import queries as Q
from reviewmart.plans.sql import reference_queries

REFERENCE = reference_queries()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    input_dir = f"{data_dir}/{scale}"
    columns, expected_rows = duckdb_rows(REFERENCE[name], input_dir)
    df = getattr(Q, name)(spark, input_dir)
    assert df.columns == columns
    expected = normalize_rows(expected_rows)
    actual = normalize_rows(df.collect())
    assert expected == actual, diff(expected, actual)
