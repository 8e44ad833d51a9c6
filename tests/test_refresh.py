"""The partial refresh of the fact reads the staged logs few times, and gives what a full build gives."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.plans import dimensions as D
from reviewmart.plans import facts, refresh

AS_OF = dt.datetime(2024, 1, 1)


def made_up_tables(spark):
    """Made-up staged tables with NULL and repeated ids; log ids from 20 on, reviews from 5 on and purchases from 4 on arrive late."""
    places = ["Oregon", "Texas", None, "Ohio"]
    logs = [(i // 2 if i % 7 else None, dt.date(2021, 1, 1 + i % 3), "Mobile", "iOS", places[i % 4], "iOS", None, None) for i in range(60)]
    reviews = [(i % 6 or None, i if i % 5 else None, i % 2) for i in range(40)] + [(1, 3, 1), (1, 3, 1)]
    purchases = [(str(i), "S", None, i, dt.datetime(2011, 1, 1 + i), Decimal("1.5"), i % 6 or None, "UK") for i in range(20)]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((logs, schemas.STG_LOG), (reviews, schemas.STG_REVIEW), (purchases, schemas.STG_PURCHASE))]
    late = [F.coalesce(c, F.lit(False)) for c in (F.col("log_id") >= 20, F.col("id_review") % 8 == 5, F.col("quantity") >= 18)]
    return tables, late


def test_documents_of_logs_are_read_once_by_each_step_that_needs_them(spark):
    (logs, reviews, purchases), late = made_up_tables(spark)
    read = spark.sparkContext.accumulator(0)

    def parsed(value):
        read.add(1)
        return value

    # Stands for the parsing of a log's document.
    logs = logs.withColumn("location", F.udf(parsed, "string")("location"))
    tables = [logs, reviews, purchases]
    first = [table.filter(~is_late) for table, is_late in zip(tables, late)]
    arrived = [table.filter(is_late) for table, is_late in zip(tables, late)]
    dims = D.build_dimensions(first[0])
    early, new = first[0].count(), arrived[0].count()
    assert read.value == early

    fact = facts.fact_movie_analytics(first[0], first[1], facts.customer_spend(first[2]), dims, AS_OF)
    fact = spark.createDataFrame(fact.collect(), fact.schema)
    assert read.value == 2 * early

    read.value = 0
    refreshed, new_dims = refresh.refresh_fact(fact, dims, *tables, *arrived, AS_OF)
    got = Counter(map(tuple, refreshed.collect()))
    # The dimensions, the touched combinations and the affected logs; of the arrived logs, their combinations.
    assert read.value <= 3 * (early + new) + new
    full = facts.fact_movie_analytics(*tables[:2], facts.customer_spend(purchases), new_dims, AS_OF)
    assert got == Counter(map(tuple, full.collect()))
