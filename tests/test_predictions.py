"""Predictions measured on held-out purchases, and shown to learn from the past alone."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reviewmart.plans import predictions as P
from reviewmart.plans import staging
from reviewmart.sources import files


def ranking_quality(rows) -> float:
    """Area under the ROC curve of score against returned, ties counting half."""
    ones, zeros = ([r.score for r in rows if r.returned == v] for v in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))


@pytest.fixture(scope="module")
def purchases(spark, data_dir):
    return staging.stg_user_purchase(files.read_table(spark, f"{data_dir}/sf0.1", "user_purchase")).cache()


def test_return_scores_rank_customers_and_ignore_later_lines(purchases):
    rows = P.customer_return_prediction(purchases).collect()
    assert len(rows) >= 500 and ranking_quality(rows) >= 0.68
    sold = purchases.filter("customer_id IS NOT NULL AND coalesce(invoice_number NOT LIKE 'C%', true)")
    after = sold.filter((F.col("invoice_date") >= P.RETURN_AS_OF) & (F.col("invoice_date") < P.RETURN_AS_OF + dt.timedelta(days=90)))
    back = {r[0] for r in after.select("customer_id").distinct().collect()}
    assert all(r.returned == (r.customer_id in back) for r in rows)
    earlier = P.customer_return_prediction(purchases.filter(F.col("invoice_date") < P.RETURN_AS_OF)).collect()
    assert {r.customer_id: pytest.approx(r.score, abs=1e-9) for r in rows} == {r.customer_id: r.score for r in earlier}


def test_return_scores_without_history(spark, purchases):
    assert P.customer_return_prediction(purchases.limit(0)).count() == 0
    first = purchases.agg(F.min("invoice_date")).first()[0] + dt.timedelta(days=2)
    assert {r.score for r in P.customer_return_prediction(purchases, first).collect()} == {0.5}


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_recommendations_are_new_and_often_bought_next(spark, data_dir, name):
    orders = files.read_table(spark, f"{data_dir}/{name}", "club_order")
    lines = defaultdict(set)
    for r in orders.dropna(subset=["order_id", "customer_id", "ordered_at", "stock_code"]).collect():
        lines[r.customer_id].add((r.order_id, r.ordered_at, r.stock_code))
    history, last = defaultdict(set), {}
    for customer, bought in lines.items():
        times = defaultdict(lambda: dt.datetime.min)
        for order, at, _ in bought:
            times[order] = max(times[order], at)
        final = max(times, key=lambda o: (times[o], o)) if len(times) > 1 else None
        history[customer] = {code for order, _, code in bought if order != final}
        if final is not None:
            last[customer] = {code for order, _, code in bought if order == final}
    range_of_products = set().union(*history.values())
    got = defaultdict(list)
    for r in P.product_recommendations_holdout(orders).collect():
        got[r.customer_id].append((r["rank"], r.stock_code, r.hit))
    for customer, bought in last.items():
        found = sorted(got[customer])
        codes = [code for _, code, _ in found]
        new = range_of_products - history[customer]
        assert [rank for rank, *_ in found] == list(range(1, min(10, len(new)) + 1))
        assert len(set(codes)) == len(codes) and set(codes) <= new
        assert [hit for *_, hit in found] == [code in bought for code in codes]
    assert set(got) <= set(last)
    able = [c for c in last if last[c] - history[c]]
    if len(able) >= 200:
        assert sum(any(hit for *_, hit in got[c]) for c in able) >= 0.45 * len(able)


def test_no_orders_give_no_recommendations(spark, odd):
    assert P.product_recommendations_holdout(files.read_table(spark, odd, "club_order").limit(0)).count() == 0
