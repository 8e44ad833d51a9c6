"""Customer profiles and the history of reviewers, compared with plain Python over the staged rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewmart import queries as Q
from reviewmart.plans import customers as CU
from reviewmart.plans import layout as L
from reviewmart.sources import files


def _usual(counts: Counter):
    return min(counts, key=lambda v: (-counts[v], v.encode())) if counts else None


def _pairs(logs, reviews):
    by_id = defaultdict(list)
    for log in logs:
        by_id[log.log_id].append(log)
    return [(log, review) for review in reviews if review.id_review is not None for log in by_id[review.id_review]]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_profiles_match_plain_python(spark, data_dir, scale):
    input_dir = f"{data_dir}/{scale}"
    purchases, reviews, logs = (read(spark, input_dir).collect() for read in (Q._staged_purchases, Q._staged_reviews, Q._staged_logs))
    orders, critiques = (files.read_table(spark, input_dir, name).collect() for name in ("club_order", "movie_critique"))
    new = lambda: {"amount": None, "invoices": set(), "orders": set(), "reviews": 0, "positive": 0, "critiques": 0, "at": [], "products": Counter(), "places": Counter()}
    people = defaultdict(new)
    for r in purchases:
        me = people[r.customer_id]
        if r.quantity is not None and r.unit_price is not None:
            me["amount"] = (me["amount"] or 0) + r.quantity * r.unit_price
        if not (r.invoice_number or "").startswith("C"):
            me["invoices"].add(r.invoice_number)
            me["at"].append(r.invoice_date)
            me["products"][r.stock_code] += 1
    for r in orders:
        me = people[r.customer_id]
        me["orders"].add(r.order_id)
        me["at"].append(r.ordered_at)
        me["products"][r.stock_code] += 1
    for r in reviews:
        people[r.cid]["reviews"] += 1
        people[r.cid]["positive"] += r.positive_review
    for r in critiques:
        people[r.cid]["critiques"] += 1
    for log, review in _pairs(logs, reviews):
        people[review.cid]["places"][log.location] += 1
    expected = {}
    for customer, me in people.items():
        me["products"].pop(None, None), me["places"].pop(None, None)
        expected[customer] = (
            me["amount"], len(me["invoices"] - {None}), len(me["orders"] - {None}), me["reviews"], me["positive"], me["critiques"],
            max((t for t in me["at"] if t), default=None), _usual(me["products"]), _usual(me["places"]),
        )
    expected.pop(None, None)
    rows = Q.customer_profile(spark, input_dir).collect()
    assert len(rows) == len(expected)
    assert {r.customer_id: tuple(r)[1:] for r in rows} == expected


def _plain_history(logs, reviews):
    days = defaultdict(dict)
    for log, review in _pairs(logs, reviews):
        if review.cid is not None and log.log_date and log.location is not None:
            rank = (-log.log_id, log.location.encode(), log.location)
            days[review.cid][log.log_date] = min(rank, days[review.cid].get(log.log_date, rank))
    out = set()
    for cid, mine in days.items():
        starts = []
        for day in sorted(mine):
            if not starts or starts[-1][1] != mine[day][2]:
                starts.append((day, mine[day][2]))
        ends = [day - dt.timedelta(days=1) for day, _ in starts[1:]] + [None]
        out |= {(cid, place, day, end, end is None) for (day, place), end in zip(starts, ends)}
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_history_is_the_same_from_any_deliveries(spark, data_dir, scale, scratch):
    input_dir, layout = f"{data_dir}/{scale}", L.WarehouseLayout(scratch)
    logs, reviews = Q._staged_logs(spark, input_dir).cache(), Q._staged_reviews(spark, input_dir).cache()
    expected = _plain_history(logs.collect(), reviews.collect())
    last = lambda column, digits: F.coalesce(F.pmod(F.col(column), F.lit(10)).isin(digits), F.lit(False))
    CU.build_reviewer_history(spark, logs.filter(last("log_id", [1, 2, 3])), reviews.filter(last("id_review", [2, 3, 4])), layout)
    first = set(map(tuple, spark.table(L.DIM_REVIEWER_HISTORY).collect()))
    assert first and first != expected
    for _ in range(2):
        rows = CU.update_reviewer_history(
            spark, logs, reviews, logs.filter(~last("log_id", [1, 2, 3])), reviews.filter(~last("id_review", [2, 3, 4])), layout
        ).collect()
        assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
