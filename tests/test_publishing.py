"""Tables made for other readers: dimensions by name, and copies with tokens."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter

from pyspark.sql import functions as F

from reviewmart import queries as Q
from reviewmart.functions.tokens import keyed_token
from reviewmart.plans import dimensions as D
from reviewmart.plans import layout as L
from reviewmart.plans import staging

PRIVATE = {"log_token": "log_id", "reviewer_token": "cid", "ip_token": "ip", "phone_token": "phone_number"}


def test_published_dimensions_show_only_the_latest_logs(spark, odd, small, scratch):
    layout = L.WarehouseLayout(scratch)
    for input_dir in (odd, small, small):
        logs = staging.stg_log_review(Q._raw(spark, input_dir).logs)
        D.publish_dimensions(spark, logs, layout)
        seen = D.dimension_rows(spark).collect()
        expected = Counter()
        for spec in D.DIMENSIONS.values():
            values = {r[0] for r in logs.select(F.col(spec.column).cast("string")).collect()}
            ordered = sorted(values, key=lambda v: (v is not None, (v or "").encode()))
            expected.update((spec.table, i, v) for i, v in enumerate(ordered, 1))
        assert Counter(map(tuple, seen)) == expected


def test_tokens_are_keyed_hashes(spark):
    values = [None, "", "555-0100", " 555-0100", "é"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", keyed_token(F.col("v"), "made-up secret", "phone").alias("t"))
    key = hmac.new(b"made-up secret", b"phone", hashlib.sha256).digest()
    assert {r.v: r.t for r in rows.collect()} == {v: None if v is None else hmac.new(key, v.encode(), hashlib.sha256).hexdigest() for v in values}


def test_shared_copy_joins_but_hides(spark, odd):
    copy = Q.review_log_shared_copy(spark, odd, "made-up secret")
    logs, reviews = Q._staged_logs(spark, odd), Q._staged_reviews(spark, odd)
    pairs = logs.join(reviews, F.col("log_id") == F.col("id_review"), "left")
    shown = ["log_date", "location", "device", "os", "positive_review"]
    assert Counter(map(tuple, copy.select(*shown).collect())) == Counter(map(tuple, pairs.select(*shown).collect()))
    counts = [copy.agg(*[F.count_distinct(c) for c in PRIVATE]).first(), pairs.agg(*[F.count_distinct(c) for c in PRIVATE.values()]).first()]
    assert tuple(counts[0]) == tuple(counts[1])
    again, other = (set(map(tuple, Q.review_log_shared_copy(spark, odd, s).select(*PRIVATE).collect())) for s in ("made-up secret", "another"))
    mine = set(map(tuple, copy.select(*PRIVATE).collect()))
    assert mine == again and not {t for r in mine for t in r if t} & {t for r in other for t in r if t}
    stored = [Q.review_log_shared_copy(spark, odd).agg(F.max("ip_token")).first()[0] for _ in range(2)]
    assert stored[0] == stored[1]
