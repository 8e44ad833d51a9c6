"""Operators against brute-force versions on small inputs built here."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewmart.operators import baskets as B
from reviewmart.operators import graph
from reviewmart.operators.graph import connected_components
from reviewmart.operators.joins import not_exists_in
from reviewmart.operators.keys import number_rows
from reviewmart.operators.ordered import lag_within, latest_match, running_max_before
from reviewmart.operators.sketches import approx_top_words
from reviewmart.operators.versioned import VersionedTable, sum_by_key
from reviewmart.session import checkpoint


@contextmanager
def many_partitions(spark, n=16):
    """Keep ``n`` shuffle partitions even for tiny data, so boundaries really occur."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("single_task_rows", [0, 1_000_000])
def test_number_rows_is_dense_and_ordered(spark, single_task_rows):
    rng = random.Random(3)
    values = [rng.choice([None, *range(500)]) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in set(values)], "v int").repartition(7)
    with many_partitions(spark):
        numbered, n = number_rows(df, [F.col("v").asc_nulls_first()], "id", single_task_rows)
        got = sorted((r.id, r.v) for r in numbered.collect())
    expected_order = sorted(set(values), key=lambda v: (v is not None, v if v is not None else 0))
    assert n == len(expected_order)
    assert [i for i, _ in got] == list(range(1, n + 1))
    assert [v for _, v in got] == expected_order


def test_lag_within_hot_key_spanning_partitions(spark):
    rng = random.Random(5)
    # One key holds most rows, so it spans several range partitions.
    rows = [(1 if rng.random() < 0.7 else rng.randint(2, 30), i, f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    with many_partitions(spark):
        out = lag_within(df, ["k"], ["t"], ["v", "t"]).collect()
    by_key = {}
    for k, t, v in sorted(rows):
        by_key.setdefault(k, []).append((t, v))
    expected = {}
    for k, items in by_key.items():
        prev = (None, None)
        for t, v in items:
            expected[(k, t)] = (prev[1], prev[0])
            prev = (t, v)
    assert {(r.k, r.t): (r.previous_v, r.previous_t) for r in out} == expected


def test_running_max_before_skips_equal_ids(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 400), rng.choice([None, *range(1000)])) for _ in range(2500)]
    df = spark.createDataFrame(rows, "id long, value int")
    with many_partitions(spark):
        out = running_max_before(df, "id", "value", "m").collect()
    got = Counter((r.id, r.value, r.m) for r in out)
    expected = Counter()
    for i, v in rows:
        earlier = [w for j, w in rows if j < i and w is not None]
        expected[(i, v, max(earlier) if earlier else None)] += 1
    assert got == expected


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randint(1, 120), f"p{rng.randint(1, 90)}") for _ in range(150)] + [(500, None), (501, "solo")]
    df = spark.createDataFrame(edges, "member long, value string")
    got = {r.member: r.component for r in connected_components(df, "member", "value").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for m, v in edges:
        find(m)
        if v is not None:
            by_value.setdefault(v, []).append(m)
    for members in by_value.values():
        for a in members[1:]:
            ra, rb = find(a), find(members[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for m in parent:
        groups.setdefault(find(m), []).append(m)
    expected = {m: min(g) for g in groups.values() for m in g}
    assert got == expected


def brute_pairs(baskets):
    counts = Counter()
    for items in baskets:
        for a, b in itertools.combinations(sorted(set(items)), 2):
            counts[(a, b)] += 1
    return counts


def test_top_pairs_is_exact(spark):
    rng = random.Random(13)
    items = [f"i{n:02d}" for n in range(40)]
    weights = [1 / (n + 1) for n in range(40)]
    baskets = [sorted(set(rng.choices(items, weights, k=rng.randint(1, 8)))) for _ in range(400)]
    df = spark.createDataFrame([(f"b{i}", b) for i, b in enumerate(baskets)], "basket string, items array<string>")
    top, n = B.top_pairs(df, 25)
    got = [(r.rank, r.stock_a, r.stock_b, r.invoices) for r in top.orderBy("rank").collect()]
    counts = brute_pairs(baskets)
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:25]
    assert n == 400
    assert got == [(i + 1, a, b, c) for i, ((a, b), c) in enumerate(expected)]


def test_frequent_itemsets_and_rules(spark):
    rng = random.Random(17)
    items = [f"i{n}" for n in range(12)]
    baskets = [sorted(set(rng.sample(items, rng.randint(1, 5)))) for _ in range(300)]
    df = spark.createDataFrame([(f"b{i}", b) for i, b in enumerate(baskets)], "basket string, items array<string>")
    sets, n, model = B.frequent_itemsets(df, 0.05)
    got = {tuple(r["items"]): r["count"] for r in sets.collect()}
    min_count = 0.05 * n
    expected = {}
    for size in (1, 2, 3):
        for combo in itertools.combinations(sorted(items), size):
            c = sum(1 for b in baskets if set(combo) <= set(b))
            if c >= min_count:
                expected[combo] = c
    assert {k: v for k, v in got.items() if len(k) <= 3} == expected
    for itemset, count in got.items():
        for size in range(1, len(itemset)):
            for sub in itertools.combinations(itemset, size):
                assert got[sub] >= count
    for r in B.association_rules(model, 0.3).collect():
        z = tuple(sorted([*r["antecedent"], r["consequent"]]))
        assert r["confidence"] == pytest.approx(got[z] / got[tuple(r["antecedent"])])
        assert r["lift"] == pytest.approx(r["confidence"] / (got[(r["consequent"],)] / n))
        assert 0 < r["confidence"] <= 1 and r["support"] <= r["confidence"]


def test_misra_gries_bounds(spark, medium):
    from reviewmart.functions.text import words

    reviews = spark.read.parquet(f"{medium}/movie_review.parquet").filter(F.col("review_str").isNotNull())
    ws = words(F.col("review_str"))
    exact = Counter()
    for r in reviews.select(ws.alias("w")).collect():
        exact.update(r.w)
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[49]
    # Few counters force reductions; each estimate then falls short by at most N / (counters + 1).
    for r in approx_top_words(ws, reviews.repartition(5), top=50, counters=200).collect():
        assert exact[r.word] - total / 201 <= r.occurrences <= exact[r.word]
    top = approx_top_words(ws, reviews.repartition(5), top=50).collect()
    present = {r.word for r in top}
    for r in top:
        assert exact[r.word] - 0.001 * total <= r.occurrences <= exact[r.word]
        assert exact[r.word] >= kth - 0.002 * total
    for word, count in exact.items():
        if count > kth + 0.002 * total:
            assert word in present


def test_rounds_over_few_links_run_in_few_tasks(spark, monkeypatch):
    tasks = []

    def counted(df):
        tasks.append(df.rdd.getNumPartitions())
        return checkpoint(df)

    monkeypatch.setattr(graph, "checkpoint", counted)
    with many_partitions(spark):
        links = spark.createDataFrame([(1, 2), (2, 3), (5, 6)], "a long, b long")
        found = {r.member: r.component for r in graph.components(links, "a", "b").collect()}
    assert found == {1: 1, 2: 1, 3: 1, 5: 5, 6: 5}
    # The first table is cut as it comes.
    assert max(tasks[1:]) <= spark.sparkContext.defaultParallelism < tasks[0]


def test_versioned_table_replays_and_resumes(spark, scratch):
    from pyspark.sql import types as T

    st = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.DecimalType(38, 3))])
    table = VersionedTable(spark, f"{scratch}/t", st)
    combine = sum_by_key("k", "v")
    b1 = spark.createDataFrame([(1, 1.5), (None, 2.0), (2, None)], "k long, v double").selectExpr("k", "cast(v as decimal(38,3)) v")
    b2 = spark.createDataFrame([(1, 1.0), (3, 4.0)], "k long, v double").selectExpr("k", "cast(v as decimal(38,3)) v")
    assert table.merge("b1", b1, combine)
    assert table.merge("b2", b2, combine)
    assert not table.merge("b1", b1, combine)
    got = {r.k: (float(r.v) if r.v is not None else None) for r in table.read().collect()}
    assert got == {1: 2.5, None: 2.0, 2: None, 3: 4.0}
    # A merge that stopped after writing rows but before its ledger leaves the old version current.
    b3 = spark.createDataFrame([(9, 1.0)], "k long, v double").selectExpr("k", "cast(v as decimal(38,3)) v")
    b3.write.mode("overwrite").parquet(f"{scratch}/t/data/v=2")
    assert table.current_version() == 1
    assert table.merge("b3", b3, combine)
    assert {r.k for r in table.read().collect()} == {1, None, 2, 3, 9}


def test_latest_match_equals_a_plain_search(spark):
    rng = random.Random(13)

    def key():
        return None if rng.random() < 0.03 else 1 if rng.random() < 0.6 else rng.randint(2, 9)

    # One key holds most rows and few matches, so a match has to pass several partitions.
    left = [(key(), None if rng.random() < 0.03 else rng.randrange(1000), i) for i in range(1500)]
    right = [(key(), rng.randrange(0, 1000, 90), f"s{rng.randrange(99)}", 0) for _ in range(60)]
    asked = spark.createDataFrame(left, "k int, t int, name int")
    known = spark.createDataFrame(right * 2, "k int, t int, sale string, name int")
    with many_partitions(spark):
        got = latest_match(asked, known, ["k"], "t", {"sale": "sale", "t": "sold"}).collect()
    expected = []
    for k, t, i in left:
        fits = [(s[1], s[2]) for s in right if None not in (k, t) and s[0] == k and s[1] <= t]
        expected.append((k, t, i, max(fits)[1], max(fits)[0]) if fits else (k, t, i, None, None))
    assert Counter(map(tuple, got)) == Counter(expected)
    assert latest_match(asked, known.limit(0), ["k"], "t", {"sale": "sale"}).filter("sale IS NULL").count() == len(left)


def test_pairs_are_counted_within_baskets_only(monkeypatch):
    rng = random.Random(23)
    rows = [rng.sample(range(1, 40), rng.randint(0, 12)) for _ in range(300)]
    expected = Counter(p for row in rows for p in itertools.combinations(sorted(i for i in row if i <= 30), 2))
    monkeypatch.setattr(B, "_HELD_PAIRS", 500)
    got = Counter()
    batches = [pa.RecordBatch.from_arrays([pa.array(rows[i : i + 70], pa.list_(pa.int64()))], names=["numbers"]) for i in range(0, 300, 70)]
    for found in B._count_pairs(30)(iter(batches)):
        for low, high, n in zip(*[c.to_pylist() for c in found.columns]):
            got[low, high] += n
    assert got == expected


def test_rows_without_a_match_are_the_same_for_a_known_small_list(spark, scratch):
    spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, None), (3, None)], "k long, v string").write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    for listed, kept in (([2, 2, None], [(None, None), (None, "c"), (1, "a"), (1, "a"), (3, None)]), ([None], [tuple(r) for r in rows.collect()])):
        other = spark.createDataFrame([(i,) for i in listed], "id long")
        for size in (None, len(listed), 10**9):
            assert Counter(map(tuple, not_exists_in(rows, "k", other, "id", size).collect())) == Counter(kept)
        plan = not_exists_in(rows, "k", other, "id", len(listed))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and "hashpartitioning" not in plan
