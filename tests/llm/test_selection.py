"""Importance resampling, quality scores and conversation repair on small made-up tables."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewmart.llm import conversation_repair, importance, quality_classifier
from reviewmart.llm.labels import labelled_sample

WORDS = "the of and river stone light morning paper window garden under walking slowly toward bright café".split()


def prose(rng: random.Random, n: int, words=WORDS) -> str:
    return " ".join(rng.choice(words) + "." * (rng.random() < 0.1) for _ in range(n)).capitalize() + "."


def brute_resample(docs, target, percent, seed, longest, buckets, least) -> list[tuple]:
    """The same draw, stated plainly."""

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def runs(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    s, t = Counter(b for _, x in docs for b in runs(x)), Counter(b for x in target for b in runs(x))
    total_s, total_t = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in runs(text))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(words(text)), len(runs(text)), weight, score, None])
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[5] = rank
    return [tuple(r) for r in rows]


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (3, 50)])
def test_resampling_matches_a_plain_computation(spark, longest, percent):
    rng = random.Random(4)
    texts = [None, "", "...", "ÀB-c\x00d e 7", "long " * 3000, *(prose(rng, rng.randrange(60)) for _ in range(150))]
    rows = [*enumerate(texts), (9, texts[9]), (None, texts[8])]
    target = [prose(rng, 30, WORDS[:4]) for _ in range(5)] + [None]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, rank int").repartition(5)
    found = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, 7, longest, 97, 5)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == Counter(brute_resample(rows, target, percent, 7, longest, 97, 5))


def test_resampling_prefers_texts_like_the_target_and_takes_empty_tables(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 60, WORDS[:8] if i % 10 == 0 else WORDS[8:])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(prose(rng, 500, WORDS[:8]),)], "text string")
    drawn = importance.resample(docs, target).filter("rank IS NOT NULL").collect()
    assert len(drawn) == 30 and all(r.doc_id % 10 == 0 for r in drawn)
    assert importance.resample(docs.limit(0), target).count() == 0
    assert importance.resample(docs, target.limit(0)).filter("rank IS NOT NULL").count() == 30


def test_quality_scores_on_held_out_texts(spark):
    rng = random.Random(2)

    def junk(i: int) -> str:
        text = prose(rng, 40)
        return [text.upper().replace(" ", "!! "), text.replace(" ", "$$$ "), f"{rng.choice(WORDS)} " * 50][i % 3]

    rows = [(i, junk(i) if i % 4 == 0 else prose(rng, 40), int(i % 4 != 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.learn(labelled_sample(docs.select("doc_id", "text"), docs.filter("doc_id < 400"), "quality", 200))
    scored = quality_classifier.score(docs.filter("doc_id >= 400").withColumn("score", F.lit("own")), model).collect()
    assert sum((r.score >= 0.5) == bool(r.quality) for r in scored) >= 198
    odd = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "word " * 50_000)], "doc_id long, text string")
    got = [r.score for r in quality_classifier.score(odd, model).orderBy("doc_id").collect()]
    assert got[0] == got[1] == got[2] and got[3] < 0.5
    one_label = quality_classifier.learn(labelled_sample(docs.select("doc_id", "text"), docs.filter("quality = 1"), "quality", 200))
    assert len({r.score for r in quality_classifier.score(docs, one_label).collect()}) == 1
    unlearned = quality_classifier.learn(labelled_sample(docs.limit(0), docs.limit(0), "quality", 200))
    assert quality_classifier.score(docs.limit(0), unlearned).count() == 0


def test_hinge_loss_is_least_where_the_fit_ends():
    rng = np.random.default_rng(3)
    rows = [np.unique(rng.integers(0, 12, 5)) for _ in range(60)]
    values, signs, costs = rng.normal(size=12), rng.choice([-1.0, 1.0], 60), rng.uniform(0.5, 2, 60)

    def loss(weights: np.ndarray) -> float:
        margins = [s * (weights[r] @ values[r]) / np.linalg.norm(values[r]) for r, s in zip(rows, signs, strict=True)]
        return weights @ weights / 2 + costs @ np.maximum(0, 1 - np.array(margins))

    found = quality_classifier.fit_hinge(rows, values, signs, costs)
    others = [found + rng.normal(size=12) * size for size in (0.05, 0.2, 1.0) for _ in range(200)]
    assert loss(found) < min(map(loss, others)) + 0.05


def test_a_labelled_sample_is_bounded_and_weighted(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    labels = labels.unionByName(spark.createDataFrame([(None, 1), (5, None), (99_999, 1)], "doc_id long, toxic int"))
    sums = {r.toxic: r for r in labelled_sample(docs, labels, "toxic", 500).groupBy("toxic").agg(F.count("*").alias("n"), F.sum("weight").alias("all")).collect()}
    assert sums[1].n == sums[1].all == 300
    assert 400 < sums[0].n < 600 and 2200 < sums[0]["all"] < 3200


def brute_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Lowest cost and first letters of all ways to edit a short conversation."""
    choices = []
    for i, (role, text) in enumerate(turns):
        gone = not text.strip() or (role, text) in turns[:i]
        extra = 0 if text.strip()[-1:] in (".", "!", "?") else 3
        stay = [] if gone else [("K", extra, role[:1] or "-"), ("R", 3 + extra, "u"), ("R", 3 + extra, "a")]
        choices.append([("D", 4, ""), *stay])
    inserted = [("", 0, ""), ("I", 3, "u"), ("I", 3, "a"), ("II", 6, "ua"), ("II", 6, "au")]
    slots = [inserted, *itertools.chain.from_iterable((c, inserted) for c in choices)]
    ways = ([*map("".join, zip(*((e, r) for e, _, r in way), strict=True)), sum(c for _, c, _ in way)] for way in itertools.product(*slots))
    return min((cost, edits) for edits, roles, cost in ways if re.fullmatch("(s?(ua)+)?", roles))


def test_repairs_match_a_search_of_all_edits(spark):
    rng = random.Random(5)
    # Roles and texts are made up, faults included.
    said = ["Yes.", "No!", "so then", " \n", "Why? "]
    conversations = [
        [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(said)) for _ in range(n)]
        for n in [4, 4, *(rng.randrange(1, 4) for _ in range(60))]
    ]
    rows = [(i, n, role, text, "x") for i, c in enumerate(conversations) for n, (role, text) in enumerate(c)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(4)
    got = {r.conv_id: r for r in conversation_repair.repair(turns).collect()}
    assert len(got) == len(conversations)
    for i, c in enumerate(conversations):
        assert (got[i].cost, got[i].audit) == brute_edits(c), c
        initials = "".join(t.role[0] for t in got[i].turns)
        assert re.fullmatch("(s?(ua)+)?", initials)


def test_faults_gaps_and_odd_conversations(spark):
    # Made-up turns: a gap, a repeat, a turn without a number, an unfinished one and missing values.
    rows = [
        (1, 0, "user", "Hello?"), (1, 3, "assistant", "Good day."), (1, 3, "assistant", "Good day."), (1, 4, "user", "and then"),
        (2, None, None, "Who?"), (2, 7, "user", None),
        (None, 1, "user", "Lost."), (None, 2, "assistant", "Found."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    asked = spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")
    got = {r.conv_id: r for r in conversation_repair.repair(turns, asked).collect()}
    counts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert counts[1] == (2, 0, 1, 1, 1, 8, "KKDD")
    assert counts[2] == (0, 1, 0, 0, 1, 8, "DD")
    assert counts[3] == (0, 0, 0, 0, 0, 0, "") and got[3].turns == []
    assert counts[None][-2:] == (0, "KK")
    assert conversation_repair.repair(turns.limit(0)).count() == 0


def test_long_conversations_are_repaired_quickly():
    rng = random.Random(1)
    pattern = "s" + "".join(rng.choice(["ua", "ua", "ua", "uua", "uxa", "a", "Ua"]) for _ in range(5000))
    cost, edits = conversation_repair.cheapest_edits(pattern)
    assert cost > 5000 and edits.count("K") + edits.count("R") + edits.count("D") == len(pattern)
