"""Review jobs on the given tables against a plain-Python statement of their rules."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from compare import normalize_rows
from reviewmart import queries as Q
from reviewmart.plans import activity

POSITIVE = {"good", "great", "excelent"}


def python_tokens(text):
    """Pad every character other than ASCII letters, digits and space; lower-case; split at single white space."""
    if text is None:
        return None
    padded = re.sub(r"([^A-Za-z0-9 ])", r" \1 ", text).lower()
    if padded == "":
        return [""]
    pieces = re.split(r"[ \t\n\x0b\f\r]", padded)
    while pieces and pieces[-1] == "":
        pieces.pop()
    seen, out = set(), []
    for p in pieces:
        if p not in seen:
            seen.add(p)
            out.append(p)
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_review_tokens_and_flag_law(spark, data_dir, scale):
    input_dir = f"{data_dir}/{scale}"
    raw = spark.read.parquet(f"{input_dir}/movie_review.parquet").collect()
    expected = normalize_rows((r.cid, r.id_review, python_tokens(r.review_str)) for r in raw)
    tokens = Q.review_tokens(spark, input_dir).collect()
    assert normalize_rows(tokens) == expected
    flags = normalize_rows(Q.stg_movie_review(spark, input_dir).collect())
    from_tokens = normalize_rows((r.cid, r.id_review, int(bool(set(r.tokens or []) & POSITIVE))) for r in tokens)
    assert flags == from_tokens


def test_word_counts_of_a_task_that_meets_many_words(monkeypatch):
    monkeypatch.setattr(activity, "_COUNTED_WORDS", 2)
    texts = pa.array(["Good, good2 GOOD", "café good", "", "a b c"])
    got = {}
    for found in activity._count_words(iter([pa.RecordBatch.from_arrays([texts], names=["review_str"])])):
        for word, occurrences, reviews in zip(*[c.to_pylist() for c in found.columns]):
            before = got.get(word, (0, 0))
            got[word] = (before[0] + occurrences, before[1] + reviews)
    assert got == {"good": (3, 2), "good2": (1, 1), "caf": (1, 1), "a": (1, 1), "b": (1, 1), "c": (1, 1)}
