"""Ranked search over critiques."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import words
from ..operators.ranking import top_rows
from ..session import checkpoint

SEARCHES = ("orchestra and choir", "robot on a spaceship", "castle siege")
# BM25: how soon repeats of a word stop counting, and how much a text's length does.
_SATURATION, _LENGTH = 1.2, 0.75


def _times(term: str) -> Column:
    """How often ``words`` has the term."""
    return F.size(F.filter("words", lambda word: word == term))


def critique_search(critiques: DataFrame, searches: Sequence[str] = SEARCHES, k: int = 10) -> DataFrame:
    """(search, rank, id_critique, score): the ``k`` critiques that fit each search best, by BM25.

    Texts are read once for all searches: each keeps its length and how often it
    has each word searched for, and only each search's best rows leave their tasks.
    Repeated rows count once; ties go to the smaller id, NULL first.
    """
    asked = {search: sorted(set(re.findall("[a-z0-9]+", search.lower()))) for search in searches}
    terms = sorted(set().union(*asked.values()))
    texts = critiques.distinct().select(F.col("id_critique").cast("bigint").alias("id_critique"), words("critique_str").alias("words"))
    found = [_times(term).alias(f"f{i}") for i, term in enumerate(terms)]
    counted = checkpoint(texts.filter(F.size("words") > 0).select("id_critique", F.size("words").alias("length"), *found))
    holding = [F.count(F.when(F.col(f"f{i}") > 0, 1)).alias(f"n{i}") for i in range(len(terms))]
    totals = counted.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("length"), *holding).first()
    best = []
    for search, its_words in asked.items():
        score, fits = F.lit(0.0), F.lit(False)
        for i in map(terms.index, its_words):
            n, f = totals[f"n{i}"], F.col(f"f{i}")
            rarity = F.log(F.lit(1 + (totals["n"] - n + 0.5) / (n + 0.5)))
            longer = 1 - _LENGTH + _LENGTH * F.col("length") / F.lit(totals["length"])
            fits |= f > 0
            score += rarity * (_SATURATION + 1) * f / (f + _SATURATION * longer)
        scored = counted.filter(fits).select("id_critique", F.round(score, 6).alias("score"))
        top = top_rows(scored, [F.col("score").desc(), F.col("id_critique").asc_nulls_first()], k)
        best.append(top.select(F.lit(search).alias("search"), "rank", "id_critique", "score"))
    return reduce(DataFrame.unionByName, best)
