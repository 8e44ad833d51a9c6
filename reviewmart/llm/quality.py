"""Quality filtering by weak supervision, in DataFrame expressions throughout.

Each rule looks at one measure of a text and votes that the text is good,
votes that it is bad, or abstains. No rule is trusted by itself: expectation
maximisation over the votes of all documents estimates how often each rule's
votes are right, and a text is kept when the posterior probability that it is
good reaches one half. Texts below the basic limits (too short, or mostly
repeated) are never kept.

NULL text counts as empty: no words, every rule abstains, below the limits.
Repeated rows are judged each for itself; an empty table gives an empty one;
columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint

_SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
# Least number of words, and greatest percentage of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 10, 20
# Change of the accuracies below which expectation maximisation has settled.
SETTLED = 1e-3
# Made-up right and wrong votes that each rule starts with.
RIGHT, WRONG = 8, 2
BAD, ABSTAIN, GOOD = -1, 0, 1


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered_words(windows: Column) -> Column:
    """Words lying in windows whose hash occurs more than once in ``windows``."""

    def repeated(marks: Column) -> Column:
        def twice(mark: Column, i: Column) -> Column:
            before, after = F.get(marks, i - 1), F.get(marks, i + 1)
            return F.coalesce(mark.h == before.h, F.lit(False)) | F.coalesce(mark.h == after.h, F.lit(False))

        return F.array_sort(F.transform(F.filter(marks, twice), lambda m: m.i))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    marks = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _bind(_bind(marks, repeated), covered)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of each text that the rules look at."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    capitals = F.length(F.regexp_replace(text, r"\P{Lu}+", ""))
    marks = F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s]+", ""))
    split = docs.select(
        "doc_id",
        F.array_remove(F.split(text, _SPACE), "").alias("words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        capitals.alias("capitals"),
        marks.alias("marks"),
    )
    windows = F.transform("words", lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, WINDOW)]))
    whole = F.greatest(F.size("words") - WINDOW + 1, F.lit(0))
    hashed = split.select("*", F.slice(windows, F.lit(1), whole).alias("windows"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return hashed.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _covered_words(F.col("windows"))).otherwise(0).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        "capitals",
        "marks",
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
    )


def _votes() -> dict[str, Column]:
    """The rules, by name."""

    def vote(bad: Column, good: Column | None = None) -> Column:
        good = F.lit(False) if good is None else good
        return F.when(F.col("n_words") == 0, ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)

    repeated = F.col("n_repeat_words") / F.col("n_words")
    marks = F.col("marks") / F.col("word_chars")
    length = F.col("word_chars") / F.col("n_words")
    return {
        "symbols": vote(F.col("n_symbols") / F.col("word_chars") > 0.05),
        "punctuation": vote(marks > 0.1, marks < 0.07),
        "repeated_lines": vote(F.col("n_dup_lines") / F.col("n_lines") > 0.3),
        "repeated_words": vote(repeated > 0.3, repeated < 0.05),
        "capitals": vote(F.col("capitals") / F.col("word_chars") > 0.5),
        "variety": vote(F.col("n_distinct_words") / F.sqrt("n_words") < 1.5),
        "word_length": vote((length < 2.5) | (length > 12)),
    }


def _posterior(accuracies: dict[str, float]) -> Column:
    """Probability that a text is good: each vote weighs the log-odds that its rule is right."""
    log_odds = F.lit(0.0)
    for name, accuracy in accuracies.items():
        log_odds += F.col(name) * math.log(accuracy / (1 - accuracy))
    return 1 / (1 + F.exp(-log_odds))


def estimate(votes: DataFrame, names: list[str]) -> dict[str, float]:
    """How often each rule's votes are right, at least one half.

    Works on the counts of the vote patterns, of which there are at most three
    to the power of the number of rules.
    """
    patterns = checkpoint(votes.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1))
    found = dict.fromkeys(names, RIGHT / (RIGHT + WRONG))
    while True:
        good = _posterior(found)
        sums = []
        for name in names:
            right = F.when(F.col(name) == GOOD, good).when(F.col(name) == BAD, 1 - good)
            sums += [F.sum(F.col("n") * right).alias(f"right_{name}"), F.sum(F.abs(name) * F.col("n")).alias(f"all_{name}")]
        row = patterns.agg(*sums).first()
        before, found = found, {
            name: max(0.5, ((row[f"right_{name}"] or 0.0) + RIGHT) / ((row[f"all_{name}"] or 0) + RIGHT + WRONG))
            for name in names
        }
        if max(abs(found[name] - before[name]) for name in names) < SETTLED:
            return found


def judge(docs: DataFrame) -> DataFrame:
    """Measures, votes, ``good`` (posterior probability), ``base_failed`` and ``kept`` of each document."""
    votes = _votes()
    voted = checkpoint(measure(docs)).withColumns(votes)
    short = F.col("n_words") < LEAST_WORDS
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")
    return voted.withColumns(
        {"good": _posterior(estimate(voted, list(votes))), "base_failed": short | repeated}
    ).withColumn("kept", ~F.col("base_failed") & (F.col("good") >= 0.5))
