"""Toxicity scores from a lexicon of word stems that also catches misspellings.

The lexicon is a trie. A word is read by the Levenshtein automata of all stems
at once: the automaton's states are sets of trie nodes with the edits spent to
reach them, and each transition is worked out when a word first needs it. The
words around a match tell quotation from abuse: a quoted or reported term
counts for little, one addressed to somebody for more.

Labelled documents add stems to the lexicon and weigh each stem's plain and
misspelled forms by how much more often toxic documents have them. A stem needs
a number of texts and a significant surplus, not a share of all of them, so what
a small group of documents says is learned beside many others. Words of up to
three letters are learned whole, longer ones by their beginnings. The
probability is fitted to the sum of the weights and its share of the text. For
corpora with more labels than needed, :func:`.labels.labelled_sample` draws a
bounded number of either kind. NULL text counts as empty and has no evidence;
very long texts are read whole. Repeated rows are scored each for itself; an empty table gives an
empty one; other columns pass through.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small, checkpoint
from .labels import fit_logistic
from .word_ids import REMEMBERED_WORDS, Remembered

# Labelled documents, about, that the probability's three coefficients are fitted to.
SAMPLE_DOCUMENTS = 20_000
# Documents of either label, about, that a model needs to learn from.
LABELLED_DOCUMENTS = 20_000
# Insults that every model starts with, and their weight where labels say nothing.
TERMS = ["bastard", "clown", "disgusting", "dumbass", "idiot", "imbecile", "loser", "lowlife", "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless"]
ASSUMED_WEIGHT = 6.0
# A learned stem begins words of at least this many toxic texts, this many times as often as of others.
LEAST_TEXTS, LEAST_RATIO = 5, 8.0
# Chance, at most, that a stem without a bearing on toxicity would stand in so many toxic texts among those that have it.
CHANCE = 1e-6
SHORTEST_STEM, LONGEST_STEM = 4, 30
# Closes each word, and the stems that are whole words.
_END = " "
# A stem whose words nearly all go on with the same letter is not yet whole.
_GOES_ON = 0.9
# Characters around a match that are its context.
CONTEXT = 40
QUOTED, ADDRESSED, PER_EDIT = 0.25, 1.5, 0.7
_WORDS = re.compile(r"[^\W\d_]+(?:[\d@$!]+[^\W\d_]+)*")
_QUOTATION = re.compile(r"[\"“”„«»]|\b(?:said|says|called|calls|quote|quoted|wrote|word|term)\b")
_ADDRESS = re.compile(r"\b(?:you|your|you're|ur)\b")
# Intercept, weight of the evidence and of its share of the text, from which fitting starts and strays as labels ask.
_COEFFICIENTS = np.array([-5.5, 1.2, 1.5])


def allowed_edits(term: str) -> int:
    """Longer terms may be misspelled in more places."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class FuzzyLexicon:
    """A trie of stems intersected with their Levenshtein automata."""

    def __init__(self, terms: list[str]):
        self._children: list[dict[str, int]] = [{}]
        self._limits, self._terminals = [0], {}
        self._matches: list[tuple[int, str] | None] = []
        for term in terms:
            node = 0
            for character in term:
                self._limits[node] = max(self._limits[node], allowed_edits(term))
                if character not in self._children[node]:
                    self._children[node][character] = len(self._children)
                    self._children.append({})
                    self._limits.append(0)
                node = self._children[node][character]
            self._limits[node] = max(self._limits[node], allowed_edits(term))
            self._terminals[node] = term
        self._states: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._steps: dict[tuple[int, str], int] = {}
        self._start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """Number of the state with the ``reached`` nodes, and those a missing letter leads to."""
        waiting = list(reached)
        while waiting:
            node = waiting.pop()
            for child in self._children[node].values():
                edits = reached[node] + 1
                if edits <= self._limits[child] and edits < reached.get(child, edits + 1):
                    reached[child] = edits
                    waiting.append(child)
        key = frozenset(reached.items())
        if key not in self._states:
            self._states[key] = len(self._sets)
            self._sets.append(key)
            ends = [(edits, self._terminals[n]) for n, edits in key if n in self._terminals]
            self._matches.append(min((e for e in ends if e[0] <= allowed_edits(e[1])), default=None))
        return self._states[key]

    def _step(self, state: int, character: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self._sets[state]:
            moves = [(child, edits + (letter != character)) for letter, child in self._children[node].items()]
            for target, spent in [*moves, (node, edits + 1)]:
                if spent <= self._limits[target] and spent < reached.get(target, spent + 1):
                    reached[target] = spent
        return self._state(reached)

    def match(self, word: str) -> tuple[int, str] | None:
        """Fewest edits between the beginning of ``word`` and a stem that allows so many, and the stem."""
        state, best = self._start, None
        for character in word + _END:
            key = (state, character)
            following = self._steps.get(key)
            if following is None:
                following = self._steps[key] = self._step(state, character)
            state = following
            if not self._sets[state]:
                break
            found = self._matches[state]
            if found and (best is None or found < best):
                best = found
        return best


@dataclass
class ToxicityModel:
    """Weights of each stem's plain and misspelled forms, and the coefficients of the probability."""

    plain: dict[str, float]
    misspelled: dict[str, float] = field(default_factory=dict)
    coefficients: np.ndarray = field(default_factory=lambda: _COEFFICIENTS)

    def weights(self) -> Remembered:
        """Weight of each word; 0 for words that match no stem."""
        lexicon = FuzzyLexicon(sorted(self.plain))

        def weigh(word: str) -> float:
            edits, stem = lexicon.match(word) or (0, None)
            return 0.0 if stem is None else self.misspelled.get(stem, 0.0) if edits else self.plain[stem]

        return Remembered(weigh)


def evidence(text: str | None, weights: Remembered) -> tuple[float, float]:
    """Sum of the matched words' weights in their contexts, and that sum for each hundred words."""
    lowered = (text or "").lower()
    words = _WORDS.findall(lowered)
    if not any(weights[w] for w in set(words)):
        return 0.0, 0.0
    total = 0.0
    for match in _WORDS.finditer(lowered):
        weight = weights[match[0]]
        if weight:
            around = lowered[max(0, match.start() - CONTEXT) : match.start()], lowered[match.end() : match.end() + CONTEXT]
            quoted = any(map(_QUOTATION.search, around))
            addressed = any(map(_ADDRESS.search, around))
            total += weight * (QUOTED if quoted else ADDRESSED if addressed else 1.0)
    return total, 100 * total / len(words)


def _with_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``evidence`` and ``density`` in place of its text."""
    others = [c for c in docs.columns if c not in ("text", "evidence", "density")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.weights()
        for batch in batches:
            if len(weights) > REMEMBERED_WORDS:
                weights.clear()
            found = [evidence(text, weights) for text in batch.column(len(others)).to_pylist()]
            columns = [pa.array([f[i] for f in found], pa.float64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*others, "evidence", "density"])

    kept = docs.select(*others, "text")
    return kept.mapInArrow(run, kept.select(*others).schema.add("evidence", "double").add("density", "double"))


def _features(evidence, density, log1p, sqrt, least) -> list:
    """What the probability depends on, for columns as for arrays."""
    return [log1p(evidence), least(sqrt(density), 8.0)]


def _ratio(toxic: float, clean: float, texts: dict[int, int]) -> float:
    """Log of how much more often toxic texts have something, given how many of each have it."""
    return math.log((toxic + 0.5) / (texts[1] + 1)) - math.log((clean + 0.5) / (texts[0] + 1))


def _word_counts(labelled: DataFrame) -> DataFrame:
    """How many distinct toxic and clean texts have each word; all of them have the empty word."""
    distinct = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    found = F.array_union(F.array(F.lit("")), F.split(F.lower("text"), r"[^\p{L}]+"))
    words = distinct.select(F.explode(found).alias("word"), "toxic")
    return checkpoint(words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))


def _telling(texts: dict[int, int]) -> Column:
    """Whether a stem's ``toxic`` and ``clean`` texts show that it is a sign of toxicity.

    The chance of so many toxic texts is bounded by Chernoff's inequality.
    """
    toxic, clean, share = F.col("toxic"), F.col("clean"), (texts[1] + 1) / (texts[0] + texts[1] + 2)
    both = toxic + clean
    surprise = toxic * F.log(toxic / both / share) + F.when(clean > 0, clean * F.log(clean / both / (1 - share))).otherwise(0.0)
    often = (toxic + 0.5) * (texts[0] + 1) >= LEAST_RATIO * (clean + 0.5) * (texts[1] + 1)
    return (toxic >= LEAST_TEXTS) & often & (surprise >= -math.log(CHANCE))


def _beginnings(column: str, shortest: Column, longest: Column) -> Column:
    """The beginnings of a column's strings, by length; none where ``longest`` is below ``shortest``."""
    sizes = F.when(longest >= shortest, F.sequence(shortest, longest))
    return F.explode(F.transform(sizes, lambda n: F.left(column, n)))


def _stems(counts: DataFrame, texts: dict[int, int]) -> dict[str, float]:
    """Learned stems and their weights, from the ``counts`` (word, toxic, clean) of texts."""
    # Beginnings of short words would begin too many others; these words count with their end.
    counts = counts.filter("word != ''").withColumn("word", F.when(F.length("word") < SHORTEST_STEM, F.concat("word", F.lit(_END))).otherwise(F.col("word")))
    longest = F.least(F.length("word"), F.lit(LONGEST_STEM))
    begun = _beginnings("word", F.least(longest, F.lit(SHORTEST_STEM)), longest).alias("stem")
    toxic = counts.filter("toxic > 0").select(begun, "toxic").groupBy("stem").agg(F.sum("toxic").alias("toxic"))
    toxic = checkpoint(toxic.filter(F.col("toxic") >= _GOES_ON * LEAST_TEXTS))
    # Most words are only in clean texts; what they begin with matters where toxic texts have it too.
    asked = broadcast_if_small(toxic.select("stem"), toxic.count())
    clean = counts.filter("clean > 0").select(begun, "clean").join(asked, "stem", "left_semi").groupBy("stem").agg(F.sum("clean").alias("clean"))
    totals = checkpoint(toxic.join(clean, "stem", "left").select("stem", "toxic", F.coalesce("clean", F.lit(0)).alias("clean")))
    shorter = F.left("stem", F.length("stem") - 1).alias("stem")
    longer = totals.groupBy(shorter).agg(F.max("toxic").alias("longer"))
    whole = F.coalesce("longer", F.lit(0)) < _GOES_ON * F.col("toxic")
    strong = checkpoint(totals.filter(_telling(texts)).join(longer, "stem", "left").filter(whole).drop("longer"))
    begins = strong.select(F.col("stem").alias("whole"), _beginnings("stem", F.lit(SHORTEST_STEM), F.length("stem") - 1).alias("stem"))
    covered = begins.join(strong, "stem", "left_semi").select(F.col("whole").alias("stem"))
    kept = strong.join(covered, "stem", "left_anti").collect()
    return {r["stem"]: _ratio(r["toxic"], r["clean"], texts) for r in kept}


def _misspelled(counts: DataFrame, plain: dict[str, float], texts: dict[int, int]) -> dict[str, float]:
    """Weights of the stems' misspelled forms; forms too rare to judge get part of the plain weight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = FuzzyLexicon(sorted(plain)).match
        for batch in batches:
            found = [match(w) for w in batch.column(0).to_pylist()]
            stems = pa.array([f[1] if f and f[0] else None for f in found], pa.string())
            columns = [stems, *batch.columns[1:]]
            yield pa.RecordBatch.from_arrays(columns, names=["stem", "toxic", "clean"]).filter(stems.is_valid())

    matched = counts.select("word", "toxic", "clean").mapInArrow(run, "stem string, toxic long, clean long").groupBy("stem")
    seen = {r["stem"]: r for r in matched.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect()}
    return {
        stem: max(0.0, _ratio(seen[stem]["toxic"], seen[stem]["clean"], texts))
        if stem in seen and seen[stem]["toxic"] + seen[stem]["clean"] >= LEAST_TEXTS
        else PER_EDIT * weight
        for stem, weight in plain.items()
    }


def learn(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from the labelled ``docs`` (text, toxic); about ``sample`` of them fit the probability.

    Where ``docs`` is itself a sample, its column ``weight`` says how many documents each row stands for.
    """
    weight = F.col("weight") if "weight" in docs.columns else F.lit(1.0)
    labelled = docs.filter("toxic IS NOT NULL AND text IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic"), weight.alias("weight"))
    counts = _word_counts(labelled)
    every = counts.filter("word = ''").first()
    texts = {1: every["toxic"], 0: every["clean"]} if every else {1: 0, 0: 0}
    plain = dict.fromkeys(TERMS, ASSUMED_WEIGHT) | _stems(counts, texts)
    model = ToxicityModel(plain, _misspelled(counts, plain, texts))
    drawn = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(max(sum(texts.values()), 1))) < sample)
    once = drawn.groupBy("text").agg(F.max("toxic").alias("toxic"), F.max("weight").alias("weight"))
    rows = _with_evidence(once, model).toPandas()
    features = np.column_stack(_features(rows["evidence"], rows["density"], np.log1p, np.sqrt, np.minimum))
    model.coefficients = fit_logistic(features, rows["toxic"].to_numpy(), rows["weight"].to_numpy(), _COEFFICIENTS)
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without its text, with evidence, density and score, the probability that a text is toxic."""
    features = _features(F.col("evidence"), F.col("density"), F.log1p, F.sqrt, lambda a, b: F.least(a, F.lit(b)))
    intercept, *slopes = model.coefficients.tolist()
    total = sum((c * f for c, f in zip(slopes, features, strict=True)), F.lit(intercept))
    return _with_evidence(docs, model).withColumn("score", 1 / (1 + F.exp(-total)))
