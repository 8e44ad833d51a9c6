"""Language identification that labels spans of mixed-language text.

The script of a word leaves only the languages written in it; those are scored
by the word's letter trigrams. A Viterbi path over the words then picks each
word's language, where changing the language costs a penalty, so single odd
words change nothing and longer passages form spans of their own. The text's
language is the one of most of its letters.

The trigram counts come from a bounded sample of labelled documents. NULL text
and text without a letter are ``und`` with score 0, as is every text when no
labelled document was given. Letters of a script that no labelled language uses
count for none, so a text of only such letters has score 0. Repeated rows are labelled each for itself; an
empty table gives an empty one; other columns pass through.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .word_ids import REMEMBERED_WORDS, Remembered

# Labelled documents of each language, about, that the trigrams are counted on.
SAMPLE_DOCUMENTS = 1000
SWITCH_PENALTY = 25.0
UNDETERMINED = "und"
# Where blocks of letters begin in Unicode, and their scripts.
SCRIPTS = [
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"),
    (0x0B80, "Tamil"),
    (0x0C00, "Telugu"),
    (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"),
    (0x0E00, "Thai"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x3040, "Kana"),
    (0x3400, "Han"),
    (0xAC00, "Hangul"),
]
_STARTS = [start for start, _ in SCRIPTS]
_WORDS = re.compile(r"[^\W\d_]+")
_BUCKETS = 1 << 16
# A language is a candidate for a script with at least this share of its words.
_SCRIPT_SHARE = 0.01
_EXCLUDED = -1e3
# The score, in every language, of a word in a script that none of them uses. Other words score 0 at most.
_FOREIGN = 1.0


def script(word: str) -> str:
    return SCRIPTS[bisect_right(_STARTS, ord(word[0])) - 1][1]


def trigrams(word: str) -> list[int]:
    """Buckets of the word's letter trigrams, its edges included."""
    padded = f" {word} "
    return [zlib.crc32(padded[i : i + 3].encode()) % _BUCKETS for i in range(len(padded) - 2)]


@dataclass
class LanguageModel:
    """Trigram log-probabilities by bucket and language, and the languages of each script."""

    languages: list[str]
    weights: np.ndarray
    scripts: dict[str, np.ndarray]

    def score(self, word: str) -> bytes:
        """The word's score in each language."""
        candidates = self.scripts.get(script(word))
        if candidates is None:
            return np.full(len(self.languages), _FOREIGN, "<f4").tobytes()
        scores = self.weights[trigrams(word)].sum(axis=0)
        return np.where(candidates, scores - scores[candidates].max(), _EXCLUDED).astype("<f4").tobytes()


def learn(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Count trigrams on about ``sample`` of the labelled ``docs`` (text, lang) of each language."""
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((_BUCKETS, 0)), {})
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, sample / n).otherwise(share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            words: Counter = Counter()
            for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words.update((lang, w) for w in _WORDS.findall(text.lower()))
            for (lang, word), n in words.items():
                found[lang, script(word), -1] += n
                for bucket in trigrams(word):
                    found[lang, "", bucket] += n
        columns = [*zip(*found, strict=True), found.values()] if found else [[]] * 4
        types = [pa.string(), pa.string(), pa.int32(), pa.int64()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, names=["lang", "script", "bucket", "n"])

    found = labelled.filter(draw < share).select("text", "lang").mapInArrow(count, "lang string, script string, bucket int, n long")
    rows = found.groupBy("lang", "script", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pylist()
    languages = sorted(counts)
    place = {lang: i for i, lang in enumerate(languages)}
    weights = np.full((_BUCKETS, len(languages)), 0.5)
    scripts = {row["script"]: np.zeros(len(languages)) for row in rows if row["bucket"] < 0}
    for row in rows:
        table = scripts[row["script"]] if row["bucket"] < 0 else weights[row["bucket"]]
        table[place[row["lang"]]] += row["n"]
    words = np.maximum(sum(scripts.values(), np.zeros(len(languages))), 1)
    candidates = {name: n / words >= _SCRIPT_SHARE for name, n in scripts.items()}
    return LanguageModel(
        languages, np.log(weights / weights.sum(axis=0)), {name: c for name, c in candidates.items() if c.any()}
    )


def label_words(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path; ``scores`` has a row for each word.

    A path that stays with the overall best language is best when no passage
    gains more than half the penalty by leaving it, since two passages may share
    one switch; only other texts need the full search.
    """
    best = int(scores.sum(axis=0).argmax())
    gains = np.cumsum(scores - scores[:, [best]], axis=0, dtype=np.float64)
    lowest = np.minimum(np.minimum.accumulate(gains, axis=0), 0)
    if (gains - lowest).max() <= penalty / 2:
        return np.full(len(scores), best)
    total, back = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        top = max(range(len(total)), key=total.__getitem__)
        switched = total[top] - penalty
        back.append([top if switched > t else i for i, t in enumerate(total)])
        total = [max(t, switched) + s for t, s in zip(total, row, strict=True)]
    path, state = np.empty(len(scores), dtype=np.int64), max(range(len(total)), key=total.__getitem__)
    for i in reversed(range(len(back))):
        path[i] = state
        state = back[i][state]
    return path


def identify(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` without its text, with lang, score (the share of letters in it) and spans (language and words of each)."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in ("text", "lang", "score", "spans")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        known = Remembered(model.score)
        for batch in batches:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            found = [_identified(text, model, known, penalty) for text in batch.column(len(others)).to_pylist()]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), _SPANS))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*others, "lang", "score", "spans"])

    kept = docs.select(*others, "text")
    span = T.StructType().add("lang", "string").add("words", "integer")
    schema = kept.select(*others).schema.add("lang", "string").add("score", "double").add("spans", T.ArrayType(span))
    return kept.mapInArrow(run, schema)


_SPANS = pa.list_(pa.struct({"lang": pa.string(), "words": pa.int32()}))


def _identified(text: str | None, model: LanguageModel, known: Remembered, penalty: float) -> tuple:
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, []
    words = _WORDS.findall(text.lower())
    scores = np.frombuffer(b"".join([known[w] for w in words]), "<f4").reshape(len(words), -1)
    path = label_words(scores, penalty)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.bincount(path, weights=lengths * (scores[:, 0] < _FOREIGN), minlength=len(model.languages))
    top = int(letters.argmax())
    starts = np.flatnonzero(np.diff(path, prepend=-1))
    sizes = np.diff(starts, append=len(path)).tolist()
    spans = [{"lang": model.languages[path[s]], "words": n} for s, n in zip(starts, sizes, strict=True)]
    return model.languages[top], float(letters[top] / lengths.sum()), spans
