"""Column functions for review text: symbol padding, tokens, words and the positive flag.

Two views of a text are used:

* *tokens* -- the lower-cased pieces produced by padding every character that
  is not an ASCII letter, digit or space with spaces and splitting at each
  single white-space character. Empty pieces inside the text are kept.
* *words* -- maximal runs of ASCII letters and digits, lower-cased.

A word of the positive list appears among a text's tokens exactly when it
appears among its words, so the positive flag is computed with one regular
expression on the JVM rather than by materialising token arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words whose presence marks a review as positive. The misspelling is part of the rule.
DEFAULT_POSITIVE_WORDS = ("good", "great", "excelent")
DEFAULT_STOP_WORDS: tuple[str, ...] = ()

# The single white-space characters tokens are split at: space, tab, line feed,
# vertical tab, form feed, carriage return.
_WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
_WORD_CHARS = "A-Za-z0-9"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_symbols(text: Column | str) -> Column:
    """Surround each character that is not an ASCII letter, digit or space with one space each side."""
    return F.regexp_replace(_col(text), f"([^{_WORD_CHARS} ])", " $1 ")


def tokenize(text: Column | str) -> Column:
    """Lower-case and split at every single white-space character.

    Empty pieces at the end are dropped, others are kept as ''. A text made only
    of white space gives an empty array, the empty text gives [''], NULL stays NULL.
    """
    c = _col(text)
    stripped = F.regexp_replace(F.lower(c), f"{_WHITESPACE_CLASS}+$", "")
    pieces = F.split(stripped, _WHITESPACE_CLASS, -1)
    return (
        F.when(c.isNull(), F.lit(None))
        .when((F.length(c) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
        .otherwise(pieces)
    )


def distinct_tokens(tokens: Column | str) -> Column:
    """Remove repeated tokens, keeping first occurrences in order."""
    return F.array_distinct(_col(tokens))


def literal_array(words: Iterable[str]) -> Column:
    """A constant array<string> column of the given words."""
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Drop tokens equal to a stop word, ignoring case; repeats of other tokens stay."""
    stops = sorted({w.lower() for w in stop_words})
    if not stops:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(stops))


def lexicon_match(tokens: Column | str, lexicon: Column) -> Column:
    """True when the two arrays share an element."""
    return F.arrays_overlap(_col(tokens), lexicon)


def review_tokens(text: Column | str, stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> Column:
    """The distinct token list the positive test runs on."""
    return remove_stop_words(distinct_tokens(tokenize(pad_symbols(text))), stop_words)


def effective_positive_words(
    positive_words: Iterable[str] = DEFAULT_POSITIVE_WORDS,
    stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
) -> list[str]:
    """Lower-cased positive words that can match: whole ASCII words that are not stop words."""
    stops = {w.lower() for w in stop_words}
    out = []
    for w in positive_words:
        lw = w.lower()
        if re.fullmatch(f"[{_WORD_CHARS}]+", lw) and lw not in stops and lw not in out:
            out.append(lw)
    return out


def word_pattern(words: Iterable[str]) -> str:
    """Regex matching any of ``words`` as a whole ASCII word, ignoring ASCII case."""
    alternatives = "|".join(re.escape(w) for w in words)
    return f"(?i)(?<![{_WORD_CHARS}])(?:{alternatives})(?![{_WORD_CHARS}])"


def positive_flag(
    text: Column | str,
    positive_words: Iterable[str] = DEFAULT_POSITIVE_WORDS,
    stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
) -> Column:
    """1 when the text holds a positive word as a whole word, else 0 (also for NULL)."""
    words = effective_positive_words(positive_words, stop_words)
    if not words:
        return F.lit(0)
    return F.when(_col(text).rlike(word_pattern(words)), F.lit(1)).otherwise(F.lit(0))


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters only; every other character is left as it is."""
    return F.translate(_col(text), _UPPER, _LOWER)


def words(text: Column | str) -> Column:
    """Maximal runs of ASCII letters and digits, lower-cased (ASCII only); NULL for NULL."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(f"[{_WORD_CHARS}]+"), 0)


def boolean_flag(c: Column | str) -> Column:
    """True gives 1; false or NULL give 0."""
    return F.coalesce(_col(c).cast("int"), F.lit(0))
