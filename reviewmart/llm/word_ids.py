"""Token ids of whole texts by a word-level BPE tokenizer file, each distinct word encoded once.

The tokenizer drops white space and never merges across it, so a text's ids
are its words' ids in a row. Words of printable ASCII and Latin-1 letters are
split and mapped here and merged by the library's model; any other word goes
through the library's whole pipeline.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

# Words whose normal form is plain lower-casing.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
# The tokenizer's own word parts: contractions, letters, single digits, other signs.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
# Distinct words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {b: chr(b) for b in printable}
    rest = (b for b in range(256) if b not in table)
    return table | {b: chr(256 + n) for n, b in enumerate(rest)}


class Remembered(dict):
    """Results of ``function`` by argument, each computed when first asked for."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        value = self[key] = self._function(key)
        return value


class WordIds:
    """Callable giving a text's token ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._characters = byte_characters()
        self._words = Remembered(self._encode)
        self._parts = Remembered(self._encode_part)

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
            self._parts.clear()
        words = self._words
        return b"".join([words[w] for w in text.encode().split()])

    def _encode(self, data: bytes) -> bytes:
        word = data.decode()
        if not _PLAIN.fullmatch(word):
            return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return b"".join([self._parts[part] for part in _PARTS.findall(word.lower())])

    def _encode_part(self, part: str) -> bytes:
        mapped = part if part.isascii() else "".join(self._characters[b] for b in part.encode())
        return _packed([t.id for t in self.tokenizer.model.tokenize(mapped)])

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether its token closes a sentence."""
        vocabulary = self.tokenizer.get_vocab()
        ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        for token, i in vocabulary.items():
            ends[i] = re.fullmatch(r"[^\w]*[.!?][^\w]*</w>", token) is not None
        return ends


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()
