"""Byte-level BPE encoding and decoding by a file of token ranks.

The ranks become a model of the tokenizers library, whose vocabulary writes
each byte as a printable character. Texts are split by the rank file's
pattern and each distinct piece is encoded once. Decoding turns ids back into
bytes, so characters that several tokens share come back whole.

NULL text counts as empty and gives no ids. Repeated rows are encoded each for
itself; an empty table gives an empty one; other columns are ignored.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import models

from .word_ids import REMEMBERED_WORDS, Remembered, byte_characters

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern's \s has it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space with the word after it; no match of the pattern crosses the end of one.
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_SLICE = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are the ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self._characters = byte_characters()
        merges = []
        for token, rank in ranks.items():
            halves = ((token[:i], token[i:]) for i in range(1, len(token)))
            merges += [(rank, ranks[a], ranks[b], a, b) for a, b in halves if a in ranks and b in ranks]
        self._model = models.BPE(
            vocab={self._mapped(token): rank for token, rank in ranks.items()},
            merges=[(self._mapped(a), self._mapped(b)) for *_, a, b in sorted(merges)],
            ignore_merges=True,
        )
        self._bytes = dict(zip(ranks.values(), ranks, strict=True))
        self._pattern = regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{_SPACE}").replace(r"\S", f"[^{_SPACE}]").replace(r"\s", f"[{_SPACE}]"))
        self._words = Remembered(self._encode)

    def _mapped(self, data: bytes) -> str:
        return "".join(map(self._characters.__getitem__, data))

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        words = self._words
        return b"".join([words[w] for w in _WORD.findall(text)])

    def _encode(self, word: str) -> bytes:
        pieces = map(str.encode, self._pattern.findall(word))
        return np.array([t.id for p in pieces for t in self._model.tokenize(self._mapped(p))], dtype="<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The text's bytes in UTF-8."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, ids: bytes) -> np.ndarray:
        """For each token, the first character it touches and the one after its last.

        Tokens that share a character's bytes all have that character in their span.
        """
        pieces = [self._bytes[i] for i in np.frombuffer(ids, "<u4").tolist()]
        if not pieces:
            return np.zeros((0, 2), dtype=np.int64)
        starts_character = (np.frombuffer(b"".join(pieces), np.uint8) & 0xC0) != 0x80
        character = np.cumsum(starts_character) - 1
        ends = np.cumsum([len(p) for p in pieces])
        return np.stack([character[np.r_[0, ends[:-1]]], character[ends - 1] + 1], axis=1)


def encode_documents(docs: DataFrame, ranks: str, offsets: bool = False) -> DataFrame:
    """(doc_id, ids) of ``docs`` (doc_id, text); with ``offsets`` also each token's first and end character."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks)
        for batch in batches:
            for i in range(0, batch.num_rows, _SLICE):
                some = batch.slice(i, _SLICE)
                ids = [bpe.encode(text) for text in some.column(1).to_pylist()]
                columns = {"doc_id": some.column(0), "ids": pa.array(ids, pa.binary())}
                if offsets:
                    spans = [bpe.offsets(x) for x in ids]
                    limits = np.cumsum([0, *map(len, spans)], dtype=np.int32)
                    for name, side in (("starts", 0), ("ends", 1)):
                        columns[name] = pa.ListArray.from_arrays(limits, np.concatenate([s[:, side] for s in spans]))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids binary" + ", starts array<long>, ends array<long>" * offsets
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (ids and any other columns) with ``content``, the bytes that its ids stand for."""
    columns = [c for c in encoded.columns if c not in ("ids", "content")] + ["ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks)
        for batch in batches:
            for i in range(0, batch.num_rows, _SLICE):
                some = batch.slice(i, _SLICE)
                content = pa.array(map(bpe.decode, some.column(len(columns) - 1).to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([*some.columns, content], names=[*columns, "content"])

    kept = encoded.select(*columns)
    return kept.mapInArrow(run, kept.select("*").schema.add("content", "binary"))
