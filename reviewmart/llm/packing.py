"""Packing documents into training sequences without changing their order.

Each task lays its documents' tokens end to end and chooses where to cut by
dynamic programming: the least sum, over all windows, of padding plus a
penalty for what the cut breaks -- nothing at a document's end, little at a
sentence's end, more inside a sentence. A monotone queue holds the best
earlier cuts that a window still reaches, so the work is linear.

Every token lies in exactly one piece. NULL text counts as empty, which
leaves the end id alone. An empty table gives no pieces; repeated rows are
packed each for itself; other columns are ignored.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .word_ids import WordIds

SENTENCE_PENALTY = 2.0
BROKEN_SENTENCE_PENALTY = 24.0
# Longest stretch without a place to cut.
_STRIDE = 64
# Windows planned at once, by which a task's memory is bounded.
_HORIZON = 128
_PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


def cuts(positions: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Indices of the chosen ``positions``, the last one included.

    ``positions`` ascend from above 0 in steps of at most ``window``; the
    choice minimises padding to ``window`` plus the penalties of the cuts.
    """
    at, cost, back = [0, *positions.tolist()], [0.0], [0]
    queue = deque([(0.0, 0)])
    for j, (x, penalty) in enumerate(zip(at[1:], penalties.tolist(), strict=True), 1):
        while at[queue[0][1]] < x - window:
            queue.popleft()
        best, i = queue[0]
        cost.append(best + window - x + penalty)
        back.append(i)
        key = cost[j] + x
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    chosen, j = [], len(positions)
    while j:
        chosen.append(j - 1)
        j = back[j]
    return chosen[::-1]


def powers_of_two(length: int) -> list[int]:
    """Descending powers of two that sum to ``length``."""
    return [1 << k for k in reversed(range(length.bit_length())) if length >> k & 1]


class _Packer:
    """The tokens that a task holds and the sequences it has filled."""

    def __init__(self, window: int, ends: np.ndarray, first_sequence: int):
        self.window, self.ends, self.sequence = window, ends, first_sequence
        self.held: list[tuple[int | None, int, int, memoryview]] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.held.append((doc_id, 0, len(ids) // 4, memoryview(ids)))
        self.tokens += len(ids) // 4

    def _candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Places to cut and their penalties."""
        document_ends = np.cumsum([len(ids) // 4 for *_, ids in self.held])
        closes = self.ends[np.frombuffer(b"".join(ids for *_, ids in self.held), "<u4")]
        natural = np.union1d(np.flatnonzero(closes) + 1, document_ends)
        gaps = np.diff(natural, prepend=0)
        stride = min(_STRIDE, self.window)
        wide = np.flatnonzero(gaps > stride)
        inside = [np.arange(natural[i] - gaps[i] + stride, natural[i], stride) for i in wide]
        places = np.union1d(natural, np.concatenate(inside)) if inside else natural
        penalties = np.where(np.isin(places, natural, assume_unique=True), SENTENCE_PENALTY, BROKEN_SENTENCE_PENALTY)
        penalties[np.isin(places, document_ends)] = 0.0
        return places, penalties

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces of the planned windows; what the last one would hold waits unless ``last``.

        The remainder at the very end goes to sequences of powers of two, which need no padding.
        """
        if not self.held:
            return
        places, penalties = self._candidates()
        sizes = np.diff(places[cuts(places, penalties, self.window)], prepend=0).tolist()
        if last:
            sizes[-1:] = powers_of_two(sizes[-1])
        else:
            sizes.pop()
        k = 0
        for size in sizes:
            offset = 0
            while offset < size:
                doc_id, start, total, ids = self.held[k]
                taken = min(size - offset, len(ids) // 4)
                yield doc_id, start, total, self.sequence, offset, ids[: 4 * taken].tobytes()
                offset += taken
                if 4 * taken == len(ids):
                    k += 1
                else:
                    self.held[k] = (doc_id, start + taken, total, ids[4 * taken :])
            self.sequence += 1
        self.held = self.held[k:]
        self.tokens = sum(len(ids) // 4 for *_, ids in self.held)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) in sequences of at most ``window`` tokens.

    Columns: doc_id, start (the document's tokens before the piece),
    doc_tokens, sequence_id, offset (the piece's place in its sequence) and
    ids (little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordIds(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        ends = encoder.sentence_ends()
        packer = _Packer(window, np.pad(ends, (0, max(0, end_id + 1 - len(ends)))), TaskContext.get().partitionId() << 33)
        for batch in batches:
            for i in range(0, batch.num_rows, _STRIDE):
                some = batch.slice(i, _STRIDE)
                for doc_id, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist(), strict=True):
                    packer.add(doc_id, encoder(text) + end)
                    if packer.tokens >= window * _HORIZON:
                        yield from _batches(packer.pack(last=False))
        yield from _batches(packer.pack(last=True))

    return docs.select("doc_id", "text").mapInArrow(run, _PIECES)


def _batches(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    columns = list(zip(*pieces, strict=True))
    if columns:
        names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]
        types = [pa.int64()] * 5 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
