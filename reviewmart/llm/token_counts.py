"""Token counts of documents under a unigram model, by dynamic programming on a trie.

A word's best segmentation is the path of vocabulary pieces with the highest
sum of log-probabilities. The best score up to a character depends only on
the characters before it, so distinct words go into a trie and each node's
forward score is computed once for all words that share the prefix; the node
where a word ends stores its token count.

A sentencepiece vocabulary lists its pieces from the most to the least
frequent; their probabilities are taken to fall by Zipf's law in that order.
Characters that no piece covers count one token for each of their bytes.

NULL and white-space-only texts have no words and no tokens. Repeated rows are
counted each for itself; an empty table gives an empty one; other columns are
ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

# Nodes that a worker's trie may have before it starts afresh.
TRIE_NODES = 500_000
WORD_START = "▁"
_SLICE = 256
_CODE_POINTS = 0x110000


def piece_scores(path: str) -> dict[str, float]:
    """Log-probability of each ordinary piece of a sentencepiece vocabulary."""
    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(ids) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(ids, 1)}


class UnigramTrie:
    """Token counts of words; nodes are numbers, 0 is the root."""

    def __init__(self, scores: dict[str, float]):
        # Scores of pieces and, without a score of their own, of what pieces end with.
        self._endings = {piece[i:]: -math.inf for piece in scores for i in range(1, len(piece))} | scores
        self._byte_score = min(scores.values()) - 1
        self._clear()

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._best, self._tokens = [0.0], [0]
        self.terminals: dict[str, int] = {}

    def insert(self, word: str) -> int:
        """Add ``word``, store the token count at its last node and return it."""
        if len(self._best) > TRIE_NODES:
            self._clear()
        children, best, tokens, endings = self._children, self._best, self._tokens, self._endings
        node, path = 0, [0]
        for depth, character in enumerate(word, 1):
            edge = node * _CODE_POINTS + ord(character)
            node = children.get(edge)
            if node is None:
                # The new node's forward score and token count follow from those of its ancestors.
                width = 1 if character < "\x80" else len(character.encode())
                score, count = best[path[-1]] + width * self._byte_score, tokens[path[-1]] + width
                for start in range(depth - 1, -1, -1):
                    piece = endings.get(word[start:depth])
                    if piece is None:
                        break
                    before = path[start]
                    if best[before] + piece >= score:
                        score, count = best[before] + piece, tokens[before] + 1
                node = children[edge] = len(best)
                best.append(score)
                tokens.append(count)
            path.append(node)
        self.terminals[word] = tokens[node]
        return tokens[node]


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_words, n_tokens) of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = UnigramTrie(piece_scores(vocabulary))
        for batch in batches:
            for i in range(0, batch.num_rows, _SLICE):
                some = batch.slice(i, _SLICE)
                words = [(text or "").split() for text in some.column(1).to_pylist()]
                counts = {w: trie.terminals.get(WORD_START + w) for w in set().union(*words)}
                counts |= {w: trie.insert(WORD_START + w) for w, n in counts.items() if n is None}
                columns = [
                    some.column(0),
                    pa.array(map(len, words), pa.int64()),
                    pa.array([sum(map(counts.__getitem__, w)) for w in words], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")
