"""Tokenizer-based operators against the tokenizer libraries and plain searches."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reviewmart.llm import byte_bpe, packing, token_counts, token_files
from reviewmart.llm.wavelet import WaveletMatrix
from reviewmart.llm.word_ids import WordIds

# Made up for the tests: odd scripts, spaces, marks and text that looks like control tokens.
ODD = ["", " ", "\n\n", "don't WE'LL", "<|endoftext|> a", "Σς İß Œ é", "漢字 😀\x1c\x85x", "a" * 60, "--- === aaab", "1²½ ªµ×"]
SCHEMA = "doc_id long, text string, ids int, start string"
END = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    letters = "aab  .,'sSéÉßÆ1²漢\t\n\x85 😀<|>-"
    return ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULLs, repeated rows and columns named like the operators' own."""
    texts = [*ODD, None, "A sentence. " * 40, "word " * 700, *random_texts(3, 30)]
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)] + [(3, ODD[3], 7, "x"), (None, "no id", 7, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_word_ids_equal_the_library(library):
    encoder = WordIds(tokenizer_file("word_bpe_49k.json"))
    for text in [*ODD, *random_texts(1, 3000)]:
        assert unpacked(encoder(text)) == library(text), text


def test_byte_ids_equal_tiktoken_and_decode_to_the_text():
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    bpe = byte_bpe.ByteBpe(path)
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rng = random.Random(2)
    runs = [rng.choice("a=-. \n0é!") * rng.randrange(60) + rng.choice("a=- b") * rng.randrange(9) for _ in range(2000)]
    for text in [*ODD, *runs, *random_texts(2, 3000)]:
        ids = bpe.encode(text)
        assert unpacked(ids) == reference.encode_ordinary(text), text
        assert bpe.decode(ids) == text.encode()


def test_offsets_cover_split_characters():
    bpe = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    for text in ["😀 漢字é", "plain text", ""]:
        ids = bpe.encode(text)
        spans = bpe.offsets(ids)
        assert len(spans) == len(ids) // 4
        for (start, end), token in zip(spans, unpacked(ids), strict=True):
            assert bpe.decode(np.array([token], "<u4").tobytes()) in text[start:end].encode()


def test_byte_round_trip_of_a_table(spark, docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path)
    got = sorted((r.doc_id or -1, bytes(r.content)) for r in decoded.collect())
    assert got == sorted((r.doc_id or -1, (r.text or "").encode()) for r in docs.collect())
    assert byte_bpe.encode_documents(docs.limit(0), path, offsets=True).count() == 0
    bpe = byte_bpe.ByteBpe(path)
    for r in byte_bpe.encode_documents(docs, path, offsets=True).collect():
        assert list(zip(r.starts, r.ends)) == list(map(tuple, bpe.offsets(bytes(r.ids)).tolist()))


def test_wavelet_matrix_answers_like_a_list():
    rng = np.random.default_rng(5)
    for n, top in ((0, 5), (1, 1), (511, 3), (512, 9), (5000, 40_000), (3000, 70_000)):
        values = np.minimum(rng.geometric(0.01, n) * 7, top - 1)
        matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values, int(top).bit_length()).to_bytes())
        assert matrix.values().tolist() == values.tolist()
        for i in range(0, n, 97):
            value = int(values[i])
            places = np.flatnonzero(values == value)
            assert matrix.access(i) == value
            assert matrix.count(value) == len(places)
            assert matrix.count(value, i) == (places < i).sum()
            assert [matrix.locate(value, k) for k in (0, len(places) - 1)] == [places[0], places[-1]]
        assert matrix.count(top + 10**6) == 0


def test_token_files_give_back_every_document(spark, docs, library, scratch):
    path = f"{scratch}/tokens"
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), END, path, shard_tokens=200)
    got = token_files.read_documents(spark, path).orderBy("start").collect()
    assert len(got) == docs.count()
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: -1 if i is None else i)
    texts = {r.doc_id: r.text for r in docs.collect()}
    sequence: list[int] = []
    for row in got:
        assert row.start == len(sequence)
        assert unpacked(row.ids) == [*library(texts[row.doc_id]), END]
        sequence += unpacked(row.ids)
    token = library("sentence")[0]
    found = sorted(r.position for r in token_files.occurrences(spark, path, token).collect())
    assert found == [i for i, t in enumerate(sequence) if t == token]


def test_token_files_of_an_empty_table(spark, docs, scratch):
    path = f"{scratch}/tokens"
    token_files.write_token_files(docs.limit(0), tokenizer_file("word_bpe_49k.json"), END, path)
    assert token_files.read_documents(spark, path).count() == 0


def test_cuts_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(200):
        positions = np.cumsum([rng.randrange(1, 5) for _ in range(rng.randrange(1, 9))])
        penalties = np.array([rng.choice([0.0, 1.0, 3.0]) for _ in positions])

        def cost(chosen, positions=positions, penalties=penalties):
            sizes = np.diff(positions[list(chosen)], prepend=0)
            return np.inf if sizes.max() > 8 else (8 - sizes).sum() + penalties[list(chosen)].sum()

        last = len(positions) - 1
        every = (([*some, last]) for n in range(last + 1) for some in itertools.combinations(range(last), n))
        assert cost(packing.cuts(positions, penalties, 8)) == min(map(cost, every))


def test_packed_pieces_hold_each_token_once(docs, library):
    window = 64
    rows = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END, window).collect()
    sequences: dict[int, list] = {}
    documents: dict[tuple, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, unpacked(r.ids)))
        documents.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, unpacked(r.ids)))
    for pieces in sequences.values():
        length = 0
        for offset, ids in sorted(pieces):
            assert offset == length
            length += len(ids)
        assert length <= window
    texts = {r.doc_id: r.text for r in docs.collect()}
    for (doc_id, total), pieces in documents.items():
        times = 2 if doc_id == 3 else 1
        ids = [*library(texts[doc_id]), END]
        assert total == len(ids)
        assert sum(len(p) for _, p in pieces) == times * total
        assert all(p == ids[start : start + len(p)] for start, p in pieces)
    assert packing.pack_documents(docs.limit(0), tokenizer_file("word_bpe_49k.json"), END).count() == 0


def test_packed_corpus_holds_the_token_ids(spark, docs, library):
    rows = corpus_pipeline.pack(spark, docs.filter("doc_id > 3"), "").collect()
    found: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert (r.length, r.ids_crc32) == (len(r.ids) // 4, zlib.crc32(r.ids))
        found.setdefault(r.doc_id, []).extend(unpacked(r.ids))
    assert found == {r.doc_id: [*library(r.text), END] for r in docs.filter("doc_id > 3").collect()}


def test_long_texts_are_packed_without_much_padding(spark, library):
    docs = spark.createDataFrame([(i, "Some words in a row. " * 3000) for i in range(12)], "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END, 256)
    sizes = [r.n for r in pieces.groupBy("sequence_id").agg(F.sum(F.octet_length("ids") / 4).alias("n")).collect()]
    padding = sum(256 - n for n in sizes if n & (n - 1 if n.is_integer() else 1)) if all(isinstance(n, int) for n in sizes) else sum(256 - n for n in sizes)
    assert padding < 0.03 * sum(sizes)


def best_count(word: str, scores: dict[str, float]) -> float:
    """Least token count among the segmentations with the highest score, by trying all."""
    unknown = min(scores.values()) - 1
    found = []
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
        parts = [word[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        if all(p in scores or len(p) == 1 for p in parts):
            widths = [1 if p in scores else len(p.encode()) for p in parts]
            found.append((sum(scores[p] if p in scores else w * unknown for p, w in zip(parts, widths, strict=True)), sum(widths)))
    top = max(score for score, _ in found)
    return {n for score, n in found if abs(score - top) < 1e-9}


def test_trie_counts_equal_trying_every_segmentation():
    scores = token_counts.piece_scores(tokenizer_file("piece_bpe_32k.model"))
    trie = token_counts.UnigramTrie(scores)
    words = ["▁the", "▁thereby", "▁there", "▁", "▁naïve", "▁x漢😀", "▁counting", "▁counts", "▁zqzqz"]
    for word in words:
        assert trie.insert(word) in best_count(word, scores)


def test_token_counts_of_a_table(docs):
    got = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).collect()
    assert len(got) == docs.count()
    assert {r.n_tokens for r in got if r.doc_id in (0, 1, 2, len(ODD))} == {0}
    assert all(r.n_tokens >= r.n_words for r in got)
