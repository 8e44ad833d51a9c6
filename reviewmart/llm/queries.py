"""Corpus jobs over whole tables, one function of ``(spark, input_dir)`` each.

``input_dir`` holds the tables ``documents`` (doc_id, text, lang, ...),
``labels`` (doc_id, quality, toxic) and ``benchmark`` (text) as Parquet. Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from . import (
    byte_bpe,
    exact_duplicates,
    importance,
    language,
    near_duplicates,
    packing,
    quality,
    quality_classifier,
    token_counts,
    token_files,
    toxicity,
)
from .labels import labelled_sample

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
UNIGRAM_PIECES = "piece_bpe_32k.model"
# Ends each document in token files and packed sequences.
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def token_counts_by_document(spark: SparkSession, input_dir: str) -> DataFrame:
    """Words and unigram-model tokens of each document."""
    return token_counts.count_tokens(_documents(spark, input_dir), tokenizer_file(UNIGRAM_PIECES))


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return quality.judge(_documents(spark, input_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good"
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return piece_digests(packing.pack_documents(_documents(spark, input_dir), tokenizer_file(WORD_TOKENIZER), END_ID))


def with_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the length and checksum of their ids beside the ids."""
    return pieces.withColumns({"length": (F.octet_length("ids") / 4).cast("long"), "ids_crc32": F.crc32("ids")})


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the length and checksum of their ids in place of the ids."""
    return with_digests(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def token_file_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each document's place and ids in the token files written from all documents."""
    path = f"{shared_dir(spark)}/token_files-{uuid.uuid4().hex}"
    token_files.write_token_files(_documents(spark, input_dir), tokenizer_file(WORD_TOKENIZER), END_ID, path)
    return token_files.read_documents(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids, their character offsets and the text they decode to."""
    ranks = tokenizer_file(BYTE_RANKS)
    encoded = byte_bpe.encode_documents(_documents(spark, input_dir), ranks, offsets=True)
    spans = encoded.select("doc_id", "ids", F.xxhash64("starts", "ends").alias("offsets_hash"), F.array_max("ends").alias("n_chars"))
    decoded = byte_bpe.decode_documents(spans, ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
        F.coalesce("n_chars", F.lit(0)).alias("n_chars"),
        "offsets_hash",
    )


def duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return exact_duplicates.find_duplicates(_documents(spark, input_dir))


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each document, the group of near-duplicates it belongs to."""
    return near_duplicates.find_groups(_documents(spark, input_dir), shingle_words=2)


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from the labelled ones that are not held out."""
    docs, labels = _documents(spark, input_dir), spark.read.parquet(f"{input_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.learn(labelled_sample(docs, labels.filter(~held_out), "toxic", toxicity.LABELLED_DOCUMENTS))
    scored = toxicity.score(docs.withColumn("held_out", held_out).select("doc_id", "text", "held_out"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, input_dir: str) -> DataFrame:
    """Main language of each document, learned from the labelled ones that are not held out."""
    docs = _documents(spark, input_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn(docs.filter(~held_out))
    found = language.identify(docs.withColumn("held_out", held_out).select("doc_id", "text", "held_out"), model)
    return found.select("doc_id", "held_out", F.col("lang").alias("lang_pred"), "score")


def resampled_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """The tenth of the documents whose words resemble the benchmark's, and every document's weight."""
    return importance.resample(_documents(spark, input_dir), spark.read.parquet(f"{input_dir}/benchmark.parquet")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def document_quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones that are not held out."""
    docs, labels = _documents(spark, input_dir), spark.read.parquet(f"{input_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_classifier.learn(labelled_sample(docs, labels.filter(~held_out), "quality", quality_classifier.LABELLED_DOCUMENTS))
    scored = quality_classifier.score(docs.withColumn("held_out", held_out).select("doc_id", "text", "held_out"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
