"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, input_dir)`` and works on what the stage
before it kept; :func:`run` writes each result to the shared folder and reads
it again, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm import exact_duplicates, language, near_duplicates, packing, toxicity
from reviewmart.llm.labels import labelled_sample
from reviewmart.llm.queries import END_ID, WORD_TOKENIZER, tokenizer_file, with_digests
from reviewmart.session import shared_dir

# A document goes when it is toxic with at least this probability.
TOXIC = 0.5
# A document goes when no language has at least this share of its letters.
LEAST_LANGUAGE_SHARE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that are probably toxic, by a model learned from ``labels``."""
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    model = toxicity.learn(labelled_sample(docs, labels, "toxic", toxicity.LABELLED_DOCUMENTS))
    return _kept(docs, lambda rows: toxicity.score(rows, model).filter(F.col("score") < TOXIC))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language."""
    model = language.learn(docs)
    return _kept(docs, lambda rows: language.identify(rows, model).filter(F.col("score") >= LEAST_LANGUAGE_SHARE))


def _kept(docs: DataFrame, keep) -> DataFrame:
    """``docs`` less the rows that ``keep`` drops, which sees each row whole beside its text."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return keep(rows).select("row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Pack the documents into training sequences: the token ids of each piece, with their digests."""
    return with_digests(packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER), END_ID))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the pieces of the packed sequences with their token ids."""
    root = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}_{name}"
        stage(spark, docs, input_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
