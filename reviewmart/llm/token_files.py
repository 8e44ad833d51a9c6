"""Token-id output: shards of whole documents, each one wavelet matrix.

Documents are range-partitioned and sorted by id, encoded, and written as a
table with one row per shard: the shard's file content and the ids and lengths
of its documents. Spark's own writer commits it, so lost tasks leave no
half-written shard, and any store that Spark reaches can hold it.

NULL text counts as empty: such a document has its end id only. Rows without
an id come first; rows that repeat an id are all written, in no fixed order
between them. An empty table gives no shards. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .wavelet import WaveletMatrix
from .word_ids import WordIds

# A shard is closed by the document that brings it to this many tokens.
SHARD_TOKENS = 1 << 20
_SHARDS = "part int, shard int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, content binary"
_DOCUMENTS = "part int, doc_id long, start long, ids binary"
# Rows handed to a Python task at a time, by which its memory is bounded.
_SLICE = 64


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write ``docs`` (doc_id, text) to a new folder ``path`` as token shards in ascending doc_id order."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordIds(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        bits = max(encoder.tokenizer.get_vocab_size(), end_id + 1).bit_length()
        part, shard, start, held, ids, doc_ids = TaskContext.get().partitionId(), 0, 0, 0, [], []

        def closed() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"), bits)
            lengths = [len(x) // 4 for x in ids]
            row = {"part": part, "shard": shard, "start": start, "n_tokens": held, "doc_ids": doc_ids, "doc_tokens": lengths, "content": matrix.to_bytes()}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_SHARDS)

        for batch in batches:
            for i in range(0, batch.num_rows, _SLICE):
                some = batch.slice(i, _SLICE)
                for doc_id, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist(), strict=True):
                    ids.append(encoder(text) + end)
                    doc_ids.append(doc_id)
                    held += len(ids[-1]) // 4
                    if held >= shard_tokens:
                        yield closed()
                        shard, start, held, ids, doc_ids = shard + 1, start + held, 0, [], []
        if ids:
            yield closed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _SHARDS).write.option("compression", "zstd").parquet(path)


_ARROW_SHARDS = pa.schema(
    {
        "part": pa.int32(),
        "shard": pa.int32(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "content": pa.binary(),
    }
)


def _part_starts(shards: DataFrame) -> DataFrame:
    """(part, part_start): tokens in all earlier parts; one row per written partition."""
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the shards below ``path``.

    ``start`` counts the ids of all documents before it and ``ids`` are
    little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, doc_ids, lengths, content = (c[row].as_py() for c in batch.columns)
                ids = memoryview(WaveletMatrix.from_bytes(content).values().tobytes())
                ends = np.cumsum(lengths)
                begins = ends - lengths
                for i in range(0, len(doc_ids), _SLICE):
                    some = slice(i, i + _SLICE)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([part] * len(doc_ids[some]), pa.int32()),
                            pa.array(doc_ids[some], pa.int64()),
                            pa.array(begins[some] + start, pa.int64()),
                            pa.array([ids[4 * a : 4 * b].tobytes() for a, b in zip(begins[some], ends[some], strict=True)], pa.binary()),
                        ],
                        names=["part", "doc_id", "start", "ids"],
                    )

    shards = spark.read.parquet(path)
    read = shards.select("part", "start", "doc_ids", "doc_tokens", "content").mapInArrow(decode, _DOCUMENTS)
    return read.join(F.broadcast(_part_starts(shards)), "part").select(
        "doc_id", (F.col("part_start") + F.col("start")).alias("start"), "ids"
    )


def occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(position): where ``token`` stands in the written sequence, found without unpacking the shards."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, content = (c[row].as_py() for c in batch.columns)
                matrix = WaveletMatrix.from_bytes(content)
                found = [start + matrix.locate(token, k) for k in range(matrix.count(token))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(found), pa.int32()), pa.array(found, pa.int64())], names=["part", "at"]
                )

    shards = spark.read.parquet(path)
    found = shards.select("part", "start", "content").mapInArrow(find, "part int, at long")
    return found.join(F.broadcast(_part_starts(shards)), "part").select((F.col("part_start") + F.col("at")).alias("position"))
