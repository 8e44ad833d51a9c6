"""Exact duplicates by progressive refinement, in DataFrame expressions throughout.

Texts are compared without white space. Rows are grouped by length, the rows
of groups with more than one by a hash of the text's beginning, and only what
is still together by the digest of the whole text. Of equal texts the row with
the most characters stays, then the one with the smallest id.

NULL text counts as empty, and all empty texts are equal. A row without an id
counts as larger than any id. Rows that repeat both id and text are copies
like any others: one of them stays. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_groups
from ..session import checkpoint

_SPACE = r"[\x20\x09-\x0D]+"
_HEAD = 64
_ENTRY = ["text_sha256", "doc_id", "n_chars"]


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with its length, head hash and digest, each computed only where it is asked for."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("__text", F.regexp_replace(text, _SPACE, "")).withColumns(
        {
            "n_chars": F.length(text).cast("long"),
            "length": F.octet_length("__text"),
            "head": F.xxhash64(F.left("__text", F.lit(_HEAD))),
            "text_sha256": F.sha2("__text", 256),
        }
    )


def _entries(docs: DataFrame) -> DataFrame:
    """Distinct (digest, id, characters) with ``n``, how many rows have them, and what refines the groups."""
    rows = _keyed(docs).select("length", "head", *_ENTRY)
    return checkpoint(rows.groupBy("length", "head", *_ENTRY).agg(F.count("*").alias("n")))


def _copies(entries: DataFrame) -> DataFrame:
    """For each text that several rows have: its digest, the row that stays and the number of rows."""
    together = entries
    for keys in (["length"], ["length", "head"]):
        shared = checkpoint(together.groupBy(*keys).agg(F.sum("n").alias("rows")).filter("rows > 1"))
        together = join_groups(together, shared, keys, "rows").filter("rows IS NOT NULL").drop("rows")
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"))
    first = F.min_by(F.struct("doc_id", "n_chars"), order)
    grouped = together.groupBy("text_sha256").agg(first.alias("first"), F.sum("n").alias("group_size"))
    return checkpoint(grouped.filter("group_size > 1"))


def _decided(docs: DataFrame) -> DataFrame:
    entries = _entries(docs)
    joined = join_groups(entries, _copies(entries), "text_sha256", "group_size")
    alone = F.col("group_size").isNull()
    stays = alone | (F.struct("doc_id", "n_chars").eqNullSafe(F.col("first")))
    return joined.select(
        *_ENTRY,
        "n",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        stays.alias("stays"),
    )


def find_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept and text_sha256."""
    copy = F.explode(F.sequence(F.lit(1), F.col("n")))
    return _decided(docs).select("*", copy.alias("copy")).select(
        "doc_id", "keep_id", "group_size", (F.col("stays") & (F.col("copy") == 1)).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all its columns as they were.

    Only rows whose length and beginning other rows share are hashed in full;
    a row alone in its length is alone with its beginning too, so one pass
    finds both. A task passes on one row of each text, however many copies.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    sizes = _keyed(rows).groupBy("length", "head").agg(F.count("*").alias("rows"))
    shared = checkpoint(sizes.filter("rows > 1"))
    joined = join_groups(_keyed(rows).select("row", "length", "head"), shared, ["length", "head"], "rows")
    text, doc_id = F.coalesce("row.text", F.lit("")), F.col("row.doc_id")
    digest = F.sha2(F.regexp_replace(text, _SPACE, ""), 256)
    order = F.struct(-F.length(text), doc_id.isNull(), doc_id)
    first = joined.filter("rows IS NOT NULL").groupBy(digest).agg(F.min_by("row", order).alias("row"))
    return joined.filter("rows IS NULL").select("row").unionByName(first.select("row")).select("row.*")
