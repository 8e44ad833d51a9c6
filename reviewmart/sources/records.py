"""Records of large CSV files, read in parts although quoted fields may span lines.

Spark reads lines of a file in blocks, but cannot tell whether a block begins
inside a quoted field. The number of quotes before it tells: inner quotes are
doubled, so an odd number means that a field is open. One pass counts them by
block, the next joins lines to records; records that cross blocks are put
together from their parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A record of several lines: outside quoted fields there is no line break.
_FIELD = r'(?:"(?:[^"]|"")*"|[^",\n][^,\n]*|)'
_RECORD = f"^{_FIELD}(?:,{_FIELD})*$"


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of each ``record`` below the header of the comma-separated files at ``path``."""
    file, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    text = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    counted = text.select(file.alias("file"), start.alias("start"), (quotes % 2).alias("odd"))
    blocks = counted.groupBy("file", "start").agg(F.sum("odd").alias("odd")).collect()

    # Each block's number, and the number of the block in which the record open at its start began.
    places: dict[str, tuple[int, int | None]] = {}
    before, begun = None, None
    for number, block in enumerate(sorted(blocks, key=lambda b: (b["file"], b["start"]))):
        begun = begun if block["file"] == before else None
        before = block["file"]
        places[f"{block['start']}:{before}"] = (number, begun)
        if block["odd"]:
            begun = number if (begun is not None) != (block["odd"] % 2 == 1) else None

    lines = text.select(F.concat_ws(":", start, file).alias("block"), "value")
    schema = "record string, begun bigint, place bigint"
    whole = lines.mapInArrow(_joined_lines(places, parts=False), schema).select("record")
    if all(begun is None for _, begun in places.values()):
        return whole
    parts = lines.mapInArrow(_joined_lines(places, parts=True), schema)
    ordered = F.sort_array(F.collect_list(F.struct("place", "record")))
    crossing = parts.groupBy("begun").agg(F.array_join(F.transform(ordered, lambda p: p["record"]), "\n").alias("record"))
    return whole.unionByName(crossing.select(F.rtrim("record", F.lit("\r")).alias("record")))


def _joined_lines(places: dict[str, tuple[int, int | None]], parts: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins each block's lines to records; gives those that lie whole in a block, or else the ``parts`` of others."""

    def rows(texts: pa.Array, begun: int | None = None, place: int | None = None) -> pa.RecordBatch:
        numbers = [pa.array([n] * len(texts), pa.int64()) for n in (begun, place)]
        return pa.RecordBatch.from_arrays([texts.cast(pa.string()), *numbers], names=["record", "begun", "place"])

    def join(lines: list[pa.Array], ends: np.ndarray) -> pa.Array:
        offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, pa.concat_arrays(lines)), "\n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, place, begun, header, held, is_open = None, None, None, False, [], 0

        def rest() -> Iterator[pa.RecordBatch]:
            size = sum(map(len, held))
            if parts and size:
                yield rows(join(held, np.array([size])), place if begun is None else begun, place)

        for batch in batches:
            runs = pc.run_end_encode(batch.column(0))
            at = 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                lines, at = batch.column(1).slice(at, end - at), end
                if name != block:
                    yield from rest()
                    block, held, (place, begun) = name, [], places[name]
                    header, is_open = name.startswith("0:"), int(begun is not None)
                inside = (is_open + np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False))) % 2
                is_open, ends = int(inside[-1]), np.flatnonzero(inside == 0) + 1
                if not len(ends):
                    held.append(lines)
                    continue
                texts = join([*held, lines], ends + sum(map(len, held)))
                held = [lines.slice(ends[-1])]
                if begun is not None:
                    if parts:
                        yield rows(texts.slice(0, 1), begun, place)
                    texts, begun = texts.slice(1), None
                elif header:
                    texts = texts.slice(1)
                header = False
                if not parts:
                    texts = pc.utf8_rtrim(texts, "\r")
                    several = texts.filter(pc.match_substring(texts, "\n"))
                    if not pc.all(pc.match_substring_regex(several, _RECORD), min_count=0).as_py():
                        raise ValueError("a CSV field without quotes around it holds a quote, so records cannot be told apart")
                    yield rows(texts.filter(pc.not_equal(texts, "")))
        yield from rest()

    return run
