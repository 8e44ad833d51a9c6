"""Near-duplicate documents by circulant MinHash, with exact confirmation.

A document is its set of word shingles. Two permutations make its whole
signature: the first scatters the shingles over a fixed universe, the second,
shifted by one place for each coordinate, ranks them; a coordinate is the
least rank. Documents that agree on all coordinates of a band are candidates,
and every link is confirmed on the full sets.

Documents with equal sets form one class, whose set is handled once. Within a
band's bucket, every class is first compared with one leader only. Where that
leaves several components in a bucket, its classes are compared block by block
inside tasks, which return only what connects them: no candidate is lost, a
large group of copies needs few comparisons, and a large family of texts just
below the threshold makes no rows.

NULL text and text without words have no shingles and link with nothing. Rows
that repeat an id are placed each by its own text. A row without an id counts
as larger than any id. An empty table gives an empty one; columns other than
doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import components
from ..operators.joins import join_groups
from ..session import checkpoint

# Two documents at the least similarity, 0.8, share one of 50 bands of 8 with probability 0.9999.
BANDS, ROWS = 50, 8
_UNIVERSE = 1 << 20
_SEED = 7
_SLICE = 256
# Shingles ranked at once, by which a task's memory is bounded.
_BLOCK = 4096
# Shingles that a block of classes compared in one task may hold; each class counts for some more, which bounds their number.
_CELL_WEIGHT = 1_000_000
_CLASS_WEIGHT = 500
# Numbers in the largest matrix that a comparison builds.
_MATRIX = 1 << 24
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words; A-Z count as lower case.

    A text with fewer words has one shingle, all its words.
    """
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in (text or "").encode().lower().split()], dtype=np.uint64)
    if not len(hashes):
        return hashes
    runs = max(1, len(hashes) - words + 1)
    mixed = np.full(runs, min(words, len(hashes)), dtype=np.uint64)
    for k in range(min(words, len(hashes))):
        mixed = (mixed ^ hashes[k : k + runs]) * _MIX[0]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX[1]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


class CirculantMinHash:
    """Signatures from two permutations of one universe."""

    def __init__(self, coordinates: int):
        rng = np.random.default_rng(_SEED)
        self._scatter = rng.permutation(_UNIVERSE).astype(np.uint32)
        ranks = rng.permutation(_UNIVERSE).astype(np.uint32)
        around = np.concatenate([ranks, ranks[: coordinates - 1]])
        # Row x holds the ranks of place x under every shift.
        self._shifted = np.lib.stride_tricks.sliding_window_view(around, coordinates)

    def signature(self, elements: np.ndarray) -> np.ndarray:
        places = np.unique(self._scatter[elements & np.uint64(_UNIVERSE - 1)])
        blocks = [self._shifted[places[i : i + _BLOCK]].min(axis=0) for i in range(0, len(places), _BLOCK)]
        return np.minimum.reduce(blocks)


def _digest(elements: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(elements.tobytes())


def _signatures(words: int, bands: int, rows: int):
    weights = np.random.default_rng(_SEED + 1).integers(1, 2**63, size=(bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(bands * rows)
        for batch in batches:
            for i in range(0, batch.num_rows, _SLICE):
                some = batch.slice(i, _SLICE)
                sets = [shingles(text, words) for text in some.column(1).to_pylist()]
                keys = [
                    (minhash.signature(s).reshape(bands, rows) * weights).sum(axis=1).view(np.int64) if len(s) else None
                    for s in sets
                ]
                digests = [_digest(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0),
                        some.column(2),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "text_hash", "n_shingles", "class", "bands"],
                )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, _SLICE):
                some = batch.slice(i, _SLICE)
                sets = [shingles(text, words) for text in some.column(0).to_pylist()]
                members = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(map(_digest, sets), pa.binary()), members], names=["class", "members"])

    return run


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sets have at least ``percent`` of their union in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            linked = []
            for i in range(batch.num_rows):
                a, b = (np.asarray(c[i].values) for c in (left, right))
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    with_sets = pairs.join(sets.select(F.col("class").alias("a"), F.col("members").alias("left")), "a").join(
        sets.select(F.col("class").alias("b"), F.col("members").alias("right")), "b"
    )
    return with_sets.select("a", "b", "left", "right").mapInArrow(run, "a binary, b binary")


def _leader_pairs(buckets: DataFrame) -> DataFrame:
    """Each class with the leader it meets in most buckets, of which one comparison may suffice."""
    rank = F.struct(F.xxhash64("class"), F.col("class"))
    leaders = buckets.groupBy("bucket").agg(F.min(rank)["class"].alias("leader"))
    met = buckets.join(leaders, "bucket").filter(F.col("class") != F.col("leader")).groupBy("class", "leader").agg(F.count("*").alias("n"))
    best = met.groupBy("class").agg(F.max(F.struct("n", "leader"))["leader"].alias("leader"))
    return best.select(F.least("class", "leader").alias("a"), F.greatest("class", "leader").alias("b")).distinct()


def _open_cells(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """(class, cell): the cells in which classes meet that share a bucket but no component.

    A small bucket is one cell. A larger one is cut into blocks of bounded
    size, and each two blocks are a cell; blocks of its largest component do
    not meet each other. Of buckets with the same classes, one is enough.
    """
    labelled = checkpoint(buckets.join(labels, "class", "left").withColumn("component", F.coalesce("component", "class")))
    parts = labelled.groupBy("bucket", "component").agg(
        F.count("*").alias("n"),
        F.sum(F.col("n_shingles") + _CLASS_WEIGHT).alias("weight"),
        F.bit_xor(F.xxhash64("class")).alias("mark"),
        F.bit_xor(F.xxhash64(F.lit(1), "class")).alias("other_mark"),
    )
    mixed = parts.groupBy("bucket").agg(
        F.max(F.struct("weight", "component")).alias("largest"),
        F.count("*").alias("parts"),
        F.sum("n").alias("n"),
        F.sum("weight").alias("weight"),
        F.bit_xor("mark").alias("mark"),
        F.bit_xor("other_mark").alias("other_mark"),
    )
    one_cell = F.col("weight") <= _CELL_WEIGHT
    blocks = checkpoint(
        mixed.filter("parts > 1")
        .dropDuplicates(["mark", "other_mark"])
        .select(
            "bucket",
            "n",
            F.when(~one_cell, F.col("largest.component")).alias("largest"),
            F.when(one_cell, 1).otherwise(F.ceil((F.col("weight") - F.col("largest.weight")) / _CELL_WEIGHT)).alias("outer"),
            F.when(one_cell, 0).otherwise(F.ceil(F.col("largest.weight") / _CELL_WEIGHT)).alias("inner"),
        )
    )
    inside = F.col("component").eqNullSafe(F.col("largest"))
    place = F.xxhash64("class", "bucket")
    placed = join_groups(labelled, blocks, "bucket", "n").filter("outer IS NOT NULL")
    placed = placed.select(
        "class",
        "bucket",
        F.when(inside, F.col("outer") + F.pmod(place, "inner")).otherwise(F.pmod(place, "outer")).alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("outer") - 1 + F.when(inside, 0).otherwise(F.col("inner")))).alias("other"),
    )
    return placed.select("class", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))


def _reached(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """(first, member) for the members of each group that links among ``sets`` connect."""
    sizes = np.array([len(s) for s in sets])
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = found > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    width = max(1, _MATRIX // len(sets))
    for start in range(0, int(shared.sum()), width):
        some = slice(*np.searchsorted(column, [start, start + width]))
        held = np.zeros((len(sets), min(width, int(shared.sum()) - start)), dtype=np.float32)
        held[owner[some], column[some] - start] = 1
        common += (held @ held.T).astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, False)
    left = linked.any(axis=1)
    for first in np.flatnonzero(left):
        if left[first]:
            left[first] = False
            edge = np.array([first])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & left)
                left[edge] = False
                yield from ((first, member) for member in edge)


def _linked_in_cells(sets: DataFrame, cells: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect the classes of each cell as its links do; only these leave the task."""

    def pairs(members: list[tuple[bytes, np.ndarray]]) -> pa.RecordBatch:
        found = list(_reached([s for _, s in members], percent)) if len(members) > 1 else []
        ends = [pa.array([members[pair[k]][0] for pair in found], pa.binary()) for k in (0, 1)]
        return pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, members = None, []
        for batch in batches:
            elements = batch.column(2)
            for i, (cell, name) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if cell != current:
                    yield pairs(members)
                    current, members = cell, []
                members.append((name, np.array(elements[i].values)))
        yield pairs(members)

    rows = cells.join(sets, "class").select("cell", "class", "members")
    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a binary, b binary").distinct()


def find_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest id reachable through links), kept and text_hash of each document.

    ``text_hash``, the xxhash64 of the text, tells rows apart that repeat an id.
    """
    source = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = checkpoint(
        source.mapInArrow(
            _signatures(shingle_words, bands, rows), "doc_id long, text_hash long, n_shingles long, class binary, bands array<long>"
        )
    )
    classes = checkpoint(
        signed.filter(F.col("class").isNotNull())
        .groupBy("class")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first_row"),
            F.first("bands").alias("bands"),
            F.first("n_shingles").alias("n_shingles"),
            F.count("*").alias("size"),
        )
    )
    keyed = classes.select("class", "n_shingles", F.posexplode("bands").alias("band", "key"))
    keyed = keyed.select("class", "n_shingles", F.xxhash64("band", "key").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    buckets = checkpoint(keyed.join(shared, "bucket"))

    # One row of each class that shares a bucket gives the set; it may have no id.
    first = classes.join(buckets.select("class").distinct(), "class", "left_semi").select(
        F.col("first_row.doc_id").alias("first_id"), F.col("first_row.text_hash").alias("first_hash")
    )
    is_first = (F.col("text_hash") == F.col("first_hash")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    texts = source.join(first, is_first, "left_semi").select("text")
    sets = checkpoint(texts.mapInArrow(_sets(shingle_words), "class binary, members array<long>").dropDuplicates(["class"]))
    first = checkpoint(_confirmed(sets, _leader_pairs(buckets), percent))
    labels = components(first, "a", "b").withColumnRenamed("member", "class")
    second = checkpoint(_linked_in_cells(sets, _open_cells(buckets, labels), percent))
    linked = components(first.unionByName(second), "a", "b").withColumnRenamed("member", "class")

    placed = checkpoint(
        classes.join(linked, "class", "left").select("class", "first_id", "size", F.coalesce("component", "class").alias("component"))
    )
    smallest = checkpoint(placed.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n")))
    groups = checkpoint(join_groups(placed, smallest, "component", "n").select("class", "component_id", "size"))
    joined = join_groups(signed.select("doc_id", "text_hash", "n_shingles", "class"), groups, "class", "size")
    component = F.coalesce("component_id", "doc_id")
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_hash",
    )


def drop_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the row of the smallest id of each group of near-duplicates.

    Rows that repeat the kept id all stay, as do rows without an id. Where an
    id stands on several texts, each is judged by its own.
    """
    groups = find_groups(docs, shingle_words, percent).filter(~F.col("kept") & F.col("doc_id").isNotNull())
    dropped = groups.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    return docs.join(dropped, (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__hash")), "left_anti")
