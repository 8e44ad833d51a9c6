"""Connected components by alternating star rounds.

Every link joins a member to a smaller one. A large-star step moves each
member from its smaller neighbour to the least member that neighbour knows, a
small-star step links all of a member's smaller neighbours to the least of
them. The rounds end when no link changes; then each member is linked to the
least one of its component. Their number grows with the logarithm of the
component's size, so long chains need few. Members with very many links are
joined without gathering their links in one task. Each step runs in as many
tasks as its links need, since every task of every round leaves files behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint
from .joins import join_groups

# Links that one task can well handle; more tasks than cores run only for more links.
_TASK_LINKS = 100_000


def _oriented(links: DataFrame) -> DataFrame:
    return links.filter("high != low").select(
        F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")
    ).distinct()


def _large_star(links: DataFrame, tasks: int) -> DataFrame:
    least = links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
    counts = links.groupBy("low").agg(F.count("*").alias("n"))
    groups = checkpoint(counts.join(least, "low", "left").coalesce(tasks))
    return join_groups(links, groups, "low", "n").select("high", F.coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame, tasks: int) -> DataFrame:
    groups = checkpoint(links.groupBy("high").agg(F.min("low").alias("least"), F.count("*").alias("n")).coalesce(tasks))
    moved = join_groups(links, groups, "high", "n").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(groups.select("high", F.col("least").alias("low")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(member, component): the least member that links lead to, for every member that has a link.

    ``a`` and ``b`` are columns of one orderable type; rows with NULL link nothing.
    """
    current = checkpoint(_oriented(links.select(F.col(a).alias("high"), F.col(b).alias("low"))))
    before, now = None, _fingerprint(current)
    # No round adds links.
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, -(-now[0] // _TASK_LINKS))
    current = current.coalesce(tasks)
    while before != now:
        larger = checkpoint(_oriented(_large_star(current, tasks).coalesce(tasks)).coalesce(tasks))
        current = checkpoint(_oriented(_small_star(larger, tasks).coalesce(tasks)).coalesce(tasks))
        before, now = now, _fingerprint(current)
    roots = current.select(F.col("low").alias("member"), F.col("low").alias("component")).distinct()
    return current.select(F.col("high").alias("member"), F.col("low").alias("component")).unionByName(roots)


def connected_components(edges: DataFrame, member: str, value: str) -> DataFrame:
    """(member, component): the least member linked to it through shared values, transitively.

    ``edges`` holds (member, value) rows; NULL values link nothing.
    """
    rows = checkpoint(edges.select(F.col(member).alias("member"), F.col(value).alias("value")).distinct())
    valued = rows.filter("value IS NOT NULL")
    groups = checkpoint(valued.groupBy("value").agg(F.min("member").alias("first"), F.count("*").alias("n")))
    found = components(join_groups(valued, groups, "value", "n"), "member", "first")
    members = rows.select("member").distinct().join(found, "member", "left")
    return members.select(F.col("member").alias(member), F.coalesce("component", "member").alias("component"))
