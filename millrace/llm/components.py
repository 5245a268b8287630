"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs of ids that one task takes.
ROWS_PER_TASK = 500_000


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def compact(stored: DataFrame, rows: int) -> DataFrame:
    """A stored table of ``rows`` short rows in no more partitions than it needs.

    What is then derived from a table of one partition needs no shuffle, where every
    shuffle would leave files for each pair of tasks.
    """
    return stored.coalesce(max(1, -(-rows // ROWS_PER_TASK)))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in links (a, b).

    Links are rewired to smaller neighbours in turns, first from the larger side and then
    from the smaller, until each points at its component's smallest id.  Neighbours are
    never gathered: each step is a minimum per id and a join.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    size = 2 * links.count()
    links, before = compact(links, size), None
    while (now := _state(links)) != before:
        before = now
        both = compact(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), size)
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = wide.join(least, "a")
        rewired = near.select("a", F.col("least").alias("b")).unionAll(near.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = compact(compact(rewired, size).distinct().checkpoint(), size)
    ends = links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")))
    return compact(ends, size).distinct()
