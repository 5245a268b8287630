"""Joining rows with a table of what is known about their key, however uneven the keys are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than this share of all rows, so there are at most
#: a thousand of them.
FREQUENT = 0.001


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Each row with the other columns of ``table``, which has one row per ``key`` and the
    number ``n`` of its rows; null is a key of its own.

    Frequent keys, a thousand at most, are broadcast, so their rows stay where they are; only
    the others are shuffled.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    named = table.withColumnRenamed(key, "_key")
    frequent = F.broadcast(named.where(F.col("n") > FREQUENT * total).drop("n"))
    others = named.where(F.col("n") <= FREQUENT * total).drop("n")
    same = F.col(key).eqNullSafe(F.col("_key"))
    rare = rows.join(frequent.select("_key"), same, "left_anti")
    return rows.join(frequent, same).drop("_key").unionByName(rare.join(others, same).drop("_key"))
