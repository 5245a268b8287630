"""Column helpers shared by the operators that run on Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word: a run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def windows(items: Column, k: int) -> Column:
    """One 64-bit hash per run of ``k`` neighbouring items; none for fewer items."""
    n = F.greatest(F.size(items) - (k - 1), F.lit(0))
    runs = F.arrays_zip(*[F.slice(items, i + 1, n) for i in range(k)])
    return F.transform(runs, lambda r: F.xxhash64(*[r[str(i)] for i in range(k)]))
