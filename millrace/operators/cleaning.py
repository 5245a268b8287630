"""Projection, screening, null handling and de-duplication.

NaN follows Spark's ordering: it is larger than every number, so ``NaN > t`` holds
and ``NaN < 0`` does not.  Thresholds and ranges are arguments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def select_regex(df: DataFrame, pattern: str = "^v.*", keep: list[str] | None = None) -> DataFrame:
    """Keep the columns whose name matches a regex (after any ``keep`` columns)."""
    return df.select(*(keep or []), df.colRegex(f"`{pattern}`"))


def select_nested(df: DataFrame, paths: list[str], aliases: list[str] | None = None) -> DataFrame:
    """Select struct fields by dotted path (``reading.machine``)."""
    aliases = aliases or [p.replace(".", "_") for p in paths]
    return df.select(*[F.col(p).alias(a) for p, a in zip(paths, aliases)])


def expand_struct(df: DataFrame, struct_col: str, keep: list[str] | None = None) -> DataFrame:
    """Lift every field of a struct to a top-level column."""
    return df.select(*(keep or []), f"{struct_col}.*")


def rename_and_drop(df: DataFrame, renames: dict[str, str], drop: list[str] = ()) -> DataFrame:
    """Rename columns (names may hold a literal dot) and drop others; absent names are ignored."""
    present = {k: v for k, v in renames.items() if k in df.columns}
    out = df.withColumnsRenamed(present) if present else df
    return out.drop(*[c for c in drop if c in out.columns])


def filter_predicate(df: DataFrame, predicate: str, cols: list[str] | None = None) -> DataFrame:
    """Keep rows where a SQL predicate is true (NULL fails), then project."""
    out = df.where(F.expr(predicate))
    return out.select(*cols) if cols else out


def drop_negative(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose value is below 0; NULL and NaN rows are kept."""
    c = _col(col)
    return df.where(c.isNull() | ~(c < F.lit(0)))


def flag_between(c: Column | str, lo: float = 220, hi: float = 282) -> Column:
    """True inside [lo, hi], both ends included; NULL for NULL, false for NaN."""
    return _col(c).between(F.lit(lo), F.lit(hi))


def flag_threshold(c: Column | str, threshold: float) -> Column:
    """1 when strictly above the threshold, else 0; NULL gives 0, NaN gives 1."""
    return F.when(_col(c) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def drop_nulls(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows holding a NULL, or a NaN in a floating column."""
    return df.na.drop(how="any", subset=subset)


def fill_nulls(df: DataFrame, value, subset: list[str] | None = None) -> DataFrame:
    """Fill NULL (and NaN in floating columns) with a value, in the named columns or in
    every column of a matching type."""
    return df.na.fill(value, subset=subset)


def replace_values(df: DataFrame, old, new, subset: list[str] | None = None) -> DataFrame:
    """Replace one exact value by another; NULL and NaN stay."""
    return df.na.replace(old, new, subset=subset)


def clamp(c: Column | str, lo: float = 0, hi: float = 100) -> Column:
    """Limit a measure to [lo, hi]; NULL stays NULL, NaN goes to ``hi``."""
    c = _col(c)
    return F.when(c.isNotNull(), F.greatest(F.lit(float(lo)), F.least(c, F.lit(float(hi)))))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULLs compare equal, as do NaNs.

    Duplicates are removed map-side before the shuffle, so a row repeated many times
    costs one row per task.
    """
    return df.distinct()
