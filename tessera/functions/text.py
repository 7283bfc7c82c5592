"""Text helpers: normalisation, counts and guarded extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(c: Column) -> Column:
    """Trimmed and lower-cased text."""
    return F.lower(F.trim(c))


def composite_key(*parts: Column, sep: str = "_") -> Column:
    """Upper-cased parts joined by ``sep``; null when any part is null."""
    out = None
    for p in parts:
        up = F.upper(p)
        out = up if out is None else F.concat(out, F.lit(sep), up)
    return out


def word_count(c: Column) -> Column:
    """Maximal runs of non-whitespace."""
    return F.when(c.isNotNull(), F.size(F.filter(F.split(F.trim(c), r"\s+"), lambda t: t != F.lit(""))))


def piece_count(c: Column) -> Column:
    """Parts when splitting at every single space, empty parts included."""
    return F.when(c.isNotNull(), F.size(F.split(c, " ", -1)))


def first_group(c: Column, pattern: str, group: int = 1) -> Column:
    """First capture group of ``pattern``; null when nothing matches."""
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))
