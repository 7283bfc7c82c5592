"""Labelled binning with pandas-style interval rules, as native expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_fixed(
    x: Column,
    edges: Sequence[float],
    labels: Sequence[str],
    right: bool = True,
    include_lowest: bool = False,
) -> Column:
    """Label of the bin holding ``x``; null when ``x`` is null or out of range.

    With ``right`` the bins are ``(a, b]``, otherwise ``[a, b)``.
    ``include_lowest`` also closes the first bin on the left (right-closed only).
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        if right:
            lower_ok = (x >= F.lit(lo)) if (include_lowest and i == 0) else (x > F.lit(lo))
            cond = lower_ok & (x <= F.lit(hi))
        else:
            cond = (x >= F.lit(lo)) & (x < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def quantile_bin(x: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Bins at given quantile edges: right-closed, the minimum included.

    Equal edges cannot make distinct bins; the caller gets an error instead of rows.
    """
    if len(set(edges)) != len(edges):
        raise ValueError(f"bin edges must be unique, got {list(edges)}")
    return bin_fixed(x, edges, labels, right=True, include_lowest=True)


def flag(cond: Column) -> Column:
    """0/1 integer from a condition; a null condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
