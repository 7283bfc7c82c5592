"""Encoders with a fitted vocabulary: ordinal codes, one-hot columns and rare-level grouping.

Fitting counts the levels of each column first. Columns with up to
``MAP_LIMIT`` levels are encoded by a literal map in a projection. The levels
of other columns are numbered and joined without leaving the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.profile import long_text
from tessera.session import job_dir

MAP_LIMIT = 10_000


def sorted_levels(df: DataFrame, cols: Sequence[str], most: int = MAP_LIMIT) -> dict[str, list[str]]:
    """Distinct non-null values as text, in binary (code point) order, of each column with at most ``most`` of them."""
    levels = long_text(df, cols).select("column", "level").distinct()
    counts = {r["column"]: r["count"] for r in levels.groupBy("column").count().collect()}
    small = [c for c in cols if counts.get(c, 0) <= most]
    got: dict[str, list[str]] = {c: [] for c in small}
    for r in levels.where(F.col("column").isin(small)).collect():
        got[r["column"]].append(r["level"])
    return {c: sorted(v) for c, v in got.items()}


def ordinal_codes(vocab: dict[str, list[str]]) -> dict[str, Column]:
    """0-based code of each value in its column's sorted levels; null stays null."""
    out = {}
    for c, levels in vocab.items():
        if not levels:
            out[c] = F.lit(None).cast("int")
            continue
        m = F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(lv), F.lit(i))])
        out[c] = F.try_element_at(m, F.col(c).cast("string")).cast("int")
    return out


def numbered_levels(df: DataFrame, col: str) -> DataFrame:
    """(level, code): the distinct values of ``col`` as text with their 0-based place in binary order.

    Levels are sorted by ranges. A level's code is its place in its own range
    plus the sizes of the ranges before. The sorted table is written, as both
    parts must see the same ranges.
    """
    spark = df.sparkSession
    levels = df.select(F.col(col).cast("string").alias("level")).where("level is not null").distinct()
    path = job_dir(spark, "levels", fresh=True)
    levels.orderBy("level").select("level", F.monotonically_increasing_id().alias("at")).write.parquet(path)
    placed = spark.read.parquet(path)
    part = F.shiftright("at", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    starts = sizes.select("part", (before - F.col("first")).alias("shift"))
    return placed.withColumn("part", part).join(starts, "part").select("level", (F.col("at") + F.col("shift")).alias("code"))


def with_ordinal_codes(df: DataFrame, fit_on: DataFrame, cols: Sequence[str], most: int = MAP_LIMIT) -> DataFrame:
    """``df`` with each of ``cols`` replaced by its 0-based code among the sorted levels of ``fit_on``.

    Nulls and values that ``fit_on`` lacks get null. Codes are integers, or
    longs for columns with more than ``most`` levels.
    """
    vocab = sorted_levels(fit_on, cols, most)
    out = df.withColumns(ordinal_codes(vocab))
    for c in cols:
        if c not in vocab:
            codes = numbered_levels(fit_on, c).select(F.col("level").alias("__level"), F.col("code").alias("__code"))
            joined = out.join(codes, F.col(c).cast("string") == F.col("__level"), "left")
            out = joined.withColumn(c, F.col("__code")).drop("__level", "__code")
    return out


def one_hot(vocab: dict[str, list[str]], drop_first: bool = False) -> dict[str, Column]:
    """0/1 column ``col_level`` per level; null and unseen values give zeros."""
    out = {}
    for c, levels in vocab.items():
        for lv in levels[1:] if drop_first else levels:
            out[f"{c}_{lv}"] = F.when(F.col(c).cast("string") == F.lit(lv), F.lit(1)).otherwise(F.lit(0))
    return out


def frequent_levels(df: DataFrame, cols: Sequence[str], rare_perc: float) -> dict[str, list[str]]:
    """Levels whose share of all rows is at least ``rare_perc`` (at most 1/rare_perc per column)."""
    n = df.count()
    counts = long_text(df, cols).groupBy("column", "level").count()
    rows = counts.where(F.col("count") / F.lit(max(n, 1)) >= rare_perc).collect()
    got: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        got[r["column"]].append(r["level"])
    return got


def rare_to_label(vocab: dict[str, list[str]], label: str = "Rare") -> dict[str, Column]:
    """Replace levels outside the frequent ones with ``label``; nulls stay."""
    return {
        c: F.when(F.col(c).isNull(), F.col(c)).when(F.col(c).isin(*keep), F.col(c)).otherwise(F.lit(label))
        if keep
        else F.when(F.col(c).isNotNull(), F.lit(label))
        for c, keep in vocab.items()
    }
