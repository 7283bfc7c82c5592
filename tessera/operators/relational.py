"""Small table operations the studies use inline, as DataFrame functions.

None of them brings rows to the Spark driver; orderings always carry a key as
tie-breaker so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.stats import safe_corr
from tessera.operators.outliers import beyond, fences


def uppercase_names(df: DataFrame) -> DataFrame:
    """Upper-case every column name; names that collide after upper-casing are rejected."""
    names = [c.upper() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError("column names collide when upper-cased")
    return df.toDF(*names)


def select_by_type(df: DataFrame, include=(T.NumericType,), exclude=(), name_part: str | None = None) -> DataFrame:
    """Keep columns of the given types (and, optionally, whose name contains ``name_part``)."""
    keep = [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, tuple(include)) and not isinstance(f.dataType, tuple(exclude) or ())
        and (name_part is None or name_part in f.name)
    ]
    return df.select(*keep)


def rows_with_nulls(df: DataFrame) -> DataFrame:
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def outlier_rows(df: DataFrame, col: str, lo: float = 0.25, hi: float = 0.75) -> DataFrame:
    """Rows of ``df`` whose ``col`` lies strictly beyond its quantile fences."""
    return df.where(beyond(col, fences(df, [col], lo, hi)[col]))


def exclude_keys(df: DataFrame, flagged: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not among the flagged keys (an anti join)."""
    return df.join(flagged.select(key), key, "left_anti")


def attach_columns(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Attach the columns of ``other`` to the rows of ``df`` with the same key."""
    return df.join(other, key, "left")


def sort_rows(df: DataFrame, col: str, key: str, ascending: bool = True) -> DataFrame:
    """Order by ``col`` with nulls last in both directions, ties by key."""
    order = F.col(col).asc_nulls_last() if ascending else F.col(col).desc_nulls_last()
    return df.orderBy(order, F.col(key))


def head(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    return df.orderBy(key).limit(n)


def tail(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    return df.orderBy(F.col(key).desc()).limit(n).orderBy(key)


def shuffle_rows(df: DataFrame, key: str, seed: int) -> DataFrame:
    """A seeded random permutation, reproducible whatever the partitioning."""
    return df.orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key))


def pairwise_trends(df: DataFrame, pairs: Sequence[tuple[str, str]], by: str) -> DataFrame:
    """Least-squares line of y on x per class for each (x, y) pair: slope, intercept and r."""
    aggs = []
    for x, y in pairs:
        aggs += [
            F.regr_slope(F.col(y), F.col(x)).alias(f"s__{x}__{y}"),
            F.regr_intercept(F.col(y), F.col(x)).alias(f"i__{x}__{y}"),
            safe_corr(F.col(x).cast("double"), F.col(y).cast("double")).alias(f"r__{x}__{y}"),
        ]
    wide = df.groupBy(by).agg(*aggs)
    arr = F.array(*[
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"s__{x}__{y}").alias("slope"),
                 F.col(f"i__{x}__{y}").alias("intercept"), F.col(f"r__{x}__{y}").alias("r"))
        for x, y in pairs
    ])
    return wide.select(by, F.explode(arr).alias("t")).select(by, "t.*")
