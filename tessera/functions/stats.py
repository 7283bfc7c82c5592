"""Guarded statistics as native aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null when either is constant."""
    sxx, syy, sxy = F.regr_sxx(b, a), F.regr_syy(b, a), F.regr_sxy(b, a)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def safe_div(a: Column, b: Column) -> Column:
    """a / b as double; null on a null input or a zero divisor."""
    return F.when(b != 0, F.try_divide(a.cast("double"), b.cast("double")))


def pairwise_corr(df, cols) -> dict:
    """{(a, b): Pearson r over rows where both are non-null, None when undefined}, a before b.

    Pairs of never-null columns come from one MLlib correlation aggregate over
    an assembled vector; only pairs touching a nullable column use the guarded
    pairwise-complete expression. Keeps the aggregate narrow however many
    columns there are.
    """
    import math

    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    cols = list(cols)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols], F.count(F.lit(1)).alias("__n")).first()
    full = [c for c in cols if nulls[c] == 0]
    out = {}
    if len(full) >= 2 and nulls["__n"] >= 2:
        vec = VectorAssembler(inputCols=full, outputCol="__v").transform(df.select(*[F.col(c).cast("double").alias(c) for c in full]))
        m = Correlation.corr(vec, "__v").first()[0].toArray()
        idx = {c: i for i, c in enumerate(full)}
        for i, a in enumerate(cols):
            for b in cols[i + 1:]:
                if a in idx and b in idx:
                    v = float(m[idx[a], idx[b]])
                    out[(a, b)] = None if math.isnan(v) else max(-1.0, min(1.0, v))
    rest = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:] if (a, b) not in out]
    if rest:
        row = df.agg(*[safe_corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}") for a, b in rest]).first()
        out.update({(a, b): row[f"{a}__{b}"] for a, b in rest})
    return out
