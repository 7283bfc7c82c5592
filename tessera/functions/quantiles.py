"""Exact, linearly interpolated quantiles that scale past one task's memory.

``percentile`` keeps every distinct value of a group in one buffer, which does
not survive a continuous column at scale. Here a first pass brackets each wanted
order statistic with ``percentile_approx``; a second pass counts the values
below the bracket and the distinct values inside it (a few per ten thousand
rows), and a window over that small remainder picks the exact order statistics.
The quantile at ``q`` is ``x[k] + f * (x[k+1] - x[k])`` with ``k + f = q * (n - 1)``
over the sorted non-null values, as in pandas, NumPy and DuckDB's
``quantile_cont``. A group whose bracket misses (possible only when the sketch
breaks its error bound) is recomputed with the exact aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def clean_double(c: Column) -> Column:
    """Cast to double and read NaN as missing."""
    x = c.cast("double")
    return F.when(~F.isnan(x), x)


def long_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., column, value) for every non-null value of ``cols``, as double."""
    by = list(by)
    wide = df.select(*by, *[clean_double(F.col(c)).alias(c) for c in cols])
    return wide.unpivot(by, list(cols), "column", "value").where(F.col("value").isNotNull())


def exact_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Lazy (by..., column, prob, n, value) for each group and column with values."""
    return quantiles_of_long(long_values(df, cols, by), probs, by, accuracy)


def quantiles_of_long(
    lv: DataFrame, probs: Sequence[float], by: Sequence[str] = (), accuracy: int = ACCURACY
) -> DataFrame:
    """Quantiles of a long table (by..., column, value) with non-null double values.

    Runs two small jobs: the sketch pass returns one bracket per (group, column,
    prob); the selection pass joins the broadcast brackets, keeps values inside
    them, and returns the exact order statistics. Both results are bounded by
    groups x columns x probabilities. The returned frame holds those rows.
    """
    by = list(by)
    spark = lv.sparkSession
    probs = [float(p) for p in probs]
    pad = 3.0 / accuracy
    marks = sorted({min(max(p + s * pad, 0.0), 1.0) for p in probs for s in (-1, 1)})
    stats = lv.groupBy(*by, "column").agg(
        F.count("value").alias("n"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
        F.percentile_approx("value", marks, accuracy).alias("marks"),
    )

    def edge(p: float, s: int) -> Column:
        m = min(max(p + s * pad, 0.0), 1.0)
        if m <= 0.0:
            return F.col("vmin")
        if m >= 1.0:
            return F.col("vmax")
        return F.col("marks")[marks.index(m)]

    wanted = F.array(
        *[F.struct(F.lit(p).alias("prob"), edge(p, -1).alias("lo"), edge(p, 1).alias("hi")) for p in probs]
    )
    brackets = (
        stats.select(*by, "column", "n", F.explode(wanted).alias("w"))
        .select(*by, "column", "n", "w.prob", "w.lo", "w.hi")
        .withColumn("k", F.floor(F.col("prob") * (F.col("n") - 1)).cast("long"))
        .withColumn("frac", F.col("prob") * (F.col("n") - 1) - F.col("k"))
    )
    fixed = spark.createDataFrame(brackets.collect(), brackets.schema)
    result_schema = (
        fixed.select(*by, "column", "prob", "n", F.lit(0.0).alias("value")).schema
    )
    if fixed.isEmpty():
        return spark.createDataFrame([], result_schema)
    keys = [*by, "column", "prob"]
    inside = (
        lv.join(F.broadcast(fixed), [*by, "column"])
        .where(F.col("value") <= F.col("hi"))
        .select(*keys, "n", "k", "frac", F.when(F.col("value") >= F.col("lo"), F.col("value")).alias("v"))
        .groupBy(*keys, "n", "k", "frac", "v")
        .count()
    )
    w = Window.partitionBy(*keys).orderBy(F.col("v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        inside.withColumn("cum", F.sum("count").over(w))
        .groupBy(*keys, "n", "k", "frac")
        .agg(
            F.sum(F.when(F.col("v").isNull(), F.col("count")).otherwise(0)).alias("below"),
            F.min(F.when(F.col("v").isNotNull() & (F.col("cum") >= F.col("k") + 1), F.col("v"))).alias("x0"),
            F.min(F.when(F.col("v").isNotNull() & (F.col("cum") >= F.col("k") + 2), F.col("v"))).alias("x1"),
        )
        .collect()
    )
    rows, bad = [], set()
    for r in picked:
        ok = r["below"] <= r["k"] and r["x0"] is not None and (r["frac"] == 0 or r["x1"] is not None)
        if not ok:
            bad.add(tuple(r[c] for c in [*by, "column"]))
            continue
        value = r["x0"] if r["frac"] == 0 else r["x0"] + r["frac"] * (r["x1"] - r["x0"])
        rows.append((*[r[c] for c in by], r["column"], r["prob"], r["n"], float(value)))
    if bad:
        rows.extend(_exact_fallback(lv, by, probs, bad))
    return spark.createDataFrame(rows, result_schema)


def _exact_fallback(lv: DataFrame, by: list[str], probs: list[float], bad: set) -> list[tuple]:
    """Exact aggregate for the rare groups whose sketch bracket missed."""
    spark = lv.sparkSession
    key_schema = lv.select(*by, "column").schema
    keys = spark.createDataFrame(sorted(bad, key=str), key_schema)
    got = (
        lv.join(F.broadcast(keys), [*by, "column"], "left_semi")
        .groupBy(*by, "column")
        .agg(F.count("value").alias("n"), F.percentile("value", F.array(*[F.lit(p) for p in probs])).alias("vals"))
        .collect()
    )
    out = []
    for r in got:
        for p, v in zip(probs, r["vals"]):
            out.append((*[r[c] for c in by], r["column"], p, r["n"], float(v)))
    return out


def quantile_table(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, dict[float, float | None]]:
    """Quantiles of whole columns brought to the driver: {column: {prob: value}}.

    The result is bounded by the number of columns times the number of probabilities.
    Columns without any value map every probability to None.
    """
    out: dict[str, dict[float, float | None]] = {c: {float(p): None for p in probs} for c in cols}
    for r in exact_quantiles(df, cols, probs).collect():
        out[r["column"]][min(out[r["column"]], key=lambda p: abs(p - r["prob"]))] = r["value"]
    return out


def grouped_quantile(df: DataFrame, col: str, prob: float, by: Sequence[str], name: str) -> DataFrame:
    """Lazy (by..., name): one quantile of ``col`` per group, for joining back."""
    q = exact_quantiles(df, [col], [prob], by)
    return q.select(*by, F.col("value").alias(name))
