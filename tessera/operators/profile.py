"""Table profiling: column types, counts, distinct values, summaries and frequencies.

Every report is one or two passes over a table however many columns it has:
wide aggregates, or an unpivot to (column, value) followed by one grouping.
Results are keyed by column name and bounded by columns and levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.quantiles import long_values, quantiles_of_long

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def columns_of(df: DataFrame, kinds=NUMERIC_TYPES, exclude: Sequence[str] = ()) -> list[str]:
    """Names of columns whose type is one of ``kinds``, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return columns_of(df, (T.StringType,), exclude)


def _explode_rows(row_df: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row wide aggregate into one row per struct."""
    return row_df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def typed_values(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per column and row of ``df``: the column's position and its value, and the names of the value columns.

    There is one value column per type, null for columns of other types, so values
    keep their type and the rows stay narrow however many columns ``df`` has.
    """
    kinds = [T.LongType() if isinstance(f.dataType, INTEGER_TYPES) else f.dataType for f in df.schema.fields]
    held = list(dict.fromkeys(kinds))
    cells = []
    for i, (c, kind) in enumerate(zip(df.columns, kinds)):
        cells += [F.lit(i), *[(F.col(c) if k == kind else F.lit(None)).cast(k) for k in held]]
    names = [f"value{i}" for i in range(len(held))]
    return df.select(F.stack(F.lit(len(kinds)), *cells).alias("position", *names)), names


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, data_type, n_rows, non_null, nulls, n_distinct), one pass."""
    values, names = typed_values(df)
    known = reduce(or_, [F.col(v).isNotNull() for v in names])
    counts = values.groupBy("position", *names).count().select("position", "count", known.alias("known"))
    # A table without rows still lists its columns.
    listed = df.sparkSession.range(0, len(df.columns), 1, 1).select("id", F.lit(0), F.lit(False))
    found = counts.union(listed).groupBy("position").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(F.col("known"), F.col("count")).otherwise(0)).alias("non_null"),
        F.count_if("known").alias("n_distinct"),
    )
    of_column = lambda texts: F.array(*map(F.lit, texts))[F.col("position")]
    return found.select(
        F.lit(table_name).alias("table_name"),
        of_column(df.columns).alias("column_name"),
        of_column(f.dataType.simpleString() for f in df.schema.fields).alias("data_type"),
        "n_rows",
        "non_null",
        (F.col("n_rows") - F.col("non_null")).alias("nulls"),
        "n_distinct",
    )


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (nulls equal to nulls) and duplicates of a table, one grouping."""
    counted = df.groupBy(*df.columns).count()
    return counted.agg(
        F.lit(table_name).alias("table_name"),
        F.sum("count").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("duplicates", F.col("n_rows") - F.col("distinct_rows"))


def duplicate_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Number of rows repeating an earlier row over ``cols`` (all columns by default)."""
    cols = list(cols or df.columns)
    return df.groupBy(*cols).count().agg(F.sum(F.col("count") - 1).cast("long").alias("duplicates"))


def long_text(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), keep_null: bool = False) -> DataFrame:
    """(by..., column, level) with values cast to text."""
    by = list(by)
    wide = df.select(*by, *[F.col(c).cast("string").alias(c) for c in cols])
    out = wide.unpivot(by, list(cols), "column", "level")
    return out if keep_null else out.where(F.col("level").isNotNull())


def value_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, level, count, percent) per non-null value; null rows stay in the denominator."""
    counts = long_text(df, cols, keep_null=True).groupBy("column", "level").count()
    from pyspark.sql import Window

    total = F.sum("count").over(Window.partitionBy("column"))
    return (
        counts.withColumn("percent", 100.0 * F.col("count") / total)
        .where(F.col("level").isNotNull())
        .select("column", "level", "count", "percent")
    )


def level_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., column, level, count) for non-null values compared exactly."""
    return long_text(df, cols, by).groupBy(*by, "column", "level").count()


def categorical_describe(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties to the smallest) and its count."""
    cols = list(cols if cols is not None else string_columns(df))
    listed = _listing(df.sparkSession, table_name, cols)
    if not cols:
        return listed.select(
            "table_name", "column_name",
            F.lit(None).cast("long").alias("n_values"), F.lit(None).cast("long").alias("n_unique"),
            F.lit(None).cast("string").alias("top"), F.lit(None).cast("long").alias("freq"),
        ).limit(0)
    counts = level_counts(df, cols)
    desc = counts.groupBy(F.col("column").alias("column_name")).agg(
        F.sum("count").cast("long").alias("n_values"),
        F.count(F.lit(1)).alias("n_unique"),
        F.min_by("level", F.struct(-F.col("count"), F.col("level"))).alias("top"),
        F.max("count").alias("freq"),
    )
    return listed.join(desc, "column_name", "left").select(
        "table_name",
        "column_name",
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
        "top",
        "freq",
    )


def _listing(spark: SparkSession, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Small literal table of the columns a report must cover, built from the schema."""
    schema = "table_name string, column_name string, ordinal int"
    return spark.createDataFrame([(table_name, c, i) for i, c in enumerate(cols)], schema)


PERCENTILES = [0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]


def numeric_summary(
    df: DataFrame, table_name: str, cols: Sequence[str], probs: Sequence[float] = PERCENTILES
) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated percentiles per column."""
    return summarize_long(
        long_values(df, cols).withColumn("table_name", F.lit(table_name)),
        _listing(df.sparkSession, table_name, cols),
        probs,
    )


def summarize_long(lv: DataFrame, listed: DataFrame, probs: Sequence[float] = PERCENTILES) -> DataFrame:
    """Numeric summary of a long table (table_name, column, value); ``listed`` names every
    (table_name, column_name) to report, so columns without values still get a row."""
    keys = ["table_name", "column_name"]
    lv = lv.withColumnRenamed("column", "column_name")
    moments = lv.groupBy(*keys).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    q = quantiles_of_long(lv.withColumnRenamed("column_name", "column"), probs, by=["table_name"])
    wide = q.groupBy("table_name", F.col("column").alias("column_name")).agg(
        *[F.max(F.when(F.abs(F.col("prob") - p) < 1e-9, F.col("value"))).alias(nm) for p, nm in zip(probs, names)]
    )
    return (
        listed.join(moments, keys, "left")
        .join(wide, keys, "left")
        .select(
            *keys,
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "mean",
            "std",
            "min",
            "max",
            *names,
        )
    )


def approx_quantiles(df: DataFrame, table_name: str, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Quartiles from one sketch pass; each is a value of the column with rank error under 1/accuracy."""
    lv = long_values(df, cols)
    q = lv.groupBy(F.col("column").alias("column_name")).agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    listed = _listing(df.sparkSession, table_name, cols)
    return listed.join(q, "column_name", "left").select(
        "table_name",
        "column_name",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )


def distinct_counts(df: DataFrame) -> dict[str, int]:
    """Exact distinct non-null values per column, one pass, brought to the driver."""
    row = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in df.columns]).first()
    return {c: int(row[c]) for c in df.columns}


def column_roles(df: DataFrame, table_name: str, cat_th: int = 10, car_th: int = 20) -> DataFrame:
    """categorical, numeric, high_cardinality or other per column, from exact distinct counts."""
    prof = column_profile(df, table_name)
    kinds = {f.name: f.dataType for f in df.schema.fields}
    kind = F.col("column_name")
    string_cols = [c for c, t in kinds.items() if isinstance(t, T.StringType)]
    numeric_cols = [c for c, t in kinds.items() if is_numeric(t)]
    n = F.col("n_distinct")
    role = (
        F.when(kind.isin(string_cols) & (n <= car_th), "categorical")
        .when(kind.isin(string_cols), "high_cardinality")
        .when(kind.isin(numeric_cols) & (n < cat_th), "categorical")
        .when(kind.isin(numeric_cols), "numeric")
        .otherwise("other")
    )
    return prof.select("table_name", "column_name", "n_distinct", role.alias("role"))


def sketch_distinct(c: Column, lg_k: int = 14) -> Column:
    """HyperLogLog estimate of distinct non-null values (relative error about 0.8% at lg_k 14)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c.cast("string"), lg_k))


def approx_distinct(df: DataFrame, table_name: str, lg_k: int = 14, exact_below: int = 200) -> DataFrame:
    """Sketch estimate of distinct values per column in one pass; columns the sketch puts
    under ``exact_below`` are counted exactly in a second pass over those columns only,
    whose grouping stays small (few values per column) however large the table."""
    cols = df.columns
    est = df.agg(*[sketch_distinct(F.col(c), lg_k).alias(c) for c in cols]).first()
    small = [c for c in cols if (est[c] or 0) <= exact_below]
    exact = {}
    if small:
        counts = long_text(df, small).select("column", "level").distinct().groupBy("column").count().collect()
        exact = {c: 0 for c in small}
        exact.update({r["column"]: int(r["count"]) for r in counts})
    rows = [(table_name, c, int(exact[c] if c in exact else est[c] or 0)) for c in cols]
    return df.sparkSession.createDataFrame(rows, "table_name string, column_name string, estimate bigint")


def near_constant_columns(df: DataFrame, table_name: str, limit: float = 0.01) -> DataFrame:
    """Two-valued columns with a value in under ``limit`` of all rows; the rare value is reported."""
    est = df.agg(F.count(F.lit(1)).alias("__n"), *[sketch_distinct(F.col(c), 12).alias(c) for c in df.columns]).first()
    n_rows = int(est["__n"])
    candidates = [c for c in df.columns if (est[c] or 0) <= 8]
    schema = "table_name string, column_name string, level string, count bigint, ratio double"
    if not candidates or n_rows == 0:
        return df.sparkSession.createDataFrame([], schema)
    from pyspark.sql import Window

    counts = level_counts(df, candidates)
    levels = F.count(F.lit(1)).over(Window.partitionBy("column"))
    return (
        counts.withColumn("n_levels", levels)
        .where((F.col("n_levels") == 2) & (F.col("count") / F.lit(n_rows) < limit))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("column").alias("column_name"),
            "level",
            F.col("count").cast("long").alias("count"),
            (F.col("count") / F.lit(n_rows)).alias("ratio"),
        )
    )


def missing_table(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n_missing, percent) for columns with nulls; percent rounded half to even."""
    cols = list(cols or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing"), F.col("__n").alias("n"), F.lit(i).alias("ordinal"))
        for i, c in enumerate(cols)
    ]
    return (
        _explode_rows(wide, structs)
        .where(F.col("n_missing") > 0)
        .select("column_name", "n_missing", F.bround(100.0 * F.col("n_missing") / F.col("n"), 2).alias("percent"))
    )


def target_by_level(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """(column, level, target_mean, count, total) per non-null level; total counts all rows."""
    from pyspark.sql import Window

    lt = long_text(df, cols, by=[target], keep_null=True)
    g = lt.groupBy("column", "level").agg(F.avg(target).alias("target_mean"), F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("column"))
    return g.withColumn("total", total).where(F.col("level").isNotNull())
