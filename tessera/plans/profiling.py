"""Profiles of all eleven tables of the workload, one result table per report.

Each report unions a per-table lazy plan, so Spark runs all tables in one job
graph; the work per table is a fixed number of passes, whatever its width.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import profile
from tessera.sources.tables import TABLES, read_table

# Key-like columns left out of numeric summaries besides each table's first column.
ID_COLUMNS = ("course_id", "buyer_id")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _tables(spark: SparkSession, data_dir: str):
    for name in TABLES:
        yield name, read_table(spark, data_dir, name)


def summary_columns(df: DataFrame) -> list[str]:
    first = df.columns[0]
    return profile.columns_of(df, exclude=(first, *ID_COLUMNS))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([profile.column_profile(df, name) for name, df in _tables(spark, data_dir)])


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([profile.duplicate_rows(df, name) for name, df in _tables(spark, data_dir)])


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long table of every table's numeric values, summarised in a single plan."""
    from tessera.functions.quantiles import long_values

    longs, listing = [], []
    for name, df in _tables(spark, data_dir):
        cols = summary_columns(df)
        longs.append(long_values(df, cols).withColumn("table_name", F.lit(name)))
        listing.extend((name, c) for c in cols)
    listed = spark.createDataFrame(listing, "table_name string, column_name string")
    return profile.summarize_long(_union(longs), listed)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union(
        [profile.approx_quantiles(df, name, summary_columns(df)) for name, df in _tables(spark, data_dir)]
    )


def categorical_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([profile.categorical_describe(df, name) for name, df in _tables(spark, data_dir)])


def column_roles(spark: SparkSession, data_dir: str, cat_th: int = 10, car_th: int = 20) -> DataFrame:
    return _union([profile.column_roles(df, name, cat_th, car_th) for name, df in _tables(spark, data_dir)])


def near_constant_columns(spark: SparkSession, data_dir: str, limit: float = 0.01) -> DataFrame:
    return _union([profile.near_constant_columns(df, name, limit) for name, df in _tables(spark, data_dir)])


def approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([profile.approx_distinct(df, name) for name, df in _tables(spark, data_dir)])
