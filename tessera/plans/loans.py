"""Credit applications: level analysis of text columns and rare-level grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import encode
from tessera.operators.profile import string_columns, target_by_level
from tessera.sources.tables import read_table

KEY, LABEL = "application_id", "target"


def rare_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = read_table(spark, data_dir, "loan_applications")
    t = target_by_level(apps, string_columns(apps), LABEL)
    return t.select(
        F.col("column").alias("column_name"),
        "level",
        F.count(F.lit(1)).over(Window.partitionBy("column")).alias("n_levels"),
        "count",
        (F.col("count") / F.col("total")).alias("ratio"),
        "target_mean",
    )


def rare_encode(spark: SparkSession, data_dir: str, rare_perc: float = 0.01) -> DataFrame:
    apps = read_table(spark, data_dir, "loan_applications").cache()
    cols = string_columns(apps)
    keep = encode.frequent_levels(apps, cols, rare_perc)
    enc = encode.rare_to_label(keep)
    return apps.select(KEY, *[enc[c].alias(c) for c in cols])
