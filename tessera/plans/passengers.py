"""Ship passengers: name, cabin, family and age features, title summaries and the cabin z-test."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.binning import flag
from tessera.functions.quantiles import exact_quantiles
from tessera.functions.text import first_group
from tessera.operators.profile import string_columns
from tessera.sources.tables import read_table

KEY, LABEL = "passenger_id", "survived"
# A title is the letters between a space and a full stop, first match in the name.
TITLE_PATTERN = r" ([A-Za-z]+)\."


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def with_title(p: DataFrame) -> DataFrame:
    return p.withColumn("title", first_group(F.col("name"), TITLE_PATTERN))


def survival_features(spark: SparkSession, data_dir: str, known: DataFrame | None = None) -> DataFrame:
    """Cabin, name, title, family and age features; missing ages get the title's median among ``known`` passengers (default: all)."""
    p = with_title(passengers(spark, data_dir))
    ages = p if known is None else p.join(known.select(KEY), KEY, "left_semi")
    med = exact_quantiles(ages.where(F.col("title").isNotNull()), ["age"], [0.5], by=["title"]).select(
        "title", F.col("value").alias("__title_age")
    )
    p = p.join(med, "title", "left")
    age = F.coalesce(F.col("age"), F.col("__title_age"))
    tokens = F.split(F.trim(F.col("name")), r"\s+")
    c = F.col
    return p.select(
        KEY,
        flag(c("cabin").isNotNull()).alias("cabin_bool"),
        F.length("name").alias("name_count"),
        F.size(F.split(c("name"), " ", -1)).alias("name_word_count"),
        F.size(F.filter(tokens, lambda t: t.startswith("Dr"))).alias("name_dr"),
        "title",
        (c("sib_sp") + c("parch") + 1).alias("family_size"),
        F.when(c("sib_sp") + c("parch") == 0, "YES").otherwise("NO").alias("is_alone"),
        age.alias("age_filled"),
        (age * c("pclass")).alias("age_pclass"),
        F.when(age < 18, "young").when(age < 56, "mature").when(age.isNotNull(), "senior").alias("age_cat"),
        F.when(age.isNull(), None)
        .when(age <= 21, F.concat(F.lit("young"), c("sex")))
        .when(age < 50, F.concat(F.lit("mature"), c("sex")))
        .otherwise(F.concat(F.lit("senior"), c("sex")))
        .alias("sex_cat"),
    )


def title_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = with_title(passengers(spark, data_dir)).where(F.col("title").isNotNull())
    return p.groupBy("title").agg(
        F.count(F.lit(1)).alias("passengers"), F.avg(LABEL).alias("survival_rate"),
        F.count("age").alias("age_count"), F.avg("age").alias("age_mean"),
    )


def cabin_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled two-proportion z-test of survival, cabin recorded against not recorded."""
    p = passengers(spark, data_dir)
    has = F.col("cabin").isNotNull()
    r = p.agg(
        F.count_if(has).alias("n1"), F.count_if(has & (F.col(LABEL) == 1)).alias("s1"),
        F.count_if(~has).alias("n2"), F.count_if(~has & (F.col(LABEL) == 1)).alias("s2"),
    ).first()
    n1, s1, n2, s2 = (int(r[k]) for k in ("n1", "s1", "n2", "s2"))
    z = pv = None
    if n1 > 0 and n2 > 0:
        pool = (s1 + s2) / (n1 + n2)
        if 0 < pool < 1:
            z = (s1 / n1 - s2 / n2) / math.sqrt(pool * (1 - pool) * (1 / n1 + 1 / n2))
            pv = math.erfc(abs(z) / math.sqrt(2))
    return spark.createDataFrame([(n1, s1, n2, s2, z, pv)], "n1 bigint, s1 bigint, n2 bigint, s2 bigint, z double, p_value double")


def passengers_fill_mode(spark: SparkSession, data_dir: str, max_levels: int = 10) -> DataFrame:
    p = passengers(spark, data_dir).cache()
    cols = string_columns(p)
    row = p.agg(*[F.count_distinct(c).alias(c) for c in cols], *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols]).first()
    chosen = [c for c in cols if row[c] + (1 if row[f"n_{c}"] > 0 else 0) <= max_levels]
    from tessera.operators.profile import level_counts

    modes = {}
    if chosen:
        got = level_counts(p, chosen).groupBy("column").agg(F.min_by("level", F.struct(-F.col("count"), F.col("level"))).alias("m")).collect()
        modes = {r["column"]: r["m"] for r in got}
    fill = {c: F.coalesce(F.col(c), F.lit(modes.get(c))) for c in chosen}
    return p.select(KEY, *[fill.get(c, F.col(c)).alias(c) for c in ("sex", "embarked")])
