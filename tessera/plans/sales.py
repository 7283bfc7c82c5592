"""Game-shop sales: ingestion, breakdowns, customer personas and revenue segments.

A persona is (country, source, sex, age band). Its expected revenue is the
unweighted mean of the mean prices of its first-level groups (country, source,
sex, exact age), so every age inside a band weighs the same however many sales
it has. Segments A (highest) to D cut a price distribution at its quartiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.binning import bin_fixed, quantile_bin
from tessera.functions.quantiles import quantile_table
from tessera.functions.text import composite_key, fold
from tessera.sources import store
from tessera.sources.tables import read_table

# Age bands of a persona: right-closed edges and their labels.
AGE_EDGES = [0, 18, 23, 30, 40, 70]
AGE_LABELS = ["0_18", "19_23", "24_30", "31_40", "41_70"]
# Segment labels from the lowest quarter to the highest.
SEGMENTS = ["D", "C", "B", "A"]
QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def age_band(age):
    return bin_fixed(age, AGE_EDGES, AGE_LABELS, right=True)


def persona_key(country, source, sex, band):
    return composite_key(country, source, sex, band)


def _normalised_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_table(spark, data_dir, "shop_sales")
    return s.withColumns({c: fold(F.col(c)) for c in ("source", "sex", "country")})


def first_level_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per (country, source, sex, age) over distinct, complete sales, with band and persona."""
    sales = (
        _normalised_sales(spark, data_dir)
        .select("sale_id", "price", "source", "sex", "country", "age")
        .where(
            F.col("price").isNotNull()
            & F.col("source").isNotNull()
            & F.col("sex").isNotNull()
            & F.col("country").isNotNull()
            & F.col("age").isNotNull()
        )
        .dropDuplicates(["sale_id"])
    )
    groups = sales.groupBy("country", "source", "sex", "age").agg(
        (F.sum(F.col("price").cast("long")) / F.count("*")).alias("price")
    )
    band = age_band(F.col("age"))
    return (
        groups.withColumn("age_band", band)
        .where(F.col("age_band").isNotNull())
        .withColumn("persona", persona_key(F.col("country"), F.col("source"), F.col("sex"), F.col("age_band")))
    )


def persona_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected revenue per persona: the unweighted mean of its first-level group means."""
    return first_level_groups(spark, data_dir).groupBy("persona").agg(F.avg("price").alias("revenue"))


def _segment_of(df: DataFrame, value: str) -> DataFrame:
    edges = quantile_table(df, [value], QUARTILES)[value]
    if any(v is None for v in edges.values()):
        return df.withColumn("segment", F.lit(None).cast("string"))
    return df.withColumn("segment", quantile_bin(F.col(value), [edges[p] for p in QUARTILES], SEGMENTS))


def persona_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment A to D of every first-level group by the quartiles of group mean price.

    Fails when two quartile edges coincide, as equal edges cannot form four segments.
    """
    groups = first_level_groups(spark, data_dir).cache()
    out = _segment_of(groups, "price")
    return out.select("country", "source", "sex", "age", "age_band", "persona", "price", "segment")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of groups and mean, maximum and sum of group mean price per segment."""
    return persona_segments(spark, data_dir).groupBy("segment").agg(
        F.count("*").alias("groups"),
        F.avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
        F.sum("price").alias("sum_price"),
    )


def persona_level_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One segment per persona, cut at the quartiles of persona revenue."""
    personas = persona_revenue(spark, data_dir).cache()
    return _segment_of(personas, "revenue").select("persona", "revenue", "segment")


def persona_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected revenue and segment of every prospect, through its persona key."""
    prospects = read_table(spark, data_dir, "prospects")
    keyed = prospects.select(
        "prospect_id",
        persona_key(fold(F.col("country")), fold(F.col("source")), fold(F.col("sex")), age_band(F.col("age"))).alias(
            "persona"
        ),
    )
    personas = persona_level_segments(spark, data_dir)
    return keyed.join(personas, "persona", "left").select("prospect_id", "persona", "revenue", "segment")


def sales_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, revenue and mean price by country, by source and by both, in one grouping-sets pass."""
    sales = (
        _normalised_sales(spark, data_dir).select("sale_id", "price", "country", "source").dropDuplicates(["sale_id"])
    )
    agg = sales.groupingSets(
        [["country"], ["source"], ["country", "source"]], "country", "source"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count("*").alias("sales"),
        F.coalesce(F.sum(F.col("price").cast("long")), F.lit(0)).cast("long").alias("revenue"),
        F.avg("price").alias("mean_price"),
    )
    dimension = (
        F.when(F.col("gid") == 1, "country").when(F.col("gid") == 2, "source").otherwise("country_source")
    )
    level = (
        F.when(F.col("gid") == 1, F.col("country"))
        .when(F.col("gid") == 2, F.col("source"))
        .otherwise(F.concat(F.col("country"), F.lit("|"), F.col("source")))
    )
    return (
        agg.select(dimension.alias("dimension"), level.alias("level"), "sales", "revenue", "mean_price")
        .where(F.col("level").isNotNull())
    )


def level_frequencies(spark: SparkSession, data_dir: str, columns=("source", "sex", "country")) -> DataFrame:
    """Count and percent of every raw text value, replays included, nulls kept in the denominator."""
    from tessera.operators.profile import value_frequencies

    return value_frequencies(read_table(spark, data_dir, "shop_sales"), list(columns))


def sale_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """Simple random sample of ``n`` distinct sales, reproducible for a seed."""
    from tessera.operators.sampling import sample_distinct

    return sample_distinct(read_table(spark, data_dir, "shop_sales"), "sale_id", n, seed)


# Validity rules of a clean sale, in the order their reason is reported.
def _sale_problem():
    price, age, source, sex = (F.col(c) for c in ("price", "age", "source", "sex"))
    return (
        F.when(price.isNull(), "price missing")
        .when(price < 1, "price below 1")
        .when(age.isNull(), "age missing")
        .when((age < 1) | (age > 120), "age outside 1 to 120")
        .when(source.isNull() | ~source.isin("android", "ios"), "unknown source")
        .when(sex.isNull() | ~sex.isin("female", "male"), "unknown sex")
    )


SALES_COLUMNS = ["sale_id", "buyer_id", "price", "source", "sex", "country", "age", "sold_at", "received_at"]


def sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales table: text normalised, replays dropped, invalid sales quarantined with a reason.

    Each run commits a complete new version (clean table partitioned by
    sale_date, quarantine beside it), so a rerun or restart never adds a sale twice.
    """
    sales = _normalised_sales(spark, data_dir).dropDuplicates(["sale_id"]).withColumn("problem", _sale_problem())
    base = store.new_version(spark, "sales_clean")
    clean = (
        sales.where(F.col("problem").isNull())
        .select(*SALES_COLUMNS, F.to_date("sold_at").alias("sale_date"))
        .repartitionByRange("sale_date", "sale_id")
    )
    clean.write.partitionBy("sale_date").parquet(f"{base}/clean")
    sales.where(F.col("problem").isNotNull()).select(*SALES_COLUMNS, F.col("problem").alias("reason")).write.parquet(
        f"{base}/quarantine"
    )
    store.write_marker(spark, f"{base}/_SUCCESS")
    schema = read_table(spark, data_dir, "shop_sales").schema.add("sale_date", "date")
    return spark.read.schema(schema).parquet(f"{base}/clean").select(*SALES_COLUMNS, "sale_date")
