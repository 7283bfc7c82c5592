"""Telecom churn study: current customers, derived features, crosstabs, encodings and scaling.

Subscribers are re-sent when they change. ``subscribers_upsert`` merges the
feed batch by batch into a current table that holds each customer's newest
version; every other report starts from that table.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.binning import flag
from tessera.functions.stats import safe_corr, safe_div
from tessera.operators import encode, scale
from tessera.sources.tables import read_table, table_path
from tessera.streaming import jobs as streams
from tessera.streaming import sink

KEY, LABEL = "customer_id", "churn"
SERVICES = ["online_security", "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies"]


def latest_versions(df: DataFrame) -> DataFrame:
    """The row with the greatest updated_at per customer (copies of one version are identical).

    A max_by aggregate combines map-side, so a customer re-sent very often costs no more.
    """
    cols = df.columns
    picked = df.groupBy(KEY).agg(F.max_by(F.struct(*cols), F.col("updated_at")).alias("r"))
    return picked.select("r.*")


def merge_feed(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Merge what the subscriber feed has delivered since the last run into the current table.

    Files may arrive in any order: of each customer the version with the
    greatest ``updated_at`` stays. A file counts once, however often the job
    runs or stops on the way.
    """
    feed = streams.file_stream(spark, "subscribers", source, max_files)
    return sink.run_merged(spark, feed, root, lambda current, batch: latest_versions(current.unionByName(batch)))


def subscribers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every subscriber, merged batch by batch from the feed."""
    source = table_path(data_dir, "subscribers")
    return merge_feed(spark, source, streams.stream_root(spark, "subscribers_current", source))


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current table computed directly: the newest version of each customer."""
    return latest_versions(read_table(spark, data_dir, "subscribers"))


def churn_features(cur: DataFrame) -> DataFrame:
    c = F.col
    total = F.trim(c("total_charges")).try_cast("double")
    def yes(x):
        return c(x) == F.lit("Yes")

    services = reduce(
        lambda a, b: a + b,
        [flag(yes("phone_service")), flag(c("internet_service") != F.lit("No")), flag(yes("multiple_lines"))]
        + [flag(yes(s)) for s in SERVICES],
    )
    return cur.select(
        KEY,
        total.alias("total_charges"),
        F.when(c("tenure") <= 12, "Short-Term").when(c("tenure") <= 24, "Mid-Term").otherwise("Long-Term").alias("tenure_group"),
        F.when(c("internet_service") == "No", "No").otherwise("Yes").alias("has_internet"),
        F.when((c("partner") == "No") & (c("dependents") == "Yes"), "Family")
        .when((c("partner") == "Yes") | (c("dependents") == "Yes"), "Couple")
        .otherwise("Single")
        .alias("family_size"),
        safe_div(total, c("tenure")).alias("avg_charge_per_tenure"),
        safe_div(c("monthly_charges"), total).alias("monthly_by_total"),
        F.when(c("monthly_charges") < 50, "Low Charges").when(c("monthly_charges") < 100, "Moderate Charges")
        .otherwise("High Charges")
        .alias("charge_band"),
        F.when(yes("streaming_tv") & yes("streaming_movies"), "Bundled Streaming").otherwise("No Streaming Bundle").alias(
            "streaming_bundle"
        ),
        services.cast("int").alias("services_used"),
        flag(yes(LABEL)).alias("churn_flag"),
    )


def churn_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_features(current_customers(spark, data_dir))


def crosstab_attributes(cur: DataFrame) -> list[str]:
    strings = [f.name for f in cur.schema.fields if f.dataType.simpleString() == "string"]
    return [c for c in strings if c not in (KEY, "total_charges", LABEL)] + ["senior_citizen"]


def churn_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn counts per level of each attribute, zero cells included, with 'All' margins."""
    cur = current_customers(spark, data_dir)
    attrs = crosstab_attributes(cur)
    long = cur.select(LABEL, *[F.col(a).cast("string").alias(a) for a in attrs]).unpivot(
        [LABEL], attrs, "column_name", "level"
    )
    g = long.groupingSets(
        [["column_name", "level", LABEL], ["column_name", "level"], ["column_name", LABEL], ["column_name"]],
        "column_name", "level", LABEL,
    ).agg(F.grouping("level").alias("gl"), F.grouping(LABEL).alias("gc"), F.count(F.lit(1)).alias("count"))
    counts = g.where((F.col("gl") == 1) | F.col("level").isNotNull()).select(
        "column_name",
        F.when(F.col("gl") == 1, F.lit("All")).otherwise(F.col("level")).alias("level"),
        F.when(F.col("gc") == 1, F.lit("All")).otherwise(F.col(LABEL)).alias(LABEL),
        "count",
    )
    levels = counts.select("column_name", "level").distinct()
    grid = levels.withColumn(LABEL, F.explode(F.array(F.lit("Yes"), F.lit("No"), F.lit("All"))))
    return grid.join(counts, ["column_name", "level", LABEL], "left").select(
        "column_name", "level", LABEL, F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


CORRELATION_FEATURES = [
    "senior_citizen", "tenure", "monthly_charges", "total_charges", "avg_charge_per_tenure", "monthly_by_total",
    "services_used",
]


def churn_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_customers(spark, data_dir)
    feats = churn_features(cur)
    joined = cur.select(KEY, "senior_citizen", "tenure", "monthly_charges").join(feats, KEY)
    row = joined.agg(
        *[safe_corr(F.col(f).cast("double"), F.col("churn_flag").cast("double")).alias(f) for f in CORRELATION_FEATURES]
    ).first()
    vals = [(f, row[f]) for f in CORRELATION_FEATURES]
    order = sorted(vals, key=lambda t: (t[1] is None, -(t[1] or 0.0), t[0]))
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(order)]
    return spark.createDataFrame(rows, "feature string, corr double, rank int")


def charges_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of monthly charges per churn class, Scott's bandwidth, shared grid.

    Values are first counted per distinct charge, so the kernel work grows with
    distinct charges times grid points, not with customers. A class whose charges
    are all equal has no bandwidth, and a null density.
    """
    cur = current_customers(spark, data_dir).select(LABEL, F.col("monthly_charges").cast("double").alias("v")).where(
        F.col("v").isNotNull()
    )
    rng = cur.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "churn string, point int, x double, density double"
    if rng["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = rng["lo"], rng["hi"]
    cls = cur.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"))
    cls = cls.where((F.col("n") >= 2)).withColumn("h", F.nullif(F.col("s") * F.pow(F.col("n"), -0.2), F.lit(0.0)))
    grid = F.array(*[F.struct(F.lit(i).alias("point"), F.lit(lo + i * (hi - lo) / (points - 1)).alias("x")) for i in range(points)])
    per_value = cur.groupBy(LABEL, "v").agg(F.count(F.lit(1)).alias("w"))
    spread = per_value.join(cls, LABEL).withColumn("g", F.explode(grid)).select(LABEL, "g.point", "g.x", "v", "w", "n", "h")
    z = (F.col("x") - F.col("v")) / F.col("h")
    kern = F.col("w") * F.exp(-z * z / 2)
    return spread.groupBy(LABEL, "point", "x", "n", "h").agg(F.sum(kern).alias("k")).select(
        LABEL, F.col("point").cast("int"), "x", (F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density")
    )


def encodable_columns(cur: DataFrame) -> list[str]:
    return [f.name for f in cur.schema.fields if f.dataType.simpleString() == "string" and f.name not in (KEY, "total_charges")]


def churn_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_customers(spark, data_dir).cache()
    cols = encodable_columns(cur)
    return encode.with_ordinal_codes(cur.select(KEY, *cols), cur, cols)


def churn_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_customers(spark, data_dir).cache()
    cols = encodable_columns(cur)
    vocab = {c: v for c, v in encode.sorted_levels(cur, cols, most=10).items() if len(v) >= 3}
    dummies = encode.one_hot(vocab, drop_first=True)
    schema = "customer_id string, dummy string, value int"
    if not dummies:
        return spark.createDataFrame([], schema)
    arr = F.array(*[F.struct(F.lit(n).alias("dummy"), e.alias("value")) for n, e in dummies.items()])
    return cur.select(KEY, F.explode(arr).alias("d")).select(KEY, "d.dummy", "d.value")


SCALE_COLUMNS = ["tenure", "monthly_charges", "total_charges"]


def scale_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_customers(spark, data_dir)
    base = cur.select(
        KEY, F.col("tenure").cast("double").alias("tenure"), F.col("monthly_charges").cast("double").alias("monthly_charges"),
        F.trim(F.col("total_charges")).try_cast("double").alias("total_charges"),
    ).cache()
    fitted = {k: scale.apply_scaler(scale.fit_scaler(base, SCALE_COLUMNS, k)) for k in scale.SCALERS}
    arr = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[fitted[k][c].alias(k) for k in scale.SCALERS])
            for c in SCALE_COLUMNS
        ]
    )
    return base.select(KEY, F.explode(arr).alias("r")).select(KEY, "r.*")
