"""District crime rates: min-max scaled k-means, the elbow curve and cluster profiles."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.quantiles import exact_quantiles
from tessera.operators import scale
from tessera.sources.tables import read_table

KEY = "district"
FEATURES = ["murder", "assault", "urban_pop", "rape"]


def scaled_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = read_table(spark, data_dir, "districts")
    scaled = scale.scale(d.select(KEY, *FEATURES), FEATURES, "minmax")
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(scaled).select(KEY, "features").cache()


def fit_kmeans(data: DataFrame, k: int, seed: int, max_iter: int = 300):
    """Lloyd's iterations from a k-means|| start, run to a fixed point (tol 0)."""
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features").fit(data)


def best_of_starts(data: DataFrame, k: int, starts: int = 4, threads: int = 4):
    """Several seeded starts fitted concurrently; the lowest within-cluster sum of squares wins."""
    with ThreadPoolExecutor(threads) as pool:
        models = list(pool.map(lambda s: fit_kmeans(data, k, s), range(1, starts + 1)))
    return min(models, key=lambda m: m.summary.trainingCost)


def _numbered(assigned: DataFrame) -> DataFrame:
    """Clusters numbered 1.. in order of their first district by name."""
    first = assigned.groupBy("prediction").agg(F.min(KEY).alias("__first"))
    from pyspark.sql import Window

    num = first.withColumn("cluster", F.row_number().over(Window.orderBy("__first")).cast("int"))
    return assigned.join(num, "prediction").select(KEY, "cluster")


def district_kmeans(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    data = scaled_districts(spark, data_dir)
    model = best_of_starts(data, k)
    return _numbered(model.transform(data))


def cluster_profile(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Count, mean and interpolated median of the raw features per cluster of ``district_kmeans``."""
    labels = district_kmeans(spark, data_dir, k).cache()
    raw = read_table(spark, data_dir, "districts").join(labels, KEY)
    long = raw.select("cluster", *[F.col(c).cast("double").alias(c) for c in FEATURES]).unpivot(
        ["cluster"], FEATURES, "column_name", "v"
    )
    stats = long.groupBy("cluster", "column_name").agg(F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"))
    med = exact_quantiles(raw, FEATURES, [0.5], by=["cluster"]).select(
        "cluster", F.col("column").alias("column_name"), F.col("value").alias("median")
    )
    return stats.join(med, ["cluster", "column_name"], "left").select("cluster", "column_name", "count", "mean", "median")


def total_sum_of_squares(data: DataFrame) -> float:
    from pyspark.ml.functions import vector_to_array

    arr = data.select(vector_to_array("features").alias("a"))
    n = len(FEATURES)
    row = arr.agg(*[F.var_pop(F.col("a")[i]).alias(f"v{i}") for i in range(n)], F.count(F.lit(1)).alias("n")).first()
    return float(sum(row[f"v{i}"] or 0.0 for i in range(n)) * row["n"])


def knee(ks: list[int], costs: list[float]) -> int:
    """The k farthest below the chord from the first to the last point, both axes scaled to [0, 1]."""
    if len(ks) < 3:
        return ks[0]
    k0, k1, c0, c1 = ks[0], ks[-1], max(costs), min(costs)
    span_c = (c0 - c1) or 1.0
    best, gap = ks[0], -1.0
    for k, c in zip(ks, costs):
        x = (k - k0) / (k1 - k0)
        y = (c - c1) / span_c
        chord = 1.0 - x
        if chord - y > gap:
            best, gap = k, chord - y
    return best


def kmeans_elbow(spark: SparkSession, data_dir: str, k_max: int = 29) -> DataFrame:
    """Within-cluster sum of squares for k = 1..k_max, the knee marked.

    The knee has a row for each district, with its cluster there; other k have one row.
    """
    data = scaled_districts(spark, data_dir)
    n = data.count()
    ks = [k for k in range(1, k_max + 1) if k <= n]
    with ThreadPoolExecutor(4) as pool:
        fitted = dict(zip(ks[1:], pool.map(lambda k: fit_kmeans(data, k, 1), ks[1:])))
    costs = [total_sum_of_squares(data)] + [fitted[k].summary.trainingCost for k in ks[1:]]
    chosen = knee(ks, costs)
    rows = [(k, float(c), k == chosen) for k, c in zip(ks, costs)]
    curve = spark.createDataFrame(rows, "k int, inertia double, knee boolean")
    placed = fitted[chosen].transform(data) if chosen in fitted else data.withColumn("prediction", F.lit(0))
    return curve.join(_numbered(placed).withColumn("k", F.lit(chosen)), "k", "left")
