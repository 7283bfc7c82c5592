"""Neighbour-based jobs: kNN classification, local outlier scores, approximate neighbours, kNN fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import neighbors
from tessera.plans import clinical, players
from tessera.plans.clinical import KEY, LABEL, MEASURES


def standardise(df: DataFrame, cols, fit_on: DataFrame | None = None) -> DataFrame:
    """(x - mean) / population deviation per column, 0 for a constant column."""
    fit = fit_on if fit_on is not None else df
    row = fit.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    exprs = {}
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        exprs[c] = (F.col(c).cast("double") - F.lit(m)) / F.lit(s) if s else F.lit(0.0)
    return df.withColumns(exprs)


def patient_points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    pts = clinical.complete_patients(spark, data_dir).cache()
    z = standardise(pts, MEASURES)
    return pts, neighbors.as_points(z, KEY, MEASURES).cache()


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Vote of the k nearest complete patients (the patient itself among them)."""
    pts, points = patient_points(spark, data_dir)
    nb = neighbors.knn_join(points, points, k, exclude_self=False)
    labels = pts.select(F.col(KEY).alias("rid"), F.col(LABEL).alias("y"))
    votes = nb.join(labels, "rid").groupBy("qid").agg(F.avg("y").alias("probability"))
    return votes.select(
        F.col("qid").alias(KEY), F.when(F.col("probability") > 0.5, 1).otherwise(0).alias("prediction"), "probability"
    )


def lof_scores(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    _, points = patient_points(spark, data_dir)
    nb = neighbors.knn_join(points, points, k, exclude_self=True).cache()
    return neighbors.lof(nb, k).select(F.col("id").alias(KEY), (-F.col("lof")).alias("score"))


def lof_filter(spark: SparkSession, data_dir: str, rank: int = 3, k: int = 20) -> DataFrame:
    """Keep patients whose score is at least the score at 0-based position ``rank`` in ascending order."""
    scores = lof_scores(spark, data_dir, k).cache()
    cut = scores.orderBy("score", KEY).offset(rank).limit(1).collect()
    if not cut:
        return scores.withColumn("threshold", F.lit(None).cast("double")).limit(0)
    t = cut[0]["score"]
    return scores.where(F.col("score") >= t).withColumn("threshold", F.lit(t))


def approx_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five neighbours per complete patient, nearly always the nearest, at a cost that grows with the rows only."""
    _, points = patient_points(spark, data_dir)
    nb = neighbors.approximate_neighbours(points, k)
    return nb.select(F.col("qid").alias(KEY), F.col("rid").alias("neighbour_id"), "distance", F.col("rank").cast("int"))


def salary_knn_fill(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Mean salary of the k nearest paid players for every unpaid player, statistics standardised."""
    p = players.players(spark, data_dir).cache()
    z = standardise(p, players.STATS)
    q = neighbors.as_points(z.where(F.col(players.LABEL).isNull()), players.KEY, players.STATS)
    r = neighbors.as_points(z.where(F.col(players.LABEL).isNotNull()), players.KEY, players.STATS)
    nb = neighbors.knn_join(q, r, k)
    pay = p.select(F.col(players.KEY).alias("rid"), F.col(players.LABEL).alias("s"))
    return nb.join(pay, "rid").groupBy("qid").agg(F.avg("s").alias("estimate")).select(
        F.col("qid").alias(players.KEY), "estimate"
    )
