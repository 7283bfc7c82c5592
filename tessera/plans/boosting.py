"""Gradient-boosted salary models with squared, absolute or quantile loss, tuned by cross-validation.

Squared and absolute loss use MLlib's ``GBTRegressor``. Quantile loss, which
MLlib lacks, is boosted here (Friedman 2001): each round fits an MLlib
regression tree to the pinball-loss gradient, reads each row's leaf through
``leafCol``, and sets every leaf's step to the exact alpha-quantile of the
residuals in it (one grouped quantile job, bounded by the number of leaves).
Each round is checkpointed.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.quantiles import exact_quantiles, quantile_table
from tessera.operators.sampling import stratified_folds
from tessera.plans import players

FEATURES = [*players.STATS, *players.CATEGORIES]
# Tuning grid: (loss, alpha, max_depth, rounds).
GRID = [
    ("squared", None, 3, 50), ("squared", None, 5, 50),
    ("absolute", None, 3, 50), ("absolute", None, 5, 50),
    ("quantile", 0.5, 3, 15), ("quantile", 0.9, 3, 15),
]


def _pinball(alpha: float, r):
    return F.when(r > 0, alpha * r).otherwise((alpha - 1) * r)


def fit_quantile_boost(train: DataFrame, label: str, alpha: float, depth: int, rounds: int, rate: float = 0.1):
    """Returns (f0, [(tree, {leaf: step})]) of quantile-loss boosting on ``train`` (with ``features``)."""
    f0 = quantile_table(train, [label], [alpha])[label][alpha]
    cur = train.select("__id", "features", F.col(label).cast("double").alias("__y")).withColumn("__f", F.lit(f0))
    stages = []
    for _ in range(rounds):
        cur = cur.withColumn("__r", F.col("__y") - F.col("__f"))
        cur = cur.withColumn("__g", F.when(F.col("__r") > 0, F.lit(alpha)).otherwise(F.lit(alpha - 1))).checkpoint()
        tree = DecisionTreeRegressor(featuresCol="features", labelCol="__g", maxDepth=depth, leafCol="__leaf", seed=7).fit(cur)
        leaved = tree.transform(cur).select("__id", "features", "__y", "__f", "__r", "__leaf")
        steps = {r["__leaf"]: r["value"] for r in exact_quantiles(leaved, ["__r"], [alpha], by=["__leaf"]).collect()}
        m = F.create_map(*[x for k, v in steps.items() for x in (F.lit(k), F.lit(float(v)))])
        cur = leaved.withColumn("__f", F.col("__f") + F.lit(rate) * F.coalesce(F.element_at(m, F.col("__leaf")), F.lit(0.0)))
        cur = cur.select("__id", "features", "__y", "__f")
        stages.append((tree, steps))
    return f0, stages, rate


def predict_quantile_boost(model, df: DataFrame) -> DataFrame:
    f0, stages, rate = model
    cur = df.withColumn("__f", F.lit(f0))
    for tree, steps in stages:
        m = F.create_map(*[x for k, v in steps.items() for x in (F.lit(k), F.lit(float(v)))])
        cur = tree.transform(cur).withColumn("__f", F.col("__f") + F.lit(rate) * F.coalesce(F.element_at(m, F.col("__leaf")), F.lit(0.0))).drop("__leaf", "prediction")
    return cur.withColumnRenamed("__f", "score")


def quantile_boosting(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = 17) -> DataFrame:
    """One row per grid setting: CV RMSE, MAE and pinball loss; best marks the lowest loss per loss type."""
    p = players.players(spark, data_dir).where(F.col(players.LABEL).isNotNull()).withColumns(players.category_codes())
    p = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(p)
    p = stratified_folds(p.withColumn("__id", F.col(players.KEY)), players.KEY, None, folds, seed).cache()
    rows = []
    for loss, alpha, depth, rounds in GRID:
        scores = []
        for f in range(1, folds + 1):
            tr, va = p.where(F.col("fold") != f), p.where(F.col("fold") == f)
            if loss == "quantile":
                pred = predict_quantile_boost(fit_quantile_boost(tr, players.LABEL, alpha, depth, rounds), va)
            else:
                m = GBTRegressor(featuresCol="features", labelCol=players.LABEL, lossType=loss, maxDepth=depth, maxIter=rounds, seed=7).fit(tr)
                pred = m.transform(va).withColumn("score", F.col("prediction"))
            r = F.col(players.LABEL) - F.col("score")
            got = pred.agg(
                F.sqrt(F.avg(r * r)).alias("rmse"), F.avg(F.abs(r)).alias("mae"),
                F.avg(_pinball(alpha if alpha is not None else 0.5, r)).alias("pin"),
            ).first()
            scores.append((got["rmse"], got["mae"], got["pin"]))
        mean = [sum(s[i] for s in scores) / len(scores) for i in range(3)]
        rows.append((loss, alpha, depth, rounds, *mean))
    key = {"squared": 4, "absolute": 5, "quantile": 6}
    best = {}
    for i, r in enumerate(rows):
        k = (r[0], r[1])
        if k not in best or r[key[r[0]]] < rows[best[k]][key[r[0]]]:
            best[k] = i
    out = [(*r, best[(r[0], r[1])] == i) for i, r in enumerate(rows)]
    schema = "loss string, alpha double, max_depth int, rounds int, cv_rmse double, cv_mae double, cv_pinball double, best boolean"
    return spark.createDataFrame(out, schema)
