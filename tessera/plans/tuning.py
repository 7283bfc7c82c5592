"""Adaptive tuning of a boosted-tree churn model.

Trials run in rounds of concurrent Spark fits. The first round samples the
search space at random; each later round samples half its trials at random and
half near the best trials so far (log-scale ranges perturbed in log space,
integers by a few steps, categories kept or redrawn). Every trial is scored by
ROC AUC on a stratified validation split of training customers, never on the
test rows. The result is the full trial history.
"""

from __future__ import annotations

import json
import math
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics
from tessera.operators.sampling import stratified_holdout
from tessera.plans.leaderboards import churn_prepare_fn, churn_table

# Search space: ("int", lo, hi), ("log", lo, hi), ("float", lo, hi) or ("cat", choices).
SPACE = {
    "maxIter": ("int", 20, 120),
    "maxDepth": ("int", 2, 7),
    "stepSize": ("log", 0.01, 0.5),
    "subsamplingRate": ("float", 0.5, 1.0),
    "featureSubsetStrategy": ("cat", ["all", "sqrt", "log2", "onethird"]),
}


def _draw(rng: random.Random) -> dict:
    out = {}
    for k, spec in SPACE.items():
        if spec[0] == "int":
            out[k] = rng.randint(spec[1], spec[2])
        elif spec[0] == "log":
            out[k] = math.exp(rng.uniform(math.log(spec[1]), math.log(spec[2])))
        elif spec[0] == "float":
            out[k] = rng.uniform(spec[1], spec[2])
        else:
            out[k] = rng.choice(spec[1])
    return out


def _near(rng: random.Random, base: dict) -> dict:
    out = {}
    for k, spec in SPACE.items():
        v = base[k]
        if spec[0] == "int":
            step = max(1, (spec[2] - spec[1]) // 10)
            out[k] = min(spec[2], max(spec[1], v + rng.randint(-step, step)))
        elif spec[0] == "log":
            out[k] = min(spec[2], max(spec[1], math.exp(math.log(v) + rng.gauss(0, 0.3))))
        elif spec[0] == "float":
            out[k] = min(spec[2], max(spec[1], v + rng.gauss(0, 0.05)))
        else:
            out[k] = v if rng.random() < 0.7 else rng.choice(spec[1])
    return out


def churn_tuning(
    spark: SparkSession, data_dir: str, trials: int = 100, per_round: int = 10, seed: int = 17, threads: int = 8
) -> DataFrame:
    data = churn_table(spark, data_dir).cache()
    outer = stratified_holdout(data, "row_id", "churn_flag", 0.2, seed)
    train = outer.where("split = 'train'").drop("split")
    inner = stratified_holdout(train, "row_id", "churn_flag", 0.2, seed + 1).cache()
    fit_rows, val_rows = churn_prepare_fn()(inner.where("split = 'train'"), inner.where("split = 'test'"))
    fit_rows, val_rows = fit_rows.cache(), val_rows.cache()

    def run(params: dict) -> float:
        model = GBTClassifier(featuresCol="features", labelCol="churn_flag", seed=7, **params).fit(fit_rows)
        scored = model.transform(val_rows).select("churn_flag", vector_to_array("probability")[1].alias("p"))
        return float(metrics.auc_by(scored, "churn_flag", "p").first()["auc"])

    rng = random.Random(seed)
    history: list[tuple[int, int, dict, float]] = []
    rounds = math.ceil(trials / per_round)
    with ThreadPoolExecutor(threads) as pool:
        for rnd in range(1, rounds + 1):
            n = min(per_round, trials - len(history))
            if not history:
                cands = [_draw(rng) for _ in range(n)]
            else:
                top = sorted(history, key=lambda t: -t[3])[:3]
                cands = [_near(rng, top[i % len(top)][2]) if i % 2 == 0 else _draw(rng) for i in range(n)]
            for params, auc in zip(cands, pool.map(run, cands)):
                history.append((len(history) + 1, rnd, params, auc))
    best = max(history, key=lambda t: (t[3], -t[0]))[0]
    rows = [(t, r, json.dumps(p, sort_keys=True), a, t == best) for t, r, p, a in history]
    return spark.createDataFrame(rows, "trial int, round int, params string, validation_auc double, best boolean")
