"""Model comparison: holdout and cross-validated scores per family, fitted concurrently.

Each fit is a Spark job submitted from a small thread pool; each task returns
only its few metric numbers, so the driver never holds predictions.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import metrics
from tessera.operators.sampling import stratified_folds, stratified_holdout

THREADS = 8


def _class_stats(scored: DataFrame, label: str) -> dict:
    s = scored.withColumn("__pred", F.when(F.col("score") >= 0.5, 1).otherwise(0)).cache()
    rates = metrics.binary_metrics(s, label, "__pred").first()
    auc = metrics.auc_by(s, label, "score").first()
    return {**rates.asDict(), "roc_auc": auc["auc"]}


def classifier_leaderboard(
    data: DataFrame, key: str, label: str, families: dict[str, Callable], prepare: Callable,
    test_size: float = 0.2, folds: int = 10, seed: int = 17,
) -> tuple[DataFrame, dict]:
    """Holdout accuracy, precision, recall, F1 and AUC, and CV accuracy on training rows, per family.

    ``prepare(train, other)`` fits preprocessing on ``train`` and returns both
    prepared with a ``features`` vector, so no statistic sees held-out rows.
    Returns the table and the best family refit on all training rows.
    """
    spark = data.sparkSession
    split = stratified_holdout(data, key, label, test_size, seed).cache()
    train_raw = split.where(F.col("split") == "train").drop("split")
    test_raw = split.where(F.col("split") == "test").drop("split")
    train, test = prepare(train_raw, test_raw)
    train, test = train.cache(), test.cache()
    folded = stratified_folds(train_raw.select(key, label), key, label, folds, seed).select(key, "fold")
    cv_sets = {}
    for f in range(1, folds + 1):
        tr = train_raw.join(folded.where(F.col("fold") != f), key, "left_semi")
        va = train_raw.join(folded.where(F.col("fold") == f), key, "left_semi")
        cv_sets[f] = (tr, va)

    def holdout(name):
        scorer = families[name](train, label, key)
        return name, _class_stats(scorer(test).join(test.select(key, label), key), label)

    def cv(task):
        name, f = task
        tr, va = prepare(*cv_sets[f])
        scorer = families[name](tr, label, key)
        s = scorer(va).join(va.select(key, label), key)
        acc = s.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("double")).alias("a")).first()["a"]
        return name, acc

    names = list(families)
    with ThreadPoolExecutor(THREADS) as pool:
        hold = dict(pool.map(holdout, names))
        accs = list(pool.map(cv, [(n, f) for n in names for f in range(1, folds + 1)]))
    cv_acc = {n: float(np.mean([a for m, a in accs if m == n])) for n in names}
    best = max(names, key=lambda n: (hold[n]["accuracy"], -names.index(n)))
    rows = [
        (n, hold[n]["accuracy"], hold[n]["precision"], hold[n]["recall"], hold[n]["f1"], hold[n]["roc_auc"], cv_acc[n], n == best)
        for n in names
    ]
    table = spark.createDataFrame(
        rows,
        "model string, accuracy double, precision double, recall double, f1 double, roc_auc double, cv_accuracy double, best boolean",
    )
    refit = families[best](train, label, key)
    return table, {"best": best, "scorer": refit, "train": train, "test": test}


def _reg_stats(scored: DataFrame, label: str) -> dict:
    m = metrics.regression_metrics(scored, label, "score").first()
    r = metrics.line_fit(scored, "score", label).first()
    return {"r2": m["r2"], "rmse": m["rmse"], "mae": m["mae"], "r": r["r"]}


def regressor_leaderboard(
    train: DataFrame, valid: DataFrame, key: str, label: str, families: dict[str, Callable], threads: int = THREADS
) -> dict[str, dict]:
    """Validation R2, RMSE, MAE and r per family; fits run concurrently."""

    def run(name):
        scorer = families[name](train, label, key)
        return name, _reg_stats(scorer(valid).join(valid.select(key, label), key), label)

    with ThreadPoolExecutor(threads) as pool:
        return dict(pool.map(run, list(families)))
