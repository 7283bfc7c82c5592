"""Hyper-parameter search for the outcome classifier: exhaustive grids and sampled combinations.

Each family's candidates are scored by cross-validated ROC AUC with MLlib's
``CrossValidator`` over a fixed, seeded fold column, fitting candidates
concurrently. The result lists every candidate with its mean AUC and marks the
best of each search.
"""

from __future__ import annotations

import json
import random

from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession

from tessera.operators.sampling import stratified_folds
from tessera.plans.clinical import KEY, LABEL
from tessera.plans.clinical_models import assembled_prepared

# Exhaustive grids per family: parameter name -> candidate values.
GRIDS = {
    "decision_tree": {"maxDepth": [3, 5, 8], "minInstancesPerNode": [1, 10]},
    "random_forest": {"numTrees": [50, 100], "maxDepth": [5, 8]},
    "gradient_boosting": {"maxIter": [50, 100], "maxDepth": [3, 5]},
}
# Ranges sampled by the random search: integer (lo, hi) or a list of choices.
RANGES = {
    "decision_tree": {"maxDepth": (2, 12), "minInstancesPerNode": (1, 40)},
    "random_forest": {"numTrees": (20, 120), "maxDepth": (3, 10), "featureSubsetStrategy": ["sqrt", "log2", "onethird"]},
    "gradient_boosting": {"maxIter": (20, 120), "maxDepth": (2, 6), "stepSize": [0.03, 0.1, 0.3]},
}


def _estimator(family: str):
    common = {"featuresCol": "features", "labelCol": LABEL, "seed": 7}
    return {
        "decision_tree": DecisionTreeClassifier(**common),
        "random_forest": RandomForestClassifier(**common),
        "gradient_boosting": GBTClassifier(**common),
    }[family]


def _sample(rng: random.Random, ranges: dict) -> dict:
    out = {}
    for k, v in ranges.items():
        out[k] = rng.choice(v) if isinstance(v, list) else rng.randint(v[0], v[1])
    return out


def _run(family: str, combos: list[dict], data: DataFrame, threads: int) -> list[tuple[dict, float]]:
    est = _estimator(family)
    maps = [{est.getParam(k): v for k, v in c.items()} for c in combos]
    ev = BinaryClassificationEvaluator(labelCol=LABEL, rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    cv = CrossValidator(estimator=est, estimatorParamMaps=maps, evaluator=ev, foldCol="fold", parallelism=threads)
    model = cv.fit(data)
    return list(zip(combos, model.avgMetrics))


def model_search(
    spark: SparkSession, data_dir: str, n_iter: int = 100, folds: int = 3, seed: int = 17, threads: int = 8
) -> DataFrame:
    data = stratified_folds(assembled_prepared(spark, data_dir), KEY, LABEL, folds, seed)
    data = data.withColumn("fold", data["fold"] - 1).cache()
    rows = []
    for family, grid in GRIDS.items():
        combos = [{}]
        for k, values in grid.items():
            combos = [{**c, k: v} for c in combos for v in values]
        for params, auc in _run(family, combos, data, threads):
            rows.append(("grid", family, json.dumps(params, sort_keys=True), float(auc)))
    rng = random.Random(seed)
    sampled: dict[str, list[dict]] = {f: [] for f in RANGES}
    for _ in range(n_iter):
        family = rng.choice(sorted(RANGES))
        sampled[family].append(_sample(rng, RANGES[family]))
    for family, combos in sampled.items():
        if combos:
            for params, auc in _run(family, combos, data, threads):
                rows.append(("random", family, json.dumps(params, sort_keys=True), float(auc)))
    best = {}
    for i, (search, _, _, auc) in enumerate(rows):
        if search not in best or auc > rows[best[search]][3]:
            best[search] = i
    out = [(s, f, p, a, best[s] == i) for i, (s, f, p, a) in enumerate(rows)]
    return spark.createDataFrame(out, "search string, model string, params string, cv_auc double, best boolean")
