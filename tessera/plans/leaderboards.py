"""Model comparisons of the studies: clinical and churn leaderboards, scaler choice,
the passenger survival forest, house-price regressors and principal-component regression.

Preprocessing is always fitted on training rows and applied to the others.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.quantiles import quantile_table
from tessera.operators import encode, learners, metrics, outliers, scale, selection
from tessera.operators.sampling import holdout as plain_holdout
from tessera.operators.sampling import stratified_folds, stratified_holdout
from tessera.plans import churn, clinical, homes, passengers, players
from tessera.plans.clinical_models import PREP_DUMMIES, prepare_clinical
from tessera.sources import store


# ---- clinical -------------------------------------------------------------------------------

def _clinical_prepare(train: DataFrame, other: DataFrame):
    """Median fill, 7%-93% clipping, bands one-hot and standard scaling, fitted on ``train``."""
    meds = quantile_table(train, clinical.MEASURES, [0.5, 0.07, 0.93])
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(meds[c][0.5])) for c in clinical.MEASURES}
    clip = {
        c: F.when(F.col(c) < meds[c][0.07], F.lit(meds[c][0.07])).when(F.col(c) > meds[c][0.93], F.lit(meds[c][0.93])).otherwise(F.col(c))
        for c in clinical.MEASURES
    }
    tr = prepare_clinical(train.withColumns(filled).withColumns(clip))
    fitted_on = train.withColumns(filled).withColumns(clip)
    ot = prepare_clinical(other.withColumns(filled).withColumns(clip), fit_on=fitted_on)
    cols = [*clinical.MEASURES, *PREP_DUMMIES]
    return learners.assemble(tr, cols), learners.assemble(ot, cols)


def clinical_leaderboard(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    pts = clinical.clean_patients(spark, data_dir).cache()
    table, _ = selection.classifier_leaderboard(
        pts, clinical.KEY, clinical.LABEL, learners.classifier_families(), _clinical_prepare, folds=folds
    )
    return table


# ---- churn ----------------------------------------------------------------------------------

CHURN_TEXT = ["gender", "partner", "dependents", "phone_service", "multiple_lines", "internet_service", "online_security",
              "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies", "contract",
              "paperless_billing", "payment_method", "tenure_group", "has_internet", "family_size", "charge_band",
              "streaming_bundle"]
CHURN_NUMERIC = ["senior_citizen", "tenure", "monthly_charges", "total_charges", "avg_charge_per_tenure",
                 "monthly_by_total", "services_used"]


def churn_table(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = churn.current_customers(spark, data_dir)
    feats = churn.churn_features(cur)
    base = cur.drop("total_charges", "churn", "updated_at")
    return base.join(feats, churn.KEY).withColumn("row_id", F.xxhash64(churn.KEY))


def churn_prepare_fn(kind: str = "standard"):
    def prep(train: DataFrame, other: DataFrame):
        meds = quantile_table(train, CHURN_NUMERIC, [0.5, 0.07, 0.93])
        fill = {c: F.coalesce(F.col(c).cast("double"), F.lit(meds[c][0.5])) for c in CHURN_NUMERIC}
        clip = {c: F.when(F.col(c) < meds[c][0.07], F.lit(meds[c][0.07])).when(F.col(c) > meds[c][0.93], F.lit(meds[c][0.93])).otherwise(F.col(c)) for c in CHURN_NUMERIC}
        t2, o2 = (encode.with_ordinal_codes(d.withColumns(fill).withColumns(clip), train, CHURN_TEXT) for d in (train, other))
        t2, o2 = (d.withColumns({c: F.col(c).cast("double") for c in CHURN_TEXT}) for d in (t2, o2))
        t2 = t2.na.fill(-1.0, subset=CHURN_TEXT)
        o2 = o2.na.fill(-1.0, subset=CHURN_TEXT)
        cols = [*CHURN_NUMERIC, *CHURN_TEXT]
        params = scale.fit_scaler(t2, cols, kind)
        sc = scale.apply_scaler(params)
        return learners.assemble(t2.withColumns(sc), cols), learners.assemble(o2.withColumns(sc), cols)

    return prep


def churn_leaderboard(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    data = churn_table(spark, data_dir).cache()
    table, _ = selection.classifier_leaderboard(
        data, "row_id", "churn_flag", learners.classifier_families(), churn_prepare_fn(), folds=folds
    )
    return table


def scale_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of one probe model under each scaler fitted on training rows.

    The probe is an L2-penalised logistic regression without internal
    standardisation: a penalty makes the fit depend on the scale of its inputs
    (an unpenalised one gives the same predictions under every affine scaling).
    """
    data = churn_table(spark, data_dir).cache()
    split = stratified_holdout(data, "row_id", "churn_flag", 0.2, 17).cache()
    tr, te = split.where("split = 'train'"), split.where("split = 'test'")
    rows = []
    for kind in ["standard", "robust", "minmax", "none"]:
        a, b = churn_prepare_fn(kind)(tr, te)
        model = LogisticRegression(
            featuresCol="features", labelCol="churn_flag", maxIter=200, regParam=0.1, standardization=False
        ).fit(a)
        acc = model.transform(b).agg(F.avg((F.col("prediction") == F.col("churn_flag")).cast("double")).alias("a")).first()["a"]
        rows.append((kind, float(acc)))
    best = max(range(len(rows)), key=lambda i: (rows[i][1], -i))
    return spark.createDataFrame([(k, a, i == best) for i, (k, a) in enumerate(rows)], "scaler string, accuracy double, chosen boolean")


# ---- passengers -----------------------------------------------------------------------------

SURV_NUMERIC = ["pclass", "age_filled", "fare", "sib_sp", "parch", "family_size", "name_count", "name_word_count", "name_dr", "age_pclass", "cabin_bool"]
SURV_FLAGS = {"name_dr", "cabin_bool"}  # mostly 0: fences would erase them
SURV_TEXT = ["sex", "embarked", "title", "is_alone", "age_cat", "sex_cat"]


def survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, fence capping, mode fill, rare grouping, one-hot and scaling fitted on 70% of
    passengers; a 100-tree forest scores the 30% holdout. Holdout accuracy is written beside."""
    whole = passengers.passengers(spark, data_dir)
    p = stratified_holdout(whole, passengers.KEY, passengers.LABEL, 0.3, 17).cache()
    feats = passengers.survival_features(spark, data_dir, p.where("split = 'train'"))
    split = p.select(passengers.KEY, "split", passengers.LABEL, "sex", "embarked", "fare", "sib_sp", "parch", "pclass").join(
        feats.drop("family_size").join(p.select(passengers.KEY, (F.col("sib_sp") + F.col("parch") + 1).alias("family_size")), passengers.KEY),
        passengers.KEY,
    ).cache()
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    fm = outliers.fences(train, SURV_NUMERIC, 0.25, 0.75)
    med = quantile_table(train, SURV_NUMERIC, [0.5])
    num = {c: F.coalesce(F.col(c) if c in SURV_FLAGS else outliers.capped(c, fm[c]), F.lit(med[c][0.5])) for c in SURV_NUMERIC}
    from tessera.operators.profile import long_text

    counts = long_text(train, SURV_TEXT).groupBy("column", "level").count().collect()
    modes = {}
    for c in SURV_TEXT:
        best = sorted((-r["count"], r["level"]) for r in counts if r["column"] == c)
        modes[c] = best[0][1] if best else None
    filled = {c: F.coalesce(F.col(c), F.lit(modes[c])) for c in SURV_TEXT}
    keep = encode.frequent_levels(train.withColumns(filled), SURV_TEXT, 0.01)
    grouped = encode.rare_to_label(keep)
    t2 = train.withColumns(num).withColumns(filled).withColumns(grouped)
    vocab = encode.sorted_levels(t2, SURV_TEXT)
    hot = encode.one_hot(vocab)
    params = scale.fit_scaler(t2, SURV_NUMERIC, "standard")
    sc = scale.apply_scaler(params)
    cols = [*SURV_NUMERIC, *hot]

    def prep(d):
        d = d.withColumns(num).withColumns(filled).withColumns(grouped)
        d = d.withColumns({k: v.cast("double") for k, v in hot.items()}).withColumns(sc)
        return learners.assemble(d, cols)

    a, b = prep(train), prep(test)
    model = RandomForestClassifier(featuresCol="features", labelCol=passengers.LABEL, numTrees=100, seed=7).fit(a)
    scored = model.transform(b).select(
        passengers.KEY, passengers.LABEL, vector_to_array("probability")[1].alias("probability")
    ).withColumn("prediction", F.when(F.col("probability") >= 0.5, 1).otherwise(0)).cache()
    acc = scored.agg(F.avg((F.col("prediction") == F.col(passengers.LABEL)).cast("double")).alias("accuracy"))
    base = store.new_version(spark, "survival_model")
    acc.write.parquet(f"{base}/holdout_accuracy")
    store.write_marker(spark, f"{base}/_SUCCESS")
    return scored.select(passengers.KEY, passengers.LABEL, "prediction", "probability")


# ---- homes ----------------------------------------------------------------------------------

def price_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regressors of log price on a validation split of training homes, refit the best
    on all training homes (preprocessing refitted too) and predict the test homes."""
    all_homes = homes.homes(spark, data_dir)
    train_all = all_homes.where(F.col(homes.SPLIT) == "train")
    cut = plain_holdout(train_all, homes.KEY, 0.2, 17).cache()
    fit_part = cut.where("split = 'train'").drop("split")
    wide, names = homes.price_inputs(spark, data_dir, fit_part)
    wide = wide.withColumn("__y", F.log(F.col(homes.LABEL)))
    data = learners.assemble(wide, names).cache()
    ids = cut.select(homes.KEY, "split")
    tr = data.join(ids.where("split = 'train'"), homes.KEY, "left_semi")
    va = data.join(ids.where("split = 'test'"), homes.KEY, "left_semi")
    fams = learners.regressor_families()
    fams.pop("catboost_preset", None)
    board = selection.regressor_leaderboard(tr, va, homes.KEY, "__y", fams)
    best = max(board, key=lambda n: (board[n]["r2"] if board[n]["r2"] is not None else -math.inf))
    rows = [(n, s["r2"], s["rmse"], s["mae"], s["r"], n == best) for n, s in board.items()]
    out = store.new_version(spark, "price_leaderboard")
    spark.createDataFrame(rows, "model string, r2 double, rmse double, mae double, r double, best boolean").write.parquet(out + "/table")
    store.write_marker(spark, f"{out}/_SUCCESS")
    wide2, names2 = homes.price_inputs(spark, data_dir, train_all)
    data2 = learners.assemble(wide2.withColumn("__y", F.log(F.col(homes.LABEL))), names2).cache()
    scorer = fams[best](data2.where(F.col(homes.SPLIT) == "train"), "__y", homes.KEY)
    pred = scorer(data2.where(F.col(homes.SPLIT) == "test"))
    return pred.select(homes.KEY, F.exp("score").alias("predicted_price"))


def price_adaboost(spark: SparkSession, data_dir: str, rounds: int = 50) -> DataFrame:
    """Predict house prices by adaptive boosting of small trees, fitted on four fifths of the training homes.

    ``split`` is ``validation`` for the other fifth and ``test`` for homes without a known price.
    """
    all_homes = homes.homes(spark, data_dir)
    priced = all_homes.where((F.col(homes.SPLIT) == "train") & F.col(homes.LABEL).isNotNull())
    cut = plain_holdout(priced.select(homes.KEY), homes.KEY, 0.2, 17).cache()
    train = priced.join(cut.where("split = 'train'"), homes.KEY, "left_semi")
    wide, names = homes.price_inputs(spark, data_dir, train)
    data = learners.assemble(wide, names).select(homes.KEY, homes.LABEL, "features").cache()
    fitted_on = learners.for_fitting(data.join(cut.where("split = 'train'"), homes.KEY, "left_semi"), data.count())
    trees = learners.adaboost_regressor(fitted_on, homes.LABEL, homes.KEY, rounds)
    split = F.coalesce(F.when(F.col("split") == "test", "validation").otherwise(F.col("split")), F.lit("test"))
    placed = data.join(cut, homes.KEY, "left").withColumn("split", split)
    if not trees:
        return placed.select(homes.KEY, "split", homes.LABEL, F.lit(None).cast("double").alias("predicted_price"))
    return learners.weighted_median(trees, placed, "predicted_price").select(homes.KEY, "split", homes.LABEL, "predicted_price")


# ---- players --------------------------------------------------------------------------------

def pc_regression(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 17) -> DataFrame:
    """CV RMSE of linear and tree regression of salary on three components plus coded categories.

    Standardisation and components are fitted on each fold's training rows.
    """
    p = players.players(spark, data_dir).where(F.col(players.LABEL).isNotNull()).withColumns(players.category_codes())
    p = stratified_folds(p, players.KEY, None, folds, seed).cache()
    res = {"linear": [], "tree": []}
    for f in range(1, folds + 1):
        tr, va = p.where(F.col("fold") != f), p.where(F.col("fold") == f)
        _, vecs = players.principal_components(tr, players.STATS)
        row = tr.agg(*[F.avg(c).alias(f"m_{c}") for c in players.STATS], *[F.stddev_pop(c).alias(f"s_{c}") for c in players.STATS]).first()
        z = {c: (F.col(c) - row[f"m_{c}"]) / (row[f"s_{c}"] or 1.0) if row[f"s_{c}"] else F.lit(0.0) for c in players.STATS}
        pcs = {}
        for j in range(3):
            e = F.lit(0.0)
            for i, c in enumerate(players.STATS):
                e = e + z[c] * F.lit(float(vecs[i, j]))
            pcs[f"pc{j + 1}"] = e
        cols = [*pcs, *players.CATEGORIES]
        a = learners.assemble(tr.withColumns(pcs), cols)
        b = learners.assemble(va.withColumns(pcs), cols)
        for name, est in (("linear", LinearRegression(featuresCol="features", labelCol=players.LABEL)),
                          ("tree", DecisionTreeRegressor(featuresCol="features", labelCol=players.LABEL, maxDepth=5, seed=7))):
            m = est.fit(a)
            rmse = metrics.regression_metrics(m.transform(b), players.LABEL, "prediction").first()["rmse"]
            res[name].append(rmse)
    return spark.createDataFrame([(k, float(np.mean(v))) for k, v in res.items()], "model string, cv_rmse double")
