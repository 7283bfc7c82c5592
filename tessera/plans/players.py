"""Player salaries: ingestion, derived rates, outlier fences, correlation, components and penalised fits."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.quantiles import quantile_table
from tessera.functions.stats import safe_corr, safe_div
from tessera.operators import linear, outliers
from tessera.operators.profile import INTEGER_TYPES, NUMERIC_TYPES, columns_of
from tessera.sources import store
from tessera.sources.tables import read_table

KEY, LABEL = "player_id", "salary"
SEASON = ["at_bat", "hits", "hm_run", "runs", "rbi", "walks"]
CAREER = ["c_at_bat", "c_hits", "c_hm_run", "c_runs", "c_rbi", "c_walks"]
FIELDING = ["put_outs", "assists", "errors"]
STATS = ["at_bat", "hits", "hm_run", "runs", "rbi", "walks", "years", *CAREER, *FIELDING]
CATEGORIES = {"league": ("A", "N"), "division": ("E", "W"), "new_league": ("A", "N")}


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players")


def _problem():
    c = F.col
    rule = None
    checks = [(c(x) < 0, f"{x} negative") for x in STATS]
    checks += [(c(cc) < c(s), f"{cc} below {s}") for cc, s in zip(CAREER, SEASON)]
    checks += [(c("years") < 1, "years below 1")]
    checks += [(~c(k).isin(*v) | c(k).isNull(), f"{k} unknown") for k, v in CATEGORIES.items()]
    for cond, reason in checks:
        rule = F.when(cond, reason) if rule is None else rule.when(cond, reason)
    return rule


def players_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    p = players(spark, data_dir).withColumn("problem", _problem())
    base = store.new_version(spark, "players_clean")
    clean = p.where(F.col("problem").isNull()).drop("problem").withColumn("labelled", F.col(LABEL).isNotNull())
    clean.write.parquet(f"{base}/clean")
    p.where(F.col("problem").isNotNull()).withColumnRenamed("problem", "reason").write.parquet(f"{base}/quarantine")
    store.write_marker(spark, f"{base}/_SUCCESS")
    return spark.read.schema(clean.schema).parquet(f"{base}/clean")


# Ratios that get 0.00001 added after dividing.
NUDGED = [
    ("hmrun_per_run", "hm_run", "runs"), ("atbat_per_hit", "at_bat", "hits"), ("rbi_share", "rbi", "c_rbi"),
    ("walks_per_year", "walks", "years"), ("rbi_per_year", "rbi", "years"), ("putouts_per_year", "put_outs", "years"),
    ("catbat_per_chit", "c_at_bat", "c_hits"),
]
PER_YEAR = [
    ("cat_bat_per_year", "c_at_bat"), ("chits_per_year", "c_hits"), ("chmrun_per_year", "c_hm_run"),
    ("cruns_per_year", "c_runs"), ("crbi_per_year", "c_rbi"), ("cwalks_per_year", "c_walks"),
]


def salary_feature_columns() -> dict:
    c = F.col

    def d(x):
        return c(x).cast("double")

    out = {name: safe_div(c(src), c("years")) for name, src in PER_YEAR}
    out.update({name: safe_div(c(a), c(b)) + F.lit(0.00001) for name, a, b in NUDGED})
    out["errors_per_cwalks"] = safe_div(100 * d("errors"), c("c_walks"))
    out["batting_avg"] = safe_div(c("hits"), c("at_bat"))
    out["power"] = safe_div(d("hits") + 4 * d("hm_run"), c("at_bat"))
    out["on_base"] = safe_div(d("hits") + d("walks"), d("at_bat") + d("walks"))
    out["fielding"] = safe_div(d("assists") + d("put_outs"), d("assists") + d("put_outs") + d("errors"))
    out["experience"] = d("years") * d("c_at_bat")
    out["runs_per_hit"] = safe_div(c("c_runs"), c("c_hits"))
    out["rbi_per_hit"] = safe_div(c("c_rbi"), c("c_hits"))
    return out


def salary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return players(spark, data_dir).select(KEY, *[e.alias(n) for n, e in salary_feature_columns().items()])


def numeric_columns(p: DataFrame) -> list[str]:
    return columns_of(p, NUMERIC_TYPES, exclude=(KEY,))


def integer_columns(p: DataFrame) -> list[str]:
    return columns_of(p, INTEGER_TYPES, exclude=(KEY,))


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    p = players(spark, data_dir).cache()
    cols = numeric_columns(p)
    q = quantile_table(p, cols, [0.25, 0.5, 0.75])
    f = {c: (q[c][0.25] - 1.5 * (q[c][0.75] - q[c][0.25]), q[c][0.75] + 1.5 * (q[c][0.75] - q[c][0.25])) if q[c][0.25] is not None else (None, None) for c in cols}
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        lo, hi = f[c]
        if lo is None:
            aggs += [F.lit(None).cast("double").alias(f"lw_{c}"), F.lit(None).cast("double").alias(f"uw_{c}"), F.lit(0).alias(f"nb_{c}"), F.lit(0).alias(f"na_{c}")]
            continue
        aggs += [
            F.min(F.when(x >= lo, x)).alias(f"lw_{c}"), F.max(F.when(x <= hi, x)).alias(f"uw_{c}"),
            F.count_if(x < lo).alias(f"nb_{c}"), F.count_if(x > hi).alias(f"na_{c}"),
        ]
    row = p.agg(*aggs).first()
    rows = []
    for c in cols:
        q1, m, q3 = q[c][0.25], q[c][0.5], q[c][0.75]
        rows.append((c, q1, m, q3, None if q1 is None else q3 - q1, row[f"lw_{c}"], row[f"uw_{c}"], int(row[f"nb_{c}"]), int(row[f"na_{c}"])))
    schema = "column_name string, q1 double, median double, q3 double, iqr double, lower_whisker double, upper_whisker double, n_below bigint, n_above bigint"
    return spark.createDataFrame(rows, schema)


def outlier_report(spark: SparkSession, data_dir: str, lo: float = 0.10, hi: float = 0.90) -> DataFrame:
    p = players(spark, data_dir).cache()
    cols = numeric_columns(p)
    fm = outliers.fences(p, cols, lo, hi)
    n = outliers.outlier_counts(p, fm)
    rows = [(c, fm[c][0], fm[c][1], n[c], n[c] > 0) for c in cols]
    return spark.createDataFrame(rows, "column_name string, lower double, upper double, n_outliers bigint, has_outliers boolean")


def outlier_cap(spark: SparkSession, data_dir: str, lo: float = 0.10, hi: float = 0.90) -> DataFrame:
    p = players(spark, data_dir).cache()
    cols = integer_columns(p)
    fm = outliers.fences(p, cols, lo, hi)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), outliers.capped(c, fm[c]).alias("value")) for c in cols])
    return p.select(KEY, F.explode(arr).alias("v")).select(KEY, "v.column_name", "v.value")


def outlier_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    p = players(spark, data_dir).cache()
    cols = integer_columns(p)
    fm = outliers.fences(p, cols, 0.25, 0.75)
    any_out = F.lit(False)
    for c in cols:
        any_out = any_out | outliers.beyond(c, fm[c])
    return p.where(~any_out).select(KEY, LABEL)


def correlated_columns(spark: SparkSession, data_dir: str, limit: float = 0.90) -> DataFrame:
    p = players(spark, data_dir)
    cols = numeric_columns(p)
    from tessera.functions.stats import pairwise_corr

    corr = pairwise_corr(p, cols)
    out = []
    for j, b in enumerate(cols):
        for a in cols[:j]:
            r = corr[(a, b)]
            if r is not None and abs(r) > limit:
                out.append((b, a, r))
                break
    return spark.createDataFrame(out, "column_name string, first_partner string, corr double")


def standardised(p: DataFrame, cols) -> tuple[DataFrame, dict]:
    row = p.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    params = {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}
    exprs = {c: F.when(F.lit(params[c][1] or 0.0) > 0, (F.col(c).cast("double") - params[c][0]) / F.lit(params[c][1] or 1.0)).otherwise(F.lit(0.0)) for c in cols}
    return p.withColumns(exprs), params


def principal_components(p: DataFrame, cols) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and sign-fixed eigenvectors of the covariance of standardised columns."""
    z, _ = standardised(p.na.drop(subset=list(cols)), cols)
    stats = linear.gram(z.withColumn("__y", F.lit(0.0)), cols, "__y")[None]
    n, _, _, sxx, _, _ = linear.centred(stats)
    cov = sxx / n
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    for j in range(vecs.shape[1]):
        i = int(np.argmax(np.abs(vecs[:, j])))
        if vecs[i, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    vals, _ = principal_components(players(spark, data_dir), STATS)
    total = vals.sum() or 1.0
    ratios = vals / total
    cum = np.cumsum(ratios)
    rows = [(i + 1, float(r), float(c)) for i, (r, c) in enumerate(zip(ratios, cum))]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def pca_project(spark: SparkSession, data_dir: str, n_components: int = 3) -> DataFrame:
    p = players(spark, data_dir).na.drop(subset=STATS).cache()
    _, vecs = principal_components(p, STATS)
    z, _ = standardised(p, STATS)
    pcs = []
    for j in range(n_components):
        e = F.lit(0.0)
        for i, c in enumerate(STATS):
            e = e + F.col(c) * F.lit(float(vecs[i, j]))
        pcs.append(e.alias(f"pc{j + 1}"))
    return z.select(KEY, "league", *pcs)


def category_codes() -> dict:
    """0/1 codes of the two-valued categories in sorted order."""
    return {k: F.when(F.col(k) == v[1], F.lit(1.0)).when(F.col(k) == v[0], F.lit(0.0)) for k, v in CATEGORIES.items()}


PENALTIES = {"ridge": ("ridge", 1.0, None), "lasso": ("enet", 0.1, 1.0), "elastic_net": ("enet", 0.1, 0.5)}


def penalized_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge, lasso and elastic-net coefficients on standardised statistics, from one Gram pass."""
    p = players(spark, data_dir).where(F.col(LABEL).isNotNull()).withColumns(category_codes()).cache()
    feats = [*STATS, *CATEGORIES]
    z, _ = standardised(p, feats)
    stats = linear.gram(z, feats, LABEL)[None]
    rows = []
    for model, (kind, alpha, ratio) in PENALTIES.items():
        b, w = linear.ridge(stats, alpha) if kind == "ridge" else linear.elastic_net_exact(stats, alpha, ratio)
        rows.append((model, "intercept", float(b)))
        rows += [(model, f, float(v)) for f, v in zip(feats, w)]
    return spark.createDataFrame(rows, "model string, term string, coefficient double")


def penalty_search(
    spark: SparkSession, data_dir: str, folds: int = 10, steps: int = 1000, ratios: tuple = (0.1, 0.4, 0.5, 0.6, 0.8, 1.0), seed: int = 17
) -> DataFrame:
    """Cross-validated RMSE of every ridge, lasso and elastic-net penalty; ``best`` marks each model's lowest.

    Penalties are ``steps`` even steps from 0 to 1, without 0. One grouped pass
    gives each fold's sufficient statistics. A task then follows one path of
    falling penalties for one fold: it standardises by the training folds
    alone, fits on their sums and scores on the held-out sums, without touching
    the rows again. The lasso is the elastic net of ratio 1.
    """
    from tessera.operators.sampling import stratified_folds

    p = players(spark, data_dir).where(F.col(LABEL).isNotNull()).withColumns(category_codes())
    feats = [*STATS, *CATEGORIES]
    z, _ = standardised(p, feats)  # only keeps the sums well conditioned
    parts = linear.gram(stratified_folds(z, KEY, None, folds, seed), feats, LABEL, by="fold")
    alphas = np.linspace(0, 1, steps)[:0:-1]

    def scored(batches):
        for batch in batches:
            for fold, ratio in zip(batch["fold"], batch["l1_ratio"]):
                others = linear.combine([part for f, part in parts.items() if f != fold])
                train, held = linear.rescaled(others, others), linear.rescaled(parts[fold], others)
                errors, w = [], None
                for alpha in alphas:
                    b, w = linear.elastic_net_exact(train, alpha, ratio, w0=w) if ratio else linear.ridge(train, alpha)
                    errors.append(np.sqrt(max(linear.predict_sse(held, b, w), 0.0) / held[0]))
                yield pd.DataFrame({"alpha": alphas, "l1_ratio": ratio, "rmse": errors})

    paths = [(int(fold), float(ratio)) for fold in parts for ratio in sorted({0.0, 1.0, *ratios})]
    tasks = spark.createDataFrame(paths, "fold int, l1_ratio double").repartition(max(1, len(paths)))
    errors = tasks.mapInPandas(scored, "alpha double, l1_ratio double, rmse double")
    means = errors.groupBy("alpha", "l1_ratio").agg(F.avg("rmse").alias("cv_rmse"))
    models = (
        F.when(F.col("l1_ratio") == 0, F.array(F.lit("ridge")))
        .when((F.col("l1_ratio") == 1) & F.lit(1.0 in ratios), F.array(F.lit("lasso"), F.lit("elastic_net")))
        .when(F.col("l1_ratio") == 1, F.array(F.lit("lasso")))
        .otherwise(F.array(F.lit("elastic_net")))
    )
    place = F.row_number().over(Window.partitionBy("model").orderBy("cv_rmse", "alpha", "l1_ratio"))
    return means.select(F.explode(models).alias("model"), "alpha", "l1_ratio", "cv_rmse").withColumn("best", place == 1)
