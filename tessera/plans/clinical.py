"""Clinical screening study: clean patients, missing values, bands, outliers and screening quality.

Zero is the "not measured" code of several measures. ``clean_patients`` keeps
one row per patient and turns those zeros into nulls; most reports start there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.binning import bin_fixed, flag
from tessera.functions.quantiles import exact_quantiles, quantile_table
from tessera.functions.stats import safe_corr, safe_div
from tessera.operators import metrics
from tessera.operators.profile import missing_table, target_by_level
from tessera.sources import store
from tessera.sources.tables import read_table

KEY, LABEL = "patient_id", "outcome"
MEASURES = ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi", "pedigree", "age"]
ZERO_EXEMPT = ("pregnancies", "outcome")


def distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per patient_id (repeated rows are identical copies)."""
    return read_table(spark, data_dir, "patients").dropDuplicates([KEY])


def zero_coded_columns(patients: DataFrame) -> list[str]:
    """Columns other than the exempt ones whose minimum over the table is 0."""
    cols = [c for c in MEASURES if c not in ZERO_EXEMPT]
    row = patients.agg(*[F.min(c).alias(c) for c in cols]).first()
    return [c for c in cols if row[c] is not None and row[c] == 0]


def _validity(df: DataFrame) -> DataFrame:
    return df.withColumn("problem", F.when(~F.col(LABEL).isin(0, 1) | F.col(LABEL).isNull(), "outcome not 0 or 1"))


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid patients, once each, with zero codes read as missing."""
    pts = distinct_patients(spark, data_dir)
    zeros = zero_coded_columns(pts)
    nulled = pts.withColumns({c: F.when(F.col(c) != 0, F.col(c)) for c in zeros})
    return _validity(nulled).where(F.col("problem").isNull()).drop("problem")


def patients_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean patient table and a quarantine of invalid rows with a reason."""
    pts = distinct_patients(spark, data_dir)
    zeros = zero_coded_columns(pts)
    checked = _validity(pts.withColumns({c: F.when(F.col(c) != 0, F.col(c)) for c in zeros}))
    base = store.new_version(spark, "patients_clean")
    checked.where(F.col("problem").isNull()).drop("problem").write.parquet(f"{base}/clean")
    checked.where(F.col("problem").isNotNull()).withColumnRenamed("problem", "reason").write.parquet(f"{base}/quarantine")
    store.write_marker(spark, f"{base}/_SUCCESS")
    return spark.read.schema(pts.schema).parquet(f"{base}/clean")


def zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = distinct_patients(spark, data_dir)
    cols = [c for c in pts.columns if c not in (KEY, *ZERO_EXEMPT)]
    wide = pts.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c) == 0).alias(c) for c in cols])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("zeros"), (100.0 * F.col(c) / F.col("__n")).alias("percent"))
        for c in cols
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_table(clean_patients(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = clean_patients(spark, data_dir)
    cols = pts.columns
    pattern = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    n_missing = reduce(lambda a, b: a + b, [flag(F.col(c).isNull()) for c in cols])
    return pts.groupBy(pattern.alias("pattern"), n_missing.cast("int").alias("n_missing")).agg(
        F.count(F.lit(1)).alias("patients")
    )


def _partly_missing(pts: DataFrame) -> list[str]:
    row = pts.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in pts.columns], F.count(F.lit(1)).alias("__n")).first()
    return [c for c in pts.columns if 0 < row[c] < row["__n"]]


def missing_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = clean_patients(spark, data_dir)
    cols = _partly_missing(pts)
    flags = pts.select(*[flag(F.col(c).isNull()).alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    schema = "column_a string, column_b string, corr double"
    if not pairs:
        return spark.createDataFrame([], schema)
    wide = flags.agg(*[safe_corr(F.col(a), F.col(b)).alias(f"{a}__{b}") for a, b in pairs])
    structs = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"{a}__{b}").alias("corr")) for a, b in pairs]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def missing_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = clean_patients(spark, data_dir)
    row = pts.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in pts.columns]).first()
    cols = [c for c in pts.columns if row[c] > 0]
    schema = "column_name string, flag int, target_mean double, count bigint"
    if not cols:
        return spark.createDataFrame([], schema)
    flags = pts.select(LABEL, *[flag(F.col(c).isNull()).alias(c) for c in cols])
    long = flags.unpivot([LABEL], cols, "column_name", "flag")
    return long.groupBy("column_name", "flag").agg(F.avg(LABEL).alias("target_mean"), F.count(F.lit(1)).alias("count"))


def complete_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_patients(spark, data_dir).na.drop("any")


def _as_double(pts: DataFrame, filled: dict) -> DataFrame:
    return pts.select(KEY, *[filled.get(c, F.col(c).cast("double")).alias(c) for c in MEASURES], LABEL)


def impute_simple(spark: SparkSession, data_dir: str, strategy: str = "median") -> DataFrame:
    """Fill every measure's nulls with its median (interpolated) or mean."""
    pts = clean_patients(spark, data_dir).cache()
    if strategy == "median":
        q = quantile_table(pts, MEASURES, [0.5])
        fill = {c: q[c][0.5] for c in MEASURES}
    elif strategy == "mean":
        row = pts.agg(*[F.avg(c).alias(c) for c in MEASURES]).first()
        fill = {c: row[c] for c in MEASURES}
    else:
        raise ValueError("strategy is median or mean")
    return _as_double(pts, {c: F.coalesce(F.col(c).cast("double"), F.lit(fill[c])) for c in MEASURES if fill[c] is not None})


def class_medians(pts: DataFrame, cols, label: str = LABEL) -> DataFrame:
    """(label, column, median) per class, lazy-joinable; bounded by classes times columns."""
    q = exact_quantiles(pts, cols, [0.5], by=[label])
    return q.select(label, "column", F.col("value").alias("median"))


def impute_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each null with the median of its column among patients of the same outcome."""
    pts = clean_patients(spark, data_dir).cache()
    med = class_medians(pts, MEASURES)
    wide = med.groupBy(LABEL).pivot("column", MEASURES).agg(F.first("median"))
    wide = wide.select(LABEL, *[F.col(c).alias(f"__m_{c}") for c in MEASURES])
    joined = pts.join(wide, LABEL, "left")
    return _as_double(joined, {c: F.coalesce(F.col(c).cast("double"), F.col(f"__m_{c}")) for c in MEASURES})


def mode_values(df: DataFrame, cols) -> dict:
    """Most frequent non-null value per column, smallest on ties."""
    from tessera.functions.quantiles import long_values

    lv = long_values(df, cols)
    counts = lv.groupBy("column", "value").count()
    rows = counts.groupBy("column").agg(F.min_by("value", F.struct(-F.col("count"), F.col("value"))).alias("mode")).collect()
    return {r["column"]: r["mode"] for r in rows}


IMPUTE_METHODS = ["mean", "median", "mode", "class_median"]


def impute_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure with nulls, the fill whose filled column correlates most with outcome."""
    pts = clean_patients(spark, data_dir).cache()
    row = pts.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in MEASURES]).first()
    cols = [c for c in MEASURES if row[c] > 0]
    schema = "column_name string, method string, abs_corr double"
    if not cols:
        return spark.createDataFrame([], schema)
    means = pts.agg(*[F.avg(c).alias(c) for c in cols]).first()
    medians = quantile_table(pts, cols, [0.5])
    modes = mode_values(pts, cols)
    by_class = {(r[LABEL], r["column"]): r["median"] for r in class_medians(pts, cols).collect()}
    classes = sorted({k[0] for k in by_class})
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        cands = {
            "mean": F.coalesce(x, F.lit(means[c])),
            "median": F.coalesce(x, F.lit(medians[c][0.5])),
            "mode": F.coalesce(x, F.lit(modes.get(c))),
        }
        cm = None
        for k in classes:
            v = by_class.get((k, c))
            if v is not None:
                cm = F.when(F.col(LABEL) == k, F.lit(v)) if cm is None else cm.when(F.col(LABEL) == k, F.lit(v))
        cands["class_median"] = F.coalesce(x, cm) if cm is not None else x
        for m in IMPUTE_METHODS:
            aggs.append(F.abs(safe_corr(cands[m], F.col(LABEL).cast("double"))).alias(f"{c}__{m}"))
    got = pts.agg(*aggs).first()
    out = []
    for c in cols:
        best, score = None, None
        for m in IMPUTE_METHODS:
            v = got[f"{c}__{m}"]
            if v is not None and (score is None or v > score):
                best, score = m, v
        out.append((c, best if best is not None else IMPUTE_METHODS[0], score))
    return spark.createDataFrame(out, schema)


# Right-closed clinical bands from 0: inner edges and labels; pregnancies are left-closed.
BANDS = {
    "bmi_cat": ("bmi", [18.5, 24.9, 29.9, 34.9, 39.9],
                ["Underweight", "Healthy", "Overweight", "Obese Class I", "Obese Class II", "Obese Class III"]),
    "age_cat": ("age", [18, 30, 50], ["Young", "Adult", "Middle-aged", "Senior"]),
    "glucose_cat": ("glucose", [100, 140, 199], ["Low", "Normal", "Pre-Diabetes", "Diabetes"]),
    "insulin_cat": ("insulin", [100, 140, 199], ["Low", "Normal", "Pre-High", "High"]),
    "bp_cat": ("blood_pressure", [80, 90, 120], ["Low", "Normal", "Pre-High", "High"]),
}
PREGNANCY_BAND = ("pregnancies", [0, 1, 4, 10], ["Childless", "One-Three", "Four-Nine", "Over-Ten"])
BAND_COLUMNS = [*BANDS, "pregnancy_cat"]


def clinical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = clean_patients(spark, data_dir)
    c = F.col
    bands = {
        name: bin_fixed(c(src), [0, *inner, float("inf")], labels, right=True)
        for name, (src, inner, labels) in BANDS.items()
    }
    src, edges, labels = PREGNANCY_BAND
    bands["pregnancy_cat"] = bin_fixed(c(src), [*edges, float("inf")], labels, right=False)

    def d(x):
        return c(x).cast("double")

    feats = {
        "obese": flag(c("bmi") >= 30),
        "has_child": flag(c("pregnancies") > 0),
        "hypoglycaemia": flag(c("glucose") < 70),
        "glucose_risk": F.when(c("glucose") < 140, F.lit(0)).otherwise(F.lit(1)),
        "glucose_bmi": d("glucose") * d("bmi"),
        "age_pedigree": d("age") * d("pedigree"),
        "bmi_pedigree": d("bmi") * d("pedigree"),
        "age_insulin": d("age") * d("insulin"),
        "glucose_minus_insulin": d("glucose") - d("insulin"),
        "glucose_minus_bmi": d("glucose") - d("bmi"),
        "pregnancies_per_age": safe_div(c("pregnancies"), c("age")),
        "glucose_per_insulin": safe_div(c("glucose"), c("insulin")),
        "glucose_per_bmi": safe_div(c("glucose"), c("bmi")),
        "insulin_per_age": safe_div(c("insulin"), c("age")),
    }
    return pts.select(KEY, *[v.alias(k) for k, v in bands.items()], *[v.alias(k) for k, v in feats.items()], LABEL)


def outcome_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = clinical_features(spark, data_dir)
    t = target_by_level(feats, BAND_COLUMNS, LABEL)
    return t.select(
        F.col("column").alias("column_name"), "level", "target_mean", "count", (100.0 * F.col("count") / F.col("total")).alias("ratio")
    )


def numeric_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = clean_patients(spark, data_dir)
    long = pts.select(LABEL, *[F.col(c).cast("double").alias(c) for c in MEASURES]).unpivot([LABEL], MEASURES, "column_name", "value")
    return long.groupBy(LABEL, "column_name").agg(F.avg("value").alias("mean"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = clean_patients(spark, data_dir)
    cols = [c for c in pts.columns if c != KEY]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    aggs = []
    for a, b in pairs:
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n__{a}__{b}"), safe_corr(x, y).alias(f"r__{a}__{b}")]
    wide = pts.agg(*aggs)
    structs = [
        F.struct(
            F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
            F.col(f"n__{a}__{b}").cast("long").alias("n"),
            F.when(F.col(f"n__{a}__{b}") >= 2, F.col(f"r__{a}__{b}")).alias("corr"),
        )
        for a, b in pairs
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _band_limits(pts: DataFrame, lo: float, hi: float, extra=()):
    return quantile_table(pts, MEASURES, [lo, hi, *extra])


def quantile_clip(spark: SparkSession, data_dir: str, lo: float = 0.07, hi: float = 0.93) -> DataFrame:
    pts = clean_patients(spark, data_dir).cache()
    q = _band_limits(pts, lo, hi)
    filled = {}
    for c in MEASURES:
        a, b = q[c][lo], q[c][hi]
        x = F.col(c).cast("double")
        if a is None:
            continue
        filled[c] = F.when(x < a, F.lit(a)).when(x > b, F.lit(b)).otherwise(x)
    return _as_double(pts, filled)


def quantile_trim(spark: SparkSession, data_dir: str, lo: float = 0.07, hi: float = 0.93) -> DataFrame:
    """Keep patients inside each measure's band, column after column on the shrinking table.

    Each step's survivors are checkpointed, so the plan stays one step deep.
    """
    kept = clean_patients(spark, data_dir)
    for c in MEASURES:
        q = quantile_table(kept, [c], [lo, hi])[c]
        if q[lo] is None:
            kept = kept.where(F.lit(False))
            continue
        kept = kept.where(F.col(c).cast("double").between(q[lo], q[hi])).checkpoint()
    return kept


def outlier_to_median(spark: SparkSession, data_dir: str, lo: float = 0.07, hi: float = 0.93) -> DataFrame:
    pts = clean_patients(spark, data_dir).cache()
    q = _band_limits(pts, lo, hi, extra=(0.5,))
    filled = {}
    for c in MEASURES:
        a, b, m = q[c][lo], q[c][hi], q[c][0.5]
        if a is None:
            continue
        x = F.col(c).cast("double")
        filled[c] = F.when(x.between(a, b), x).otherwise(F.lit(m))
    return _as_double(pts, filled)


def holdout_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 17) -> DataFrame:
    from tessera.operators.sampling import stratified_holdout

    pts = distinct_patients(spark, data_dir).select(KEY, LABEL)
    return stratified_holdout(pts, KEY, LABEL, test_size, seed).select(KEY, LABEL, "split")


def fold_assignment(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 17) -> DataFrame:
    from tessera.operators.sampling import stratified_folds

    pts = distinct_patients(spark, data_dir).select(KEY, LABEL)
    return stratified_folds(pts, KEY, LABEL, k, seed).select(KEY, LABEL, "fold")


def histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Counts in equal-width bins per measure and outcome; the maximum falls in the last bin."""
    pts = distinct_patients(spark, data_dir)
    long = pts.select(LABEL, *[F.col(c).cast("double").alias(c) for c in MEASURES]).unpivot(
        [LABEL], MEASURES, "column_name", "x"
    ).where(F.col("x").isNotNull())
    ranges = long.groupBy("column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    )
    binned = long.join(ranges, "column_name").withColumn("bin", b.cast("int"))
    counts = binned.groupBy("column_name", LABEL, "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "column_name", LABEL, "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
        "count",
    )


def _screened(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    pts = clean_patients(spark, data_dir).where(F.col("glucose").isNotNull())
    return pts.withColumn("prediction", flag(F.col("glucose") >= threshold))


def screening_metrics(spark: SparkSession, data_dir: str, threshold: float = 140) -> DataFrame:
    return metrics.binary_metrics(_screened(spark, data_dir, threshold), LABEL, "prediction")


def screening_report(spark: SparkSession, data_dir: str, threshold: float = 140) -> DataFrame:
    return metrics.classification_report(_screened(spark, data_dir, threshold), LABEL, "prediction", [0, 1])


def marker_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = clean_patients(spark, data_dir)
    long = pts.select(LABEL, *[F.col(c).cast("double").alias(c) for c in MEASURES]).unpivot(
        [LABEL], MEASURES, "column_name", "score"
    )
    return metrics.auc_by(long, LABEL, "score", by=["column_name"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates of glucose as a score at every threshold; the point whose tpr is nearest 0.5 is marked."""
    pts = clean_patients(spark, data_dir).where(F.col("glucose").isNotNull())
    curve = metrics.roc_points(pts.select(LABEL, F.col("glucose").cast("double").alias("score")), LABEL, "score").cache()
    best = curve.where(F.col("tpr").isNotNull()).agg(
        F.min_by("threshold", F.struct(F.abs(F.col("tpr") - 0.5), -F.col("threshold"))).alias("b")
    ).first()["b"]
    mark = F.lit(False) if best is None else (F.col("threshold") == F.lit(best))
    return curve.select("threshold", "fpr", "tpr", mark.alias("nearest_half"))


def impute_iterative(spark: SparkSession, data_dir: str, rounds: int = 10, tol: float = 1e-3) -> DataFrame:
    """Round-robin regression imputation: start from column means, then in each round regress
    every incomplete measure on the others (ridge from one Gram aggregation over rows where it is
    observed) and replace its missing cells by the prediction. Stops after ``rounds`` or when no
    imputed cell moves by more than ``tol`` standard deviations. Outcome is never used.
    Each round is checkpointed, so the plan stays one round deep.
    """
    from tessera.operators import linear

    pts = clean_patients(spark, data_dir)
    base = pts.select(
        KEY, LABEL, *[F.col(c).cast("double").alias(c) for c in MEASURES],
        *[F.col(c).isNull().alias(f"__m_{c}") for c in MEASURES],
    )
    stats = base.agg(
        *[F.avg(c).alias(f"m_{c}") for c in MEASURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in MEASURES],
        *[F.count_if(F.col(f"__m_{c}")).alias(f"n_{c}") for c in MEASURES],
    ).first()
    cur = base.withColumns({c: F.coalesce(F.col(c), F.lit(stats[f"m_{c}"])) for c in MEASURES}).checkpoint()
    incomplete = [c for c in MEASURES if stats[f"n_{c}"] > 0]
    for _ in range(rounds if incomplete else 0):
        prev = cur.withColumns({f"__p_{c}": F.col(c) for c in incomplete})
        step = prev
        for c in incomplete:
            others = [o for o in MEASURES if o != c]
            g = linear.gram(step.where(~F.col(f"__m_{c}")), others, c)[None]
            b, w = linear.ridge(g, 1e-6 * g[0])
            pred = F.lit(float(b))
            for o, v in zip(others, w):
                pred = pred + F.lit(float(v)) * F.col(o)
            step = step.withColumn(c, F.when(F.col(f"__m_{c}"), pred).otherwise(F.col(c))).checkpoint()
        moved = step.agg(
            *[F.max(F.abs(F.col(c) - F.col(f"__p_{c}")) / F.lit(stats[f"s_{c}"] or 1.0)).alias(c) for c in incomplete]
        ).first()
        cur = step.drop(*[f"__p_{c}" for c in incomplete])
        if max((moved[c] or 0.0) for c in incomplete) <= tol:
            break
    return cur.select(KEY, *MEASURES, LABEL)
