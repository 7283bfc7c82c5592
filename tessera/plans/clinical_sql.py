"""DuckDB statements stating what the clinical reports return, used as test oracles."""

# One row per patient, zero codes read as missing in non-exempt columns whose minimum is 0.
CLEAN_PATIENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM patients),
m AS (SELECT min(glucose) g, min(blood_pressure) bp, min(skin_thickness) st, min(insulin) ins, min(bmi) b,
             min(pedigree) pe, min(age) a FROM p)
SELECT patient_id, pregnancies,
       CASE WHEN m.g = 0 THEN nullif(glucose, 0) ELSE glucose END AS glucose,
       CASE WHEN m.bp = 0 THEN nullif(blood_pressure, 0) ELSE blood_pressure END AS blood_pressure,
       CASE WHEN m.st = 0 THEN nullif(skin_thickness, 0) ELSE skin_thickness END AS skin_thickness,
       CASE WHEN m.ins = 0 THEN nullif(insulin, 0) ELSE insulin END AS insulin,
       CASE WHEN m.b = 0 THEN nullif(bmi, 0) ELSE bmi END AS bmi,
       CASE WHEN m.pe = 0 THEN nullif(pedigree, 0) ELSE pedigree END AS pedigree,
       CASE WHEN m.a = 0 THEN nullif(age, 0) ELSE age END AS age,
       outcome
FROM p, m WHERE outcome IN (0, 1)
"""

MEASURES = ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi", "pedigree", "age"]


def _long(src: str, cols=MEASURES, extra: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT {extra}'{c}' AS column_name, {c}::DOUBLE AS v FROM {src}" for c in cols
    )


PATIENTS_INGEST_SQL = CLEAN_PATIENTS_SQL

COMPLETE_PATIENTS_SQL = f"""
SELECT * FROM ({CLEAN_PATIENTS_SQL}) c
WHERE {' AND '.join(f'{x} IS NOT NULL' for x in ['patient_id', *MEASURES, 'outcome'])}
"""

ZERO_COUNTS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM patients), l AS ({_long('p', [c for c in MEASURES if c != 'pregnancies'])})
SELECT column_name, count_if(v = 0)::BIGINT AS zeros, 100.0 * count_if(v = 0) / count(*) AS percent
FROM l GROUP BY column_name
"""

MISSING_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_PATIENTS_SQL}), l AS ({_long('c', ['patient_id', *MEASURES, 'outcome'])})
SELECT column_name, count_if(v IS NULL)::BIGINT AS n_missing,
       round_even(100.0 * count_if(v IS NULL) / count(*), 2) AS percent
FROM l GROUP BY column_name HAVING count_if(v IS NULL) > 0
"""

MISSING_PATTERNS_SQL = f"""
WITH c AS ({CLEAN_PATIENTS_SQL})
SELECT concat_ws(',', {', '.join(f"CASE WHEN {x} IS NULL THEN '{x}' END" for x in ['patient_id', *MEASURES, 'outcome'])})
         AS pattern,
       ({' + '.join(f'({x} IS NULL)::INT' for x in ['patient_id', *MEASURES, 'outcome'])})::INT AS n_missing,
       count(*)::BIGINT AS patients
FROM c GROUP BY ALL
"""

MISSING_VS_TARGET_SQL = f"""
WITH c AS ({CLEAN_PATIENTS_SQL}),
l AS ({_long('c', MEASURES, 'outcome, ')}),
m AS (SELECT column_name FROM l GROUP BY column_name HAVING count_if(v IS NULL) > 0)
SELECT column_name, (v IS NULL)::INT AS flag, avg(outcome) AS target_mean, count(*)::BIGINT AS count
FROM l JOIN m USING (column_name) GROUP BY ALL
"""

NUMERIC_BY_OUTCOME_SQL = f"""
WITH c AS ({CLEAN_PATIENTS_SQL}), l AS ({_long('c', MEASURES, 'outcome, ')})
SELECT outcome, column_name, avg(v) AS mean FROM l GROUP BY ALL
"""

IMPUTE_SIMPLE_SQL = f"""
WITH c AS ({CLEAN_PATIENTS_SQL})
SELECT patient_id, {', '.join(f'coalesce({x}::DOUBLE, (SELECT quantile_cont({x}, 0.5) FROM c)) AS {x}' for x in MEASURES)},
       outcome
FROM c
"""

IMPUTE_BY_OUTCOME_SQL = f"""
WITH c AS ({CLEAN_PATIENTS_SQL}),
m AS (SELECT outcome, {', '.join(f'quantile_cont({x}, 0.5) AS m_{x}' for x in MEASURES)} FROM c GROUP BY outcome)
SELECT patient_id, {', '.join(f'coalesce({x}::DOUBLE, m_{x}) AS {x}' for x in MEASURES)}, outcome
FROM c JOIN m USING (outcome)
"""

QUANTILE_CLIP_SQL = f"""
WITH c AS ({CLEAN_PATIENTS_SQL}),
q AS (SELECT {', '.join(f'quantile_cont({x}, 0.07) AS lo_{x}, quantile_cont({x}, 0.93) AS hi_{x}' for x in MEASURES)} FROM c)
SELECT patient_id,
       {', '.join(f'CASE WHEN {x} < lo_{x} THEN lo_{x} WHEN {x} > hi_{x} THEN hi_{x} ELSE {x}::DOUBLE END AS {x}' for x in MEASURES)},
       outcome
FROM c, q
"""

OUTLIER_TO_MEDIAN_SQL = f"""
WITH c AS ({CLEAN_PATIENTS_SQL}),
q AS (SELECT {', '.join(f'quantile_cont({x}, 0.07) AS lo_{x}, quantile_cont({x}, 0.93) AS hi_{x}, quantile_cont({x}, 0.5) AS m_{x}' for x in MEASURES)} FROM c)
SELECT patient_id,
       {', '.join(f'CASE WHEN {x} BETWEEN lo_{x} AND hi_{x} THEN {x}::DOUBLE ELSE m_{x} END AS {x}' for x in MEASURES)},
       outcome
FROM c, q
"""

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count({a} * {b})::BIGINT AS n,
       CASE WHEN count({a} * {b}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END AS corr
FROM ({CLEAN_PATIENTS_SQL}) c"""
    for i, a in enumerate([*MEASURES, "outcome"])
    for b in [*MEASURES, "outcome"][i + 1 :]
)

SCREENING_METRICS_SQL = f"""
WITH c AS (SELECT outcome, (glucose >= 140)::INT AS p FROM ({CLEAN_PATIENTS_SQL}) x WHERE glucose IS NOT NULL),
k AS (SELECT count_if(outcome = 1 AND p = 1)::BIGINT tp, count_if(outcome <> 1 AND p = 1)::BIGINT fp,
             count_if(outcome <> 1 AND p <> 1)::BIGINT tn, count_if(outcome = 1 AND p <> 1)::BIGINT fn FROM c),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM k)
SELECT tp, fp, tn, fn, (tp + tn) / (tp + fp + tn + fn) AS accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM r
"""

HISTOGRAM_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM patients), l AS ({_long('p', MEASURES, 'outcome, ')}),
x AS (SELECT * FROM l WHERE v IS NOT NULL),
r AS (SELECT column_name, min(v) lo, max(v) hi FROM x GROUP BY column_name),
b AS (SELECT x.column_name, outcome, lo, hi,
             CASE WHEN hi = lo THEN 1 ELSE least(floor((v - lo) / ((hi - lo) / 20))::INT + 1, 20) END AS bin
      FROM x JOIN r USING (column_name))
SELECT column_name, outcome, bin, lo + (bin - 1) * (hi - lo) / 20 AS lower,
       CASE WHEN hi = lo THEN hi ELSE lo + bin * (hi - lo) / 20 END AS upper, count(*)::BIGINT AS count
FROM b GROUP BY column_name, outcome, bin, lo, hi
"""

MARKER_AUC_SQL = f"""
WITH c AS ({CLEAN_PATIENTS_SQL}), l AS ({_long('c', MEASURES, 'outcome, ')}),
r AS (SELECT column_name, CASE WHEN v IS NOT NULL THEN outcome END AS outcome, rank() OVER (PARTITION BY column_name ORDER BY v NULLS LAST) +
             (count(*) OVER (PARTITION BY column_name, v) - 1) / 2.0 AS rk FROM l)
SELECT column_name, count_if(outcome = 1)::BIGINT AS positives, count_if(outcome <> 1)::BIGINT AS negatives,
       CASE WHEN count_if(outcome = 1) > 0 AND count_if(outcome <> 1) > 0 THEN
         (sum(CASE WHEN outcome = 1 THEN rk ELSE 0 END) - count_if(outcome = 1) * (count_if(outcome = 1) + 1) / 2.0)
         / (count_if(outcome = 1) * count_if(outcome <> 1)) END AS auc
FROM r GROUP BY column_name
"""

ROC_CURVE_SQL = f"""
WITH c AS (SELECT outcome, glucose::DOUBLE AS s FROM ({CLEAN_PATIENTS_SQL}) x WHERE glucose IS NOT NULL),
t AS (SELECT DISTINCT s FROM c),
tot AS (SELECT count_if(outcome = 1) P, count_if(outcome <> 1) N FROM c),
pts AS (SELECT t.s AS threshold,
               CASE WHEN N > 0 THEN (SELECT count_if(outcome <> 1) FROM c WHERE c.s >= t.s) / N END AS fpr,
               CASE WHEN P > 0 THEN (SELECT count_if(outcome = 1) FROM c WHERE c.s >= t.s) / P END AS tpr
        FROM t, tot),
b AS (SELECT arg_min(threshold, (abs(tpr - 0.5), -threshold)) AS best FROM pts WHERE tpr IS NOT NULL)
SELECT threshold, fpr, tpr, coalesce(threshold = best, false) AS nearest_half FROM pts, b
"""

SCREENING_REPORT_SQL = f"""
WITH c AS (SELECT outcome, (glucose >= 140)::INT AS p FROM ({CLEAN_PATIENTS_SQL}) x WHERE glucose IS NOT NULL),
s AS (SELECT k, count_if(outcome = k AND p = k) tp, count_if(p = k) pp, count_if(outcome = k) sup
      FROM c, (VALUES (0), (1)) v(k) GROUP BY k),
m AS (SELECT k, CASE WHEN pp > 0 THEN tp / pp ELSE 0 END AS prec, CASE WHEN sup > 0 THEN tp / sup ELSE 0 END AS rec, sup FROM s),
f AS (SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1 FROM m)
SELECT k::VARCHAR AS label, prec AS precision, rec AS recall, f1, sup::BIGINT AS support FROM f
UNION ALL SELECT 'macro avg', avg(prec), avg(rec), avg(f1), sum(sup)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', sum(prec * sup) / sum(sup), sum(rec * sup) / sum(sup), sum(f1 * sup) / sum(sup),
                 sum(sup)::BIGINT FROM f
"""


def _band(x: str, inner, labels) -> str:
    edges = [0, *inner]
    parts = [f"WHEN {x} > {a} AND {x} <= {b} THEN '{lab}'" for a, b, lab in zip(edges, inner, labels)]
    parts.append(f"WHEN {x} > {inner[-1]} THEN '{labels[-1]}'")
    return "CASE " + " ".join(parts) + " END"


OUTCOME_BY_LEVEL_SQL = f"""
WITH c AS ({CLEAN_PATIENTS_SQL}),
b AS (SELECT outcome,
  {_band('bmi', [18.5, 24.9, 29.9, 34.9, 39.9], ['Underweight', 'Healthy', 'Overweight', 'Obese Class I', 'Obese Class II', 'Obese Class III'])} AS bmi_cat,
  {_band('age', [18, 30, 50], ['Young', 'Adult', 'Middle-aged', 'Senior'])} AS age_cat,
  {_band('glucose', [100, 140, 199], ['Low', 'Normal', 'Pre-Diabetes', 'Diabetes'])} AS glucose_cat,
  {_band('insulin', [100, 140, 199], ['Low', 'Normal', 'Pre-High', 'High'])} AS insulin_cat,
  {_band('blood_pressure', [80, 90, 120], ['Low', 'Normal', 'Pre-High', 'High'])} AS bp_cat,
  CASE WHEN pregnancies >= 0 AND pregnancies < 1 THEN 'Childless' WHEN pregnancies >= 1 AND pregnancies < 4 THEN 'One-Three'
       WHEN pregnancies >= 4 AND pregnancies < 10 THEN 'Four-Nine' WHEN pregnancies >= 10 THEN 'Over-Ten' END AS pregnancy_cat
  FROM c),
l AS ({' UNION ALL '.join(f"SELECT '{n}' AS column_name, {n} AS level, outcome FROM b" for n in ['bmi_cat', 'age_cat', 'glucose_cat', 'insulin_cat', 'bp_cat', 'pregnancy_cat'])}),
n AS (SELECT count(*) AS n FROM c)
SELECT column_name, level, avg(outcome) AS target_mean, count(*)::BIGINT AS count, 100.0 * count(*) / any_value(n.n) AS ratio
FROM l, n WHERE level IS NOT NULL GROUP BY column_name, level
"""

CLINICAL_FEATURES_SQL = f"""
WITH c AS ({CLEAN_PATIENTS_SQL})
SELECT patient_id,
  {_band('bmi', [18.5, 24.9, 29.9, 34.9, 39.9], ['Underweight', 'Healthy', 'Overweight', 'Obese Class I', 'Obese Class II', 'Obese Class III'])} AS bmi_cat,
  {_band('age', [18, 30, 50], ['Young', 'Adult', 'Middle-aged', 'Senior'])} AS age_cat,
  {_band('glucose', [100, 140, 199], ['Low', 'Normal', 'Pre-Diabetes', 'Diabetes'])} AS glucose_cat,
  {_band('insulin', [100, 140, 199], ['Low', 'Normal', 'Pre-High', 'High'])} AS insulin_cat,
  {_band('blood_pressure', [80, 90, 120], ['Low', 'Normal', 'Pre-High', 'High'])} AS bp_cat,
  CASE WHEN pregnancies >= 0 AND pregnancies < 1 THEN 'Childless' WHEN pregnancies >= 1 AND pregnancies < 4 THEN 'One-Three'
       WHEN pregnancies >= 4 AND pregnancies < 10 THEN 'Four-Nine' WHEN pregnancies >= 10 THEN 'Over-Ten' END AS pregnancy_cat,
  coalesce(bmi >= 30, false)::INT AS obese, coalesce(pregnancies > 0, false)::INT AS has_child,
  coalesce(glucose < 70, false)::INT AS hypoglycaemia, CASE WHEN glucose < 140 THEN 0 ELSE 1 END AS glucose_risk,
  glucose::DOUBLE * bmi AS glucose_bmi, age::DOUBLE * pedigree AS age_pedigree, bmi * pedigree AS bmi_pedigree,
  age::DOUBLE * insulin AS age_insulin, glucose::DOUBLE - insulin AS glucose_minus_insulin,
  glucose::DOUBLE - bmi AS glucose_minus_bmi,
  CASE WHEN age <> 0 THEN pregnancies::DOUBLE / age END AS pregnancies_per_age,
  CASE WHEN insulin <> 0 THEN glucose::DOUBLE / insulin END AS glucose_per_insulin,
  CASE WHEN bmi <> 0 THEN glucose::DOUBLE / bmi END AS glucose_per_bmi,
  CASE WHEN age <> 0 THEN insulin::DOUBLE / age END AS insulin_per_age,
  outcome
FROM c
"""


def _trim_chain() -> str:
    steps = [f"s0 AS ({CLEAN_PATIENTS_SQL})"]
    for i, m in enumerate(MEASURES, start=1):
        prev = f"s{i - 1}"
        steps.append(
            f"s{i} AS (SELECT * FROM {prev} WHERE {m} BETWEEN (SELECT quantile_cont({m}, 0.07) FROM {prev}) "
            f"AND (SELECT quantile_cont({m}, 0.93) FROM {prev}))"
        )
    return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM s{len(MEASURES)}"


QUANTILE_TRIM_SQL = _trim_chain()

_ALL = ["patient_id", *MEASURES, "outcome"]

MISSING_CORRELATION_SQL = f"""
WITH c AS ({CLEAN_PATIENTS_SQL}),
f AS (SELECT {', '.join(f'({x} IS NULL)::DOUBLE AS {x}' for x in _ALL)} FROM c),
p AS (SELECT {', '.join(f'(avg({x}) > 0 AND avg({x}) < 1) AS {x}' for x in _ALL)} FROM f)
{' UNION ALL '.join(f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
  CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END AS corr
FROM f HAVING (SELECT {a} AND {b} FROM p)""" for i, a in enumerate(_ALL) for b in _ALL[i + 1:])}
"""
