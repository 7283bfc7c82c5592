"""DuckDB statement stating what clinical preparation returns, used as a test oracle."""

_M = ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi", "pedigree", "age"]

CLINICAL_PREPARE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM patients),
f AS (SELECT quantile_cont(insulin, 0.25) q1, quantile_cont(insulin, 0.75) q3 FROM p),
c AS (SELECT p.* REPLACE (CASE WHEN insulin < q1 - 1.5 * (q3 - q1) THEN q1 - 1.5 * (q3 - q1)
                               WHEN insulin > q3 + 1.5 * (q3 - q1) THEN q3 + 1.5 * (q3 - q1)
                               ELSE insulin::DOUBLE END AS insulin),
             p.glucose AS g0, p.bmi AS b0, p.blood_pressure AS bp0, p.age AS a0 FROM p, f),
s AS (SELECT {', '.join(f'avg({m}) m_{m}, stddev_pop({m}) s_{m}' for m in _M)} FROM c)
SELECT patient_id,
  {', '.join(f'({m} - m_{m}) / CASE WHEN s_{m} = 0 THEN 1 ELSE s_{m} END AS {m}' for m in _M)},
  coalesce(g0 > 139 AND g0 <= 200, false)::INT AS glucose_prediabetes,
  coalesce(a0 > 55, false)::INT AS age_old, coalesce(a0 < 35, false)::INT AS age_young,
  coalesce(b0 > 18.5 AND b0 <= 24.9, false)::INT AS bmi_healty,
  coalesce(b0 > 24.9 AND b0 <= 29.9, false)::INT AS bmi_overweight,
  coalesce(b0 > 29.9 AND b0 <= 100, false)::INT AS bmi_obese,
  coalesce(bp0 > 79 AND bp0 <= 89, false)::INT AS bp_hs1, coalesce(bp0 > 89 AND bp0 <= 123, false)::INT AS bp_hs2,
  outcome
FROM c, s
"""
