"""DuckDB statements stating what the churn reports return, used as test oracles."""

CURRENT_SQL = """
SELECT * FROM subscribers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
"""

SUBSCRIBERS_UPSERT_SQL = CURRENT_SQL

CHURN_PREPARE_SQL = f"""
WITH c AS ({CURRENT_SQL}), t AS (SELECT *, TRY_CAST(trim(total_charges) AS DOUBLE) AS total FROM c)
SELECT customer_id, total AS total_charges,
       CASE WHEN tenure <= 12 THEN 'Short-Term' WHEN tenure <= 24 THEN 'Mid-Term' ELSE 'Long-Term' END AS tenure_group,
       CASE WHEN internet_service = 'No' THEN 'No' ELSE 'Yes' END AS has_internet,
       CASE WHEN partner = 'No' AND dependents = 'Yes' THEN 'Family'
            WHEN partner = 'Yes' OR dependents = 'Yes' THEN 'Couple' ELSE 'Single' END AS family_size,
       CASE WHEN tenure <> 0 THEN total / tenure END AS avg_charge_per_tenure,
       CASE WHEN total <> 0 THEN monthly_charges / total END AS monthly_by_total,
       CASE WHEN monthly_charges < 50 THEN 'Low Charges' WHEN monthly_charges < 100 THEN 'Moderate Charges'
            ELSE 'High Charges' END AS charge_band,
       CASE WHEN streaming_tv = 'Yes' AND streaming_movies = 'Yes' THEN 'Bundled Streaming'
            ELSE 'No Streaming Bundle' END AS streaming_bundle,
       ((phone_service = 'Yes')::INT + coalesce(internet_service <> 'No', false)::INT
        + coalesce(multiple_lines = 'Yes', false)::INT + coalesce(online_security = 'Yes', false)::INT
        + coalesce(online_backup = 'Yes', false)::INT + coalesce(device_protection = 'Yes', false)::INT
        + coalesce(tech_support = 'Yes', false)::INT + coalesce(streaming_tv = 'Yes', false)::INT
        + coalesce(streaming_movies = 'Yes', false)::INT)::INT AS services_used,
       (churn = 'Yes')::INT AS churn_flag
FROM t
"""

_TEXT = ["gender", "partner", "dependents", "phone_service", "multiple_lines", "internet_service", "online_security",
         "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies", "contract",
         "paperless_billing", "payment_method"]

CHURN_ENCODE_SQL = f"""
WITH c AS ({CURRENT_SQL})
SELECT customer_id, {', '.join(f"(SELECT count(DISTINCT x.{col}) FROM c x WHERE x.{col} < c.{col})::INT + CASE WHEN c.{col} IS NULL THEN NULL ELSE 0 END AS {col}" for col in [*_TEXT, 'churn'])}
FROM c
"""

CHURN_CROSSTAB_SQL = f"""
WITH c AS ({CURRENT_SQL}),
l AS ({' UNION ALL '.join(f"SELECT '{a}' AS column_name, {a}::VARCHAR AS level, churn FROM c" for a in [*_TEXT, 'senior_citizen'])}),
lv AS (SELECT DISTINCT column_name, level FROM l WHERE level IS NOT NULL
       UNION SELECT DISTINCT column_name, 'All' FROM l),
g AS (SELECT lv.column_name, lv.level, ch.churn FROM lv, (VALUES ('Yes'), ('No'), ('All')) ch(churn))
SELECT g.column_name, g.level, g.churn,
       (SELECT count(*) FROM l WHERE l.column_name = g.column_name
          AND (g.level = 'All' OR l.level = g.level) AND (g.churn = 'All' OR l.churn = g.churn))::BIGINT AS count
FROM g
"""

SCALE_COMPARE_SQL = f"""
WITH c AS (SELECT customer_id, tenure::DOUBLE AS tenure, monthly_charges,
                  TRY_CAST(trim(total_charges) AS DOUBLE) AS total_charges FROM ({CURRENT_SQL}) x),
l AS (SELECT customer_id, 'tenure' AS column_name, tenure AS v FROM c
      UNION ALL SELECT customer_id, 'monthly_charges', monthly_charges FROM c
      UNION ALL SELECT customer_id, 'total_charges', total_charges FROM c),
s AS (SELECT column_name, avg(v) m, stddev_pop(v) sd, quantile_cont(v, 0.5) med,
             quantile_cont(v, 0.75) - quantile_cont(v, 0.25) iqr, min(v) lo, max(v) - min(v) rg FROM l GROUP BY column_name)
SELECT customer_id, column_name,
       (v - m) / CASE WHEN sd = 0 THEN 1 ELSE sd END AS standard,
       (v - med) / CASE WHEN iqr = 0 THEN 1 ELSE iqr END AS robust,
       (v - lo) / CASE WHEN rg = 0 THEN 1 ELSE rg END AS minmax
FROM l JOIN s USING (column_name)
"""

CHURN_CORRELATION_SQL = f"""
WITH c AS ({CURRENT_SQL}), p AS ({CHURN_PREPARE_SQL}),
j AS (SELECT c.senior_citizen, c.tenure, c.monthly_charges, p.* FROM c JOIN p USING (customer_id)),
l AS ({' UNION ALL '.join(f"SELECT '{f}' AS feature, {f}::DOUBLE AS x, churn_flag::DOUBLE AS y FROM j" for f in ['senior_citizen', 'tenure', 'monthly_charges', 'total_charges', 'avg_charge_per_tenure', 'monthly_by_total', 'services_used'])}),
r AS (SELECT feature, CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
                           THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS corr
      FROM l GROUP BY feature)
SELECT feature, corr, (row_number() OVER (ORDER BY corr IS NULL, corr DESC, feature))::INT AS rank FROM r
"""

CHURN_ONE_HOT_SQL = f"""
WITH c AS ({CURRENT_SQL})
{' UNION ALL '.join(f'''SELECT c.customer_id, '{col}_' || lv.level AS dummy, coalesce(c.{col} = lv.level, false)::INT AS value
FROM c, (SELECT DISTINCT {col} AS level FROM c WHERE {col} IS NOT NULL) lv
WHERE (SELECT count(DISTINCT {col}) FROM c) BETWEEN 3 AND 10 AND lv.level > (SELECT min({col}) FROM c)''' for col in [*_TEXT, 'churn'])}
"""

CHARGES_DENSITY_SQL = f"""
WITH c AS (SELECT churn, monthly_charges AS v FROM ({CURRENT_SQL}) x WHERE monthly_charges IS NOT NULL),
r AS (SELECT min(v) lo, max(v) hi FROM c),
k AS (SELECT churn, count(*) n, nullif(stddev_samp(v) * pow(count(*), -0.2), 0) h FROM c GROUP BY churn HAVING count(*) >= 2),
g AS (SELECT i AS point, lo + i * (hi - lo) / 199 AS x FROM range(200) t(i), r)
SELECT k.churn, g.point::INT AS point, g.x,
       sum(exp(-pow((g.x - c.v) / k.h, 2) / 2)) / (any_value(k.n) * any_value(k.h) * sqrt(2 * pi())) AS density
FROM g, k JOIN c USING (churn) GROUP BY k.churn, g.point, g.x
"""
