"""DuckDB statements stating what the loan reports return, used as test oracles."""

_TEXT = ["name_contract_type", "code_gender", "name_income_type", "name_education_type", "occupation_type"]

RARE_ANALYSIS_SQL = f"""
WITH l AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS level, target FROM loan_applications" for c in _TEXT)}),
n AS (SELECT count(*) AS n FROM loan_applications),
g AS (SELECT column_name, level, count(*)::BIGINT AS count, avg(target) AS target_mean FROM l
      WHERE level IS NOT NULL GROUP BY ALL)
SELECT column_name, level, (count(*) OVER (PARTITION BY column_name))::BIGINT AS n_levels, count,
       count / n.n AS ratio, target_mean
FROM g, n
"""

RARE_ENCODE_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM loan_applications)
SELECT application_id, {', '.join(f"CASE WHEN {c} IS NULL THEN NULL WHEN (SELECT count(*) FROM loan_applications x WHERE x.{c} = a.{c}) / n.n < 0.01 THEN 'Rare' ELSE {c} END AS {c}" for c in _TEXT)}
FROM loan_applications a, n
"""
