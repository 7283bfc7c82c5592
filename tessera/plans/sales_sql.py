"""DuckDB statements stating what the sales jobs return, used as test oracles."""

# First-level groups of distinct complete sales, with band and persona key.
FIRST_LEVEL_GROUPS_SQL = """
WITH s AS (
  SELECT DISTINCT sale_id, price, lower(trim(source)) AS source, lower(trim(sex)) AS sex,
         lower(trim(country)) AS country, age
  FROM shop_sales
  WHERE price IS NOT NULL AND source IS NOT NULL AND sex IS NOT NULL AND country IS NOT NULL AND age IS NOT NULL
), g AS (
  SELECT country, source, sex, age, sum(price)::DOUBLE / count(*) AS price FROM s GROUP BY ALL
), b AS (
  SELECT *, CASE WHEN age > 0 AND age <= 18 THEN '0_18' WHEN age > 18 AND age <= 23 THEN '19_23'
                 WHEN age > 23 AND age <= 30 THEN '24_30' WHEN age > 30 AND age <= 40 THEN '31_40'
                 WHEN age > 40 AND age <= 70 THEN '41_70' END AS age_band
  FROM g
)
SELECT *, upper(country) || '_' || upper(source) || '_' || upper(sex) || '_' || age_band AS persona
FROM b WHERE age_band IS NOT NULL
"""

PERSONA_REVENUE_SQL = f"""
WITH f AS ({FIRST_LEVEL_GROUPS_SQL})
SELECT persona, avg(price) AS revenue FROM f GROUP BY persona
"""

PERSONA_SEGMENTS_SQL = f"""
WITH f AS ({FIRST_LEVEL_GROUPS_SQL}),
q AS (SELECT quantile_cont(price, [0.25, 0.5, 0.75]) AS e FROM f)
SELECT country, source, sex, age, age_band, persona, price,
       CASE WHEN price <= e[1] THEN 'D' WHEN price <= e[2] THEN 'C' WHEN price <= e[3] THEN 'B' ELSE 'A' END
         AS segment
FROM f, q
"""

SEGMENT_SUMMARY_SQL = f"""
WITH s AS ({PERSONA_SEGMENTS_SQL})
SELECT segment, count(*)::BIGINT AS groups, avg(price) AS mean_price, max(price) AS max_price,
       sum(price) AS sum_price
FROM s GROUP BY segment
"""

PERSONA_LEVEL_SEGMENTS_SQL = f"""
WITH p AS ({PERSONA_REVENUE_SQL}),
q AS (SELECT quantile_cont(revenue, [0.25, 0.5, 0.75]) AS e FROM p)
SELECT persona, revenue,
       CASE WHEN revenue <= e[1] THEN 'D' WHEN revenue <= e[2] THEN 'C' WHEN revenue <= e[3] THEN 'B' ELSE 'A' END
         AS segment
FROM p, q
"""

PERSONA_LOOKUP_SQL = f"""
WITH p AS ({PERSONA_LEVEL_SEGMENTS_SQL}),
k AS (
  SELECT prospect_id,
         upper(lower(trim(country))) || '_' || upper(lower(trim(source))) || '_' || upper(lower(trim(sex))) || '_' ||
         CASE WHEN age > 0 AND age <= 18 THEN '0_18' WHEN age > 18 AND age <= 23 THEN '19_23'
              WHEN age > 23 AND age <= 30 THEN '24_30' WHEN age > 30 AND age <= 40 THEN '31_40'
              WHEN age > 40 AND age <= 70 THEN '41_70' END AS persona
  FROM prospects
)
SELECT k.prospect_id, k.persona, p.revenue, p.segment FROM k LEFT JOIN p USING (persona)
"""

SALES_BREAKDOWNS_SQL = """
WITH s AS (
  SELECT DISTINCT sale_id, price, lower(trim(country)) AS country, lower(trim(source)) AS source FROM shop_sales
)
SELECT 'country' AS dimension, country AS level, count(*)::BIGINT AS sales,
       coalesce(sum(price), 0)::BIGINT AS revenue, avg(price) AS mean_price
FROM s WHERE country IS NOT NULL GROUP BY country
UNION ALL
SELECT 'source', source, count(*)::BIGINT, coalesce(sum(price), 0)::BIGINT, avg(price)
FROM s WHERE source IS NOT NULL GROUP BY source
UNION ALL
SELECT 'country_source', country || '|' || source, count(*)::BIGINT, coalesce(sum(price), 0)::BIGINT, avg(price)
FROM s WHERE country IS NOT NULL AND source IS NOT NULL GROUP BY country, source
"""

LEVEL_FREQUENCIES_SQL = """
WITH n AS (SELECT count(*) AS n FROM shop_sales),
l AS (
  SELECT 'source' AS "column", source AS level FROM shop_sales
  UNION ALL SELECT 'sex', sex FROM shop_sales
  UNION ALL SELECT 'country', country FROM shop_sales
)
SELECT "column", level, count(*)::BIGINT AS count, 100.0 * count(*) / any_value(n.n) AS percent
FROM l, n WHERE level IS NOT NULL GROUP BY "column", level
"""

SALES_INGEST_SQL = """
SELECT DISTINCT sale_id, buyer_id, price, lower(trim(source)) AS source, lower(trim(sex)) AS sex,
       lower(trim(country)) AS country, age, sold_at, received_at, CAST(sold_at AS DATE) AS sale_date
FROM shop_sales
WHERE price IS NOT NULL AND price >= 1 AND age IS NOT NULL AND age BETWEEN 1 AND 120
  AND lower(trim(source)) IN ('android', 'ios') AND lower(trim(sex)) IN ('female', 'male')
"""
