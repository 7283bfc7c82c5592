"""DuckDB statements stating what the house reports return, used as test oracles."""

HOMES_INGEST_SQL = """
SELECT home_id, dataset, neighborhood, sale_price FROM homes
WHERE dataset IN ('train', 'test')
  AND NOT (dataset = 'train' AND sale_price IS NULL) AND NOT (dataset = 'test' AND sale_price IS NOT NULL)
  AND coalesce(sale_price > 0, true) AND NOT coalesce(year_remod_add < year_built, false)
  AND NOT coalesce(gr_liv_area <> first_flr_sf + second_flr_sf, false)
"""

_STRINGS = ["ms_zoning", "alley", "neighborhood", "garage_type", "fireplace_qu", "pool_qc", "fence", "misc_feature",
            "sale_condition"]
_NUMBERS = ["ms_sub_class", "lot_frontage", "lot_area", "overall_qual", "overall_cond", "year_built", "year_remod_add",
            "first_flr_sf", "second_flr_sf", "gr_liv_area", "total_bsmt_sf", "garage_cars", "mas_vnr_area"]

DROP_SPARSEST_COLUMNS_SQL = f"""
WITH t AS (SELECT * FROM homes WHERE dataset = 'train'),
m AS ({' UNION ALL '.join([f"SELECT '{c}' AS column_name, count_if({c} IS NULL OR {c} = 'NA')::BIGINT AS n_missing FROM t" for c in _STRINGS] + [f"SELECT '{c}', count_if({c} IS NULL)::BIGINT FROM t" for c in _NUMBERS])})
SELECT column_name, n_missing, rank::INT AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY n_missing DESC, column_name) AS rank FROM m) WHERE rank <= 6
"""

FRONTAGE_BY_NEIGHBORHOOD_SQL = """
WITH m AS (SELECT neighborhood, quantile_cont(lot_frontage, 0.5) AS med FROM homes GROUP BY neighborhood)
SELECT home_id, neighborhood, coalesce(lot_frontage, med) AS lot_frontage,
       (lot_frontage IS NULL AND med IS NOT NULL) AS filled
FROM homes LEFT JOIN m USING (neighborhood)
"""

HOMES_RARE_LEVELS_SQL = f"""
WITH t AS (SELECT * FROM homes WHERE dataset = 'train'), n AS (SELECT count(*) AS n FROM t),
l AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS level, sale_price FROM t" for c in _STRINGS)}),
g AS (SELECT column_name, level, count(*)::BIGINT AS count, avg(sale_price) AS mean_price FROM l
      WHERE level IS NOT NULL GROUP BY ALL)
SELECT column_name, level, (count(*) OVER (PARTITION BY column_name))::BIGINT AS n_levels, count,
       count / n.n AS ratio, mean_price, count / n.n < 0.01 AS rare
FROM g, n
"""
