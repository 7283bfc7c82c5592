"""DuckDB statements stating what the advertising reports return, used as test oracles."""

AD_SIMPLE_REGRESSION_SQL = """
WITH m AS (SELECT * FROM ad_markets WHERE tv IS NOT NULL AND units_sold IS NOT NULL),
f AS (SELECT regr_intercept(units_sold, tv) b, regr_slope(units_sold, tv) w FROM m),
e AS (SELECT units_sold - (b + w * tv) AS r, units_sold FROM m, f)
SELECT count(*)::BIGINT AS n, any_value(b) AS intercept, any_value(w) AS slope,
       1 - avg(r * r) / var_pop(units_sold) AS r2, avg(r * r) AS mse, sqrt(avg(r * r)) AS rmse, avg(abs(r)) AS mae
FROM e, f
"""
