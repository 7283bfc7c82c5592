"""DuckDB statements stating what the player reports return, used as test oracles."""

_STATS = ["at_bat", "hits", "hm_run", "runs", "rbi", "walks", "years", "c_at_bat", "c_hits", "c_hm_run", "c_runs",
          "c_rbi", "c_walks", "put_outs", "assists", "errors"]
_NUMERIC = [*_STATS[:13], "put_outs", "assists", "errors", "salary"]


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) <> 0 THEN ({a})::DOUBLE / ({b}) END"


PLAYERS_INGEST_SQL = f"""
SELECT *, salary IS NOT NULL AS labelled FROM players
WHERE {' AND '.join(f'{c} >= 0' for c in _STATS)}
  AND c_at_bat >= at_bat AND c_hits >= hits AND c_hm_run >= hm_run AND c_runs >= runs AND c_rbi >= rbi
  AND c_walks >= walks AND years >= 1
  AND league IN ('A', 'N') AND division IN ('E', 'W') AND new_league IN ('A', 'N')
"""

SALARY_FEATURES_SQL = f"""
SELECT player_id,
  {_div('c_at_bat', 'years')} AS cat_bat_per_year, {_div('c_hits', 'years')} AS chits_per_year,
  {_div('c_hm_run', 'years')} AS chmrun_per_year, {_div('c_runs', 'years')} AS cruns_per_year,
  {_div('c_rbi', 'years')} AS crbi_per_year, {_div('c_walks', 'years')} AS cwalks_per_year,
  {_div('hm_run', 'runs')} + 0.00001 AS hmrun_per_run, {_div('at_bat', 'hits')} + 0.00001 AS atbat_per_hit,
  {_div('rbi', 'c_rbi')} + 0.00001 AS rbi_share, {_div('walks', 'years')} + 0.00001 AS walks_per_year,
  {_div('rbi', 'years')} + 0.00001 AS rbi_per_year, {_div('put_outs', 'years')} + 0.00001 AS putouts_per_year,
  {_div('c_at_bat', 'c_hits')} + 0.00001 AS catbat_per_chit, {_div('100 * errors', 'c_walks')} AS errors_per_cwalks,
  {_div('hits', 'at_bat')} AS batting_avg, {_div('hits + 4 * hm_run', 'at_bat')} AS power,
  {_div('hits + walks', 'at_bat + walks')} AS on_base,
  {_div('assists + put_outs', 'assists + put_outs + errors')} AS fielding,
  years::DOUBLE * c_at_bat AS experience, {_div('c_runs', 'c_hits')} AS runs_per_hit,
  {_div('c_rbi', 'c_hits')} AS rbi_per_hit
FROM players
"""

_LONG = " UNION ALL ".join(f"SELECT player_id, '{c}' AS column_name, {c}::DOUBLE AS v FROM players" for c in _NUMERIC)

OUTLIER_REPORT_SQL = f"""
WITH l AS ({_LONG}),
q AS (SELECT column_name, quantile_cont(v, 0.1) a, quantile_cont(v, 0.9) b FROM l GROUP BY column_name),
f AS (SELECT column_name, a - 1.5 * (b - a) AS lower, b + 1.5 * (b - a) AS upper FROM q)
SELECT column_name, lower, upper, count_if(v < lower OR v > upper)::BIGINT AS n_outliers,
       count_if(v < lower OR v > upper) > 0 AS has_outliers
FROM l JOIN f USING (column_name) GROUP BY column_name, lower, upper
"""

BOX_STATISTICS_SQL = f"""
WITH l AS ({_LONG}),
q AS (SELECT column_name, quantile_cont(v, 0.25) q1, quantile_cont(v, 0.5) median, quantile_cont(v, 0.75) q3
      FROM l GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT column_name, q1, median, q3, iqr, min(v) FILTER (WHERE v >= lo) AS lower_whisker,
       max(v) FILTER (WHERE v <= hi) AS upper_whisker, count_if(v < lo)::BIGINT AS n_below,
       count_if(v > hi)::BIGINT AS n_above
FROM l JOIN f USING (column_name) GROUP BY column_name, q1, median, q3, iqr
"""

OUTLIER_REMOVE_SQL = f"""
WITH l AS ({' UNION ALL '.join(f"SELECT player_id, '{c}' AS column_name, {c}::DOUBLE AS v FROM players" for c in _STATS)}),
q AS (SELECT column_name, quantile_cont(v, 0.25) a, quantile_cont(v, 0.75) b FROM l GROUP BY column_name),
bad AS (SELECT DISTINCT player_id FROM l JOIN q USING (column_name)
        WHERE v < a - 1.5 * (b - a) OR v > b + 1.5 * (b - a))
SELECT player_id, salary FROM players WHERE player_id NOT IN (SELECT player_id FROM bad)
"""

_INTS = [*_STATS[:13], "put_outs", "assists", "errors"]

OUTLIER_CAP_SQL = f"""
WITH l AS ({' UNION ALL '.join(f"SELECT player_id, '{c}' AS column_name, {c}::DOUBLE AS v FROM players" for c in _INTS)}),
q AS (SELECT column_name, quantile_cont(v, 0.1) a, quantile_cont(v, 0.9) b FROM l GROUP BY column_name),
f AS (SELECT column_name, a - 1.5 * (b - a) AS lo, b + 1.5 * (b - a) AS hi FROM q)
SELECT player_id, column_name, CASE WHEN v < lo THEN lo WHEN v > hi THEN hi ELSE v END AS value
FROM l JOIN f USING (column_name)
"""
