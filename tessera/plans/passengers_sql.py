"""DuckDB statements stating what the passenger reports return, used as test oracles."""

TITLE_SUMMARY_SQL = """
WITH t AS (SELECT *, regexp_extract(name, ' ([A-Za-z]+)\\.', 1) AS title FROM passengers)
SELECT title, count(*)::BIGINT AS passengers, avg(survived) AS survival_rate, count(age)::BIGINT AS age_count,
       avg(age) AS age_mean
FROM t WHERE title <> '' GROUP BY title
"""

PASSENGERS_FILL_MODE_SQL = """
SELECT passenger_id,
       coalesce(sex, (SELECT sex FROM passengers WHERE sex IS NOT NULL GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1)) AS sex,
       coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked
                           ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked
FROM passengers
"""

SURVIVAL_FEATURES_SQL = """
WITH t AS (SELECT *, nullif(regexp_extract(name, ' ([A-Za-z]+)\\.', 1), '') AS title FROM passengers),
m AS (SELECT title, quantile_cont(age, 0.5) AS med FROM t WHERE title IS NOT NULL GROUP BY title),
a AS (SELECT t.*, coalesce(age, med) AS age_filled FROM t LEFT JOIN m USING (title))
SELECT passenger_id, (cabin IS NOT NULL)::INT AS cabin_bool, length(name)::INT AS name_count,
  len(string_split(name, ' '))::INT AS name_word_count,
  len(list_filter(regexp_split_to_array(trim(name), '\\s+'), lambda x: starts_with(x, 'Dr')))::INT AS name_dr,
  title, (sib_sp + parch + 1)::INT AS family_size, CASE WHEN sib_sp + parch = 0 THEN 'YES' ELSE 'NO' END AS is_alone,
  age_filled, age_filled * pclass AS age_pclass,
  CASE WHEN age_filled < 18 THEN 'young' WHEN age_filled < 56 THEN 'mature' WHEN age_filled IS NOT NULL THEN 'senior' END AS age_cat,
  CASE WHEN age_filled IS NULL THEN NULL WHEN age_filled <= 21 THEN 'young' || sex WHEN age_filled < 50 THEN 'mature' || sex
       ELSE 'senior' || sex END AS sex_cat
FROM a
"""
