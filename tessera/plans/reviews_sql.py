"""DuckDB statements stating what the review reports return, used as test oracles."""

REVIEW_DATE_FEATURES_SQL = """
WITH r AS (
  SELECT review_id,
         coalesce(try_strptime(review_ts, '%Y-%m-%d %H:%M:%S'),
                  CASE WHEN length(review_ts) = 10 THEN try_strptime(review_ts, '%Y-%m-%d') END) AS reviewed_at
  FROM course_reviews
)
SELECT review_id, reviewed_at, year(reviewed_at)::INT AS year, month(reviewed_at)::INT AS month,
       dayname(reviewed_at) AS day_name, (2025 - year(reviewed_at))::INT AS year_diff,
       (12 * (2025 - year(reviewed_at)) + 6 - month(reviewed_at))::INT AS month_diff
FROM r
"""

COMMENT_TEXT_FEATURES_SQL = """
SELECT review_id, length(comment)::INT AS chars,
       CASE WHEN comment IS NOT NULL THEN len(regexp_extract_all(comment, '\\S+'))::INT END AS words,
       CASE WHEN comment IS NOT NULL THEN len(string_split(comment, ' '))::INT END AS pieces
FROM course_reviews
"""
