"""DuckDB statements stating the final results of the streaming jobs, used as test oracles."""

SALES_STREAM_DAILY_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sold_at, price, lower(trim(country)) AS country FROM shop_sales)
SELECT CAST(sold_at AS DATE) AS sale_date, country, count(*)::BIGINT AS sales, coalesce(sum(price), 0)::BIGINT AS revenue
FROM s GROUP BY ALL
"""

COURSE_REVIEW_STREAM_SQL = """
SELECT course_id, count(*)::BIGINT AS reviews, avg(rating) AS mean_rating, sum(questions_asked)::BIGINT AS questions,
       max(coalesce(try_strptime(review_ts, '%Y-%m-%d %H:%M:%S'),
                    CASE WHEN length(review_ts) = 10 THEN try_strptime(review_ts, '%Y-%m-%d') END)) AS last_review
FROM course_reviews GROUP BY course_id
"""
