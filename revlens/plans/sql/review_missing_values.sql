-- Null count and share per column of the raw review export.
WITH t AS (SELECT * FROM product_reviews), n AS (SELECT count(*) AS n FROM t)
SELECT 'review_id' AS column_name, CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS n_null, 100.0 * count(*) FILTER (WHERE review_id IS NULL) / (SELECT n FROM n) AS pct_null FROM t
UNION ALL SELECT 'product_id', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT), 100.0 * count(*) FILTER (WHERE product_id IS NULL) / (SELECT n FROM n) FROM t
UNION ALL SELECT 'reviewer_name', CAST(count(*) FILTER (WHERE reviewer_name IS NULL) AS BIGINT), 100.0 * count(*) FILTER (WHERE reviewer_name IS NULL) / (SELECT n FROM n) FROM t
UNION ALL SELECT 'rating', CAST(count(*) FILTER (WHERE rating IS NULL) AS BIGINT), 100.0 * count(*) FILTER (WHERE rating IS NULL) / (SELECT n FROM n) FROM t
UNION ALL SELECT 'title', CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT), 100.0 * count(*) FILTER (WHERE title IS NULL) / (SELECT n FROM n) FROM t
UNION ALL SELECT 'review_text', CAST(count(*) FILTER (WHERE review_text IS NULL) AS BIGINT), 100.0 * count(*) FILTER (WHERE review_text IS NULL) / (SELECT n FROM n) FROM t
UNION ALL SELECT 'sentiment', CAST(count(*) FILTER (WHERE sentiment IS NULL) AS BIGINT), 100.0 * count(*) FILTER (WHERE sentiment IS NULL) / (SELECT n FROM n) FROM t
