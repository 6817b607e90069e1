-- Rows breaking each rule of the raw review contract.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(trim(sentiment), '[+-]?[0-9]+') THEN TRY_CAST(trim(sentiment) AS BIGINT) END AS label
  FROM product_reviews
)
SELECT 'review_id_not_null' AS rule, CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS n_failed FROM t
UNION ALL SELECT 'review_id_not_empty', CAST(count(*) FILTER (WHERE review_id = '') AS BIGINT) FROM t
UNION ALL SELECT 'title_max_length', CAST(count(*) FILTER (WHERE length(title) > 500) AS BIGINT) FROM t
UNION ALL SELECT 'review_text_not_null', CAST(count(*) FILTER (WHERE review_text IS NULL) AS BIGINT) FROM t
UNION ALL SELECT 'review_text_not_empty', CAST(count(*) FILTER (WHERE length(review_text) = 0) AS BIGINT) FROM t
UNION ALL SELECT 'review_text_max_length', CAST(count(*) FILTER (WHERE length(review_text) > 10000) AS BIGINT) FROM t
UNION ALL SELECT 'sentiment_not_null', CAST(count(*) FILTER (WHERE sentiment IS NULL) AS BIGINT) FROM t
UNION ALL SELECT 'sentiment_type', CAST(count(*) FILTER (WHERE sentiment IS NOT NULL AND label IS NULL) AS BIGINT) FROM t
UNION ALL SELECT 'sentiment_in_set', CAST(count(*) FILTER (WHERE label IS NOT NULL AND label NOT IN (0, 1)) AS BIGINT) FROM t
