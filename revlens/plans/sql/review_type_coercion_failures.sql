-- Raw label values that do not convert to a long.
SELECT 'sentiment' AS column_name, sentiment AS bad_value, CAST(count(*) AS BIGINT) AS n_rows
FROM product_reviews
WHERE sentiment IS NOT NULL AND NOT (regexp_full_match(trim(sentiment), '[+-]?[0-9]+') AND TRY_CAST(trim(sentiment) AS BIGINT) IS NOT NULL)
GROUP BY sentiment
