-- Reviews whose text holds a code point above U+007F.
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE regexp_matches(review_text, '[^\x00-\x7F]')) AS BIGINT) AS n_non_ascii,
       coalesce(100.0 * count(*) FILTER (WHERE regexp_matches(review_text, '[^\x00-\x7F]')) / count(*), 0.0) AS pct_non_ascii
FROM product_reviews
