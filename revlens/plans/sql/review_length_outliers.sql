-- Texts outside the interquartile-range fences of text length.
WITH l AS (SELECT length(review_text) AS len FROM product_reviews WHERE review_text IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(len, 0.25) AS q1, quantile_cont(len, 0.75) AS q3 FROM l)
SELECT CAST(n AS BIGINT) AS n_texts, q1, q3, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
       CAST((SELECT count(*) FROM l WHERE len < q1 - 1.5 * (q3 - q1)) AS BIGINT) AS n_short,
       CAST((SELECT count(*) FROM l WHERE len > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_long
FROM q
