-- Surplus rows repeating an earlier review_id; null ids form one group.
SELECT CAST(sum(c) AS BIGINT) AS n_rows, CAST(sum(c) - count(*) AS BIGINT) AS n_duplicates,
       coalesce(100.0 * (sum(c) - count(*)) / sum(c), 0.0) AS pct_duplicates
FROM (SELECT review_id, count(*) AS c FROM product_reviews GROUP BY review_id)
