-- Count and share per converted label; shares over all rows.
WITH t AS (
  SELECT CASE WHEN regexp_full_match(trim(sentiment), '[+-]?[0-9]+') THEN TRY_CAST(trim(sentiment) AS BIGINT) END AS label
  FROM product_reviews
), g AS (SELECT label, count(*) AS n FROM t GROUP BY label),
s AS (SELECT sum(n) AS total, count(label) AS k, max(n) FILTER (WHERE label IS NOT NULL) AS top FROM g)
SELECT label, CAST(n AS BIGINT) AS n_rows, n / (SELECT total FROM s) AS share,
       ((SELECT k FROM s) <> 2 OR coalesce((SELECT top FROM s) / (SELECT total FROM s), 0) > 0.8) AS imbalance_warning
FROM g WHERE label IS NOT NULL
