-- Rows per class under the profiling null policy, zero-filled.
WITH t AS (
  SELECT CASE WHEN sentiment IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE TRY_CAST(trim(sentiment) AS DOUBLE) END AS label
  FROM product_reviews
)
SELECT 'Negative' AS class_name, CAST(0 AS BIGINT) AS label, CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n_rows FROM t
UNION ALL SELECT 'Positive', CAST(1 AS BIGINT), CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) FROM t
