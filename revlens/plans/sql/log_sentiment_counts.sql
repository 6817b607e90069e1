-- Rows per predicted label with the total row count.
SELECT sentiment, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM prediction_log GROUP BY sentiment
