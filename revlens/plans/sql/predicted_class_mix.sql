-- Percentage of logged predictions per label.
SELECT sentiment, CAST(count(*) AS BIGINT) AS n_rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM prediction_log GROUP BY sentiment
