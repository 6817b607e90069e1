-- Exact interpolated median and 95th percentile, and max latency.
SELECT CAST(count(latency_ms) AS BIGINT) AS n, quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms, max(latency_ms) AS max_ms
FROM prediction_log WHERE latency_ms IS NOT NULL
