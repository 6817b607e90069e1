-- Reviews per batch call and the time from the first start to the last end of their first valid attempts.
WITH timing AS (
  SELECT request_id, started_at, ended_at FROM scoring_times WHERE ended_at >= started_at
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY started_at, ended_at) = 1
), review AS (SELECT DISTINCT batch_id, request_id FROM review_requests WHERE batch_id IS NOT NULL)
SELECT batch_id, count(request_id) AS n_reviews, count(started_at) AS n_timed,
  (epoch_us(max(ended_at)) - epoch_us(min(started_at)) + 5) // 10 / 100 AS total_latency_ms
FROM review LEFT JOIN timing USING (request_id) GROUP BY batch_id
