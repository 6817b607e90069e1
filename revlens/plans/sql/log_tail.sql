-- The last ten log rows by id, oldest first.
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, id, "timestamp", title, sentiment,
       positive_probability, oov_rate, confidence, latency_ms, traffic_batch
FROM (SELECT * FROM prediction_log ORDER BY id DESC LIMIT 10)
