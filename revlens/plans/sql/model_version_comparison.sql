-- Traffic, unknown-word rate, confidence and positive share per model version.
SELECT model_version, CAST(count(*) AS BIGINT) AS requests, avg(oov_rate) AS mean_oov, avg(confidence) AS mean_confidence,
       avg(CASE WHEN sentiment = 'positive' THEN 1.0 ELSE 0.0 END) AS positive_share
FROM prediction_log GROUP BY model_version
