-- Per-tag summary of the log, untagged rows kept as one group.
SELECT coalesce(traffic_batch, '(untagged)') AS traffic_batch, CAST(count(*) AS BIGINT) AS requests,
       avg(n_words) AS mean_words, avg(oov_rate) AS mean_oov, avg(confidence) AS mean_confidence,
       avg(positive_probability) AS mean_p_positive
FROM prediction_log GROUP BY coalesce(traffic_batch, '(untagged)')
