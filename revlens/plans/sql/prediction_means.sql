-- Mean confidence and positive probability over the log.
SELECT CAST(count(*) AS BIGINT) AS n_rows, avg(confidence) AS mean_confidence, avg(positive_probability) AS mean_positive_probability
FROM prediction_log
