-- High-OOV and low-confidence flags and the predicted class's probability.
SELECT id, oov_rate > 0.35 AS high_oov, confidence < 0.2 AS low_confidence,
       CASE WHEN sentiment = 'positive' THEN positive_probability ELSE 1 - positive_probability END AS predicted_class_probability
FROM prediction_log
