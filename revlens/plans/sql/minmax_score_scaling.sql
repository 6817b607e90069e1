-- Min-max scaled logged probabilities.
SELECT id, positive_probability AS score,
       (positive_probability - min(positive_probability) OVER ()) / (max(positive_probability) OVER () - min(positive_probability) OVER () + 1e-8) AS scaled
FROM prediction_log
