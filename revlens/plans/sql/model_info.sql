-- Lineage of each deployed model with metrics rounded to 3 decimals.
SELECT coalesce(nullif(model_version, ''), nullif(run_id, ''), 'unknown') AS model_version, run_id, run_name, model_type,
  experiment_name, vocab_size, ngram_max, max_features,
  {'accuracy': round(metrics.accuracy, 3), 'roc_auc': round(metrics.roc_auc, 3), 'f1_score': round(metrics.f1_score, 3),
   'precision': round(metrics.precision, 3), 'recall': round(metrics.recall, 3)} AS metrics,
  random_state, trained_on, stage = 'production' AS is_production
FROM deployed_models
