-- Highest recorded ROC AUC, earliest registration on ties.
SELECT model_version, run_name, model_type, metrics.roc_auc AS roc_auc
FROM deployed_models ORDER BY metrics.roc_auc DESC NULLS LAST, registered_at ASC LIMIT 1
