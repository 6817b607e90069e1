"""Physical plans: no Python in the row path, vocabulary lookups are
broadcast joins, and scans read only the columns they need."""

import pytest

from revlens.plans import queries


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["request_probabilities", "request_oov_rates", "tfidf_vectors", "product_sentiment_summary", "training_baseline_oov"]
)
def test_scoring_plans_broadcast_the_vocabulary(spark, tables, name):
    plan = _plan(getattr(queries, name)(spark, tables))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize(
    "name", ["prepare_documents", "review_rule_violations", "top_words", "log_summary_by_batch", "request_validation",
             "prediction_log_range_check", "review_failure_cases", "predict_batches"]
)
def test_plans_have_no_python(spark, tables, name):
    plan = _plan(getattr(queries, name)(spark, tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_is_pruned(spark, tables):
    plan = _plan(queries.request_probabilities(spark, tables))
    scan = [line for line in plan.splitlines() if "review_requests" in line or "ReadSchema" in line]
    assert any("struct<request_id:bigint,title:string,review_text:string>" in line for line in scan)
