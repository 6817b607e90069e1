"""Measured latencies, daily drift, explanations and the evidence for promotions."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from revlens.operators import latency, monitoring, scoring
from revlens.plans import jobs, queries
from revlens.sources import schemas
from revlens.sources.tables import read_table

T0 = dt.datetime(2026, 3, 1, 12)


def at(ms):
    return None if ms is None else T0 + dt.timedelta(microseconds=round(ms * 1000))


@pytest.fixture(scope="module")
def times(spark):
    attempts = [
        (1, 0, 2.345), (1, 0, 2.345), (1, 9, 10),  # a repeated row and a later retry
        (2, 5, None), (2, 7, 7.5),                 # the first attempt broke off
        (3, 8, 6),                                 # ends before it starts
        (4, 10, 30), (4, 10, 12),                  # two attempts start together
        (99, 0, 1),                                # no such request
    ]
    return spark.createDataFrame([(i, at(a), at(b)) for i, a, b in attempts], schemas.SCORING_TIMES)


def test_latency_of_the_first_valid_attempt(spark, times):
    log = spark.createDataFrame([(i, None if i != 5 else 3.0) for i in range(1, 6)], "id long, latency_ms double")
    got = {r["id"]: r["latency_ms"] for r in latency.fill_latency(log, times).collect()}
    assert got == {1: 2.35, 2: 0.5, 3: None, 4: 2.0, 5: 3.0}
    assert latency.fill_latency(log.limit(0), times).count() == 0


def test_batch_latency_spans_its_timed_reviews(spark, times):
    calls = [(1, 7), (1, 7), (2, 7), (3, 7), (3, 8), (4, None)]
    requests = spark.createDataFrame(calls, "request_id long, batch_id long")
    got = {tuple(r) for r in latency.batch_latency(requests, times).collect()}
    assert got == {(7, 3, 2, 7.5), (8, 1, 0, None)}


def test_filled_log_keeps_its_records(spark, tables):
    got = {r["id"]: r["latency_ms"] for r in queries.fill_log_latency(spark, tables).collect()}
    accepted = scoring.validate_requests(read_table(spark, tables, "review_requests")).where("accepted")
    assert set(got) == {r[0] for r in accepted.select("request_id").distinct().collect()}
    assert all(v is None or v >= 0 for v in got.values()) and any(got.values())


def test_daily_drift_names_the_day(spark):
    baseline = spark.createDataFrame([(10, 50, 0.1), (12, 60, 0.2), (14, 70, 0.3)], "n_words long, n_chars long, oov_rate double")
    rows = [(at(0), "positive", 12, 60, 0.2, 0.9, 0.9), (at(1), "negative", 12, 60, 0.2, 0.7, 0.1)]
    rows += [(at(86_400_000), "positive", 20, 60, 0.4, 0.4, 0.7)] * 3
    log = spark.createDataFrame(
        rows, "timestamp timestamp, sentiment string, n_words long, n_chars long, oov_rate double, confidence double, positive_probability double"
    )
    calm, drifted = monitoring.daily_drift(baseline, log).orderBy("log_date").collect()
    assert (calm["log_date"], calm["n_log"], calm["signals"], calm["top_class_pct"]) == (dt.date(2026, 3, 1), 2, [], 50.0)
    assert calm["decision"] == monitoring.DECISIONS[0] and calm["mean_confidence"] == pytest.approx(0.8)
    assert drifted["signals"] == list(monitoring.SIGNALS) and drifted["n_signals"] == 5
    assert drifted["words_shift"] == pytest.approx(4.0) and drifted["chars_shift"] == 0.0


def test_daily_drift_of_one_date_is_that_of_the_whole_log(spark, tables):
    day = read_table(spark, tables, "prediction_log").withColumn("timestamp", F.lit(T0))
    baseline = queries.training_baseline_oov(spark, tables)
    got, want = monitoring.daily_drift(baseline, day).first(), jobs.drift_summary(spark, baseline, day)
    assert got["n_signals"] == want["n_signals"] and got["top_class_pct"] == pytest.approx(want["top_pct"])
    assert got["oov_shift"] == pytest.approx(want["by_feature"]["oov_rate"][5])


def test_contributions_add_up_to_the_log_odds(spark, tables):
    model = queries._production(spark, tables)
    every = scoring.explain_predictions(read_table(spark, tables, "review_requests"), model, k=10**6)
    sums = {r[0]: model.intercept + r[1] for r in every.groupBy("request_id").agg(F.sum("contribution")).collect()}
    logged = queries.request_probabilities(spark, tables).groupBy("request_id").agg(F.collect_set(F.round("positive_probability", 9)))
    found = {r[0]: r[1] for r in logged.collect()}
    assert sums and all(any(abs(1 / (1 + math.exp(-x)) - p) < 1e-8 for p in found[i]) for i, x in sums.items())
    top = queries.explain_predictions(spark, tables).orderBy("request_id", "rank").collect()
    for one, two in zip(top, top[1:]):
        if one["request_id"] == two["request_id"]:
            assert two["rank"] == one["rank"] + 1 <= 5
            assert (-abs(one["contribution"]), one["term"]) < (-abs(two["contribution"]), two["term"])


def test_promotion_evidence_agrees_with_each_models_own_metrics(spark, tables, tmp_path):
    models, terms = read_table(spark, tables, "deployed_models"), read_table(spark, tables, "model_terms")
    reviews = read_table(spark, tables, "product_reviews")
    got = {r["model_version"]: r for r in jobs.promotion_evidence(spark, reviews, models, terms, str(tmp_path / "out")).collect()}
    production = queries.deployed_model_metrics(spark, tables).first()
    assert set(got) == {r[0] for r in models.where("stage != 'production'").select("model_version").collect()}
    for version, row in got.items():
        # The same version put in production must have the figures that the evidence gives it.
        stage = F.when(F.col("model_version") == version, "production").otherwise("archived")
        alone = jobs.promotion_evidence(spark, reviews, models.withColumn("stage", stage), terms, str(tmp_path / version)).first()
        assert row["roc_auc"] == pytest.approx(alone["production_roc_auc"])
        assert row["production_roc_auc"] == pytest.approx(production["roc_auc"])
        assert row["production_f1_score"] == pytest.approx(production["f1_score"])
        assert row["n_rows"] == production["n_rows"] >= row["n_fixed"] + row["n_broken"]
