"""Data-contract rules, duplicates, outliers and label balance at their boundaries."""

from pyspark.sql import functions as F

from revlens.functions import text as tx
from revlens.operators import validation as va
from revlens.sources import schemas


def _reviews(spark, rows):
    return spark.createDataFrame(rows, schemas.PRODUCT_REVIEWS)


def test_length_boundaries_and_failure_cases(spark):
    rows = [
        ("R1", "p", "n", 5, "t" * 500, "x" * 10000, "1"),
        ("R2", "p", "n", 5, "t" * 501, "x" * 10001, "0"),
        (None, "p", "n", 5, None, "", "2"),
        ("", "p", "n", 5, "ok", None, "pos"),
        (" ", "p", "n", 5, "ok", "fine", None),
    ]
    df = _reviews(spark, rows)
    counts = {r["rule"]: r["n_failed"] for r in va.rule_violations(df, va.review_rules()).collect()}
    assert counts == {
        "review_id_not_null": 1, "review_id_not_empty": 1, "title_max_length": 1, "review_text_not_null": 1,
        "review_text_not_empty": 1, "review_text_max_length": 1, "sentiment_not_null": 1, "sentiment_type": 1,
        "sentiment_in_set": 1,
    }
    cases = va.failure_cases(df, va.review_rules())
    per_rule = {r["rule"]: r["count"] for r in cases.groupBy("rule").count().collect()}
    assert per_rule == counts
    assert cases.where((F.col("rule") == "sentiment_type")).first()["value"] == "pos"


def test_duplicates_count_null_keys_as_one_group(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "k string")
    r = va.duplicate_count(df, ["k"]).first()
    assert (r["n_rows"], r["n_duplicates"]) == (5, 3)
    assert r["pct_duplicates"] == 60.0


def test_length_outlier_fences(spark):
    df = spark.createDataFrame([("x" * n,) for n in (1, 10, 11, 12, 13, 14, 100)], "review_text string")
    r = va.length_outliers(df).first()
    assert (r["q1"], r["q3"], r["low_fence"], r["high_fence"], r["n_short"], r["n_long"]) == (10.5, 13.5, 6.0, 18.0, 1, 1)


def test_label_balance_warns_only_above_eighty_percent(spark):
    exactly = spark.createDataFrame([("0",)] * 8 + [("1",)] * 2, "sentiment string")
    above = spark.createDataFrame([("0",)] * 9 + [("1",)] * 1, "sentiment string")
    one_class = spark.createDataFrame([("0",)] * 3 + [(None,)], "sentiment string")
    assert not va.label_balance(exactly, tx.label_to_long("sentiment")).first()["imbalance_warning"]
    assert va.label_balance(above, tx.label_to_long("sentiment")).first()["imbalance_warning"]
    r = va.label_balance(one_class, tx.label_to_long("sentiment")).first()
    assert r["imbalance_warning"] and r["share"] == 0.75


def test_missing_values_count_nan_in_double_columns(spark):
    df = spark.createDataFrame([(1.0, ""), (float("nan"), None), (None, "NA")], "x double, s string")
    got = {r["column_name"]: r["n_null"] for r in va.missing_values(df, ("x",)).collect()}
    assert got == {"x": 2, "s": 1}
