"""Split laws, retraining decisions and the request rules."""

import pytest
from pyspark.sql import functions as F

from revlens.operators import monitoring as mo
from revlens.operators import scoring as sc
from revlens.operators import split as sp
from revlens.sources import schemas


def test_quota_by_largest_remainder():
    assert sp.class_test_quotas({0: 709, 1: 102}, 0.2) == {0: 142, 1: 21}
    assert sum(sp.class_test_quotas({0: 3, 1: 3, 2: 3}, 0.2).values()) == 2


def test_split_sizes_disjoint_and_independent_of_partitioning(spark):
    # Includes heavy exact repeats and a null id.
    rows = [(f"R{i}", f"doc {i % 37}", i % 5 == 0 and 1 or 0) for i in range(400)] + [("hot", "same", 0)] * 150
    rows += [(None, "nullid", 1)]
    df = spark.createDataFrame(rows, "review_id string, clean_doc string, sentiment bigint")
    a = sp.stratified_split(df, "sentiment", 0.2, 42)
    b = sp.stratified_split(df.repartition(7), "sentiment", 0.2, 42)
    counts = {(r["sentiment"], r["is_test"]): r["count"] for r in a.groupBy("sentiment", "is_test").count().collect()}
    n0, n1 = sum(1 for r in rows if r[2] == 0), sum(1 for r in rows if r[2] == 1)
    quotas = sp.class_test_quotas({0: n0, 1: n1}, 0.2)
    assert counts[(0, True)] == quotas[0] and counts[(1, True)] == quotas[1]
    assert counts[(0, True)] + counts[(0, False)] == n0 and counts[(1, True)] + counts[(1, False)] == n1
    key = ["review_id", "clean_doc", "sentiment", "is_test"]
    assert sorted(map(tuple, a.select(*key).collect()), key=str) == sorted(map(tuple, b.select(*key).collect()), key=str)
    other = sp.stratified_split(df, "sentiment", 0.2, 7)
    assert sorted(map(tuple, other.select(*key).collect()), key=str) != sorted(map(tuple, a.select(*key).collect()), key=str)


def test_a_split_moves_narrow_rows_only(spark):
    df = spark.createDataFrame([(f"R{i}", f"document {i}", i % 2) for i in range(100)], "review_id string, clean_doc string, sentiment bigint")
    split = sp.stratified_split(df)
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("n_copies", [1, 7, 1000])
def test_copies_of_one_row_are_divided_exactly(spark, monkeypatch, n_copies):
    monkeypatch.setattr(sp, "COPIES_PER_TASK", 64)
    df = spark.range(n_copies).selectExpr("'same' as clean_doc", "1L as sentiment")
    found = {r["is_test"]: r["count"] for r in sp.stratified_split(df).groupBy("is_test").count().collect()}
    assert found.get(True, 0) == -(-n_copies // 5) and sum(found.values()) == n_copies


def test_unlabelled_and_missing_rows_survive_a_split(spark):
    schema = "clean_doc string, sentiment bigint"
    assert sp.stratified_split(spark.createDataFrame([], schema)).count() == 0
    found = sp.stratified_split(spark.createDataFrame([("a", None), ("a", None), (None, 0), ("b", 1)], schema)).collect()
    assert len(found) == 4 and not any(r["is_test"] for r in found if r["sentiment"] is None)


@pytest.mark.parametrize("k,decision", [(0, mo.DECISIONS[0]), (1, mo.DECISIONS[1]), (2, mo.DECISIONS[2]), (3, mo.DECISIONS[3]), (5, mo.DECISIONS[3])])
def test_decisions(k, decision):
    assert mo.decision_for(k) == decision


def test_drift_threshold_is_strict():
    train = {"n_words__mean": 2.0, "n_words__std": 1.0}
    stable = mo.numeric_drift_from_moments(train, {"n_words__mean": 3.0, "n_words__std": 0.0}, ("n_words",))[0]
    drifted = mo.numeric_drift_from_moments(train, {"n_words__mean": 3.1, "n_words__std": 0.0}, ("n_words",))[0]
    single = mo.numeric_drift_from_moments({"n_words__mean": 2.0, "n_words__std": None}, {"n_words__mean": 9.0}, ("n_words",))[0]
    assert not stable[6] and drifted[6] and not single[6]


def test_untagged_rows_dropped_or_kept(spark):
    log = spark.createDataFrame(
        [("normal", 1, 0.1, 0.5, 0.5), (None, 3, 0.2, 0.6, 0.4), ("Normal", 2, 0.0, 0.9, 0.9)],
        "traffic_batch string, n_words long, oov_rate double, confidence double, positive_probability double",
    )
    assert {r[0] for r in mo.tag_stats(log, False).collect()} == {"normal", "Normal"}
    assert {r[0] for r in mo.tag_stats(log, True).collect()} == {"normal", "Normal", "(untagged)"}


def test_request_rules(spark):
    rows = [
        (1, "fine", "12345"), (2, None, "x" * 5000), (3, None, "x" * 5001), (4, None, "   "), (5, None, None),
        (6, None, ""), (7, "t" * 501, "good"), (8, None, "123 !!"), (9, None, "<p></p>"),
    ]
    df = spark.createDataFrame(rows, "request_id long, title string, review_text string")
    got = {r["request_id"]: r["reject_reason"] for r in sc.validate_requests(df).collect()}
    assert got == {1: None, 2: None, 3: "text_too_long", 4: "text_blank", 5: "text_missing", 6: "text_empty",
                   7: "title_too_long", 8: "no_usable_words", 9: "no_usable_words"}


def test_first_copy_prefers_earliest_then_smallest_text(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2026, 12, 1, 0, 0), dt.datetime(2026, 12, 1, 0, 5)
    rows = [(1, t1, None, None, "a", "b", "normal"), (1, t0, None, None, "z", "b", "normal"), (1, t0, None, None, "z", "a", None)]
    df = spark.createDataFrame(rows, schemas.REVIEW_REQUESTS)
    r = sc.first_copy_per_request(df).collect()
    assert len(r) == 1 and r[0]["received_at"] == t0 and r[0]["review_text"] == "a" and r[0]["traffic_batch"] is None
