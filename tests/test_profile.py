"""Profiling on a few invented reviews whose figures are worked out by hand."""

import pytest

from revlens.operators import profile as pr
from revlens.plans import jobs
from revlens.sources import schemas


@pytest.fixture(scope="module")
def reviews(spark):
    rows = [
        ("R1", "P", None, 5, "Great", "great fit, GREAT value", "1"),
        ("R1", "P", None, 5, "Great", "great fit, GREAT value", "1"),
        ("R2", "P", None, 1, "NA", "bad café", "0"),
        (None, "P", None, 1, None, None, "pos"),
        (None, "P", None, 1, None, "", "pos"),
    ]
    return spark.createDataFrame(rows, schemas.PRODUCT_REVIEWS)


def test_report_holds_every_figure(spark, reviews):
    report = jobs.profile_report(spark, reviews)
    found = {(r["section"], r["metric"]): r["value"] for r in report.where("section <> 'preview'").collect()}
    assert found["shape", "rows"] == "5" and found["shape", "columns"] == "3"
    assert found["duplicates", "n_duplicates"] == "2"
    assert [found["missing_values", c] for c in ("review_id", "review", "label")] == ["2", "0", "2"]
    assert found["non_ascii", "n_non_ascii"] == "1"
    assert [found["label_distribution", c] for c in ("Negative", "Positive")] == ["1", "2"]
    # Texts of 28, 28, 8, 0 and 0 characters, with 5, 5, 2, 0 and 0 words.
    assert (found["lengths", "char_length.mean"], found["lengths", "char_length.p50"], found["lengths", "word_count.max"]) == ("12.8", "8.0", "5.0")
    assert found["top_words", "1:great"] == "6" and found["top_words", "3:value"] == "2" and ("top_words", "5:caf") not in found
    preview = [(r["metric"], r["value"]) for r in report.where("section = 'preview'").collect()]
    assert preview == [("", ""), ("", ""), ("R1", "Great great fit, GREAT value"), ("R1", "Great great fit, GREAT value"), ("R2", "bad café")]


def test_report_scans_the_reviews_three_times(spark, tables):
    reviews = spark.read.schema(schemas.PRODUCT_REVIEWS).parquet(f"{tables}/product_reviews.parquet")
    plan = jobs.profile_report(spark, reviews)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") <= 3


def test_raw_text_stats_and_lengths(reviews):
    stats = pr.raw_text_stats(pr.review_label_projection(reviews))
    rows = sorted((r["char_length"], r["word_count"], round(r["avg_word_length"], 3)) for r in stats.collect())
    assert rows == [(0, 0, 0.0), (0, 0, 0.0), (8, 2, 3.5), (28, 5, 4.8), (28, 5, 4.8)]
    words = {r["measure"]: r for r in pr.describe(stats, ["word_count"]).collect()}["word_count"]
    assert (words["n"], words["mean"], words["min"], words["p25"], words["p75"], words["max"]) == (5, 2.4, 0.0, 0.0, 5.0, 5.0)
