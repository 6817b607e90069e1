"""Delivered files, log safety and the newer log queries, with hand-worked values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revlens.operators import monitoring, validation
from revlens.sources import schemas, sinks, tables

# Texts made up to be hard to carry in a delimited file.
ODD = ['a "quoted", text', "two\r\nlines\rand\n", "\\N", "NA", " blank ", "back\\", "tab\there", "", '"', "é😀"]


def test_review_csv_keeps_texts_literally(spark, tmp_path):
    path = tmp_path / "reviews.csv"
    lines = ["sentiment,title,review_id,rating,review_text"]
    lines += ['1,"{0}",R{1},,"{0}"'.format(t.replace('"', '""'), i) for i, t in enumerate(ODD)]
    path.write_text("\n".join(lines) + "\n", newline="")
    got = {r.review_id: r for r in tables.read_reviews_csv(spark, str(path)).collect()}
    assert {i: got[f"R{i}"].review_text for i in range(len(ODD))} == dict(enumerate(ODD))
    assert got["R0"].title == ODD[0] and got["R0"].rating is None and got["R0"].reviewer_name in (None, "")


def test_review_csv_without_required_columns_is_refused(spark, tmp_path):
    (tmp_path / "wrong.csv").write_text("review_id,text\n1,a\n")
    with pytest.raises(ValueError, match="review_text, sentiment, title"):
        tables.read_reviews_csv(spark, str(tmp_path / "wrong.csv"))


def test_sentence_tsv_has_null_tokens_and_no_header(spark, tmp_path):
    rows = [f'"{t}"\t1'.replace('"""', '""""') for t in ("first", "NA", " NA", "two\nlines")] + ["\t", "plain\t"]
    (tmp_path / "s.tsv").write_text("\n".join(rows) + "\n", newline="")
    got = [tuple(r) for r in tables.read_sentences_tsv(spark, str(tmp_path / "s.tsv")).collect()]
    assert got == [("first", 1), (None, 1), (" NA", 1), ("two\nlines", 1), (None, None), ("plain", None)]


def test_columns_of_wrong_files_are_reported(spark):
    right = spark.createDataFrame([("a", "1"), ("b", "x"), (None, None)], "review string, label string")
    files = {"right": right.where("label = '1'"), "bad": right, "extra": right.withColumn("source", F.lit(1)), "short": right.drop("label")}
    got = {(r.file, r.column_name): r[2:] for r in validation.file_columns(files, validation.SENTENCE_FILE, strict=True).collect()}
    assert got["right", "label"] == ("ok", 0, True)
    assert got["bad", "label"] == ("ok", 1, False)
    assert got["extra", "source"] == ("refused", 0, False)
    assert got["short", "label"] == ("missing", 0, False)


def log_row(i, when, doc="good 4 you", n_words=3):
    return (i, when, None, "Good 4 you", doc, n_words, len(doc), 0.0, "positive", 0.9, 0.8, None, "3.0.0", "normal")


def test_an_id_is_logged_once_across_dates(spark, tmp_path):
    times = [dt.datetime(2026, 12, 2, 0, 3), dt.datetime(2026, 12, 1, 23, 58)]
    appended = [
        sinks.append_prediction_log(spark, spark.createDataFrame([log_row(1, t)], schemas.PREDICTION_LOG), str(tmp_path / "log"))["rows_appended"]
        for t in times
    ]
    assert appended == [1, 0]


def test_an_append_reads_only_dates_that_may_hold_its_ids(spark, tmp_path):
    log = str(tmp_path / "log")
    for day in (1, 2, 3):
        rows = [log_row(day * 100_000 + i, dt.datetime(2026, 12, day)) for i in range(3)]
        sinks.append_prediction_log(spark, spark.createDataFrame(rows, schemas.PREDICTION_LOG), log)
    ids = spark.createDataFrame([(200_001,), (200_007,), (900_000,)], "id long")
    assert sinks.dates_with_ids(spark, ids, log) == [dt.date(2026, 12, 2)]
    found = sinks.logged_ids(spark, ids, log)
    assert sorted(r["id"] for r in found.collect()) == [200_001, 200_002]
    assert "log_date" in found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1][:200]


def test_word_counts_of_documents_with_digits(spark):
    now = dt.datetime(2026, 12, 1)
    log = spark.createDataFrame([log_row(1, now), log_row(2, now, n_words=2)], schemas.PREDICTION_LOG)
    found = monitoring.range_check(log).where("check_name = 'word_count_mismatch'").collect()
    assert [r.id for r in found] == [2]


def test_retry_rates(spark):
    sent = [(1, "a"), (1, "a"), (2, "a"), (3, None), (3, "b"), (4, "")]
    got = {tuple(r) for r in monitoring.retry_rate_by_tag(spark.createDataFrame(sent, "request_id long, traffic_batch string")).collect()}
    assert got == {("a", 2, 1, 0.5), ("(untagged)", 1, 1, 1.0), ("b", 1, 1, 1.0), ("", 1, 0, 0.0)}


def test_weekly_trend_compares_neighbouring_weeks_only(spark):
    monday = dt.datetime(2026, 11, 2)
    days = [(1, 0, "positive"), (1, 0, "positive"), (2, 6, "negative"), (3, 7, "positive"), (4, 21, "negative")]
    log = spark.createDataFrame(
        [(i, "t", monday + dt.timedelta(days=d), s) for i, d, s in days], "id long, traffic_batch string, timestamp timestamp, sentiment string"
    )
    got = sorted(tuple(r)[1:] for r in monitoring.weekly_sentiment_trend(log).collect())
    week = [(monday + dt.timedelta(weeks=n)).date() for n in range(4)]
    assert got == [(week[0], 2, 0.5, None), (week[1], 1, 1.0, 0.5), (week[3], 1, 0.0, None)]


def test_unknown_words_count_each_id_once(spark):
    first, later = dt.datetime(2026, 11, 1), dt.datetime(2026, 11, 5)
    rows = [(1, "New", "gizmo Gizmo a good", first), (1, "New", "gizmo Gizmo a good", first), (2, None, "gizmo", later)]
    log = spark.createDataFrame(rows, "id long, title string, review_text string, timestamp timestamp")
    got = {r.word: tuple(r)[1:] for r in monitoring.unknown_words(log, spark.createDataFrame([("good",)], "term string")).collect()}
    assert got == {"gizmo": (3, 2, first, later), "new": (1, 1, first, first)}
