"""Cleaning, tokens and label conversion on hand-made rows."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions import text as tx
from revlens.operators import vectorize as vz

CLEAN_CASES = [
    ("Don't <b>BUY</b> it!!", "don t buy it", 4),
    ("Café naïve", "caf na ve", 3),
    ("a < b and c > d", "a d", 2),
    ("x<\ny>z", "x z", 2),
    ("A&amp;B", "a amp b", 3),
    ("abc1 foo_bar café good", "abc foo bar caf good", 5),
    ("İstanbul", "i stanbul", 2),
    ("12345", "", 0),
    ("", "", 0),
    (None, "", 0),
]


def test_clean_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CLEAN_CASES], "s string")
    got = df.select(tx.clean_text("s").alias("c")).select("c", tx.word_count("c").alias("n")).collect()
    assert [(r["c"], r["n"]) for r in got] == [(c[1], c[2]) for c in CLEAN_CASES]


def test_combine_strips_unicode_whitespace_only_at_the_ends(spark):
    # NBSP, ideographic space and U+001F at the ends; a zero-width space is kept.
    rows = [(" Title ", " body　\x1f"), (None, None), ("  ", "​x"), ("t", "a\n\nb")]
    df = spark.createDataFrame(rows, "title string, text string")
    got = [r[0] for r in df.select(tx.combine_title_text("title", "text")).collect()]
    assert got == ["Title   body", "", "​x", "t a\n\nb"]


def test_tag_may_span_title_and_body(spark):
    df = spark.createDataFrame([("good <b", "x> fit")], "title string, text string")
    assert df.select(tx.prepared_document("title", "text")).first()[0] == "good fit"


def test_terms_drop_one_letter_words_before_bigrams(spark):
    df = spark.createDataFrame([("good a fit good",), ("",), ("x",)], "doc string")
    got = [r["terms"] for r in vz.with_document_terms(df, "doc", 2).collect()]
    assert got == [["good", "fit", "good", "good fit", "fit good"], [], []]


def test_term_counts(spark):
    df = spark.createDataFrame([(["b", "a", "b", "c", "b"],), ([],)], "t array<string>")
    got = [r["tc"] for r in tx.with_term_counts(df, F.col("t"), "tc").collect()]
    assert [[(x["term"], x["tf"]) for x in g] for g in got] == [[("a", 1), ("b", 3), ("c", 1)], []]


@pytest.mark.parametrize(
    "raw,expected",
    [("0", 0), ("1", 1), (" 1", 1), ("+1", 1), ("-1", -1), ("1.0", None), ("pos", None), ("NA", None), ("", None),
     (None, None), ("99999999999999999999", None)],
)
def test_label_to_long(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(tx.label_to_long("s")).first()[0] == expected


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=40), min_size=1, max_size=8))
def test_cleaning_is_idempotent_and_lower_ascii(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    once = df.select(tx.clean_text("s").alias("c"))
    rows = once.select("c", tx.clean_text("c").alias("cc")).collect()
    for r in rows:
        assert r["c"] == r["cc"]
        assert all(ch == " " or "a" <= ch <= "z" for ch in r["c"])
        assert "  " not in r["c"] and r["c"] == r["c"].strip(" ")
