"""TF-IDF, naive Bayes, logistic regression, scoring and metrics on small
hand-made tables whose expected values are worked out by hand."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import evaluate as ev
from revlens.operators import models as md
from revlens.operators import vectorize as vz

TRAIN = [("good good value", 1), ("good fit", 1), ("bad value", 0), ("bad bad fit rare", 0)]


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN, "clean_doc string, sentiment bigint")


def test_vocabulary_and_idf(train):
    vocab = vz.fit_vocabulary(train, ngram_max=1, min_df=2, max_features=5000).orderBy("term").collect()
    assert [r["term"] for r in vocab] == ["bad", "fit", "good", "value"]
    assert [r["term_id"] for r in vocab] == [0, 1, 2, 3]
    for r in vocab:
        assert r["idf"] == pytest.approx(math.log(5 / 3) + 1)


def test_vocabulary_cut_breaks_ties_by_term(spark):
    docs = spark.createDataFrame([("zz yy xx",), ("zz yy xx",)], "clean_doc string")
    vocab = vz.fit_vocabulary(docs, ngram_max=1, min_df=2, max_features=2).orderBy("term_id").collect()
    assert [r["term"] for r in vocab] == ["xx", "yy"]


def test_naive_bayes_weights(train):
    vocab = vz.fit_vocabulary(train, ngram_max=1, min_df=2, max_features=5000)
    terms, intercept = md.train_naive_bayes(train, vocab, 5000)
    got = {r["term"]: r["weight"] for r in terms.collect()}
    expected = {"bad": -0.943183, "fit": 0.123656, "good": 0.943183, "value": -0.123656}
    for t, w in expected.items():
        assert got[t] == pytest.approx(w, abs=1e-6)
    assert intercept == pytest.approx(0.0)


def test_scores_of_requests(spark, train):
    vocab = vz.fit_vocabulary(train, ngram_max=1, min_df=2, max_features=5000)
    terms, intercept = md.train_naive_bayes(train, vocab, 5000)
    model = md.LinearModel(terms.select("term", "idf", "weight"), intercept, 1, 5000)
    docs = spark.createDataFrame([(1, "a good good thing"), (2, "bad"), (3, "rare"), (4, "")], "k int, clean_doc string")
    got = {r["k"]: r for r in model.score(docs, ["k"]).collect()}
    assert round(got[1]["positive_probability"], 4) == 0.7197 and got[1]["oov_rate"] == 0.5
    assert round(got[2]["positive_probability"], 4) == 0.2803 and got[2]["oov_rate"] == 0.0
    assert got[3]["positive_probability"] == 0.5 and got[3]["oov_rate"] == 1.0
    assert got[4]["positive_probability"] == 0.5 and got[4]["oov_rate"] == 0.0 and got[4]["n_words"] == 0


def test_tfidf_rows_have_unit_norm(spark, train):
    vocab = vz.fit_vocabulary(train, ngram_max=1, min_df=2, max_features=5000)
    docs = vz.with_row_key(train)
    vals = vz.tfidf_values(docs, [vz.ROW_KEY], vocab.select("term", "idf"), 4)
    norms = vals.groupBy(vz.ROW_KEY).agg(F.sum(F.col("tfidf") ** 2).alias("s")).collect()
    assert len(norms) == 4 and all(r["s"] == pytest.approx(1.0) for r in norms)


def test_logistic_regression_reaches_the_minimiser(spark):
    # A made-up corpus with a learnable signal, including a document with no known term.
    rows = [("great fit great value", 1), ("great value", 1), ("fit great", 1), ("bad value", 0), ("bad fit bad", 0),
            ("bad bad", 0), ("value fit", 0), ("bad great", 0), ("zzz", 0), ("great fit", 1)]
    train = spark.createDataFrame(rows, "clean_doc string, sentiment bigint")
    vocab = vz.fit_vocabulary(train, ngram_max=1, min_df=2, max_features=5000).cache()
    C = 1.0
    terms, b = md.train_logistic_regression(train, vocab, 4, C=C)
    w = {r["term"]: r["weight"] for r in terms.collect()}
    names = sorted(w)
    vals = vz.tfidf_values(vz.with_row_key(train), [vz.ROW_KEY, "sentiment"], vocab.select("term", "idf"), 4).collect()
    all_keys = [r[vz.ROW_KEY] for r in vz.with_row_key(train).collect()]
    labels = dict(zip(all_keys, [r[1] for r in rows]))
    X = np.zeros((len(all_keys), len(names)))
    for r in vals:
        X[all_keys.index(r[vz.ROW_KEY]), names.index(r["term"])] = r["tfidf"]
    y = np.array([1 if labels[k] == 1 else -1 for k in all_keys])
    n1 = (y == 1).sum()
    s = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * (len(y) - n1)))
    wv = np.array([w[t] for t in names])
    margin = y * (X @ wv + b)
    g_common = -C * s * y / (1 + np.exp(margin))
    grad_w = wv + X.T @ g_common
    grad_b = g_common.sum()
    assert np.abs(grad_w).max() < 1e-3 and abs(grad_b) < 1e-3


def test_roc_auc_with_ties(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y bigint")
    assert ev.roc_auc(df, "y", "s").first()[0] == pytest.approx(0.875)


def test_roc_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(7)
    s = np.round(rng.random(300), 2)
    y = (rng.random(300) < 0.3).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "s double, y bigint")
    pos, neg = s[y == 1], s[y == 0]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert ev.roc_auc(df, "y", "s").first()[0] == pytest.approx(want)


def test_roc_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0)], "s double, y bigint")
    assert ev.roc_auc(df, "y", "s").first()[0] is None


@pytest.mark.parametrize(
    "tp,fp,fn,tn,acc,prec,rec,f1",
    [(63, 22, 21, 594, 0.939, 0.741, 0.750, 0.746), (29, 3, 55, 613, 0.917, 0.906, 0.345, 0.500),
     (0, 0, 84, 616, 0.880, 0.0, 0.0, 0.0), (1, 0, 83, 616, 0.881, 1.0, 0.012, 0.024)],
)
def test_confusion_metrics(spark, tp, fp, fn, tn, acc, prec, rec, f1):
    rows = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    m = ev.confusion_metrics(spark.createDataFrame(rows, "y bigint, p bigint"), "y", "p").first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (tp, fp, fn, tn)
    assert [round(m[k], 3) for k in ("accuracy", "precision", "recall", "f1_score")] == [acc, prec, rec, f1]


def test_roc_auc_of_saturated_scores(spark):
    # Nearly all scores crowd at the ends; a few lie between.
    rows = [(i % 3 == 0 and 1 or 0, (i * 7919 % 5000) / 1e12 if i % 2 else 1 - (i * 104729 % 5000) / 1e12) for i in range(6000)]
    rows += [(1, 0.5), (0, 0.5), (0, 0.25), (0, None)]
    df = spark.createDataFrame(rows, "y int, s double")
    y, s = np.array([r[0] for r in rows[:-1]]), np.array([r[1] for r in rows[:-1]])
    order = np.sort(s[y == 0])
    below, upto = np.searchsorted(order, s[y == 1]), np.searchsorted(order, s[y == 1], "right")
    assert ev.roc_auc(df, "y", "s").first()[0] == pytest.approx(((below + upto) / 2).sum() / ((y == 1).sum() * (y == 0).sum()), rel=1e-12)


def test_terms_are_not_moved_for_their_norm(spark, train):
    vocab = vz.fit_vocabulary(train, min_df=1)
    values = vz.tfidf_values(vz.with_row_key(train), [vz.ROW_KEY], vocab.select("term", "idf"), 100)
    plan = values._jdf.queryExecution().executedPlan().toString()
    # What is dealt by the row key are documents, and nothing lies between the terms and their window.
    above = plan[: plan.index("Generate")]
    assert "Window" in above and "hashpartitioning(_row" not in above


def test_training_rows_need_no_keys(spark, train, monkeypatch):
    """Repeated documents count each time, though nothing tells them apart."""
    vocab = vz.fit_vocabulary(train, ngram_max=1, min_df=2, max_features=5000).cache()
    monkeypatch.setattr(vz, "with_row_key", None)
    terms, intercept = md.train_naive_bayes(train.union(train.where("sentiment = 1")), vocab, 5000)
    sums = {r["term"]: (r["theta_0"], r["theta_1"]) for r in terms.collect()}
    assert intercept == pytest.approx(math.log(2))
    # "good good value" and "good fit", twice each; every idf is the same.
    a, b = 1 + math.log(2), 1 / math.sqrt(2)
    good, value = a / math.hypot(a, 1), 1 / math.hypot(a, 1)
    total = 2 * (good + value + 2 * b) + 4
    assert sums["good"][1] == pytest.approx(math.log((2 * (good + b) + 1) / total))
    assert sums["bad"][1] == pytest.approx(math.log(1 / total))
