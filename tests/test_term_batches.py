"""Terms and TF-IDF vectors of whole batches, against the same worked out document by document."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revlens.functions import term_batches as tb
from revlens.operators import models as md
from revlens.operators import vectorize as vz
from revlens.plans import jobs

# Texts made up for the test: nulls, empty ones, one-letter words, other characters, repeats, all lengths from 0 to 5 words.
TEXTS = [None, "", "a", "it is a good fit", "good", "fit good fit good fit", "x good-fit, itéis good", "it is", "  it  is  a fit  ", None]


def terms_of(text, ngram_max):
    words = re.findall("[a-z]{2,}", text or "")
    return [" ".join(words[i : i + n]) for n in range(1, ngram_max + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("ngram_max", [1, 2, 3, 5])
@pytest.mark.parametrize("texts", [TEXTS, [None, ""], ["good"], ["good fit it"]])
def test_terms_of_a_batch(texts, ngram_max):
    # A part of a longer array, as slices of a batch are.
    batch = pa.array(["left out", *texts, "left out"]).slice(1, len(texts))
    found = {r["term"]: (r["cf"], r["df"]) for part in tb.term_frequencies(batch, ngram_max) for r in part.to_pylist()}
    cf = Counter(t for text in texts for t in terms_of(text, ngram_max))
    df = Counter(t for text in texts for t in set(terms_of(text, ngram_max)))
    assert found == {t: (cf[t], df[t]) for t in cf}


def test_parts_of_a_batch_hold_every_row_once(monkeypatch):
    monkeypatch.setattr(tb, "SLICE_BYTES", 8)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(TEXTS))), pa.array(TEXTS)], ["n", "text"])
    parts = list(tb.slices(batch, 1))
    assert len(parts) > 3 and pa.Table.from_batches(parts).to_pylist() == batch.to_pylist()
    assert list(tb.slices(batch.slice(0, 0), 1)) == []


def test_vectors_keep_every_document_and_move_none(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "n long, clean_doc string")
    vocab = spark.createDataFrame([("it is", 2, 3.0), ("fit", 0, 1.5), ("good", 1, 2.0)], "term string, term_id long, idf double")
    vectors = md.document_vectors(docs, ["n"], vocab, ngram_max=2)
    assert "Exchange" not in vectors._jdf.queryExecution().executedPlan().toString()
    found = {r["n"]: (r["indices"], r["values"]) for r in vectors.collect()}
    ids = {"fit": (0, 1.5), "good": (1, 2.0), "it is": (2, 3.0)}
    for n, text in enumerate(TEXTS):
        raw = {ids[t][0]: (1 + math.log(tf)) * ids[t][1] for t, tf in Counter(terms_of(text, 2)).items() if t in ids}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        assert found[n][0] == sorted(raw) and found[n][1] == pytest.approx([raw[i] / norm for i in sorted(raw)])
    assert all(r["indices"] == [] for r in md.document_vectors(docs, ["n"], vocab.limit(0)).collect())


def test_holdout_cleans_each_text_once(spark, tmp_path):
    cleaned = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def clean(text):
        cleaned.add(1)
        return text

    # Reviews made up for the test.
    rows = [(f"R{i}", f"{['poor', 'lovely'][i % 2]} item", i % 2) for i in range(40)]
    rows = spark.createDataFrame(rows, "review_id string, text string, sentiment long")
    found = jobs.holdout_predictions(rows.select("review_id", clean("text").alias("clean_doc"), "sentiment"), str(tmp_path / "out"))
    assert found.count() == 8 and cleaned.value == 40


def test_vocabulary_over_many_batches(spark):
    docs = spark.range(0, 25_000, 1, 2).select(F.lit("good fit good").alias("clean_doc"))
    found = vz.fit_vocabulary(docs, ngram_max=2).select("term", "cf", "df").orderBy("term").collect()
    assert found == [("fit", 25_000, 25_000), ("fit good", 25_000, 25_000), ("good", 50_000, 25_000), ("good fit", 25_000, 25_000)]
