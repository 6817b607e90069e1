"""TF-IDF vocabulary, vectors and linear scoring.

Documents are never shuffled to count their terms. Each row's terms are
counted inside the row (``term_counts``), exploded to ``(row, term, tf)`` and
matched against the vocabulary with a broadcast hash join, whose size is
bounded by the model's term cap. Per-document sums then collapse back to one
row per document with a map-side partial aggregate, so the only shuffle
carries one small row per document.

Vocabularies are fitted on whole Arrow batches (``term_batches``): a task sends
on each term once per batch with its counts, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import term_batches as tb
from revlens.functions import text as tx

ROW_KEY = "_row"
# Largest vocabulary joined by broadcast; bigger ones use a shuffled join.
BROADCAST_TERM_LIMIT = 2_000_000


def with_row_key(df: DataFrame, name: str = ROW_KEY) -> DataFrame:
    """Give every row its own key, so repeated rows stay separate documents."""
    return df.withColumn(name, F.monotonically_increasing_id())


def vocabulary_join(left: DataFrame, vocab: DataFrame, on, how: str, n_terms: int | None) -> DataFrame:
    """Join to a vocabulary, broadcasting it only when its size is bounded."""
    if n_terms is not None and n_terms <= BROADCAST_TERM_LIMIT:
        vocab = F.broadcast(vocab)
    return left.join(vocab, on, how)


def with_document_terms(df: DataFrame, doc_col: str, ngram_max: int, out: str = "terms") -> DataFrame:
    """Add ``out``: unigram tokens then n-grams up to ``ngram_max``, in order."""
    tok = f"{out}__tokens"
    return df.withColumn(tok, tx.tokens(doc_col)).withColumn(out, tx.ngram_terms(tok, ngram_max)).drop(tok)


def _exploded_term_counts(docs: DataFrame, keys: list[str], doc_col: str, ngram_max: int, outer: bool) -> DataFrame:
    """``keys + (term, tf)``: one row per distinct term of each document."""
    df = with_document_terms(docs.select(*keys, doc_col), doc_col, ngram_max, "_terms")
    df = tx.with_term_counts(df, F.col("_terms"), "_tc")
    # explode_outer, then a filter: a plain explode makes the optimizer add a
    # "size(array) > 0" filter that re-evaluates the whole array expression.
    out = df.select(*keys, F.explode_outer("_tc").alias("t")).select(
        *keys, F.col("t.term").alias("term"), F.col("t.tf").alias("tf")
    )
    return out if outer else out.where(F.col("term").isNotNull())


def fit_vocabulary(
    docs: DataFrame,
    doc_col: str = "clean_doc",
    ngram_max: int = 1,
    min_df: int = 2,
    max_features: int = 5000,
    n_docs: int | None = None,
) -> DataFrame:
    """Fit a TF-IDF vocabulary on training documents.

    Keeps terms in at least ``min_df`` documents, then the ``max_features``
    with the highest total count (ties by term), indexes them alphabetically
    and adds the smoothed idf ``ln((1 + N) / (1 + df)) + 1``.
    Returns ``(term, term_id, cf, df, idf)``.
    """
    if n_docs is None:
        n_docs = docs.count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tb.slices(batch, 0):
                yield from tb.term_frequencies(part.column(0), ngram_max)

    found = docs.select(doc_col).mapInArrow(count, "term string, cf long, df long")
    counts = found.groupBy("term").agg(F.sum("cf").alias("cf"), F.sum("df").alias("df"))
    kept = counts.where(F.col("df") >= min_df).orderBy(F.desc("cf"), F.asc("term")).limit(int(max_features))
    # The window below sees at most max_features rows.
    return kept.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("bigint").alias("term_id"),
        F.col("cf").cast("bigint").alias("cf"),
        F.col("df").cast("bigint").alias("df"),
        (F.log((1.0 + F.lit(float(n_docs))) / (1.0 + F.col("df"))) + 1.0).alias("idf"),
    )


def known_term_values(
    docs: DataFrame,
    keys: list[str],
    vocab: DataFrame,
    n_terms: int | None,
    doc_col: str = "clean_doc",
    ngram_max: int = 1,
    outer: bool = False,
) -> DataFrame:
    """``keys + (term, tf, raw)`` for each document's vocabulary terms.

    ``raw = (1 + ln tf) * idf``; any other vocabulary columns come along.
    With ``outer`` a document without known terms keeps one row with a null
    term, so it still counts as a document.
    """
    exploded = _exploded_term_counts(docs, keys, doc_col, ngram_max, outer)
    joined = vocabulary_join(exploded, vocab, "term", "left" if outer else "inner", n_terms)
    return joined.withColumn("raw", (1.0 + F.log(F.col("tf").cast("double"))) * F.col("idf"))


def tfidf_values(
    docs: DataFrame,
    keys: list[str],
    vocab: DataFrame,
    n_terms: int | None,
    doc_col: str = "clean_doc",
    ngram_max: int = 1,
    doc_key: str = ROW_KEY,
) -> DataFrame:
    """Sublinear, L2-normalised TF-IDF of each (document, known term).

    ``doc_key`` must be unique per document; the norm is a window over one
    document's terms, so no group is larger than one document. Documents are
    dealt by this key before their terms are listed, and stay there.
    """
    placed = docs.select(*keys, doc_col).repartition(doc_key)
    vals = known_term_values(placed, keys, vocab, n_terms, doc_col, ngram_max)
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(doc_key)))
    return vals.withColumn("tfidf", F.col("raw") / norm)


def linear_scores(
    docs: DataFrame,
    keys: list[str],
    terms: DataFrame,
    intercept: float | Column,
    n_terms: int | None,
    ngram_max: int = 1,
    doc_col: str = "clean_doc",
) -> DataFrame:
    """Score documents with a linear TF-IDF model and measure unknown words.

    ``terms`` holds ``(term, idf, weight)``. ``keys`` must identify a document
    uniquely and are carried through. Returns ``keys + (n_words, oov_rate,
    logit, positive_probability)``, one row per input document, unrounded:

    * ``oov_rate``: share of cleaned word occurrences not in the vocabulary,
      one-letter words always unknown, 0 for an empty document;
    * ``positive_probability = sigmoid(intercept + sum(weight * tfidf))``,
      which is ``sigmoid(intercept)`` when no term is known.
    """
    df = docs.select(*keys, doc_col).withColumn("_words", tx.words(doc_col))
    df = tx.with_term_counts(df, F.col("_words"), "_wc")
    entries = F.transform("_wc", lambda x: F.struct(x["term"], x["tf"], F.lit(True).alias("w")))
    if ngram_max >= 2:
        df = df.withColumn("_tok", tx.tokens(doc_col))
        df = tx.with_term_counts(df, tx.higher_ngrams("_tok", ngram_max), "_gc")
        entries = F.concat(entries, F.transform("_gc", lambda x: F.struct(x["term"], x["tf"], F.lit(False).alias("w"))))
    exploded = df.select(*keys, F.explode_outer(entries).alias("e")).select(
        *keys, F.col("e.term").alias("term"), F.col("e.tf").alias("tf"), F.col("e.w").alias("is_word")
    )
    vocab = terms.select("term", "idf", "weight", F.lit(True).alias("known"))
    joined = vocabulary_join(exploded, vocab, "term", "left", n_terms)
    known = F.coalesce(F.col("known"), F.lit(False))
    is_term = known & (~F.col("is_word") | (F.length("term") >= 2))
    raw = (1.0 + F.log(F.col("tf").cast("double"))) * F.col("idf")
    agg = joined.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("is_word"), F.col("tf"))), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce(F.sum(F.when(F.col("is_word") & known & (F.length("term") >= 2), F.col("tf"))), F.lit(0)).alias(
            "_known_words"
        ),
        F.sum(F.when(is_term, raw * F.col("weight"))).alias("_dot"),
        F.sum(F.when(is_term, raw * raw)).alias("_sq"),
    )
    b = intercept if isinstance(intercept, Column) else F.lit(float(intercept))
    logit = b + F.coalesce(F.try_divide(F.col("_dot"), F.sqrt("_sq")), F.lit(0.0))
    return agg.select(
        *keys,
        "n_words",
        F.when(F.col("n_words") > 0, (F.col("n_words") - F.col("_known_words")) / F.col("n_words")).otherwise(0.0).alias("oov_rate"),
        logit.alias("logit"),
        (1.0 / (1.0 + F.exp(-logit))).alias("positive_probability"),
    )


def oov_rates(
    docs: DataFrame, keys: list[str], vocab_terms: DataFrame, n_terms: int | None, doc_col: str = "clean_doc"
) -> DataFrame:
    """Share of each document's cleaned word occurrences not in the vocabulary."""
    df = docs.select(*keys, doc_col).withColumn("_words", tx.words(doc_col))
    df = tx.with_term_counts(df, F.col("_words"), "_wc")
    exploded = df.select(*keys, F.explode_outer("_wc").alias("e")).select(
        *keys, F.col("e.term").alias("term"), F.col("e.tf").alias("tf")
    )
    vocab = vocab_terms.select("term", F.lit(True).alias("known"))
    joined = vocabulary_join(exploded, vocab, "term", "left", n_terms)
    known = F.coalesce(F.col("known"), F.lit(False)) & (F.length("term") >= 2)
    agg = joined.groupBy(*keys).agg(
        F.coalesce(F.sum("tf"), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce(F.sum(F.when(known, F.col("tf"))), F.lit(0)).alias("_known"),
    )
    return agg.select(
        *keys,
        "n_words",
        F.when(F.col("n_words") > 0, (F.col("n_words") - F.col("_known")) / F.col("n_words")).otherwise(0.0).alias("oov_rate"),
    )
