"""Classifiers stored as one linear model: terms ``(term, idf, weight)`` plus
an intercept, so scoring, OOV, storage and streaming share one path.

* Multinomial naive Bayes is closed form: two conditional sums per term.
* Class-balanced L2 logistic regression is fitted by MLlib on sparse vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import term_batches as tb
from revlens.operators import vectorize as vz
from revlens.sources.tables import production_model

MODEL_TYPES = ("logistic_regression", "naive_bayes", "multinomial_nb")


@dataclass
class LinearModel:
    """A frozen TF-IDF linear model.

    ``terms`` has ``(term, idf, weight)``; ``n_terms`` bounds its size and so
    decides whether it is broadcast.
    """

    terms: DataFrame
    intercept: float
    ngram_max: int
    n_terms: int
    model_version: str = "unversioned"
    model_type: str = "naive_bayes"

    def score(self, docs: DataFrame, keys: list[str], doc_col: str = "clean_doc") -> DataFrame:
        return vz.linear_scores(docs, keys, self.terms, self.intercept, self.n_terms, self.ngram_max, doc_col)


def score_versions(docs: DataFrame, keys: list[str], models: list, model_terms: DataFrame) -> DataFrame:
    """Score documents by several deployed models in one pass.

    ``models`` are rows with ``model_version``, ``intercept`` and
    ``ngram_max``. Returns ``keys`` and ``probabilities``, an array in the
    order of ``models``; ``keys`` must identify a document.
    """
    n_words = F.size(F.split("term", " "))
    usable = F.lit(False)
    for m in models:
        usable = usable | ((F.col("model_version") == m["model_version"]) & (n_words <= m["ngram_max"]))
    terms = model_terms.where(usable).groupBy("model_version", "term").agg(
        F.first("idf").alias("idf"), F.first("weight").alias("weight")
    )
    longest = max(m["ngram_max"] for m in models)
    values = vz.known_term_values(docs, keys, terms, terms.count(), ngram_max=longest, outer=True)
    sums = []
    for i, m in enumerate(models):
        own = F.col("model_version") == m["model_version"]
        sums.append(F.sum(F.when(own, F.col("raw") * F.col("weight"))).alias(f"_dot{i}"))
        sums.append(F.sum(F.when(own, F.col("raw") * F.col("raw"))).alias(f"_sq{i}"))
    odds = [
        m["intercept"] + F.coalesce(F.try_divide(F.col(f"_dot{i}"), F.sqrt(f"_sq{i}")), F.lit(0.0)) for i, m in enumerate(models)
    ]
    return values.groupBy(*keys).agg(*sums).select(*keys, F.array(*[1.0 / (1.0 + F.exp(-x)) for x in odds]).alias("probabilities"))


def load_production_model(models: DataFrame, model_terms: DataFrame) -> LinearModel:
    """The deployed model whose stage is ``production``, read once per job.

    Only its one metadata row reaches the driver; the terms stay a DataFrame
    bounded by the model's recorded vocabulary size.
    """
    rows = production_model(models).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one production model, found {len(rows)}")
    meta = rows[0]
    version = meta["model_version"]
    terms = (
        model_terms.where(F.col("model_version") == version)
        .groupBy("term")
        .agg(F.first("idf").alias("idf"), F.first("weight").alias("weight"))
    )
    # The broadcast decision needs a proven size, so the terms are counted
    # rather than trusting the recorded vocabulary size.
    n_terms = terms.count()
    return LinearModel(terms, float(meta["intercept"]), int(meta["ngram_max"]), n_terms, version, meta["model_type"])


def class_weights(train: DataFrame, label_col: str = "sentiment") -> DataFrame:
    """Balanced weights ``n / (k * n_c)`` for each class present."""
    counts = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_rows"))
    # At most a handful of classes: the totals come from the grouped rows.
    rows = counts.collect()
    n = sum(r["n_rows"] for r in rows)
    k = len(rows)
    spark = train.sparkSession
    return spark.createDataFrame(
        [(r[label_col], int(r["n_rows"]), n / (k * r["n_rows"])) for r in rows],
        T.StructType(
            [
                T.StructField(label_col, T.LongType()),
                T.StructField("n_rows", T.LongType()),
                T.StructField("weight", T.DoubleType()),
            ]
        ),
    )


def _class_counts(train: DataFrame, label_col: str) -> dict[int, int]:
    return {int(r[0]): int(r[1]) for r in train.groupBy(label_col).count().collect()}


def document_vectors(docs: DataFrame, keys: list[str], vocab: DataFrame, doc_col: str = "clean_doc", ngram_max: int = 1) -> DataFrame:
    """``keys + (indices, values)``: each document's TF-IDF vector in sparse form.

    Indices are the vocabulary's term ids in rising order; a document without
    known terms has none. Written once, the table serves every model over this
    vocabulary. The vocabulary, which is as long as a model's weights, goes to
    every task, so documents are vectorised where they lie, without a shuffle.
    """
    known = vocab.select("term", "term_id", "idf").toArrow().sort_by("term_id")

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tb.slices(batch, len(keys)):
                vectors = tb.tfidf_arrays(part.column(len(keys)), ngram_max, known)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keys)], *vectors], [*keys, "indices", "values"])

    vector = [T.StructField("indices", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.DoubleType()))]
    return docs.select(*keys, doc_col).mapInArrow(vectorise, T.StructType([*docs.select(*keys).schema, *vector]))


def mllib_vector(n_terms: int) -> Column:
    """MLlib's vector of ``indices`` and ``values``.

    Its storage struct (type 0, size, indices, values) goes through JSON into
    the vector type, so no Python runs per row.
    """
    struct = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(int(n_terms)).alias("size"), "indices", "values")
    schema = T.StructType([T.StructField("v", VectorUDT())])
    return F.from_json(F.concat(F.lit('{"v":'), F.to_json(struct), F.lit("}")), schema)["v"]


def score_vectors(vectors: DataFrame, keys: list[str], terms: DataFrame, vocab: DataFrame, intercept: float, n_terms: int) -> DataFrame:
    """``keys + positive_probability`` from stored vectors and a model's term weights."""
    entry = F.explode_outer(F.arrays_zip("indices", "values")).alias("e")
    entries = vectors.select(*keys, entry).select(*keys, F.col("e.indices").alias("term_id"), F.col("e.values").alias("value"))
    weights = vocab.select("term", F.col("term_id").cast("int").alias("term_id")).join(terms.select("term", "weight"), "term").drop("term")
    weighted = vz.vocabulary_join(entries, weights, "term_id", "left", n_terms)
    logit = F.lit(float(intercept)) + F.coalesce(F.sum(F.col("value") * F.col("weight")), F.lit(0.0))
    return weighted.groupBy(*keys).agg((1.0 / (1.0 + F.exp(-logit))).alias("positive_probability"))


def train_naive_bayes(
    train: DataFrame,
    vocab: DataFrame,
    n_terms: int,
    label_col: str = "sentiment",
    alpha: float = 1.0,
    ngram_max: int = 1,
    doc_col: str = "clean_doc",
) -> tuple[DataFrame, float]:
    """Multinomial naive Bayes on the TF-IDF values of ``train``'s documents; see :func:`fit_naive_bayes`."""
    vectors = document_vectors(train, [label_col], vocab, doc_col, ngram_max)
    return fit_naive_bayes(vectors, vocab, n_terms, label_col, alpha, _class_counts(train, label_col))


def fit_naive_bayes(
    vectors: DataFrame, vocab: DataFrame, n_terms: int, label_col: str = "sentiment", alpha: float = 1.0, counts: dict | None = None
) -> tuple[DataFrame, float]:
    """Multinomial naive Bayes on document vectors, as a linear model.

    ``theta_c(t) = ln((S_ct + alpha) / (sum_t S_ct + alpha * V))`` with
    ``S_ct`` the sum of a term's TF-IDF over class-c documents, and an
    unsmoothed prior ``ln(n_c / n)``. Returns ``(terms, intercept)`` where
    terms holds ``(term, idf, theta_0, theta_1, weight)``.
    """
    entries = vectors.select(label_col, F.explode(F.arrays_zip("indices", "values")).alias("e"))
    sums = entries.groupBy(F.col("e.indices").cast("long").alias("term_id")).agg(
        F.sum(F.when(F.col(label_col) == 0, F.col("e.values")).otherwise(0.0)).alias("s0"),
        F.sum(F.when(F.col(label_col) == 1, F.col("e.values")).otherwise(0.0)).alias("s1"),
    )
    per_term = vocab.select("term", "term_id", "idf").join(sums, "term_id", "left").select(
        "term", "idf", F.coalesce("s0", F.lit(0.0)).alias("s0"), F.coalesce("s1", F.lit(0.0)).alias("s1")
    )
    # One row per term, bounded by the vocabulary, so the documents are read once.
    rows = per_term.collect()
    t0, t1, v = math.fsum(r["s0"] for r in rows), math.fsum(r["s1"] for r in rows), len(rows)
    counts = counts or _class_counts(vectors, label_col)
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    if n0 == 0 or n1 == 0:
        raise ValueError("naive Bayes needs training rows of both classes")
    stored = vectors.sparkSession.createDataFrame(rows, per_term.schema)
    terms = stored.select(
        "term",
        "idf",
        F.log((F.col("s0") + alpha) / F.lit(t0 + alpha * v)).alias("theta_0"),
        F.log((F.col("s1") + alpha) / F.lit(t1 + alpha * v)).alias("theta_1"),
    ).withColumn("weight", F.col("theta_1") - F.col("theta_0"))
    return terms, math.log(n1 / n0)


def train_logistic_regression(
    train: DataFrame,
    vocab: DataFrame,
    n_terms: int,
    label_col: str = "sentiment",
    C: float = 1.0,
    ngram_max: int = 1,
    doc_col: str = "clean_doc",
) -> tuple[DataFrame, float]:
    """Logistic regression on the TF-IDF values of ``train``'s documents; see :func:`fit_logistic_regression`."""
    vectors = document_vectors(train, [label_col], vocab, doc_col, ngram_max)
    return fit_logistic_regression(vectors, vocab, n_terms, label_col, C, _class_counts(train, label_col))


def fit_logistic_regression(
    vectors: DataFrame,
    vocab: DataFrame,
    n_terms: int,
    label_col: str = "sentiment",
    C: float = 1.0,
    counts: dict | None = None,
    max_iter: int = 1000,
    tol: float = 1e-9,
    rows_per_partition: int = 20000,
) -> tuple[DataFrame, float]:
    """Class-balanced L2 logistic regression with an unpenalised intercept.

    Minimises ``0.5 |w|^2 + C * sum_i s_i * log(1 + exp(-y_i (b + w x_i)))``.
    MLlib minimises the weight-averaged loss plus ``regParam / 2 |w|^2``, so
    ``regParam = 1 / (C * sum_i s_i)``. Returns ``(terms, intercept)`` with
    terms ``(term, idf, weight)``.
    """
    counts = counts or _class_counts(vectors, label_col)
    n_rows = sum(counts.values())
    weight = F.lit(None).cast("double")
    for label, n in counts.items():
        weight = F.when(F.col(label_col) == label, F.lit(n_rows / (len(counts) * n))).otherwise(weight)
    data = vectors.select(F.col(label_col).cast("double").alias("label"), mllib_vector(n_terms).alias("features"), weight.alias("_w"))
    # Each optimiser iteration is one distributed pass over the cached rows; few
    # partitions for small inputs spare it the cost of many tasks.
    data = data.coalesce(max(1, -(-n_rows // rows_per_partition))).cache()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="_w",
        # Balanced weights sum to the row count.
        regParam=1.0 / (C * float(n_rows)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    model = lr.fit(data)
    data.unpersist()
    coef = model.coefficients.toArray().tolist()
    coef_df = vectors.sparkSession.createDataFrame(list(enumerate(coef)), "term_id bigint, weight double")
    terms = vocab.select("term", "term_id", "idf").join(coef_df, "term_id").select("term", "idf", "weight")
    return terms, float(model.intercept)


def production_model_metadata(models: DataFrame) -> DataFrame:
    """The production model's one metadata row, as stored in a model unit."""
    return production_model(models).select(
        "run_id", "run_name", "model_type", "model_version", "experiment_name", "vocab_size", "ngram_max",
        "max_features", "metrics", "random_state", "trained_on", "intercept",
    )
