"""Toxicity by a classifier chain.

Categories are predicted one after another. Each linear model sees which of the
telling words a text holds, and the probabilities of the categories before its
own. In training those come from models that have not seen the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.decontaminate import words
from revlens.llm.texts import distinct_sample, map_texts, saved

FOLDS = 3
# A word must be in so many texts of the sample to tell anything.
MIN_TEXTS = 5
# Chi-square that chance alone hardly gives any of a sample's words.
MIN_CHI_SQUARE = 20.0


@dataclass(frozen=True)
class Chain:
    categories: list[str]
    vocabulary: dict[bytes, int]
    weights: list[np.ndarray]

    def predict(self, found: np.ndarray) -> list[float]:
        """Probabilities in the order of the categories; ``found`` are word places."""
        before: list[float] = []
        for w in self.weights:
            z = w[-1] + w[found].sum() + np.dot(w[len(self.vocabulary) : -1], before)
            before.append(float(1 / (1 + np.exp(-z))))
        return before


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
    return w


def terms(text: str | None) -> set[bytes]:
    """The text's words and their beginnings, which inflected forms share."""
    found = set(words(text))
    return found | {w[:size] + b"-" for w in found for size in (5, 7) if len(w) > size}


def telling_words(sample: DataFrame, categories: list[str], per_category: int) -> list[bytes]:
    """The words whose presence says most about each category, by chi-square."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(w, *labels) for text, *labels in zip(*(c.to_pylist() for c in batch.columns)) for w in terms(text)]
            columns = list(zip(*rows)) or [()] * (len(categories) + 1)
            kinds = [pa.binary()] + [pa.int64()] * len(categories)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", *names])

    names = [f"is{i}" for i in range(len(categories))]
    totals = sample.agg(F.count("*"), *[F.coalesce(F.sum(c), F.lit(0)) for c in categories]).first()
    counts = sample.select("text", *categories).mapInArrow(count, "word binary, " + ", ".join(f"{n} long" for n in names))
    counts = counts.groupBy("word").agg(F.count("*").alias("n"), *[F.sum(n).alias(n) for n in names]).where(F.col("n") >= MIN_TEXTS)
    chosen: set[bytes] = set()
    for name, positive in zip(names, totals[1:]):
        share = positive / max(totals[0], 1)
        if 0 < share < 1:
            score = F.pow(F.col(name) - F.col("n") * share, 2) / (F.col("n") * share * (1 - share))
            best = counts.where(score >= MIN_CHI_SQUARE).orderBy(score.desc(), "word").limit(per_category)
            chosen |= {bytes(r["word"]) for r in best.select("word").collect()}
    return sorted(chosen)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, categories: list[str], folder: str, max_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """A hashed sample of about ``max_rows`` distinct texts of ``docs`` with their labels.

    ``labels`` has the documents' ids and a 0/1 column per category; rows with
    other values are left out, and null texts count as empty. The sample is
    drawn on hashes of the texts, so only the drawn texts are moved.
    """
    known = labels.where(" and ".join(f"`{c}` in (0, 1)" for c in categories)).select(F.col(id_col).alias("doc"), *categories)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    hashed = docs.select(F.col(id_col).alias("doc"), text.alias("text"), F.xxhash64(text).alias("number"))
    numbers = saved(hashed.select("doc", "number").join(known, "doc").select("number", *categories), f"{folder}/labelled")
    drawn = saved(distinct_sample(numbers, max_rows), f"{folder}/drawn")
    # The sample's size bounds what is broadcast; copies of a text become one before the shuffle.
    rows = hashed.select("number", "text").join(F.broadcast(drawn), "number").groupBy("number", *categories).agg(F.first("text").alias("text"))
    return saved(rows.select("text", *categories), f"{folder}/labelled-texts")


def fit_chain(labelled: DataFrame, categories: list[str], folder: str, max_rows: int = 20_000, words_per_category: int = 150) -> Chain:
    """Learn the chain from rows of ``text`` and 0/1 columns named as the categories.

    Trains on a hashed sample of about ``max_rows`` distinct rows whose labels
    are all known. Only places of the telling words leave the tasks. Without any such
    row every probability is 0.5.
    """
    labels = [F.col(c).cast("long").alias(c) for c in categories]
    known = labelled.where(" and ".join(f"`{c}` in (0, 1)" for c in categories)).select(F.coalesce("text", F.lit("")).alias("text"), *labels)
    sample = saved(distinct_sample(known, max_rows), f"{folder}/sample")
    vocabulary = {w: i for i, w in enumerate(telling_words(sample, categories, words_per_category))}

    found = map_texts(sample.select(F.struct(*categories).alias("y"), "text"), "y", "text", lambda: places_in(vocabulary), {"found": "array<long>"})
    rows = found.orderBy(F.xxhash64("found", "y"), "found", "y").collect()
    x = np.zeros((len(rows), len(vocabulary)), np.float32)
    for i, row in enumerate(rows):
        x[i, row["found"]] = 1
    fold, weights = np.arange(len(rows)) % FOLDS, []
    for category in categories:
        y = np.array([row["y"][category] for row in rows], float)
        weights.append(fit_linear(x, y))
        unseen = np.zeros((len(rows), 1), np.float32)
        for k in range(FOLDS):
            w = fit_linear(x[fold != k], y[fold != k])
            unseen[fold == k, 0] = 1 / (1 + np.exp(-(x[fold == k] @ w[:-1] + w[-1])))
        x = np.hstack([x, unseen])
    return Chain(categories, vocabulary, weights)


def places_in(vocabulary: dict[bytes, int]):
    return lambda text: (sorted(vocabulary[w] for w in terms(text) & vocabulary.keys()),)


def score_chain(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and the probability of each category.

    A null text counts as empty and gets what a text without telling words gets.
    """

    def make_kernel():
        find = places_in(chain.vocabulary)
        return lambda text: tuple(chain.predict(np.array(find(text)[0], np.int64)))

    return map_texts(docs, id_col, text_col, make_kernel, {c: "double" for c in chain.categories})
