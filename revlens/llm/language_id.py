"""Language identification by nearest centroid of character n-grams.

Texts become normalised TF-IDF vectors of hashed character n-grams. Each
language has several centroids, found by spherical k-means, and a text takes
the language of the centroid with the highest cosine. A text further from
all centroids than training texts of its length ever were is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import distinct_sample, map_texts

DIMENSIONS = 2**14
CENTROIDS = 4
LENGTH_BANDS = 40
# Share of the lowest similarity seen in training at which a text is too far away.
TOLERANCE = 0.5
UNKNOWN = "und"


@dataclass(frozen=True)
class Model:
    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    lowest: np.ndarray


def letter_table() -> np.ndarray:
    return np.frombuffer("".join("1" if chr(i).isalpha() else "0" for i in range(0x110000)).encode(), np.uint8) == 49


def term_counts(text: str, letters: np.ndarray) -> np.ndarray | None:
    """Counts of hashed 1- to 3-grams within words; none for a text without letters."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    codes = np.where(letters[codes], codes, 32).astype(np.uint64)
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    if len(codes) < 3:
        return None
    pairs = codes[:-1] * np.uint64(0x1F123BB5) + codes[1:]
    triples = pairs[:-1] * np.uint64(0x2C1B3C6D) + codes[2:]
    grams = np.concatenate([codes, pairs, triples]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(50)
    return np.bincount(grams.astype(np.int64), minlength=DIMENSIONS)


def vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(counts) * idf
    return (weighted / np.linalg.norm(weighted)).astype(np.float32)


def band(counts: np.ndarray) -> int:
    return int(np.log2(counts.sum()) * 2) if counts.any() else 0


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many of the texts each hashed n-gram occurs, summed per task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, total = letter_table(), np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts = term_counts(text.as_py() or "", letters)
                if counts is not None:
                    total += counts > 0
        used = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["gram", "n"])

    found = np.zeros(DIMENSIONS)
    rows = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    for gram, n in rows:
        found[gram] = n
    return found


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """At most ``k`` unit centroids; starts from texts far from one another."""
    centers = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        centers.append(vectors[(vectors @ np.array(centers).T).max(axis=1).argmin()])
    centers = np.array(centers)
    for _ in range(rounds):
        nearest = (vectors @ centers.T).argmax(axis=1)
        centers = np.array([vectors[nearest == i].sum(axis=0) for i in np.unique(nearest)])
        centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    return centers


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 1000) -> Model:
    """Learn the model from labelled texts; rows without a language are ignored.

    Document frequencies cover all rows. The centroids of a language are fitted
    on a hashed sample of about ``texts_per_language`` distinct texts, in one
    task per language.
    """
    known = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    known = known.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    frequency = document_frequencies(known)
    idf = np.log((1 + sum(sizes.values())) / (1 + frequency)) + 1
    if not sizes:
        return Model([], np.zeros((0, DIMENSIONS), np.float32), idf, np.zeros(LENGTH_BANDS))

    sample = distinct_sample(known, texts_per_language, "lang")

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        letters = letter_table()
        counts = [c for c in (term_counts(t, letters) for t in group["text"]) if c is not None]
        if not counts:
            return pd.DataFrame({"lang": [], "centroid": [], "lowest": []})
        vectors = np.array([vector(c, idf) for c in counts])
        centers = spherical_kmeans(vectors, CENTROIDS)
        lowest = np.ones(LENGTH_BANDS)
        np.minimum.at(lowest, [band(c) for c in counts], (vectors @ centers.T).max(axis=1))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(centers), "lowest": [lowest] * len(centers)})

    rows = sample.groupBy("lang").applyInPandas(learn, "lang string, centroid array<float>, lowest array<double>").collect()
    rows.sort(key=lambda r: (r["lang"], r["centroid"]))
    lowest = np.min([np.ones(LENGTH_BANDS), *[r["lowest"] for r in rows]], axis=0)
    # A longer text is never held to less than a shorter one.
    lowest = np.minimum.accumulate(lowest[::-1])[::-1]
    centers = np.array([r["centroid"] for r in rows], np.float32).reshape(-1, DIMENSIONS)
    return Model([r["lang"] for r in rows], centers, idf, lowest)


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A text that is null or has no letter is ``und`` with score 0 and rejected,
    and so is every text under a model that has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make_kernel() -> Callable[[str | None], tuple]:
        known, letters = shared.value, letter_table()

        def kernel(text):
            counts = term_counts(text or "", letters)
            if counts is None or not known.languages:
                return UNKNOWN, 0.0, True
            cosines = known.centroids @ vector(counts, known.idf)
            best = int(cosines.argmax())
            score = min(max(float(cosines[best]), 0.0), 1.0)
            return known.languages[best], score, score < TOLERANCE * known.lowest[min(band(counts), LENGTH_BANDS - 1)]

        return kernel

    return map_texts(docs, id_col, text_col, make_kernel, {"lang_pred": "string", "score": "double", "rejected": "boolean"})
