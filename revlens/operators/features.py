"""Feature building: combined and cleaned documents with their counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import text as tx


def combine_title_text(reviews: DataFrame) -> DataFrame:
    """Title and body joined by one space and stripped; inner text unchanged."""
    return reviews.select("review_id", tx.combine_title_text("title", "review_text").alias("combined"))


def clean_review_text(reviews: DataFrame) -> DataFrame:
    """The shared cleaning applied to each review body."""
    return reviews.select("review_id", tx.clean_text("review_text").alias("clean_text"))


def prepare_documents(reviews: DataFrame, keep: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """clean(title + ' ' + body) with its word and character counts.

    Empty documents are kept; ``sentiment`` passes through as stored.
    """
    doc = tx.prepared_document("title", "review_text")
    return reviews.select(*keep, doc.alias("clean_doc"), "sentiment").select(
        *keep,
        "clean_doc",
        tx.word_count("clean_doc").alias("n_words"),
        F.length("clean_doc").cast("bigint").alias("n_chars"),
        "sentiment",
    )


def build_feature_set(reviews: DataFrame) -> DataFrame:
    """Feature rows: prepared documents with at least one word, label as long.

    Rows with null or invalid ids or labels are kept; repeated rows stay.
    """
    return (
        prepare_documents(reviews)
        .where(F.col("n_words") > 0)
        .withColumn("sentiment", tx.label_to_long("sentiment"))
    )


def labelled_features(features: DataFrame, label_col: str = "sentiment") -> DataFrame:
    """Feature rows usable for training: label 0 or 1."""
    return features.where(F.col(label_col).isin(0, 1))


def evaluation_documents(reviews: DataFrame) -> DataFrame:
    """``(clean_doc, label)`` of every review labelled 0 or 1, repeated and empty ones included."""
    docs = prepare_documents(reviews, keep=()).withColumn("label", tx.label_to_long("sentiment"))
    return docs.where(F.col("label").isin(0, 1)).select("clean_doc", "label")
