"""Dataset profiling: the review/label frame, raw text statistics, top
words, label counts and length distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import text as tx

STRING_COLUMNS = ("review_id", "product_id", "reviewer_name", "title", "review_text", "sentiment")
CLASS_NAMES = ((0, "Negative"), (1, "Positive"))
# Maximal runs of Unicode letters, digits and underscore.
PROFILE_WORD_RUN = r"[\p{L}\p{N}_]+"


def na_token_nulls(df: DataFrame, columns: tuple[str, ...] = STRING_COLUMNS) -> DataFrame:
    """String fields equal to a standard missing-value token become null."""
    return df.select(*[tx.na_to_null(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def review_label_projection(reviews: DataFrame) -> DataFrame:
    """``(review_id, review, label)`` after the profiling null policy."""
    df = na_token_nulls(reviews)
    return df.select(
        "review_id",
        tx.combine_title_text("title", "review_text").alias("review"),
        F.trim("sentiment").try_cast("double").alias("label"),
    )


def raw_text_stats(projected: DataFrame) -> DataFrame:
    """Character count, whitespace word count and mean word length per row."""
    words = tx.raw_word_count("review")
    return projected.select(
        "review_id",
        "label",
        F.length("review").cast("bigint").alias("char_length"),
        words.alias("word_count"),
        F.when(words > 0, tx.raw_word_chars("review") / words).otherwise(0.0).alias("avg_word_length"),
    )


def top_words(projected: DataFrame, n: int = 20, text_col: str = "review") -> DataFrame:
    """The ``n`` most frequent lower-cased whole ASCII words of 3+ letters."""
    runs = projected.select(F.regexp_extract_all(F.lower(text_col), F.lit(PROFILE_WORD_RUN), 0).alias("_runs"))
    words = runs.select(F.explode_outer("_runs").alias("word")).where(F.col("word").rlike("^[a-z]{3,}$"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(int(n))
    # The ranking window sees at most n rows.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).alias("rank"), "word", "n"
    )


def label_distribution(projected: DataFrame) -> DataFrame:
    """Rows per class, both classes present and zero-filled."""
    row = projected.agg(*[F.count_if(F.col("label") == v).alias(f"c{v}") for v, _ in CLASS_NAMES])
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("class_name"), F.lit(v).cast("bigint").alias("label"), F.col(f"c{v}").alias("n_rows"))
                    for v, name in CLASS_NAMES
                ]
            )
        )
    )


MEASURES = ("n", "mean", "std", "min", "p25", "p50", "p75", "max")


def description(measure: str) -> Column:
    """An aggregate with count, mean, sample deviation, min, exact quartiles and max of a column."""
    x = F.col(measure).cast("double")
    quartiles = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    values = [F.count(x).cast("bigint"), F.avg(x), F.stddev_samp(x), F.min(x), *[quartiles[i] for i in range(3)], F.max(x)]
    return F.struct(F.lit(measure).alias("measure"), *[v.alias(name) for v, name in zip(values, MEASURES)])


def describe(df: DataFrame, measures: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per measure."""
    return df.agg(F.array(*map(description, measures)).alias("rows")).select(F.inline("rows"))
