"""Readers for the service's tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import na_to_null
from revlens.sources import schemas


# Fields may hold separators, quotes (doubled) and line breaks; no character but
# the quote is special, and no text stands for a null.
DELIMITED = {"multiLine": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The same file with the columns that it really has."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a review export from CSV with a header, every text kept literally.

    Columns are found by name. An empty field is the empty string, in ``rating``
    a null. Raises ``ValueError`` naming the required columns that are missing.
    """
    raw = spark.read.options(header=True, **DELIMITED).csv(path)
    missing = sorted({"review_id", "title", "review_text", "sentiment"} - set(raw.columns))
    if missing:
        raise ValueError(f"the review file lacks the columns {', '.join(missing)}")

    def column(field) -> Column:
        if field.name not in raw.columns:
            return F.lit(None).cast(field.dataType).alias(field.name)
        if field.dataType.typeName() != "string":
            return F.col(field.name).try_cast(field.dataType).alias(field.name)
        return F.coalesce(field.name, F.lit("")).alias(field.name)

    return raw.select(*[column(f) for f in schemas.PRODUCT_REVIEWS])


def read_sentences_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated file of review and label without a header.

    A review equal to a missing-value token, the empty string included, is null.
    """
    raw = spark.read.schema("review string, label string").options(sep="\t", header=False, **DELIMITED).csv(path)
    return raw.select(na_to_null("review").alias("review"), F.col("label").try_cast("bigint").alias("label"))


def production_model(models: DataFrame) -> DataFrame:
    """The one deployed model whose stage is ``production``."""
    return models.where(F.col("stage") == "production")
