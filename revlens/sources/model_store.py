"""The model store: a linear text model saved as one versioned unit.

Both classifiers are stored the same way: a terms table ``(term, idf,
weight)`` and a one-row metadata table carrying the intercept, n-gram size,
vocabulary settings and lineage. A unit lives in ``<root>/<version>/`` with
``terms/`` and ``metadata/``; loading a unit with either part missing fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.sinks import committed

TERMS_PART = "terms"
METADATA_PART = "metadata"


def unit_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/{version}"


def save_model(terms: DataFrame, metadata: DataFrame, root: str) -> str:
    """Save ``terms`` (term, idf, weight) and one ``metadata`` row under its version."""
    rows = metadata.limit(2).collect()
    if len(rows) != 1:
        raise ValueError("model metadata must be exactly one row")
    version = rows[0]["model_version"]
    if not version:
        raise ValueError("model metadata needs a model_version")
    folder = unit_path(root, version)
    terms.select("term", "idf", "weight").write.mode("errorifexists").parquet(f"{folder}/{TERMS_PART}")
    metadata.write.mode("errorifexists").parquet(f"{folder}/{METADATA_PART}")
    return folder


def load_model(spark: SparkSession, root: str, version: str) -> tuple[DataFrame, DataFrame]:
    """Load a saved unit; returns (terms with model_version, metadata)."""
    folder = unit_path(root, version)
    for part in (TERMS_PART, METADATA_PART):
        if not committed(spark, f"{folder}/{part}"):
            raise FileNotFoundError(f"model unit {folder} has no committed {part}")
    metadata = spark.read.parquet(f"{folder}/{METADATA_PART}")
    terms = (
        spark.read.schema("term string, idf double, weight double")
        .parquet(f"{folder}/{TERMS_PART}")
        .withColumn("model_version", F.lit(version))
    )
    return terms, metadata
