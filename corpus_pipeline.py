"""Raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of the tables. ``run`` applies all of them to ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontaminate, language_id, near_dedup, packing, queries, secrets
from revlens.llm.texts import saved
from revlens.session import new_work_dir


def without(docs: DataFrame, dropped: DataFrame, folder: str) -> DataFrame:
    """The documents whose id is not among those of ``dropped``.

    These ids are written first. Their size is then known when the join is
    planned, and only where they are many must the texts be shuffled.
    """
    return docs.join(saved(dropped.select("doc_id"), folder), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are far from every language learned from the labelled ones."""
    found = language_id.identify(docs, language_id.fit(docs.where(~queries.held_out())))
    return without(docs, found.where("rejected"), new_work_dir(spark, "pipeline-rejected"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents are near copies from a similarity of 0.8 on. A pair just there
    shares no band, and is then missed, with a probability of 6e-5.
    """
    groups = near_dedup.near_duplicates(docs, new_work_dir(spark, "pipeline-near-duplicates"), percent=80)
    kept = docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return kept.dropDuplicates(["doc_id"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = decontaminate.find_leaks(docs, queries.read(spark, tables_dir, "benchmark"))
    return without(docs, found.where("n_hit > 0"), new_work_dir(spark, "pipeline-leaks"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets, also encoded ones, in the texts; all documents stay."""
    return secrets.redacted(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024."""
    return packing.pack_sequences(docs, queries.tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences; each stage's result is written before the next one reads it."""
    docs, folder = queries.read(spark, tables_dir, "documents"), new_work_dir(spark, "pipeline")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
