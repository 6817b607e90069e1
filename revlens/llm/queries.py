"""The training-data operators over whole tables, one function per result.

Each function takes the session and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontaminate, language_id, near_dedup, packing, prefix_trie, quality, secrets, surrogates, toxicity, warc, wavelet, whitening
from revlens.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
WHITENED = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and read size, digest and type of each payload back."""
    folder = new_work_dir(spark, "archives")
    warc.write_archives(read(spark, tables_dir, "pages"), folder)

    def number(column: str):
        return F.regexp_extract(column, r"<urn:record:(-?\d+)>", 1)

    chunks = warc.read_chunks(spark, folder).where("last")
    return chunks.select(
        F.try_to_number(number("record_id"), F.lit("S" + "9" * 19)).cast("long").alias("page_id"),
        F.col("declared_bytes").alias("payload_bytes"),
        F.col("sha1_so_far").alias("payload_digest"),
        "record_type",
        number("refers_to").try_cast("long").alias("refers_to"),
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates.

    The key comes from the setting ``spark.revlens.surrogate.key``; without it,
    each run has a new one, and surrogates of different runs don't match.
    """
    key = spark.conf.get("spark.revlens.surrogate.key", None) or os.urandom(16).hex()
    return surrogates.replace_personal_data(read(spark, tables_dir, "documents"), key, new_work_dir(spark, "surrogates"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    pieces = packing.pack_sequences(read(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which document stays."""
    return near_dedup.near_duplicates(read(spark, tables_dir, "documents"), new_work_dir(spark, "near-duplicates"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, in plain text and in decoded layers."""
    return secrets.find_secrets(read(spark, tables_dir, "documents"))


def held_out(id_col: str = "doc_id"):
    """True for the quarter of documents that no language model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontaminate.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest",
        "longest_at",
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of low quality and of toxicity for every document.

    The chain predicts low quality first, then toxicity with its help.
    """
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    categories, folder = ["low_quality", "toxic"], new_work_dir(spark, "toxicity")
    labelled = toxicity.labelled_texts(docs, labels, categories, folder)
    scores = toxicity.score_chain(docs, toxicity.fit_chain(labelled, categories, folder))
    return scores.select(
        "doc_id",
        F.col("low_quality").alias("low_quality_probability"),
        F.col("toxic").alias("toxic_probability"),
        (F.col("toxic") >= 0.5).alias("toxic"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return quality.judge_quality(read(spark, tables_dir, "documents"), new_work_dir(spark, "quality"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings as whole numbers, projected on their eight main directions.

    ``deviation`` is the exact squared distance from the mean, times the square
    of the row count; it is null where a long can't hold it.
    """
    vectors = read(spark, tables_dir, "embeddings").where(whitening.complete(F.col("embedding")))
    whole = F.transform("embedding", lambda v: F.floor(1024 * v.cast("double")) + 100_000)
    rows, fitted = whitening.whiten(vectors.select("vec_id", whole.alias("embedding")), new_work_dir(spark, "whitening"))
    if fitted is None:
        return rows.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in WHITENED.items()])
    sums = F.array(*map(F.lit, fitted.sums))
    off = F.zip_with("embedding", sums, lambda v, s: (fitted.n * v - s).cast("decimal(19,0)"))
    squares = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances])
    return rows.select("vec_id", squares.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(whitening.identity_error(rows, len(fitted.variances))).alias("identity_error"),
    )


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, with the words saved by reading it once."""
    trie = prefix_trie.prefix_trie(turns, new_work_dir(turns.sparkSession, "conversation-trie"), conversations)
    return trie.withColumnRenamed("saved_words", "saved_tokens")


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tokens of all documents to searchable shard files and read place and digest of each back."""
    docs, folder = read(spark, tables_dir, "documents"), new_work_dir(spark, "token-shards")
    shards = wavelet.write_token_shards(docs, tokenizer_path(WORD_TOKENIZER), folder)
    found = wavelet.read_documents(shards, docs.schema["doc_id"].dataType.simpleString())
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
