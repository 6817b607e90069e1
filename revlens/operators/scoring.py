"""Scoring a table (or a micro-batch) of review requests.

One plan serves tables and streams: flag refusals, clean, score against the
frozen model with a broadcast join, build responses, and project log records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import text as tx
from revlens.operators import vectorize as vz
from revlens.operators.models import LinearModel

MAX_TEXT_CHARS = 5000
MAX_TITLE_CHARS = 500
MAX_BATCH_SIZE = 100
REQUEST_COLUMNS = ["request_id", "received_at", "batch_id", "batch_pos", "title", "review_text", "traffic_batch"]


def reject_reason(title: Column | str = "title", text: Column | str = "review_text") -> Column:
    """First failed request rule, or null when the request is accepted."""
    title = F.col(title) if isinstance(title, str) else title
    text = F.col(text) if isinstance(text, str) else text
    n = F.length(text)
    return (
        F.when(text.isNull(), F.lit("text_missing"))
        .when(n == 0, F.lit("text_empty"))
        .when(n > MAX_TEXT_CHARS, F.lit("text_too_long"))
        .when(tx.strip_unicode(text) == "", F.lit("text_blank"))
        .when(F.length(F.coalesce(title, F.lit(""))) > MAX_TITLE_CHARS, F.lit("title_too_long"))
        .when(tx.prepared_document(title, text) == "", F.lit("no_usable_words"))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request with ``accepted`` and ``reject_reason``."""
    return requests.withColumn("reject_reason", reject_reason()).withColumn(
        "accepted", F.col("reject_reason").isNull()
    )


def first_copy_per_request(requests: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Keep one copy per request id: earliest received_at, then smallest text,
    then smallest title, nulls first.

    A ``min`` over a struct is a mergeable aggregate, so retries collapse on
    the map side and a hot id never lands whole in one task.
    """
    others = [c for c in requests.columns if c not in (id_col, "received_at", "review_text", "title")]
    best = requests.groupBy(id_col).agg(F.min(F.struct("received_at", "review_text", "title", *others)).alias("_m"))
    return best.select(id_col, "_m.*").select(*requests.columns)


def responses(scored: DataFrame, model_version: str) -> DataFrame:
    """Response fields from unrounded probability and OOV rate.

    Label and confidence use the unrounded probability; the three ratios are
    then rounded half up to 4 decimals.
    """
    p = F.col("positive_probability")
    return scored.select(
        *[c for c in scored.columns if c not in ("positive_probability", "oov_rate", "logit", "n_words")],
        F.when(p > 0.5, F.lit("positive")).otherwise(F.lit("negative")).alias("sentiment"),
        F.round(p, 4).alias("positive_probability"),
        F.round(2.0 * F.abs(p - 0.5), 4).alias("confidence"),
        F.round("oov_rate", 4).alias("oov_rate"),
        F.lit(model_version).alias("model_version"),
    )


def ratio_violations(df: DataFrame) -> Column:
    """True when any response ratio lies outside [0, 1]."""
    out = F.lit(False)
    for c in ("positive_probability", "confidence", "oov_rate"):
        out = out | ~F.col(c).between(0.0, 1.0)
    return out


def score_requests(requests: DataFrame, model: LinearModel, key: str = "request_id", carry: tuple = ()) -> DataFrame:
    """Responses for requests (already validated and accepted).

    ``key`` must be unique per row; ``carry`` names short columns to keep.
    """
    docs = requests.select(key, *carry, tx.prepared_document("title", "review_text").alias("clean_doc"))
    scored = model.score(docs, [key, *carry])
    return responses(scored, model.model_version).select(
        key, *carry, "sentiment", "positive_probability", "confidence", "oov_rate", "model_version"
    )


def log_records(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Prediction-log records for deduplicated, accepted requests.

    ``id`` is the request id and ``timestamp`` its receive time; latency has
    no per-row meaning in a distributed job and is left null.
    """
    docs = requests.select(
        F.col("request_id").alias("id"),
        F.col("received_at").alias("timestamp"),
        "title",
        "review_text",
        "traffic_batch",
        tx.prepared_document("title", "review_text").alias("clean_doc"),
    )
    scored = responses(model.score(docs.select("id", "clean_doc"), ["id"]), model.model_version)
    return docs.join(scored, "id").select(
        "id",
        "timestamp",
        "title",
        "review_text",
        "clean_doc",
        tx.word_count("clean_doc").alias("n_words"),
        F.length("clean_doc").cast("bigint").alias("n_chars"),
        "oov_rate",
        "sentiment",
        "positive_probability",
        "confidence",
        F.lit(None).cast("double").alias("latency_ms"),
        "model_version",
        "traffic_batch",
    )


def predict_batches(requests: DataFrame, model: LinearModel, cap: int = MAX_BATCH_SIZE) -> DataFrame:
    """Score batch calls; one refused review, or a size outside 1..cap, fails
    the whole batch. Results are sorted by position within the batch."""
    batched = first_copy_per_request(requests.where(F.col("batch_id").isNotNull()))
    checked = validate_requests(batched)
    status = checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.bool_and("accepted").alias("_all_ok")
    )
    # Refused and oversized batches are neither scored nor gathered.
    good = status.where(F.col("_all_ok") & (F.col("n_reviews") <= cap)).select("batch_id")
    scored = score_requests(checked.join(good, "batch_id", "left_semi"), model, carry=("batch_id", "batch_pos"))
    results = scored.groupBy("batch_id").agg(
        F.sort_array(
            F.collect_list(F.struct("batch_pos", "sentiment", "positive_probability"))
        ).alias("_results"),
        F.count_if(F.col("sentiment") == "positive").alias("_n_positive"),
    )
    ok = F.col("_all_ok") & F.col("n_reviews").between(1, cap)
    return status.join(results, "batch_id", "left").select(
        "batch_id",
        "n_reviews",
        ok.alias("accepted"),
        F.when(ok, F.col("_n_positive")).cast("bigint").alias("n_positive"),
        F.when(ok, F.col("_results")).alias("results"),
    )


def explain_predictions(requests: DataFrame, model: LinearModel, k: int = 5) -> DataFrame:
    """The ``k`` terms that moved each accepted request's prediction most.

    A positive ``contribution`` argues for a positive review. The intercept
    plus the contributions of all known terms is the log-odds of the predicted
    probability. Ties go to the term that sorts first; a request without known
    terms has no row.
    """
    accepted = validate_requests(requests).where("accepted").select(*requests.columns)
    docs = first_copy_per_request(accepted).select("request_id", tx.prepared_document("title", "review_text").alias("clean_doc"))
    values = vz.tfidf_values(docs, ["request_id"], model.terms, model.n_terms, "clean_doc", model.ngram_max, "request_id")
    moved = values.select("request_id", "term", (F.col("weight") * F.col("tfidf")).alias("contribution"))
    strongest = Window.partitionBy("request_id").orderBy(F.abs("contribution").desc(), "term")
    ranked = moved.withColumn("rank", F.row_number().over(strongest).cast("bigint")).where(F.col("rank") <= k)
    return ranked.select("request_id", "rank", "term", "contribution")


def acceptance_report(cases: DataFrame, model: LinearModel) -> DataFrame:
    """Score labelled cases; a refused case fails. One summary row."""
    checked = validate_requests(cases)
    scored = score_requests(checked.where("accepted"), model, key="case_id")
    joined = checked.join(
        scored.select("case_id", F.col("sentiment").alias("_got"), "confidence", "oov_rate"), "case_id", "left"
    )
    passed = F.coalesce(F.col("accepted") & (F.col("_got") == F.col("expected_sentiment")), F.lit(False))
    agg = joined.agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(passed).alias("n_passed"),
        F.avg(F.when(F.col("accepted"), F.col("confidence"))).alias("mean_confidence"),
        F.avg(F.when(F.col("accepted"), F.col("oov_rate"))).alias("mean_oov_rate"),
    )
    return agg.select(
        "n_cases",
        "n_passed",
        (F.col("n_cases") - F.col("n_passed")).alias("n_failed"),
        F.try_divide(F.col("n_passed"), F.col("n_cases")).alias("pass_rate"),
        F.try_divide(F.col("n_cases") - F.col("n_passed"), F.col("n_cases")).alias("fail_rate"),
        "mean_confidence",
        "mean_oov_rate",
        F.when(F.col("n_passed") == F.col("n_cases"), F.lit("success")).otherwise(F.lit("partial")).alias("status"),
    )


def prediction_flags(log: DataFrame, high_oov: float = 0.35, low_confidence: float = 0.2) -> DataFrame:
    """Flags for a high unknown-word rate and low confidence, and the
    probability of the predicted class."""
    return log.select(
        "id",
        (F.col("oov_rate") > high_oov).alias("high_oov"),
        (F.col("confidence") < low_confidence).alias("low_confidence"),
        F.when(F.col("sentiment") == "positive", F.col("positive_probability"))
        .otherwise(1.0 - F.col("positive_probability"))
        .alias("predicted_class_probability"),
    )
