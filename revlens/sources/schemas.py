"""Declared schemas of every table the library reads or writes.

Every read uses one of these, so no inference pass is ever needed.
"""

from pyspark.sql import types as T

S, L, D, TS, B = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCT_REVIEWS = _schema(
    ("review_id", S),
    ("product_id", S),
    ("reviewer_name", S),
    ("rating", L),
    ("title", S),
    ("review_text", S),
    ("sentiment", S),
)

TYPED_REVIEWS = _schema(
    ("review_id", S),
    ("product_id", S),
    ("reviewer_name", S),
    ("rating", L),
    ("title", S),
    ("review_text", S),
    ("sentiment", L),
)

EXPORTED_REVIEWS = T.StructType([T.StructField("row_index", L, True)] + PRODUCT_REVIEWS.fields)

LABELLED_SENTENCES = _schema(("review", S), ("label", L))

REVIEW_REQUESTS = _schema(
    ("request_id", L),
    ("received_at", TS),
    ("batch_id", L),
    ("batch_pos", L),
    ("title", S),
    ("review_text", S),
    ("traffic_batch", S),
)

SCORING_TIMES = _schema(("request_id", L), ("started_at", TS), ("ended_at", TS))

PREDICTION_LOG = _schema(
    ("id", L),
    ("timestamp", TS),
    ("title", S),
    ("review_text", S),
    ("clean_doc", S),
    ("n_words", L),
    ("n_chars", L),
    ("oov_rate", D),
    ("sentiment", S),
    ("positive_probability", D),
    ("confidence", D),
    ("latency_ms", D),
    ("model_version", S),
    ("traffic_batch", S),
)
PREDICTION_LOG_COLUMNS = [f.name for f in PREDICTION_LOG.fields]
# The stored log adds its date partition column.
PREDICTION_LOG_STORED = T.StructType(PREDICTION_LOG.fields + [T.StructField("log_date", T.DateType(), True)])
# Columns of a log record that may be null.
PREDICTION_LOG_NULLABLE = ("title", "traffic_batch", "latency_ms")

ACCEPTANCE_CASES = _schema(("case_id", L), ("title", S), ("review_text", S), ("expected_sentiment", S))

MODEL_TERMS = _schema(("model_version", S), ("term", S), ("idf", D), ("weight", D))

METRICS = _schema(("accuracy", D), ("roc_auc", D), ("f1_score", D), ("precision", D), ("recall", D))

DEPLOYED_MODELS = _schema(
    ("model_version", S),
    ("run_id", S),
    ("run_name", S),
    ("model_type", S),
    ("experiment_name", S),
    ("intercept", D),
    ("vocab_size", L),
    ("ngram_max", L),
    ("max_features", L),
    ("metrics", METRICS),
    ("random_state", L),
    ("trained_on", S),
    ("registered_at", TS),
    ("stage", S),
)

FEATURES = _schema(("review_id", S), ("clean_doc", S), ("n_words", L), ("n_chars", L), ("sentiment", L))

REQUEST_REJECTS = T.StructType(REVIEW_REQUESTS.fields + [T.StructField("reject_reason", S, True)])

TABLE_SCHEMAS = {
    "product_reviews": PRODUCT_REVIEWS,
    "labelled_sentences": LABELLED_SENTENCES,
    "review_requests": REVIEW_REQUESTS,
    "scoring_times": SCORING_TIMES,
    "prediction_log": PREDICTION_LOG,
    "acceptance_cases": ACCEPTANCE_CASES,
    "model_terms": MODEL_TERMS,
    "deployed_models": DEPLOYED_MODELS,
}
