"""Named queries over a folder of service tables.

Each function takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from that folder with their declared schemas, and returns a DataFrame. Jobs
that must write (feature store, exports, model units, logs) write under a
fresh folder inside the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import text as tx
from revlens.operators import evaluate as ev
from revlens.operators import features as fe
from revlens.operators import latency as la
from revlens.operators import models as md
from revlens.operators import monitoring as mo
from revlens.operators import profile as pr
from revlens.operators import scoring as sc
from revlens.operators import split as sp
from revlens.operators import validation as va
from revlens.operators import vectorize as vz
from revlens.plans import jobs
from revlens.session import new_work_dir
from revlens.sources.tables import read_table, stored_table


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_reviews")


def _production(spark: SparkSession, tables_dir: str) -> md.LinearModel:
    return md.load_production_model(
        read_table(spark, tables_dir, "deployed_models"), read_table(spark, tables_dir, "model_terms")
    )


def _training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.labelled_features(fe.build_feature_set(_reviews(spark, tables_dir)))


# --- feature building -------------------------------------------------------


def combine_title_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's title and body as one stripped document string."""
    return fe.combine_title_text(_reviews(spark, tables_dir))


def clean_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared lossy cleaning of each review body."""
    return fe.clean_review_text(_reviews(spark, tables_dir))


def prepare_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned title-plus-body documents with word and character counts."""
    return fe.prepare_documents(_reviews(spark, tables_dir))


def tokenize_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram and bigram terms of each feature row."""
    feats = fe.build_feature_set(_reviews(spark, tables_dir))
    return vz.with_document_terms(feats.select("review_id", "clean_doc"), "clean_doc", 2).select("review_id", "terms")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded, exact 80/20 stratified split of the labelled feature rows."""
    rows = _training_rows(spark, tables_dir)
    return sp.stratified_split(rows, "sentiment", 0.2, 42).select("review_id", "sentiment", "is_test")


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram vocabulary (min_df 2, 5,000 terms) of the labelled feature rows."""
    rows = _training_rows(spark, tables_dir).select("clean_doc").cache()
    return vz.fit_vocabulary(rows, "clean_doc", ngram_max=1, min_df=2, max_features=5000)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights of the labelled feature rows."""
    return md.class_weights(_training_rows(spark, tables_dir))


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF values of each review under the production vocabulary."""
    model = _production(spark, tables_dir)
    docs = vz.with_row_key(fe.prepare_documents(_reviews(spark, tables_dir)))
    vals = vz.tfidf_values(docs, [vz.ROW_KEY, "review_id"], model.terms.select("term", "idf"), model.n_terms,
                           "clean_doc", model.ngram_max)
    return vals.select("review_id", "term", "tfidf")


def train_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes (uni- and bigrams, 20,000 terms) on the labelled feature rows."""
    rows = _training_rows(spark, tables_dir).select("clean_doc", "sentiment").cache()
    n = rows.count()
    vocab = vz.fit_vocabulary(rows, ngram_max=2, min_df=2, max_features=20000, n_docs=n).cache()
    terms, intercept = md.train_naive_bayes(rows, vocab, 20000, ngram_max=2)
    return terms.select("term", "theta_0", "theta_1", "weight", F.lit(intercept).alias("intercept"))


def train_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced L2 logistic regression (C 1, unigrams, 5,000 terms)."""
    rows = _training_rows(spark, tables_dir).select("clean_doc", "sentiment").cache()
    n = rows.count()
    vocab = vz.fit_vocabulary(rows, ngram_max=1, min_df=2, max_features=5000, n_docs=n).cache()
    terms, intercept = md.train_logistic_regression(rows, vocab, 5000, C=1.0, ngram_max=1)
    schema = "term string, weight double"
    bias = spark.createDataFrame([(None, intercept)], schema)
    return terms.select("term", "weight").unionByName(bias)


# --- flagship ---------------------------------------------------------------


def source_sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train naive Bayes on all labelled reviews, score the accepted requests
    (one copy per request id) and summarise per traffic tag."""
    rows = _training_rows(spark, tables_dir).select("clean_doc", "sentiment").cache()
    n = rows.count()
    vocab = vz.fit_vocabulary(rows, ngram_max=1, min_df=2, max_features=5000, n_docs=n).cache()
    terms, intercept = md.train_naive_bayes(rows, vocab, 5000, ngram_max=1)
    model = md.LinearModel(terms.select("term", "idf", "weight"), intercept, 1, 5000, "trained", "naive_bayes")
    requests = read_table(spark, tables_dir, "review_requests")
    accepted = sc.validate_requests(requests).where("accepted").drop("accepted", "reject_reason")
    chosen = sc.first_copy_per_request(accepted)
    docs = chosen.select("request_id", "traffic_batch", tx.prepared_document("title", "review_text").alias("clean_doc"))
    scored = model.score(docs, ["request_id", "traffic_batch"])
    return scored.groupBy(F.coalesce("traffic_batch", F.lit("(untagged)")).alias("traffic_batch")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.avg("positive_probability").alias("mean_positive_probability"),
        F.avg((F.col("positive_probability") > 0.5).cast("double")).alias("positive_share"),
        F.avg("oov_rate").alias("mean_oov_rate"),
    )


# --- reading, null policies and validation ------------------------------------



def _sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_sentences")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_log")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_requests")


def build_feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the feature table twice into one path and read it back: a re-run
    replaces the table rather than doubling it."""
    out = new_work_dir(spark, "feature_store")
    jobs.build_feature_store(spark, _reviews(spark, tables_dir), out)
    jobs.build_feature_store(spark, _reviews(spark, tables_dir), out)
    return jobs.read_feature_store(spark, out)


def export_training_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 3,500 raw reviews in a stated order, exported as CSV and read back."""
    out = new_work_dir(spark, "training_subset")
    return jobs.export_training_subset(spark, _reviews(spark, tables_dir), f"{out}/subset.csv", 3500)


def ingest_reviews_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed review table; rows whose label does not convert are quarantined."""
    out = new_work_dir(spark, "typed_reviews")
    report = jobs.ingest_reviews_typed(spark, _reviews(spark, tables_dir), out)
    return spark.read.parquet(report["typed_path"])


def na_token_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard missing-value tokens in string fields become null."""
    return pr.na_token_nulls(_reviews(spark, tables_dir))


def review_type_coercion_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw label values that do not convert to a long, with their counts."""
    return va.type_coercion_failures(stored_table(spark, tables_dir, "product_reviews"))


def review_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each rule of the raw review contract."""
    return va.rule_violations(_reviews(spark, tables_dir), va.review_rules())


def sentence_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each rule of the two-column sentence contract."""
    df = _sentences(spark, tables_dir)
    rules = va.sentence_rules(df)
    n_bad_columns = len(set(stored_table(spark, tables_dir, "labelled_sentences").columns) ^ set(va.SENTENCE_COLUMNS))
    return va.rule_violations(df, rules, {"columns_exact": n_bad_columns})


def review_failure_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw review row breaking a rule, once per broken rule."""
    return va.failure_cases(_reviews(spark, tables_dir), va.review_rules())


def review_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True nulls per column of the raw review export."""
    return va.missing_values(_reviews(spark, tables_dir))


def log_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls (and NaN in double columns) per column of the prediction log."""
    log = _log(spark, tables_dir)
    doubles = tuple(f.name for f in log.schema.fields if f.dataType.simpleString() == "double")
    return va.missing_values(log, doubles)


def review_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows repeating an earlier review_id."""
    return va.duplicate_count(_reviews(spark, tables_dir), ["review_id"])


def sentence_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus sentences repeating an earlier (review, label) pair."""
    return va.duplicate_count(_sentences(spark, tables_dir), ["review", "label"])


def non_ascii_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose text holds a character outside 7-bit ASCII."""
    return va.non_ascii_count(_reviews(spark, tables_dir))


def review_length_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts outside the interquartile-range fences of text length."""
    return va.length_outliers(_reviews(spark, tables_dir))


def review_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share per label, with the imbalance warning."""
    return va.label_balance(_reviews(spark, tables_dir), tx.label_to_long("sentiment"))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and column types of the raw review export."""
    return va.dataset_summary(_reviews(spark, tables_dir))


def validate_review_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every review check, write the findings and give the status."""
    out = new_work_dir(spark, "review_validation")
    return jobs.validate_reviews(spark, _reviews(spark, tables_dir), out)


def validate_sentence_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every sentence check, write the findings and give the status."""
    out = new_work_dir(spark, "sentence_validation")
    return jobs.validate_sentences(spark, stored_table(spark, tables_dir, "labelled_sentences"), out)


# --- profiling -------------------------------------------------------------------


def review_label_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined review text and numeric label under the profiling null policy."""
    return pr.review_label_projection(_reviews(spark, tables_dir))


def raw_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw character count, word count and mean word length per review."""
    return pr.raw_text_stats(pr.review_label_projection(_reviews(spark, tables_dir)))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent lower-cased ASCII words of 3+ letters."""
    return pr.top_words(pr.review_label_projection(_reviews(spark, tables_dir)), 20)


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per class, zero-filled for Negative and Positive."""
    return pr.label_distribution(pr.review_label_projection(_reviews(spark, tables_dir)))


def describe_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of raw character and word counts."""
    stats = pr.raw_text_stats(pr.review_label_projection(_reviews(spark, tables_dir)))
    return pr.describe(stats, ["char_length", "word_count"])


def profile_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile report of the raw review export."""
    return jobs.profile_report(spark, _reviews(spark, tables_dir))


# --- models ------------------------------------------------------------------------


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes fitted on the training split only, scored on the test split."""
    rows = _training_rows(spark, tables_dir).select("review_id", "clean_doc", "sentiment")
    return jobs.holdout_predictions(rows, new_work_dir(spark, "holdout"), "naive_bayes")


def train_model_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-run grid on one split: record, compare, select and save the best."""
    out = new_work_dir(spark, "model_grid")
    return jobs.train_model_grid(spark, _reviews(spark, tables_dir), out)["comparison"]


def retraining_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retraining that a person approved: train anew and compare the winner with the production model."""
    models, terms = read_table(spark, tables_dir, "deployed_models"), read_table(spark, tables_dir, "model_terms")
    return jobs.retraining_run(spark, _reviews(spark, tables_dir), models, terms, new_work_dir(spark, "retraining"))


def promotion_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every other deployed version beside production on the same labelled reviews, for whoever decides on a promotion."""
    models, terms = read_table(spark, tables_dir, "deployed_models"), read_table(spark, tables_dir, "model_terms")
    return jobs.promotion_evidence(spark, _reviews(spark, tables_dir), models, terms, new_work_dir(spark, "promotion"))


def minmax_score_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max scaled logged probabilities, the fallback score."""
    log = _log(spark, tables_dir).select("id", F.col("positive_probability").alias("score"))
    return ev.minmax_scale(log, "score")


def deployed_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, class-1 metrics and exact AUC of the production model."""
    model = _production(spark, tables_dir)
    docs = vz.with_row_key(fe.evaluation_documents(_reviews(spark, tables_dir)))
    scored = model.score(docs, [vz.ROW_KEY, "label"]).withColumn(
        "predicted", (F.col("positive_probability") > 0.5).cast("bigint")
    ).cache()
    metrics = ev.confusion_metrics(scored, "label", "predicted")
    auc = ev.roc_auc(scored, "label", "positive_probability").first()["roc_auc"]
    return metrics.withColumn("roc_auc", F.lit(auc).cast("double"))


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deployed version with the highest recorded AUC, earliest on ties."""
    models = read_table(spark, tables_dir, "deployed_models")
    return (
        models.orderBy(F.desc_nulls_last("metrics.roc_auc"), F.asc("registered_at"))
        .limit(1)
        .select("model_version", "run_name", "model_type", F.col("metrics.roc_auc").alias("roc_auc"))
    )


def model_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage record of each deployed model with metrics to 3 decimals."""
    return jobs.model_lineage(read_table(spark, tables_dir, "deployed_models"))


def deployed_model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the production model as one unit, reload it and check its scores."""
    out = new_work_dir(spark, "model_store")
    return jobs.model_roundtrip(
        spark,
        read_table(spark, tables_dir, "deployed_models"),
        read_table(spark, tables_dir, "model_terms"),
        _reviews(spark, tables_dir),
        out,
    )


# --- scoring -------------------------------------------------------------------------


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or refuse each request, with the first failed rule."""
    return sc.validate_requests(_requests(spark, tables_dir)).select(
        "request_id", "received_at", "accepted", "reject_reason"
    )


def request_oov_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown-word share of each request under the production vocabulary."""
    model = _production(spark, tables_dir)
    docs = vz.with_row_key(
        _requests(spark, tables_dir).select("request_id", tx.prepared_document("title", "review_text").alias("clean_doc"))
    )
    return vz.oov_rates(docs, [vz.ROW_KEY, "request_id"], model.terms, model.n_terms).select(
        "request_id", "n_words", "oov_rate"
    )


def request_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-class probability of each request under the production model."""
    model = _production(spark, tables_dir)
    docs = vz.with_row_key(
        _requests(spark, tables_dir).select("request_id", tx.prepared_document("title", "review_text").alias("clean_doc"))
    )
    return model.score(docs, [vz.ROW_KEY, "request_id"]).select("request_id", "positive_probability")


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, score and build responses; refusals go to a rejects table."""
    out = new_work_dir(spark, "scoring")
    return jobs.score_requests(spark, _requests(spark, tables_dir), _production(spark, tables_dir), out)


def predict_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score batch calls; one bad review fails its batch."""
    return sc.predict_batches(_requests(spark, tables_dir), _production(spark, tables_dir))


def score_and_log_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score requests and append one log record per request; replaying the
    same input appends nothing."""
    out = new_work_dir(spark, "prediction_log")
    model = _production(spark, tables_dir)
    jobs.score_and_log(spark, _requests(spark, tables_dir), model, out)
    jobs.score_and_log(spark, _requests(spark, tables_dir), model, out)
    return jobs.read_log(spark, out)


def fill_log_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and log the requests, then complete the log with the measured scoring times."""
    out, times = new_work_dir(spark, "log_latency"), read_table(spark, tables_dir, "scoring_times")
    jobs.score_and_log(spark, _requests(spark, tables_dir), _production(spark, tables_dir), out)
    return jobs.fill_log_latency(spark, out, times, f"{out}/timed").select("id", "timestamp", "latency_ms")


def batch_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time that each batch call took, from the start of its first review to the end of its last."""
    return la.batch_latency(_requests(spark, tables_dir), read_table(spark, tables_dir, "scoring_times"))


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five terms that moved each request's predicted sentiment most."""
    return sc.explain_predictions(_requests(spark, tables_dir), _production(spark, tables_dir))


def acceptance_test_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the hand-labelled acceptance cases and summarise the run."""
    return sc.acceptance_report(read_table(spark, tables_dir, "acceptance_cases"), _production(spark, tables_dir))


def prediction_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-OOV and low-confidence flags per logged prediction."""
    return sc.prediction_flags(_log(spark, tables_dir))


def product_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted sentiment of every review, summarised per product."""
    model = _production(spark, tables_dir)
    docs = vz.with_row_key(fe.prepare_documents(_reviews(spark, tables_dir), keep=("product_id", "rating")))
    scored = model.score(docs.where(F.col("n_words") > 0), [vz.ROW_KEY, "product_id", "rating"])
    return scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("positive_probability").alias("mean_positive_probability"),
        F.avg((F.col("positive_probability") > 0.5).cast("double")).alias("positive_share"),
        F.avg("oov_rate").alias("mean_oov_rate"),
        F.avg("rating").alias("mean_rating"),
    )


# --- drift and log analytics -----------------------------------------------------------


def training_baseline_oov(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OOV rate of every feature row under the production vocabulary."""
    return jobs.training_baseline(fe.build_feature_set(_reviews(spark, tables_dir)), _production(spark, tables_dir))


def numeric_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift of production words, characters and OOV rate from the baseline."""
    baseline = jobs.training_baseline(fe.build_feature_set(_reviews(spark, tables_dir)), _production(spark, tables_dir))
    return mo.numeric_drift(baseline, _log(spark, tables_dir))


def predicted_class_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of logged predictions per label."""
    return mo.class_mix(_log(spark, tables_dir))


def prediction_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean confidence and positive probability of the log."""
    return mo.prediction_means(_log(spark, tables_dir))


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, 95th percentile and max of scoring latency."""
    return mo.latency_percentiles(_log(spark, tables_dir))


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median and 95th percentile latency."""
    return mo.approx_latency_percentiles(_log(spark, tables_dir))


def traffic_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-tag summary of the log, untagged rows dropped."""
    return mo.tag_stats(_log(spark, tables_dir), keep_untagged=False)


def log_summary_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-tag summary of the log, untagged rows kept as one group."""
    return mo.tag_stats(_log(spark, tables_dir), keep_untagged=True)


def log_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows and rows per predicted label."""
    return mo.sentiment_counts(_log(spark, tables_dir))


def log_rows_for_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All log rows of the ``drifted`` tag in id order."""
    return mo.rows_for_tag(_log(spark, tables_dir), "drifted")


def log_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last ten log rows, oldest first."""
    return mo.log_tail(_log(spark, tables_dir), 10, None)


def prediction_log_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored log rows that break the response contract or their own text."""
    return mo.range_check(_log(spark, tables_dir))


def log_replay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the log into a table keyed by id, twice; replays count once."""
    out = new_work_dir(spark, "dedup_log")
    log = _log(spark, tables_dir)
    jobs.upsert_log(spark, log, out)
    jobs.upsert_log(spark, log, out)
    return jobs.read_log(spark, out)


def retraining_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five strict drift signals."""
    baseline = jobs.training_baseline(fe.build_feature_set(_reviews(spark, tables_dir)), _production(spark, tables_dir))
    return jobs.drift_summary(spark, baseline, _log(spark, tables_dir))["evidence"]


def retraining_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advice from the number of fired drift signals."""
    baseline = jobs.training_baseline(fe.build_feature_set(_reviews(spark, tables_dir)), _production(spark, tables_dir))
    return jobs.drift_summary(spark, baseline, _log(spark, tables_dir))["decision"]


def log_daily_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift figures, signals and advice per date of the log, to see when drift began."""
    baseline = jobs.training_baseline(fe.build_feature_set(_reviews(spark, tables_dir)), _production(spark, tables_dir))
    return mo.daily_drift(baseline, _log(spark, tables_dir))


def drift_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift job: feature table and log in, drift report and advice out."""
    out = new_work_dir(spark, "drift")
    features = f"{out}/features"
    jobs.build_feature_store(spark, _reviews(spark, tables_dir), features)
    return jobs.drift_analysis(
        spark,
        features,
        read_table(spark, tables_dir, "deployed_models"),
        read_table(spark, tables_dir, "model_terms"),
        _log(spark, tables_dir),
        f"{out}/report",
    )


def model_version_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic, unknown-word rate, confidence and positive share per model version."""
    return mo.model_version_comparison(_log(spark, tables_dir))


def retry_rate_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of requests per traffic tag that were retried, to find clients that resend."""
    return mo.retry_rate_by_tag(_requests(spark, tables_dir))


def weekly_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive share per traffic tag and week, beside the week before, to follow satisfaction."""
    return mo.weekly_sentiment_trend(_log(spark, tables_dir))


def unknown_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of logged reviews that the production model does not know."""
    return mo.unknown_words(_log(spark, tables_dir), _production(spark, tables_dir).terms)
