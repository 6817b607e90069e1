"""Jobs: the pipeline's stages that read, compute and write.

Every job takes DataFrames or paths from its caller and writes only under
the output folder it is given.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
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
from revlens.sources import model_store, schemas, sinks

# --- features -------------------------------------------------------------------


def build_feature_store(spark: SparkSession, reviews: DataFrame, path: str) -> dict:
    """Build feature rows from raw reviews and replace the feature table.

    Reports rows written, columns, and rows dropped for empty documents; the
    input count and the written count both come from observations on the
    single pass that writes.
    """
    seen = Observation("feature_input")
    counted = reviews.observe(seen, F.count(F.lit(1)).alias("n"))
    report = sinks.write_feature_store(fe.build_feature_set(counted), path)
    report["rows_dropped"] = int(seen.get["n"]) - report["rows_written"]
    return report


def read_feature_store(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_feature_store(spark, path)


EXPORT_ORDER = ("review_id", "review_text", "title", "product_id", "reviewer_name", "rating", "sentiment")


def export_training_subset(spark: SparkSession, reviews: DataFrame, path: str, n: int = 3500) -> DataFrame:
    """Write the first ``n`` reviews (ordered by id, text, then title, nulls
    first) with a 0-based ``row_index`` as one headered CSV; return the file
    read back."""
    order = [F.col(c).asc_nulls_first() for c in EXPORT_ORDER]
    first = reviews.orderBy(*order).limit(int(n))
    # The window sees at most n rows.
    indexed = first.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint").alias("row_index"), *reviews.columns)
    sinks.write_csv(indexed, path)
    return sinks.read_csv(spark, path, schemas.EXPORTED_REVIEWS)


def ingest_reviews_typed(spark: SparkSession, reviews: DataFrame, out: str) -> dict:
    """Convert the label to a long; rows whose non-null label does not
    convert go to a quarantine table with the raw value."""
    converted = tx.label_to_long("sentiment")
    ok = F.col("sentiment").isNull() | converted.isNotNull()
    typed_obs, bad_obs = Observation("typed"), Observation("quarantined")
    typed = reviews.where(ok).withColumn("sentiment", converted)
    bad = reviews.where(~ok).withColumnRenamed("sentiment", "raw_sentiment")
    typed_path, bad_path = f"{out}/typed", f"{out}/quarantine"
    typed.observe(typed_obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(typed_path)
    bad.observe(bad_obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(bad_path)
    return {
        "typed_path": typed_path,
        "quarantine_path": bad_path,
        "converted": int(typed_obs.get["n"]),
        "quarantined": int(bad_obs.get["n"]),
    }


# --- validation -------------------------------------------------------------------------


def _one_pass_counts(df: DataFrame, rules: list[va.Rule], text_col: str) -> dict:
    """Rule failures, null counts per column and non-ASCII rows in one scan."""
    exprs = [F.count_if(F.coalesce(r.fails, F.lit(False))).alias(f"rule__{r.name}") for r in rules]
    exprs += [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in df.columns]
    exprs += [F.count_if(tx.is_non_ascii(text_col)).alias("non_ascii"), F.count(F.lit(1)).alias("n_rows")]
    return df.agg(*exprs).first().asDict()


def _report(spark: SparkSession, counts: dict, out: str, details: dict[str, DataFrame]) -> DataFrame:
    status = "FAILED" if counts["schema"] > 0 else "PASSED"
    review = counts["missing_values"] > 0 or counts["duplicates"] > 0 or counts["outliers"] > 0
    rows = [(c, int(counts[c]), status, bool(review)) for c in va.CHECKS]
    report = spark.createDataFrame(rows, "check_name string, n_issues bigint, status string, review_recommended boolean")
    sinks.write_json(report, f"{out}/findings")
    for name, df in details.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    return spark.read.schema(report.schema).json(f"{out}/findings")


def validate_reviews(spark: SparkSession, reviews: DataFrame, out: str) -> DataFrame:
    """Every review check; findings as JSON, summary and failing records as
    tables. Advisory only: nothing downstream is blocked."""
    rules = va.review_rules()
    one = _one_pass_counts(reviews, rules, "review_text")
    dup = va.duplicate_count(reviews, ["review_id"]).first()
    outl = va.length_outliers(reviews).first()
    bal = va.label_balance(reviews, tx.label_to_long("sentiment")).select("imbalance_warning").limit(1).collect()
    counts = {
        "schema": sum(one[f"rule__{r.name}"] for r in rules),
        "missing_values": sum(1 for c in reviews.columns if one[f"null__{c}"] > 0),
        "duplicates": dup["n_duplicates"],
        "encoding": one["non_ascii"],
        "outliers": outl["n_short"] + outl["n_long"],
        "label_balance": 1 if (not bal or bal[0][0]) else 0,
    }
    details = {"summary": va.dataset_summary(reviews), "failure_cases": va.failure_cases(reviews, rules)}
    return _report(spark, counts, out, details)


def validate_sentences(spark: SparkSession, sentences: DataFrame, out: str) -> DataFrame:
    """Every sentence check, written to this dataset's own findings."""
    rules = va.sentence_rules(sentences)
    n_bad_columns = len(set(sentences.columns) ^ set(va.SENTENCE_COLUMNS))
    one = _one_pass_counts(sentences, rules[1:], "review")
    dup = va.duplicate_count(sentences, ["review", "label"]).first()
    outl = va.length_outliers(sentences, "review").first()
    bal = va.label_balance(sentences, F.col("label")).select("imbalance_warning").limit(1).collect()
    counts = {
        "schema": n_bad_columns + sum(one[f"rule__{r.name}"] for r in rules[1:]),
        "missing_values": sum(1 for c in sentences.columns if one[f"null__{c}"] > 0),
        "duplicates": dup["n_duplicates"],
        "encoding": one["non_ascii"],
        "outliers": outl["n_short"] + outl["n_long"],
        "label_balance": 1 if (not bal or bal[0][0]) else 0,
    }
    return _report(spark, counts, out, {"summary": va.dataset_summary(sentences)})


# --- profiling ------------------------------------------------------------------------------


def profile_report(spark: SparkSession, reviews: DataFrame) -> DataFrame:
    """``(section, metric, value)`` rows: shape, duplicates, nulls, non-ASCII
    rows, top words, label counts, length statistics and a 5-row preview.

    One scan gives all single figures, one the words and one the preview.
    """
    projected = pr.review_label_projection(reviews)
    lengths = {"char_length": F.length("review").cast("bigint"), "word_count": tx.raw_word_count("review")}
    n = F.count(F.lit(1))
    figures = [("shape", "rows", n), ("shape", "columns", F.lit(len(projected.columns)))]
    # Unlike plain columns, a struct with nulls counts as a distinct value.
    figures.append(("duplicates", "n_duplicates", n - F.count_distinct(F.struct("review", "label"))))
    figures += [("missing_values", c, F.count_if(F.col(c).isNull())) for c in projected.columns]
    figures.append(("non_ascii", "n_non_ascii", F.count_if(tx.is_non_ascii("review"))))
    figures += [("label_distribution", name, F.count_if(F.col("label") == label)) for label, name in pr.CLASS_NAMES]
    counted = projected.withColumns(lengths).agg(
        *[value.cast("string").alias(f"f{i}") for i, (_, _, value) in enumerate(figures)], *[pr.description(m).alias(m) for m in lengths]
    )

    def row(section: str, metric: str, value) -> Column:
        return F.struct(F.lit(section).alias("section"), F.lit(metric).alias("metric"), value.cast("string").alias("value"))

    rows = [row(section, metric, F.col(f"f{i}")) for i, (section, metric, _) in enumerate(figures)]
    rows += [row("lengths", f"{m}.{name}", F.col(m)[name]) for m in lengths for name in pr.MEASURES]
    words = pr.top_words(projected, 20)
    preview = projected.orderBy(F.asc_nulls_first("review_id"), F.asc_nulls_first("review")).limit(5)
    return (
        counted.select(F.inline(F.array(*rows)))
        .union(words.select(F.lit("top_words"), F.concat_ws(":", "rank", "word"), F.col("n").cast("string")))
        .union(preview.select(F.lit("preview"), F.coalesce("review_id", F.lit("")), "review"))
    )


# --- training ------------------------------------------------------------------------------

GRID = (
    # run name, model type, parameters, n-gram size, term cap
    ("run1_logreg_baseline", "logistic_regression", {"C": 1.0}, 1, 5000),
    ("run2_logreg_strong_reg", "logistic_regression", {"C": 0.1}, 1, 5000),
    ("run3_logreg_baseline", "logistic_regression", {"C": 1.0}, 2, 20000),
    ("run4_naive_bayes", "multinomial_nb", {"alpha": 1.0}, 2, 20000),
)
SEED = 42
TEST_SHARE = 0.2
MIN_DF = 2


def stored_vectors(split: DataFrame, keys: list[str], ngram_max: int, max_features: int, out: str) -> tuple[DataFrame, DataFrame]:
    """Fit a vocabulary on the training rows of ``split`` and write it with every row's vector.

    Returns the two written tables. ``keys`` are columns to keep with the vectors.
    """
    spark = split.sparkSession
    train = split.where(~F.col("is_test")).select("clean_doc")
    vz.fit_vocabulary(train, ngram_max=ngram_max, min_df=MIN_DF, max_features=max_features).write.parquet(f"{out}/vocabulary")
    vocab = spark.read.parquet(f"{out}/vocabulary")
    keep = [vz.ROW_KEY, *keys, "sentiment", "is_test"]
    docs = vz.with_row_key(split.select(*keys, "sentiment", "is_test", "clean_doc"))
    md.document_vectors(docs, keep, vocab, "clean_doc", ngram_max).write.parquet(f"{out}/vectors")
    return vocab, spark.read.parquet(f"{out}/vectors")


def fit_linear_model(
    vectors: DataFrame, vocab: DataFrame, model_type: str, params: dict, ngram_max: int, max_features: int
) -> md.LinearModel:
    """Fit a classifier on the training rows of stored vectors. An unknown model type is an error."""
    if model_type not in md.MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}")
    train = vectors.where(~F.col("is_test"))
    if model_type == "logistic_regression":
        terms, b = md.fit_logistic_regression(train, vocab, max_features, C=float(params.get("C", 1.0)))
    else:
        terms, b = md.fit_naive_bayes(train, vocab, max_features, alpha=float(params.get("alpha", 1.0)))
    return md.LinearModel(terms.select("term", "idf", "weight"), b, ngram_max, max_features, model_type=model_type)


def _score_test_rows(model: md.LinearModel, vectors: DataFrame, vocab: DataFrame, keys: list[str]) -> DataFrame:
    test = vectors.where("is_test")
    scored = md.score_vectors(test, [vz.ROW_KEY, *keys, "sentiment"], model.terms, vocab, model.intercept, model.n_terms)
    return scored.withColumn("predicted", (F.col("positive_probability") > 0.5).cast("bigint"))


def holdout_predictions(rows: DataFrame, out: str, model_type: str = "naive_bayes") -> DataFrame:
    """Split, fit on the training part only, predict the test part.

    The rows are written first, since every step reads them and cleaning texts takes longest.
    """
    if model_type not in md.MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}")
    rows.write.parquet(f"{out}/rows")
    rows = rows.sparkSession.read.schema(rows.schema).parquet(f"{out}/rows")
    split = sp.stratified_split(rows, "sentiment", TEST_SHARE, SEED)
    vocab, vectors = stored_vectors(split, ["review_id"], 2, 20000, out)
    model = fit_linear_model(vectors, vocab, model_type, {"alpha": 1.0, "C": 1.0}, 2, 20000)
    scored = _score_test_rows(model, vectors, vocab, ["review_id"])
    return scored.select("review_id", "sentiment", "positive_probability", "predicted")


def _metrics(scored: DataFrame) -> dict:
    """Class-1 metrics and exact AUC of scored rows, which are computed once and then released."""
    scored = scored.select("sentiment", "predicted", "positive_probability").cache()
    m = ev.confusion_metrics(scored, "sentiment", "predicted").first().asDict()
    m["roc_auc"] = ev.roc_auc(scored, "sentiment", "positive_probability").first()["roc_auc"]
    scored.unpersist()
    return m


RUNS_SCHEMA = (
    "run_id string, run_name string, run_order int, experiment_name string, model string, "
    "params map<string,string>, tags map<string,string>, seed bigint, n_train bigint, n_test bigint, "
    "vocab bigint, ngram_max bigint, max_features bigint, accuracy double, roc_auc double, f1_score double, "
    "precision double, recall double, logged_at timestamp"
)


def train_model_grid(
    spark: SparkSession, reviews: DataFrame, out: str, grid=GRID, experiment_name: str = "review_sentiment"
) -> dict:
    """Feature table → one stratified split → every run of the grid → run
    records, CSV comparison, best run by unrounded AUC (earliest on ties),
    saved as one model unit. The winner is not refitted on all rows.

    Runs with the same vocabulary share one stored table of vectors."""
    build_feature_store(spark, reviews, f"{out}/features")
    feats = fe.labelled_features(read_feature_store(spark, f"{out}/features"))
    split = sp.stratified_split(feats, "sentiment", TEST_SHARE, SEED)
    stored: dict = {}
    records, models = [], {}
    for order, (name, model_type, params, ngram_max, max_features) in enumerate(grid):
        key = f"terms-{ngram_max}-{max_features}"
        if key not in stored:
            vocab, vectors = stored_vectors(split, [], ngram_max, max_features, f"{out}/{key}")
            sizes = {r["is_test"]: r["count"] for r in vectors.groupBy("is_test").count().collect()}
            stored[key] = vocab, vectors, vocab.count(), sizes.get(False, 0), sizes.get(True, 0)
        vocab, vectors, n_vocab, n_train, n_test = stored[key]
        model = fit_linear_model(vectors, vocab, model_type, params, ngram_max, max_features)
        m = _metrics(_score_test_rows(model, vectors, vocab, []))
        run_id = uuid.uuid4().hex
        models[name] = (model, run_id, n_vocab, ngram_max, max_features, model_type, m)
        records.append(
            (
                run_id, name, order, experiment_name, model_type,
                {k: str(v) for k, v in {**params, "ngram_max": ngram_max, "max_features": max_features, "min_df": MIN_DF}.items()},
                {"stage": "candidate", "split": "stratified_80_20"},
                SEED, n_train, n_test, n_vocab, ngram_max, max_features,
                m["accuracy"], m["roc_auc"], m["f1_score"], m["precision"], m["recall"],
                _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
            )
        )
    runs = spark.createDataFrame(records, RUNS_SCHEMA)
    runs.write.mode("append").parquet(f"{out}/runs")
    comparison = runs.orderBy("run_order").select(
        "run_name", "model", "vocab", "ngram_max",
        F.round("accuracy", 3).alias("accuracy"), F.round("roc_auc", 3).alias("roc_auc"), F.round("f1_score", 3).alias("f1_score"),
    )
    sinks.write_csv(comparison, f"{out}/comparison_csv")
    best = runs.orderBy(F.desc_nulls_last("roc_auc"), F.asc("run_order")).first()
    model, run_id, n_vocab, ngram_max, max_features, model_type, m = models[best["run_name"]]
    version = f"{best['run_name']}-{run_id[:8]}"
    meta = spark.createDataFrame(
        [(run_id, best["run_name"], model_type, version, experiment_name, n_vocab, ngram_max, max_features,
          (m["accuracy"], m["roc_auc"], m["f1_score"], m["precision"], m["recall"]), SEED, "product_reviews", model.intercept)],
        "run_id string, run_name string, model_type string, model_version string, experiment_name string, vocab_size bigint, "
        "ngram_max bigint, max_features bigint, metrics struct<accuracy:double,roc_auc:double,f1_score:double,precision:double,"
        "recall:double>, random_state bigint, trained_on string, intercept double",
    )
    unit = model_store.save_model(model.terms, meta, f"{out}/model_store")
    return {
        "comparison": comparison, "runs_path": f"{out}/runs", "best_run": best["run_name"], "model_unit": unit,
        "best_metrics": m, "test_rows": split.where("is_test").select("clean_doc", "sentiment"),
    }


def retraining_run(spark: SparkSession, reviews: DataFrame, models: DataFrame, model_terms: DataFrame, out: str) -> DataFrame:
    """Train anew after a person approved it, and set the winner beside the production model.

    Validation findings are written first and block nothing. Both models are
    judged on the same test rows. The winner is saved under ``out`` as a new
    version; promoting it is left to whoever reads the comparison.
    """
    validate_reviews(spark, reviews, f"{out}/validation")
    trained = train_model_grid(spark, reviews, out)
    production = md.load_production_model(models, model_terms)
    scored = production.score(vz.with_row_key(trained["test_rows"]), [vz.ROW_KEY, "sentiment"])
    now = _metrics(scored.withColumn("predicted", (F.col("positive_probability") > 0.5).cast("bigint")))
    rows = [
        (role, name, m["n_rows"], m["tp"] + m["fn"], m["accuracy"], m["precision"], m["recall"], m["f1_score"], m["roc_auc"])
        for role, name, m in (("candidate", trained["best_run"], trained["best_metrics"]), ("production", production.model_version, now))
    ]
    schema = "role string, model_name string, n_test bigint, n_positive bigint, accuracy double, precision double, recall double, f1_score double, roc_auc double"
    spark.createDataFrame(rows, schema).write.mode("errorifexists").parquet(f"{out}/candidate_and_production")
    return spark.read.parquet(f"{out}/candidate_and_production")


EVIDENCE_SCHEMA = (
    "model_version string, stage string, n_rows bigint, roc_auc double, production_roc_auc double, f1_score double, "
    "production_f1_score double, n_fixed bigint, n_broken bigint"
)


def promotion_evidence(spark: SparkSession, reviews: DataFrame, models: DataFrame, model_terms: DataFrame, out: str) -> DataFrame:
    """Judge every other deployed version against production on the same labelled reviews.

    ``n_fixed`` counts reviews that only the version labels rightly,
    ``n_broken`` those that only production does. The reviews are scored once
    for all versions. The evidence is written under ``out`` and nothing is
    promoted: that is left to a person.
    """
    # One row for each deployed version.
    deployed = models.select("model_version", "stage", "intercept", "ngram_max").distinct().orderBy("model_version").collect()
    current = [i for i, m in enumerate(deployed) if m["stage"] == "production"]
    if len(current) != 1:
        raise ValueError(f"expected exactly one production model, found {len(current)}")
    docs = vz.with_row_key(fe.evaluation_documents(reviews))
    md.score_versions(docs, [vz.ROW_KEY, "label"], deployed, model_terms).write.mode("errorifexists").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")

    def right(i: int) -> Column:
        return (F.col("probabilities")[i] > 0.5) == (F.col("label") == 1)

    def measured(i: int) -> dict:
        p = F.col("probabilities")[i]
        return _metrics(scores.select(F.col("label").alias("sentiment"), p.alias("positive_probability"), (p > 0.5).cast("bigint").alias("predicted")))

    now, rows = measured(current[0]), []
    for i, m in enumerate(deployed):
        if i == current[0]:
            continue
        new, old = right(i), right(current[0])
        changed = scores.agg(F.count_if(new & ~old).alias("fixed"), F.count_if(old & ~new).alias("broken")).first()
        its = measured(i)
        rows.append((m["model_version"], m["stage"], its["n_rows"], its["roc_auc"], now["roc_auc"], its["f1_score"], now["f1_score"], *changed))
    spark.createDataFrame(rows, EVIDENCE_SCHEMA).write.mode("errorifexists").parquet(f"{out}/evidence")
    return spark.read.schema(EVIDENCE_SCHEMA).parquet(f"{out}/evidence")


# --- model store -------------------------------------------------------------------------------


def model_lineage(models: DataFrame) -> DataFrame:
    """Lineage of each deployed model; the version falls back to the run id,
    then ``unknown``; the five metrics are rounded to 3 decimals."""
    version = F.coalesce(F.nullif(F.col("model_version"), F.lit("")), F.nullif(F.col("run_id"), F.lit("")), F.lit("unknown"))
    metrics = F.struct(*[F.round(F.col(f"metrics.{m}"), 3).alias(m) for m in ("accuracy", "roc_auc", "f1_score", "precision", "recall")])
    return models.select(
        version.alias("model_version"), "run_id", "run_name", "model_type", "experiment_name", "vocab_size", "ngram_max",
        "max_features", metrics.alias("metrics"), "random_state", "trained_on",
        (F.col("stage") == "production").alias("is_production"),
    )


def model_roundtrip(spark: SparkSession, models: DataFrame, model_terms: DataFrame, reviews: DataFrame, root: str) -> DataFrame:
    """Save the production model as one unit, reload it, and check that its
    scores on the reviews equal the original model's. Returns the reloaded
    terms with the intercept and version on every row."""
    model = md.load_production_model(models, model_terms)
    meta = md.production_model_metadata(models)
    model_store.save_model(model.terms, meta, root)
    terms, meta_back = model_store.load_model(spark, root, model.model_version)
    m = meta_back.first()
    reloaded = md.LinearModel(terms.select("term", "idf", "weight"), float(m["intercept"]), int(m["ngram_max"]),
                              model.n_terms, m["model_version"], m["model_type"])
    docs = vz.with_row_key(fe.prepare_documents(reviews, keep=()))
    a = model.score(docs, [vz.ROW_KEY]).select(vz.ROW_KEY, F.col("positive_probability").alias("p0"))
    b = reloaded.score(docs, [vz.ROW_KEY]).select(vz.ROW_KEY, F.col("positive_probability").alias("p1"))
    n_diff = a.join(b, vz.ROW_KEY, "full").where(~F.col("p0").eqNullSafe(F.col("p1"))).count()
    if n_diff:
        raise AssertionError(f"reloaded model scores differ on {n_diff} documents")
    return terms.select("model_version", "term", "idf", "weight", F.lit(float(m["intercept"])).alias("intercept"))


# --- scoring -------------------------------------------------------------------------------------


def score_requests(spark: SparkSession, requests: DataFrame, model: md.LinearModel, out: str) -> DataFrame:
    """Validate and score every request (retries included). Refusals are
    written with their reason; responses are range-checked, then written."""
    checked = vz.with_row_key(sc.validate_requests(requests))
    checked.where(~F.col("accepted")).select(*requests.columns, "reject_reason").write.mode("errorifexists").parquet(
        f"{out}/rejects"
    )
    responses = sc.score_requests(checked.where("accepted"), model, key=vz.ROW_KEY, carry=("request_id",)).drop(vz.ROW_KEY)
    # The check is part of the write, so a bad ratio leaves no output behind.
    wrong = F.raise_error(F.lit("a response has a ratio outside [0, 1]")).cast("double")
    safe = responses.withColumn("confidence", F.when(sc.ratio_violations(responses), wrong).otherwise(F.col("confidence")))
    safe.write.mode("errorifexists").parquet(f"{out}/responses")
    return spark.read.parquet(f"{out}/responses")


def score_and_log(spark: SparkSession, requests: DataFrame, model: md.LinearModel, log_path: str) -> dict:
    """Score accepted requests (one copy per request id) and append their log
    records. Records are first written to a staging table, so a failed append
    keeps the computed scores; a replay appends nothing."""
    accepted = sc.validate_requests(requests).where("accepted").select(*requests.columns)
    logged = sinks.logged_ids(spark, accepted.select(F.col("request_id").alias("id")), f"{log_path}/table")
    accepted = accepted.join(logged.withColumnRenamed("id", "request_id"), "request_id", "left_anti").select(*requests.columns)
    records = sc.log_records(sc.first_copy_per_request(accepted), model)
    staging = f"{log_path}/_staging/{uuid.uuid4().hex}"
    records.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(schemas.PREDICTION_LOG).parquet(staging)
    report = sinks.append_prediction_log(spark, staged, f"{log_path}/table")
    report["staging"] = staging
    return report


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return sinks.read_prediction_log(spark, f"{log_path}/table")


def fill_log_latency(spark: SparkSession, log_path: str, times: DataFrame, out: str) -> DataFrame:
    """Complete a log with measured scoring times, so that latency reports cover it.

    Writes a snapshot of the completed log and one of the ids still without a
    latency under ``out``; the log itself stays as it is, and a second run
    gives the same snapshots. Returns the completed log.
    """
    filled = la.fill_latency(read_log(spark, log_path), times).withColumn("log_date", F.to_date("timestamp"))
    sinks.write_snapshot(filled, f"{out}/log", partition_by=["log_date"])
    log = sinks.read_snapshot(spark, f"{out}/log", schemas.PREDICTION_LOG_STORED).drop("log_date")
    sinks.write_snapshot(log.where(F.col("latency_ms").isNull()).select("id", "timestamp"), f"{out}/untimed")
    return log


def upsert_log(spark: SparkSession, log: DataFrame, log_path: str) -> dict:
    """Merge log rows into a table keyed by id; ids already present are kept."""
    return sinks.append_prediction_log(spark, mo.dedup_by_id(log), f"{log_path}/table")


# --- drift -------------------------------------------------------------------------------------------


def training_baseline(features: DataFrame, model: md.LinearModel) -> DataFrame:
    """OOV rate of every feature row under the model's vocabulary."""
    docs = vz.with_row_key(features.select("review_id", "clean_doc", "n_chars"))
    rates = vz.oov_rates(docs, [vz.ROW_KEY, "review_id", "n_chars"], model.terms, model.n_terms)
    return rates.select("review_id", "n_words", "n_chars", "oov_rate")


def drift_summary(spark: SparkSession, baseline: DataFrame, log: DataFrame) -> dict:
    """Drift rows, class mix, means, the five signals and the decision.

    The baseline and the log are each reduced once; the rest works on
    collected one-row results.
    """
    train = mo.moments(baseline).first().asDict()
    prod_row = log.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f).alias(f"{f}__mean") for f in mo.DRIFT_FEATURES],
        *[F.stddev_samp(f).alias(f"{f}__std") for f in mo.DRIFT_FEATURES],
        F.avg("confidence").alias("mean_confidence"),
        F.avg("positive_probability").alias("mean_p_positive"),
    ).first().asDict()
    mix = mo.class_mix(log).collect()
    drift_rows = mo.numeric_drift_from_moments(train, prod_row)
    by_feature = {r[0]: r for r in drift_rows}
    top_pct = max((r["pct"] for r in mix), default=None)
    evidence = mo.evidence_rows(
        by_feature["oov_rate"][5], by_feature["oov_rate"][6], prod_row["oov_rate__mean"],
        by_feature["n_words"][5], by_feature["n_words"][6], prod_row["mean_confidence"], top_pct,
    )
    n_signals = sum(1 for e in evidence if e[2])
    return {
        "n_baseline": train["n"],
        "n_log": prod_row["n"],
        "drift": spark.createDataFrame(drift_rows, mo.DRIFT_SCHEMA),
        "evidence": spark.createDataFrame(evidence, mo.EVIDENCE_SCHEMA),
        "decision": spark.createDataFrame([(n_signals, mo.decision_for(n_signals))], "n_signals bigint, decision string"),
        "by_feature": by_feature,
        "prod": prod_row,
        "top_pct": top_pct,
        "n_signals": n_signals,
    }


DRIFT_REPORT_SCHEMA = (
    "n_baseline bigint, n_log bigint, oov_shift double, words_shift double, chars_shift double, mean_oov double, "
    "mean_confidence double, mean_p_positive double, top_class_pct double, p50_ms double, p95_ms double, "
    "n_signals bigint, decision string"
)


def drift_analysis(
    spark: SparkSession, features_path: str, models: DataFrame, model_terms: DataFrame, log: DataFrame, out: str
) -> DataFrame:
    """Compare the log with the training baseline and advise on retraining.

    Fails when the feature table or the production model is missing or the
    log is empty. Writes per-feature drift, per-tag summary, the five signals
    and the decision row under ``out``.
    """
    features = read_feature_store(spark, features_path)
    model = md.load_production_model(models, model_terms)
    log = log.select(*schemas.PREDICTION_LOG_COLUMNS)
    if log.isEmpty():
        raise ValueError("the prediction log is empty")
    summary = drift_summary(spark, training_baseline(features, model), log)
    lat = mo.latency_percentiles(log).first()
    bf = summary["by_feature"]
    row = (
        summary["n_baseline"], summary["n_log"], bf["oov_rate"][5], bf["n_words"][5], bf["n_chars"][5],
        summary["prod"]["oov_rate__mean"], summary["prod"]["mean_confidence"], summary["prod"]["mean_p_positive"],
        summary["top_pct"], lat["p50_ms"], lat["p95_ms"], summary["n_signals"], mo.decision_for(summary["n_signals"]),
    )
    report = spark.createDataFrame([row], DRIFT_REPORT_SCHEMA)
    summary["drift"].write.mode("errorifexists").parquet(f"{out}/numeric_drift")
    mo.tag_stats(log, keep_untagged=False).write.mode("errorifexists").parquet(f"{out}/traffic_batch_stats")
    summary["evidence"].write.mode("errorifexists").parquet(f"{out}/retraining_evidence")
    report.write.mode("errorifexists").parquet(f"{out}/decision")
    return spark.read.schema(report.schema).parquet(f"{out}/decision")
