"""Drift monitoring and prediction-log analytics.

Each side (training baseline, production log) is reduced once with a single
aggregate; everything after that runs on a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import text as tx

DRIFT_FEATURES = ("n_words", "n_chars", "oov_rate")
SHIFT_THRESHOLD = 1.0
HIGH_OOV = 0.35
LOW_MEAN_CONFIDENCE = 0.5
CLASS_MIX_LIMIT = 80.0
UNTAGGED = "(untagged)"
# Advice by number of fired signals (0, 1, 2, 3 or more), as printed.
DECISIONS = (
    "Do no Retrain - no material drift detected",
    "Monitor - one isolated signal is not sufficient evidence",
    "Collect more data",
    "Retrain as multiple drift",
)
SIGNALS = (
    "oov_rate_shifted > 1.0 sigma",
    "absolute oov_rate > 0.35",
    "review length shifted > 1.0 sigma",
    "mean confidence < 0.5",
    "predicted class mix beyond 80/20",
)


def exact_mean(col: str) -> Column:
    """Mean summed as decimals, so that it does not depend on summation order.

    Twelve decimals hold the stored values, which have four, unrounded.
    """
    exact_sum = F.sum(F.col(col).cast("decimal(28,12)"))
    return exact_sum.cast("double") / F.count(F.col(col))


def moments(df: DataFrame, features=DRIFT_FEATURES, prefix: str = "") -> DataFrame:
    """One row: count, mean and sample deviation of each feature."""
    aggs = [F.count(F.lit(1)).alias(f"{prefix}n")]
    for f in features:
        aggs += [F.avg(f).alias(f"{prefix}{f}__mean"), F.stddev_samp(f).alias(f"{prefix}{f}__std")]
    return df.agg(*aggs)


def numeric_drift_from_moments(train: dict, prod: dict, features=DRIFT_FEATURES, threshold: float = SHIFT_THRESHOLD):
    """Rows ``(feature, train_mean, train_std, prod_mean, prod_std, shift_sigma, drifted)``.

    A null shift (for example one baseline row) is not drift.
    """
    out = []
    for f in features:
        tm, ts = train.get(f"{f}__mean"), train.get(f"{f}__std")
        pm, ps = prod.get(f"{f}__mean"), prod.get(f"{f}__std")
        shift = None
        if tm is not None and pm is not None and ts is not None:
            shift = abs(pm - tm) / (ts + 1e-9)
        out.append((f, tm, ts, pm, ps, shift, bool(shift is not None and shift > threshold)))
    return out


DRIFT_SCHEMA = (
    "feature string, train_mean double, train_std double, prod_mean double, prod_std double, "
    "shift_sigma double, drifted boolean"
)


def numeric_drift(baseline: DataFrame, log: DataFrame, threshold: float = SHIFT_THRESHOLD) -> DataFrame:
    """Shift of each production feature mean in training deviations.

    Both sides are reduced to one row of moments; the comparison is made on
    those two rows.
    """
    train = moments(baseline).first().asDict()
    prod = moments(log).first().asDict()
    rows = numeric_drift_from_moments(train, prod, threshold=threshold)
    return baseline.sparkSession.createDataFrame(rows, DRIFT_SCHEMA)


def class_mix(log: DataFrame) -> DataFrame:
    """``(sentiment, n_rows, pct)``: share of predictions per label."""
    per = log.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n_rows"))
    # The window spans the grouped table: one row per distinct label.
    return per.select("sentiment", "n_rows", (100.0 * F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias("pct"))


def prediction_means(log: DataFrame) -> DataFrame:
    return log.agg(
        F.count(F.lit(1)).alias("n_rows"),
        exact_mean("confidence").alias("mean_confidence"),
        exact_mean("positive_probability").alias("mean_positive_probability"),
    )


def latency_percentiles(log: DataFrame, col: str = "latency_ms") -> DataFrame:
    """Exact median and 95th percentile (linear interpolation) and max.

    Latencies carry two decimals, so the exact percentile's value-count map
    stays small; see :func:`approx_latency_percentiles` otherwise.
    """
    x = F.col(col)
    row = log.where(x.isNotNull()).agg(
        F.count(x).alias("n"), F.percentile(x, F.array(F.lit(0.5), F.lit(0.95))).alias("_q"), F.max(x).alias("max_ms")
    )
    return row.select("n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), "max_ms")


def approx_latency_percentiles(log: DataFrame, col: str = "latency_ms", accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile with rank error at most ``1/accuracy`` of n.

    Uses a mergeable quantile sketch, so memory does not grow with the log.
    Returned values are always actual latencies.
    """
    x = F.col(col)
    row = log.where(x.isNotNull()).agg(
        F.count(x).alias("n"),
        F.percentile_approx(x, [0.5, 0.95], accuracy).alias("_q"),
        F.max(x).alias("max_ms"),
    )
    return row.select("n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), "max_ms")


def tag_stats(log: DataFrame, keep_untagged: bool) -> DataFrame:
    """Requests and mean words, OOV rate, confidence and probability per tag.

    Tags compare exactly. With ``keep_untagged`` null tags form one group
    named ``(untagged)``; otherwise they are dropped.
    """
    if keep_untagged:
        tag = F.coalesce(F.col("traffic_batch"), F.lit(UNTAGGED))
    else:
        log = log.where(F.col("traffic_batch").isNotNull())
        tag = F.col("traffic_batch")
    return log.groupBy(tag.alias("traffic_batch")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("n_words").alias("mean_words"),
        exact_mean("oov_rate").alias("mean_oov"),
        exact_mean("confidence").alias("mean_confidence"),
        exact_mean("positive_probability").alias("mean_p_positive"),
    )


def evidence_rows(oov_shift, oov_drifted, mean_oov, words_shift, words_drifted, mean_conf, top_pct) -> list[tuple]:
    """The five strict retraining signals as ``(signal, observed, fired)``."""
    return [
        (SIGNALS[0], oov_shift, bool(oov_drifted)),
        (SIGNALS[1], mean_oov, bool(mean_oov is not None and mean_oov > HIGH_OOV)),
        (SIGNALS[2], words_shift, bool(words_drifted)),
        (SIGNALS[3], mean_conf, bool(mean_conf is not None and mean_conf < LOW_MEAN_CONFIDENCE)),
        (SIGNALS[4], top_pct, bool(top_pct is not None and top_pct > CLASS_MIX_LIMIT)),
    ]


EVIDENCE_SCHEMA = "signal string, observed double, fired boolean"


def decision_for(n_signals: int) -> str:
    return DECISIONS[min(int(n_signals), 3)]


def decision_column(n_signals: Column) -> Column:
    return (
        F.when(n_signals <= 0, F.lit(DECISIONS[0]))
        .when(n_signals == 1, F.lit(DECISIONS[1]))
        .when(n_signals == 2, F.lit(DECISIONS[2]))
        .otherwise(F.lit(DECISIONS[3]))
    )


def daily_drift(baseline: DataFrame, log: DataFrame) -> DataFrame:
    """Drift figures and retraining signals of each UTC date of the log, to see when drift began.

    Rows are first summed per date and label. All else works on these sums, so
    a date that holds most of the log is no burden. Rows without a timestamp
    form one group of their own.
    """
    # One row of moments reaches the driver.
    train = moments(baseline).first().asDict()
    means = (*DRIFT_FEATURES, "confidence", "positive_probability")
    date = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    per_label = log.groupBy(date.alias("log_date"), "sentiment").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(c).cast("decimal(28,12)")).alias(f"{c}__sum") for c in means],
        *[F.count(c).alias(f"{c}__n") for c in means],
    )
    days = per_label.groupBy("log_date").agg(
        F.sum("n").alias("n_log"),
        (100.0 * F.max("n") / F.sum("n")).alias("top_class_pct"),
        *[(F.sum(f"{c}__sum").cast("double") / F.sum(f"{c}__n")).alias(c) for c in means],
    )

    def shift(feature: str) -> Column:
        mean, deviation = (F.lit(train[f"{feature}__{m}"]).cast("double") for m in ("mean", "std"))
        return F.abs(F.col(feature) - mean) / (deviation + 1e-9)

    figures = days.select(
        "log_date", "n_log", shift("oov_rate").alias("oov_shift"), shift("n_words").alias("words_shift"),
        shift("n_chars").alias("chars_shift"), F.col("oov_rate").alias("mean_oov"), F.col("confidence").alias("mean_confidence"),
        F.col("positive_probability").alias("mean_p_positive"), "top_class_pct",
    )
    fired = (
        F.col("oov_shift") > SHIFT_THRESHOLD,
        F.col("mean_oov") > HIGH_OOV,
        F.col("words_shift") > SHIFT_THRESHOLD,
        F.col("mean_confidence") < LOW_MEAN_CONFIDENCE,
        F.col("top_class_pct") > CLASS_MIX_LIMIT,
    )
    signals = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in zip(SIGNALS, fired)]))
    counted = figures.withColumn("signals", signals).withColumn("n_signals", F.size("signals").cast("bigint"))
    return counted.withColumn("decision", decision_column(F.col("n_signals")))


# --- log analytics ------------------------------------------------------------


def rows_for_tag(log: DataFrame, tag: str | None) -> DataFrame:
    """Rows of one traffic tag (exact match) in id order; no filter for a
    null or empty tag."""
    if tag:
        log = log.where(F.col("traffic_batch") == tag)
    return log.orderBy("id")


TAIL_COLUMNS = (
    "id", "timestamp", "title", "sentiment", "positive_probability", "oov_rate", "confidence", "latency_ms", "traffic_batch",
)


def log_tail(log: DataFrame, n: int = 10, tag: str | None = None) -> DataFrame:
    """The last ``n`` rows by id, oldest first, with position 1..n."""
    if tag:
        log = log.where(F.col("traffic_batch") == tag)
    last = log.select(*TAIL_COLUMNS).orderBy(F.desc("id")).limit(int(n))
    # The window sees at most n rows.
    return last.select(F.row_number().over(Window.orderBy("id")).alias("position"), *TAIL_COLUMNS)


def sentiment_counts(log: DataFrame) -> DataFrame:
    per = log.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n_rows"))
    # The window spans the grouped table: one row per distinct label.
    return per.select("sentiment", "n_rows", F.sum("n_rows").over(Window.partitionBy()).cast("bigint").alias("total_rows"))


def range_check(log: DataFrame) -> DataFrame:
    """``(id, check_name)`` for every stored row breaking a response rule or
    disagreeing with its own text; one row per failing copy and check."""
    p = F.col("positive_probability")
    expected_doc = tx.prepared_document("title", "review_text")

    def outside(c):
        return ~F.col(c).between(0.0, 1.0)

    checks = [
        ("ratio_range", outside("oov_rate") | outside("positive_probability") | outside("confidence")),
        ("latency_negative", F.col("latency_ms") < 0),
        ("sentiment_value", ~F.col("sentiment").isin("positive", "negative")),
        ("sentiment_mismatch", ((F.col("sentiment") == "positive") & (p < 0.5)) | ((F.col("sentiment") == "negative") & (p > 0.5))),
        ("clean_doc_mismatch", ~F.col("clean_doc").eqNullSafe(expected_doc)),
        ("word_count_mismatch", ~F.col("n_words").eqNullSafe(tx.word_count("clean_doc"))),
        ("char_count_mismatch", ~F.col("n_chars").eqNullSafe(F.length("clean_doc").cast("bigint"))),
    ]
    failed = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))
    return log.select("id", F.explode_outer(failed).alias("check_name")).where(F.col("check_name").isNotNull())


def dedup_by_id(log: DataFrame) -> DataFrame:
    """One row per id. Copies with one id are identical replays, so any copy
    stands for the id; the pick is a mergeable ``min`` so a hot id collapses
    on the map side."""
    cols = [c for c in log.columns if c != "id"]
    return log.groupBy("id").agg(F.min(F.struct(*cols)).alias("_r")).select("id", "_r.*")


def model_version_comparison(log: DataFrame) -> DataFrame:
    """Per model version: requests, mean OOV rate, mean confidence and the
    share of positive predictions, to judge a canary against production."""
    return log.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("requests"),
        exact_mean("oov_rate").alias("mean_oov"),
        exact_mean("confidence").alias("mean_confidence"),
        F.avg((F.col("sentiment") == "positive").cast("double")).alias("positive_share"),
    )


def retry_rate_by_tag(requests: DataFrame) -> DataFrame:
    """Per traffic tag: requests, and how many of them were sent more than once.

    Rows are counted per request and tag first, so a popular tag or a request
    repeated without end reaches the shuffle as one row per task.
    """
    tag = F.coalesce("traffic_batch", F.lit(UNTAGGED)).alias("traffic_batch")
    copies = requests.groupBy("request_id", tag).agg(F.count("*").alias("n"))
    retried = copies.groupBy("request_id").agg(F.collect_list("traffic_batch").alias("tags"), (F.sum("n") > 1).alias("retried"))
    per_tag = retried.select(F.explode("tags").alias("traffic_batch"), "retried").groupBy("traffic_batch")
    counted = per_tag.agg(F.count("*").alias("n_requests"), F.count_if("retried").alias("n_retried"))
    return counted.withColumn("retry_rate", F.col("n_retried") / F.col("n_requests"))


def weekly_sentiment_trend(log: DataFrame) -> DataFrame:
    """Share of positive reviews per traffic tag and week, beside the week before."""
    tag = F.coalesce("traffic_batch", F.lit(UNTAGGED)).alias("traffic_batch")
    week = F.to_date(F.date_trunc("week", "timestamp")).alias("week_start")
    once = log.select("id", "traffic_batch", "timestamp", "sentiment").dropDuplicates(["id"])
    weeks = once.groupBy(tag, week).agg(
        F.count("*").alias("n_reviews"), (F.count_if(F.col("sentiment") == "positive") / F.count("*")).alias("positive_share")
    )
    order = Window.partitionBy("traffic_batch").orderBy("week_start")
    before = F.lag(F.struct("week_start", "positive_share")).over(order)
    follows = before["week_start"] == F.date_sub("week_start", 7)
    return weeks.withColumn("previous_share", F.when(follows, before["positive_share"]))


def unknown_words(log: DataFrame, terms: DataFrame) -> DataFrame:
    """Words of logged reviews that ``terms`` lacks: how often and since when they occur."""
    once = dedup_by_id(log.select("id", "title", "review_text", "timestamp"))
    words = once.select("id", "timestamp", F.explode(tx.tokens(tx.prepared_document("title", "review_text"))).alias("word"))
    per_record = words.groupBy("id", "timestamp", "word").agg(F.count("*").alias("n"))
    counted = per_record.groupBy("word").agg(
        F.sum("n").alias("n_occurrences"),
        F.count("*").alias("n_records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return counted.join(terms.select(F.col("term").alias("word")), "word", "left_anti")
