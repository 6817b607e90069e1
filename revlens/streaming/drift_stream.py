"""Keep the drift report current while prediction-log rows arrive.

The stream's state is one row per (traffic tag, predicted label): row count
and exact decimal sums and sums of squares of the drift features, plus sums
of confidence and probability. It is bounded by tags times labels, needs no
watermark, and counts every stored copy once, late timestamps included.
After each micro-batch the full state (complete mode) is reduced to one row,
compared with the static training baseline, and written with the per-tag
summary under a folder named by the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import monitoring as mo
from revlens.sources import schemas, sinks

EXACT = "decimal(38,8)"
REPORT_SCHEMA = (
    "n_baseline bigint, n_log bigint, oov_shift double, words_shift double, chars_shift double, mean_oov double, "
    "mean_confidence double, mean_p_positive double, top_class_pct double, n_signals bigint, decision string"
)


def _sums(prefix: str, col: str):
    x = F.col(col).cast(EXACT)
    return [F.sum(x).alias(f"{prefix}_s"), F.sum(x * x).alias(f"{prefix}_ss")]


def state_aggregates():
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in mo.DRIFT_FEATURES:
        aggs += _sums(f, f)
    aggs += [F.sum(F.col("confidence").cast(EXACT)).alias("conf_s"), F.sum(F.col("positive_probability").cast(EXACT)).alias("p_s")]
    return aggs


def _moments_from_state(state: DataFrame) -> dict:
    """One row of global moments from the (tag, label) state."""
    total = state.agg(
        F.sum("n").alias("n"),
        *[F.sum(f"{f}_s").alias(f"{f}_s") for f in mo.DRIFT_FEATURES],
        *[F.sum(f"{f}_ss").alias(f"{f}_ss") for f in mo.DRIFT_FEATURES],
        F.sum("conf_s").alias("conf_s"),
        F.sum("p_s").alias("p_s"),
    ).first()
    n = int(total["n"] or 0)
    out = {"n": n}
    for f in mo.DRIFT_FEATURES:
        s, ss = total[f"{f}_s"], total[f"{f}_ss"]
        out[f"{f}__mean"] = float(s / n) if n else None
        out[f"{f}__std"] = float(((ss - s * s / n) / (n - 1)).sqrt()) if n > 1 else None
    out["mean_confidence"] = float(total["conf_s"] / n) if n else None
    out["mean_p_positive"] = float(total["p_s"] / n) if n else None
    return out


def report_from_state(state: DataFrame, train: dict) -> tuple:
    prod = _moments_from_state(state)
    by_label = state.groupBy("sentiment").agg(F.sum("n").alias("n")).collect()
    n = prod["n"]
    top_pct = max((100.0 * r["n"] / n for r in by_label), default=None) if n else None
    drift = {r[0]: r for r in mo.numeric_drift_from_moments(train, prod)}
    evidence = mo.evidence_rows(
        drift["oov_rate"][5], drift["oov_rate"][6], prod["oov_rate__mean"],
        drift["n_words"][5], drift["n_words"][6], prod["mean_confidence"], top_pct,
    )
    k = sum(1 for e in evidence if e[2])
    return (
        int(train["n"]), n, drift["oov_rate"][5], drift["n_words"][5], drift["n_chars"][5], prod["oov_rate__mean"],
        prod["mean_confidence"], prod["mean_p_positive"], top_pct, k, mo.decision_for(k),
    )


def tag_summary_from_state(state: DataFrame) -> DataFrame:
    tagged = state.where(F.col("traffic_batch").isNotNull()).groupBy("traffic_batch").agg(
        F.sum("n").alias("n"), F.sum("n_words_s").alias("w"), F.sum("oov_rate_s").alias("o"),
        F.sum("conf_s").alias("c"), F.sum("p_s").alias("p"),
    )
    return tagged.select(
        "traffic_batch",
        F.col("n").cast("bigint").alias("requests"),
        (F.col("w").cast("double") / F.col("n")).alias("mean_words"),
        (F.col("o").cast("double") / F.col("n")).alias("mean_oov"),
        (F.col("c").cast("double") / F.col("n")).alias("mean_confidence"),
        (F.col("p").cast("double") / F.col("n")).alias("mean_p_positive"),
    )


def start(
    spark: SparkSession,
    source: str,
    baseline: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the monitor; ``baseline`` is reduced once, at start."""
    train = mo.moments(baseline).first().asDict()
    reader = spark.readStream.schema(schemas.PREDICTION_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    log = reader.parquet(source)
    state = log.groupBy("traffic_batch", "sentiment").agg(*state_aggregates())

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out}/decision/batch={batch_id}"
        if sinks.committed(spark, folder):
            return
        batch = batch.cache()
        tags = f"{out}/traffic_batch_stats/batch={batch_id}"
        if not sinks.committed(spark, tags):
            tag_summary_from_state(batch).write.mode("append").parquet(tags)
        row = report_from_state(batch, train)
        spark.createDataFrame([row], REPORT_SCHEMA).write.mode("append").parquet(folder)
        batch.unpersist()

    w = state.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _latest(spark: SparkSession, path: str) -> str | None:
    batches = [d for d in sinks.list_dirs(spark, path) if d.startswith("batch=") and sinks.committed(spark, f"{path}/{d}")]
    if not batches:
        return None
    return f"{path}/{max(batches, key=lambda d: int(d.split('=')[1]))}"


def latest_report(spark: SparkSession, out: str) -> DataFrame:
    folder = _latest(spark, f"{out}/decision")
    if folder is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.parquet(folder)


def latest_tag_summary(spark: SparkSession, out: str) -> DataFrame:
    folder = _latest(spark, f"{out}/traffic_batch_stats")
    return spark.read.parquet(folder) if folder else None
