"""Streaming queries over a folder of service tables, as ``(spark, tables_dir)``
functions that run the stream until the available input is consumed and
return its latest result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import features as fe
from revlens.operators import models as md
from revlens.plans import jobs
from revlens.session import new_work_dir
from revlens.sources.tables import read_table
from revlens.streaming import drift_stream, score_stream


def _stream_path(tables_dir: str, name: str) -> str:
    # A glob lets the file source stream a table stored as one file or a folder.
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"


def _model(spark: SparkSession, tables_dir: str) -> md.LinearModel:
    return md.load_production_model(
        read_table(spark, tables_dir, "deployed_models"), read_table(spark, tables_dir, "model_terms")
    )


def stream_score_and_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the requests table through scoring into a log; return the log."""
    out = new_work_dir(spark, "stream_log")
    qs = score_stream.start(spark, _stream_path(tables_dir, "review_requests"), _model(spark, tables_dir), out, f"{out}/_checkpoint")
    for q in qs:
        q.awaitTermination()
    return score_stream.read_log(spark, out)


def stream_drift_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the prediction log through the drift monitor; return its latest report."""
    out = new_work_dir(spark, "stream_drift")
    features = fe.build_feature_set(read_table(spark, tables_dir, "product_reviews"))
    baseline = jobs.training_baseline(features, _model(spark, tables_dir))
    q = drift_stream.start(spark, _stream_path(tables_dir, "prediction_log"), baseline, out, f"{out}/_checkpoint")
    q.awaitTermination()
    return drift_stream.latest_report(spark, out)
