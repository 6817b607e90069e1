"""Streams equal their batch versions across micro-batches and a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from revlens.operators import features as fe
from revlens.operators import models as md
from revlens.operators import scoring as sc
from revlens.plans import jobs
from revlens.sources import schemas
from revlens.sources.tables import read_table
from revlens.streaming import drift_stream, score_stream
from tests.conftest import assert_rows_close, rows_of


def _split_into_files(df, folder, n):
    """Write ``df`` as ``n`` files in a stable order, returning their paths."""
    parts = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % n)
    paths = []
    for i in range(n):
        path = os.path.join(folder, f"part-{i}")
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_files(spark, src_dirs, dst):
    os.makedirs(dst, exist_ok=True)
    for i, d in enumerate(src_dirs):
        for f in sorted(os.listdir(d)):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(dst, f"{i:03d}-{f}"))


def test_score_stream_equals_batch_after_restart(spark, tables, tmp_path):
    requests = read_table(spark, tables, "review_requests")
    model = md.load_production_model(read_table(spark, tables, "deployed_models"), read_table(spark, tables, "model_terms"))
    parts = _split_into_files(requests, str(tmp_path / "parts"), 4)
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _move_files(spark, parts[:2], src)
    for q in score_stream.start(spark, src, model, out, ckpt, max_files_per_trigger=1):
        q.awaitTermination()
    _move_files(spark, parts[2:], src)
    for q in score_stream.start(spark, src, model, out, ckpt, max_files_per_trigger=1):
        q.awaitTermination()
    streamed = score_stream.read_log(spark, out)
    jobs.score_and_log(spark, requests, model, str(tmp_path / "batch"))
    batch = jobs.read_log(spark, str(tmp_path / "batch"))
    assert_rows_close(rows_of(streamed), rows_of(batch))
    refused = sc.validate_requests(requests).where(~F.col("accepted")).select("request_id").distinct()
    rejects = score_stream.read_rejects(spark, out).select("request_id")
    assert sorted(map(tuple, rejects.collect())) == sorted(map(tuple, refused.collect()))


def _request(number, minute, text="a lovely item"):
    return number, dt.datetime(2026, 12, 1, 12, minute), None, None, None, text, "normal"


def test_only_earlier_copies_are_logged_again(spark, tables, tmp_path):
    # Requests made up for the test, in the order in which they arrive.
    waves = [
        [_request(1, 5), _request(2, 5), _request(3, 5, "")],
        [_request(1, 9), _request(2, 1), _request(3, 7, ""), _request(4, 9)],
        [_request(1, 5), _request(2, 3), _request(4, 9, "a lovely item again")],
    ]
    model = md.load_production_model(read_table(spark, tables, "deployed_models"), read_table(spark, tables, "model_terms"))
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, schemas.REVIEW_REQUESTS).coalesce(1).write.parquet(str(tmp_path / f"wave-{i}"))
        _move_files(spark, [str(tmp_path / f"wave-{k}") for k in range(i, i + 1)], os.path.join(src, f"{i}"))
        for q in score_stream.start(spark, f"{src}/*", model, out, ckpt):
            q.awaitTermination()
    stored = spark.read.schema("id long, timestamp timestamp").parquet(f"{out}/records")
    assert sorted((r["id"], r["timestamp"].minute) for r in stored.collect()) == [(1, 5), (2, 1), (2, 5), (4, 9)]
    assert sorted((r["id"], r["timestamp"].minute) for r in score_stream.read_log(spark, out).collect()) == [(1, 5), (2, 1), (4, 9)]
    assert [r["request_id"] for r in score_stream.read_rejects(spark, out).collect()] == [3]


def test_old_batches_are_forgotten(spark, tmp_path):
    batches = score_stream.WrittenBatches(spark, str(tmp_path / "records"))
    for batch_id, day in enumerate((1, 5, 20)):
        rows = [(batch_id, dt.datetime(2026, 12, day))]
        batches.add(batch_id, spark.createDataFrame(rows, "request_id long, received_at timestamp"))
    assert set(batches.ranges) == {2} == set(score_stream.WrittenBatches(spark, str(tmp_path / "records")).ranges)


def test_drift_stream_equals_batch_after_restart(spark, tables, tmp_path):
    log = read_table(spark, tables, "prediction_log")
    model = md.load_production_model(read_table(spark, tables, "deployed_models"), read_table(spark, tables, "model_terms"))
    baseline = jobs.training_baseline(fe.build_feature_set(read_table(spark, tables, "product_reviews")), model)
    parts = _split_into_files(log, str(tmp_path / "parts"), 3)
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _move_files(spark, parts[:1], src)
    drift_stream.start(spark, src, baseline, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _move_files(spark, parts[1:], src)
    drift_stream.start(spark, src, baseline, out, ckpt, max_files_per_trigger=1).awaitTermination()
    streamed = drift_stream.latest_report(spark, out).first()
    batch = jobs.drift_summary(spark, baseline, log.select(*schemas.PREDICTION_LOG_COLUMNS))
    assert streamed["n_log"] == log.count()
    assert abs(streamed["oov_shift"] - batch["by_feature"]["oov_rate"][5]) < 1e-9
    assert abs(streamed["words_shift"] - batch["by_feature"]["n_words"][5]) < 1e-9
    assert streamed["n_signals"] == batch["n_signals"]
    tags = drift_stream.latest_tag_summary(spark, out)
    from revlens.operators import monitoring as mo

    assert_rows_close(rows_of(tags), rows_of(mo.tag_stats(log, keep_untagged=False)))
