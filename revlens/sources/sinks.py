"""Sinks: versioned table snapshots, CSV and JSON exports, the prediction log.

Tables that a job "replaces" (the feature store, reports) are written as a new
snapshot folder under the table path; readers take the newest committed one.
A re-run therefore gives the same table without ever deleting earlier data.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revlens.sources import schemas

SNAPSHOT_PREFIX = "snapshot="
# Which ids lie on which date of a log, in blocks of so many. Spark's readers skip names with an underscore.
ID_NOTES, ID_BLOCK = "_ids", 4096

# CSV dialect that keeps quotes, commas, newlines, empty strings and nulls
# distinguishable: RFC-4180 quote doubling, and nulls written as \N. A text that
# is \N itself gets a backslash more, as does any text of backslashes and an N.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of the table at ``path``; return its folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    target = f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(target)
    return target


def latest_snapshot(spark: SparkSession, path: str) -> str:
    """Folder of the newest committed snapshot of the table at ``path``."""
    snaps = [d for d in list_dirs(spark, path) if d.startswith(SNAPSHOT_PREFIX)]
    for name in reversed(snaps):
        folder = f"{path.rstrip('/')}/{name}"
        if committed(spark, folder):
            return folder
    raise FileNotFoundError(f"no committed snapshot under {path}")


def read_snapshot(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(latest_snapshot(spark, path))


def write_feature_store(features: DataFrame, path: str, n_input: int | None = None) -> dict:
    """Replace the feature table at ``path`` and report what was written.

    The row count comes from an ``Observation`` on the write itself, so the
    features are computed exactly once.
    """
    obs = Observation("feature_store")
    observed = features.observe(obs, F.count(F.lit(1)).alias("rows_written"))
    folder = write_snapshot(observed, path)
    written = int(obs.get["rows_written"])
    report = {"path": folder, "rows_written": written, "columns": len(features.columns)}
    if n_input is not None:
        report["rows_dropped"] = int(n_input) - written
    return report


def read_feature_store(spark: SparkSession, path: str) -> DataFrame:
    return read_snapshot(spark, path, schema=schemas.FEATURES)


def _each_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [f.name for f in df.schema if f.dataType.typeName() == "string"]
    return df.withColumns({name: F.regexp_replace(F.col(f"`{name}`"), pattern, replacement) for name in texts})


def write_csv(df: DataFrame, path: str) -> str:
    """Write one headered CSV file in the lossless dialect above."""
    _each_text(df, r"\A(\\+N)\z", r"\\$1").coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return _each_text(spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path), r"\A\\(\\+N)\z", "$1")


def write_json(df: DataFrame, path: str) -> str:
    """Write a small report as JSON lines in one file."""
    df.coalesce(1).write.mode("errorifexists").json(path)
    return path


def _require_not_null(df: DataFrame, nullable: tuple[str, ...]) -> None:
    required = [c for c in df.columns if c not in nullable]
    bad = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
    broken = {c: bad[c] for c in required if bad[c]}
    if broken:
        raise ValueError(f"null values in required log columns: {broken}")


def _blocks(ids: DataFrame) -> DataFrame:
    return ids.select("*", F.floor(F.col("id") / ID_BLOCK).alias("id_block"))


def dates_with_ids(spark: SparkSession, ids: DataFrame, log_path: str) -> list:
    """The dates of the log that may hold one of ``ids``.

    Every append notes which blocks of ids it brings to which date. Ids rise
    with time, so that is a few short rows for each date.
    """
    notes = spark.read.schema("log_date date, id_block long").parquet(f"{log_path}/{ID_NOTES}")
    found = notes.join(_blocks(ids.select("id")).select("id_block").distinct(), "id_block", "left_semi")
    return [row["log_date"] for row in found.select("log_date").distinct().collect()]


def logged_ids(spark: SparkSession, ids: DataFrame, log_path: str) -> DataFrame:
    """Ids of the log among which all of ``ids`` are that were logged before.

    Reads only the dates that may hold them, and there only row groups in the
    range of ``ids``.
    """
    if not path_exists(spark, log_path):
        return ids.select("id").limit(0)
    low, high = ids.agg(F.min("id"), F.max("id")).first()
    dates = dates_with_ids(spark, ids, log_path)
    stored = spark.read.schema(schemas.PREDICTION_LOG_STORED).parquet(log_path)
    return stored.where(F.col("log_date").isin(dates) & F.col("id").between(low, high)).select("id")


def append_prediction_log(spark: SparkSession, records: DataFrame, log_path: str) -> dict:
    """Append log records, creating the log when it is absent.

    Records are partitioned by UTC date. Ids already present on any date are
    skipped, so neither a replay nor a retry after midnight adds a second row. Only
    title, traffic_batch and latency_ms may be null; a violation fails the
    append before anything is written.
    """
    records = records.select(*schemas.PREDICTION_LOG_COLUMNS).withColumn("log_date", F.to_date("timestamp"))
    _require_not_null(records.drop("log_date"), schemas.PREDICTION_LOG_NULLABLE)
    records = records.join(logged_ids(spark, records, log_path), "id", "left_anti")
    # Noted first: after a failure there may be notes without records, but never the reverse.
    _blocks(records).select("log_date", "id_block").distinct().write.mode("append").parquet(f"{log_path}/{ID_NOTES}")
    obs = Observation("log_append")
    records.observe(obs, F.count(F.lit(1)).alias("appended")).write.mode("append").partitionBy("log_date").parquet(
        log_path
    )
    return {"path": log_path, "rows_appended": int(obs.get["appended"])}


def read_prediction_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read a log written by :func:`append_prediction_log`."""
    return spark.read.schema(schemas.PREDICTION_LOG_STORED).parquet(log_path).drop("log_date")
