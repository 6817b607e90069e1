"""Stream arriving requests through the scoring plan into the prediction log.

Two streaming queries share the request source:

* refused requests are written to the rejects table, once each;
* accepted requests are scored with the model loaded once at start and written
  as that batch's log records.

A request may be sent again, and the original may arrive after its retry. Both
tables themselves remember what was written: a micro-batch looks up its request
ids in the recent batches whose ids it overlaps, and logs a copy only if none is
there or this one is earlier. So the streams hold no state, drop no request
however late, and no longer look at batches older than the longest delay.

Every micro-batch has a folder named by its batch id, and every attempt to
write it a folder of its own. A batch with a committed attempt is skipped, so a
replay after a restart adds nothing. The log is read back resolved to one
record per id, the earliest copy.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import scoring as sc
from revlens.operators.models import LinearModel
from revlens.sources import schemas, sinks

# Requests come up to six days late; ids are remembered for longer.
LATENESS_DAYS = 8
RANGES = "batch_id long, first_id long, last_id long, latest timestamp"


def _attempt(spark: SparkSession, folder: str) -> str | None:
    """The committed attempt to write a batch's folder, if there is one."""
    return next((f"{folder}/{d}" for d in sinks.list_dirs(spark, folder) if sinks.committed(spark, f"{folder}/{d}")), None)


def _write_once(df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> None:
    if not _attempt(df.sparkSession, folder):
        df.write.partitionBy(*partition_by).parquet(f"{folder}/attempt={uuid.uuid4().hex}")


class WrittenBatches:
    """Id ranges of a table's batches within the longest delay, kept beside the table for restarts."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table, self.ranges = spark, table, {}
        folders = _committed_folders(spark, f"{table}-ranges")
        if folders:
            noted = spark.read.schema(RANGES).parquet(*folders)
            recent = noted.where(F.col("latest") >= F.lit(noted.agg(F.max("latest")).first()[0]) - F.expr(f"interval {LATENESS_DAYS} days"))
            self.ranges = {row["batch_id"]: row for row in recent.collect()}

    def add(self, batch_id: int, chosen: DataFrame) -> None:
        """Note a batch before it is written, and forget those that are too old."""
        sums = [F.min("request_id").alias("first_id"), F.max("request_id").alias("last_id"), F.max("received_at").alias("latest")]
        row = chosen.agg(F.lit(batch_id).cast("long").alias("batch_id"), *sums)
        _write_once(row, f"{self.table}-ranges/batch={batch_id}")
        self.ranges[batch_id] = row.first()
        oldest = max(r["latest"] for r in self.ranges.values()) - timedelta(days=LATENESS_DAYS)
        self.ranges = {b: r for b, r in self.ranges.items() if r["latest"] >= oldest}

    def overlapping(self, batch_id: int) -> list[str]:
        """Folders of the other batches that may have an id of this one."""
        own = self.ranges.get(batch_id)
        if own is None:
            return []
        near = [b for b, r in self.ranges.items() if b != batch_id and r["first_id"] <= own["last_id"] and r["last_id"] >= own["first_id"]]
        return [folder for b in near if (folder := _attempt(self.spark, f"{self.table}/batch={b}"))]


def better_copies(chosen: DataFrame, logged: DataFrame) -> DataFrame:
    """The requests that are not logged yet, or only as a later copy."""
    copy = F.struct("timestamp", "review_text", "title")
    known = logged.groupBy(F.col("id").alias("request_id")).agg(F.min(copy).alias("_known"))
    own = F.struct(F.col("received_at").alias("timestamp"), F.col("review_text"), F.col("title"))
    return chosen.join(known, "request_id", "left").where(F.col("_known").isNull() | (own < F.col("_known"))).select(*chosen.columns)


def frozen(model: LinearModel) -> LinearModel:
    """Pin the model's terms in memory once, for the life of the stream."""
    terms = model.terms.cache()
    terms.count()
    return LinearModel(terms, model.intercept, model.ngram_max, model.n_terms, model.model_version, model.model_type)


def start(
    spark: SparkSession,
    source: str,
    model: LinearModel,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start both streaming queries; returns them (rejects, log)."""
    reader = spark.readStream.schema(schemas.REVIEW_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    requests = reader.parquet(source)
    checked = sc.validate_requests(requests)
    model = frozen(model)

    logged, refused = WrittenBatches(spark, f"{out}/records"), WrittenBatches(spark, f"{out}/rejects")

    def write_batch(batch: DataFrame, batch_id: int, batches: WrittenBatches, finish, partition_by: tuple[str, ...] = ()) -> None:
        folder = f"{batches.table}/batch={batch_id}"
        if _attempt(spark, folder) or batch.isEmpty():
            return
        chosen = sc.first_copy_per_request(batch).persist()
        batches.add(batch_id, chosen)
        _write_once(finish(chosen, batches.overlapping(batch_id)), folder, partition_by)
        chosen.unpersist()

    def new_rejects(chosen: DataFrame, earlier: list[str]) -> DataFrame:
        if not earlier:
            return chosen
        return chosen.join(spark.read.schema(schemas.REQUEST_REJECTS).parquet(*earlier).select("request_id"), "request_id", "left_anti").select(*chosen.columns)

    def new_records(chosen: DataFrame, earlier: list[str]) -> DataFrame:
        fresh = better_copies(chosen, _records(spark, out, earlier)) if earlier else chosen
        return sc.log_records(fresh, model).withColumn("log_date", F.to_date("timestamp"))

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")

    def write(rows: DataFrame, name: str, *how):
        stream = rows.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, *how))
        return trig(stream.option("checkpointLocation", f"{checkpoint}/{name}")).start()

    rejects = write(checked.where(~F.col("accepted")).select(*sc.REQUEST_COLUMNS, "reject_reason"), "rejects", refused, new_rejects)
    log = write(checked.where("accepted").select(*sc.REQUEST_COLUMNS), "log", logged, new_records, ("log_date",))
    return rejects, log


def _committed_folders(spark: SparkSession, path: str) -> list[str]:
    return [folder for d in sinks.list_dirs(spark, path) if (folder := _attempt(spark, f"{path}/{d}"))]


def _records(spark: SparkSession, out: str, folders: list[str]) -> DataFrame:
    rows = spark.read.schema(schemas.PREDICTION_LOG_STORED).option("basePath", f"{out}/records").parquet(*folders)
    return rows.select(*schemas.PREDICTION_LOG_COLUMNS)


def read_log(spark: SparkSession, out: str) -> DataFrame:
    """The stream's log: one record per request id, its earliest copy."""
    folders = _committed_folders(spark, f"{out}/records")
    if not folders:
        return spark.createDataFrame([], schemas.PREDICTION_LOG)
    rows = _records(spark, out, folders)
    others = [c for c in schemas.PREDICTION_LOG_COLUMNS if c not in ("id", "timestamp", "review_text", "title")]
    best = rows.groupBy("id").agg(F.min(F.struct("timestamp", "review_text", "title", *others)).alias("_r"))
    return best.select("id", "_r.*").select(*schemas.PREDICTION_LOG_COLUMNS)


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    folders = _committed_folders(spark, f"{out}/rejects")
    schema = schemas.REQUEST_REJECTS
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
