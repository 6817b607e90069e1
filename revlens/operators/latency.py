"""Scoring times measured by the service: per request and per batch call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def elapsed_ms(started: Column | str, ended: Column | str) -> Column:
    """Milliseconds from ``started`` to ``ended``, rounded half up to 2 decimals."""
    return F.round((F.unix_micros(ended) - F.unix_micros(started)) / 1000, 2)


def first_timings(times: DataFrame) -> DataFrame:
    """``(request_id, started_at, ended_at)`` of each request's first valid attempt.

    An attempt that broke off, or that ends before it starts, is not valid. Of
    several that start together, the one that ends first counts.
    """
    valid = times.where(F.col("ended_at") >= F.col("started_at"))
    first = valid.groupBy("request_id").agg(F.min(F.struct("started_at", "ended_at")).alias("_t"))
    return first.select("request_id", "_t.*")


def fill_latency(log: DataFrame, times: DataFrame) -> DataFrame:
    """Log records with their measured latency; a record without one keeps what it had."""
    measured = first_timings(times).select(
        F.col("request_id").alias("id"), elapsed_ms("started_at", "ended_at").alias("_measured")
    )
    filled = log.join(measured, "id", "left").withColumn("latency_ms", F.coalesce("_measured", "latency_ms"))
    return filled.select(*log.columns)


def batch_latency(requests: DataFrame, times: DataFrame) -> DataFrame:
    """Per batch call: reviews, how many were timed, and the time from the first start to the last end.

    Refused reviews and oversized batches count too. Pauses between reviews are included.
    """
    reviews = requests.where(F.col("batch_id").isNotNull()).select("batch_id", "request_id").distinct()
    return reviews.join(first_timings(times), "request_id", "left").groupBy("batch_id").agg(
        F.count("request_id").alias("n_reviews"),
        F.count("started_at").alias("n_timed"),
        elapsed_ms(F.min("started_at"), F.max("ended_at")).alias("total_latency_ms"),
    )
