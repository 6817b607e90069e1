"""Evaluation of binary classifiers: confusion counts, class-1 metrics, exact
ROC AUC and the min-max score fallback."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUC_BUCKETS = 1000


def confusion_metrics(df: DataFrame, label_col: str, predicted_col: str) -> DataFrame:
    """One row: n_rows, tp, fp, fn, tn, accuracy, precision, recall, f1_score.

    Precision, recall and F1 are of class 1; a zero denominator gives 0.
    """
    y, p = F.col(label_col) == 1, F.col(predicted_col) == 1
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    )

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(
        "n_rows",
        "tp",
        "fp",
        "fn",
        "tn",
        ratio(F.col("tp") + F.col("tn"), F.col("n_rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1_score"),
    )


def roc_auc(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Exact ROC AUC: share of (positive, negative) pairs ranked correctly,
    ties counting one half; null when a class is absent.

    Scores are first collapsed to distinct values with their class counts.
    Pairs in different score buckets are ordered by bucket (a running sum over
    at most ``AUC_BUCKETS`` rows); pairs in one bucket are ordered by a window
    over that bucket's distinct scores only. The buckets' bounds are quantiles
    of the distinct scores, so crowded scores fill no bucket more than others.
    """
    per_score = df.where(F.col(score_col).isNotNull()).groupBy(F.col(score_col).cast("double").alias("s")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) != 1).alias("neg")
    )
    shares = [i / AUC_BUCKETS for i in range(1, AUC_BUCKETS)]
    bounds = per_score.agg(F.percentile_approx("s", shares, 10 * AUC_BUCKETS)).first()[0] or []
    splits = [-math.inf, *sorted(set(bounds)), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="s", outputCol="b").transform(per_score) if bounds else per_score.withColumn("b", F.lit(0.0))
    bucket_neg = bucketed.groupBy("b").agg(F.sum("neg").alias("bn"))
    bucket_below = bucket_neg.select(
        "b", F.coalesce(F.sum("bn").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("neg_below_bucket")
    )
    within = bucketed.withColumn(
        "neg_below_in_bucket",
        F.coalesce(F.sum("neg").over(Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    pairs = within.join(F.broadcast(bucket_below), "b").agg(
        F.sum(F.col("pos") * (F.col("neg_below_bucket") + F.col("neg_below_in_bucket") + 0.5 * F.col("neg"))).alias("good"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return pairs.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("good") / (F.col("P").cast("double") * F.col("N"))).alias("roc_auc")
    )


def minmax_scale(df: DataFrame, score_col: str, out_col: str = "scaled") -> DataFrame:
    """``(s - min) / (max - min + 1e-8)`` over all rows."""
    # Two scalars reach the driver: the smallest and largest score.
    lo, hi = df.agg(F.min(score_col), F.max(score_col)).first()
    if lo is None:
        return df.withColumn(out_col, F.lit(None).cast("double"))
    return df.withColumn(out_col, (F.col(score_col) - F.lit(lo)) / (F.lit(hi) - F.lit(lo) + 1e-8))
