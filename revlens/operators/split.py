"""Exact, seeded, stratified train/test split that moves no text.

The test set has ``t = ceil(share * n)`` rows, shared among classes by
largest remainder. Which rows of a class are test depends only on the seed
and the rows' content, never on partitioning:

1. every row has a seeded 64-bit hash of its columns, and a class takes its
   test rows in ascending hash order;
2. counts per (class, hash) find the last hash of each class that is test,
   so each row is then decided alone, where it lies;
3. only where copies of one row lie on both sides of that border are these
   copies counted and made anew, some as test and some as training rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hashes are summed up in so many ranges first, so that no class is sorted in one task.
RANGE_BITS = 12
# Copies of one row that one task makes.
COPIES_PER_TASK = 100_000


def class_test_quotas(class_counts: dict, test_share: float) -> dict:
    """Test rows per class: floor(t * n_c / n) plus largest-remainder top-up."""
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    t = math.ceil(test_share * n - 1e-12)
    exact = {c: t * k / n for c, k in class_counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    missing = t - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))[:missing]:
        quotas[c] += 1
    return quotas


def _borders(hashed: DataFrame, test_share: float) -> list[tuple]:
    """``(label, border, n_test, n_copies)`` per class with test rows.

    Rows with a hash below ``border`` are test; of the ``n_copies`` rows at
    the border ``n_test`` are.
    """
    counts = hashed.groupBy("label", "h").agg(F.count("*").alias("n")).withColumn("part", F.shiftright("h", 64 - RANGE_BITS)).cache()
    by_class: dict = {}
    for label, part, n in counts.groupBy("label", "part").agg(F.sum("n")).collect():
        by_class.setdefault(label, {})[part] = n
    quotas = class_test_quotas({label: sum(parts.values()) for label, parts in by_class.items()}, test_share)
    open_parts = []
    for label, parts in by_class.items():
        need = quotas[label]
        for part in sorted(parts):
            if 0 < need <= parts[part]:
                open_parts.append((label, part, need))
            need -= parts[part]
    where = hashed.sparkSession.createDataFrame(open_parts, f"label {hashed.schema['label'].dataType.simpleString()}, part long, need long")
    # One range of hashes per class is sorted.
    before = F.sum("n").over(Window.partitionBy("label").orderBy("h")) - F.col("n")
    ranked = counts.join(F.broadcast(where), ["label", "part"]).withColumn("n_test", F.col("need") - before)
    found = ranked.where("n_test between 1 and n").select("label", "h", "n_test", "n").collect()
    counts.unpersist()
    return [tuple(row) for row in found]


def stratified_split(df: DataFrame, label_col: str = "sentiment", test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """``df`` with a boolean ``is_test`` column; one output row per input row.

    Rows without a label are training rows.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in df.columns])
    borders = _borders(df.where(F.col(label_col).isNotNull()).select(F.col(label_col).alias("label"), h.alias("h")), test_share)
    is_test, divided = F.lit(False), F.lit(False)
    n_test = F.lit(0).cast("long")
    for label, border, n, copies in borders:
        at = (F.col(label_col) == F.lit(label)) & (h == F.lit(border))
        if n == copies:
            is_test = is_test | at
        else:
            divided, n_test = divided | at, F.when(at, F.lit(n)).otherwise(n_test)
        is_test = is_test | ((F.col(label_col) == F.lit(label)) & (h < F.lit(border)))
    whole = df.withColumn("is_test", F.coalesce(is_test, F.lit(False)))
    if all(n == copies for _, _, n, copies in borders):
        return whole
    at_border = F.coalesce(divided, F.lit(False))
    repeated = df.where(at_border).groupBy(*df.columns).agg(F.count("*").alias("_copies")).withColumn("_test", n_test)
    # Numbers of the copies, dealt in blocks so that tasks share a row that is repeated without end.
    blocks = F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(COPIES_PER_TASK).cast("long"))
    dealt = repeated.withColumn("_from", F.explode(blocks)).repartition("_from")
    last = F.least(F.col("_copies"), F.col("_from") + COPIES_PER_TASK) - 1
    again = dealt.withColumn("_number", F.explode(F.sequence("_from", last)))
    return whole.where(~at_border).unionByName(again.select(*df.columns, (F.col("_number") < F.col("_test")).alias("is_test")))
