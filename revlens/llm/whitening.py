"""Whitening of embeddings by distributed block matrices.

Centred vectors become the rows of an MLlib ``BlockMatrix``. Its product with
its own transpose is the scatter matrix, which is small enough to decompose
locally. Another product projects all rows on the main directions, scaled so
that each has variance one and no two are correlated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRow, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import saved

# Values in one block of the matrix: 8 MB of doubles.
BLOCK_VALUES = 2**20
# Pairs of blocks that one task multiplies.
BLOCKS_PER_TASK = 4
# Directions with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What was fitted: row count, sum per dimension, and the main directions with their variances."""

    n: int
    sums: list
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def complete(vector: Column) -> Column:
    """True for vectors that are neither null nor empty and hold finite numbers only."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def numbered(vectors: DataFrame, folder: str) -> DataFrame:
    """``vectors`` with ``place``, which counts the rows from 0 without gaps."""
    marked = vectors.withColumn("at", F.monotonically_increasing_id())
    # The written numbers stay as they are, however later reads split the files.
    stored = saved(marked.withColumn("part", F.shiftright("at", 33)), f"{folder}/vectors")
    first, starts = 0, []
    for part, low, rows in sorted(stored.groupBy("part").agg(F.min("at"), F.count("*")).collect()):
        starts.append((part, first - low))
        first += rows
    shifts = vectors.sparkSession.createDataFrame(starts, "part long, shift long")
    return stored.join(F.broadcast(shifts), "part").withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def scatter(rows: BlockMatrix) -> np.ndarray:
    """The transpose of ``rows`` times ``rows``.

    The product has few blocks, and by default as few tasks would make it. The
    split of the dimension that is summed over is not in the Python interface.
    """
    left, right = (m._java_matrix_wrapper for m in (rows.transpose(), rows))
    splits = -(-rows.numRowBlocks // BLOCKS_PER_TASK)
    return BlockMatrix(left.call("multiply", right._java_model, splits), rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whiten(
    vectors: DataFrame, folder: str, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding"
) -> tuple[DataFrame, Whitening | None]:
    """One row per usable vector: id, the vector and ``whitened``, and what was fitted.

    ``whitened`` holds up to ``components`` values, for the directions of the
    largest variance first; directions without variance are left out. Vectors
    that are null, empty or hold nulls, NaN or infinities are dropped, and so
    are those of another length than the most frequent (of equally frequent
    ones the largest). Repeated rows and ids are vectors of their own. Without
    any usable vector the table is empty and the fit is None.

    Intermediate tables are written under ``folder``. The driver gets sums and
    products per dimension only.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(complete(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        nothing = rows.select(F.col("id").alias(id_col), F.col("vector").alias(vector_col), F.lit(None).cast("array<double>").alias("whitened"))
        return nothing, None
    size, n = sizes
    placed = numbered(rows.where(F.size("vector") == size), folder)
    summed = placed.select(F.posexplode("vector").alias("axis", "value")).groupBy("axis").agg(F.sum("value").alias("total"))
    sums = [total for _, total in sorted(summed.collect())]

    mean = F.array(*[F.lit(s / n) for s in sums])
    centred = F.zip_with("vector", mean, lambda v, m: v - m)
    indexed = MLUtils.convertVectorColumnsFromML(placed.select(F.col("place").alias("index"), array_to_vector(centred).alias("vector")), "vector")
    blocks = IndexedRowMatrix(indexed, n, size).toBlockMatrix(max(1, BLOCK_VALUES // size), size)
    variances, directions = np.linalg.eigh(scatter(blocks) / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    used = int((variances[:components] > LEAST_SHARE * variances.sum()).sum())
    fitted = Whitening(n, sums, directions[:, :used], variances[:used], float(variances.sum()))
    if not used:
        made = placed.withColumn("whitened", F.array().cast("array<double>"))
    else:
        scaled = fitted.directions / np.sqrt(fitted.variances)
        factor = vectors.sparkSession.sparkContext.parallelize([((0, 0), DenseMatrix(size, used, scaled.ravel("F")))], 1)
        projected = blocks.multiply(BlockMatrix(factor, size, used)).toIndexedRowMatrix().rows.map(place_and_values)
        made = placed.join(vectors.sparkSession.createDataFrame(projected, "place long, whitened array<double>"), "place")
    return saved(made.select(F.col("id").alias(id_col), F.col("vector").alias(vector_col), "whitened"), f"{folder}/whitened"), fitted


def place_and_values(row: IndexedRow) -> tuple[int, list[float]]:
    return row.index, row.vector.toArray().tolist()


def identity_error(whitened: DataFrame, size: int) -> float:
    """The largest absolute entry of the covariance of ``whitened`` minus the identity."""
    values = [F.col("whitened")[i] for i in range(size)]
    means = whitened.agg(*[F.avg(v) for v in values]).first()
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    products = whitened.agg(*[F.avg((values[i] - means[i]) * (values[j] - means[j])) for i, j in pairs]).first()
    return max((abs(found - (i == j)) for found, (i, j) in zip(products, pairs)), default=0.0)
