"""Shared plumbing of the text operators: per-text Python kernels and saved tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
}


def map_texts(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    make_kernel: Callable[[], Callable[[str | None], tuple]],
    columns: dict[str, str],
) -> DataFrame:
    """One output row per input row: its id and what the kernel makes of its text.

    ``make_kernel`` runs once per task and returns the function of one text;
    ``columns`` names and types (a key of ``ARROW_TYPES``) what that function
    returns. Texts arrive in Arrow batches that Spark bounds by rows and bytes.
    All other input columns are dropped, so their names never clash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = make_kernel()
        for batch in batches:
            rows = [kernel(text.as_py()) for text in batch.column(1)]
            made = [pa.array([r[i] for r in rows], ARROW_TYPES[t]) for i, t in enumerate(columns.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], ["id", *columns])

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    schema = ", ".join([f"id {id_type}", *(f"`{name}` {kind}" for name, kind in columns.items())])
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def distinct_sample(rows: DataFrame, size: int, per: str | None = None) -> DataFrame:
    """A hashed sample of about ``size`` distinct rows, for each value of ``per`` if given.

    All copies of a row count as one, both in what is drawn and in how much.
    """
    number, group = F.xxhash64(*rows.columns), F.col(per) if per else F.lit("")
    counts = rows.groupBy(group.alias("part")).agg(F.approx_count_distinct(number, 0.02).alias("n")).collect()
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for part, n in counts for x in (part, size / n)])
    return rows.where(F.pmod(number, F.lit(1_000_000)) / 1_000_000 < share[group]).distinct()


def likely_in(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose key is in the one column of ``wanted``, and a few others, without moving any row.

    The wanted keys' hashes set bits in a bitmap that is broadcast: 16 bits a
    key, so about one other row in 16 stays too. Beyond 32 million keys the
    bitmap stays at 64 MB and lets more of the others through.
    """
    block = 2**15
    blocks = min(2**29, 16 * max(1, wanted.count())) // block + 1
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(blocks * block))
    hashes = wanted.toDF(key).select(place.alias("place")).where("place is not null")
    bits = hashes.groupBy(F.floor(F.col("place") / block).alias("block_no")).agg(F.bitmap_construct_agg(F.col("place") % block).alias("bits"))
    within = (place % block).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.shiftright(within, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("block_no", F.floor(place / block)).join(F.broadcast(bits), "block_no")
    return marked.where(F.getbit(byte, within % 8) == 1).drop("block_no", "bits")


def saved(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    The written table replaces the lineage, so a lost executor costs a reread
    of shared files and not the work that made them.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
