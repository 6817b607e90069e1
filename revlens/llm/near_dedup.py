"""Near-duplicate documents by banded HyperMinHash registers.

Every distinct shingle set gets ``BANDS * ROWS`` registers. A register keeps
the smallest of one hash function's values over the set in compressed form:
its leading-zero count and the next ``MANTISSA_BITS`` bits. Sets that agree on
a whole band of registers become candidates, the registers estimate their
similarity, and the full sets confirm what the estimate lets through.

At a similarity of 0.85 a pair shares no band with a probability of 3e-7.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.texts import likely_in, map_texts, saved

BANDS, ROWS, MANTISSA_BITS = 32, 6, 10
REGISTERS = BANDS * ROWS
CACHED_WORDS = 300_000
# Standard errors below the threshold at which an estimate still counts as possible.
MARGIN = 5.0
# Lower bounds of the size classes of sets, about 3% apart.
SIZE_CLASSES = np.unique(np.ceil(1.03 ** np.arange(800)).astype(np.int64))

_random = np.random.default_rng(20_011)
MULTIPLIERS = _random.integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, REGISTERS, dtype=np.uint64)
PLACES = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text of fewer than ``size`` words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)], np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = len(words) - size + 1
    mixed = values[:count] * PLACES[0]
    for i in range(1, size):
        mixed += values[i : count + i] * PLACES[i]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """The set's HyperMinHash registers: leading zeros, then mantissa bits."""
    low = np.full(REGISTERS, np.uint64(2**64 - 1))
    for start in range(0, len(shingles), 512):
        block = shingles[start : start + 512, None] * MULTIPLIERS + OFFSETS
        np.minimum(low, block.min(axis=0), out=low)
    fraction, exponent = np.frexp(low.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63)
    mantissa = ((fraction - 0.5) * 2 ** (MANTISSA_BITS + 1)).astype(np.int64)
    return ((zeros << MANTISSA_BITS) | mantissa).astype(np.uint16)


def band_keys(registers: np.ndarray) -> list[int]:
    """One signed 64-bit key per band; equal keys mean equal registers there."""
    rows = registers.reshape(BANDS, ROWS)
    return np.array([xxhash.xxh3_64_intdigest(r.tobytes(), seed=i) for i, r in enumerate(rows)], np.uint64).view(np.int64).tolist()


def estimate(equal: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of equal registers.

    Two unrelated minima fall into one register with a probability of about
    ``0.72 * 2**-MANTISSA_BITS * a*b / (a+b)**2``; the estimate removes it.
    """
    chance = 0.7213 * 2.0**-MANTISSA_BITS * size_a * size_b / (size_a + size_b) ** 2.0
    return (equal / REGISTERS - chance) / (1 - chance)


def signatures(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    def make_kernel():
        hashes = WordHashes()

        def kernel(text):
            shingles = shingle_set(text, size, hashes)
            if not len(shingles):
                return 0, None, None, None
            registers = registers_of(shingles)
            key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
            return len(shingles), key, registers.tobytes(), band_keys(registers)

        return kernel

    columns = {"n_shingles": "long", "set_key": "binary", "registers": "binary", "bands": "array<long>"}
    return map_texts(docs, id_col, text_col, make_kernel, columns).withColumnRenamed(id_col, "doc")


def _similar_registers(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes and registers allow a similarity of ``percent``."""
    share = percent / 100
    least = share - MARGIN * (share * (1 - share) / REGISTERS) ** 0.5

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regs = [
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                for c in ("regs_a", "regs_b")
            ]
            sizes = [batch.column(c).to_numpy() for c in ("n_a", "n_b")]
            good = estimate((regs[0] == regs[1]).sum(axis=1), *sizes) >= least
            yield batch.select(["a", "b"]).filter(pa.array(good))

    def side(x):
        return classes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("registers").alias(f"regs_{x}"))

    sized = pairs.join(side("a"), "a").join(side("b"), "b")
    sized = sized.where(f"100 * least(n_a, n_b) >= {int(percent)} * greatest(n_a, n_b)")
    return sized.select("a", "b", "n_a", "n_b", "regs_a", "regs_b").mapInArrow(keep, pairs.select("a", "b").schema)


def least_overlap(size: int, partner: int, percent: int) -> int:
    """Common shingles that two sets of these sizes need at least."""
    return -(-percent * (size + partner) // (100 + percent))


def prefix_keys(ordered: np.ndarray, size: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which a set is found by similar sets, and keys to find them by.

    Two sets with an overlap of at least ``n`` share one of their first
    ``size - n + 1`` shingles in any common order. The least overlap depends
    on both sizes, so the second result has such shingles for each size class
    that a partner may be in. ``ordered`` holds at least the shingles needed.
    """
    smallest, largest = -(-percent * size // 100), 100 * size // percent

    def keys(size_class: int, partner: int) -> np.ndarray:
        length = max(size - least_overlap(size, partner, percent) + 1, 0)
        return ordered[:length] * PLACES[size_class % 64] + np.uint64(size_class)

    own, first, last = np.searchsorted(SIZE_CLASSES, [size, smallest, largest], "right") - 1
    wanted = [keys(c, max(int(SIZE_CLASSES[c]), smallest)) for c in range(first, last + 1)]
    return keys(own, smallest).view(np.int64), np.concatenate(wanted).view(np.int64)


def _possible_pairs(unsettled: DataFrame, texts: DataFrame, folder: str, size: int, percent: int) -> DataFrame:
    """Pairs of nodes of one hub but different parts that may reach the similarity.

    ``unsettled`` has ``hub, node, part, main``; pairs without a node outside
    the main part are settled and left out. Shingles are ordered by what is
    usual around the hub: first those that few of its nodes have, then other
    ones that the hub lacks, then the hub's. A node that is not similar to the
    hub has so many unusual shingles that it is looked up by these alone.
    """
    kind = unsettled.schema["node"].dataType.simpleString()
    names = ["hub", "node", "part", "main"]
    head = ", ".join(f"{name} {kind}" for name in names)
    longs = pa.list_(pa.int64())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        hub_shingles = lru_cache(maxsize=16)(lambda text: shingle_set(text, size, hashes))
        for batch in batches:
            sizes, extra, usual = [], [], []
            for text, hub in zip(batch.column("text"), batch.column("hub_text")):
                shingles = shingle_set(text.as_py(), size, hashes)
                common = np.isin(shingles, hub_shingles(hub.as_py()), assume_unique=True)
                n = len(shingles)
                sizes.append(n)
                extra.append(shingles[~common].view(np.int64))
                usual.append(shingles[common][: n - -(-percent * n // 100) + 1].view(np.int64))
            made = [pa.array(sizes, pa.int64()), pa.array(extra, longs), pa.array(usual, longs)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *made], [*names, "n", "extra", "usual"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 64):
                batch = whole.slice(start, 64)
                own, wanted = [], []
                for row in batch.select(["part", "main", "n", "extra", "usual", "frequent"]).to_pylist():
                    extra, usual, frequent = (np.array(row[c] or [], np.int64) for c in ("extra", "usual", "frequent"))
                    often = np.isin(extra, frequent)
                    ordered = np.concatenate([extra[~often], extra[often], usual]).view(np.uint64)
                    keys = prefix_keys(ordered, row["n"], percent)
                    own.append(keys[0])
                    wanted.append(keys[1] if row["part"] != row["main"] else None)
                made = [pa.array(own, longs), pa.array(wanted, longs)]
                yield pa.RecordBatch.from_arrays([*map(batch.column, names), *made], [*names, "own", "wanted"])

    both = (
        unsettled.join(texts.withColumnRenamed("doc", "node"), "node")
        .join(texts.select(F.col("doc").alias("hub"), F.col("text").alias("hub_text")), "hub")
        .select(*names, "text", "hub_text")
    )
    differences = saved(
        both.mapInArrow(compare, f"{head}, n long, extra array<long>, usual array<long>").where("n > 0"),
        f"{folder}/differences",
    )
    # A tenth of a hub's nodes must have a shingle, so the lists stay as short as ten texts.
    frequent = (
        differences.select("hub", F.explode("extra").alias("shingle"))
        .groupBy("hub", "shingle")
        .agg(F.count("*").alias("times"))
        .join(differences.groupBy("hub").agg(F.count("*").alias("nodes")), "hub")
        .where("times > 1 and 10 * times > nodes")
        .groupBy("hub")
        .agg(F.collect_list("shingle").alias("frequent"))
    )
    keys = saved(
        differences.join(saved(frequent, f"{folder}/frequent"), "hub", "left").mapInArrow(index, f"{head}, own array<long>, wanted array<long>"),
        f"{folder}/keys",
    )
    seek = keys.where("wanted is not null").select(
        "hub", F.col("node").alias("a"), F.col("part").alias("part_a"), F.explode("wanted").alias("key")
    )
    offer = keys.select("hub", F.col("node").alias("b"), F.col("part").alias("part_b"), "main", F.explode("own").alias("key"))
    near = seek.join(offer, ["hub", "key"]).where("part_a <> part_b and (part_b = main or a < b)")
    return near.select("a", "b").distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        shingles = lru_cache(maxsize=16)(lambda text: shingle_set(text, size, hashes))
        for batch in batches:
            good = []
            for x, y in zip(batch.column("text_a"), batch.column("text_b")):
                one, two = shingles(x.as_py()), shingles(y.as_py())
                both = len(np.intersect1d(one, two, assume_unique=True))
                good.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    def side(x):
        return texts.select(F.col("doc").alias(x), F.col("text").alias(f"text_{x}"))

    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(keep, pairs.select("a", "b").schema).distinct()


def near_duplicates(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 85
) -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when ``100 * intersection >= percent * union`` of
    their shingle sets; ``component_id`` is the smallest id reachable over
    links and ``kept`` marks the document that bears it. Texts that are null or
    hold no word have no shingles and no links. Rows that share an id count as
    one document. Intermediate tables are written under ``folder``.

    Equal sets collapse to one class first. In each band's bucket all classes
    are compared with one hub only, which joins a group of near copies in
    linear time. The hub is the class that shares its bands with the most
    others, so it lies in the middle of its group. What is left are classes of
    one hub in different components. An index over their least usual shingles
    finds all pairs that can still be similar, so no link is lost and no group
    is compared pair by pair.
    """
    marked = saved(signatures(docs, id_col, text_col, shingle_words), f"{folder}/signatures")
    classes = saved(
        marked.where("n_shingles > 0 and doc is not null")
        .groupBy("set_key")
        .agg(F.min("doc").alias("node"), *[F.first(c).alias(c) for c in ("n_shingles", "registers", "bands")]),
        f"{folder}/classes",
    )
    banded = classes.select("node", F.explode("bands").alias("bucket"))
    crowds = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = saved(banded.join(crowds, "bucket"), f"{folder}/shared-buckets")
    central = shared.groupBy("node").agg(F.sum("members").alias("company"))
    hubs = (
        shared.join(central, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "node")).alias("top"))
        .select("bucket", F.col("top.node").alias("hub"))
    )
    spokes = saved(
        shared.join(hubs, "bucket").where("node <> hub").select("hub", "node").distinct(), f"{folder}/spokes"
    )

    # Later joins move only the texts that can have a partner.
    every = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    texts = saved(likely_in(every, "doc", shared.select("node").distinct()), f"{folder}/texts")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        likely = saved(_similar_registers(pairs, classes, percent), f"{folder}/{name}-candidates")
        return saved(_confirmed(likely, texts, shingle_words, percent), f"{folder}/{name}-links")

    first = links(spokes.select(F.col("node").alias("a"), F.col("hub").alias("b")), "hub")
    parts = connected_components(first, f"{folder}/hub-components")

    rest = spokes.join(parts, "node", "left").select("hub", "node", F.coalesce("component", "node").alias("part"))
    main = (
        rest.groupBy("hub", "part")
        .agg(F.count("*").alias("n"))
        .groupBy("hub")
        .agg(F.max(F.struct("n", "part")).alias("top"), F.count("*").alias("parts"))
        .where("parts > 1")
        .select("hub", F.col("top.part").alias("main"))
    )
    # From a written table the join is free to split a hub that most nodes have.
    unsettled = saved(rest.join(saved(main, f"{folder}/main-parts"), "hub"), f"{folder}/unsettled")
    second = links(_possible_pairs(unsettled, texts, f"{folder}/index", shingle_words, percent), "cross")

    final = connected_components(first.union(second), f"{folder}/components")
    named = (
        classes.select("set_key", "node")
        .join(final, "node", "left")
        .select("set_key", F.coalesce("component", "node").alias("component"))
    )
    return (
        marked.select("doc", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select(
            F.col("doc").alias(id_col),
            "n_shingles",
            F.coalesce("component", "doc").alias("component_id"),
            F.coalesce(F.col("component") == F.col("doc"), F.lit(True)).alias("kept"),
        )
    )
