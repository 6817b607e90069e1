"""Benchmark passages in training documents, by suffix arrays over the documents.

Each batch of documents is a shard with a suffix array of its words. Every
suffix of every benchmark item is looked up there by binary search, which gives
all places where its first words occur and the longest verbatim match.
"""

from __future__ import annotations

import pickle
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ASCII letters and digits stand for themselves in lower case, other ASCII parts words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(WORD_BYTES).split()


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in lexicographic order, by prefix doubling."""
    size, step = len(tokens), 1
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(size, np.int64)
        after[: size - step] = rank[step:] + 1
        key = rank * (size + 1) + after
        order = np.argsort(key, kind="stable")
        ranked = np.empty(size, np.int64)
        ranked[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if step >= size or ranked[order[-1]] == size - 1:
            return order
        rank, step = ranked, step * 2


def common_words(rest: bytes, shard: bytes, start: int) -> int:
    """How many 4-byte words of ``rest`` follow one another in ``shard`` from ``start`` on."""
    count = 0
    while rest[count : count + 4] and rest[count : count + 4] == shard[start + count : start + count + 4]:
        count += 4
    return count // 4


class Benchmark:
    """A bounded block of benchmark items, indexed by word."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int):
        self.items = items
        self.ids = {w: i + 1 for i, w in enumerate(sorted({w for _, ws in items for w in ws}))}
        self.window = window
        self.shortest = min((min(len(ws), window) for _, ws in items), default=window)
        self.coded = [b"".join(self.ids[w].to_bytes(4, "big") for w in ws) for _, ws in items]

    def matches(self, texts: list[list[bytes]]) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Document, its word, item, its word, window length and longest match of each occurrence.

        Words that no item has can't be part of a match. They cut the texts
        into runs, and runs shorter than any window are left out of the array.
        """
        runs, origin = [], []
        for d, text in enumerate(texts):
            ids = np.fromiter((self.ids.get(w, 0) for w in text), np.uint32, len(text))
            edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]])))
            for start, end in edges.reshape(-1, 2):
                if end - start >= self.shortest:
                    runs += [ids[start:end], np.zeros(1, np.uint32)]
                    origin += [np.stack([np.full(end - start + 1, d), np.arange(start, end + 1)])]
        if not runs:
            return
        tokens, places = np.concatenate(runs), np.concatenate(origin, axis=1)
        order, shard = suffix_array(tokens).tolist(), tokens.astype(">u4").tobytes()
        for item, coded in enumerate(self.coded):
            window = min(len(coded) // 4, self.window)
            size = 4 * window
            for at in range(0, len(coded) - size + 4, 4):
                head = coded[at : at + size]
                low = bisect_left(order, head, key=lambda p: shard[4 * p : 4 * p + size])
                high = bisect_right(order, head, lo=low, key=lambda p: shard[4 * p : 4 * p + size])
                for p in order[low:high]:
                    longest = window + common_words(coded[at + size :], shard, 4 * p + size)
                    yield int(places[0, p]), int(places[1, p]), item, at // 4, window, longest


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int, block_words: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``block_words`` words, one in memory at a time."""
    items, held = [], 0
    for item_id, text in benchmark.select(id_col, F.col(text_col).cast("string")).toLocalIterator():
        found = words(text)
        if found:
            items.append((item_id, found))
            held += len(found)
        if held >= block_words:
            yield Benchmark(items, window)
            items, held = [], 0
    yield Benchmark(items, window)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_words: int = 1_000_000,
) -> DataFrame:
    """One row per input document: id, ``n_words``, ``n_hit``, ``items``, ``longest``, ``longest_at``.

    A document's word is hit if it lies in ``window`` consecutive words that an
    item has too; an item of fewer words counts as a whole. ``items`` are the
    distinct ids of such items, ``longest`` and ``longest_at`` the longest
    verbatim match in words and where it starts in the document. Texts that are
    null or without words have no hits. Items without an id still hit words.

    Repeated and null ids keep a row for each document. The benchmark reaches
    the tasks as compressed blocks of about ``block_words`` words, a few bytes a
    word in all. One pass over the documents searches all of them; a task
    unpacks one block at a time.
    """
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    item_type = benchmark.select(item_col).schema[0].dataType.simpleString()
    schema = f"doc {source.schema[0].dataType.simpleString()}, n_words long, hits long, items array<{item_type}>, longest long, longest_at long"
    packed = [zlib.compress(pickle.dumps(b), 1) for b in benchmark_blocks(benchmark, item_col, item_text_col, window, block_words)]
    shared = docs.sparkSession.sparkContext.broadcast(packed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_at = lru_cache(maxsize=1)(lambda number: pickle.loads(zlib.decompress(shared.value[number])))
        for batch in batches:
            texts = [words(t.as_py()) for t in batch.column(1)]
            hits: list[set[int]] = [set() for _ in texts]
            items: list[set] = [set() for _ in texts]
            best = [(0, 0)] * len(texts)
            for number in range(len(shared.value)):
                block = block_at(number)
                for doc, at, item, _, size, longest in block.matches(texts):
                    hits[doc].update(range(at, at + size))
                    items[doc].add(block.items[item][0])
                    best[doc] = max(best[doc], (longest, -at))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([len(h) for h in hits], pa.int64()),
                    pa.array([sorted(i - {None}) for i in items], pa.list_(block_type(item_type))),
                    pa.array([b[0] for b in best], pa.int64()),
                    pa.array([-b[1] if b[0] else None for b in best], pa.int64()),
                ],
                ["doc", "n_words", "hits", "items", "longest", "longest_at"],
            )

    found = source.mapInArrow(run, schema)
    return found.select(F.col("doc").alias(id_col), "n_words", F.col("hits").alias("n_hit"), "items", "longest", "longest_at")


def block_type(name: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[name]
