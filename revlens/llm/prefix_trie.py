"""A trie of conversations by their turns, for sharing the work on common beginnings.

A node's key is a digest of all turns up to it, and a conversation's path is the
row of its nodes' keys. Paths are sorted and dealt to shards by range, so most
nodes have all their conversations in one shard, which finishes them alone. Only nodes on the paths where two shards meet
can lie in several. These nodes, the skeleton, are broadcast; shards report
partial figures for them, and a reduction combines these.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.texts import saved

# Bytes of a node's key.
STEP = 16
ROOT = b""
# Ids of ended conversations that one row of a shard's report holds.
IDS_PER_ROW = 4096
NOTHING = sha256().hexdigest()

FOUND = {
    "kind": pa.string(),
    "node": pa.binary(),
    "parent": pa.binary(),
    "conv": pa.int64(),
    "depth": pa.int64(),
    "parent_conv": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved_words": pa.int64(),
    "words": pa.int64(),
    "ends": pa.string(),
}
FOUND_SCHEMA = (
    "kind string, node binary, parent binary, conv long, depth long, parent_conv long, n_convs long, n_children long, "
    "n_leaves long, saved_words long, words long, ends string"
)


class Node:
    """Figures of a node whose conversations are still being read."""

    __slots__ = ("children", "convs", "digest", "ends", "key", "least", "leaves", "saved", "shared", "waiting", "words")

    def __init__(self, key: bytes, words: int, shared: bool):
        self.key, self.words, self.shared = key, words, shared
        self.convs = self.children = self.leaves = self.saved = 0
        self.least: int | None = None
        self.ends: list[str] = []
        self.digest = None
        self.waiting: list[tuple] = []

    def add(self, convs: int, least: int) -> None:
        self.convs += convs
        self.least = least if self.least is None else min(self.least, least)


def common_depth(a: bytes, b: bytes) -> int:
    """How many nodes two paths share. A key stands for all turns before it, so halving finds it."""
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        at = slice((middle - 1) * STEP, middle * STEP)
        low, high = (middle, high) if a[at] == b[at] else (low, middle - 1)
    return low


class Walk:
    """Visits the paths of a shard in their order and writes nodes once they are complete."""

    def __init__(self, skeleton: set[bytes]):
        self.skeleton = skeleton
        self.path, self.open, self.rows = b"", [], []

    def visit(self, path: bytes, words: list[int], conv: int) -> None:
        if not self.open:
            self.open.append(Node(ROOT, 0, True))
        self.close(common_depth(path, self.path) + 1)
        for depth in range(len(self.open), len(path) // STEP + 1):
            key = path[(depth - 1) * STEP : depth * STEP]
            self.open.append(Node(key, words[depth - 1], key in self.skeleton))
        self.path, node = path, self.open[-1]
        node.add(1, conv)
        node.ends.append(str(conv))
        if len(node.ends) >= IDS_PER_ROW:
            self.hand_over_ends(node)

    def hand_over_ends(self, node: Node) -> None:
        """Hash the ids of ended conversations, or report them where other shards may have more."""
        if not node.ends:
            return
        ids, first, node.ends = ",".join(node.ends), int(node.ends[0]), []
        if node.shared:
            self.rows.append(("ends", node.key, None, first, *[None] * 7, ids))
        elif node.digest is None:
            node.digest = sha256(ids.encode())
        else:
            node.digest.update(b"," + ids.encode())

    def close(self, depth: int) -> None:
        """Complete the open nodes from ``depth`` on, the deepest first."""
        while len(self.open) > depth:
            node, at = self.open.pop(), len(self.open)
            self.hand_over_ends(node)
            above = self.open[-1] if self.open else None
            if node.shared:
                figures = (node.convs, node.children, node.leaves, node.saved, node.words)
                self.rows.append(("part", node.key, above and above.key, node.least, at, None, *figures, None))
                continue
            node.saved += (node.convs - 1) * node.words
            node.leaves = node.leaves or 1
            above.add(node.convs, node.least)
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved
            # Only now is the node's smallest conversation known, for which its children have waited.
            self.rows += [(*row[:5], node.least, *row[6:]) for row in node.waiting]
            ends = node.digest.hexdigest() if node.digest else NOTHING
            figures = (node.convs, node.children, node.leaves, node.saved, None)
            row = ("node", node.key, above.key, node.least, at, None, *figures, ends)
            (self.rows if above.shared else above.waiting).append(row)

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(FOUND)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, FOUND.values())], list(FOUND))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv``, ``path`` and the words of each turn, from ``conv, turn, role, text``."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column("digests").to_pylist():
                key, keys = ROOT, []
                for digest in digests:
                    key = sha256(key + digest.encode()).digest()[:STEP]
                    keys.append(key)
                paths.append(b"".join(keys))
            yield pa.RecordBatch.from_arrays([batch.column("conv"), pa.array(paths, pa.binary()), batch.column("words")], ["conv", "path", "words"])

    # The length keeps role and text apart.
    said = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    turn = F.struct("place", F.sha2(said, 256).alias("digest"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = turns.withColumn("place", F.row_number().over(order)).select("conv", turn.alias("turn"))
    whole = placed.groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    narrow = whole.select("conv", F.col("turns.digest").alias("digests"), F.col("turns.words").alias("words"))
    return narrow.mapInArrow(chain, "conv long, path binary, words array<long>")


def skeleton_of(ranged: DataFrame) -> set[bytes]:
    """Keys of the root and of all nodes that lie in more than one shard."""
    edges = ranged.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard").collect()
    found = {ROOT}
    for before, after in zip(edges, edges[1:]):
        last, first = bytes(before["last"]), bytes(after["first"])
        found |= {first[depth * STEP : (depth + 1) * STEP] for depth in range(common_depth(last, first))}
    return found


def hashed_ends(reported: DataFrame) -> DataFrame:
    """``node`` and the digest of its ended conversations, whose ids may come from many shards.

    A digest has to see the ids in order, so one task reads those of a node; it
    holds a few rows of them at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            rows: list[tuple] = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    rows.append((node, digest.hexdigest()))
                node, digest = key, sha256(ids.encode())
            yield made(rows)
        if digest:
            yield made([(node, digest.hexdigest())])

    def made(rows: list[tuple]) -> pa.RecordBatch:
        nodes, digests = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends"])

    return reported.select("node", "conv", "ends").repartition("node").sortWithinPartitions("node", "conv").mapInArrow(run, "node binary, ends string")


def combine(parts: DataFrame, ends: DataFrame) -> list[tuple]:
    """The finished nodes of the skeleton, which is as small as what was broadcast."""
    summed = parts.groupBy("node").agg(
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.min("conv").alias("conv"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_words")],
        F.first("words").alias("words"),
    )
    nodes = {bytes(r["node"]): r.asDict() for r in summed.join(ends, "node", "left").collect()}
    deepest_first = sorted(nodes.values(), key=lambda r: -r["depth"])
    for node in deepest_first:
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_words"] += (node["n_convs"] - 1) * node["words"]
        if node["depth"]:
            above = nodes[bytes(node["parent"])]
            above["conv"] = node["conv"] if above["conv"] is None else min(above["conv"], node["conv"])
            above["n_children"] += 1
            for figure in ("n_convs", "n_leaves", "saved_words"):
                above[figure] += node[figure]
    return [
        (key, r["conv"], r["depth"], nodes[bytes(r["parent"])]["conv"] if r["depth"] else None)
        + (r["n_convs"], r["n_children"], r["n_leaves"], r["saved_words"], r["ends"] or NOTHING)
        for key, r in nodes.items()
    ]


def prefix_trie(
    turns: DataFrame,
    folder: str,
    conversations: DataFrame | None = None,
    shard_turns: int = 500_000,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, the empty one included.

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the
    number of turns, so the two lead to the node's texts. ``parent_conv_id`` is
    the parent's ``conv_id``; ``n_convs``, ``n_children`` and ``n_leaves`` count
    conversations, children and the leaves below (a leaf counts itself).
    ``saved_words`` are the words that need not be read again if each node of
    the subtree is read once. ``ends_sha256`` is the digest of the
    comma-joined ids, in rising order, of the conversations that end here.

    Turns are ordered by number, then role and text, null numbers first; null
    roles and texts count as empty. Conversation ids are whole numbers; rows
    without one are left out. ``conversations`` may name conversations that have
    no turns, in a column of the same name; they end at the root. Without any
    conversation there are no nodes.

    A shard has about ``shard_turns`` turns. The sizes of a conversation's turns
    and their keys, some 30 bytes a turn, must fit in one task's memory.
    """
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    paths = saved(conversation_paths(rows), f"{folder}/paths")
    if conversations is not None:
        every = conversations.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long").alias("conv")).distinct()
        silent = every.join(paths, "conv", "left_anti")
        paths = paths.union(silent.select("conv", F.lit(b"").alias("path"), F.array().cast("array<long>").alias("words")))
    n_turns = paths.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    shards = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_turns // shard_turns))
    dealt = paths.repartitionByRange(shards, "path", "conv").withColumn("shard", F.spark_partition_id())
    ranged = saved(dealt, f"{folder}/ranged")
    skeleton = turns.sparkSession.sparkContext.broadcast(skeleton_of(ranged))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, walk = None, Walk(skeleton.value)
        for batch in batches:
            for shard, path, words, conv in zip(*(batch.column(c).to_pylist() for c in ("shard", "path", "words", "conv"))):
                if shard != current:
                    walk.close(0)
                    current = shard
                walk.visit(path, words, conv)
                if len(walk.rows) >= 8192:
                    yield walk.take()
        walk.close(0)
        yield walk.take()

    sorted_shards = ranged.repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv")
    found = saved(sorted_shards.mapInArrow(finish, FOUND_SCHEMA), f"{folder}/found")
    top = combine(found.where("kind = 'part'"), hashed_ends(found.where("kind = 'ends'")))
    names = ["conv", "depth", "parent_conv", "n_convs", "n_children", "n_leaves", "saved_words", "ends"]
    kinds = "node binary, conv long, depth long, parent_conv long, n_convs long, n_children long, n_leaves long, saved_words long, ends string"
    shared = turns.sparkSession.createDataFrame(top, kinds)
    above = F.broadcast(shared.select(F.col("node").alias("parent"), F.col("conv").alias("shared_conv")))
    own = found.where("kind = 'node'").join(above, "parent", "left").withColumn("parent_conv", F.coalesce("parent_conv", "shared_conv"))
    return own.select(names).union(shared.select(names)).select(
        F.col("conv").alias("conv_id"),
        "depth",
        F.col("parent_conv").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_words",
        F.col("ends").alias("ends_sha256"),
    )
