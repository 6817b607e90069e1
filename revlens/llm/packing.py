"""Packing of tokenized documents into fixed-length training sequences.

Whole sequences are cut from the front of long documents. The remainders,
shorter than one sequence, are combined: for each sequence a subset-sum over
bitsets picks the multiset of remainder lengths that leaves the least slack.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_PIECES = 600_000
# How byte-level tokenizers cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceIds(dict):
    """Token ids, as little-endian unsigned 32-bit bytes, of a space and the word after it.

    A byte-level tokenizer cuts before every space that stands between two
    other characters, so such pieces can be encoded alone and remembered.
    """

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word != word.strip():
            raise ValueError("several white-space characters in a row")
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[word] = packed_ids(self.encode(" " + word))
        return ids


def merge_ranks(described: dict) -> dict[bytes, int] | None:
    """The vocabulary as byte strings, if it is byte-level BPE whose ids follow its merges."""
    split = described["pre_tokenizer"] or {}
    if (
        described["model"]["type"] != "BPE"
        or described["normalizer"]
        or split.get("type") != "ByteLevel"
        or split.get("add_prefix_space")
        or not split.get("use_regex", True)
    ):
        return None
    vocab = dict(described["model"]["vocab"])
    for token in described["added_tokens"]:
        vocab.pop(token["content"], None)
    merges = (m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"])
    merged = [vocab["".join(m)] for m in merges]
    if merged != sorted(merged):
        return None
    # Printable characters stand for their own byte, the others follow from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    return {bytes(byte_of[c] for c in token): i for token, i in vocab.items()}


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], bytes]:
    """The function from a text to its token ids as little-endian 32-bit bytes.

    The ids are those of the tokenizer file's own ``encode``. For byte-level
    BPE they come word by word, through a faster merger of the same vocabulary
    and a bounded memory of words; texts with unusual spacing are encoded whole.
    """
    tokenizer = Tokenizer.from_file(path)
    described = json.loads(tokenizer.to_str())
    ranks = merge_ranks(described)

    def whole(text: str) -> bytes:
        return packed_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    if ranks is None:
        return whole
    merger = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = PieceIds(merger.encode_ordinary)
    special = [t["content"] for t in described["added_tokens"]]

    def encode(text: str) -> bytes:
        if any(s in text for s in special):
            return whole(text)
        first, *words = text.split(" ")
        if first != first.rstrip():
            return whole(text)
        try:
            return packed_ids(merger.encode_ordinary(first)) + b"".join(map(pieces.__getitem__, words))
        except ValueError:
            return whole(text)

    return encode


def fullest(counts: np.ndarray, capacity: int) -> list[int]:
    """Lengths, of which ``counts`` tells how many there are, whose sum is closest to, and not above, ``capacity``.

    The longest remainder is always taken. Bit ``s`` of a state says that the
    sum ``s`` is reachable; lengths are added from long to short until the
    capacity is, and the states are walked back to the counts used.
    """
    head = int(counts.nonzero()[0][-1])
    target, mask = capacity - head, (1 << (capacity - head + 1)) - 1
    states, used = [1], []
    for length in reversed(counts[: target + 1].nonzero()[0].tolist()):
        if states[-1] >> target & 1:
            break
        bits, left, step = states[-1], int(counts[length]) - (length == head), 1
        while left > 0:
            take = min(step, left)
            bits |= bits << take * length & mask
            left, step = left - take, step * 2
        states.append(bits)
        used.append(length)
    total, picked = states[-1].bit_length() - 1, [head]
    for length, before in zip(reversed(used), reversed(states[:-1])):
        while not before >> total & 1:
            total -= length
            picked.append(length)
    return picked


class Packer:
    """Fills sequences from the remainders of one task, a bounded number at a time."""

    def __init__(self, capacity: int, waiting: int):
        self.capacity, self.waiting, self.sequence = capacity, waiting, 0
        self.rests: list[list[tuple]] = [[] for _ in range(capacity)]
        self.counts = np.zeros(capacity, np.int64)
        self.held = 0

    def whole(self, piece: tuple) -> tuple:
        self.sequence += 1
        return (*piece, self.sequence - 1, 0)

    def add(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        self.rests[length].append(piece)
        self.counts[length] += 1
        self.held += 1

    def place(self, pieces: list[tuple]) -> Iterator[tuple]:
        at = 0
        for piece in pieces:
            yield (*piece, self.sequence, at)
            at += len(piece[2]) // 4
        self.sequence += 1

    def drain(self, last: bool) -> Iterator[tuple]:
        """Fill sequences while full ones can be made; at the last call use up everything.

        What cannot be combined to a full sequence waits for other lengths until
        as many remainders are held as may be, and is then cut to fill the
        others. In the end it is cut into lengths that are powers of two, which
        need no padding.
        """
        while self.held > (0 if last else self.waiting // 2):
            picked = fullest(self.counts, self.capacity)
            slack = self.capacity - sum(picked)
            if slack and not last and self.held < self.waiting:
                return
            pieces = [self._take(n) for n in picked]
            while slack and self.held:
                pieces.append(self._cut(slack))
                slack -= len(pieces[-1][2]) // 4
            if not slack:
                yield from self.place(pieces)
                continue
            left = self.capacity - slack
            while left:
                size = 1 << left.bit_length() - 1
                left, room, part = left - size, size, []
                while room:
                    doc, start, ids, total = pieces.pop(0)
                    if len(ids) // 4 > room:
                        pieces.insert(0, (doc, start + room, ids[4 * room :], total))
                        ids = ids[: 4 * room]
                    part.append((doc, start, ids, total))
                    room -= len(ids) // 4
                yield from self.place(part)

    def _take(self, length: int) -> tuple:
        self.counts[length] -= 1
        self.held -= 1
        return self.rests[length].pop()

    def _cut(self, size: int) -> tuple:
        """At most the first ``size`` tokens of the longest remainder; the others stay."""
        doc, start, ids, total = self._take(int(self.counts.nonzero()[0][-1]))
        if len(ids) // 4 > size:
            self.add((doc, start + size, ids[4 * size :], total))
        return doc, start, ids[: 4 * size], total


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    waiting: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: where its tokens come from and where they lie.

    Returns the document's id, ``start`` and ``length`` in its tokens, ``ids``
    (little-endian unsigned 32-bit, as binary), ``doc_tokens``, ``sequence_id``
    and ``offset``. A document's tokens are its text's ids and ``end_id``; a null
    text counts as empty. Each token lies in exactly one piece. ``waiting``
    bounds the remainders that a task holds back for better combinations.

    Tasks pack their own documents, so nothing is shuffled. Sequence ids start
    at the task's number times 2**40, which a repeated task gives again;
    the input should therefore be a stored table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer_path), Packer(capacity, waiting)
        end, step = packed_ids([end_id]), 4 * capacity
        base = TaskContext.get().partitionId() << 40

        def rows(last: bool, whole: list[tuple]) -> Iterator[pa.RecordBatch]:
            placed = whole + list(packer.drain(last))
            for at in range(0, len(placed), 8192):
                doc, start, ids, total, sequence, offset = zip(*placed[at : at + 8192])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc, kind),
                        pa.array(start, pa.int64()),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array(total, pa.int64()),
                        pa.array([base + s for s in sequence], pa.int64()),
                        pa.array(offset, pa.int64()),
                    ],
                    ["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

        kind = pa.int64()
        for batch in batches:
            kind, whole = batch.schema.field(0).type, []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                full = len(ids) // step * step
                whole += [packer.whole((doc, at // 4, ids[at : at + step], total)) for at in range(0, full, step)]
                if full < len(ids):
                    packer.add((doc, full // 4, ids[full:], total))
                if packer.held >= waiting or len(whole) >= 8192:
                    yield from rows(False, whole)
                    whole = []
            yield from rows(False, whole)
        yield from rows(True, [])

    narrow = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    columns = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    packed = narrow.mapInArrow(run, f"doc {narrow.schema[0].dataType.simpleString()}, {columns}")
    return packed.withColumnRenamed("doc", id_col)
