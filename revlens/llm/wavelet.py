"""Token ids in compressed shard files that can be searched: one wavelet matrix per shard.

A wavelet matrix stores the first bit of every id, then the second bits in the
order that the first ones sort the ids into, and so on. Counting the ones
before a place, and finding the n-th one, in such a plane is fast. That is all
it takes to read an id anywhere, to count an id and to find its occurrences,
without another index.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm.texts import map_texts, saved

MAGIC = b"WAVETOK1"
CACHED_WORDS = 800_000
PUNCTUATION = ".,;:!?"
# Settings of a tokenizer that drops white space and keeps letters apart from punctuation.
NORMALIZER = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


# Letters up to here have belonged to the same scripts in every Unicode version in use.
LAST_LETTER = "\u05ff"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def id_type(tokenizer_path: str, end_id: int) -> str:
    """The narrowest unsigned type that holds all ids of a tokenizer."""
    highest = max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab(with_added_tokens=True).values())
    return "<u2" if highest < 2**16 else "<u4"


class WordIds(dict):
    """Token ids of words as bytes, remembered up to a bound."""

    def __init__(self, tokenizer: Tokenizer, pack: Callable[[list[int]], bytes]):
        super().__init__()
        self.tokenizer, self.model, self.pack, self.letters = tokenizer, tokenizer.model, pack, byte_letters()

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():
            ids = self.model_ids(word)
        else:
            stem = word.rstrip(PUNCTUATION)
            # One by one, since a whole word's last sigma gets a form of its own.
            lower = stem.lower() if stem.isascii() else "".join(map(str.lower, stem))
            if not lower.isalpha() or max(lower) > LAST_LETTER or not is_normalized("NFC", stem):
                ids = self.pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
            elif lower != word:
                # Parts are remembered, and so is the whole only if its word was known.
                known = lower in self
                ids = self[lower] + (self[word[len(stem) :]] if stem != word else b"")
                if not known:
                    return ids
            else:
                ids = self.model_ids(word.encode().decode("latin-1").translate(self.letters))
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def model_ids(self, letters: str) -> bytes:
        """The ids of a word in which there is nothing to normalise or to split."""
        return self.pack([token.id for token in self.model.tokenize(letters)])


@lru_cache(maxsize=2)
def encoder(path: str, kind: str = "<u4") -> Callable[[str], bytes]:
    """The function from a text to its token ids, which are those of the tokenizer file's ``encode``.

    Ids come as bytes, each of the type ``kind``. Where white space only
    separates words, each word is encoded once and remembered.
    """
    tokenizer = Tokenizer.from_file(path)
    described = json.loads(tokenizer.to_str())
    letter = "H" if kind == "<u2" else "I"

    def pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{letter}", *ids)

    steps = (described["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    by_words = (
        (described["normalizer"] or {}).get("normalizers") == NORMALIZER
        and steps[0].get("pattern") == {"Regex": PIECES}
        and (steps[0].get("behavior"), steps[0].get("invert")) == ("Removed", True)
        and [step["type"] for step in steps[1:]] == ["ByteLevel"]
    )
    if not by_words:
        return lambda text: pack(tokenizer.encode(text, add_special_tokens=False).ids)
    words = WordIds(tokenizer, pack)
    return lambda text: b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))


class Plane:
    """Bits with the number of ones before each 64-bit word."""

    def __init__(self, packed: bytes, size: int):
        self.size = size
        self.words = np.frombuffer(packed.ljust(8 * (size // 64 + 1), b"\0"), "<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = size - int(self.before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=self.size, bitorder="little").astype(bool)

    def at(self, places: np.ndarray) -> np.ndarray:
        return (self.words[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[places >> 6] + np.bitwise_count(self.words[places >> 6] & mask)

    def select(self, bit: int, numbers: np.ndarray) -> np.ndarray:
        """Places of the bits equal to ``bit`` that have so many of their kind before them."""
        before = self.before if bit else 64 * np.arange(len(self.before)) - self.before
        at = np.searchsorted(before, numbers, "right") - 1
        left, words = numbers - before[at], self.words[at] if bit else ~self.words[at]
        inside = np.zeros(len(numbers), np.uint64)
        for half in (32, 16, 8, 4, 2, 1):
            low = np.bitwise_count(words >> inside & np.uint64(2**half - 1)).astype(np.int64)
            further = left >= low
            left = left - low * further
            inside += np.uint64(half) * further.astype(np.uint64)
        return 64 * at + inside.astype(np.int64)


class WaveletMatrix:
    """A sequence of ids as bit planes, the highest bit first."""

    def __init__(self, planes: list[Plane], size: int):
        self.planes, self.size = planes, size

    @staticmethod
    def pack(ids: np.ndarray) -> list[bytes]:
        """The planes of a sequence as packed bits."""
        packed = []
        for level in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (ids >> level & 1).astype(bool)
            packed.append(np.packbits(ones, bitorder="little").tobytes())
            ids = np.concatenate([ids[~ones], ids[ones]])
        return packed

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        found = np.zeros(self.size, np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            ones, below = plane.bits(), found
            found = np.empty(self.size, np.uint32)
            found[~ones] = below[: plane.zeros]
            found[ones] = below[plane.zeros :] | np.uint32(1 << level)
        return found

    def access(self, places: np.ndarray) -> np.ndarray:
        """The ids at some places."""
        places, found = np.asarray(places, np.int64), np.zeros(len(places), np.uint32)
        for plane in self.planes:
            ones, rank = plane.at(places), plane.rank(places)
            found = found << np.uint32(1) | ones
            places = np.where(ones, plane.zeros + rank, places - rank)
        return found

    def interval(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` between two places end up behind the last plane."""
        edges = np.array([start, end], np.int64)
        if token >> len(self.planes):
            return 0, 0
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            rank = plane.rank(edges)
            edges = plane.zeros + rank if token >> level & 1 else edges - rank
        return int(edges[0]), int(edges[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        low, high = self.interval(token, start, self.size if end is None else end)
        return high - low

    def find(self, token: int) -> np.ndarray:
        """All places of ``token`` in rising order."""
        places = np.arange(*self.interval(token, 0, self.size))
        for level, plane in enumerate(reversed(self.planes)):
            places = plane.select(1, places - plane.zeros) if token >> level & 1 else plane.select(0, places)
        return places


def shard_bytes(docs: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """A shard file: header, documents with their lengths, and bit planes, all but the header compressed."""
    table = pa.record_batch([docs, pa.array(lengths, pa.int64())], ["doc", "n_tokens"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_batch(table)
    compress = zstandard.ZstdCompressor().compress
    parts = [compress(part) for part in [sink.getvalue().to_pybytes(), *WaveletMatrix.pack(ids)]]
    header = json.dumps({"n_tokens": len(ids), "parts": [len(p) for p in parts]}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *parts])


def open_shard(content: bytes) -> tuple[pa.RecordBatch, WaveletMatrix]:
    """Documents and ids of a shard file."""
    if content[:8] != MAGIC:
        raise ValueError("not a token shard")
    at = 12 + struct.unpack_from("<I", content, 8)[0]
    header, parts = json.loads(content[12:at]), []
    for size in header["parts"]:
        parts.append(zstandard.ZstdDecompressor().decompress(content[at : at + size]))
        at += size
    size = header["n_tokens"]
    return pa.ipc.open_stream(parts[0]).read_next_batch(), WaveletMatrix([Plane(p, size) for p in parts[1:]], size)


def file_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The store of a file or folder and its path there."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_token_shards(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int = 1,
    shard_tokens: int = 2**23,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write the token ids of all texts as shard files and return the list of these files.

    Documents come in rising order of their ids, null ids first; rows with equal
    ids stay separate, in any order. ``end_id`` follows each document, and a null
    text counts as empty. A file has ``shard_tokens`` ids or fewer, except where
    its last document goes beyond, which always stays whole.

    The list has ``path``, ``start`` (ids in all files before), ``n_tokens`` and
    ``n_docs``. It is also stored under ``folder/list``. A repeated task writes
    new files, and only files of the list count.
    """
    kind = id_type(tokenizer_path, end_id)
    width = np.dtype(kind).itemsize

    def make_kernel():
        encode, end = encoder(tokenizer_path, kind), end_id.to_bytes(width, "little")

        def kernel(text: str | None) -> tuple[int, bytes]:
            ids = encode(text or "") + end
            return len(ids) // width, ids

        return kernel

    encoded = map_texts(docs, id_col, text_col, make_kernel, {"n_tokens": "long", "ids": "binary"})
    # The number makes rows with one id divisible.
    tokens = saved(encoded.withColumnRenamed(id_col, "doc").withColumn("row", F.monotonically_increasing_id()), f"{folder}/tokens")
    total = tokens.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // shard_tokens))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        held, size = [], 0

        def shard() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            ids = np.frombuffer(b"".join(i.as_buffer() for i in rows.column("ids")), kind)
            content = shard_bytes(rows.column("doc").combine_chunks(), rows.column("n_tokens").to_numpy(), ids)
            store, path = file_store(folder)
            store.create_dir(f"{path}/shards")
            name = f"shards/{part:06d}-{number:04d}-{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                out.write(content)
            return pa.RecordBatch.from_pylist(
                [{"part": part, "number": number, "path": f"{folder}/{name}", "n_tokens": len(ids), "n_docs": len(rows)}]
            )

        for batch in batches:
            lengths, first = batch.column("n_tokens").to_pylist(), 0
            for at, length in enumerate(lengths, 1):
                size += length
                if size >= shard_tokens:
                    held.append(batch.slice(first, at - first))
                    yield shard()
                    held, size, first, number = [], 0, at, number + 1
            if first < len(lengths):
                held.append(batch.slice(first))
        if held:
            yield shard()

    ordered = tokens.repartitionByRange(parts, F.asc_nulls_first("doc"), "row").sortWithinPartitions(F.asc_nulls_first("doc"), "row")
    written = ordered.select("doc", "n_tokens", "ids").mapInArrow(write, "part long, number long, path string, n_tokens long, n_docs long")
    files = saved(written, f"{folder}/files")
    # One row per file, not per document.
    before = F.sum("n_tokens").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    return saved(files.select("path", F.coalesce(before, F.lit(0)).alias("start"), "n_tokens", "n_docs"), f"{folder}/list")


def _per_file(shards: DataFrame, rows_of: Callable[[pa.RecordBatch, WaveletMatrix, int], pa.RecordBatch], schema: str) -> DataFrame:
    """The rows that ``rows_of`` makes from documents, ids and start of each file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, name = file_store(path)
                with store.open_input_stream(name, compression=None) as source:
                    docs, ids = open_shard(source.read())
                made = rows_of(docs, ids, start)
                # Small batches, since a file's ids can be much larger than the rows that come in.
                for at in range(0, made.num_rows, 1024):
                    yield made.slice(at, 1024)

    files = max(1, shards.count())
    return shards.select("path", "start").repartition(files, "path").mapInArrow(run, schema)


def read_documents(shards: DataFrame, id_type: str = "long", id_col: str = "doc_id") -> DataFrame:
    """One row per document of the shard files: id, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it, ``ids`` are
    little-endian unsigned 32-bit numbers.
    """

    def rows_of(docs: pa.RecordBatch, matrix: WaveletMatrix, start: int) -> pa.RecordBatch:
        lengths = docs.column("n_tokens").to_numpy()
        ends = np.cumsum(lengths)
        every = matrix.ids().astype("<u4")
        ids = [every[e - n : e].tobytes() for e, n in zip(ends, lengths)]
        columns = [docs.column("doc"), pa.array(start + ends - lengths), docs.column("n_tokens"), pa.array(ids, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, [id_col, "start", "n_tokens", "ids"])

    return _per_file(shards, rows_of, f"`{id_col}` {id_type}, start long, n_tokens long, ids binary")


def find_token(shards: DataFrame, token: int, id_type: str = "long", id_col: str = "doc_id") -> DataFrame:
    """Every occurrence of a token id: the document's id and ``place``, counted from 0 in the document."""

    def rows_of(docs: pa.RecordBatch, matrix: WaveletMatrix, start: int) -> pa.RecordBatch:
        ends = np.cumsum(docs.column("n_tokens").to_numpy())
        places = matrix.find(token)
        owner = np.searchsorted(ends, places, "right")
        starts = np.concatenate([[0], ends])[owner]
        return pa.RecordBatch.from_arrays([docs.column("doc").take(pa.array(owner)), pa.array(places - starts)], [id_col, "place"])

    return _per_file(shards, rows_of, f"`{id_col}` {id_type}, place long")
