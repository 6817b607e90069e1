"""Secrets in texts, also those inside encoded or compressed layers.

A worklist starts with the text itself. Each layer is searched for secrets and
for parts that decode to further text: percent escapes, Unicode escapes and
HTML references, base64, and base64 of gzip, zlib or bzip2 data. Decoded parts
join the worklist until none is new. Every layer carries, for each of its
characters, the range of the original text it came from, so all findings are
spans of the original. Equal parts at different places are all reported.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import html
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from urllib.parse import unquote_to_bytes

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import map_texts

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\u\{[0-9A-Fa-f]{1,6}\}|(?:\\u[0-9A-Fa-f]{4})+|\\x[0-9A-Fa-f]{2}|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};")
# A run on a single line has 16 digits at least. Behind full lines the last one may have any
# length; where the data ends with a full line, a word that begins the next line counts to it.
BASE64 = re.compile(
    r"(?:(?:[A-Za-z0-9+/]{60,76}\r?\n)+(?:[A-Za-z0-9+/_-]{16,}|[A-Za-z0-9+/]*)|[A-Za-z0-9+/_-]{16,})={0,2}"
)
# The URL-safe digits as ordinary ones; padding and line ends go.
DIGITS = str.maketrans("-_", "+/", "=\r\n")
READABLE = re.compile(rb"[\x20-\x7E]{8}")

# Characters that one text's decompressed data may have in all. Only data built to expand
# without end comes near it.
MAX_DECODED = 64 * 2**20
# Other layers are no longer than what they come from, and may have so many times its length
# besides. Base64 within base64, at all alignments and however deep, comes to 12 times.
COPIES = 16


def find(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of the secrets that stand in ``text`` as it is."""
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= 6:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def ordered(found) -> list[tuple[str, int, int]]:
    return sorted(set(found), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def spelled(found: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)


class Layer:
    """A text with the original range of each character; none for the original.

    ``packed`` marks decompressed data, whose characters all have one range. Its
    text is none if it is too long.
    """

    def __init__(self, text: str | None, starts: np.ndarray | None = None, ends: np.ndarray | None = None, packed: bool = False):
        self.text, self.starts, self.ends, self.packed = text, starts, ends, packed

    def origin(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None or start >= end:
            return start, end
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())

    def origins(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        if self.starts is None:
            return np.arange(start, end, dtype=np.int32), np.arange(start + 1, end + 1, dtype=np.int32)
        return self.starts[start:end], self.ends[start:end]

    def replaced(self, pattern: re.Pattern, decode: Callable[[str], str | None]) -> Layer | None:
        """The layer with all matches decoded in place; none if nothing changed."""
        texts, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = decode(m[0])
            if new is None or new == m[0]:
                continue
            low, high = self.origin(*m.span())
            before = self.origins(at, m.start())
            texts += [self.text[at : m.start()], new]
            starts += [before[0], np.full(len(new), low, np.int32)]
            ends += [before[1], np.full(len(new), high, np.int32)]
            at = m.end()
        if not texts:
            return None
        tail = self.origins(at, len(self.text))
        return Layer("".join([*texts, self.text[at:]]), np.concatenate([*starts, tail[0]]), np.concatenate([*ends, tail[1]]))


def unpercent(run: str) -> str | None:
    try:
        return unquote_to_bytes(run).decode()
    except UnicodeDecodeError:
        return None


def unescape(run: str) -> str | None:
    try:
        if run.startswith("&"):
            return html.unescape(run)
        if run.startswith("\\u{"):
            return chr(int(run[3:-1], 16))
        if run.startswith("\\x"):
            return chr(int(run[2:], 16))
        units = b"".join(int(u, 16).to_bytes(2, "big") for u in run.split("\\u")[1:])
        return units.decode("utf-16-be")
    except (UnicodeDecodeError, ValueError, OverflowError):
        return None


def expand(data: bytes, room: int) -> bytes | None:
    """The content of the gzip, zlib or bzip2 data that starts in ``data``, up to ``room`` bytes."""
    for magic in (b"\x1f\x8b\x08", b"BZh", b"\x78\x9c", b"\x78\xda", b"\x78\x01"):
        at = data.find(magic)
        if at >= 0:
            stream = bz2.BZ2Decompressor() if magic == b"BZh" else zlib.decompressobj(wbits=47)
            try:
                return stream.decompress(data[at:], max(room, 1))
            except (zlib.error, OSError):
                continue
    return None


def base64_layers(layer: Layer) -> Iterator[Layer]:
    """Texts inside the layer's base64 runs.

    A run may follow other characters of the alphabet, as in a path, so all
    four alignments are decoded. Bytes that are not UTF-8 as a whole are read
    one by one, which keeps the readable part behind such a prefix.
    """
    for m in BASE64.finditer(layer.text):
        places = np.array([i for i, c in enumerate(m[0]) if c not in "\r\n="])
        run = m[0].translate(DIGITS)
        low, high = layer.origins(*m.span())
        for shift in range(4):
            part = run[shift:]
            part = part[: len(part) - (len(part) % 4 == 1)]
            data = base64.b64decode(part + "=" * (-len(part) % 4))
            packed = expand(data, MAX_DECODED + 1)
            content = data if packed is None else packed
            if not READABLE.search(content):
                continue
            try:
                text = content.decode()
            except UnicodeDecodeError:
                text = content.decode("latin-1")
            if packed is not None:
                whole = low[places[shift : shift + 1]], high[places[shift + len(part) - 1 : shift + len(part)]]
                yield Layer(text if len(packed) <= MAX_DECODED else None, *whole, packed=True)
                continue
            sizes = np.array([len(c.encode()) for c in text]) if len(text) < len(content) else 1
            # The digit that holds a character's first bit, and the one after its last.
            last = np.cumsum(np.broadcast_to(sizes, len(text)))
            first, end = (last - sizes) * 4 // 3, np.minimum(-(-last * 4 // 3), len(part))
            yield Layer(text, low[places[shift + first]], high[places[shift + end - 1]])


def inner_layers(layer: Layer) -> Iterator[Layer]:
    """What the layer's parts decode to. Copies of the whole layer come last."""
    yield from base64_layers(layer)
    for present, pattern, decode in (
        ("%" in layer.text, PERCENT, unpercent),
        ("\\" in layer.text or "&#" in layer.text, ESCAPE, unescape),
    ):
        new = layer.replaced(pattern, decode) if present else None
        if new is not None and new.text:
            yield new


def search(text: str) -> tuple[set[tuple[str, int, int]], set[tuple[int, int]]]:
    """Secrets of the text and all its layers, and the ranges of layers that were left out."""
    found, room, unpacked = set(find(text)), MAX_DECODED + COPIES * len(text), MAX_DECODED
    # Decompressed data may be far longer than its place in the text, so equal data
    # is searched once: ``kinds`` has what is inside, ``places`` all ranges it has.
    kinds, places, left, partly = defaultdict(set), defaultdict(set), set(), set()
    seen, work = {(None, text, (0, len(text)))}, [(None, Layer(text))]
    while work:
        data, layer = work.pop()
        if data is not None:
            kinds[data].update(kind for kind, _, _ in find(layer.text))
        elif layer.starts is not None:
            found.update((kind, *layer.origin(start, end)) for kind, start, end in find(layer.text))
        for new in inner_layers(layer):
            within, place = data, (int(new.starts.min()), int(new.ends.max())) if data is None else None
            packed, size = new.packed, len(new.text or "")
            if packed and new.text is not None:
                if data is None:
                    places[new.text].add(place)
                    within, place = new.text, None
                new = Layer(new.text)
            key = within, new.text, place
            if key in seen:
                continue
            if new.text is None or size > (unpacked if packed else room):
                if within is None:
                    left.add(place)
                else:
                    partly.add(within)
                continue
            if packed:
                unpacked -= size
                room += COPIES * size
            else:
                room -= size
            seen.add(key)
            work.append((within, new))
    found |= {(kind, *place) for data in places for kind in kinds[data] for place in places[data]}
    return found, left.union(*(places[data] for data in partly))


def scan(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]], bool]:
    """Secrets of the plain text, those of all layers, and whether every layer was searched."""
    found, left = search(text or "")
    return ordered(find(text or "")), ordered(found), not left


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: counts per kind, spans and a digest of them.

    ``n_assign``, ``n_access``, ``n_hex`` and ``base_sha256`` cover secrets
    that stand in the plain text; ``spans`` holds ``kind:start:end`` of these
    and of all found in decoded layers, in code points of the original text.
    ``exhausted`` is false for a text with a layer that ``MAX_DECODED`` and
    ``COPIES`` left out. A null text counts as empty.
    """

    def kernel(text):
        base, found, exhausted = scan(text)
        counts = [sum(kind == k for k, _, _ in base) for kind in KINDS]
        return *counts, hashlib.sha256(spelled(base).encode()).hexdigest(), spelled(found), exhausted

    columns = {"n_assign": "long", "n_access": "long", "n_hex": "long", "base_sha256": "string", "spans": "string"}
    return map_texts(docs, id_col, text_col, lambda: kernel, columns | {"exhausted": "boolean"})


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with every secret, plain or encoded, replaced by ``mark``.

    A part that expands too far to be searched is replaced as well.
    """
    if not text:
        return text
    parts, at = [], 0
    found, left = search(text)
    for start, end in sorted({span[1:] for span in found} | left):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redacted(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The same rows and columns, with the secrets in ``text_col`` replaced by ``mark``."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, mark))

    return docs.withColumn(text_col, clean(F.col(text_col).cast("string")))
