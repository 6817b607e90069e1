"""Terms of whole Arrow batches of documents, for training.

Fitting a model lists every uni- and n-gram of every document. Here each step
handles all documents of a batch at once on numbers that stand for terms; a
term's text is made once per batch, however often it occurs. The terms are
those of ``text.tokens`` and ``text.ngram_terms``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once, so that memory does not grow with the documents' lengths.
SLICE_BYTES = 4 * 2**20
# Every byte that is no letter a-z becomes a space; so does each byte of a character outside ASCII.
_LETTERS = np.full(256, ord(" "), np.uint8)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)


def slices(batch: pa.RecordBatch, text_col: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``SLICE_BYTES`` of text, each of one document at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(lengths) // SLICE_BYTES
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The document number of each token, and the tokens."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    letters = _LETTERS[np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]]
    spaced = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(letters)])
    words = pc.split_pattern(spaced, " ")
    doc, word = pc.list_parent_indices(words), pc.list_flatten(words)
    long_enough = pc.greater_equal(pc.binary_length(word), 2)
    return doc.filter(long_enough).to_numpy().astype(np.int64), word.filter(long_enough)


def document_terms(texts: pa.Array, ngram_max: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """For n = 1..ngram_max: the document and the term number of each n-gram, and the terms so numbered."""
    doc, tokens = _tokens(texts)
    encoded = tokens.dictionary_encode()
    token, names = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
    gram, grams, base = token, names, max(1, len(names))
    yield doc, gram, grams
    for n in range(2, int(ngram_max) + 1):
        # An n-gram is the (n-1)-gram at its place and the token after that, of the same document.
        places = max(0, len(doc) - n + 1)
        within = doc[:places] == doc[n - 1 :]
        pair = gram[:places] * base + token[n - 1 :]
        # Places that reach into the next document keep a number, so that places stay aligned, but no n-gram.
        encoded = pa.array(np.where(within, pair, -1)).dictionary_encode()
        pairs = encoded.dictionary.to_numpy()
        first, last = np.maximum(pairs // base, 0), pairs % base
        grams = pc.binary_join_element_wise(grams.take(pa.array(first)), names.take(pa.array(last)), " ")
        gram = encoded.indices.to_numpy().astype(np.int64)
        yield doc[:places][within], gram[within], grams


def term_frequencies(texts: pa.Array, ngram_max: int) -> Iterator[pa.RecordBatch]:
    """``(term, cf, df)``: how often each term occurs in these documents, and in how many of them."""
    for doc, gram, grams in document_terms(texts, ngram_max):
        size = max(1, len(grams))
        cf = np.bincount(gram, minlength=len(grams))
        df = np.bincount(np.unique(doc * size + gram) % size, minlength=len(grams))
        found = pa.RecordBatch.from_arrays([grams, pa.array(cf, pa.int64()), pa.array(df, pa.int64())], ["term", "cf", "df"])
        yield found.filter(pa.array(cf > 0))


def tfidf_arrays(texts: pa.Array, ngram_max: int, vocab: pa.Table) -> tuple[pa.Array, pa.Array]:
    """Each document's term ids in rising order, and their sublinear, L2-normalised TF-IDF values.

    ``vocab`` has ``(term, term_id, idf)`` in the order of ``term_id``.
    """
    known_terms, size = vocab["term"].cast(pa.string()).combine_chunks(), max(1, vocab.num_rows)
    found = []
    for doc, gram, grams in document_terms(texts, ngram_max):
        place = pc.fill_null(pc.index_in(grams, value_set=known_terms), -1).to_numpy().astype(np.int64)[gram]
        found.append((doc * size + place)[place >= 0])
    entry, tf = np.unique(np.concatenate(found), return_counts=True)
    doc, place = entry // size, entry % size
    raw = (1.0 + np.log(tf)) * vocab["idf"].to_numpy()[place]
    norm = np.sqrt(np.bincount(doc, raw * raw, minlength=len(texts)))
    ends = np.cumsum(np.bincount(doc, minlength=len(texts)))
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    ids = pa.array(vocab["term_id"].to_numpy()[place], pa.int32())
    return pa.ListArray.from_arrays(offsets, ids), pa.ListArray.from_arrays(offsets, pa.array(raw / norm[doc]))
