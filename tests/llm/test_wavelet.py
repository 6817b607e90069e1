import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from revlens.llm import wavelet


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 5, 63, 64, 49_407, 2**31]), max_size=300))
def test_access_count_and_find_equal_a_plain_array(ids):
    ids = np.array(ids, np.uint32)
    matrix = wavelet.open_shard(wavelet.shard_bytes(wavelet.pa.array([1]), np.array([len(ids)]), ids))[1]
    assert matrix.ids().tolist() == ids.tolist()
    places = np.arange(len(ids))[::-2]
    assert matrix.access(places).tolist() == ids[places].tolist()
    for token in (0, 1, 3, 64, 49_407, 2**31):
        assert matrix.find(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, len(ids) // 3) == (ids[len(ids) // 3 :] == token).sum()


def test_words_have_the_ids_of_the_tokenizer(tokenizer_path):
    tokenizer, encode = Tokenizer.from_file(tokenizer_path), wavelet.encoder(tokenizer_path)
    texts = ["It's DON'T  stop... Really?!", "a\tb\r\n c", "ΑΣ. İstanbul é ́x", "x<|endoftext|>y <|startoftext|>", "12ab _c_ 漢字。", "", " \n", "a.b, c.d!"]
    for text in [*texts, " ".join(texts)]:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("shard_tokens", [2**23, 7])
def test_documents_come_back_in_order(spark, tmp_path, tokenizer_path, shard_tokens):
    rows = [(9, "the last one", "x"), (None, "first", "x"), (3, None, "x"), (4, "", "x"), (5, "same text", "x"), (5, "same text", "x"), (-2, "word " * 500, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    shards = wavelet.write_token_shards(docs, tokenizer_path, str(tmp_path), shard_tokens=shard_tokens)
    found = sorted(wavelet.read_documents(shards).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, -2, 3, 4, 5, 5, 9]
    tokenizer, start = Tokenizer.from_file(tokenizer_path), 0
    texts = ["first", "word " * 500, "", "", "same text", "same text", "the last one"]
    for row, text in zip(found, texts):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    word = tokenizer.encode("same", add_special_tokens=False).ids[0]
    assert [tuple(r) for r in wavelet.find_token(shards, word).collect()] == [(5, 0), (5, 0)]


def test_no_document_gives_no_file(spark, tmp_path, tokenizer_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    shards = wavelet.write_token_shards(docs, tokenizer_path, str(tmp_path))
    assert shards.count() == 0 and wavelet.read_documents(shards).count() == 0
