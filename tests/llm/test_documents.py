"""The document operators against brute-force versions on small invented rows."""

import base64
import bz2
import gzip
import hashlib
import os
import re
from itertools import combinations
from urllib.parse import quote

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from revlens.llm import decontaminate, language_id, near_dedup, packing, quality, secrets, surrogates, toxicity
from revlens.llm.texts import distinct_sample, likely_in

SCHEMA = "doc_id long, text string, lang string, n_words string, kept string"


def near_copies(rng):
    """Groups of edited copies around the threshold, with odd texts between them."""
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one two", "One  TWO", "one two three", "a " * 40, "A\ta " * 20]
    for _ in range(12):
        base = list(rng.choice(vocabulary, int(rng.integers(30, 200))))
        for edits in (0, 0, 1, 2, 3, 5):
            copy = list(base)
            for at in rng.integers(0, len(copy), edits):
                copy[at] = str(rng.choice(vocabulary))
            texts.append(" ".join(copy))
    return texts


@pytest.fixture(scope="module")
def texts():
    return near_copies(np.random.default_rng(5))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def groups_by_all_pairs(texts):
    """Set size, smallest linked id and whether it stays, for each text."""

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in range(len(texts))}


def test_near_duplicates_match_all_pairs(docs, texts, tmp_path):
    got = {r["doc_id"]: r[1:] for r in near_dedup.near_duplicates(docs, str(tmp_path / "work")).collect()}
    assert got == groups_by_all_pairs(texts)


def test_all_similar_pairs_around_a_hub_are_found(spark, tmp_path):
    """Copies with some of ten common edits and one of their own; most are unlike the hub."""
    rng = np.random.default_rng(8)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(base)]
    for i in range(1, 60):
        copy = list(base)
        for at in rng.choice(10, int(rng.integers(0, 6)), replace=False):
            copy[14 * at + 5] = "edited"
        copy[int(rng.integers(0, 150))] = f"own{i}"
        texts.append(" ".join(copy))
    words = near_dedup.WordHashes()
    sets = [near_dedup.shingle_set(t, 5, words) for t in texts]

    def similar(a, b):
        both = len(np.intersect1d(sets[a], sets[b]))
        return 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both)

    unsettled = spark.createDataFrame([(0, i, i, 1) for i in range(1, 60)], "hub long, node long, part long, main long")
    known = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    found = near_dedup._possible_pairs(unsettled, known, str(tmp_path / "index"), 5, 85).collect()
    pairs = {tuple(sorted(p)) for p in found}
    wanted = {p for p in combinations(range(1, 60), 2) if similar(*p)}
    assert wanted and wanted <= pairs
    assert len(pairs) < len(list(combinations(range(1, 60), 2)))


def test_similar_sets_share_an_index_key():
    rng = np.random.default_rng(3)
    for size in (1, 2, 7, 40, 146, 900):
        for _ in range(60):
            pool = np.unique(rng.integers(0, 2**63, 2 * size + 9, dtype=np.uint64))
            one = np.sort(pool[rng.permutation(len(pool))[:size]])
            rest = np.setdiff1d(pool, one)
            kept = one[rng.random(len(one)) > rng.random() * 0.15]
            two = np.union1d(kept, rest[: int(rng.integers(0, size // 8 + 1))])
            both = len(np.intersect1d(one, two))
            if len(two) and 100 * both >= 85 * (len(one) + len(two) - both):
                keys = [near_dedup.prefix_keys(s, len(s), 85) for s in (one, two)]
                assert np.isin(keys[0][1], keys[1][0]).any() and np.isin(keys[1][1], keys[0][0]).any()


def test_near_duplicates_of_nothing_and_of_repeated_rows(spark, docs, tmp_path):
    assert near_dedup.near_duplicates(docs.limit(0), str(tmp_path / "none")).count() == 0
    twice = spark.createDataFrame([(7, "a b c d e f g"), (7, "a b c d e f g"), (None, "x")], "doc_id long, text string")
    rows = near_dedup.near_duplicates(twice, str(tmp_path / "twice")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (7, 7), (7, 7)]


def test_packing_holds_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_sequences(docs, path, capacity=64, waiting=16).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append((p.start, p.ids, p.doc_tokens))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(texts):
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(bytes(ids) for _, ids, _ in sorted(by_doc[i])) == want
        assert {total for _, _, total in by_doc[i]} == {len(want) // 4}
    for parts in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 64 and ends[-1].bit_count() == 1


@pytest.mark.parametrize("text", ["", " a", "a  b", "a\n\n b", "don't x's", "<|endoftext|> a", "é ½ x²", "a　 b", "end "])
def test_word_wise_ids_are_the_tokenizers_own(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert packing.encoder(path)(text) == np.array(ids, "<u4").tobytes()


def test_fullest_sequence_has_least_slack():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = rng.integers(1, 20, int(rng.integers(1, 8))).tolist()
        picked = packing.fullest(np.bincount(lengths, minlength=20), 24)
        assert all(picked.count(n) <= lengths.count(n) for n in picked)
        head = max(lengths)
        lengths.remove(head)
        sums = {head + sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k)}
        assert sum(picked) == max(s for s in sums if s <= 24)


def test_leaks_match_a_window_search(spark, docs, texts):
    source = texts[20].split()
    items = [(1, " ".join(source[3:17]).upper()), (10, " ".join(source[3:17])), (2, "one, two"), (3, None), (None, "w1 w2 w3"), (4, "zz")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    want = {}
    for i, text in enumerate(texts):
        hit, found, body = set(), set(), words(text)
        for item, passage in items:
            passage = words(passage)
            size = min(len(passage), 10)
            for at in range(len(passage) - size + 1) if size else ():
                for p in range(len(body) - size + 1):
                    if body[p : p + size] == passage[at : at + size]:
                        hit |= set(range(p, p + size))
                        found.add(item)
        want[i] = (len(body), len(hit), sorted(found - {None}))
    for block_words in (1_000_000, 12):
        got = decontaminate.find_leaks(docs, benchmark, block_words=block_words).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_quality_counts_match_plain_python(docs, texts, tmp_path):
    for r in quality.judge_quality(docs, str(tmp_path / "work")).collect():
        words = (texts[r.doc_id] or "").split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.kept and r.base_failed)


def test_languages_are_told_apart(spark):
    # Invented words from two letter inventories.
    rng = np.random.default_rng(1)
    rows = [
        (i, " ".join("".join(rng.choice(list(letters), 5)) for _ in range(30)), lang)
        for i, (lang, letters) in enumerate([("aa", "abcde"), ("xx", "évwxyz")] * 60)
    ]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(known.where("doc_id < 80"))
    odd = spark.createDataFrame([(900, None), (901, "12 .. 3"), (902, "щщщ ююю " * 9)], "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.identify(known.select("doc_id", "text").union(odd), model).collect()}
    assert all(got[i].lang_pred == lang and not got[i].rejected for i, _, lang in rows)
    assert [got[i].lang_pred for i in (900, 901)] == ["und", "und"] and got[902].rejected
    assert language_id.identify(odd, language_id.fit(known.limit(0))).where("not rejected").count() == 0


def test_toxicity_chain_learns_a_word_and_survives_no_labels(spark, tmp_path):
    # "grmbl" stands for an insult, made up for the test.
    rng = np.random.default_rng(2)
    rows = [
        (i, " ".join([*map(str, rng.integers(0, 50, 30)), "grmbl" if i % 5 == 0 else "hello"]), int(i % 2), int(i % 5 == 0)) for i in range(300)
    ]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, rude int, toxic int")
    chain = toxicity.fit_chain(labelled, ["rude", "toxic"], str(tmp_path / "a"))
    fresh = spark.createDataFrame([(1, "7 8 grmbl"), (2, "7 8 hello"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.toxic for r in toxicity.score_chain(fresh, chain).collect()}
    assert got[1] > 0.5 > got[2] and got[3] < 0.6
    empty = toxicity.fit_chain(labelled.limit(0), ["rude", "toxic"], str(tmp_path / "b"))
    assert {r.toxic for r in toxicity.score_chain(fresh, empty).collect()} == {0.5}


def test_secret_layers_map_to_the_original(spark):
    # Made-up credentials.
    plain = 'password = "hunter22abc"'
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    coded = {
        0: plain,
        1: f"see {base64.b64encode(plain.encode()).decode()} end",
        2: f"see {packed} end",
        3: f"see {quote(plain, safe='')} end",
        4: f"see {base64.b64encode(quote(packed, safe='').encode()).decode()} end",
        5: "see " + "".join(f"\\u{ord(c):04x}" for c in plain) + " end",
        6: "nothing: AKIA12 and token=abc",
        7: None,
    }
    docs = spark.createDataFrame(list(coded.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert got[0].spans == "assign:0:23" and got[0].n_assign == 1
    assert got[0].base_sha256 == hashlib.sha256(b"assign:0:23").hexdigest()
    for i in range(1, 6):
        kind, start, end = got[i].spans.split(",")[0].split(":")
        assert (kind, got[i].n_assign) == ("assign", 0) and 4 <= int(start) < int(end) <= len(coded[i]) - 4
    assert got[6].spans == got[7].spans == ""
    clean = {r.doc_id: r.text for r in secrets.redacted(docs).collect()}
    assert clean[6] == coded[6] and clean[7] is None and "hunter22" not in clean[0]


def test_every_copy_of_an_encoded_secret_is_found():
    # Made-up credentials.
    plain = 'password = "hunter22abc"'
    coded = base64.b64encode(plain.encode()).decode()
    packed = base64.b64encode(gzip.compress(plain.encode(), mtime=0)).decode()
    envelopes = [base64.b64encode(f"{name}: {packed} end".encode()).decode() for name in ("first", "second")]
    for one, two in ((coded, coded), (packed, packed), envelopes):
        text = f"see {one} and {two} end"
        cut = secrets.redact(text)
        assert cut.startswith("see ") and cut.endswith(" end") and cut.count("[SECRET]") == 2
        assert secrets.scan(cut)[1] == []


def test_equal_packed_data_brings_only_its_own_secrets():
    # Made-up credentials.
    harmless = base64.b64encode(gzip.compress(b"nothing to hide in here", mtime=0)).decode()
    one, two = (base64.b64encode(gzip.compress(f"{x} {harmless}".encode())).decode() for x in ("token=abcdef123", "no secret"))
    text = f"{one} {two}"
    assert {kind for kind, start, _ in secrets.scan(text)[1] if start > len(one)} == set()
    assert {kind for kind, start, _ in secrets.scan(text)[1] if start < len(one)} == {"assign"}


def test_pipeline_drops_near_copies_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(104)]
    # Each changed word spoils 5 of the 100 shingles: similarities of 90/110 and 85/115.
    two, three = (" ".join("x" if i in places else w for i, w in enumerate(words)) for places in ((20, 50), (20, 50, 80)))
    other = " ".join(words).replace("w", "u")
    rows = [(1, " ".join(words)), (2, two), (3, other), (4, three.replace("w", "u"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4}


@pytest.mark.parametrize("pack", [bytes, bz2.compress])
@pytest.mark.parametrize("width", [60, 64, 76])
def test_wrapped_base64_counts_to_its_last_digit(width, pack):
    last_lines, letters = set(), np.random.default_rng(7).integers(97, 123, 100).astype(np.uint8).tobytes().decode()
    for filler in range(60):
        # Made-up credentials behind filler text of each length.
        plain = letters[: filler + 40] + " token=hunter22"
        digits = base64.b64encode(pack(plain.encode())).decode()
        lines = [digits[i : i + width] for i in range(0, len(digits), width)]
        last_lines.add(len(lines[-1]))
        text = "see\n" + "\n".join(lines) + "\n(end)"
        (kind, start, end), *_ = secrets.scan(text)[1]
        assert kind == "assign" and end == len(text) - 6 - digits.count("=")
    assert {4, 8, 12} <= last_lines


def test_copies_of_a_long_text_leave_room_for_its_encoded_secrets(monkeypatch):
    monkeypatch.setattr(secrets, "MAX_DECODED", 2000)
    # Made-up credentials.
    coded = [base64.b64encode(f"token=hunter22{i}".encode()).decode() for i in range(2)]
    text = f"{coded[0]} a%20b &#65; " + "long text " * 500 + quote(coded[1], safe="") + " token%3Dhunter22"
    base, found, exhausted = secrets.scan(text)
    assert (base, len(found), exhausted) == ([], 3, True)


def test_data_that_expands_too_far_hides_no_other_secret(monkeypatch):
    monkeypatch.setattr(secrets, "MAX_DECODED", 2000)
    # Made-up credentials.
    bomb = base64.b64encode(gzip.compress(b"token=hunter22 " * 1000)).decode()
    coded = base64.b64encode(b"token=hunter22").decode()
    text = f"see {coded} and {bomb} and {coded} end"
    _, found, exhausted = secrets.scan(text)
    assert (len(found), exhausted) == (2, False)
    cut = secrets.redact(text)
    assert cut.count("[SECRET]") == 3 and bomb[:16] not in cut


def test_samples_hold_each_text_once(spark):
    copies = spark.range(6000).selectExpr("concat('copied ', id % 3) as text", "'en' as lang")
    single = spark.range(2000).selectExpr("concat('single ', id) as text", "if(id < 1900, 'en', 'de') as lang")
    rows = copies.union(single)
    drawn = [tuple(r) for r in distinct_sample(rows, 500, "lang").collect()]
    assert len(set(drawn)) == len(drawn)
    assert sum(lang == "de" for _, lang in drawn) == 100 and 400 < sum(lang == "en" for _, lang in drawn) < 600
    assert distinct_sample(rows, 5000).count() == 2003


def test_training_rows_of_the_toxicity_chain_are_distinct(spark, tmp_path):
    # Made-up comments; each has many copies.
    rows = spark.range(4000).selectExpr("concat('comment ', id % 40) as text", "id % 2 as toxic")
    toxicity.fit_chain(rows, ["toxic"], str(tmp_path / "chain"))
    assert spark.read.parquet(str(tmp_path / "chain/sample")).count() == 40


def test_pruned_rows_hold_all_wanted_and_few_others(spark):
    rows = spark.range(-5000, 5000).selectExpr("if(id = 7, null, id) as doc", "concat('text ', id) as text")
    wanted = spark.range(0, 5000, 5).withColumnRenamed("id", "node").union(spark.createDataFrame([(None,)], "node long"))
    found = [r["doc"] for r in likely_in(rows, "doc", wanted).collect()]
    assert set(range(0, 5000, 5)) <= set(found) and len(found) == len(set(found)) < 2000


def test_toxicity_is_found_in_texts_that_the_chain_has_not_seen(spark, tmp_path):
    # Comments and their labels are made up: two words are rude, and one of them is toxic.
    def comment(i):
        said = ["plain", "nasty", "vile"][i % 3]
        return i, f"comment {i % 997} is {said} about number {i % 13}", int(i % 3 == 0), int(i % 3 == 2)

    rows = [comment(i) for i in range(1500)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1, "a second text of a labelled document"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, kind, toxic) for i, _, kind, toxic in rows if i % 4] + [(3, None, 1)], "doc_id long, kind int, toxic int")
    drawn = toxicity.labelled_texts(docs, labels, ["kind", "toxic"], str(tmp_path / "drawn"), max_rows=400)
    assert 300 < drawn.count() < 500 and drawn.columns == ["text", "kind", "toxic"]
    chain = toxicity.fit_chain(drawn, ["kind", "toxic"], str(tmp_path / "chain"))
    unseen = docs.where("doc_id % 4 = 0")
    found = {r.doc_id for r in toxicity.score_chain(unseen, chain).collect() if r.toxic >= 0.5}
    assert found == {i for i, _, _, toxic in rows if i % 4 == 0 and toxic}


def test_leaks_do_not_depend_on_the_size_of_blocks(spark):
    passage = " ".join(f"word{i}" for i in range(14))
    rows = [(1, f"some {passage} more"), (1, "nothing of that"), (None, passage), (None, None), (2, "short item here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (8, f"other {passage}"), (9, "short item"), (None, passage)], "item_id long, text string")
    whole, cut = ([tuple(r) for r in decontaminate.find_leaks(docs, items, block_words=size).collect()] for size in (1000, 5))
    assert sorted(whole, key=str) == sorted(cut, key=str)
    assert sorted((r[0] or 0, r[2], r[3]) for r in cut) == [(0, 0, []), (0, 14, [7, 8]), (1, 0, []), (1, 14, [7, 8]), (2, 2, [9])]


def test_equal_remainders_never_pile_up():
    packer, placed = packing.Packer(1024, 4096), []
    for doc in range(40_000):
        packer.add((doc, 0, b"\x01\0\0\0" * 600, 600))
        if packer.held >= packer.waiting:
            placed += packer.drain(False)
            assert packer.held < packer.waiting
    placed += packer.drain(True)
    assert sum(len(ids) // 4 for _, _, ids, *_ in placed) == 40_000 * 600
    sizes = {}
    for _, _, ids, _, sequence, _ in placed:
        sizes[sequence] = sizes.get(sequence, 0) + len(ids) // 4
    assert all(size == 1024 or size.bit_count() == 1 for size in sizes.values())


def test_surrogates_stay_distinct_where_every_short_number_is_taken(spark, tmp_path):
    # All numbers of this invented format, so none of them is free as a surrogate.
    docs = spark.range(10_000).selectExpr("id as doc_id", "concat('Call +49 ', lpad(cast(id as string), 4, '0'), ' now') as text")
    found = surrogates.replace_personal_data(docs, "key", str(tmp_path / "surrogates")).collect()
    numbers = {r["text"].removeprefix("Call +49 ").removesuffix(" now") for r in found}
    assert len(numbers) == 10_000 and not numbers & {f"{i:04}" for i in range(10_000)}
