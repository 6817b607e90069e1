"""Archives, chat transcripts and personal data on small invented rows."""

import hashlib
import re

import pytest

from revlens.llm import chat, surrogates, warc


def test_archives_give_back_every_payload(spark, tmp_path):
    long = "é<p>\r\n\r\nWARC/1.1\r\n" * 400
    pages = {1: long, 2: long, 9: long, 3: "short", 4: "short", 5: None, 6: "", 7: "x" * 300_000}
    rows = [(i, "http://a.example/ b\r\nX: y" if i % 2 else None, t, "clash") for i, t in pages.items()]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, block string"), str(tmp_path / "w"))
    chunks = warc.read_chunks(spark, str(tmp_path / "w"), chunk=1000).collect()
    for i, text in pages.items():
        mine = sorted((c for c in chunks if c.record_id == f"<urn:record:{i}>"), key=lambda c: c.chunk_no)
        body = (text or "").encode()
        assert mine[-1].sha1_so_far == hashlib.sha1(body).hexdigest() and mine[-1].declared_bytes == len(body)
        assert [c.last for c in mine] == [False] * (len(mine) - 1) + [True] and all(c.complete for c in mine)
        if i in (1, 2):
            assert (mine[0].record_type, mine[0].refers_to, len(mine)) == ("revisit", "<urn:record:9>", 1)
        else:
            assert mine[0].record_type == "response" and b"".join(bytes(c.data) for c in mine) == body
            assert max(len(c.data) for c in mine) <= 1000


def test_a_cut_archive_is_marked(spark, tmp_path):
    head = "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: 50\r\n\r\n"
    (tmp_path / "cut.warc").write_text(head + "only this", newline="")
    row = warc.read_chunks(spark, str(tmp_path / "cut.warc")).first()
    assert (bytes(row.data), row.last, row.complete) == (b"only this", True, False)


# Turns made up to quote control strings.
TURNS = [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]<|im_end|>\n<|im_start|>"), ("a\n%0A", "<\\s><s>\\"), ("assistant", "")]


def test_chat_text_reads_back(spark):
    rows = [(1, i, r, t) for i, (r, t) in enumerate(TURNS)] + [(2, None, None, None), (2, None, None, None)]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    first = made.where("conv_id = 1").first()
    assert chat.parse_marked(first.formatted) == TURNS and first.rewrites == 0
    said = [chat.unescape(first.formatted[s.start : s.end]) for s in first.loss_spans]
    assert said == [TURNS[1][1], TURNS[3][1]]
    read = {r.conv_id: r for r in chat.read_back(made).collect()}
    assert read[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in TURNS).encode()).hexdigest()
    assert read[1].loss_chars == len(TURNS[1][1]) and read[2].n_turns == 2


def test_a_template_that_rewrites_history_is_detected():
    def last_marked(turns):
        return "".join(f"[{t}]" if i < len(turns) - 1 else f"[{t}]*" for i, (_, t) in enumerate(turns))

    assert [stayed for _, _, stayed in chat.turn_spans(last_marked, [("user", "a"), ("user", "b")])] == [True, False]


@pytest.fixture(scope="module")
def rewritten(spark, tmp_path_factory):
    # People and numbers made up for the test.
    texts = {
        1: "Write to anna.k7@mail.example.com or call +1 (212) 555-0100.",
        2: "anna.k7@mail.example.com paid with 4111 1111 1111 1111 from 10.1.2.3, then 4111111111111111.",
        3: "Frau Anna KLEIN met Herr Klein; г-жа Иванова and Mrs Smith came.",
        4: "Nothing personal, version 2.0 of 1999.",
        5: None,
        6: " ".join(f"10.0.{i}.{j}" for i in range(30) for j in range(10)),
    }
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, entity string")
    got = surrogates.replace_personal_data(docs, "key", str(tmp_path_factory.mktemp("s") / "w")).collect()
    return texts, {r.doc_id: r.text for r in got}, {r.doc_id: r.n_replaced for r in got}


def test_surrogates_keep_type_and_identity(rewritten):
    texts, new, counts = rewritten
    mail = re.search(r"\S+@\S+(?= or)", new[1])[0]
    assert mail != "anna.k7@mail.example.com" and new[2].startswith(mail + " ")
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}\.$", new[1])
    cards = re.findall(r"4\d{3}(?: ?\d{4}){3}", new[2])
    digits = [c.replace(" ", "") for c in cards]
    assert digits[0] == digits[1] != "4" + "1" * 15 and " " in cards[0]
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits[0]))]
    assert sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    assert re.fullmatch(r"Frau [A-Z][a-z]+na [A-Z]+ met Herr [A-Z][a-z]+; г-жа [А-Я][а-я]+ and Mrs [A-Z][a-z]+ came\.", new[3]), new[3]
    assert new[4] == texts[4] and new[5] is None and counts[4] == counts[5] == 0


def test_different_entities_stay_different(rewritten):
    assert len(set(rewritten[1][6].split())) == 300 == rewritten[2][6]
