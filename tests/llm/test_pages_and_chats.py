"""Web archives and conversations on small made-up rows."""

import base64
import gzip
import hashlib

from inspectlake.llm import quotes, warc

PAGES = [(3, "http://a/ b", "<p>é</p>", 1), (1, None, "<p>é</p>", 1), (2, "http://c", None, 1), (7, "http://d", "", 1), (9, "http://e", "x" * 70_000, 1)]


def test_archives_round_trip(spark, tmp_path):
    warc.register(spark)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, first long")
    warc.write_archives(pages, str(tmp_path / "w"))
    archives = spark.read.format("warc").load(str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.page_records(archives).collect()}
    bodies = {p: (html or "").encode() for p, _, html, _ in PAGES}
    firsts = {3: 1, 7: 2}
    for page, body in bodies.items():
        assert got[page].payload_bytes == len(body)
        assert got[page].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert got[page].refers_to == firsts.get(page)
        assert got[page].record_type == ("revisit" if page in firsts else "response")
    wanted = archives.where("record_type = 'revisit' AND record_id LIKE 'urn:page:3%'")
    assert [r.record_id for r in wanted.collect()] == ["urn:page:3"]
    payloads = {r.record_id: bytes(r.payload) for r in archives.where("record_type = 'response'").collect()}
    assert payloads["urn:page:9"] == bodies[9]


def test_archives_by_other_writers(spark, tmp_path):
    warc.register(spark)
    records = b"".join(warc.format_record(i, "u", b"body\r\n\r\nend", None) for i in range(3))
    (tmp_path / "plain.warc").write_bytes(records)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(records))
    rows = spark.read.format("warc").load(str(tmp_path)).collect()
    assert len(rows) == 6 and {bytes(r.payload) for r in rows} == {b"body\r\n\r\nend"}
    skipped = spark.read.format("warc").option("payload", "skip").load(str(tmp_path)).collect()
    assert len(skipped) == 6 and all(r.payload is None for r in skipped)


def test_empty_archive(spark, tmp_path):
    warc.register(spark)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "none"))
    assert spark.read.format("warc").load(str(tmp_path / "none")).collect() == []


# These chat turns are made up for the test.
CHATS = [
    (1, 0, "user", "Hello there.\n\nCan you  help?"),
    (1, 1, "assistant", "> Can you help?\nYes."),
    (1, 2, "user", "Something else"),
    (1, 3, "user", "> > Can you help?\n> Yes.\n\nGreat"),
    (1, 4, "assistant", "> never said\nok"),
    (1, 4, "assistant", "> never said\nok"),
    (2, None, None, None),
]


def test_conversations_follow_quotes(spark):
    chats = spark.createDataFrame([(*c, "x") for c in CHATS], "conv_id long, turn int, role string, text string, path string")
    got = {(r.conv_id, r.part): r.messages for r in quotes.build_conversations(chats).collect()}
    assert [(m.turn, m.reply_to, m.content) for m in got[1, 0]] == [
        (0, None, "Hello there.\n\nCan you  help?"),
        (1, 0, "Yes."),
        (3, 1, "Great"),
        (2, None, "Something else"),
        (4, None, "ok"),
    ]
    assert [(m.turn, m.role, m.content) for m in got[2, 0]] == [(None, None, "")]
    parts = quotes.build_conversations(chats, per_row=2).where("conv_id = 1").collect()
    assert sorted(len(r.messages) for r in parts) == [1, 2, 2]
    assert quotes.build_conversations(chats.limit(0)).collect() == []


def test_quotes_of_a_phrase_said_often(spark, monkeypatch):
    """Each quote answers the newest message before it that said the phrase, also across blocks of turns."""
    monkeypatch.setattr(quotes, "BLOCK_BITS", 2)
    # These chat turns are made up for the test.
    said = [turn for turn in range(40) if turn % 7 == 3 or turn in (0, 1)]
    rows = [(1, turn, "user", "yes" if turn in said else f"> Yes\nanswer {turn}") for turn in range(40)]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    (row,) = quotes.build_conversations(chats).collect()
    assert {m.turn: m.reply_to for m in row.messages} == {
        turn: None if turn in said else max(s for s in said if s < turn) for turn in range(40)
    }


def test_quotes_of_some_lines(spark):
    """An excerpt answers the newest message with most of its lines, not one that shares a single line or a deeper quote."""
    # These chat turns are made up for the test.
    said = [
        ("a1\na2\na3\na4", None),
        ("p1\n\np2\n\np3", None),
        ("> a2\n> a3\nyes", 0),
        ("> p1\n>\n> P2\nno", 1),
        ("a3\nother", None),
        ("> a2\n> a3\n> changed\nb1\nb2\nb3", 0),
        ("a2\nmore", None),
        ("> a2\n> a3\nfound though each line was said again", 0),
        ("> > a2\n> b1\n> b2\nfine", 5),
        ("> p1 p2\n> p3\nnot as it was written", 1),
        ("one long line", None),
        ("> one long\n> line\nbroken anew", 10),
    ]
    rows = [(1, turn, "user", text) for turn, (text, _) in enumerate(said)]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    (row,) = quotes.build_conversations(chats).collect()
    assert {m.turn: m.reply_to for m in row.messages} == {turn: to for turn, (_, to) in enumerate(said)}


def test_long_chain_of_replies_stays_together(spark):
    # These chat turns are made up for the test.
    rows = [(1, turn, "user", f"> say {turn - 2}\nsay {turn}") for turn in range(30)]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    (row,) = quotes.build_conversations(chats).collect()
    assert [m.turn for m in row.messages] == [*range(0, 30, 2), *range(1, 30, 2)]
