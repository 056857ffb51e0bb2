"""Web archives by round trip, and the main text of made-up pages."""

import base64
import hashlib

import pytest

from ordermart.llm import html_text, warc
from ordermart.llm.queries import archived_pages, table

PAGES = {
    1: ("http://a.example/1", "<p>same</p>" * 50), 2: ("http://a.example/2\r\nX: y", "<p>same</p>" * 50), 3: (None, None),
    4: ("http://a.example/4", ""), 5: ("http://a.example/5", "é\r\n\r\nContent-Length: 9\r\n" * 3), 6: ("u", "x" * 3_000_000),
}


def pages(spark, rows):
    return spark.createDataFrame([(k, *v, "r") for k, v in rows.items()], "page_id long, url string, html string, records string")


@pytest.mark.parametrize("least", [0, 1])
def test_archives_round_trip(spark, scratch, least):
    archives = warc.write_archives(pages(spark, PAGES), scratch, min_revisit_bytes=least)
    found = {int(r.record_id): r for r in warc.read_archives(archives).collect()}
    assert set(found) == set(PAGES)
    stored = {1: 2} | ({3: 4} if least == 0 else {})
    for key, (_, html) in PAGES.items():
        payload, row = (html or "").encode(), found[key]
        assert row.problem is None and row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.refers_to == (str(stored[key]) if key in stored else None)
        assert (row.record_type, row.payload) == (("revisit", None) if key in stored else ("response", payload))


def test_archives_of_many_pages_have_a_dictionary_and_stay_small(spark, scratch, monkeypatch):
    rows = {k: (f"http://a.example/{k}", f"<html><body><p>page {k} of many alike</p>{k * 7919}</body></html>") for k in range(2000)}
    archives = warc.write_archives(pages(spark, rows), scratch).collect()
    assert sum(a.records for a in archives) == 2000
    with open(archives[0].path.removeprefix("file:"), "rb") as archive:
        assert int.from_bytes(archive.read(4), "little") == warc.DICTIONARY_FRAME


def test_every_row_is_archived_once_whatever_its_key(spark, scratch):
    rows = [("a b", "x"), ("a b", "x"), ("é>\r\n", "x"), (None, "x"), (None, "y"), (None, "y"), ("a", "z")]
    made_up = spark.createDataFrame([(k, None, h) for k, h in rows], "page_id string, url string, html string")
    found = warc.read_archives(warc.write_archives(made_up, scratch)).collect()
    assert all(r.problem is None for r in found)
    assert sorted(((r.record_id or "", r.record_type, r.refers_to) for r in found), key=str) == sorted([
        ("a b", "revisit", "é>\r\n"), ("a b", "revisit", "é>\r\n"), ("é>\r\n", "response", None), ("", "revisit", "é>\r\n"),
        ("", "response", None), ("", "revisit", None), ("a", "response", None),
    ], key=str)


def test_pages_of_a_folder_are_archived(spark, small_dir):
    html = {r.page_id: (r.html or "").encode() for r in table(spark, small_dir, "pages").collect()}
    last = {payload: key for key, payload in sorted(html.items())}
    found = {r.page_id: r for r in archived_pages(spark, small_dir).collect()}
    assert set(found) == set(html)
    for key, payload in html.items():
        kind, refers_to = ("response", None) if last[payload] == key else ("revisit", last[payload])
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[key][:5] == (key, len(payload), digest, kind, refers_to)


def test_no_pages_write_no_archive(spark, scratch):
    assert warc.write_archives(pages(spark, {}), scratch).collect() == []


def test_broken_archives_and_records_are_reported(spark, scratch):
    path = warc.write_archives(pages(spark, {1: PAGES[1]}), scratch).first().path
    with open(path, "rb") as archive:
        data = archive.read()
    with open(f"{scratch}/cut.warc.zst", "wb") as archive:  # deliberately cut short for the test
        archive.write(data[:-20])
    rows = warc.read_archives(spark.createDataFrame([(f"{scratch}/cut.warc.zst",)], "path string")).collect()
    assert [r.record_id for r in rows] == [None] and rows[0].problem
    record = warc._record(1, "u", b"abc", "2020-01-01T00:00:00Z")
    assert warc.parse_record(record)["problem"] is None
    assert "length" in warc.parse_record(record.replace(b"abc", b"abcd"))["problem"]
    assert "payload" in warc.parse_record(record.replace(b"abc", b"abd"))["problem"]
    assert "WARC" in warc.parse_record(b"junk")["problem"]


ARTICLE = "".join(f"<p>Paragraph {i} of the article has a good number of words &amp; says something.</p>" for i in range(5))
TEXT = [f"Paragraph {i} of the article has a good number of words & says something." for i in range(5)]

WRAPPERS = ["layout has-sidebar", "no-sidebar", "content-with-sidebar", "with-comments", "sidebar layout"]
PARTS = {
    "ul": "<ul>" + ARTICLE.replace("<p>", "<li>").replace("</p>", "</li>") + "</ul>",
    "blockquote": f"<blockquote>{ARTICLE}</blockquote>",
    "table": "<table>" + ARTICLE.replace("<p>", "<tr><td>").replace("</p>", "</td></tr>") + "</table>",
}


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (None, []), ("", []), ("<nav>menu</nav>", []), ("plain &lt; text", ["plain < text"]),
        (f"<title>T</title><nav><a>x</a></nav><article><h1>Head</h1>{ARTICLE}<p>End.</article><footer>f</footer>", ["Head", *TEXT, "End."]),
        (f"<div class='menu'><a>x</a></div><div id=a>{ARTICLE}</div><div class=comments><p>I disagree with this article a lot.</div>", TEXT),
        (f"<header>H</header><main>{ARTICLE}<form>f<input></form><aside>a</aside></main><script>'<p>no'</script>", TEXT),
        *[(f"<nav>n</nav><div class='{name}'><article>{ARTICLE}</article><div class=sidebar>s</div></div>", TEXT) for name in WRAPPERS],
        *[(f"<nav>n</nav><div class='{name}'>{ARTICLE}<div class=sidebar>s</div></div>", TEXT) for name in WRAPPERS],
        *[(f"<ul class=menu><li>m</ul><div><h1>Head</h1><p>Lead.</p>{PARTS[tag]}<p>End.</p></div><p>f", ["Head", "Lead.", *TEXT, "End."]) for tag in PARTS],
        (f"<div>{ARTICLE}<ul>{'<li>A point of the list that is about as long as a paragraph is.' * 40}</ul><p>End.</div>", [*TEXT, *["A point of the list that is about as long as a paragraph is."] * 40, "End."]),
        (f"<main><article>{ARTICLE}</article><div class=comments><article><p>{'A long comment. ' * 50}</article></div></main>", TEXT),
        (f"<table><tr><td><a>x</a><td>{ARTICLE}</table>", TEXT),
        (f"<nav>n</nav><![foo[x]]><![CDATA[y]]><div>{ARTICLE}</div><![if", TEXT),
        (f"<body><form action=x><nav>n</nav><article>{ARTICLE}</article><form class=s>Search</form></form>", TEXT),
        (f"<form><div class=menu>m</div><div>{ARTICLE}</div><select><option>o</select></form>", TEXT),
        (f"{'<div>' * 50_000}{ARTICLE}", TEXT),
        ("<article><p><b>One.<br><p>Two\n\t words<br>more</article>", ["One.", "Two words more"]),
    ],
)
def test_article_blocks(html, expected):
    assert html_text.article_blocks(html) == expected


def test_extract_text_keeps_named_columns(spark):
    rows = {1: ("u", f"<article>{ARTICLE}</article>"), 2: (None, None)}
    found = html_text.extract_text(pages(spark, rows), carry=["url"]).collect()
    assert [tuple(r) for r in found] == [(1, "u", "\n\n".join(TEXT)), (2, None, "")]
