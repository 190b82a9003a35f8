"""Learned models by held-out accuracy; archives by a round trip; page text on made-up pages."""

import gzip
import hashlib
import http.client
import io
import os

from pricestar.llm import html_text, language_id, pieces, quality_model, warc
from pricestar.session import scratch_path
from pricestar.sources.tables import read_table


def test_languages_of_held_out_documents(spark, data_root):
    documents = read_table(spark, os.path.join(data_root, "sf0.01"), "documents")
    rows = language_id.identify(documents, pieces.read_vocabulary()).where("held_out").join(documents.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 0


def test_texts_without_letters_have_no_language(spark):
    documents = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "12 !", "en"), (5, "the cat", "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(documents, pieces.read_vocabulary()).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 5: "en"}


def test_a_word_of_unknown_letters_does_not_decide_the_language(spark):
    """Made-up texts: bold letters are known to the vocabulary as bytes only."""
    texts = [("de", "der Hund und die Katze schlafen in dem alten Haus"), ("en", "the dog and the cat are asleep in the old house")]
    vocabulary = pieces.read_vocabulary()
    model = language_id.train(spark.createDataFrame(texts * 2000, "lang string, text string"), vocabulary)
    bold = "".join(chr(0x1D41A + k % 26) for k in range(400))
    documents = spark.createDataFrame([(1, f"{texts[1][1]} {bold[:15]} " * 3), (2, f"{texts[1][1]} {bold}"), (3, texts[1][1])], "doc_id long, text string")
    found = language_id.predict(documents, model, vocabulary).collect()
    assert [r.lang_pred for r in found] == ["en"] * 3 and all(0.5 < r.score <= 1 for r in found)


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = read_table(spark, folder, "labels")
    rows = quality_model.assess(read_table(spark, folder, "documents"), labels).where("held_out").join(labels, "doc_id").collect()
    for quality in (0, 1):
        own = [r.predicted == quality for r in rows if r.quality == quality]
        assert sum(own) >= 0.85 * len(own) > 0


def test_archive_round_trip(spark):
    large = "<p>é</p>" * 200
    pages = [(1, "http://a/ b", large), (2, None, large), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (9, "u", large), (7, "u", "x" * 3_000_000)]
    folder = scratch_path(spark, "archive")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    index = warc.write(frame, folder)
    read = {r.page_id: r.payload for r in warc.read(index, folder).collect()}
    assert {i: None if p is None else bytes(p).decode() for i, p in read.items()} == {i: None if i in (1, 2) else h or "" for i, _, h in pages}
    got = {tuple(r) for r in warc.archive_report(frame, folder).collect()}
    kind = lambda i: ("revisit", 9) if i in (1, 2) else ("response", None)
    assert got == {(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), *kind(i)) for i, _, h in pages}


def test_records_are_http_responses():
    page = {"page_id": 1, "url": "http://a/b", "html": "<p>\r\n\r\né", "record_type": "response", "payload_digest": "0", "refers_to": None}
    block = gzip.decompress(warc.record(page, "2024-01-01T00:00:00Z")).partition(b"\r\n\r\n")[2]
    response = http.client.HTTPResponse(type("Made", (), {"makefile": lambda *_: io.BytesIO(block)})())
    response.begin()
    assert (response.status, response.read().decode()) == (200, page["html"])
    fields, payload = warc.parse_record(warc.record(page, "2024-01-01T00:00:00Z"))
    assert (fields["Content-Type"], payload.decode()) == ("application/http; msgtype=response", page["html"])


def test_near_ranges_are_read_together():
    records = [(0, 10), (10, 5), (warc.GAP_BYTES + 16, 4), (warc.GAP_BYTES + 20, warc.JOINED_BYTES)]
    assert [members for _, _, members in warc.joined_ranges(records)] == [[0, 1], [2], [3]]


def test_article_text():
    page = """<!doctype html><title>T</title><script>var a = "</p>";</script><header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav>
    <article><h1>Head&nbsp;line</h1><p>First <b>bo</b>ld &amp; long paragraph.<p>Of.</p><div class="ad-box">Buy</div><aside>More</aside><p>Last
    one.</p><section class="comments"><p>I disagree</p></section></article><form>Name <input></form><footer>&copy; x</footer>"""
    assert html_text.main_text(page) == "Head line First bold & long paragraph. Of. Last one."
    plain = '<div id="menu"><a>Home</a> <a>News</a></div><div><p>A text of some length in a page without semantic tags.</p></div><div class="cookie-notice">We use cookies</div>'
    assert html_text.main_text(plain) == "A text of some length in a page without semantic tags."
    assert [html_text.main_text(p) for p in (None, "", "<p>", "<script>x")] == [""] * 4


LONG = "A paragraph of the article with many words. " * 8
LINKS = "<ul>" + '<li><a href="/a">More</a></li>' * 4 + "</ul>"


def test_an_article_element_alone_does_not_select_the_text():
    for rest in ('<div class="sidebar"><article><h3>Teaser</h3><p>Read on</p></article></div>', "<article><h3>Teaser</h3><p>Read on</p></article>", "<!-- <article> -->", "<script>'<main>'</script>"):
        assert html_text.main_text(f"<div><p>{LONG}</p></div>{rest}") == LONG.strip()
    parts = f"<article id=1><p>Opening.</p>{'<div class=ad>Buy</div>' * 4}<p>{LONG}</p></article>{LINKS}<article id=2>Another.</article>"
    assert html_text.main_text(f"<div>Slogan</div>{parts}") == f"Opening. {LONG}Another."


def test_classes_of_the_layout_do_not_exclude_the_text():
    for names in ("site has-sidebar", "no-sidebar", "layout header-fixed", "page without_footer"):
        assert html_text.main_text(f'<div class="{names}"><div class="text"><p>{LONG}</p></div></div>') == LONG.strip()
    for names in ("left-sidebar", "cookie-notice", "sidebar has-menu", "header-fixed", "header header-fixed", "ad-slot"):
        assert html_text.main_text(f'<div class="text"><p>{LONG}</p></div><div class="{names}"><p>{LONG}</p></div>') == LONG.strip()


def test_parts_of_an_article_stay_together():
    advert = '<div class="ad"><p>Buy</p><p>this</p><p>now</p></div>'
    for start, end in (("<p>", "</p>"), ("<section><p>", "</p></section>"), ('<div class="part">', "</div>")):
        page = f'<div class="text">{start}Opening.{end}{LINKS}{start}{LONG}{end}{advert}{start}Closing.{end}</div>'
        assert html_text.main_text(page) == f"Opening. {LONG}Closing."
    assert html_text.main_text(f'<div class="slogan">Cheap and good</div>{LINKS}<div class="text"><p>{LONG}</p></div>') == LONG.strip()
