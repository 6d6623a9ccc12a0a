"""Operators on web pages and running totals, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest

from schoolyard.llm import components, html_text, token_rollup, url_reputation, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class=home>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>{open}<h1>Title {n}</h1>
<p>First &amp; <b>bold</b>   text {n}<p>Second&nbsp;line<br>goes on</p><div class="comments"><p>Nice!</p></div>{close}
<aside>More</aside><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("container", ["<article>|</article>", '<div id="content">|</div>'])
def test_main_text_without_furniture(spark, container):
    start, end = container.split("|")
    rows = [(n, f"http://h{n % 2}.example.org/{n}", PAGE.format(n=n, open=start, close=end)) for n in range(8)]
    rows += [(8, None, None), (9, "http://h1.example.org/x", ""), (10, "http://other.example.org/", "just text <b>here")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    expected = {n: f"Title {n}\nFirst & bold text {n}\nSecond line goes on" for n in range(8)}
    assert got == expected | {8: "", 9: "", 10: "just text here"}


def test_main_text_keeps_all_parts_of_the_article(spark):
    # Pages made up for the test: lists, tables and sections stand on some of them only.
    parts = [("<ul><li>Salt {n}</ul>", "Salt {n}"), ("<table><tr><td>Row {n}</table>", "Row {n}"), ("<div><p>Inner {n}</div>", "Inner {n}"), ("", "")]
    page = '<body><div id=top>Welcome to our site</div><div id="content">{}</div><div id=legal>All rights reserved</div></body>'
    rows, expected = [], {}
    for n in range(24):
        part, text = (x.format(n=n) for x in parts[n % 4])
        rows.append((n, "http://direct.example.org/", page.format(f"<p>Before {n}{part}<p>After {n}")))
        expected[n] = "\n".join(x for x in (f"Before {n}", text, f"After {n}") if x)
        # No text stands directly in the article's container.
        for at, name in ((100, "div"), (200, "article")):
            inner = f"<{name}><section class=a><p>The first part tells of house {n}</section><section class=b><p>Two {n}</section>{part}</{name}>"
            rows.append((at + n, f"http://{name}.example.org/", page.format(inner)))
            expected[at + n] = "\n".join(x for x in (f"The first part tells of house {n}", f"Two {n}", text) if x)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(pages).collect()} == expected


@pytest.mark.parametrize("page", [
    '<body class="home has-sidebar"><div id=content>{}</div></body>', '<body><article class="post no-comments">{}</article></body>',
    '<body><div class="content with-sidebar">{}</div></body>', '<body><form id=page><div class="widget"><main>{}</main></div></form></body>'])
def test_names_of_furniture_on_the_article_itself(spark, page):
    # Pages made up for the test; every third has more comments than article.
    rows = [(n, "http://a.example.org/", page.format(
        f"<p>The house by the sea has {n} rooms<div class=sidebar>More {n}</div><div class=comments>{'Nice! ' * (30 if n % 3 == 0 else 1)}</div>"))
        for n in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(pages).collect()} == {
        n: f"The house by the sea has {n} rooms" for n in range(12)}
    assert html_text.main_text(page.format("<p>Alone on its host<div class=sidebar>More</div>")) == "Alone on its host"


@pytest.mark.parametrize("furniture", [
    '<p class="ad">Buy now', '<p class="cookie-notice">We use cookies</p>', '<span class="ad">Buy <span>it</span> now</span>',
    '<p class="ad"><b>Buy now', '<p><span class="ad">Buy now</p>', '<table><tr class="ad"><td>Buy<td>now</table>',
    '<ul><li class="promo">Offer<ul><li>Now</li></ul></li></ul>', '<section id="respond">Write to us</section>', '<div id="disqus_thread">Nice!</div>',
    '<div id="mainNav">Home</div>', '<div id="siteFooter">Imprint</div>', "<div>" * 70 + '<div class="comments">Nice!' + "</div>" * 71])
def test_furniture_within_the_article(furniture):
    # Pages made up for the test, each alone on its host.
    page = f"<body><article><h1 class=header>Title</h1><p>The first part is long enough{furniture}<p>And <b>more</b><br>of it</article></body>"
    assert html_text.main_text(page) == "Title\nThe first part is long enough\nAnd more of it"


def test_template_text_within_the_article(spark):
    # Pages made up for the test. The second host repeats one page, whose text must stay.
    page = "<body><article><p>House {n} stands by the sea and has many rooms<div class=follow>Follow us on all channels</div><p>End {n}</article></body>"
    rows = [(n, "http://a.example.org/", page.format(n=n)) for n in range(6)]
    rows += [(10 + n, "http://b.example.org/", "<article><div class=x>Same text</div><div class=y>And more</div></article>") for n in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got == {n: f"House {n} stands by the sea and has many rooms\nEnd {n}" for n in range(6)} | {
        10 + n: "Same text\nAnd more" for n in range(6)}


def test_deep_and_broken_markup_is_read():
    assert html_text.main_text("<div>" * 3000 + "x", []) == "x"
    assert html_text.main_text("<a '" * 3000 + "<p>y", []).endswith("y")
    assert html_text.main_text("a<script>b", []) == "a"
    assert html_text.main_text("<p>soft\nwrap <b>x</b>\n<i>y</i>&#10;z<p>\nnext", []) == "soft wrap x y z\nnext"


def test_url_parts_and_rules(spark):
    rules = (url_reputation.UrlRule("block", "net"), url_reputation.UrlRule("allow", "a.net", "/en/"))
    rows = [(1, "HTTP://X.A.Net/en/p?q#f"), (2, "http://a.net/de"), (3, "http://ba.net/en/"), (4, "http://a.net"), (5, None),
            (6, "no address"), (7, "x://Ä.org?x=://y/")]
    judged = url_reputation.judge(spark.createDataFrame(rows, "page_id long, url string"),
                                  spark.createDataFrame([], "page_id long, bad int"), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged} == {
        1: ("x.a.net", "/en/p", "a.net/en/", "allow"), 2: ("a.net", "/de", "net/", "block"),
        3: ("ba.net", "/en/", "net/", "block"), 4: ("a.net", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("Ä.org", "", None, "allow")}


def test_reputation_shrinks_towards_the_domain(spark):
    # Hosts 0-2 of bad.com are always bad; host 3 has no labels. Hosts of good.com are never bad.
    pages = [(i, f"http://h{i % 4}.bad.com/") for i in range(40)] + [(i, f"http://h{i % 4}.good.com/") for i in range(40, 80)]
    labels = [(i, int(i < 40)) for i in range(80) if i % 4 != 3] + [(500, 1), (1, None)]
    found = {r.host: r for r in url_reputation.host_reputation(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "page_id long, bad int")).collect()}
    assert found["h0.bad.com"].bound > 0.5 > found["h0.good.com"].share
    assert found["h3.bad.com"].n == 0 and found["h3.bad.com"].share > found["h3.good.com"].share
    assert found["h3.bad.com"].bound < found["h0.bad.com"].bound


ARCHIVED = [(5, "http://a b/ü", "x" * 100), (3, None, "x" * 100), (9, "u", "x" * 99), (10, "u", "x" * 99), (11, "u", None),
            (7, "v\r\nWARC-Type: fake", "x" * 100), (12, "w", "å\r\n\r\nWARC/1.1\r\n"), (-4, "n", "x" * 100)]


def test_archives_round_trip_and_are_deterministic(spark, tmp_path):
    pages = spark.createDataFrame(ARCHIVED, "page_id long, url string, html string")
    files = []
    for name, frame in (("a", pages), ("b", pages.repartition(3))):
        folder = str(tmp_path / name)
        manifest = warc.write_archives(frame, folder, file_bytes=600).collect()
        assert len(manifest) > 1
        files.append({r.file: open(os.path.join(folder, r.file), "rb").read() for r in manifest})
        assert {r.file: r.sha256 for r in manifest} == {f: hashlib.sha256(d).hexdigest() for f, d in files[-1].items()}
    assert files[0] == files[1]
    # A file that no manifest lists, such as a failed run's, is not read.
    (tmp_path / "a" / "stray.warc.gz").write_bytes(b"damaged")
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert set(got) == {p for p, _, _ in ARCHIVED}
    for page, _, html in ARCHIVED:
        data = (html or "").encode()
        original = -4 if html == "x" * 100 and page != -4 else None
        row = got[page]
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (len(data), hashlib.sha256(data).hexdigest(), original)
        assert (row.record_type, row.payload) == (("revisit", None) if original else ("response", bytearray(data)))


def test_archives_keep_all_payloads_of_a_repeated_id(spark, tmp_path):
    a, b, c = ("a" * 100, "b" * 100, "c" * 100)
    rows = [(1, "u", a), (2, "u", b), (5, "u", a), (5, "v", c), (6, "u", a), (6, "v", b)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = [(r.page_id, r.url, r.refers_to, r.payload and r.payload.decode()) for r in warc.read_archives(spark, str(tmp_path / "w")).collect()]
    assert sorted(got, key=lambda r: r[:2]) == [
        (1, "u", None, a), (2, "u", None, b), (5, "u", 1, None), (5, "v", None, c), (6, "u", 1, None), (6, "v", 2, None)]


CHANGES = "doc_id long, source string, lang string, tokenizer string, tokens long"


def test_token_totals_follow_changes_once(spark, tmp_path):
    folder = str(tmp_path / "totals")
    commit = lambda rows, batch: token_rollup.commit(spark.createDataFrame(rows, CHANGES), folder, batch)
    assert commit([(1, "a", "en", "v", 5), (2, "a", "en", "v", 7), (None, "a", "en", "v", 9), (3, None, None, "v", 1)], "one")
    assert commit([(1, "b", "en", "v", 6), (2, None, None, "v", None), (9, None, None, "v", None), (1, "a", "en", "w", 4)], "two")
    assert not commit([(1, "b", "en", "v", 6)], "two")
    assert commit([(2, "a", "en", "v", 8)], "three")
    got = {(r.source, r.lang, r.tokenizer): (r.docs, r.tokens, r.tokens_added, r.tokens_removed)
           for r in token_rollup.totals(spark, folder).collect()}
    assert got == {("a", "en", "v"): (1, 8, 20, 12), ("b", "en", "v"): (1, 6, 6, 0), (None, None, "v"): (1, 1, 1, 0),
                   ("a", "en", "w"): (1, 4, 4, 0)}


def test_tokens_are_counted_by_the_vocabulary(spark, tmp_path):
    # A vocabulary made up for the test: all bytes and one merge.
    ranks = [bytes([b]) for b in range(256)] + [b"ab"]
    (tmp_path / "tiny.tiktoken").write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(ranks)))
    docs = spark.createDataFrame([(1, "ab ab"), (2, None), (3, "")], "doc_id long, text string")
    counted = token_rollup.count_tokens(docs, "tiny", str(tmp_path))
    assert {r.doc_id: (r.tokenizer, r.tokens) for r in counted.collect()} == {1: ("tiny", 3), 2: ("tiny", 0), 3: ("tiny", 0)}


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 5), (200, 201), (201, 200)]
    got = dict(components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 120)} | {200: 200, 201: 200}
