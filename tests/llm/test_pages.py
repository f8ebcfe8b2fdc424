"""Main texts and archives of web pages."""

import base64
import hashlib
import random
import time
from itertools import product

from starcast.llm.main_text import cheapest_labels, content_cost, extract_main_text, main_text, read_blocks
from starcast.llm.warc_archive import archive_pages


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(100):
        n = rng.randint(1, 7)
        costs = [rng.randint(-4, 4) + 0.1 for _ in range(n)]
        edges = [(a, b, rng.randint(1, 3)) for a, b in (rng.sample(range(n), 2) for _ in range(n) if n > 1)]
        cost = lambda labels: (sum(max(0, -c) if label else max(0, c) for c, label in zip(costs, labels))
                               + sum(w for a, b, w in edges if labels[a] != labels[b]))
        assert abs(cost(cheapest_labels(costs, edges)) - min(map(cost, product((False, True), repeat=n)))) < 1e-9


def test_article_without_the_rest():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class="page">
    <header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
    <div class="cookie-notice">We use cookies. You agree.</div>
    <article><h1>Head &amp; line</h1><p>First  <b>bold</b><br>text, a &lt;tag&gt;.<p>Short.
    <div class="ad">Buy this now, it is cheap and good.</div><p>Second&nbsp;paragraph goes on for a while.</p>
    <form><label>Mail</label><input></form>
    <section id="comments"><p>I liked reading this long article, thanks.</p></section></article>
    <aside>More to read elsewhere.</aside><footer>&copy; Somebody.</footer>"""
    assert main_text(page) == "Head & line First bold text, a <tag>. Short. Second paragraph goes on for a while."


def test_pages_without_telling_elements():
    long = "This sentence is long enough to be read as the content of a page, and it ends with a stop."
    assert main_text(f"<div><a href=x>One</a></div><div>{long}</div><div>{long}</div><div><a href=y>Two</a></div>") == f"{long} {long}"


LONG = "This sentence is long enough to be read as the content of a page, and it ends with a stop."


def test_articles_whose_class_names_mention_other_parts():
    for start, end in (('<main class="has-sidebar">', "</main>"), ('<article class="post share-enabled">', "</article>"),
                       ('<div class="post-content no-comments">', "</div>"), ("<script>var a = 'İ';</script>" + "İ" * 60 + "<script>x</script>", "")):
        found = main_text(f'{start}<p>{LONG}</p>{end}<div class="sidebar">{LONG}</div><div id="comments"><article>{LONG}</article></div>')
        assert found.endswith(LONG) and found.count(LONG) == 1, start


def test_neighbours_outweigh_a_blocks_own_text():
    # By their texts alone, the short paragraph would go and the advert stay.
    page = f'<article><p>{LONG}</p><p>Short</p></article><div class="ad">{LONG}</div>'
    blocks = read_blocks(page)
    assert [content_cost(b, "".join(b.parts)) > 0 for b in blocks] == [True, False, True]
    assert main_text(page) == f"{LONG} Short"
    # Without telling elements, a doubtful heading stays with the paragraphs of its parent.
    assert main_text(f"<div><h2>Some doubtful line</h2><p>{LONG}</p></div>") == f"Some doubtful line {LONG}"


def test_long_pages_take_time_in_proportion():
    begin = time.process_time()
    for page in ("<a" * 500_000, "<button>x</button>" * 100_000, f"<p>{LONG}</p>" * 50_000, "<a href='" * 200_000, "<!--" * 500_000):
        main_text(page)
    assert time.process_time() - begin < 60


def test_text_after_a_closed_drawing():
    long = "This sentence is long enough to be read as the content of a page, and it ends with a stop."
    for drawing in ("<svg/>", '<svg class="icon" />', '<svg viewBox="0 0 1 1"/>', "<svg hidden/>", "<svg width=1/>M</svg>", "<svg>M</svg>"):
        assert main_text(f"<article><p>{long}</p>{drawing}<p>{long}</p></article>") == f"{long} {long}"


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (None, "u", "<p"), (4, "u", "</p></div><<>")],
                                  "page_id long, url string, html string")
    found = extract_main_text(pages).collect()
    assert len(found) == 4 and {r.text for r in found if r.page_id in (1, 2)} == {""}
    assert extract_main_text(pages.limit(0)).count() == 0


def test_archives_give_the_pages_again(spark):
    rows = [(i, f"http://example.com/{i}?a b", f"<p>page {i} é</p>" * 50) for i in range(200)]
    rows += [(901, None, None), (902, "u\r\nX: y", ""), (-7, "u", "same"), (905, "u", "same"), (905, "u", "same"),
             (None, "u", "same"), (None, "u", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = archive_pages(pages).collect()
    first = {"": 901, "same": -7}
    digest = lambda html: base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    key = lambda row: tuple(map(str, row))
    wanted = []
    for i, _, html in rows:
        html = html or ""
        refers = first[html] if html in first and i != first[html] else None
        wanted.append((i, len(html.encode()), digest(html), "response" if refers is None else "revisit", refers,
                       html if refers is None else None))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.html) for r in found]
    assert sorted(got, key=key) == sorted(wanted, key=key)
    assert archive_pages(pages.limit(0)).count() == 0
