"""Main text of pages: whole table against a plain parser, boilerplate by comparison, odd pages."""

from __future__ import annotations

import html
import os
import re

import numpy as np

from stagewise.llm import page_text as P


def test_whole_table(spark, data_root):
    path = os.path.join(data_root, "odd")
    want = []
    for r in spark.read.parquet(f"{path}/pages.parquet").collect():
        found = re.search(r"<article>(.*?)(?:</article>|\Z)", r.html or "", re.DOTALL)
        text = re.sub(r"</?(?:b|i|a)\b[^>]*>", "", re.sub(r"<[^>]*\Z", "", found[1])) if found else ""
        want.append((r.page_id, r.url, " ".join(" ".join(map(html.unescape, re.split(r"<[^>]+>", text))).split())))
    rows = P.page_texts_query(spark, path).collect()
    assert all(r.n_chars == len(r.text) for r in rows)
    assert sorted((str(r.page_id), str(r.url), r.text) for r in rows) == sorted((str(a), str(b), c) for a, b, c in want)


def test_elements_beside_the_article():
    page = """<html><head><title>T</title></head><body><header>Site</header><div class="cookie-notice">Accept</div>
    <main><article><h1>A &amp; B</h1><p>one<br>two <b>th</b>ree<p>x &lt; y<aside>side</aside><form><input>Go</form>
    <script>if (a < b) "</p>"</script><section id="comments"><article>nice post</article></section><p>end&nbsp;.</article></main>
    <footer>foot</footer></body></html>"""
    assert P.split_page(page)[0] == "A & B one two three x < y end ."
    assert P.split_page("") == (None, "") and P.split_page("plain <p>text <p cla") == (None, "plain\ntext")
    assert P.split_page("<article>a</article><nav>n") == ("a", "")


def test_attributes_that_hide_nothing():
    page = """<html class="no-ads"><body class="has-sidebar header"><div style="overflow:hidden" data-role="menu"><div class="layout with-sidebar">
    <main id="search"><article class="post comments"><p title="a hidden class=ad">kept</p><p class=ad>gone</p><p class='x side-menu'>gone</p>
    <p hidden>gone</p><p aria-hidden="true">gone</p><article class="comments">gone</article></article></main></div></div></body></html>"""
    assert P.split_page(page)[0] == "kept"
    assert P.split_page("<body class=has-sidebar><p>text") == (None, "text")


def test_sorted_suffixes():
    words = np.random.default_rng(5).integers(0, 3, 400).astype(np.uint64)
    for depth in (1, 3, 8):
        order, rank = P.sorted_suffixes(words, depth)
        begins = [tuple(words[k : k + depth].tolist()) for k in range(401 - depth)]
        assert order.tolist() == sorted(range(len(begins)), key=begins.__getitem__)
        assert np.diff(rank).astype(bool).tolist() == [begins[a] != begins[b] for a, b in zip(order, order[1:])]
    assert len(P.sorted_suffixes(words[:7], 8)[0]) == 0


def test_repeated_runs(spark):
    rng = np.random.default_rng(3)
    words, page = rng.integers(0, 2, 300), np.sort(rng.integers(0, 6, 300))
    want = np.zeros(300, bool)
    windows = {}
    for k in range(293):
        if page[k] == page[k + 7]:
            windows.setdefault(tuple(words[k : k + 8]), []).append(k)
    for places in windows.values():
        if len({page[k] for k in places}) > 1:
            for k in places:
                want[k : k + 8] = True
    texts = [(p, "h", " ".join(map(str, words[page == p]))) for p in range(6)]
    got = np.zeros(300, bool)
    for r in P.repeated_runs(spark.createDataFrame(texts, "page long, host string, text string")).collect():
        for k in r.starts:
            got[np.searchsorted(page, r.page) + k :][:8] = True
    assert (got == want).all()


def test_pages_without_article(spark):
    common = "Home News Sport Weather Travel Money Contact Imprint Privacy"
    rows = [(i, f"http://h{i % 2}.example.com/{i}", f"<div>{common}</div><div>Story {i} tells of {i * 7} things</div>", i) for i in range(20)]
    rows += [(98, None, None, 1), (99, None, "<p>alone", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text long")
    got = {r.page_id: r.text for r in P.page_texts(pages).collect()}
    assert got == {**{i: f"Story {i} tells of {i * 7} things" for i in range(20)}, 98: "", 99: "alone"}
    assert P.page_texts(pages.limit(0)).collect() == []


def test_large_host_and_equal_pages(spark):
    shared = "These nine words stand on some pages of the host"
    long = [(i, "http://h/", "<p>" + " ".join(f"w{i}x{k}" for k in range(3000))) for i in range(300)]
    pairs = [(1000 + i, f"http://h/{i}", f"<p>{shared}<p>Own {i}") for i in range(40)]
    equal = [(2000 + i, f"http://h/e{i}", "<p>A page that was stored twice keeps all of its text") for i in range(2)]
    pages = spark.createDataFrame(long + pairs + equal, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in P.page_texts(pages).collect()}
    assert [got[1000 + i] for i in range(40)] == [f"Own {i}" for i in range(40)]
    assert {got[2000], got[2001]} == {"A page that was stored twice keeps all of its text"}
    assert all(len(got[i].split()) == 3000 for i in range(300))


def test_left_out_end_tags():
    assert P.split_page("<article><p class=ad>Buy now<p>Real text</article>")[0] == "Real text"
    assert P.split_page("<article><ul><li class=ad>Buy<ul><li>this</ul><li>one<li>two</ul><p>end</article>")[0] == "one two end"
    assert P.split_page("<article><table><tr><td class=ad>Buy<td>cell<tr class=promo><td>more<tr><td>last</table></article>")[0] == "cell last"
    assert P.split_page("<article><dl><dt>a<dd hidden>b<dt>c<dd>d</dl></article>")[0] == "a c d"
    assert P.split_page("<article><p class=ad>Buy <b>now</b><div>Text</div></article>")[0] == "Text"


def test_names_and_values_are_taken_whole():
    page = """<article><p class="share-price">Shares rose<p id=comment-on-law>Judges said<p title=Bob's>Bob's<p class=share-buttons>Share
    <p class="post-comments">first!<p title='a > b' class="x">end</article>"""
    assert P.split_page(page)[0] == "Shares rose Judges said Bob's end"


def test_short_menus_of_a_host(spark):
    pages = [(i, f"http://h/{i}", f"<ul><li>Home<li>News</ul><div>Home News Sport</div><p>Story {i}<p>Sport") for i in range(6)] + [(9, "http://g/", "<div>Home News Sport</div>")]
    got = {r.page_id: r.text for r in P.page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Story {i}" for i in range(6)}, 9: "Home News Sport"}


def test_pages_with_and_without_article_are_compared(spark):
    """The notices are made up for the test."""
    notice = "We use cookies to make this site better for all readers"
    rows = [(i, f"http://h/{i}", f"<h1>The Daily Site</h1><h1>Headline {i}</h1><p>Lead {i}<article><p>Body {i}<p>{notice}</article><div class=cookie-notice>{notice}</div>") for i in range(3)]
    rows += [(3, "http://h/3", f"<div>{notice}</div><p>A page without an article"), (4, "http://g/4", f"<div>{notice}</div><p>Another host")]
    rows += [(5 + i, f"http://h/{5 + i}", f"<h1>The Daily Site</h1><article>Body {5 + i}</article>") for i in range(2)]
    got = {r.page_id: r.text for r in P.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: f"Headline {i} Lead {i} Body {i} {notice}" for i in range(3)}
    assert got == {**want, 3: "A page without an article", 4: f"{notice} Another host", 5: "Body 5", 6: "Body 6"}


def test_text_beside_the_article():
    page = """<h1>Site</h1><p>Menu<h1>Headline</h1><p>Lead<article>Body</article><p>after<footer>All rights <b>reserved</b><a href=x>Other story</a></footer>
    <aside>teaser<p class=ad>in it</aside><form>Sign up</form>"""
    notices = []
    assert P.split_page(page, notices) == ("Body", "Headline\nLead")
    assert notices == ["All rights reserved", "Sign up"]
    assert P.split_page("<h1>Site</h1><p>Menu<article><div><h2>Headline</h2></div>Body</article>") == ("Headline Body", "")
    assert P.split_page("<h1>Headline</h1><article>Body<h2>Part</h2>more</article>") == ("Body Part more", "Headline")
