"""Main text of made-up pages."""

from __future__ import annotations

import time

import pytest

from wordloom.llm.page_text import main_text, page_blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body class="no-sidebar">
<header><p>Site</p></header><nav><ul><li><a href="/a">A</a></li></ul></nav><!-- ad <p>no</p> --><div class="ad">Buy</div><div id="cookie-notice">OK?</div>
<article><h1>Title &amp; more</h1><p><b>First   {n}
line.<br><p>Caf&eacute; &lt;b&gt; 1 < 2</p><form><input value="x>y">Send</form><aside>Side</aside><ul><li>one<li>two</ul><p>Follow this site</p>
<section class="comments"><article><p>Reader</p></article></section></article><footer>&copy; me</footer>"""


def texts(page):
    return [t for _, t in page_blocks(page)]


def test_blocks():
    want = ["Title & more", "First 1 line.", "Café <b> 1 < 2", "one", "two", "Follow this site"]
    assert texts(PAGE.format(n=1)) == want
    assert texts("plain text") == ["plain text"]
    assert texts("<div>a<span>b</span> c</div>d<script>x") == ["ab c", "d"]
    assert texts("") == []
    assert texts("<div>" * 3000 + "deep") == ["deep"]
    assert texts("<nav>menu</nav><div>Body</div><div class='related posts'>no</div>") == ["Body"]


def test_names_made_from_titles_keep_their_text():
    page = "<article><h2 id='related-work'>Related work</h2><section id='social-history'><p>History</p></section><section id='notice'><p>Notice</p></section>{}</article>"
    kept = ["Related work", "History", "Notice"]
    assert texts(page.format("<div class='banner-making'>Banners</div>")) == [*kept, "Banners"]
    assert texts(page.format("<div id='comments'>Reader</div><div class='x share'>Send</div>")) == kept


def test_forms_around_a_page_keep_its_text():
    assert texts("<form id='aspnet'><nav>Menu</nav><h1>Title</h1><p>Body</p><form>Search</form></form>")[:2] == ["Title", "Body"]
    assert texts("<form><article><p>Body</p><form><h1>Subscribe</h1>Mail</form></article>Log in</form>") == ["Body"]
    assert texts("<p>Body</p><form><p>Your name</p><button>Send</button></form>") == ["Body"]


def test_main_element_and_articles():
    page = "<body><p>Before</p><main><h1>Headline</h1><p>{}</p><article><p>Teaser</p></article></main><article>Other</article>"
    assert texts(page.format("A long story of many words")) == ["Headline", "A long story of many words", "Teaser"]
    assert texts("<main><h1>Headline</h1><p>By me</p><article><p>A long story of many words</p></article></main>") == ["Headline", "A long story of many words"]


@pytest.mark.parametrize("part", ["<a ", "<a b=\"<", "<!", "<!--", "</b <", "<div>x", "<p class='x'>y</span>", "<b><article></b>", "<a '=\">", "< =  "])
def test_damaged_pages_take_linear_time(part):
    def seconds(n):
        start = time.process_time()
        page_blocks("<div><i>" + part * n)
        return time.process_time() - start

    assert min(seconds(40000) for _ in range(2)) < 12 * min(seconds(10000) for _ in range(3)) + 0.05


def test_repeated_parts_of_articles_go_by_entropy(spark):
    page = "<article class='post'><h2 class='sub'>Ingredients</h2><p>Always the same</p><p>{0}</p><div class='box'><p>Rate this dish</p></div><div class='note'>Note {0}</div></article>"
    rows = [(n, "http://a.example/", page.format(n)) for n in range(12)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {n: f"Ingredients\nAlways the same\n{n}\nNote {n}" for n in range(12)}


def test_frame_of_a_site_goes_by_entropy(spark):
    page = "<body><div><p>Welcome to our site</p></div><section><p>Story {n} of the day</p></section></body>"
    rows = [(n, f"http://a.example/{n}", page.format(n=n)) for n in range(12)]
    rows += [(n, f"http://b.example/{n}", page.format(n=n)) for n in range(20, 23)]
    rows += [(30, None, None), (31, "", ""), (32, "http://a.example/x", "<p>" + "long " * 50000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS text", "1 AS host", "2 AS blocks")
    got = {r.page_id: r for r in main_text(df).collect()}
    assert len(got) == len(rows)
    assert all(got[n].text == f"Story {n} of the day" for n in range(12))
    assert all(got[n].text == f"Welcome to our site\nStory {n} of the day" for n in range(20, 23))
    assert got[30].text == got[31].text == "" and got[32].n_chars == 249999


def test_copies_of_a_page_and_parts_of_articles_are_no_frame(spark):
    rows = [(n, "http://a.example/", "<body><p>The only page</p></body>") for n in range(10)]
    rows += [(n, "http://b.example/", f"<body><p>Story {max(n, 60)}</p></body>") for n in range(20, 70)]
    rows += [(n, "http://c.example/", f"<body><article><h2>Ingredients</h2><p>Dish {n}</p></article></body>") for n in range(100, 112)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {n: "The only page" for n in range(10)} | {n: f"Story {max(n, 60)}" for n in range(20, 70)}
    assert got == want | {n: f"Ingredients\nDish {n}" for n in range(100, 112)}


def test_empty_table(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
