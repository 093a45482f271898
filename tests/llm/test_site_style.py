"""Extraction of article text from made-up pages."""

import time

import pytest

from pricelens.llm.site_style import Page, main_text

ARTICLES = {
    "<article><h1>A &amp; B</h1><p><b>One\n  two<br>three<p>Four&nbsp;five</p></article>": "A & B\nOne two three\nFour five",
    "<div id='main-text'><p>x<b>y</b>z</p>loose<ul><li>1<li>2</ul></div>": "xyz\nloose\n1\n2",
    '<script>var t="</p><p>no";</script><p title="a>b">yes</p><!-- <p>no</p> --><style>p{}</style>': "yes",
    "<p>5 < 6 &am &lt;p&gt;</p><p unclosed='x>tail</p>": "5 < 6 &am <p>\ntail",
    "<article><header><h1>Title</h1></header><p>Body</p><div class='comments'><p>Me too</p></div></article>": "Title\nBody",
    "<header><h1>Site</h1></header><main><p>Body</p></main><p>Other</p>": "Body",
    "<table><tr><td>a<td>b<tr><td>c</table>": "a\nb\nc",
    "<article></article><div><p>The story</p></div>": "The story",
    "<article><p id='share-price'>Shares rose</p><p class='ad-hoc'>At once</p><p>so <math><mi>x</mi></math></p></article>": (
        "Shares rose\nAt once\nso x"
    ),
    "<div class='site-footer'>No</div><div id=ad_slot>No</div><p>Yes</p>": "Yes",
    "": "",
    "   \n ": "",
    "plain text": "plain text",
}
AROUND = (
    "<html><head><title>T</title></head><body><nav><ul><li><a href='/x'>Home</a></ul></nav><div class='ad top'>Buy</div>"
    "<form>Search <input></form><div id=cookie-notice>We use cookies</div>{}<aside>More</aside><footer>&copy; 1</footer>"
)


@pytest.mark.parametrize("html", ARTICLES)
def test_page_text(html):
    assert Page(html).text() == ARTICLES[html]
    assert Page(AROUND.format(html)).text() == ARTICLES[html]


def test_layout_is_learned_from_the_pages_of_a_host(spark):
    body = "<div class='top'><p>Welcome to {}</p></div><div class='story'><p>Story {} of {}</p><p>The end.</p></div>"
    rows = [(i, f"http://h{i % 2}.net/{i}", body.format("us", i, i), 1) for i in range(80)]
    rows += [(100, "http://new.net/", body.format("us", 1, 2), 1), (101, None, None, 1), (102, "http://h1.net/", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = {r.page_id: r.text for r in main_text(pages.repartition(4)).collect()}
    assert got == {i: f"Story {i} of {i}\nThe end." for i in range(80)} | {
        100: "Welcome to us\nStory 1 of 2\nThe end.",  # one page is no evidence of a layout
        101: "",
        102: "",
    }


def test_menus_without_telling_names_go(spark):
    # Made-up hosts with few pages, whose menu and closing lines have plain tags and no classes.
    body = "<div><ul><li>Home<li>News</ul></div><section><h1>Title {0}</h1><p>Text {0}</p></section><table><tr><td>All rights</table>"
    rows = [(100 * n + i, f"http://h{n}.net/{i}", body.format(i)) for n in (3, 8, 30) for i in range(n)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[805] == "Title 5\nText 5" and got[3029] == "Title 29\nText 29"
    assert got[301] == "Home\nNews\nTitle 1\nText 1\nAll rights"  # three pages are too few to tell


def test_deep_pages_take_little_work():
    started = time.perf_counter()
    page = Page("<div>x" * 10_000 + "</ul>" * 10_000 + "<li>y" * 1_000)
    assert time.perf_counter() - started < 5
    assert page.text().count("x") == 10_000 and len(page.nodes) == 11_000 - 999


def test_copies_of_a_page_are_no_layout(spark):
    body = "<html><body><div class='top'><p>Welcome</p></div><div class='story'><p>Story {}</p></div></body></html>"
    stories = [0] * 900 + list(range(1, 41))
    rows = [(i, f"http://h.net/{i}", body.format(n)) for i, n in enumerate(stories)]
    rows += [(2000 + i, f"http://one.net/{i}", body.format(7)) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text(pages.repartition(4)).collect()}
    assert got == {i: f"Story {n}" for i, n in enumerate(stories)} | {2000 + i: "Welcome\nStory 7" for i in range(30)}


def test_no_pages(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
