"""Main texts of pages whose articles are known. All pages and sentences are made up for the test."""

import random

import pytest

from exposure_engine.llm import main_text

SCHEMA = "page_id long, url string, html string, text string, site string, page string"


def texts(spark, pages: list[tuple]) -> dict:
    rows = [(i, url, html, "old", "x", "y") for i, (url, html) in enumerate(pages)]
    return {r.page_id: r.text for r in main_text.with_main_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("no markup &amp; no end", "no markup & no end"),
        ("<p>one<br>two&nbsp;\n three</p> four", "one two three\nfour"),
        ("<article><h1>A</h1><p><b>b</b>c<p>d</article><p>beside", "A\nbc\nd"),
        ("<header>site</header><main><header><h1>A</h1></header>b<footer>c</footer></main>", "A\nb"),
        ("<article>a<section class='comments'><article>b</article></section><p class=ad>c<p>d</article>", "a\nd"),
        ("<form action='/all'><nav>m</nav><article>a <span class=\"sponsor\">b </span>c</article></form>", "a c"),
        ("<form>mail <input><button>go</button></form><div class='cookieNotice'>ok</div><div>a</div>", "a"),
        ("<script>if (a</p>) '<article>'</script><style>p{}</style><!-- <p>x --><div hidden>y</div>z<textarea>q</textarea>", "z"),
        ("<div class='has-sidebar'>a</div><div class='left-sidebar'>b</div>3 < 4 <3", "a\n3 < 4 <3"),
        ("a<p title='>'>b<a href='unfinished", "a\nb"),
        ("<ul><li>a<li>b</ul></div></b>c", "a\nb\nc"),
    ],
)
def test_markup_that_names_its_purpose(spark, html, text):
    assert texts(spark, [(None, html)]) == {0: text}


def test_style_tree_tells_articles_from_what_every_page_shows(spark):
    r = random.Random(3)
    pages, articles = [], []
    for i in range(40):
        said = [" ".join(r.choice("abcdefgh") * r.randrange(1, 9) for _ in range(12)) for _ in range(r.randrange(1, 5))]
        articles.append("\n".join(said))
        body = "".join(f"<div class='q{i}'>{s}</div>" for s in said)
        pages.append(("http://u@One.example:80/x", f"<div class=a><span>Home</span></div><div class=b>{body}</div><div class=c>Call us</div>"))
    pages += [pages[0]] * 30  # copies of a page don't make its article common
    pages.append(("http://two.example", "<div class=c>Call us</div>"))
    assert texts(spark, pages) == dict(enumerate([*articles, *[articles[0]] * 30, "Call us"]))


def test_long_pages_and_empty_tables(spark):
    deep = "<div>" * 20_000 + "x" + "</span></div>" * 20_000 + "<b>" * 20_000 + "y"
    assert texts(spark, [("http://a.example", deep), ("", "<a '" * 50_001), ("", "word " * 300_000)]) == {0: "x\ny", 1: "", 2: ("word " * 300_000).strip()}
    assert main_text.with_main_text(spark.createDataFrame([], SCHEMA)).collect() == []
