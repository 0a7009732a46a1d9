import pytest

from postscore.llm import extraction as ex

MENU = '<nav><a href="/">Home</a></nav><div class="side-bar Sidebar">more</div>'


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (None, ""),
        ("", ""),
        ("<html><body><nav>Menu</nav></body></html>", ""),
        ("plain text &amp; more", "plain text & more"),
        ("<article><h1>A&nbsp;title</h1><p>one <b>bo</b>ld\n  line<br>two<p>three</article><footer>f</footer>", "A title\none bold line two\nthree"),
        ("<body><article><p>x &lt;b&gt; 1 < 2</p><script>if (a<b) {'</p>'}</script><style>p{}</style><!-- <p>no</p> --></article>", "x <b> 1 < 2"),
        ("<main><ul><li>a<li>b<ul><li>c</ul><li>d</ul></main>", "a\nb\nc\nd"),
        ('<article><p>text</p><form><p>Name</p></form><div id="comments"><p>first!</p></div><div class="adText ad">buy</div></article>', "text"),
        ('<body class="has-sidebar"><div class="content"><p>long story told here</p><p>and more</p></div><div class="x">by</div></body>', "long story told here\nand more"),
        ("<article><p>never closed <div>inner</article> <p>after</p>", "never closed\ninner"),
        ("<article><header><h1>T</h1></header><p>b</p></article>", "T\nb"),
        ('<div class="content-sidebar-wrap"><main><h1>T</h1><p>b</p></main><div class="sidebar">s</div></div>', "T\nb"),
        ('<div class="has-sidebar"><article><h1>T</h1><p>b</p></article></div><div>much more text than that</div>', "T\nb"),
        ('<div class="comments-open"><article><h1>T</h1><p>b</p></article><div id="comments"><p>a long reply</p></div></div>', "T\nb"),
        ('<article><div class="article-header"><h1>T</h1></div><p>the story</p></article>', "T\nthe story"),
        ('<div class="content"><p>the long story</p></div><div class="sidebar"><article><h3>other</h3></article></div>', "the long story"),
        (f'<div class="content"><h1>T</h1><p>intro</p><div class="section"><p>{"long " * 99}</p></div></div>', f"T\nintro\n{'long ' * 98}long"),
        ("<article><p>so <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds</p></article>", "so a=2 holds"),
        ("<div><p>before</p><ul><li>a longer item</li><li>and another one</li></ul><p>after</p></div>", "before\na longer item\nand another one\nafter"),
    ],
)
def test_one_page(page, expected):
    assert ex.main_text(page, None, []) == expected


def test_wrapper_has_slots_repeats_and_options():
    streams = [
        [("b/h1", i, 5), *[("b/p", 100 * i + k, 50) for k in range(i)], *([("b/em", 7, 5)] if i == 2 else []), ("b/small", 9, 3)]
        for i in range(1, 6)
    ]
    wrapper = ex.infer(streams)
    assert [(g.paths[0], g.repeated, g.optional, g.texts[0]) for g in wrapper] == [
        ("b/h1", False, False, None), ("b/p", True, False, None), ("b/em", False, True, 7), ("b/small", False, False, 9)
    ]


def page(i, host):
    """A made-up site whose template text stands inside the article's element."""
    body = "".join(f"<p>story {i} part {k} of {host}</p>" for k in range(1 + i % 4))
    extra = "<blockquote>said someone</blockquote>" if i % 3 == 0 else ""
    return f"<html><body>{MENU}<div class='text'><h2>Title {i}</h2><div>Read by many</div>{body}{extra}</div><footer>(c)</footer></body></html>"


def test_template_text_goes_and_the_rest_stays(spark):
    rows = [(i, f"https://{h}.example/{i}", page(i, h)) for h in ("a", "b") for i in range(30)]
    rows += [(99, "not a url", None), (98, None, "<p>alone"), (1, rows[1][1], rows[1][2])]
    pages = spark.createDataFrame([(*r, "own") for r in rows], "page_id long, url string, html string, text string")
    found = ex.extract(pages).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.page_id < 98:
            h, i = r.url[8], r.page_id
            lines = [f"Title {i}", *(f"story {i} part {k} of {h}" for k in range(1 + i % 4)), *(["said someone"] if i % 3 == 0 else [])]
            assert r.text == "\n".join(lines)
        assert r.n_chars == len(r.text)
    assert {r.page_id: r.text for r in found if r.page_id > 97} == {98: "alone", 99: ""}
    assert ex.extract(pages.limit(0)).count() == 0


def test_headings_that_articles_share_stay(spark):
    def recipe(i):
        steps = "".join(f"<p>step {k} of dish {i}</p>" for k in range(1 + i % 3))
        return f"<article><p>Advertisement</p><h2>Ingredients</h2><ul><li>salt</li><li>item {i}</li></ul><div class='tip'>Print this</div><h2>Method</h2>{steps}<p>See you soon</p></article>"

    rows = [(i, "http://a.example/", recipe(i)) for i in range(8)]
    found = {r.page_id: r.text for r in ex.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(8):
        steps = [f"step {k} of dish {i}" for k in range(1 + i % 3)]
        assert found[i].split("\n") == ["Ingredients", "salt", f"item {i}", "Method", *steps]


def test_pages_that_are_all_equal_keep_their_text(spark):
    rows = [(i, "http://a.example/", page(3, "a")) for i in range(9)]
    found = ex.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text.count("story") for r in found} == {4}
    lines = ["Title 3", "Read by many", *(f"story 3 part {k} of a" for k in range(4)), "said someone"]
    assert {r.text for r in found} == {"\n".join(lines)}


def test_copies_of_one_article_keep_its_title(spark):
    words = " ".join(f"w{k}" for k in range(400))
    copy = lambda i: f"<article><h1>One title</h1><p>{words}</p><p>{i}</p></article>"  # only a counter differs
    rows = [(i, "http://a.example/", copy(i)) for i in range(20)]
    found = ex.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"One title\n{words}\n{i}" for i in range(20)}


def test_very_long_and_deep_pages():
    deep = "<div>" * 5000 + "core" + "</div>" * 5000
    assert ex.main_text(deep, None, []) == "core"
    assert len(ex.main_text("<article>" + "<p>line</p>" * 50_000 + "</article>", None, []).split("\n")) == 50_000
