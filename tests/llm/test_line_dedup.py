import random

from pyspark.sql import functions as F

from postscore.llm.line_dedup import remove_boilerplate_lines

from .rows import ODD_TEXTS, documents, sentence


def test_lines_common_on_their_own_site_go(spark):
    texts = [f"Menu\nstory {i}\n\n  Menu  \nend {i}" for i in range(10)]  # site a: on every page
    texts += ["Menu\nother story", *(f"page {i}" for i in range(39))]  # site b: on one page of 40
    texts += ["copied page\nwith lines"] * 10  # site c: one page, crawled ten times
    docs = documents(spark, texts, sources=["a"] * 10 + ["b"] * 40 + ["c"] * 10).withColumn("lines", F.lit(7))
    found = {r.doc_id: r for r in remove_boilerplate_lines(docs, "source").collect()}
    assert found[3].text == "story 3\n\nend 3" and found[3].lines_removed == 2 and found[3].lines == 7
    assert [found[i].text for i in range(10, 60)] == texts[10:]


def test_shares_equal_a_direct_count(spark):
    texts = [f"line {i % 7}\nline {i % 3}\nline {i % 30}" for i in range(60)]
    docs = documents(spark, texts, sources=[None if i % 2 else "x" for i in range(60)])
    found = {r.doc_id: r.text for r in remove_boilerplate_lines(docs, "source", max_share=0.3, min_pages=4).collect()}
    for half in (0, 1):
        pages = {texts[i] for i in range(half, 60, 2)}
        count = lambda line: sum(line in p.split("\n") for p in pages)
        for i in range(half, 60, 2):
            kept = [x for x in texts[i].split("\n") if not (count(x) >= 4 and count(x) > 0.3 * len(pages))]
            assert found[i] == "\n".join(kept)


def test_rare_notices_go_and_copied_articles_keep_their_lines(spark):
    rng = random.Random(4)
    texts = [f"{sentence(rng, 30)}\n{sentence(rng, 30)}" for _ in range(300)]
    noticed = [f"{t}\nAll rights reserved" if i % 50 == 0 else t for i, t in enumerate(texts)]  # on 2% of the pages
    article = [sentence(rng, 60) for _ in range(8)]
    copies = ["\n".join([*article, f"{sentence(rng, 1)} {i}"]) for i in range(40)]  # differ in their last line
    docs = documents(spark, noticed + copies, sources=["a"] * 340)
    found = [r.text for r in remove_boilerplate_lines(docs, "source").orderBy("doc_id").collect()]
    assert found == texts + copies


def test_odd_rows_stay(spark):
    docs = documents(spark, ODD_TEXTS, sources=[None] * len(ODD_TEXTS))
    found = remove_boilerplate_lines(docs, "source").orderBy("doc_id").collect()
    assert [r.text for r in found] == ODD_TEXTS and {r.lines_removed for r in found} == {0}
    assert remove_boilerplate_lines(docs.limit(0), "source").count() == 0
    only_menu = documents(spark, ["Menu", "Menu\nx", "Menu\ny", "Menu\nz"], sources=["a"] * 4)
    assert [(r.text, r.lines_removed) for r in remove_boilerplate_lines(only_menu, "source").orderBy("doc_id").collect()] == [
        ("", 1), ("x", 1), ("y", 1), ("z", 1)
    ]


def test_on_a_large_site_the_share_decides(spark):
    texts = [f"story {i}\n{'}' if i % 200 == 0 else f'end {i}'}" for i in range(1000)]  # a brace ends five pages of a thousand
    found = remove_boilerplate_lines(documents(spark, texts, sources=["a"] * 1000), "source").orderBy("doc_id").collect()
    assert [r.text for r in found] == texts
