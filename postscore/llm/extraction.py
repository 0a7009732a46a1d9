"""Main text of web pages, with wrappers inferred from pages of the same host.

Pages of a host are made from one template. Each page is read as a stream of
text blocks, each with the path of elements it stands in. The streams of some
pages are aligned one by one into a union-free regular expression, the wrapper:

* blocks that follow each other in the same way become a repeated group,
* groups that some pages lack become optional,
* texts that differ between pages become slots; the rest is template text.

The wrapper shows where the host's articles stand. Which texts inside them belong
to the template is counted over all pages of the host, near copies of a page once.
Such a text is left out at the edges of an article, and where it stands in an element
that holds template text on every page. Between an article's own paragraphs it stays:
recipes share their headings.
"""

import html
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from difflib import SequenceMatcher

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.sizing import broadcast_if_small
from ..workspace import new_folder
from . import simhash_dedup
from .shared import cut_lineage

# Bound of the different articles from which a host's wrapper is inferred.
WRAPPER_PAGES = 12
# A text is template if it stands on so many different articles of a host, and on more than this share of them.
TEMPLATE_PAGES, TEMPLATE_SHARE = 4, 0.5
# Share of a page's text that the element around its article holds, if no element is named as the article.
NEARLY_ALL = 0.9
# Elements that are part of an article where they stand beside its main part.
PROSE = set("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
# Elements that text of an article stands in; a repeated text in any other one can be left out between them.
TEXT_TAGS = PROSE | set("li dt dd td th caption figcaption summary".split())
HEADING = re.compile("h[1-6]")
# Longest run of blocks that is recognised as a repeated group.
MAX_PERIOD = 4

# Elements whose content is no text of the page.
UNREAD = "script|style|template|noscript|head|svg|iframe|object|textarea|select|annotation|canvas|audio|video"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNREAD})\b[^>]*(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|</?[a-zA-Z][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
# Elements within a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr input source track link meta area base col embed param"
    " math semantics mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot mover munder munderover mstyle mpadded mphantom menclose".split()
)
# Elements that end an open one of the same kind, up to the element that holds them.
ENDS_OWN_KIND = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
# Elements and words in class, id or role that mark what is not the article.
ASIDE_TAGS = set("nav footer aside form button menu dialog".split())
ASIDE_WORDS = set(
    "nav navbar navigation menu header masthead footer sidebar aside widget ad ads advert adverts advertisement sponsor"
    " sponsored promo promotion banner cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe"
    " signup login search share sharing social related recommended breadcrumb breadcrumbs pagination pager comment comments"
    " disqus reply replies respond copyright contentinfo complementary".split()
)
# Words that make a header one of the article.
ARTICLE_WORDS = set("article entry post story".split())
READER_WORDS = set("comment comments disqus reply replies respond".split())
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def marks_of(tag: str, attributes: str) -> list[str]:
    """Words in class, id and role of an element; those of the whole page say nothing about its parts."""
    if not attributes or tag in ("html", "body"):
        return []
    return [w.lower() for m in MARKS.findall(attributes) for w in WORDS.findall(" ".join(m))]


def kind_of(tag: str, marks: list[str], inside: bool) -> str:
    """What an element says about its text: "never" the article, "readers" or "aside" by a class word, "article", "main" or nothing.

    ``inside`` tells whether it stands in an article. The header of an article is part of it.
    """
    if tag in ASIDE_TAGS or (tag == "header" and not inside):
        return "never"
    if tag == "main":
        return "main"
    if not READER_WORDS.isdisjoint(marks):
        return "readers"
    if tag == "article":
        return "" if inside else "article"
    words = ASIDE_WORDS - {"header"} if inside or not ARTICLE_WORDS.isdisjoint(marks) else ASIDE_WORDS
    return "" if tag == "header" or words.isdisjoint(marks) else "aside"


@dataclass
class Section:
    """An element whose kind bears on whether its text is read."""

    parent: int
    kind: str
    size: int = 0  # characters inside
    titled: bool = False  # holds an <h1>


def left_out(sections: list[Section]) -> list[bool]:
    """For each section, whether its text stands beside the article; the first is the whole page.

    A class word can also name the layout of what holds the article. So it leaves out
    no element with most of the page's text, no <main>, and no article with a title or most of the text.
    Readers may write more than the author: their comments are told from a layout by having no title.
    """
    for s in reversed(sections[1:]):
        sections[s.parent].size += s.size
        sections[s.parent].titled |= s.titled
    replies = [False] * len(sections)
    total = sections[0].size
    for i, s in enumerate(sections[1:], 1):
        replies[i] = s.kind != "main" and (replies[s.parent] or (s.kind == "readers" and not s.titled))
        if replies[i] and not replies[s.parent]:
            total -= s.size
    out = [False] * len(sections)
    for i, s in enumerate(sections[1:], 1):
        most = 2 * s.size > total
        if s.kind == "article":
            out[i] = out[s.parent] and not (most or s.titled)
        elif s.kind != "main":
            out[i] = out[s.parent] or not most
        out[i] |= replies[i]
    return out


def blocks(page: str | None) -> Iterator[tuple[str, str]]:
    """(path, text) of each text block of a page, without those beside the article.

    The path names the elements around the block, with the words of their
    class, id and role (numbers differ from page to page). Character references are
    decoded and white space inside a block is one space. Elements that are
    never closed, or closed twice, are put right as browsers do.
    """
    page = page or ""
    path: list[tuple[str, str, int, bool]] = []  # (tag, name with marks, section or -1 if never read, in an article)
    sections = [Section(0, "")]
    found: list[tuple[str, str, int]] = []
    text: list[str] = []
    at = 0

    def end_block() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        section = path[-1][2] if path else 0
        if block and section >= 0:
            found.append(("/".join(p[1] for p in path), block, section))
            sections[section].size += len(block)
            sections[section].titled |= bool(path) and path[-1][0] == "h1"

    for token in TOKEN.finditer(page):
        text.append(page[at : token.start()])
        at = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4] or ""
        if not tag or tag in INLINE:
            continue
        if tag in ("br", "hr"):
            text.append(" ")
            continue
        end_block()
        if closing:
            open_at = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
            if open_at is not None:
                del path[open_at:]
            continue
        if path and path[-1][0] == "p":
            path.pop()
        for i in range(len(path) - 1, -1, -1):
            if tag not in ENDS_OWN_KIND or path[i][0] in ENDS_OWN_KIND[tag]:
                break
            if path[i][0] == tag:
                del path[i:]
                break
        if not attributes.endswith("/") or tag in ("p", "div", "li"):
            marks, (_, _, section, inside) = marks_of(tag, attributes), path[-1] if path else ("", "", 0, False)
            kind = kind_of(tag, marks, inside)
            if kind == "never":
                section = -1
            elif kind and section >= 0:
                sections.append(Section(section, kind))
                section = len(sections) - 1
            path.append((tag, ".".join([tag, *marks]), section, inside or tag in ("article", "main")))
    text.append(page[at:])
    end_block()
    out = left_out(sections)
    yield from ((p, t) for p, t, section in found if not out[section])


def text_key(path: str, text: str) -> int:
    """Signed 64-bit hash of a block."""
    return xxhash.xxh64_intdigest(f"{path}\n{text}") - (1 << 63)


@dataclass(frozen=True)
class Group:
    """Part of a wrapper: blocks with these paths, one after another."""

    paths: tuple[str, ...]
    texts: tuple[int | None, ...]  # template texts; none for a slot
    size: int  # characters seen in it
    pages: int = 1
    repeated: bool = False
    optional: bool = False

    def merged(self, other: "Group", pages: int, repeated: bool) -> "Group":
        return Group(
            self.paths,
            tuple(a if a == b else None for a, b in zip(self.texts, other.texts, strict=True)),
            self.size + other.size,
            pages,
            repeated or self.repeated or other.repeated,
            self.optional or other.optional,
        )


def fold(groups: list[Group]) -> list[Group]:
    """Replace runs that repeat themselves by one repeated group, short periods first."""
    for period in range(1, MAX_PERIOD + 1):
        out: list[Group] = []
        for g in groups:
            out.append(g)
            last, before = out[-period:], out[-2 * period : -period]
            if len(before) == period and [x.paths for x in last] == [x.paths for x in before]:
                out[-2 * period :] = [a.merged(b, max(a.pages, b.pages), True) for a, b in zip(before, last, strict=True)]
        groups = out
    return groups


def align(wrapper: list[Group], page: list[Group]) -> list[Group]:
    """The wrapper that matches all it did before and the page too."""
    out: list[Group] = []
    for kind, a, b, c, d in SequenceMatcher(None, [g.paths for g in wrapper], [g.paths for g in page], False).get_opcodes():
        if kind == "equal":
            out += [x.merged(y, x.pages + 1, False) for x, y in zip(wrapper[a:b], page[c:d], strict=True)]
        else:
            out += [replace(g, optional=True) for g in [*wrapper[a:b], *page[c:d]]]
    return fold(out)


def infer(streams: list[list[tuple[str, int, int]]]) -> list[Group]:
    """Wrapper of some pages, given as streams of (path, text key, characters)."""
    pages = [fold([Group((path,), (key,), size) for path, key, size in s]) for s in streams if len(s)]
    wrapper = pages[0] if pages else []
    for page in pages[1:]:
        wrapper = align(wrapper, page)
    return wrapper


def within(path: str, region: str) -> bool:
    return not region or f"{path}/".startswith(f"{region}/")


def article_of(wrapper: list[Group], template: Collection[int] = ()) -> str | None:
    """The path of the element that holds the article, empty for the whole page; none without any text.

    It is the article or main element with the most text, if there is one; else the
    deepest element that holds nearly all text, its title and the paragraphs around its parts. Template texts do not count.
    """
    own = [g for g in wrapper if not all(t in template for t in g.texts)] or wrapper
    found = [(path.split("/"), g.size / len(g.paths)) for g in own for path in g.paths]
    sizes: dict[str, float] = {}
    for tags, size in found:
        at = next((i for i, t in enumerate(tags) if t.split(".")[0] in ("article", "main")), None)
        if at is not None:
            region = "/".join(tags[: at + 1])
            sizes[region] = sizes.get(region, 0) + size
    if sizes:
        return max(sizes, key=lambda r: (sizes[r], r))
    if not found:
        return None
    total, region = sum(size for _, size in found), []
    while True:
        depth = len(region)
        sizes = {}
        for tags, size in found:
            if len(tags) > depth + 1:
                sizes[tags[depth]] = sizes.get(tags[depth], 0) + size
        deeper = max(sizes, key=lambda r: (sizes[r], r), default=None)
        if deeper is None or sizes[deeper] < NEARLY_ALL * total:
            return "/".join(region)
        inside = [f for f in found if len(f[0]) > depth + 1 and f[0][depth] == deeper]
        if len(inside) < len(found):
            beside = [tags for tags, _ in found if len(tags) == depth + 1 or tags[depth] != deeper]
            if any(t[-1].split(".")[0] == "h1" or (len(t) == depth + 1 and t[-1].split(".")[0] in PROSE) for t in beside):
                return "/".join(region)
        found = inside
        region.append(deeper)


def tag_of(path: str) -> str:
    """The element that a block stands in."""
    return path.rsplit("/", 1)[-1].split(".")[0]


def insertions(wrapper: list[Group], template: Collection[int]) -> set[int]:
    """Template texts that stand between the parts of articles: in elements that hold nothing else on any page."""
    held = [(path, text) for g in wrapper for path, text in zip(g.paths, g.texts, strict=True)]
    own = {path for path, text in held if text not in template}
    return {text for path, text in held if path not in own and tag_of(path) not in TEXT_TAGS}


def main_text(page: str | None, region: str | None, template: Collection[int], inserted: Collection[int] = ()) -> str:
    """The article of a page: blocks inside the region, joined by line breaks.

    Texts of ``template`` are left out before the first and after the last other one, those of ``inserted``
    everywhere. A heading stays, with all that stands below it, and a list stays whole. A page without such a region is read by a wrapper of its own.
    """
    found = list(blocks(page))
    inside = [b for b in found if region is not None and within(b[0], region)]
    if not inside and found:
        region = article_of(infer([[(p, text_key(p, t), len(t)) for p, t in found]]))
        inside = [b for b in found if within(b[0], region)]
    if len(template):
        edge, drop = set(template), set(inserted)
        keys = [text_key(p, t) for p, t in inside]
        own = [i for i, key in enumerate(keys) if key not in edge]
        first, last = (own[0], own[-1]) if own else (0, -1)
        headed = [i for i in range(first) if HEADING.fullmatch(tag_of(inside[i][0]))]
        while headed and (first == own[0] or headed[-1] == first - 1):
            first = headed.pop()
        # The rest of a list or table that the article ends with.
        while 0 <= last < len(inside) - 1 and inside[last + 1][0] == inside[last][0] and tag_of(inside[last][0]) not in PROSE:
            last += 1
        inside = [b for i, b in enumerate(inside) if first <= i <= last and keys[i] not in drop]
    return "\n".join(t for _, t in inside)


def host(url: Column) -> Column:
    """Host of a URL in lower case, empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)", 1)), F.lit(""))


def template_texts(articles: DataFrame) -> DataFrame:
    """(host, template): the texts that stand on most articles of a host; ``articles`` has (host, article, texts) for every page.

    Pages with the same ``article`` count once, so that copies of a page do not turn its own text into a template.
    """
    # One row per article and text, and one with a null text that counts the article itself.
    every = F.concat(F.array(F.lit(None).cast("long")), F.array_distinct("texts"))
    counts = articles.select("host", "article", F.explode(every).alias("text")).distinct().groupBy("host", "text").agg(F.count("*").alias("n"))
    total = counts.filter("text is null").select("host", F.col("n").alias("articles"))
    common = counts.filter(F.col("text").isNotNull() & (F.col("n") >= TEMPLATE_PAGES)).join(total, "host")
    return common.filter(F.col("n") > TEMPLATE_SHARE * F.col("articles")).groupBy("host").agg(F.collect_list("text").alias("template"))


def wrappers(pages: DataFrame, max_pages: int = WRAPPER_PAGES) -> DataFrame:
    """(host, region, template, inserted) for each host of ``pages`` (url, html).

    Template texts are counted over all pages; the region comes from at most
    ``max_pages`` different articles, chosen by a hash.
    """

    @F.pandas_udf("fingerprint long, blocks array<struct<path: string, text: long, size: int>>")
    def stream(batch: pd.Series) -> pd.DataFrame:
        found = [list(blocks(x)) for x in batch]
        prints = [simhash_dedup.fingerprint("\n".join(t for _, t in page)) for page in found]
        streams = [[{"path": p, "text": text_key(p, t), "size": len(t)} for p, t in page] for page in found]
        return pd.DataFrame({"fingerprint": pd.Series(prints, dtype="int64"), "blocks": pd.Series(streams, dtype=object)})

    def of_host(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "page"])
        template = rows.template.iloc[0]
        template = [] if template is None else [int(t) for t in template]
        wrapper = infer([[(b["path"], b["text"], b["size"]) for b in s] for s in rows.blocks])
        found = {"region": [article_of(wrapper, set(template))], "template": [template], "inserted": [sorted(insertions(wrapper, set(template)))]}
        return pd.DataFrame({"host": rows.host.iloc[:1].tolist()} | found)

    spark = pages.sparkSession
    read = pages.select(host(F.col("url")).alias("host"), F.xxhash64("url").alias("place"), F.xxhash64("html").alias("page"), stream("html").alias("s"))
    # Parsed once for the steps below.
    path = new_folder(spark, "page-blocks")
    read.select("host", "place", "page", "s.fingerprint", "s.blocks").write.parquet(path)
    streams = spark.read.parquet(path)
    copies = simhash_dedup.near_links(cut_lineage(streams.select("fingerprint").distinct()))
    copies = cut_lineage(connected_components(copies).select(F.col("node").alias("fingerprint"), "component"))
    articles = streams.join(broadcast_if_small(copies), "fingerprint", "left").withColumn("article", F.coalesce("component", "fingerprint"))
    template = template_texts(articles.select("host", "article", F.col("blocks.text").alias("texts")))
    # One page for each article, then some articles of each host.
    order = Window.partitionBy("host").orderBy("first")
    chosen = articles.groupBy("host", "article").agg(F.min(F.struct("place", "page")).alias("first"))
    chosen = chosen.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= max_pages).select("host", "first.*")
    chosen = streams.join(broadcast_if_small(cut_lineage(chosen)), ["host", "place", "page"]).dropDuplicates(["host", "place", "page"])
    rows = chosen.select("host", "place", "page", "blocks").join(template, "host", "left")
    return rows.groupBy("host").applyInPandas(of_host, "host string, region string, template array<long>, inserted array<long>")


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Null and empty pages, and pages without an article, have an empty text.
    Pages without a valid URL form a host of their own. Repeated rows each get
    a row. Other columns are ignored.
    """

    @F.pandas_udf("string")
    def read(page: pd.Series, region: pd.Series, template: pd.Series, inserted: pd.Series) -> pd.Series:
        return pd.Series([main_text(*x) for x in zip(page, region, template, inserted, strict=True)], dtype=object)

    found = cut_lineage(wrappers(pages))
    rows = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    rows = rows.join(broadcast_if_small(found, 200_000), "host", "left")
    texts = [F.coalesce(c, F.array().cast("array<long>")) for c in ("template", "inserted")]
    rows = rows.select("page_id", "url", read("html", "region", *texts).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))
