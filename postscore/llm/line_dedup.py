"""Boilerplate lines by site-relative frequency.

Menus, notices and footers stand on many pages of their own site and nowhere
else, so a line is judged within its site: the share of the site's pages that
contain it. Lines above a small share, on several pages, are removed. Near copies
of a page count as one page, so an article that stands on a site many times keeps
its lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small
from .shared import cut_lineage, text_hash
from .simhash_dedup import near_duplicate_groups

MAX_SHARE = 0.01
MIN_PAGES = 4


def line_hash(line: Column) -> Column:
    """Hash of a line without the white space around it. Lines are only compared within a site, so 64 bits suffice."""
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, lines): for each site of ``docs`` (site, text) the hashes of its boilerplate lines.

    A line is boilerplate if more than ``max_share`` of the site's pages contain
    it, and at least ``min_pages`` do. Pages with the same or nearly the same text
    count once: a page crawled again, or an article with a word changed, does not
    make its own lines boilerplate. A site has at most (lines per page / max_share)
    such lines.
    """
    page = text_hash(F.col("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    pages = docs.select("site", page.alias("page"), F.array_distinct(F.transform(lines, line_hash)).alias("lines"))
    groups = near_duplicate_groups(docs.select(page.alias("doc_id"), "text"))
    copies = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("page"), F.col("component_id").alias("first")).distinct()
    pages = pages.dropDuplicates(["site", "page"]).join(broadcast_if_small(cut_lineage(copies)), "page", "left")
    # One row per page and line, and one with a null line that counts the page itself.
    every = F.concat(F.array(F.lit(None).cast("long")), F.coalesce("lines", F.array()))
    held = pages.select("site", F.coalesce("first", "page").alias("page"), F.explode(every).alias("line"))
    counts = held.distinct().groupBy("site", "line").agg(F.count("*").alias("n"))
    counts = cut_lineage(counts.filter(F.col("line").isNull() | (F.col("n") >= min_pages)))
    total = counts.filter("line is null").select(F.col("site").alias("_site"), F.col("n").alias("pages"))
    common = counts.filter("line is not null")
    return (
        common.join(broadcast_if_small(total), F.col("site").eqNullSafe(F.col("_site")))
        .filter(F.col("n") > F.col("pages") * max_share)
        .groupBy("site")
        .agg(F.collect_list("line").alias("lines"))
    )


def remove_boilerplate_lines(
    docs: DataFrame, site: str, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``, and their number in a last column ``lines_removed``.

    ``site`` names the column that holds the page's site. All rows stay: a text
    that is boilerplate throughout becomes empty, null stays null, blank lines
    and the order of lines stay. Rows without a site form a site of their own.
    An existing column ``lines_removed`` is replaced.
    """
    found = cut_lineage(boilerplate_lines(docs.select(F.col(site).alias("site"), "text"), max_share, min_pages))
    size = found.agg(F.coalesce(F.sum(F.size("lines") + 1), F.lit(0))).first()[0]
    rows = docs.select(F.struct("*").alias("_row"))
    found = F.broadcast(found) if size <= BROADCAST_MAX_ROWS else found
    rows = rows.join(found, F.col(f"_row.`{site}`").eqNullSafe(F.col("site")), "left")
    text = F.col("_row.text")
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("lines", line_hash(line)))
    rows = rows.select("_row", F.when(F.col("lines").isNull() | text.isNull(), text).otherwise(F.array_join(kept, "\n")).alias("_text"))
    breaks = lambda t: F.length(t) - F.length(F.replace(t, F.lit("\n"), F.lit("")))
    # A text that loses all its lines has none left, while an empty text counts as one line.
    removed = breaks(text) - breaks(F.col("_text")) + ((F.col("_text") == "") & (text != "")).cast("int")
    columns = [
        F.col("_text").alias("text") if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns if c != "lines_removed"
    ]
    return rows.select(*columns, F.coalesce(removed, F.lit(0)).cast("int").alias("lines_removed"))
