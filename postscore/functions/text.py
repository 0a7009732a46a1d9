"""Text cleaning the producer applies to titles and bodies, and the text the model reads.

All patterns are Java regular expressions evaluated by Spark, so cleaning stays
inside whole-stage code generation. "White space" follows Python's definition
(``str.isspace``): the 29 characters below, not Java's ASCII-only ``\\s``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a regex class body: U+0009-U+000D, U+001C-U+0020, U+0085 and
# the Unicode separators Zs, Zl and Zp.
WS = "\\t-\\r\\x1c-\\x20\\x85\\p{Z}"

# The same 29 characters spelled out, for trimming without a regex.
WS_CHARS = "".join(
    [chr(c) for c in range(0x09, 0x0E)]
    + [chr(c) for c in range(0x1C, 0x21)]
    + ["\x85", "\xa0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)

# Lower-case "http" followed by a run of non-white-space characters.
URL = f"http[^{WS}]+"
# A Markdown link "[label](target)", shortest match, never across a line feed.
# Both lazy parts are atomic: if the first "](" has no ")" after it on the line,
# no later one has either, so giving up early changes no result and avoids
# quadratic backtracking on long bracket runs.
LINK = "\\[(?>[^\\n]*?\\]\\()(?>[^\\n]*?\\))"
# Anything but letters, numbers, underscore, white space and . , ! ? ' " -
SPECIAL = f"[^\\p{{L}}\\p{{N}}_{WS}.,!?'\"-]"
# Runs of two or more sentence marks, cut to their first mark.
PUNCT_RUN = "([.,!?])[.,!?]+"
NON_WS_RUN = f"[^{WS}]+"


def strip_urls(c: Column) -> Column:
    """Delete each URL-like run; null stays null."""
    return F.regexp_replace(c, F.lit(URL), F.lit(""))


def strip_markdown_links(c: Column) -> Column:
    """Delete Markdown links, label included; null stays null.

    The regex only runs on texts that contain "](", which no link can lack.
    """
    return F.when(F.instr(c, "](") > 0, F.regexp_replace(c, F.lit(LINK), F.lit(""))).otherwise(c)


def strip_special_chars(c: Column) -> Column:
    """Keep letters, numbers, underscore, white space and . , ! ? ' " -"""
    return F.regexp_replace(c, F.lit(SPECIAL), F.lit(""))


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Python's definition)."""
    return F.btrim(c, F.lit(WS_CHARS))


def clean_text(c: Column) -> Column:
    """The producer's cleaning: null to empty, URLs, links, special characters, trim."""
    return trim_ws(strip_special_chars(strip_markdown_links(strip_urls(F.coalesce(c, F.lit(""))))))


def combine_text(title: Column, text: Column) -> Column:
    """Title, one space, body; nulls count as empty and the space always stays."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(text, F.lit("")))


def normalize_for_model(c: Column) -> Column:
    """Lower case, no special characters, each run of . , ! ? cut to its first mark."""
    return F.regexp_replace(strip_special_chars(F.lower(c)), F.lit(PUNCT_RUN), F.lit("$1"))


def words_of(c: Column) -> Column:
    """The words of a text in lower case: its runs of letters and numbers, in order."""
    return F.regexp_extract_all(F.lower(c), F.lit("[\\p{L}\\p{N}]+"), F.lit(0))
