"""Text features of a post: word count, capital ratio and Flesch reading ease."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import NON_WS_RUN


def word_count(c: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(c, F.lit(NON_WS_RUN)).cast("int")


def capital_ratio(c: Column) -> Column:
    """Upper-case letters (Lu) over all letters (L); 0.0 when there are no letters."""
    upper = F.regexp_count(c, F.lit("\\p{Lu}")).cast("double")
    letters = F.regexp_count(c, F.lit("\\p{L}")).cast("double")
    return F.when(letters > 0, upper / letters).otherwise(F.lit(0.0))


def readability(c: Column) -> Column:
    """Flesch (1948) reading ease; null when the text has no words.

    Sentences are runs of . ! ? (at least one); syllables are runs of ASCII
    vowels including y (at least one per word). An English heuristic.
    """
    words = F.regexp_count(c, F.lit(NON_WS_RUN)).cast("double")
    sentences = F.greatest(F.regexp_count(c, F.lit("[.!?]+")).cast("double"), F.lit(1.0))
    syllables = F.greatest(F.regexp_count(c, F.lit("[aeiouyAEIOUY]+")).cast("double"), words)
    score = F.lit(206.835) - F.lit(1.015) * words / sentences - F.lit(84.6) * syllables / words
    return F.when(words > 0, score)
