"""Text cleaning and feature jobs over listings and stored posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import features as feat
from ..functions import text as tx
from ..operators.sizing import spread
from ..schemas import KEY
from .common import table


def _listing_text(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    listings = spread(table(spark, data_dir, "post_listings"))
    return listings.select("id", "poll_id", "selftext", fn(F.col("selftext")).alias("result"))


def text_strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing bodies with URL-like runs deleted."""
    return _listing_text(spark, data_dir, tx.strip_urls)


def text_strip_markdown_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing bodies with Markdown links deleted, label included."""
    return _listing_text(spark, data_dir, tx.strip_markdown_links)


def text_strip_special_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing bodies reduced to letters, numbers, underscore, white space and . , ! ? ' \" -"""
    return _listing_text(spark, data_dir, tx.strip_special_chars)


def text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's full cleaning of listing bodies."""
    return _listing_text(spark, data_dir, tx.clean_text)


def _combined(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = spread(table(spark, data_dir, "stored_posts"))
    return posts.select(*KEY, tx.combine_text(F.col("title"), F.col("text")).alias("combined_text"))


def text_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text the model reads: title, one space, body."""
    return _combined(spark, data_dir)


def text_normalize_for_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined text lower-cased, stripped of special characters, punctuation runs cut."""
    c = _combined(spark, data_dir)
    return c.select(*KEY, tx.normalize_for_model(F.col("combined_text")).alias("normalized"))


def feature_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _combined(spark, data_dir)
    return c.select(*KEY, feat.word_count(F.col("combined_text")).alias("word_count"))


def feature_capital_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _combined(spark, data_dir)
    return c.select(*KEY, feat.capital_ratio(F.col("combined_text")).alias("capital_ratio"))


def feature_readability(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _combined(spark, data_dir)
    return c.select(*KEY, feat.readability(F.col("combined_text")).alias("readability"))


def text_features(posts: DataFrame) -> DataFrame:
    """Word count, capital ratio, readability and normalized text per post."""
    combined = tx.combine_text(F.col("title"), F.col("text"))
    return posts.select(*KEY, combined.alias("_c")).select(
        *KEY,
        feat.word_count(F.col("_c")).alias("word_count"),
        feat.capital_ratio(F.col("_c")).alias("capital_ratio"),
        feat.readability(F.col("_c")).alias("readability"),
        tx.normalize_for_model(F.col("_c")).alias("normalized"),
    )


def post_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per stored post."""
    return text_features(spread(table(spark, data_dir, "stored_posts")))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the text jobs return. White space is Python's: U+0009-U+000D, U+001C-U+0020,
# U+0085 and the Unicode separators Z.
TEXT_STRIP_URLS_SQL = r"""
SELECT id, poll_id, selftext,
       regexp_replace(selftext, 'http[^\t-\r\x1c-\x20\x{85}\p{Z}]+', '', 'g') AS result
FROM post_listings
"""

TEXT_STRIP_MARKDOWN_LINKS_SQL = r"""
SELECT id, poll_id, selftext,
       regexp_replace(selftext, '\[[^\n]*?\]\([^\n]*?\)', '', 'g') AS result
FROM post_listings
"""

TEXT_STRIP_SPECIAL_CHARS_SQL = r"""
SELECT id, poll_id, selftext,
       regexp_replace(selftext, '[^\p{L}\p{N}_\t-\r\x1c-\x20\x{85}\p{Z}.,!?''"-]', '', 'g') AS result
FROM post_listings
"""

TEXT_CLEAN_SQL = r"""
SELECT id, poll_id, selftext,
       regexp_replace(
         regexp_replace(
           regexp_replace(
             regexp_replace(coalesce(selftext, ''), 'http[^\t-\r\x1c-\x20\x{85}\p{Z}]+', '', 'g'),
             '\[[^\n]*?\]\([^\n]*?\)', '', 'g'),
           '[^\p{L}\p{N}_\t-\r\x1c-\x20\x{85}\p{Z}.,!?''"-]', '', 'g'),
         '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g') AS result
FROM post_listings
"""

TEXT_COMBINE_SQL = r"""
SELECT post_date, post_time, post_id, coalesce(title, '') || ' ' || coalesce(text, '') AS combined_text
FROM stored_posts
"""

TEXT_NORMALIZE_FOR_MODEL_SQL = r"""
SELECT post_date, post_time, post_id,
       regexp_replace(
         regexp_replace(lower(coalesce(title, '') || ' ' || coalesce(text, '')),
                        '[^\p{L}\p{N}_\t-\r\x1c-\x20\x{85}\p{Z}.,!?''"-]', '', 'g'),
         '([.,!?])[.,!?]+', '\1', 'g') AS normalized
FROM stored_posts
"""

FEATURE_WORD_COUNT_SQL = r"""
SELECT post_date, post_time, post_id,
       CAST(len(regexp_extract_all(coalesce(title, '') || ' ' || coalesce(text, ''),
                                   '[^\t-\r\x1c-\x20\x{85}\p{Z}]+')) AS INTEGER) AS word_count
FROM stored_posts
"""

FEATURE_CAPITAL_RATIO_SQL = r"""
WITH c AS (
  SELECT post_date, post_time, post_id, coalesce(title, '') || ' ' || coalesce(text, '') AS t FROM stored_posts
)
SELECT post_date, post_time, post_id,
       CASE WHEN len(regexp_extract_all(t, '\p{L}')) > 0
            THEN CAST(len(regexp_extract_all(t, '\p{Lu}')) AS DOUBLE) / len(regexp_extract_all(t, '\p{L}'))
            ELSE 0.0 END AS capital_ratio
FROM c
"""

FEATURE_READABILITY_SQL = r"""
WITH c AS (
  SELECT post_date, post_time, post_id, coalesce(title, '') || ' ' || coalesce(text, '') AS t FROM stored_posts
), n AS (
  SELECT post_date, post_time, post_id,
         CAST(len(regexp_extract_all(t, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+')) AS DOUBLE) AS words,
         CAST(greatest(len(regexp_extract_all(t, '[.!?]+')), 1) AS DOUBLE) AS sentences,
         CAST(len(regexp_extract_all(t, '[aeiouyAEIOUY]+')) AS DOUBLE) AS vowel_runs
  FROM c
)
SELECT post_date, post_time, post_id,
       CASE WHEN words > 0
            THEN 206.835 - 1.015 * words / sentences - 84.6 * greatest(vowel_runs, words) / words END AS readability
FROM n
"""

POST_TEXT_FEATURES_SQL = r"""
WITH c AS (
  SELECT post_date, post_time, post_id, coalesce(title, '') || ' ' || coalesce(text, '') AS t FROM stored_posts
), n AS (
  SELECT post_date, post_time, post_id, t,
         CAST(len(regexp_extract_all(t, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+')) AS DOUBLE) AS words,
         CAST(greatest(len(regexp_extract_all(t, '[.!?]+')), 1) AS DOUBLE) AS sentences,
         CAST(len(regexp_extract_all(t, '[aeiouyAEIOUY]+')) AS DOUBLE) AS vowel_runs,
         len(regexp_extract_all(t, '\p{Lu}')) AS upper_letters,
         len(regexp_extract_all(t, '\p{L}')) AS letters
  FROM c
)
SELECT post_date, post_time, post_id,
       CAST(words AS INTEGER) AS word_count,
       CASE WHEN letters > 0 THEN CAST(upper_letters AS DOUBLE) / letters ELSE 0.0 END AS capital_ratio,
       CASE WHEN words > 0
            THEN 206.835 - 1.015 * words / sentences - 84.6 * greatest(vowel_runs, words) / words END AS readability,
       regexp_replace(regexp_replace(lower(t), '[^\p{L}\p{N}_\t-\r\x1c-\x20\x{85}\p{Z}.,!?''"-]', '', 'g'),
                      '([.,!?])[.,!?]+', '\1', 'g') AS normalized
FROM n
"""


def cleaned_sql(text: str) -> str:
    """Reference SQL (DuckDB dialect) for the producer's cleaning of a column."""
    return rf"""regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      coalesce({text}, ''), 'http[^\t-\r\x1c-\x20\x{{85}}\p{{Z}}]+', '', 'g'), '\[[^\n]*?\]\([^\n]*?\)', '', 'g'),
      '[^\p{{L}}\p{{N}}_\t-\r\x1c-\x20\x{{85}}\p{{Z}}.,!?''"-]', '', 'g'),
      '^[\t-\r\x1c-\x20\x{{85}}\p{{Z}}]+|[\t-\r\x1c-\x20\x{{85}}\p{{Z}}]+$', '', 'g')"""
