"""Producer jobs over landed listing snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.messages import encode
from ..operators import listings as ls
from ..operators import producer as pr
from ..operators.sizing import spread
from ..workspace import new_folder
from ..schemas import SENT_MESSAGE
from .common import K_NEWEST, TOPIC, table

SENT = SENT_MESSAGE.fieldNames()


def source_post_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing snapshots read with the declared schema, unchanged."""
    return table(spark, data_dir, "post_listings")


def filter_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    allowed = ls.allowed_subreddits(table(spark, data_dir, "communities"))
    return ls.filter_subreddits(table(spark, data_dir, "post_listings"), allowed)


def newest_per_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    # A post can stay among the newest for months; no task completes more than a day of its polls.
    listed, contents = ls.without_content(table(spark, data_dir, "post_listings"), F.to_date("polled_at"))
    return ls.with_content(ls.newest_per_subreddit(listed, K_NEWEST), contents)


def anti_join_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.anti_join_seen(table(spark, data_dir, "post_listings"), table(spark, data_dir, "seen_ids"))


def project_post_message(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.project_post_message(spread(table(spark, data_dir, "post_listings")))


def json_encode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shaped messages with their UTF-8 JSON value."""
    msgs = ls.project_post_message(spread(table(spark, data_dir, "post_listings")))
    return msgs.withColumn("value", encode(*SENT))


def produce_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sweep over the landed listings: the messages it publishes.

    The seen-id table and the topic are working copies under the checkpoint
    folder; the sweep publishes to the topic and records the emitted ids.
    """
    seen_path = new_folder(spark, "seen-ids")
    table(spark, data_dir, "seen_ids").write.parquet(seen_path)
    return pr.sweep(
        table(spark, data_dir, "post_listings"), table(spark, data_dir, "communities"),
        seen_path, new_folder(spark, "topic"), TOPIC,
    )


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = ls.active_terms(table(spark, data_dir, "watch_terms"))
    return ls.filter_keywords(spread(table(spark, data_dir, "post_listings")), terms)


def listing_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.edit_history(table(spark, data_dir, "post_listings"))


def approx_distinct_authors_by_subreddit_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.approx_authors_by_day(table(spark, data_dir, "post_listings"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the listing jobs return.
FILTER_SUBREDDITS_SQL = r"""
SELECT l.* FROM post_listings l
WHERE l.subreddit IN (SELECT subreddit FROM communities WHERE allowed AND subreddit IS NOT NULL)
"""

NEWEST_PER_SUBREDDIT_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM post_listings), r AS (
  SELECT *, CAST(row_number() OVER (
           PARTITION BY poll_id, subreddit
           ORDER BY created_utc DESC NULLS LAST, id ASC NULLS LAST, polled_at NULLS LAST, title NULLS LAST,
                    selftext NULLS LAST, author NULLS LAST, score NULLS LAST, url NULLS LAST,
                    is_self NULLS LAST, num_comments NULLS LAST) AS INTEGER) AS rank
  FROM d
)
SELECT * FROM r WHERE rank <= 10
"""

ANTI_JOIN_SEEN_SQL = r"""
WITH d AS (
  SELECT DISTINCT * FROM post_listings WHERE id NOT IN (SELECT id FROM seen_ids)
), r AS (
  SELECT *, row_number() OVER (
           PARTITION BY id
           ORDER BY polled_at NULLS FIRST, poll_id NULLS FIRST, num_comments NULLS FIRST, score NULLS FIRST,
                    subreddit NULLS FIRST, title NULLS FIRST, selftext NULLS FIRST, author NULLS FIRST,
                    url NULLS FIRST, created_utc NULLS FIRST, is_self NULLS FIRST) AS r
  FROM d
)
SELECT id, poll_id, polled_at, subreddit, title, selftext, author, score, url, created_utc, is_self, num_comments
FROM r WHERE r = 1
"""

LISTING_EDIT_HISTORY_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM post_listings), o AS (
  SELECT id, polled_at, selftext,
         row_number() OVER (PARTITION BY id ORDER BY polled_at, poll_id, num_comments, score,
                                                      selftext NULLS FIRST) AS first_pos,
         row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, poll_id DESC, num_comments DESC,
                                                      score DESC, selftext DESC NULLS LAST) AS last_pos
  FROM d
), g AS (
  SELECT id,
         CAST(count(DISTINCT selftext) + max(CASE WHEN selftext IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS versions,
         min(polled_at) AS first_seen, max(polled_at) AS last_seen
  FROM o GROUP BY id
)
SELECT g.id, g.versions, g.first_seen, g.last_seen, f.selftext AS first_text, l.selftext AS last_text
FROM g JOIN o f ON f.id = g.id AND f.first_pos = 1 JOIN o l ON l.id = g.id AND l.last_pos = 1
WHERE g.versions >= 2
"""

FILTER_KEYWORDS_SQL = r"""
WITH terms AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g'))
         AS term
  FROM watch_terms WHERE active
), t AS (SELECT term FROM terms WHERE length(term) > 0),
l AS (
  SELECT row_number() OVER () AS rid, id, poll_id,
         lower(coalesce(title, '') || ' ' || coalesce(selftext, '')) AS c
  FROM post_listings
)
SELECT l.id, l.poll_id, CAST(count(*) AS INTEGER) AS matched
FROM l JOIN t ON contains(l.c, t.term)
GROUP BY l.rid, l.id, l.poll_id
"""

PROJECT_POST_MESSAGE_SQL = r"""
SELECT id,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(title, ''),
         'http[^\t-\r\x1c-\x20\x{85}\p{Z}]+', '', 'g'), '\[[^\n]*?\]\([^\n]*?\)', '', 'g'),
         '[^\p{L}\p{N}_\t-\r\x1c-\x20\x{85}\p{Z}.,!?''"-]', '', 'g'),
         '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g') AS title,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(selftext, ''),
         'http[^\t-\r\x1c-\x20\x{85}\p{Z}]+', '', 'g'), '\[[^\n]*?\]\([^\n]*?\)', '', 'g'),
         '[^\p{L}\p{N}_\t-\r\x1c-\x20\x{85}\p{Z}.,!?''"-]', '', 'g'),
         '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g') AS text,
       coalesce(author, 'None') AS author, subreddit, score AS upvotes, url, created_utc, is_self, num_comments
FROM post_listings
"""

SOURCE_POST_LISTINGS_SQL = r"""
SELECT * FROM post_listings
"""

# The exact streaming de-duplication equals the earliest sighting of every id.
FIRST_SIGHTING_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM post_listings), r AS (
  SELECT *, row_number() OVER (
           PARTITION BY id
           ORDER BY polled_at NULLS FIRST, poll_id NULLS FIRST, num_comments NULLS FIRST, score NULLS FIRST,
                    subreddit NULLS FIRST, title NULLS FIRST, selftext NULLS FIRST, author NULLS FIRST,
                    url NULLS FIRST, created_utc NULLS FIRST, is_self NULLS FIRST) AS r
  FROM d
)
SELECT id, poll_id, polled_at, subreddit, title, selftext, author, score, url, created_utc, is_self, num_comments
FROM r WHERE r = 1
"""
