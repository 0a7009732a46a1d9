"""Dashboard and data-quality jobs over the post table."""

from pyspark.sql import DataFrame, SparkSession

from ..operators import listings as ls
from ..operators import reports as rp
from ..operators.sizing import spread
from ..workspace import new_folder
from .common import table


def fake_rate_by_subreddit_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.fake_rate_by_subreddit_day(table(spark, data_dir, "stored_posts"))


def fake_rate_by_category_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.fake_rate_by_category_day(table(spark, data_dir, "stored_posts"), table(spark, data_dir, "communities"))


def pending_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.pending_backlog_by_day(table(spark, data_dir, "stored_posts"))


def keyword_fake_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = ls.active_terms(table(spark, data_dir, "watch_terms"))
    return rp.keyword_fake_rate(spread(table(spark, data_dir, "stored_posts")), terms)


def top_links_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-posted links of each day, with how many of their posts were scored and flagged."""
    return rp.top_links_by_day(table(spark, data_dir, "stored_posts"), 10)


def stale_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.stale_predictions(table(spark, data_dir, "stored_posts"))


def validate_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (row, broken rule) of the post table. If there are any, they are also kept in a quarantine folder."""
    found = rp.violations(table(spark, data_dir, "stored_posts")).checkpoint()
    if not found.isEmpty():
        found.write.parquet(new_folder(spark, "violations"))
    return found


def score_quantiles_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.score_quantiles_by_subreddit(table(spark, data_dir, "stored_posts"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the report jobs return. A row is scored when prob_fake is at least 0; fake when
# scored and labelled Fake.
FAKE_RATE_BY_SUBREDDIT_DAY_SQL = r"""
WITH g AS (
  SELECT post_date, subreddit, count(*) AS posts,
         count(*) FILTER (WHERE CAST(prob_fake AS DOUBLE) >= 0) AS scored,
         count(*) FILTER (WHERE CAST(prob_fake AS DOUBLE) >= 0 AND prediction = 'Fake') AS fake,
         sum(CAST(prob_fake AS DOUBLE)) FILTER (WHERE CAST(prob_fake AS DOUBLE) >= 0) AS prob_sum
  FROM stored_posts GROUP BY post_date, subreddit
)
SELECT post_date, subreddit, posts, scored, fake,
       CASE WHEN scored > 0 THEN CAST(fake AS DOUBLE) / scored END AS fake_share,
       CASE WHEN scored > 0 THEN prob_sum / scored END AS mean_prob
FROM g
"""

FAKE_RATE_BY_CATEGORY_DAY_SQL = r"""
WITH p AS (
  SELECT s.*, c.category FROM stored_posts s LEFT JOIN communities c ON s.subreddit = c.subreddit
), g AS (
  SELECT post_date, category, count(*) AS posts,
         count(*) FILTER (WHERE CAST(prob_fake AS DOUBLE) >= 0) AS scored,
         count(*) FILTER (WHERE CAST(prob_fake AS DOUBLE) >= 0 AND prediction = 'Fake') AS fake,
         sum(CAST(prob_fake AS DOUBLE)) FILTER (WHERE CAST(prob_fake AS DOUBLE) >= 0) AS prob_sum
  FROM p GROUP BY post_date, category
)
SELECT post_date, category, posts, scored, fake,
       CASE WHEN scored > 0 THEN CAST(fake AS DOUBLE) / scored END AS fake_share,
       CASE WHEN scored > 0 THEN prob_sum / scored END AS mean_prob
FROM g
"""

PENDING_BACKLOG_BY_DAY_SQL = r"""
SELECT post_date, count(*) AS rows,
       count(*) FILTER (WHERE prob_fake IS NULL OR CAST(prob_fake AS DOUBLE) = -1.0) AS pending,
       count(*) FILTER (WHERE NOT (prob_fake IS NULL OR CAST(prob_fake AS DOUBLE) = -1.0)) AS scored,
       count(*) FILTER (WHERE (prob_fake IS NULL OR CAST(prob_fake AS DOUBLE) = -1.0)
                          AND prediction IS NOT NULL) AS stale,
       min(post_time) FILTER (WHERE prob_fake IS NULL OR CAST(prob_fake AS DOUBLE) = -1.0) AS oldest_pending
FROM stored_posts GROUP BY post_date
"""

KEYWORD_FAKE_RATE_SQL = r"""
WITH terms AS (
  SELECT DISTINCT lower(regexp_replace(term, '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g'))
         AS term
  FROM watch_terms WHERE active
), t AS (SELECT term FROM terms WHERE length(term) > 0),
hits AS (
  SELECT t.term, s.prob_fake, s.prediction
  FROM t JOIN stored_posts s
    ON contains(lower(coalesce(s.title, '') || ' ' || coalesce(s.text, '')), t.term)
), g AS (
  SELECT term, count(*) AS posts,
         count(*) FILTER (WHERE CAST(prob_fake AS DOUBLE) >= 0) AS scored,
         count(*) FILTER (WHERE CAST(prob_fake AS DOUBLE) >= 0 AND prediction = 'Fake') AS fake,
         sum(CAST(prob_fake AS DOUBLE)) FILTER (WHERE CAST(prob_fake AS DOUBLE) >= 0) AS prob_sum
  FROM hits GROUP BY term
)
SELECT t.term, coalesce(g.posts, 0) AS posts, coalesce(g.scored, 0) AS scored, coalesce(g.fake, 0) AS fake,
       CASE WHEN g.scored > 0 THEN CAST(g.fake AS DOUBLE) / g.scored END AS fake_share,
       CASE WHEN g.scored > 0 THEN g.prob_sum / g.scored END AS mean_prob
FROM t LEFT JOIN g ON t.term = g.term
"""

STALE_PREDICTIONS_SQL = r"""
SELECT post_date, post_time, post_id, prediction, last_checked
FROM stored_posts
WHERE CAST(prob_fake AS DOUBLE) = -1.0 AND (prediction IS NOT NULL OR last_checked IS NOT NULL)
"""

VALIDATE_STORED_POSTS_SQL = r"""
WITH k AS (
  SELECT *, epoch_ms(post_time) AS ms,
         count(*) OVER (PARTITION BY post_date, epoch_ms(post_time), post_id) AS n
  FROM stored_posts
), r AS (
  SELECT post_date, post_time, post_id, 'null_key' AS rule FROM k
   WHERE post_date IS NULL OR post_time IS NULL OR post_id IS NULL
  UNION ALL
  SELECT post_date, post_time, post_id, 'duplicate_key' FROM k
   WHERE post_date IS NOT NULL AND post_time IS NOT NULL AND post_id IS NOT NULL AND n > 1
  UNION ALL
  SELECT post_date, post_time, post_id, 'date_mismatch' FROM k
   WHERE post_date <> CAST(timezone('UTC', post_time) AS DATE)
  UNION ALL
  SELECT post_date, post_time, post_id, 'bad_prob' FROM k
   WHERE prob_fake IS NOT NULL AND CAST(prob_fake AS DOUBLE) <> -1.0
     AND (isnan(prob_fake) OR prob_fake < 0 OR prob_fake > 1)
  UNION ALL
  SELECT post_date, post_time, post_id, 'label_mismatch' FROM k
   WHERE CAST(prob_fake AS DOUBLE) >= 0 AND NOT isnan(prob_fake)
     AND prediction IS DISTINCT FROM (CASE WHEN CAST(prob_fake AS DOUBLE) > 0.85 THEN 'Fake' ELSE 'True' END)
  UNION ALL
  SELECT post_date, post_time, post_id, 'bad_label' FROM k
   WHERE prediction IS NOT NULL AND prediction NOT IN ('Fake', 'True')
)
SELECT * FROM r
"""

TOP_LINKS_BY_DAY_SQL = r"""
WITH g AS (
  SELECT post_date, url, count(*) AS posts,
         count(*) FILTER (WHERE CAST(prob_fake AS DOUBLE) >= 0) AS scored,
         count(*) FILTER (WHERE CAST(prob_fake AS DOUBLE) >= 0 AND prediction = 'Fake') AS fake,
         sum(CAST(prob_fake AS DOUBLE)) FILTER (WHERE CAST(prob_fake AS DOUBLE) >= 0) AS prob_sum
  FROM stored_posts WHERE url IS NOT NULL AND length(url) > 0 GROUP BY post_date, url
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY post_date ORDER BY posts DESC, url ASC) AS INTEGER) AS rank FROM g
)
SELECT post_date, rank, url, posts, scored, fake,
       CASE WHEN scored > 0 THEN CAST(fake AS DOUBLE) / scored END AS fake_share,
       CASE WHEN scored > 0 THEN prob_sum / scored END AS mean_prob
FROM r WHERE rank <= 10
"""
