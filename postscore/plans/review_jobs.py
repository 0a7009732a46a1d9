"""Jobs that find copied texts and stories, reuse scores, and choose what people look at next."""

from pyspark.sql import DataFrame, SparkSession

from ..operators import repeats, review, table_jobs
from ..operators.sizing import spread
from .common import table, working_copy
from .text_jobs import cleaned_sql


def copied_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose text is posted again and again, unchanged or slightly edited, by group."""
    return repeats.copied_text_groups(spread(table(spark, data_dir, "stored_posts")))


def community_story_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which communities start stories that others repeat, how fast they spread, and how many begin as fake."""
    return repeats.community_story_flow(table(spark, data_dir, "stored_posts"))


def rescore_edited_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts edited after they were sent, with the label of both versions."""
    return review.edited_posts(table(spark, data_dir, "post_listings"))


def author_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each post, its author's earlier posts and known fakes at that time: features without hindsight."""
    return review.author_track_record(table(spark, data_dir, "stored_posts"))


def posts_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts worth labelling next: per community the 20 that the model is least sure of."""
    return review.posts_to_label(table(spark, data_dir, "stored_posts"), table(spark, data_dir, "fake_labels"))


def score_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's fake probabilities against the week before, to notice when the model no longer fits."""
    return review.score_drift_by_day(table(spark, data_dir, "stored_posts"))


def reuse_known_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post table after pending posts took the score of an identical text."""
    posts = working_copy(spark, data_dir, "reused-scores")
    table_jobs.reuse_known_scores(posts)
    return posts.read()


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the jobs return.
_WORDS = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{N}}]+')"

COMMUNITY_STORY_FLOW_SQL = rf"""
WITH told AS (
  SELECT *, array_to_string({_WORDS.format("title")}, ' ') AS story FROM stored_posts
  WHERE subreddit IS NOT NULL AND subreddit <> 'unknown' AND len({_WORDS.format("title")}) >= 3
), origin AS (
  SELECT story, subreddit AS origin, post_time AS started, coalesce(prob_fake BETWEEN 0 AND 1 AND prediction = 'Fake', false) AS fake
  FROM told QUALIFY row_number() OVER (PARTITION BY story ORDER BY post_time, subreddit, post_id, post_date) = 1
), followed AS (
  SELECT story, origin, fake, subreddit AS follower, (epoch_us(min(post_time)) - epoch_us(any_value(started))) / 3.6e9 AS hours
  FROM told JOIN origin USING (story) WHERE subreddit <> origin GROUP BY ALL
)
SELECT origin, follower, count(*) AS stories, count(*) FILTER (WHERE fake) AS fake_stories, median(hours) AS median_hours
FROM followed GROUP BY ALL
"""

RESCORE_EDITED_POSTS_SQL = rf"""
WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY polled_at, poll_id, num_comments, score, title NULLS FIRST, selftext NULLS FIRST) AS n,
         row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, poll_id DESC, num_comments DESC, score DESC, title DESC NULLS LAST, selftext DESC NULLS LAST) AS back
  FROM post_listings
), clean AS (
  SELECT id, n, back, subreddit, url, polled_at, {cleaned_sql("title")} AS t, {cleaned_sql("selftext")} AS b FROM placed WHERE n = 1 OR back = 1
), scored AS (
  SELECT *, 1 / (1 + exp(-(CAST('0x' || substr(md5(t || ' ' || b), 1, 4) AS INTEGER) - 32768) / 8192.0::DOUBLE)) AS prob FROM clean
)
SELECT l.id, l.subreddit, l.url, l.polled_at AS last_seen, f.prob AS first_prob, l.prob AS latest_prob,
       CASE WHEN f.prob > 0.85 THEN 'Fake' ELSE 'True' END AS first_prediction, CASE WHEN l.prob > 0.85 THEN 'Fake' ELSE 'True' END AS latest_prediction
FROM scored f JOIN scored l ON f.id = l.id AND f.n = 1 AND l.back = 1 WHERE f.t <> l.t OR f.b <> l.b
"""

AUTHOR_TRACK_RECORD_SQL = """
WITH p AS (SELECT * FROM stored_posts WHERE author <> 'None'), found AS (
  SELECT a.post_date, a.post_time, a.post_id, a.author, count(b.post_id) AS earlier,
         count(*) FILTER (WHERE b.prob_fake BETWEEN 0 AND 1 AND b.last_checked < a.post_time) AS known,
         count(*) FILTER (WHERE b.prob_fake BETWEEN 0 AND 1 AND b.last_checked < a.post_time AND b.prediction = 'Fake') AS fake,
         (epoch_us(any_value(a.post_time)) - epoch_us(max(b.post_time))) / 3.6e9 AS hours_since_last
  FROM p a LEFT JOIN p b ON a.author = b.author AND b.post_time < a.post_time
  GROUP BY a.post_date, a.post_time, a.post_id, a.author
)
SELECT post_date, post_time, post_id, author, earlier, known, fake, CASE WHEN known > 0 THEN fake / known END AS fake_share, hours_since_last FROM found
"""

POSTS_TO_LABEL_SQL = rf"""
WITH s AS (
  SELECT *, abs(prob_fake::DOUBLE - 0.85::DOUBLE) AS distance, array_to_string({_WORDS.format("coalesce(title, '') || ' ' || coalesce(text, '')")}, ' ') AS words
  FROM stored_posts WHERE prob_fake BETWEEN 0 AND 1
), first_of_text AS (
  SELECT * FROM s WHERE words <> '' AND words NOT IN (
    SELECT array_to_string({_WORDS.format("coalesce(title, '') || ' ' || coalesce(text, '')")}, ' ') FROM fake_labels WHERE label IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY words ORDER BY distance, post_time DESC, post_id, post_date DESC) = 1
)
SELECT post_date, post_time, post_id, subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY distance, post_time DESC, post_id, post_date DESC) AS rank, distance
FROM first_of_text QUALIFY rank <= 20
"""

SCORE_DRIFT_BY_DAY_SQL = """
WITH s AS (
  SELECT post_date, prob_fake::DOUBLE AS p, len(list_filter([1, 2, 3, 4, 5, 6, 7, 8, 9], lambda i: prob_fake::DOUBLE >= i / 10::DOUBLE)) AS bin
  FROM stored_posts WHERE prob_fake BETWEEN 0 AND 1
), sides AS (
  SELECT d.post_date, bin, p, s.post_date = d.post_date AS own FROM (SELECT DISTINCT post_date FROM s) d JOIN s ON s.post_date BETWEEN d.post_date - 7 AND d.post_date
), days AS (
  SELECT post_date, count(*) FILTER (WHERE own) AS scored, count(*) FILTER (WHERE NOT own) AS earlier,
         avg(p) FILTER (WHERE own) - avg(p) FILTER (WHERE NOT own) AS mean_change
  FROM sides GROUP BY ALL
), bins AS (
  SELECT post_date, b.bin, (count(*) FILTER (WHERE own AND s.bin = b.bin) + 0.5::DOUBLE) / (any_value(scored) + 5) AS p,
         (count(*) FILTER (WHERE NOT own AND s.bin = b.bin) + 0.5::DOUBLE) / (any_value(earlier) + 5) AS q
  FROM sides s JOIN days USING (post_date), (SELECT unnest(range(10)) AS bin) b GROUP BY ALL
)
SELECT post_date, scored, earlier, sum((p - q) * ln(p / q)) AS drift, mean_change FROM bins JOIN days USING (post_date) WHERE earlier > 0 GROUP BY ALL
"""

REUSE_KNOWN_SCORES_SQL = """
WITH s AS (SELECT *, coalesce(title, '') || ' ' || coalesce(text, '') AS combined FROM stored_posts), known AS (
  SELECT combined, last_checked AS k_checked, prediction AS k_prediction, prob_fake AS k_prob FROM s WHERE prob_fake BETWEEN 0 AND 1
  QUALIFY row_number() OVER (PARTITION BY combined ORDER BY last_checked DESC NULLS LAST, post_time DESC, post_id, post_date DESC) = 1
), joined AS (SELECT *, (prob_fake IS NULL OR prob_fake = -1) AND k_prob IS NOT NULL AS hit FROM s LEFT JOIN known USING (combined))
SELECT post_date, post_time, post_id, author, CASE WHEN hit THEN k_checked ELSE last_checked END AS last_checked,
       CASE WHEN hit THEN k_prediction ELSE prediction END AS prediction, CASE WHEN hit THEN k_prob ELSE prob_fake END AS prob_fake,
       subreddit, text, title, upvotes, url
FROM joined
"""
