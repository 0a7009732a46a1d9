"""Jobs that watch the feed, the watch list and the model, and trace texts that come back."""

from pyspark.sql import DataFrame, SparkSession

from ..operators import monitoring as mon
from ..operators import repeats as rep
from ..operators.listings import active_terms
from ..operators.sizing import spread
from .common import table
from .text_jobs import cleaned_sql


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two model versions label the same post differently."""
    return mon.compare_model_versions(table(spark, data_dir, "model_outputs"))


def emerging_terms_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates for the watch list: per day, the words whose use rose most against the week before."""
    return mon.emerging_terms_by_day(spread(table(spark, data_dir, "stored_posts")), active_terms(table(spark, data_dir, "watch_terms")))


def listing_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where polls were too far apart to see every post of a community."""
    return mon.listing_coverage_gaps(table(spark, data_dir, "post_listings"))


def rising_suspect_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to look at first each day: listed posts that look fake, by votes gained."""
    return mon.rising_suspect_posts(table(spark, data_dir, "post_listings"))


def known_fake_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts that repeat a text already labelled fake, whole or within a longer post."""
    return rep.known_fake_matches(spread(table(spark, data_dir, "stored_posts")), table(spark, data_dir, "fake_labels"))


def _phrases(words: str) -> str:
    return f"list_distinct([{words}[i:i + 2] for i in range(1, len({words}) - 1)])"


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the jobs return.
COMPARE_MODEL_VERSIONS_SQL = r"""
WITH s AS (
  SELECT *, 1 / (1 + exp(logits[1] - logits[2])) AS prob FROM model_outputs
  WHERE len(logits) = 2 AND NOT isnan(logits[1]) AND NOT isnan(logits[2])
), w AS (
  SELECT post_date, post_time, post_id, model_version, prob FROM s WHERE NOT isnan(prob)
  QUALIFY row_number() OVER (PARTITION BY post_date, post_time, post_id, model_version ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS posts,
       count(*) FILTER (WHERE a.prob > 0.85 AND b.prob > 0.85) AS both_fake,
       count(*) FILTER (WHERE a.prob > 0.85 AND b.prob <= 0.85) AS only_a_fake,
       count(*) FILTER (WHERE a.prob <= 0.85 AND b.prob > 0.85) AS only_b_fake,
       count(*) FILTER (WHERE a.prob <= 0.85 AND b.prob <= 0.85) AS neither_fake,
       avg(abs(a.prob - b.prob)) AS mean_difference
FROM w a JOIN w b USING (post_date, post_time, post_id) WHERE a.model_version < b.model_version
GROUP BY ALL
"""

EMERGING_TERMS_BY_DAY_SQL = r"""
WITH w AS (
  SELECT post_date, unnest(list_distinct(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(text, '')), '[\p{L}\p{N}]+'))) AS word
  FROM stored_posts
), c AS (SELECT post_date, word, count(*) AS posts FROM w GROUP BY ALL
), e AS (
  SELECT *, CAST(coalesce((SELECT sum(p.posts) FROM c p WHERE p.word = c.word AND p.post_date BETWEEN c.post_date - 7 AND c.post_date - 1), 0) AS BIGINT) AS earlier
  FROM c WHERE post_date >= (SELECT min(post_date) + 7 FROM stored_posts)
    AND word NOT IN (SELECT lower(regexp_replace(term, '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g')) FROM watch_terms WHERE active)
)
SELECT post_date, CAST(row_number() OVER (PARTITION BY post_date ORDER BY posts / (10.0 + earlier)::DOUBLE DESC, posts DESC, word) AS INTEGER) AS rank,
       word, posts, earlier, posts / (10.0 + earlier)::DOUBLE AS score
FROM e QUALIFY rank <= 20
"""

LISTING_COVERAGE_GAPS_SQL = r"""
WITH p AS (
  SELECT subreddit, poll_id, min(polled_at) AS seen_at, count(DISTINCT id) AS listed, min(created_utc) AS oldest, max(created_utc) AS newest
  FROM post_listings GROUP BY ALL
), i AS (SELECT DISTINCT subreddit, poll_id, id, seen_at FROM post_listings JOIN p USING (subreddit, poll_id)
), k AS (
  SELECT subreddit, poll_id, count(*) AS known FROM i
  WHERE EXISTS (SELECT 1 FROM i e WHERE e.subreddit = i.subreddit AND e.id = i.id AND (e.seen_at < i.seen_at OR (e.seen_at = i.seen_at AND e.poll_id < i.poll_id)))
  GROUP BY ALL
), g AS (
  SELECT p.*, coalesce(known, 0) AS known, lag(newest) OVER w AS before, row_number() OVER w > 1 AND coalesce(known, 0) = 0 AS gap
  FROM p LEFT JOIN k USING (subreddit, poll_id) WINDOW w AS (PARTITION BY subreddit ORDER BY seen_at, poll_id)
)
SELECT subreddit, poll_id, listed, known, gap, CASE WHEN gap THEN before END AS gap_from, CASE WHEN gap THEN oldest END AS gap_to FROM g
"""

RISING_SUSPECT_POSTS_SQL = rf"""
WITH v AS (
  SELECT *, CAST(timezone('UTC', polled_at) AS DATE) AS day FROM post_listings
  QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY polled_at DESC, poll_id DESC, num_comments DESC, score DESC) = 1
), s AS (
  SELECT *, score - coalesce(lag(score) OVER (PARTITION BY id ORDER BY day), 0) AS gained,
         1 / (1 + exp(-(CAST('0x' || substr(md5({cleaned_sql("title")} || ' ' || {cleaned_sql("selftext")}), 1, 4) AS INTEGER) - 32768) / 8192.0::DOUBLE)) AS prob
  FROM v
)
SELECT day, id, subreddit, url, score, CAST(gained AS BIGINT) AS gained, prob,
       CAST(row_number() OVER (PARTITION BY day ORDER BY gained DESC, id) AS INTEGER) AS rank
FROM s WHERE prob > 0.85
"""

KNOWN_FAKE_MATCHES_SQL = rf"""
WITH fw AS (
  SELECT sample_id, regexp_extract_all(lower({cleaned_sql("text")}), '[\p{{L}}\p{{N}}]+') AS w FROM fake_labels WHERE label = 1
), f AS (SELECT sample_id, {_phrases("w")} AS p FROM fw WHERE len(w) >= 3
), sw AS (
  SELECT post_date, post_time, post_id, regexp_extract_all(lower({cleaned_sql("text")}), '[\p{{L}}\p{{N}}]+') AS w FROM stored_posts
), fp AS (SELECT sample_id, len(p) AS n, unnest(p) AS phrase FROM f
), sp AS (SELECT post_date, post_time, post_id, unnest({_phrases("w")}) AS phrase FROM sw WHERE len(w) >= 3
), m AS (
  SELECT post_date, post_time, post_id, sample_id, count(*) / n::DOUBLE AS share
  FROM sp JOIN fp USING (phrase) GROUP BY post_date, post_time, post_id, sample_id, n HAVING 5 * count(*) >= 4 * n
)
SELECT post_date, post_time, post_id, count(*) AS fakes, first(sample_id ORDER BY share DESC, sample_id) AS best_sample_id, max(share) AS overlap
FROM m GROUP BY ALL
"""
