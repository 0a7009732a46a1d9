"""Scoring jobs: selection, probabilities, labels and merges into the post table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scores import THRESHOLD, label, sigmoid, softmax_fake
from ..functions.text import combine_text
from ..operators import inference as inf
from ..operators import scoring as sc
from ..operators import table_jobs as tj
from ..operators.sizing import spread
from ..schemas import KEY
from ..workspace import new_folder
from .common import CHECKED_TS, DAY, table, working_copy
from .text_jobs import text_features


def _posts(spark, data_dir):
    return table(spark, data_dir, "stored_posts")


def scan_day_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.scan_day(_posts(spark, data_dir), DAY)


def topk_recent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.topk_recent(sc.scan_day(_posts(spark, data_dir), DAY))


def select_pending_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.select_pending_batch(sc.scan_day(_posts(spark, data_dir), DAY))


def filter_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.pending(_posts(spark, data_dir)).select(*KEY, "prob_fake")


def scan_pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.pending(_posts(spark, data_dir)).select(*KEY, "title", "text", "prob_fake")


def softmax_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs = table(spark, data_dir, "model_outputs")
    return outputs.select("score_id", softmax_fake(F.col("logits")).alias("prob"))


def filter_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.valid_scores(table(spark, data_dir, "model_outputs")).select("score_id", *KEY, "prob")


def label_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = sc.valid_scores(table(spark, data_dir, "model_outputs"))
    return valid.select(
        "score_id", label(F.col("prob"), THRESHOLD).alias("prediction"), F.col("prob").cast("float").alias("prob_fake")
    )


def update_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows a merge of the model outputs would change, with their new values."""
    updates = tj.model_output_updates(table(spark, data_dir, "model_outputs"))
    return sc.changed_rows(_posts(spark, data_dir), updates)


def count_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of one scoring pass over the registered day, without writing."""
    work = sc.select_pending_batch(sc.scan_day(_posts(spark, data_dir), DAY))
    return sc.pass_report(sc.score_texts(work))


def classify_pending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scoring pass written to a copy of the post table; returns the table after it."""
    t = working_copy(spark, data_dir, "classify")
    tj.classify_pass(t, DAY, CHECKED_TS)
    return t.read()


def classify_until_drained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring passes until one writes nothing; one report row per pass."""
    t = working_copy(spark, data_dir, "drain")
    reports = tj.classify_until_drained(t, DAY, CHECKED_TS)
    rows = [(i + 1, r.attempted, r.written, r.rejected) for i, r in enumerate(reports)]
    return spark.createDataFrame(rows, "pass int, attempted bigint, written bigint, rejected bigint")


def backfill_pending_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = working_copy(spark, data_dir, "backfill")
    tj.backfill(t, CHECKED_TS)
    return t.read()


def apply_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = working_copy(spark, data_dir, "merge-outputs")
    tj.apply_model_outputs(t, table(spark, data_dir, "model_outputs"), new_folder(spark, "unknown-scores"))
    return t.read()


def model_batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two logits per post from a classifier loaded once per worker (the stand-in model here)."""
    posts = spread(_posts(spark, data_dir)).select(
        *KEY, combine_text(F.col("title"), F.col("text")).alias("combined_text")
    )
    return inf.model_scorer()(posts, "combined_text").select(*KEY, "combined_text", "logits")


# Default weights of the feature-aware score: text logit, word count, capital ratio, readability.
FEATURE_WEIGHTS = {"w_text": 1.0, "w_words": 0.0, "w_caps": 1.0, "w_read": -0.01, "bias": 0.0}


def score_with_features(spark: SparkSession, data_dir: str, **weights) -> DataFrame:
    """Sigmoid over the external text logit plus weighted text features."""
    w = {**FEATURE_WEIGHTS, **weights}
    winners = sc.latest_model_outputs(table(spark, data_dir, "model_outputs"))
    z0, z1 = F.get(F.col("logits"), 0), F.get(F.col("logits"), 1)
    ok = (F.size("logits") == 2) & z0.isNotNull() & z1.isNotNull() & ~F.isnan(z0) & ~F.isnan(z1)
    logits = winners.where(F.col("logits").isNotNull() & ok).select(*KEY, (z1 - z0).alias("text_logit"))
    # Join first, so that text features are computed only for posts that have a score.
    posts = _posts(spark, data_dir).join(logits, KEY, "left_semi")
    j = logits.join(text_features(posts), KEY)
    z = (
        F.lit(w["bias"])
        + F.lit(w["w_text"]) * F.col("text_logit")
        + F.lit(w["w_words"]) * F.coalesce(F.col("word_count").cast("double"), F.lit(0.0))
        + F.lit(w["w_caps"]) * F.coalesce(F.col("capital_ratio"), F.lit(0.0))
        + F.lit(w["w_read"]) * F.coalesce(F.col("readability"), F.lit(0.0))
    )
    return j.select(*KEY, sigmoid(z).alias("prob")).withColumn("is_fake", F.col("prob") > F.lit(0.5))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the scoring jobs return. Day 2026-03-02, a window of 150 rows, 50 per pass,
# threshold 0.85, check time 2026-03-02 12:00:20 UTC. The stand-in model's fake
# probability is 1 / (1 + exp(-(h - 32768) / 8192)), h the first four hex digits
# of the MD5 of the combined text.
SCAN_DAY_PARTITION_SQL = r"""
SELECT post_id, title, text, prob_fake, post_time FROM stored_posts WHERE post_date = DATE '2026-03-02'
"""

TOPK_RECENT_POSTS_SQL = r"""
SELECT * FROM (
  SELECT post_id, title, text, prob_fake, post_time,
         CAST(row_number() OVER (ORDER BY post_time DESC, post_id ASC) AS INTEGER) AS rank
  FROM stored_posts WHERE post_date = DATE '2026-03-02'
) WHERE rank <= 150
"""

SELECT_PENDING_BATCH_SQL = r"""
WITH w AS (
  SELECT post_id, title, text, prob_fake, post_time,
         row_number() OVER (ORDER BY post_time DESC, post_id ASC) AS pos
  FROM stored_posts WHERE post_date = DATE '2026-03-02'
), p AS (
  SELECT post_id, title, text, prob_fake, post_time,
         CAST(row_number() OVER (ORDER BY pos) AS INTEGER) AS rank
  FROM w WHERE pos <= 150 AND (prob_fake IS NULL OR CAST(prob_fake AS DOUBLE) = -1.0)
)
SELECT * FROM p WHERE rank <= 50
"""

FILTER_PENDING_SQL = r"""
SELECT post_date, post_time, post_id, prob_fake FROM stored_posts
WHERE prob_fake IS NULL OR CAST(prob_fake AS DOUBLE) = -1.0
"""

SCAN_PENDING_BACKLOG_SQL = r"""
SELECT post_date, post_time, post_id, title, text, prob_fake FROM stored_posts
WHERE prob_fake IS NULL OR CAST(prob_fake AS DOUBLE) = -1.0
"""

SOFTMAX_PROBABILITY_SQL = r"""
SELECT score_id,
       CASE WHEN logits IS NULL OR len(logits) <> 2 OR logits[1] IS NULL OR logits[2] IS NULL
                 OR isnan(logits[1]) OR isnan(logits[2]) THEN NULL
            ELSE exp(logits[2] - greatest(logits[1], logits[2]))
                 / (exp(logits[1] - greatest(logits[1], logits[2])) + exp(logits[2] - greatest(logits[1], logits[2])))
       END AS prob
FROM model_outputs
"""

FILTER_VALID_SCORES_SQL = r"""
WITH s AS (
  SELECT score_id, post_date, post_time, post_id,
         CASE WHEN logits IS NULL OR len(logits) <> 2 OR logits[1] IS NULL OR logits[2] IS NULL
                   OR isnan(logits[1]) OR isnan(logits[2]) THEN NULL
              ELSE exp(logits[2] - greatest(logits[1], logits[2]))
                   / (exp(logits[1] - greatest(logits[1], logits[2])) + exp(logits[2] - greatest(logits[1], logits[2])))
         END AS prob
  FROM model_outputs
)
SELECT * FROM s WHERE prob IS NOT NULL AND NOT isnan(prob)
"""

LABEL_BY_THRESHOLD_SQL = r"""
WITH s AS (
  SELECT score_id,
         CASE WHEN logits IS NULL OR len(logits) <> 2 OR logits[1] IS NULL OR logits[2] IS NULL
                   OR isnan(logits[1]) OR isnan(logits[2]) THEN NULL
              ELSE exp(logits[2] - greatest(logits[1], logits[2]))
                   / (exp(logits[1] - greatest(logits[1], logits[2])) + exp(logits[2] - greatest(logits[1], logits[2])))
         END AS prob
  FROM model_outputs
)
SELECT score_id, CASE WHEN prob > 0.85 THEN 'Fake' ELSE 'True' END AS prediction, CAST(prob AS FLOAT) AS prob_fake
FROM s WHERE prob IS NOT NULL AND NOT isnan(prob)
"""

# Winning valid model output per key, as updates.
_MODEL_UPDATES = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_date, post_time, post_id
                               ORDER BY scored_at DESC, score_id DESC) AS r
  FROM model_outputs
), win AS (
  SELECT post_date, post_time, post_id, scored_at,
         CASE WHEN logits IS NULL OR len(logits) <> 2 OR logits[1] IS NULL OR logits[2] IS NULL
                   OR isnan(logits[1]) OR isnan(logits[2]) THEN NULL
              ELSE exp(logits[2] - greatest(logits[1], logits[2]))
                   / (exp(logits[1] - greatest(logits[1], logits[2])) + exp(logits[2] - greatest(logits[1], logits[2])))
         END AS prob
  FROM ranked WHERE r = 1
), u AS (
  SELECT post_date, post_time, post_id, CAST(prob AS FLOAT) AS new_prob,
         CASE WHEN prob > 0.85 THEN 'Fake' ELSE 'True' END AS new_pred, scored_at AS new_checked
  FROM win WHERE prob IS NOT NULL AND NOT isnan(prob)
)
"""

UPDATE_SCORES_SQL = _MODEL_UPDATES + r"""
SELECT s.post_date, s.post_time, s.post_id, s.author, u.new_checked AS last_checked, u.new_pred AS prediction,
       u.new_prob AS prob_fake, s.subreddit, s.text, s.title, s.upvotes, s.url
FROM stored_posts s JOIN u USING (post_date, post_time, post_id)
"""

APPLY_MODEL_OUTPUTS_SQL = _MODEL_UPDATES + r"""
SELECT s.post_date, s.post_time, s.post_id, s.author,
       CASE WHEN u.new_prob IS NOT NULL THEN u.new_checked ELSE s.last_checked END AS last_checked,
       CASE WHEN u.new_prob IS NOT NULL THEN u.new_pred ELSE s.prediction END AS prediction,
       CASE WHEN u.new_prob IS NOT NULL THEN u.new_prob ELSE s.prob_fake END AS prob_fake,
       s.subreddit, s.text, s.title, s.upvotes, s.url
FROM stored_posts s LEFT JOIN u USING (post_date, post_time, post_id)
"""

# Pending rows of the pass's work set (or of every date), scored by the stand-in model.
_PASS_WORK = r"""
WITH w AS (
  SELECT post_date, post_time, post_id, prob_fake,
         row_number() OVER (ORDER BY post_time DESC, post_id ASC) AS pos
  FROM stored_posts WHERE post_date = DATE '2026-03-02'
), p AS (
  SELECT post_date, post_time, post_id, row_number() OVER (ORDER BY pos) AS n
  FROM w WHERE pos <= 150 AND (prob_fake IS NULL OR CAST(prob_fake AS DOUBLE) = -1.0)
), work AS (SELECT post_date, post_time, post_id FROM p WHERE n <= 50)
"""

_BACKLOG_WORK = r"""
WITH work AS (
  SELECT post_date, post_time, post_id FROM stored_posts
  WHERE prob_fake IS NULL OR CAST(prob_fake AS DOUBLE) = -1.0
)
"""

_STANDIN_SCORES = r"""
, scored AS (
  SELECT s.post_date, s.post_time, s.post_id,
         1.0 / (1.0 + exp(-(CAST(CAST('0x' || substr(md5(coalesce(s.title, '') || ' ' || coalesce(s.text, '')), 1, 4)
                                       AS INTEGER) AS DOUBLE) - 32768.0) / 8192.0)) AS prob
  FROM stored_posts s SEMI JOIN work USING (post_date, post_time, post_id)
)
"""

_WRITE_BACK = r"""
SELECT s.post_date, s.post_time, s.post_id, s.author,
       CASE WHEN u.prob IS NOT NULL THEN TIMESTAMPTZ '2026-03-02 12:00:20+00' ELSE s.last_checked END AS last_checked,
       CASE WHEN u.prob IS NOT NULL THEN (CASE WHEN u.prob > 0.85 THEN 'Fake' ELSE 'True' END)
            ELSE s.prediction END AS prediction,
       CASE WHEN u.prob IS NOT NULL THEN CAST(u.prob AS FLOAT) ELSE s.prob_fake END AS prob_fake,
       s.subreddit, s.text, s.title, s.upvotes, s.url
FROM stored_posts s LEFT JOIN scored u USING (post_date, post_time, post_id)
"""

CLASSIFY_PENDING_POSTS_SQL = _PASS_WORK + _STANDIN_SCORES + _WRITE_BACK

BACKFILL_PENDING_SCORES_SQL = _BACKLOG_WORK + _STANDIN_SCORES + _WRITE_BACK

COUNT_CLASSIFIED_SQL = _PASS_WORK + _STANDIN_SCORES + r"""
SELECT count(*) AS attempted,
       count(*) FILTER (WHERE prob IS NOT NULL AND NOT isnan(prob)) AS written,
       count(*) FILTER (WHERE prob IS NULL OR isnan(prob)) AS rejected
FROM scored
"""

# Default weights: text logit 1.0, word count 0.0, capital ratio 1.0, readability -0.01, bias 0.0.
SCORE_WITH_FEATURES_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_date, post_time, post_id
                               ORDER BY scored_at DESC, score_id DESC) AS r
  FROM model_outputs
), win AS (
  SELECT post_date, post_time, post_id, logits[2] - logits[1] AS text_logit
  FROM ranked
  WHERE r = 1 AND logits IS NOT NULL AND len(logits) = 2 AND logits[1] IS NOT NULL AND logits[2] IS NOT NULL
    AND NOT isnan(logits[1]) AND NOT isnan(logits[2])
), c AS (
  SELECT post_date, post_time, post_id, coalesce(title, '') || ' ' || coalesce(text, '') AS t FROM stored_posts
), f AS (
  SELECT post_date, post_time, post_id,
         CAST(len(regexp_extract_all(t, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+')) AS DOUBLE) AS words,
         CAST(greatest(len(regexp_extract_all(t, '[.!?]+')), 1) AS DOUBLE) AS sentences,
         CAST(len(regexp_extract_all(t, '[aeiouyAEIOUY]+')) AS DOUBLE) AS vowel_runs,
         len(regexp_extract_all(t, '\p{Lu}')) AS upper_letters,
         len(regexp_extract_all(t, '\p{L}')) AS letters
  FROM c
), feats AS (
  SELECT post_date, post_time, post_id, words,
         CASE WHEN letters > 0 THEN CAST(upper_letters AS DOUBLE) / letters ELSE 0.0 END AS caps,
         CASE WHEN words > 0
              THEN 206.835 - 1.015 * words / sentences - 84.6 * greatest(vowel_runs, words) / words END AS readability
  FROM f
), z AS (
  SELECT w.post_date, w.post_time, w.post_id,
         0.0 + 1.0 * w.text_logit + 0.0 * coalesce(x.words, 0.0) + 1.0 * coalesce(x.caps, 0.0)
             - 0.01 * coalesce(x.readability, 0.0) AS z
  FROM win w JOIN feats x USING (post_date, post_time, post_id)
)
SELECT post_date, post_time, post_id, 1.0 / (1.0 + exp(-z)) AS prob, 1.0 / (1.0 + exp(-z)) > 0.5 AS is_fake FROM z
"""
