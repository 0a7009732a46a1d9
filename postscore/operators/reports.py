"""Summaries of the post table for dashboards and data checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import keys
from ..functions.scores import PENDING, THRESHOLD, is_pending, is_scored
from ..functions.text import combine_text
from ..schemas import KEY
from .listings import with_matched_terms
from .sizing import broadcast_if_small


def _partials(df: DataFrame, *group) -> DataFrame:
    """Additive per-group counts; ratios are formed only after the last roll-up."""
    scored = is_scored(F.col("prob_fake"))
    fake = scored & (F.col("prediction") == F.lit("Fake"))
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(scored).alias("scored"),
        F.count_if(fake).alias("fake"),
        F.sum(F.when(scored, F.col("prob_fake").cast("double"))).alias("prob_sum"),
    )


def _ratios(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "fake_share", F.when(F.col("scored") > 0, F.col("fake") / F.col("scored"))
    ).withColumn(
        "mean_prob", F.when(F.col("scored") > 0, F.col("prob_sum") / F.col("scored"))
    ).drop("prob_sum")


def fake_rate_by_subreddit_day(posts: DataFrame) -> DataFrame:
    """Per (post_date, subreddit): posts, scored, fake, fake share and mean probability."""
    return _ratios(_partials(posts, "post_date", "subreddit")).select(
        "post_date", "subreddit", "posts", "scored", "fake", "fake_share", "mean_prob"
    )


def fake_rate_by_category_day(posts: DataFrame, communities: DataFrame) -> DataFrame:
    """The same figures rolled up to community categories.

    Posts are first reduced to one row per (day, subreddit), so the join with the
    community list moves a few rows per day instead of every post, and a hot
    community never concentrates raw rows in one task.
    """
    per_sub = _partials(posts, "post_date", "subreddit")
    cats = communities.select("subreddit", "category").dropDuplicates(["subreddit"])
    joined = per_sub.join(broadcast_if_small(cats), "subreddit", "left")
    rolled = joined.groupBy("post_date", "category").agg(
        *[F.sum(c).alias(c) for c in ("posts", "scored", "fake", "prob_sum")]
    )
    return _ratios(rolled).select("post_date", "category", "posts", "scored", "fake", "fake_share", "mean_prob")


def top_links_by_day(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` links (non-empty url) posted most often, with their scores.

    Rows are first counted per (day, url) with partial aggregation, so a viral
    link never gathers its rows in one task; the per-day ranking then runs over
    one row per link, and Spark keeps only the top ``k`` of each task before the
    shuffle (WindowGroupLimit). Ties are broken by url.
    """
    from pyspark.sql import Window

    links = posts.where(F.col("url").isNotNull() & (F.length("url") > 0))
    per_link = _ratios(_partials(links, "post_date", "url"))
    w = Window.partitionBy("post_date").orderBy(F.col("posts").desc(), F.col("url").asc())
    ranked = per_link.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("post_date", "rank", "url", "posts", "scored", "fake", "fake_share", "mean_prob")


def pending_backlog_by_day(posts: DataFrame) -> DataFrame:
    """Per day: rows, pending, scored, stale (pending with an old label) and the oldest pending time."""
    pend = is_pending(F.col("prob_fake"))
    stale = pend & F.col("prediction").isNotNull()
    return posts.groupBy("post_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pend).alias("pending"),
        F.count_if(~pend).alias("scored"),
        F.count_if(stale).alias("stale"),
        F.min(F.when(pend, F.col("post_time"))).alias("oldest_pending"),
    )


def keyword_fake_rate(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Per watch term of (term): posts mentioning it, scored, fake, fake share, mean probability.

    Each post is exploded to the few terms it mentions, which are counted with
    partial aggregation; terms with no posts still get a row.
    """
    rows = posts.select("title", "text", "prob_fake", "prediction")
    found = with_matched_terms(rows, combine_text(F.col("title"), F.col("text")), terms)
    counts = _partials(found.select(F.explode("terms").alias("term"), "prob_fake", "prediction"), "term")
    full = terms.join(counts, "term", "left").select(
        "term",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("posts", "scored", "fake")],
        "prob_sum",
    )
    return _ratios(full)


def stale_predictions(posts: DataFrame) -> DataFrame:
    """Rows reset to pending (-1.0) by re-ingest that still carry a label or check time."""
    return posts.where(
        (F.col("prob_fake").cast("double") == F.lit(PENDING))
        & (F.col("prediction").isNotNull() | F.col("last_checked").isNotNull())
    ).select(*KEY, "prediction", "last_checked")


RULES = ["null_key", "duplicate_key", "date_mismatch", "bad_prob", "label_mismatch", "bad_label"]


def violations(posts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per (row, broken rule) of the post table's invariants; none for a clean table.

    Duplicate keys are found by counting per KEY (a partial aggregate) and joining
    the few duplicated keys back, rather than a window that would gather every
    row of a hot key into one task.
    """
    p = F.col("prob_fake").cast("double")
    ms_time = keys.to_millis(F.col("post_time"))
    base = posts.withColumn("_ms", ms_time)
    dup_keys = (
        base.where(F.col("post_date").isNotNull() & F.col("post_time").isNotNull() & F.col("post_id").isNotNull())
        .groupBy("post_date", "_ms", "post_id")
        .count()
        .where(F.col("count") > 1)
        .select("post_date", "_ms", "post_id", F.lit(True).alias("_dup"))
    )
    flagged = base.join(dup_keys, ["post_date", "_ms", "post_id"], "left")
    rules = F.array(
        F.when(F.col("post_date").isNull() | F.col("post_time").isNull() | F.col("post_id").isNull(), F.lit("null_key")),
        F.when(F.col("_dup"), F.lit("duplicate_key")),
        F.when(F.col("post_date") != keys.utc_date(F.col("post_time")), F.lit("date_mismatch")),
        F.when(
            F.col("prob_fake").isNotNull() & (p != F.lit(PENDING)) & (F.isnan(p) | (p < 0) | (p > 1)),
            F.lit("bad_prob"),
        ),
        F.when(
            (p >= 0)
            & ~F.isnan(p)
            & F.when(p > F.lit(threshold), F.col("prediction").eqNullSafe("Fake"))
            .otherwise(F.col("prediction").eqNullSafe("True"))
            .__invert__(),
            F.lit("label_mismatch"),
        ),
        F.when(F.col("prediction").isNotNull() & ~F.col("prediction").isin("Fake", "True"), F.lit("bad_label")),
    )
    return flagged.select(*KEY, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def score_quantiles_by_subreddit(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of prob_fake per subreddit over scored rows."""
    scored = posts.where(is_scored(F.col("prob_fake")))
    q = F.percentile_approx(F.col("prob_fake").cast("double"), [0.5, 0.9], accuracy)
    return scored.groupBy("subreddit").agg(F.count(F.lit(1)).alias("scored"), q.alias("_q")).select(
        "subreddit", "scored", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
