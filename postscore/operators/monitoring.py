"""Figures that show where the feed, the watch list or the model needs attention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import utc_date
from ..functions.scores import THRESHOLD
from ..functions.text import clean_text, combine_text, words_of
from ..schemas import KEY, LISTING
from . import scoring as sc
from .ranking import ranked_within
from .sizing import broadcast_if_small


def compare_model_versions(outputs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per pair of model versions: how they label the posts that both scored, and how far their probabilities differ.

    The latest valid score of each post and version counts. A post's scores meet
    in one row, which is as short as the list of versions.
    """
    latest = sc.valid_scores(outputs).groupBy(*KEY, "model_version").agg(
        F.max_by("prob", F.struct("scored_at", "score_id")).alias("prob")
    )
    by_post = latest.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("model_version", "prob"))).alias("scores"))
    first = by_post.where(F.size("scores") > 1).select("scores", F.posexplode("scores").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("scores", F.col("at") + 2, F.size("scores"))).alias("b"))
    a, b = F.col("a.prob") > threshold, F.col("b.prob") > threshold
    return pairs.groupBy(F.col("a.model_version").alias("version_a"), F.col("b.model_version").alias("version_b")).agg(
        F.count("*").alias("posts"),
        F.count_if(a & b).alias("both_fake"),
        F.count_if(a & ~b).alias("only_a_fake"),
        F.count_if(~a & b).alias("only_b_fake"),
        F.count_if(~a & ~b).alias("neither_fake"),
        F.avg(F.abs(F.col("a.prob") - F.col("b.prob"))).alias("mean_difference"),
    )


def emerging_terms_by_day(posts: DataFrame, known_terms: DataFrame, k: int = 20, days: int = 7) -> DataFrame:
    """Per day, the ``k`` words whose use in posts rose most against the ``days`` before, without ``known_terms`` (term).

    The first days of the table have too short a past to compare with, and no
    rows. Posts are counted per day and word first, so a word in nearly every
    post is one row a day from then on.
    """
    words = F.array_distinct(words_of(combine_text(F.col("title"), F.col("text"))))
    counts = posts.select("post_date", F.explode(words).alias("word")).groupBy("post_date", "word").agg(F.count("*").alias("posts"))
    past = Window.partitionBy("word").orderBy(F.unix_date("post_date")).rangeBetween(-days, -1)
    counts = counts.withColumn("earlier", F.coalesce(F.sum("posts").over(past), F.lit(0)))
    start = posts.agg(F.date_add(F.min("post_date"), days)).scalar()
    known = broadcast_if_small(known_terms.select(F.col("term").alias("word")))
    new = counts.where(F.col("post_date") >= start).join(known, "word", "left_anti")
    new = new.withColumn("score", F.col("posts") / (F.col("earlier") + 10))
    top = Window.partitionBy("post_date").orderBy(F.desc("score"), F.desc("posts"), "word")
    ranked = new.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k)
    return ranked.select("post_date", "rank", "word", "posts", "earlier", "score")


def listing_coverage_gaps(listings: DataFrame) -> DataFrame:
    """Per community and poll: posts listed, posts known from earlier polls, and whether posts may have been missed.

    A listing shows only the newest posts. If none of them is known, others may
    have come and gone since the poll before: between ``gap_from`` and ``gap_to``.
    """
    poll = ["subreddit", "polled_at", "poll_id"]
    polls = listings.groupBy("subreddit", "poll_id").agg(
        F.min("polled_at").alias("polled_at"),
        F.collect_set("id").alias("ids"),  # one page of a listing
        F.min("created_utc").alias("oldest"),
        F.max("created_utc").alias("newest"),
    )
    first = polls.select(*poll, F.explode("ids").alias("id")).groupBy("subreddit", "id").agg(F.min(F.struct(*poll[1:])).alias("p"))
    new = first.groupBy("subreddit", F.col("p.polled_at").alias("polled_at"), F.col("p.poll_id").alias("poll_id")).count()
    known = F.size("ids") - F.coalesce("count", F.lit(0))
    counted = polls.join(new, poll, "left").select(*poll, "oldest", "newest", F.size("ids").alias("listed"), known.alias("known"))
    in_order = Window.partitionBy("subreddit").orderBy("polled_at", "poll_id")
    counted = counted.withColumn("before", F.lag(F.struct("newest")).over(in_order))
    gap = F.col("before").isNotNull() & (F.col("known") == 0)
    return counted.select(
        "subreddit",
        "poll_id",
        F.col("listed").cast("long").alias("listed"),
        F.col("known").cast("long").alias("known"),
        gap.alias("gap"),
        F.when(gap, F.col("before.newest")).alias("gap_from"),
        F.when(gap, F.col("oldest")).alias("gap_to"),
    )


def rising_suspect_posts(listings: DataFrame, scorer: sc.Scorer = sc.standin_scorer, threshold: float = THRESHOLD) -> DataFrame:
    """Per day, every listed post that looks fake, ranked by the votes it gained since the last day that listed it.

    A post counts with its last version of the day. Posts are scored from the
    listing itself, before they reach the post table.
    """
    order = ["polled_at", "poll_id", "num_comments", "score"]
    version = F.struct(*order, *[c for c in LISTING.fieldNames() if c not in [*order, "id"]])
    last = listings.groupBy(utc_date(F.col("polled_at")).alias("day"), "id").agg(F.max(version).alias("v"))
    last = last.select("day", "id", "v.subreddit", "v.url", "v.score", clean_text(F.col("v.title")).alias("title"), clean_text(F.col("v.selftext")).alias("text"))
    scored = sc.score_texts(last, scorer, threshold).select("day", "id", "subreddit", "url", "score", "prob")
    before = F.lag("score", 1, 0).over(Window.partitionBy("id").orderBy("day"))
    gained = scored.withColumn("gained", F.col("score").cast("long") - before)
    ranked = ranked_within(gained.where(F.col("prob") > threshold), "day", [F.desc("gained"), F.col("id")])
    return ranked.select("day", "id", "subreddit", "url", "score", "gained", "prob", "rank")
