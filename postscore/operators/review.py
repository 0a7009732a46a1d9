"""What people look at next: posts to label by hand, edits that change a label, the record of an author, drifting scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scores import THRESHOLD, is_scored, label, softmax_fake
from ..functions.text import clean_text, combine_text, words_of
from ..schemas import KEY
from . import scoring as sc
from .ranking import totals_before
from .sizing import broadcast_if_small

BINS = 10


def has_score(prob_fake: Column) -> Column:
    """Whether a stored post has a probability, from 0 to 1."""
    return is_scored(prob_fake) & (prob_fake <= 1)


def edited_posts(listings: DataFrame, scorer: sc.Scorer = sc.standin_scorer, threshold: float = THRESHOLD) -> DataFrame:
    """Listed posts whose cleaned text changed after the first version, the one that is sent, with the scores of both versions.

    The first and the last version are aggregates, so a post shown in thousands of polls is reduced before it is shuffled.
    """
    version = F.struct("polled_at", "poll_id", "num_comments", "score", "title", "selftext", "subreddit", "url")
    posts = listings.groupBy("id").agg(F.min(version).alias("first"), F.max(version).alias("latest"))
    posts = posts.where(~F.struct("first.title", "first.selftext").eqNullSafe(F.struct("latest.title", "latest.selftext")))
    for side in ("first", "latest"):
        both = F.struct(*[clean_text(F.col(f"{side}.{c}")).alias(c) for c in ("title", "selftext")])
        posts = posts.withColumn(f"{side}_clean", both)
    edited = posts.where(F.col("first_clean") != F.col("latest_clean"))
    for side in ("first", "latest"):
        text = combine_text(F.col(f"{side}_clean.title"), F.col(f"{side}_clean.selftext"))
        edited = scorer(edited.withColumn("_text", text), "_text").withColumn(f"{side}_prob", softmax_fake(F.col("logits"))).drop("logits")
    labels = [label(F.col(f"{side}_prob"), threshold).alias(f"{side}_prediction") for side in ("first", "latest")]
    return edited.select("id", "latest.subreddit", "latest.url", F.col("latest.polled_at").alias("last_seen"), "first_prob", "latest_prob", *labels)


def author_track_record(posts: DataFrame) -> DataFrame:
    """For each post with an author, what was known about the author just before it appeared.

    A post counts once it is older; its label counts once the post is older and was checked by then.
    Authors with very many posts are spread over several tasks.
    """
    scored = has_score(F.col("prob_fake")) & F.col("last_checked").isNotNull()
    at, checked = F.unix_micros("post_time"), F.unix_micros("last_checked")
    event = lambda time, row, post, known, fake: F.struct(
        time.alias("time"), row.alias("row"), F.lit(post).alias("earlier"), F.lit(known).alias("known"), fake.cast("int").alias("fake"), F.when(F.lit(post == 1), at).alias("last")
    )
    appears = event(at, F.struct(*KEY), 1, 0, F.lit(0))
    judged = event(F.greatest(at, checked), F.lit(None).cast(posts.select(F.struct(*KEY)).schema[0].dataType), 0, 1, F.coalesce(F.col("prediction") == "Fake", F.lit(False)))
    events = posts.where("author is not null and author != 'None'").select("author", F.explode(F.array_compact(F.array(appears, F.when(scored, judged)))).alias("e"))
    found = totals_before(events.select("author", "e.*"), "author", "time", ["earlier", "known", "fake"], "last").where("row is not null")
    share = F.when(F.col("before.known") > 0, F.col("before.fake") / F.col("before.known"))
    hours = (F.col("time") - F.col("before.last")) / 3.6e9
    return found.select("row.*", "author", "before.earlier", "before.known", "before.fake", share.alias("fake_share"), hours.alias("hours_since_last"))


def posts_to_label(posts: DataFrame, labels: DataFrame, k: int = 20, threshold: float = THRESHOLD) -> DataFrame:
    """Per community the ``k`` scored posts closest to the threshold, each text once and none that is already labelled."""

    def keyed(rows: DataFrame) -> DataFrame:
        words = words_of(combine_text(F.col("title"), F.col("text")))
        return rows.withColumn("_words", words).where(F.size("_words") > 0).withColumn("text_key", F.sha2(F.array_join("_words", " "), 256))

    distance = F.abs(F.col("prob_fake").cast("double") - threshold)
    # The smallest comes first: nearest to the threshold, then newest.
    place = F.struct(distance.alias("distance"), (-F.unix_micros("post_time")).alias("age"), "post_id", (-F.unix_date("post_date")).alias("day"), "post_time", "post_date", "subreddit")
    first = keyed(posts.where(has_score(F.col("prob_fake")))).groupBy("text_key").agg(F.min(place).alias("p"))
    known = keyed(labels.where("label is not null")).select("text_key").distinct()
    new = first.join(broadcast_if_small(known), "text_key", "left_anti").select("p.*")
    order = Window.partitionBy("subreddit").orderBy("distance", "age", "post_id", "day")
    return new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(*KEY, "subreddit", "rank", "distance")


def score_drift_by_day(posts: DataFrame, days: int = 7) -> DataFrame:
    """How far each day's fake probabilities lie from those of the ``days`` days before: population stability index and mean."""
    prob = F.col("prob_fake").cast("double")
    scored = posts.where(has_score(F.col("prob_fake")))
    # Rows from each bin's lower bound on; a bin holds the difference to the next.
    above = [F.count_if(prob >= i / BINS).alias(f"b{i}") for i in range(BINS)]
    by_day = scored.groupBy("post_date").agg(*above, F.sum(prob).alias("total"))
    # One row for each day: a small table.
    before = Window.orderBy(F.unix_date("post_date")).rangeBetween(-days, -1)
    both = by_day.select("*", *[F.sum(c).over(before).alias(f"{c}_before") for c in by_day.columns[1:]]).where("b0_before > 0")

    def share(i: int, end: str) -> Column:
        held = F.col(f"b{i}{end}") - (F.col(f"b{i + 1}{end}") if i + 1 < BINS else 0)
        return (held + 0.5) / (F.col(f"b0{end}") + BINS / 2)

    drift = sum(((share(i, "") - share(i, "_before")) * F.ln(share(i, "") / share(i, "_before")) for i in range(BINS)), F.lit(0.0))
    change = F.col("total") / F.col("b0") - F.col("total_before") / F.col("b0_before")
    return both.select("post_date", F.col("b0").alias("scored"), F.col("b0_before").alias("earlier"), drift.alias("drift"), change.alias("mean_change"))
