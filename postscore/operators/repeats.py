"""Texts that come back: posts that repeat a known fake, texts copied again and again, stories that spread.

Texts are compared by their phrases, the distinct runs of three words. Phrases
are held as 64-bit hashes. Equal texts are compared once, however often they
were posted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scores import is_scored
from ..functions.text import clean_text, words_of
from ..schemas import KEY
from .components import connected_components
from .sizing import broadcast_if_small

PHRASE_WORDS = 3


def phrases(words: Column) -> Column:
    """Hashes of the distinct phrases in a list of words; fewer words than a phrase have none."""
    starts = F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS)
    found = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(PHRASE_WORDS)]))
    return F.when(F.size(words) >= PHRASE_WORDS, F.array_distinct(found))


def with_phrases(rows: DataFrame, text: Column) -> DataFrame:
    """``rows`` whose text has phrases, with these as ``phrases`` and a ``text_key`` that equal word sequences share."""
    both = lambda words: F.struct(F.sha2(F.array_join(words, " "), 256).alias("text_key"), phrases(words).alias("phrases"))
    # As a lambda's argument the words are found once for a text, not once for each phrase; a generator's output is not computed again.
    found = rows.select("*", F.explode(F.transform(F.array(words_of(text)), both)).alias("_found"))
    return found.select(*rows.columns, "_found.*").where(F.col("phrases").isNotNull())


def known_fake_matches(posts: DataFrame, labels: DataFrame, min_tenths: int = 8) -> DataFrame:
    """Posts that hold at least ``min_tenths`` tenths of the phrases of a text labelled fake.

    Returns KEY, how many labelled samples the post repeats, the one it repeats
    most fully, and the share of its phrases found.

    A post that lacks too few phrases of a fake to miss must hold one of any
    few more than that. So only posts with one of the fake's rarest phrases are
    compared with it in full.
    """
    fakes = with_phrases(labels.where(F.col("label") == 1), clean_text(F.col("text")))
    fakes = fakes.groupBy("text_key").agg(
        F.first("phrases").alias("own"), F.count("*").alias("samples"), F.min("sample_id").alias("sample_id")
    ).withColumnRenamed("text_key", "fake_key").checkpoint()
    rows = with_phrases(posts, clean_text(F.col("text"))).select(*KEY, "text_key", "phrases").checkpoint()
    texts = rows.groupBy("text_key").agg(F.first("phrases").alias("phrases"))
    held = texts.select("text_key", F.explode("phrases").alias("phrase"))
    of_fakes = fakes.select("fake_key", F.size("own").alias("n"), F.explode("own").alias("phrase"))
    use = held.join(broadcast_if_small(of_fakes.select("phrase").distinct()), "phrase").groupBy("phrase").count()
    may_lack = F.floor(F.col("n") * (10 - min_tenths) / 10).cast("int")
    ordered = of_fakes.join(use, "phrase", "left").groupBy("fake_key", "n").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("uses"), "phrase"))).alias("p")
    )
    rarest = ordered.select("fake_key", F.explode(F.slice("p", F.lit(1), may_lack + 1)).alias("p")).where(F.col("p.uses") > 0)
    rarest = rarest.select("fake_key", F.col("p.phrase").alias("phrase"))
    met = held.join(broadcast_if_small(rarest), "phrase").select("text_key", "fake_key").distinct()
    both = met.join(broadcast_if_small(fakes, 10_000), "fake_key").join(texts, "text_key")
    both = both.withColumn("found", F.size(F.array_intersect("own", "phrases"))).where(F.col("found") * 10 >= F.size("own") * min_tenths)
    both = both.withColumn("overlap", F.col("found") / F.size("own"))
    best = both.groupBy("text_key").agg(
        F.sum("samples").alias("fakes"),
        F.max_by("sample_id", F.struct("overlap", -F.col("sample_id"))).alias("best_sample_id"),
        F.max("overlap").alias("overlap"),
    )
    return rows.join(broadcast_if_small(best), "text_key").select(*KEY, "fakes", "best_sample_id", "overlap")


def similar_texts(texts: DataFrame) -> DataFrame:
    """Links (a, b) that join all ``texts`` (text_key, phrases) that share at least half of the phrases in either.

    Every two such texts are connected by the links, most of them directly.

    With its phrases in order of rarity, a text must share one of its first half with
    any similar text. So only texts that meet in such a phrase are compared. Where many
    do, mostly variants of one text, each is compared with one of them first; after that, only
    texts outside the largest set linked so far are compared with all.
    """
    held = texts.select("text_key", F.size("phrases").alias("n"), F.explode("phrases").alias("phrase"))
    uses = held.groupBy("phrase").agg(F.count("*").alias("uses")).where("uses > 1")
    # Phrases of one text only come first and can be counted without being joined.
    shared = held.join(uses, "phrase").groupBy("text_key", "n").agg(F.sort_array(F.collect_list(F.struct("uses", "phrase"))).alias("p"))
    length = F.floor(F.col("n") / 2).cast("int") + 1 - (F.col("n") - F.size("p"))
    first = shared.where(length > 0).select("text_key", "n", F.explode(F.slice("p", F.lit(1), length)).alias("p"))
    first = first.select("text_key", "n", F.col("p.phrase").alias("phrase")).checkpoint()

    def similar(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (a, b, n_a, n_b) that are similar."""
        near = pairs.where("a != b and 2 * n_a >= n_b and 2 * n_b >= n_a").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        sides = [texts.select(F.col("text_key").alias(side), F.col("phrases").alias(f"of_{side}")) for side in "ab"]
        both = near.join(sides[0], "a").join(sides[1], "b")
        common = F.size(F.array_intersect("of_a", "of_b"))
        return both.where(3 * common >= F.size("of_a") + F.size("of_b")).select("a", "b").checkpoint()

    centre = first.groupBy("phrase").agg(F.min(F.struct("text_key", "n")).alias("c"))
    links = similar(first.join(centre, "phrase").select(F.col("text_key").alias("a"), F.col("c.text_key").alias("b"), F.col("n").alias("n_a"), F.col("c.n").alias("n_b")))
    linked = connected_components(links).withColumnRenamed("node", "text_key")
    placed = first.join(linked, "text_key", "left").withColumn("component", F.coalesce("component", "text_key")).checkpoint()
    sizes = placed.groupBy("phrase", "component").count()
    largest = sizes.groupBy("phrase").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("sets"))
    apart = placed.join(largest.where("sets > 1"), "phrase").where("component != largest")
    apart = apart.select("phrase", F.col("text_key").alias("a"), F.col("n").alias("n_a"), F.col("component").alias("of_a"))
    others = placed.select("phrase", F.col("text_key").alias("b"), F.col("n").alias("n_b"), F.col("component").alias("of_b"))
    return links.unionByName(similar(apart.join(others, "phrase").where("of_a != of_b")))


def copied_text_groups(posts: DataFrame) -> DataFrame:
    """Posts whose text was posted more than once, unchanged or edited, with the first post and the size of their group.

    Two posts are copies if they share at least half of the phrases that occur in
    either; copies of copies belong to one group. Equal texts are compared once, however often they were posted.
    """
    rows = with_phrases(posts, F.col("text")).select(*KEY, "author", "subreddit", "text_key", "phrases").checkpoint()
    texts = rows.groupBy("text_key").agg(F.first("phrases").alias("phrases")).checkpoint()
    groups = connected_components(similar_texts(texts)).withColumnRenamed("node", "text_key")
    rows = rows.drop("phrases").join(broadcast_if_small(groups), "text_key", "left")
    rows = rows.withColumn("component", F.coalesce("component", "text_key"))
    found = rows.groupBy("component").agg(F.min(F.struct("post_time", "post_id")).alias("first"), F.count("*").alias("posts")).where("posts > 1")
    # Distinct values are counted in two steps, so that no task meets all posts of a group.
    for name, column in (("authors", "author"), ("subreddits", "subreddit")):
        distinct = rows.where(F.col(column).isNotNull()).select("component", column).distinct().groupBy("component").agg(F.count("*").alias(name))
        found = found.join(distinct, "component", "left")
    found = found.select(
        "component", F.col("first.post_time").alias("first_time"), F.col("first.post_id").alias("first_post_id"), "posts",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("authors", "subreddits")],
    )
    return rows.join(broadcast_if_small(found), "component").select(*KEY, "first_time", "first_post_id", "posts", "authors", "subreddits")


def community_story_flow(posts: DataFrame, min_words: int = 3) -> DataFrame:
    """Per pair of communities: stories the first started and the second repeated, how many began as fake, and the median delay.

    Posts whose titles have the same words tell the same story. Posts of an unknown community do not count.
    """
    words = posts.where("subreddit is not null and subreddit != 'unknown'").withColumn("_words", words_of(F.col("title")))
    told = words.where(F.size("_words") >= min_words).withColumn("story", F.sha2(F.array_join("_words", " "), 256))
    fake = F.coalesce(is_scored(F.col("prob_fake")) & (F.col("prob_fake") <= 1) & (F.col("prediction") == "Fake"), F.lit(False))
    own = told.groupBy("story", "subreddit").agg(F.min(F.struct("post_time", "post_id", "post_date", fake.alias("fake"))).alias("p")).checkpoint()
    started = own.groupBy("story").agg(F.min(F.struct("p.post_time", "subreddit", "p.fake")).alias("o"), F.count("*").alias("n")).where("n > 1")
    hours = (F.unix_micros("p.post_time") - F.unix_micros("o.post_time")) / 3.6e9
    followed = own.join(started, "story").where(F.col("subreddit") != F.col("o.subreddit"))
    return followed.groupBy(F.col("o.subreddit").alias("origin"), F.col("subreddit").alias("follower")).agg(
        F.count("*").alias("stories"), F.count_if("o.fake").alias("fake_stories"), F.median(hours).alias("median_hours")
    )
