"""Steps over listing snapshots: allow-list, newest per poll, first sighting, shaping, keywords."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_text, combine_text, trim_ws
from ..schemas import LISTING
from .sizing import broadcast_if_small

LISTING_COLUMNS = LISTING.fieldNames()
# Order of the earliest sighting of a post: earliest poll, then within one poll
# the version with fewer comments, then the lower score. The remaining columns
# only make the choice deterministic.
SIGHTING_ORDER = ["polled_at", "poll_id", "num_comments", "score"]
# What a post says; most polls list it again unchanged.
CONTENT = ["title", "selftext", "author", "url"]


def allowed_subreddits(communities: DataFrame) -> DataFrame:
    """Names on the allow-list (``allowed`` true), one row each."""
    return communities.where(F.col("allowed")).select("subreddit").where(F.col("subreddit").isNotNull()).distinct()


def filter_subreddits(listings: DataFrame, allowed: DataFrame) -> DataFrame:
    """Keep rows whose subreddit equals an allowed name exactly; repeats stay."""
    return listings.join(broadcast_if_small(allowed), "subreddit", "left_semi").select(*listings.columns)


def newest_per_subreddit(listings: DataFrame, k: int = 10) -> DataFrame:
    """The newest ``k`` posts of each (poll_id, subreddit), with their rank.

    Exact duplicate rows share a dense rank and stand next to each other, so they
    count once and the first stays. Spark applies the ``rank <= k`` limit inside each task before the
    shuffle (WindowGroupLimit), so only about ``k`` rows per group move.
    """
    tiebreak = [c for c in LISTING_COLUMNS if c not in ("poll_id", "subreddit", "created_utc", "id")]
    order = [F.col("created_utc").desc_nulls_last(), F.col("id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in tiebreak
    ]
    w = Window.partitionBy("poll_id", "subreddit").orderBy(*order)
    ranked = listings.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= k)
    first = ranked.withColumn("_before", F.lag("rank", 1, 0).over(w)).where(F.col("_before") < F.col("rank"))
    return first.drop("_before").withColumn("rank", F.col("rank").cast("int"))


def without_content(listings: DataFrame, *apart: Column) -> tuple[DataFrame, DataFrame]:
    """``listings`` with a ``version`` in place of their content, and the content of each version.

    Steps that only choose among listings then move short rows; ``with_content`` completes the
    chosen ones. A post that one poll lists with several contents keeps them in that poll,
    because there they decide the order. Rows that differ in ``apart`` get versions of their own:
    if many rows of a post are to be completed, this shares them out over several tasks.
    """
    # A null is told apart from its neighbours by the flag before it, a missing id from an empty one by the last flag.
    content = [part for c in CONTENT for part in (F.isnull(c), F.col(c))]
    versions = listings.withColumn("version", F.xxhash64(*content, F.isnull("id"), *apart))
    poll = F.struct("id", "poll_id").alias("_poll")
    found = versions.groupBy(poll).agg(F.min("version").alias("least"), F.max("version").alias("most"))
    several = found.where(F.col("least") < F.col("most")).select("_poll", F.lit(True).alias("_several")).checkpoint()
    marked = versions.withColumn("_poll", poll).join(broadcast_if_small(several), "_poll", "left")
    short = marked.withColumns({c: F.when(F.col("_several"), F.col(c)) for c in CONTENT}).select(*versions.columns)
    return short, versions.groupBy(_post(), "version").agg(*[F.first(c).alias(c) for c in CONTENT])


def with_content(listings: DataFrame, contents: DataFrame) -> DataFrame:
    """Rows of ``without_content``, and any columns added to them, with their content again."""
    chosen = listings.withColumn("_post", _post()).drop(*CONTENT)
    return chosen.join(contents, ["_post", "version"]).select(*[c for c in listings.columns if c != "version"])


def _post() -> Column:
    """The id as a key that is never null, so that posts without one find their content too."""
    return F.coalesce("id", F.lit("")).alias("_post")


def sighting(*keep: str) -> Column:
    """A listing as a struct whose smallest value is the earliest sighting; then the columns to ``keep``."""
    rest = [c for c in LISTING_COLUMNS if c not in SIGHTING_ORDER]
    return F.struct(*[F.col(c) for c in [*SIGHTING_ORDER, *rest, *keep]])


def first_sighting(listings: DataFrame, *keep: str) -> DataFrame:
    """One row per id: its earliest listing (see ``SIGHTING_ORDER``), with the columns to ``keep``.

    ``min`` over a struct is a partial aggregate, so a post listed in thousands
    of polls is reduced inside each task before the shuffle.
    """
    firsts = listings.groupBy("id").agg(F.min(sighting(*keep)).alias("_first"))
    return from_sighting(firsts, *keep)


def from_sighting(firsts: DataFrame, *keep: str) -> DataFrame:
    """Listing columns of rows (id, _first), where ``_first`` is a ``sighting``; then the columns to ``keep``."""
    return firsts.select(*[F.col("_first").getField(c).alias(c) if c != "id" else F.col("id") for c in [*LISTING_COLUMNS, *keep]])


def drop_seen(listings: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Drop rows whose id is already in the seen-id table (exact match)."""
    return listings.join(seen_ids.select("id").where(F.col("id").isNotNull()), "id", "left_anti").select(
        *listings.columns
    )


def anti_join_seen(listings: DataFrame, seen_ids: DataFrame, *keep: str) -> DataFrame:
    """Listings of ids not yet sent, one row per id from its earliest poll, with the columns to ``keep``.

    Listings are reduced first, so a post shown in thousands of polls is joined once.
    """
    return drop_seen(first_sighting(listings, *keep), seen_ids)


def project_post_message(listings: DataFrame, *keep: str) -> DataFrame:
    """The ten-field message per listing row: cleaned text, renamed score, author as text; then the columns to ``keep``."""
    return listings.select(
        "id",
        clean_text(F.col("title")).alias("title"),
        clean_text(F.col("selftext")).alias("text"),
        F.coalesce(F.col("author"), F.lit("None")).alias("author"),
        "subreddit",
        F.col("score").alias("upvotes"),
        "url",
        "created_utc",
        "is_self",
        "num_comments",
        *keep,
    )


def active_terms(watch_terms: DataFrame) -> DataFrame:
    """Active watch terms (term), trimmed and lower-cased, empty ones dropped, repeats merged."""
    return (
        watch_terms.where(F.col("active"))
        .select(F.lower(trim_ws(F.col("term"))).alias("term"))
        .where(F.length("term") > 0)
        .distinct()
    )


# Up to this many terms are matched by one expression each; longer lists by a join on character n-grams.
INLINE_TERMS = 200
GRAM = 3
# Up to this many n-grams are looked for within each text; more are joined to those of all texts.
INLINE_GRAMS = 50_000


def with_matched_terms(rows: DataFrame, text: Column, terms: DataFrame) -> DataFrame:
    """``rows`` with ``terms``: the distinct terms of (term) that occur in ``text``, ignoring case."""
    few = terms.limit(INLINE_TERMS + 1).collect()
    lowered = rows.withColumn("_text", F.lower(text))
    if len(few) <= INLINE_TERMS:
        found = [F.when(F.col("_text").contains(r.term), F.lit(r.term)) for r in sorted(few)]
        matched = F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")
        return lowered.withColumn("terms", matched).drop("_text")
    lowered = lowered.withColumn("_key", F.sha2("_text", 256))
    found = _matches(lowered.select("_key", "_text").distinct(), terms).groupBy("_key").agg(F.collect_list("term").alias("terms"))
    none = F.array().cast("array<string>")
    return lowered.join(found, "_key", "left").withColumn("terms", F.coalesce("terms", none)).drop("_key", "_text")


def _matches(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(_key, term) for the terms that occur in each text.

    A text that contains a term contains its n-grams, so only texts with the
    one that fewest other terms share are searched for the term.
    """

    def grams(text: Column, n: int) -> Column:
        return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)))

    sizes = range(1, GRAM + 1)
    size = F.least(F.length("term"), F.lit(GRAM))
    own = terms.select("term", F.explode(F.coalesce(*[F.when(size == n, grams(F.col("term"), n)) for n in sizes])).alias("gram"))
    shared = own.groupBy("gram").agg(F.count("*").alias("n"))
    chosen = own.join(shared, "gram").groupBy("term").agg(F.min_by("gram", F.struct("n", "gram")).alias("gram")).checkpoint()
    in_text = F.concat(*[grams(F.col("_text"), n) for n in sizes])
    wanted = [r.gram for r in chosen.select("gram").distinct().limit(INLINE_GRAMS + 1).collect()]
    if len(wanted) <= INLINE_GRAMS:
        in_text = F.filter(in_text, lambda gram: gram.isin(wanted))
    held = texts.select("_key", F.explode(in_text).alias("gram"))
    met = held.join(broadcast_if_small(chosen), "gram").select("_key", "term")
    return met.join(texts, "_key").where(F.col("_text").contains(F.col("term"))).select("_key", "term")


def filter_keywords(listings: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows whose title or body mentions at least one term of (term), with the number matched."""
    found = with_matched_terms(listings, combine_text(F.col("title"), F.col("selftext")), terms)
    # As a generator's output, the count is not computed again by a filter that Spark moves towards the scan.
    counted = F.explode(F.filter(F.array(F.size("terms")), lambda n: n > 0))
    return found.select("id", "poll_id", counted.alias("matched"))


def edit_history(listings: DataFrame) -> DataFrame:
    """Posts whose body changed between polls, with first and last versions."""
    order = F.struct("polled_at", "poll_id", "num_comments", "score", "selftext")
    return (
        listings.groupBy("id")
        .agg(
            F.count_distinct(F.struct("selftext")).cast("int").alias("versions"),
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
            F.min_by(F.struct("selftext"), order).getField("selftext").alias("first_text"),
            F.max_by(F.struct("selftext"), order).getField("selftext").alias("last_text"),
        )
        .where(F.col("versions") >= 2)
    )


def approx_authors_by_day(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct authors per (UTC day of creation, subreddit), HyperLogLog++."""
    day = F.date_from_unix_date(F.floor(F.col("created_utc") / F.lit(86400.0)).cast("int"))
    return listings.groupBy(day.alias("day"), "subreddit").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("author", rsd).cast("long").alias("authors"),
    )
