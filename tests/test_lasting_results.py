"""What jobs leave behind: keys, scores, messages and logs. All posts and messages are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from postscore.functions.scores import label
from postscore.operators import listings as ls
from postscore.operators import producer as pr
from postscore.operators import table_jobs as tj
from postscore.plans import listing_jobs, model_jobs, stream_jobs
from postscore.plans.common import table
from postscore.schemas import KEY, LISTING, SEEN_ID, STORED
from postscore.sources import topic as tp
from postscore.sources.post_table import PostTable
from postscore.streaming import listings as slst

from .test_jobs_by_hand import DAY, UTC, stored

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)


def listing(i, poll=1, **values):
    row = {
        "id": f"id{i}", "poll_id": poll, "polled_at": NOON + dt.timedelta(minutes=poll), "subreddit": "news", "title": f"Title {i}", "selftext": f"Body {i}",
        "author": "someone", "score": poll, "url": f"https://n.example/{i}", "created_utc": 1772360000.0 + i, "is_self": True, "num_comments": 3,
    }
    return tuple((row | values)[f] for f in LISTING.fieldNames())


def test_a_null_in_the_key_is_refused(spark, tmp_path):
    posts = PostTable(spark, str(tmp_path / "posts")).create()
    optional = "post_date date, post_time timestamp, post_id string, author string, last_checked timestamp, prediction string, prob_fake float, subreddit string, text string, title string, upvotes int, url string"
    for column in KEY:
        rows = spark.createDataFrame([stored(1), stored(2, **{column: None})], optional)
        for write in (posts.load, posts.replace_dates):
            with pytest.raises(Exception, match=f"{column} is null"):
                write(rows)
    assert PostTable(spark, posts.path).create().read().count() == 0


def test_scores_outlast_a_change_that_a_crash_left_unpublished(spark, tmp_path, monkeypatch):
    posts = PostTable(spark, str(tmp_path / "posts"))
    posts.load(spark.createDataFrame([stored(i) for i in range(3)], STORED))

    def crash(self, change):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(PostTable, "_publish", crash)
        posts.replace_dates(spark.createDataFrame([stored(i) for i in range(4)], STORED))
    scores = posts.read().select(*KEY, F.lit(0.5).cast("float").alias("prob_fake"), F.lit("True").alias("prediction"), F.lit(NOON).alias("last_checked")).checkpoint()
    tj.classify_scores_into(posts, scores)
    tj.backfill(posts, NOON, dates=[])  # the next job finishes what it finds unfinished
    assert {r.post_id: r.prob_fake for r in posts.read().collect()} == {"p0": 0.5, "p1": 0.5, "p2": 0.5, "p3": -1.0}


def test_ranks_written_with_the_rows(spark, tmp_path):
    posts = PostTable(spark, str(tmp_path / "posts"))
    rows = [stored(i % 700, DAY + dt.timedelta(days=i % 3), post_id=f"p{i:05}") for i in range(2000)]
    posts.load(spark.createDataFrame(rows, STORED).repartition(5))
    changed = posts.read_dates([DAY]).where("post_id > 'p00100'").checkpoint()
    posts.replace_dates(changed)
    for day in range(3):
        own = posts.ranked().where(F.col("post_date") == DAY + dt.timedelta(days=day)).orderBy("rank").collect()
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1)) and len(own) > 600
        assert own == sorted(own, key=lambda r: (-r.post_time.timestamp(), r.post_id))


def test_interrupted_sweep_with_ids_dated_ahead_sends_nothing_twice(spark, tmp_path, monkeypatch):
    seen, topic = str(tmp_path / "seen"), str(tmp_path / "topic")
    ahead = dt.datetime(2200, 1, 1, tzinfo=UTC)
    spark.createDataFrame([("other", ahead)], SEEN_ID).write.parquet(seen)
    communities = spark.createDataFrame([("news", True)], "subreddit string, allowed boolean")
    first, second = ([listing(i) for i in some] for some in ([1, 2], [1, 2, 3, 4]))
    pr.sweep(spark.createDataFrame(first, LISTING), communities, seen, topic, "posts")
    # The second sweep sends its messages and stops before it records the ids.
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(F, "current_timestamp", lambda: (_ for _ in ()).throw(RuntimeError("stopped")))
        patch.setattr(tp.F, "current_timestamp", F.current_timestamp)
        pr.sweep(spark.createDataFrame(second, LISTING), communities, seen, topic, "posts")
    tp.publish(pr.new_messages(spark.createDataFrame(second, LISTING), communities, pr.read_seen(spark, seen)), topic, "posts")
    pr.sweep(spark.createDataFrame(second, LISTING), communities, seen, topic, "posts")
    sent = [json.loads(bytes(r.value))["id"] for r in tp.read_messages(spark, topic).collect()]
    assert sorted(sent) == ["id1", "id2", "id3", "id4"]
    assert {r.id for r in pr.read_seen(spark, seen).collect()} == {"other", *sent}


def test_fields_of_produced_messages(spark):
    communities = spark.createDataFrame([("news", True)], "subreddit string, allowed boolean")
    rows = [listing(1, title="See https://a.example/x [this](y) now!", author=None, selftext=None), listing(1, poll=2, title="Edited")]
    [sent] = pr.new_messages(spark.createDataFrame(rows, LISTING), communities, spark.createDataFrame([], SEEN_ID)).collect()
    assert json.loads(bytes(sent.value)) == {
        "id": "id1", "title": "See   now!", "text": "", "author": "None", "subreddit": "news", "upvotes": 1, "url": "https://n.example/1",
        "created_utc": 1772360001.0, "is_self": True, "num_comments": 3,
    }


def odd_listings():
    """Repeated rows, null and empty texts, null keys, and posts that one poll lists in several versions."""
    texts, rows = [None, "", "a", "b"], []
    for n in range(400):
        rows.append(listing(
            n % 7, poll=n % 5, subreddit=["news", "local", "closed"][n % 3], title=texts[n // 3 % 4], selftext=texts[n // 7 % 4], author=texts[n // 11 % 4],
            url=texts[n // 13 % 4], score=n // 17 % 2, num_comments=n // 19 % 2, created_utc=1772360000.0 + n % 2,
        ))
    rows += rows[::9] + [listing(i, id=missing, title=f"Title {i % 2}") for i in range(4) for missing in (None, "")] + [listing(8, poll_id=None, title=t) for t in texts]
    return [*rows, listing(9, polled_at=None, created_utc=None, score=None)]


def test_messages_are_those_chosen_among_whole_listings(spark):
    communities = spark.createDataFrame([("news", True), ("local", True), ("closed", False)], "subreddit string, allowed boolean")
    listings, seen = spark.createDataFrame(odd_listings(), LISTING).repartition(4), spark.createDataFrame([("id3", NOON)], SEEN_ID)
    for k in (1, 2, 5, 100):
        newest = ls.newest_per_subreddit(ls.filter_subreddits(listings, ls.allowed_subreddits(communities)), k).drop("rank")
        whole = ls.project_post_message(ls.anti_join_seen(newest, seen))
        sent = pr.new_messages(listings, communities, seen, k).drop("value")
        assert sorted(map(repr, sent.collect())) == sorted(map(repr, whole.collect())) and sent.columns == whole.columns
    assert pr.new_messages(listings.limit(0), communities, seen).count() == 0


def test_newest_posts_are_those_ranked_as_whole_listings(spark):
    listings = spark.createDataFrame(odd_listings(), LISTING).repartition(4)
    short, contents = ls.without_content(listings, F.to_date("polled_at"))
    assert ls.newest_per_subreddit(listings, 1000).drop("rank").exceptAll(listings.distinct()).count() == 0
    for k in (1, 3, 10):
        got, whole = ls.with_content(ls.newest_per_subreddit(short, k), contents), ls.newest_per_subreddit(listings, k)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, whole.collect())) and got.dtypes == whole.dtypes


def test_texts_are_put_aside_unless_a_poll_has_several_versions(spark):
    rows = [listing(1), listing(1, poll=2), listing(1, poll=3, selftext=None), listing(2, title="Old"), listing(2, title="New"), listing(2, poll=2, title="New")]
    short, contents = ls.without_content(spark.createDataFrame(rows, LISTING))
    assert sorted((r.id, r.poll_id, r.title) for r in short.collect() if any(r[c] is not None for c in ls.CONTENT)) == [("id2", 1, "New"), ("id2", 1, "Old")]
    assert contents.count() == 4
    assert sorted(map(tuple, ls.with_content(short, contents).collect()), key=repr) == sorted(
        map(tuple, spark.createDataFrame(rows, LISTING).collect()), key=repr)


def test_encoded_posts_hold_their_fields_nulls_included(spark, sf_small):
    shaped = {(r.id, r.poll_id): r for r in ls.project_post_message(table(spark, sf_small, "post_listings").limit(300), "poll_id").collect()}
    got = listing_jobs.json_encode_posts(spark, sf_small)
    values = [json.loads(bytes(v)) for (v,) in got.select("value").limit(2000).collect()]
    assert all(set(v) == {*LISTING.fieldNames()} - {"poll_id", "polled_at", "selftext", "score"} | {"text", "upvotes"} for v in values)
    ids = {i for i, _ in shaped}
    texts = {(r.id, r.title, r.text) for r in shaped.values()}
    assert texts <= {(v["id"], v["title"], v["text"]) for (b,) in got.select("value").collect() for v in [json.loads(bytes(b))] if v["id"] in ids}


def test_watermarked_ids_come_once(spark, sf_small):
    got = stream_jobs.stream_dedup_within_watermark(spark, sf_small)
    listed = table(spark, sf_small, "post_listings")
    assert got.count() == got.select("id").distinct().count() == listed.select("id").distinct().count()
    assert got.exceptAll(listed).count() == 0


def test_sent_messages_are_the_produced_ones(spark, sf_small):
    produced = pr.new_messages(*(table(spark, sf_small, t) for t in ("post_listings", "communities", "seen_ids")))
    sent = stream_jobs.sink_message_stream(spark, sf_small)
    assert sent.count() == produced.count() and sent.select("value").exceptAll(produced.select("value")).count() == 0


def test_trained_scores_cover_the_pending_posts(spark, sf_small):
    rows = model_jobs.score_posts_with_trained_model(spark, sf_small)
    waiting = table(spark, sf_small, "stored_posts").where("prob_fake is null or prob_fake = -1").select(*KEY)
    assert rows.select(*KEY).exceptAll(waiting).count() == waiting.exceptAll(rows.select(*KEY)).count() == 0
    assert rows.where(~F.col("prob_fake").between(0, 1)).count() == 0
    away = F.abs(F.col("prob_fake") - 0.85) > 1e-6
    assert rows.where(away & (F.col("prediction") != label(F.col("prob_fake").cast("double")))).count() == 0


def test_state_of_seen_ids_holds_no_text(spark, tmp_path):
    """The checkpoint of the de-duplication has the same size for long texts as for short ones."""
    sizes = []
    for name, body in (("short", "x"), ("long", "long body " * 20_000)):
        source, out, checkpoint = (str(tmp_path / f"{name}-{k}") for k in ("in", "out", "checkpoint"))
        spark.createDataFrame([listing(i, selftext=body) for i in range(20)], LISTING).write.parquet(source)
        stream = spark.readStream.schema(LISTING).parquet(source)
        slst.dedup_stream(stream, lambda s=source: spark.read.schema(LISTING).parquet(s), out, checkpoint).awaitTermination()
        assert {(r.id, r.selftext) for r in slst.emitted(spark, out).collect()} == {(f"id{i}", body) for i in range(20)}
        sizes.append(sum(os.path.getsize(f"{d}/{f}") for d, _, files in os.walk(f"{checkpoint}/state") for f in files))
    assert sizes[1] < 1.2 * sizes[0]


def test_an_unnamed_topic_must_be_the_only_one(spark):
    messages = spark.createDataFrame([("a",), ("a",), ("b",)], "topic string")
    assert tp.only_topic(messages.where("topic = 'a'")) == "a" and tp.only_topic(messages.limit(0)) is None
    with pytest.raises(ValueError, match="several topics"):
        tp.only_topic(messages)
