"""Streams over several landed files, stopped and restarted from their checkpoints, end where batch jobs end."""

import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from postscore.plans import listing_jobs as lj
from postscore.plans.common import CHECKED_TS, INGEST_TS
from postscore.plans.stream_jobs import STREAM_DETECT_FAKE_POSTS_SQL, STREAM_LINK_ALERTS_SQL
from postscore.schemas import LISTING, MESSAGE
from postscore.sources.post_table import PostTable
from postscore.streaming import alerts
from postscore.streaming import listings as slst
from postscore.streaming.detection import detect_fake_posts

from .compare import assert_same, duck

CHUNKS = 4


_ROOT = {}


def _folder(spark, name):
    """A fresh local folder for one test's landed files, sinks and checkpoints."""
    import tempfile

    if "root" not in _ROOT:
        _ROOT["root"] = tempfile.mkdtemp(prefix="postscore-stream-test-")
    return os.path.join(_ROOT["root"], f"{name}-{uuid.uuid4().hex[:8]}")


def _chunks(spark, path, order_col, schema):
    """The table cut into CHUNKS folders by time order, one Parquet file each, oldest first."""
    df = spark.read.schema(schema).parquet(path)
    ties = [c for c in schema.fieldNames() if c != order_col][:2]
    ranked = df.withColumn("_q", F.ntile(CHUNKS).over(Window.orderBy(order_col, *ties)))
    base = _folder(spark, "chunks")
    out = []
    for i in range(1, CHUNKS + 1):
        target = f"{base}/{i}"
        ranked.where(F.col("_q") == i).drop("_q").coalesce(1).write.parquet(target)
        out.append(target)
    return out


def _land(chunk_dirs, source_dir):
    """Move chunk files into the stream's source folder, in order, as new landed files."""
    os.makedirs(source_dir, exist_ok=True)
    for d in chunk_dirs:
        for f in sorted(os.listdir(d)):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(source_dir, f"{os.path.basename(d)}-{f}"))


def test_dedup_stream_restart_equals_first_sightings(spark, sf_small):
    chunks = _chunks(spark, os.path.join(sf_small, "post_listings.parquet"), "polled_at", LISTING)
    source, out, ckpt = _folder(spark, "listings"), _folder(spark, "dedup"), _folder(spark, "ckpt")

    def run():
        stream = spark.readStream.schema(LISTING).option("maxFilesPerTrigger", 1).parquet(source)
        slst.dedup_stream(stream, lambda: spark.read.schema(LISTING).parquet(source), out, ckpt).awaitTermination()

    _land(chunks[:1], source)
    run()
    _land(chunks[1:], source)
    run()
    run()  # a restart with nothing new emits nothing
    assert_same(slst.emitted(spark, out), duck(sf_small), lj.FIRST_SIGHTING_SQL)


def test_detection_over_several_sweeps_equals_one(spark, sf_small):
    listings = spark.read.schema(LISTING).parquet(os.path.join(sf_small, "post_listings.parquet"))
    source, folder = _folder(spark, "listings"), _folder(spark, "detection")
    table = PostTable(spark, _folder(spark, "detected")).create()
    third = F.dense_rank().over(Window.orderBy("polled_at")) / listings.select("polled_at").distinct().count()

    def run():
        detect_fake_posts(
            spark.readStream.schema(LISTING).option("maxFilesPerTrigger", 1).parquet(source),
            spark.read.parquet(os.path.join(sf_small, "communities.parquet")),
            spark.read.parquet(os.path.join(sf_small, "seen_ids.parquet")),
            table, folder, "posts", INGEST_TS, CHECKED_TS,
        )

    cut = listings.withColumn("_at", F.ceil(third * 3)).checkpoint()
    for i in (1, 2, 3):
        chunk = _folder(spark, f"chunk-{i}")
        cut.where(F.col("_at") == i).drop("_at").coalesce(1).write.parquet(chunk)
        _land([chunk], source)
        if i > 1:
            run()
    run()  # nothing new
    assert_same(table.read(), duck(sf_small), STREAM_DETECT_FAKE_POSTS_SQL)


def test_link_alerts_restart_equals_batch(spark, sf_small):
    messages = spark.read.schema(MESSAGE).parquet(os.path.join(sf_small, "post_messages.parquet"))
    # Messages with equal times arrive together.
    part = F.ceil(F.dense_rank().over(Window.orderBy("timestamp")) / messages.select("timestamp").distinct().count() * 6)
    cut = messages.withColumn("_at", part).checkpoint()
    chunks = [_folder(spark, f"messages-{i}") for i in range(1, 7)]
    for i, chunk in enumerate(chunks, 1):
        cut.where(F.col("_at") == i).drop("_at").coalesce(1).write.parquet(chunk)
    source, out, memory, ckpt = (_folder(spark, name) for name in ("topic", "alerts", "memory", "ckpt"))

    def run():
        stream = spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(source)
        alerts.alert_stream(stream, out, memory, ckpt, INGEST_TS).awaitTermination()

    _land(chunks[:4], source)
    run()
    _land(chunks[4:], source)
    run()
    run()  # nothing new
    assert_same(alerts.raised_alerts(spark, out), duck(sf_small), STREAM_LINK_ALERTS_SQL)


def test_a_link_is_silent_for_a_day_after_an_alert():
    hour = alerts.HOUR
    seen = [(0, "a"), (1, "b"), (6, "c"), (6.5, "a"), (7, "b"), (30, "a"), (30.5, "b"), (30.5, "c"), (31, "a"), (60, "a")]
    rows = [("link", int(at * hour), subreddit, 2, True) for at, subreddit in seen]
    found = lambda rows: [(url, at / hour, n, m) for url, at, n, m in alerts.alerts_in_order(rows, 3, 6 * hour, 24 * hour)]
    # At hour 6 the message of hour 0 has just left the window; at 30.5 the last alert is exactly a day old.
    assert found(rows) == [("link", 6.5, 3, 6), ("link", 30.5, 3, 6)]
    remembered = [(*row[:4], False) for row in rows[:4]]
    assert found([*remembered, ("link", int(6.5 * hour), None, 6, False), *rows[4:]]) == [("link", 30.5, 3, 6)]
