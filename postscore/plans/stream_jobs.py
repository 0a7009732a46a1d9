"""Streaming jobs. Each runs its query over the landed tables with an
``availableNow`` trigger (every file present at the start, in micro-batches),
waits for it, and returns what its sink holds. Checkpoints, sinks and working
tables live under the session's checkpoint folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import producer as pr
from ..sources import topic as tp
from ..sources.post_table import PostTable
from ..sources.tables import stream_table
from ..streaming import alerts
from ..streaming import ingest as sing
from ..streaming import listings as slst
from ..streaming import scoring as sscore
from ..streaming import sinks
from ..streaming import topic as stopic
from ..streaming.detection import detect_fake_posts
from ..schemas import LISTING
from ..workspace import new_folder
from .ingest_jobs import EVENT_ROWS_SQL, VALID_LINKS_SQL
from .text_jobs import cleaned_sql
from .common import CHECKED_TS, INGEST_TS, K_NEWEST, TOPIC, table, working_copy


def _ingest_run(spark: SparkSession, data_dir: str, job: str, mode: str, store: bool = True):
    target = working_copy(spark, data_dir, job) if store else None
    paths = {k: new_folder(spark, f"{job}-{k}") for k in ("checkpoint", "counts", "quarantine", "applied")}
    q = sing.ingest_stream(
        stream_table(spark, data_dir, "post_messages"),
        target, paths["checkpoint"], paths["counts"], paths["quarantine"],
        ingest_ts=INGEST_TS, mode=mode, applied_path=paths["applied"],
    )
    q.awaitTermination()
    return target, paths


def stream_ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post table after the message stream has been ingested (event-time keys)."""
    target, _ = _ingest_run(spark, data_dir, "stream-ingest", "event")
    return target.read()


def sink_microbatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only log of rows each non-empty micro-batch upserted, with its batch id."""
    _, paths = _ingest_run(spark, data_dir, "microbatch", "clock", store=False)
    return sinks.read_batches(spark, paths["applied"], _applied_schema()).select("batch_id", *_applied_schema().fieldNames())


def _applied_schema():
    from pyspark.sql import types as T

    from ..schemas import INGEST_WRITTEN, KEY, STORED

    by_name = {f.name: f for f in STORED.fields}
    return T.StructType([T.StructField(c, by_name[c].dataType) for c in KEY + INGEST_WRITTEN])


def count_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, valid and rejected rows per ingest micro-batch, before equal keys collapse."""
    _, paths = _ingest_run(spark, data_dir, "count-ingest", "clock", store=False)
    return sing.batch_counts(spark, paths["counts"])


def stream_classify_posts(spark: SparkSession, data_dir: str, checked_at=None) -> DataFrame:
    """One score update per pending stored row with a valid score, applied to a copy of the table."""
    target = working_copy(spark, data_dir, "stream-classify")
    updates, checkpoint = new_folder(spark, "score-updates"), new_folder(spark, "stream-classify-checkpoint")
    q = sscore.classify_stream(stream_table(spark, data_dir, "stored_posts"), target, updates, checkpoint, checked_at=checked_at)
    q.awaitTermination()
    return sscore.all_updates(spark, updates)


def stream_classify_posts_fixed_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same updates with a given check time, so that runs can be compared exactly."""
    return stream_classify_posts(spark, data_dir, CHECKED_TS)


def stream_detect_fake_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flow live: listings are sent as messages, ingested into an empty post table and scored."""
    target = PostTable(spark, new_folder(spark, "detected-posts")).create()
    detect_fake_posts(
        stream_table(spark, data_dir, "post_listings"), table(spark, data_dir, "communities"), table(spark, data_dir, "seen_ids"),
        target, new_folder(spark, "detection"), TOPIC, INGEST_TS, CHECKED_TS, K_NEWEST,
    )
    return target.read()


def stream_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed id once, from its earliest sighting, over the listing stream."""
    out, checkpoint = new_folder(spark, "dedup-out"), new_folder(spark, "dedup-checkpoint")
    landed = lambda: table(spark, data_dir, "post_listings")
    slst.dedup_stream(stream_table(spark, data_dir, "post_listings"), landed, out, checkpoint).awaitTermination()
    return slst.emitted(spark, out)


def stream_dedup_within_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed ids de-duplicated with state bounded by a watermark on poll time."""
    out, checkpoint = new_folder(spark, "dedup-wm-out"), new_folder(spark, "dedup-wm-checkpoint")
    rows = slst.dedup_within_watermark(stream_table(spark, data_dir, "post_listings"))
    q = (
        rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.schema(LISTING).parquet(out)


def stream_post_counts_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid arriving messages per community and UTC hour of send time."""
    out, checkpoint = new_folder(spark, "window-counts"), new_folder(spark, "window-counts-checkpoint")
    counts = stopic.counts_by_window(stream_table(spark, data_dir, "post_messages"), INGEST_TS)
    stopic.write_counts(counts, out, checkpoint).awaitTermination()
    return stopic.final_counts(spark, out)


def stream_link_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that reached three communities within six hours, at most one alert a day for each."""
    out, memory, checkpoint = (new_folder(spark, f"link-alerts{part}") for part in ("", "-memory", "-checkpoint"))
    alerts.alert_stream(stream_table(spark, data_dir, "post_messages"), out, memory, checkpoint, INGEST_TS).awaitTermination()
    return alerts.raised_alerts(spark, out)


def source_message_stream(
    spark: SparkSession, data_dir: str, start: str = "earliest", topic: str | None = None
) -> DataFrame:
    """Every message of a topic delivered once, from the chosen start. Without a name, there must be only one topic."""
    out, checkpoint = new_folder(spark, "delivered"), new_folder(spark, "subscribe-checkpoint")
    current = table(spark, data_dir, "post_messages")
    topic = topic or tp.only_topic(current)
    current = current.where(F.col("topic") == topic)
    starts = stopic.start_offsets(spark, current, f"{checkpoint}-start", start)
    stream = stopic.subscribe(stream_table(spark, data_dir, "post_messages"), topic, starts)
    stopic.deliver(stream, out, checkpoint).awaitTermination()
    return stopic.delivered(spark, out)


def sink_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The produced messages as a consumer reads them back from the topic."""
    seen_path, topic_path = new_folder(spark, "sink-seen-ids"), new_folder(spark, "sink-topic")
    table(spark, data_dir, "seen_ids").write.parquet(seen_path)
    pr.sweep(table(spark, data_dir, "post_listings"), table(spark, data_dir, "communities"),
             seen_path, topic_path, TOPIC)
    return tp.read_messages(spark, topic_path, TOPIC)


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the streams leave behind.
STREAM_CLASSIFY_POSTS_FIXED_CLOCK_SQL = r"""
WITH s AS (
  SELECT *, 1 / (1 + exp(-(CAST('0x' || substr(md5(coalesce(title, '') || ' ' || coalesce(text, '')), 1, 4) AS INTEGER) - 32768) / 8192.0::DOUBLE)) AS prob
  FROM stored_posts WHERE prob_fake IS NULL OR prob_fake = -1
)
SELECT post_date, post_time, post_id, CAST(prob AS FLOAT) AS prob_fake, CASE WHEN prob > 0.85 THEN 'Fake' ELSE 'True' END AS prediction,
       TIMESTAMPTZ '2026-03-02 12:00:20+00' AS last_checked
FROM s
"""

# Messages as the producer sends them, in place of the landed topic; then ingested and scored.
STREAM_DETECT_FAKE_POSTS_SQL = rf"""
WITH newest AS (
  SELECT *, dense_rank() OVER (PARTITION BY poll_id, subreddit ORDER BY created_utc DESC, id) AS place
  FROM (SELECT DISTINCT * FROM post_listings) WHERE subreddit IN (SELECT subreddit FROM communities WHERE allowed)
), first_seen AS (
  SELECT * FROM newest WHERE place <= 10 AND id NOT IN (SELECT id FROM seen_ids)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at, poll_id, num_comments, score) = 1
), post_messages AS (
  SELECT 0 AS partition, row_number() OVER (ORDER BY polled_at, poll_id, id) AS "offset", polled_at AS "timestamp",
         encode(CAST(json_object('title', {cleaned_sql("title")}, 'text', {cleaned_sql("selftext")}, 'author', coalesce(author, 'None'),
                                 'subreddit', subreddit, 'upvotes', score, 'url', url, 'created_utc', created_utc) AS VARCHAR)) AS value
  FROM first_seen
), {EVENT_ROWS_SQL}, last_sent AS (
  SELECT *, 1 / (1 + exp(-(CAST('0x' || substr(md5(title || ' ' || text), 1, 4) AS INTEGER) - 32768) / 8192.0::DOUBLE)) AS prob
  FROM rows WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY post_date, post_time, post_id ORDER BY "offset" DESC) = 1
)
SELECT post_date, post_time, post_id, author, TIMESTAMPTZ '2026-03-02 12:00:20+00' AS last_checked,
       CASE WHEN prob > 0.85 THEN 'Fake' ELSE 'True' END AS prediction, CAST(prob AS FLOAT) AS prob_fake,
       subreddit, text, title, upvotes, url
FROM last_sent
"""

# Each link's first spreading moment, then the first one at least a day after the last alert.
STREAM_LINK_ALERTS_SQL = rf"""
WITH RECURSIVE {VALID_LINKS_SQL}, spreading AS (
  SELECT t.url, t.sent, count(DISTINCT m.subreddit) AS communities, count(*) AS messages
  FROM (SELECT DISTINCT url, sent FROM links) t
  JOIN links m ON m.url = t.url AND m.sent <= t.sent AND m.sent > t.sent - INTERVAL 6 HOUR
  GROUP BY t.url, t.sent HAVING count(DISTINCT m.subreddit) >= 3
), alerts AS (
  SELECT url, min(sent) AS sent FROM spreading GROUP BY url
  UNION ALL
  SELECT a.url, min(s.sent) FROM alerts a JOIN spreading s ON s.url = a.url AND s.sent >= a.sent + INTERVAL 24 HOUR GROUP BY a.url
)
SELECT url, sent AS alerted_at, communities, messages FROM alerts JOIN spreading USING (url, sent)
"""
