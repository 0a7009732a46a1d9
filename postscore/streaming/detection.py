"""The whole flow as streams: listing snapshots -> messages -> stored posts -> scores.

Four checkpointed streams follow each other over append-only logs: posts worth
sending are selected, each id is sent once as a message, messages are ingested
into the post table, and the days they changed are scored. A call handles all
that has arrived since the last one; the pause between calls is the caller's. A
call that was cut short is completed by the next one, without losing or
repeating a post.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.messages import SENT_FIELDS, encode
from ..operators import listings as ls
from ..operators import table_jobs
from ..operators.ranking import ranked_within
from ..schemas import KEY, LISTING, MESSAGE, STORED
from ..sources.post_table import PostTable
from ..workspace import path_exists
from . import sinks
from .ingest import ingest_stream
from .listings import first_unseen, looked_up


def as_messages(posts: DataFrame, topic: str, batch_id: int) -> DataFrame:
    """One message per listing row. Offsets follow poll time, poll and id, and go on from batch to batch."""
    order = [F.col("polled_at"), F.col("poll_id"), F.col("id")]
    ranked = ranked_within(posts.withColumn("partition", F.lit(0)), "partition", order)
    return ls.project_post_message(ranked, "partition", "rank", "polled_at").select(
        F.lit(topic).alias("topic"),
        "partition",
        (F.lit(batch_id << 32) + F.col("rank")).alias("offset"),
        F.col("polled_at").alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        encode(*SENT_FIELDS).alias("value"),
    )


def detect_fake_posts(
    listings: DataFrame,
    communities: DataFrame,
    seen_ids: DataFrame,
    table: PostTable,
    folder: str,
    topic: str,
    ingest_ts,
    checked_at,
    k: int = 10,
) -> None:
    """Take new rows of the stream ``listings`` all the way to scored rows of ``table``.

    ``folder`` keeps the logs and the progress of the streams. Rejected messages
    land in its ``quarantine`` with a reason.
    """
    spark: SparkSession = listings.sparkSession

    def follow(log: str, schema: T.StructType) -> DataFrame:
        return spark.readStream.schema(schema).parquet(f"{folder}/{log}").select(*schema.fieldNames())

    def run(stream: DataFrame, name: str, step: Callable[[DataFrame, int], None], mode: str = "append") -> None:
        writer = stream.writeStream.outputMode(mode).foreachBatch(step).option("checkpointLocation", f"{folder}/progress/{name}")
        writer.trigger(availableNow=True).start().awaitTermination()

    def select(batch: DataFrame, batch_id: int) -> None:
        newest = ls.newest_per_subreddit(ls.filter_subreddits(batch, ls.allowed_subreddits(communities)), k)
        sinks.write_batch(ls.drop_seen(newest.drop("rank"), seen_ids), f"{folder}/selected", batch_id)

    def send(batch: DataFrame, batch_id: int) -> None:
        selected = spark.read.schema(LISTING).parquet(f"{folder}/selected").select(*LISTING.fieldNames())
        sinks.write_batch(as_messages(looked_up(batch, selected), topic, batch_id), f"{folder}/messages", batch_id)

    def score(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select("post_date").distinct().collect()]
        table_jobs.backfill(table, checked_at, dates=days)

    run(listings, "select", select)
    if not path_exists(spark, f"{folder}/selected"):
        return  # nothing has ever been listed
    run(first_unseen(follow("selected", LISTING)), "send", send, "update")
    ingest_stream(
        follow("messages", MESSAGE), table, f"{folder}/progress/ingest", f"{folder}/counts", f"{folder}/quarantine",
        ingest_ts=ingest_ts, mode="event", applied_path=f"{folder}/applied",
    ).awaitTermination()
    if path_exists(spark, f"{folder}/applied"):
        run(follow("applied", T.StructType([STORED[c] for c in KEY])), "score", score)
