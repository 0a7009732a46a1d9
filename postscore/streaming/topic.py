"""Subscribing to the post topic as a stream, and streaming counts of arrivals.

``subscribe`` delivers each message once with its position and bytes. A
``latest`` start is resolved the first time the query starts: the highest
offset per partition is written next to the query's checkpoint and read back on
every restart, so a restart resumes from the checkpointed progress rather than
from a new "latest".
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import ingest as ing
from ..sources import topic as tp
from ..workspace import path_exists
from . import sinks

DELIVERED = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])
START = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("start_offset", T.LongType())])


def start_offsets(spark: SparkSession, current: DataFrame, path: str, start: str) -> DataFrame | None:
    """Per-partition start offsets for a ``latest`` start, fixed at the first start; ``current`` holds one topic."""
    if start == "earliest":
        return None
    if start != "latest":
        raise ValueError("start must be 'earliest' or 'latest'")
    if not path_exists(spark, f"{path}/_SUCCESS"):  # the first start, or one that was cut short
        tp.latest_offsets(current).write.mode("overwrite").parquet(path)
    return spark.read.schema(START).parquet(path)


def subscribe(messages: DataFrame, topic: str | None, starts: DataFrame | None) -> DataFrame:
    """The topic's messages after the start offsets, columns unchanged."""
    df = messages if topic is None else messages.where(F.col("topic") == F.lit(topic))
    if starts is not None:
        df = tp.after_offsets(df, starts)
    return df.select(*DELIVERED.fieldNames())


def deliver(stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Write every delivered message once, per micro-batch, to ``out_path``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, out_path, batch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def delivered(spark: SparkSession, out_path: str) -> DataFrame:
    return sinks.read_batches(spark, out_path, DELIVERED).select(*DELIVERED.fieldNames())


def counts_by_window(messages: DataFrame, ingest_ts, window: str = "1 hour") -> DataFrame:
    """Valid messages per (tumbling window of send time, subreddit), as a streaming aggregate.

    No watermark is needed for bounded state: the number of groups is the number
    of (hour, community) pairs, which grows with time, not with message volume.
    """
    judged = ing.ingest_rows(messages, ingest_ts, "clock")
    valid = ing.valid_rows(judged)
    return valid.groupBy(F.window("timestamp", window).alias("w"), F.col("subreddit")).agg(
        F.count(F.lit(1)).alias("posts")
    ).select(F.col("w.start").alias("window_start"), "subreddit", "posts")


COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("posts", T.LongType()),
])


def write_counts(counts: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Update-mode sink: each batch writes the groups it changed, with their running totals."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, out_path, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def final_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest running total of every group: its value in the last batch that changed it."""
    rows = sinks.read_batches(spark, out_path, COUNTS)
    latest = rows.groupBy("window_start", "subreddit").agg(
        F.max_by("posts", "batch_id").alias("posts")
    )
    return latest.select("window_start", "subreddit", F.col("posts").cast("long").alias("posts"))

