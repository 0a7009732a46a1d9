"""The post topic: unkeyed UTF-8 JSON messages in a few partitions.

With a Kafka connector on the class path the topic is Kafka itself. Without one
it is a folder of Parquet files with Kafka's columns (topic, partition, offset,
timestamp, key, value), so that the same jobs run offline and in tests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..operators.sizing import broadcast_if_small
from ..schemas import MESSAGE
from ..workspace import path_exists

MESSAGE_COLUMNS = MESSAGE.fieldNames()


def read_messages(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """All messages of a topic folder in one batch."""
    df = spark.read.schema(MESSAGE).parquet(path).select(*MESSAGE_COLUMNS)
    return df if topic is None else df.where(F.col("topic") == topic)


def stream_messages(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    files_per_trigger: int = 1,
    fmt: str = "parquet",
    kafka_options: dict | None = None,
) -> DataFrame:
    """Subscribe to the topic as a stream.

    ``fmt="kafka"`` reads a real broker (``kafka_options`` carry the servers,
    ``subscribe`` and ``startingOffsets``); otherwise the folder is read as a file
    stream, one landed file per trigger.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").options(**(kafka_options or {}))
        return reader.load().select(*MESSAGE_COLUMNS)
    df = (
        spark.readStream.schema(MESSAGE)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
        .select(*MESSAGE_COLUMNS)
    )
    return df if topic is None else df.where(F.col("topic") == topic)


def after_offsets(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Messages after a per-partition start offset (``partition``, ``start_offset``).

    Partitions absent from ``start_offsets`` are read from the beginning. The
    offsets table has one row per topic partition, so it is broadcast.
    """
    joined = messages.join(F.broadcast(start_offsets), "partition", "left")
    return joined.where(F.col("start_offset").isNull() | (F.col("offset") > F.col("start_offset"))).drop(
        "start_offset"
    )


def latest_offsets(messages: DataFrame) -> DataFrame:
    """Highest offset per partition: the start position of a "latest" subscription."""
    return messages.groupBy("partition").agg(F.max("offset").alias("start_offset"))


def publish_kafka(messages: DataFrame, topic: str, kafka_options: dict) -> None:
    """Send one unkeyed message per row of ``messages.value`` to a Kafka topic.

    Needs the Spark Kafka connector on the class path (untested here). Kafka
    assigns partitions and offsets; delivery is at least once, so consumers
    de-duplicate replays by KEY as the ingest does.
    """
    (
        messages.select(F.lit(None).cast("binary").alias("key"), "value")
        .where(F.col("value").isNotNull())
        .write.format("kafka")
        .options(**kafka_options)
        .option("topic", topic)
        .save()
    )


def only_topic(messages: DataFrame) -> str | None:
    """The name of the only topic in ``messages``, none if there are no messages; several are an error."""
    names = [r.topic for r in messages.select("topic").distinct().limit(2).collect()]
    if len(names) > 1:
        raise ValueError("there are several topics: name one")
    return names[0] if names else None


def publish(messages: DataFrame, path: str, topic: str, partitions: int = 3, after: DataFrame | None = None) -> DataFrame:
    """Append one unkeyed message per row of ``messages.value`` to a topic folder.

    A value already in the topic is not sent again, so a rerun of the same sweep
    publishes nothing twice. ``after`` (``partition``, ``start_offset``) limits that check to
    messages after these offsets. Partitions are chosen by a
    hash of the value; offsets continue each partition's log, dense and
    increasing in send order. Returns the rows written.
    """
    existing = _existing(messages.sparkSession, path)
    recent = existing if existing is None or after is None else after_offsets(existing, after)
    values = unsent(messages.select("value").where(F.col("value").isNotNull()), recent).select(
        "value",
        F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int").alias("partition"),
        F.current_timestamp().alias("timestamp"),
    )
    # Dense offsets per partition without funnelling a partition into one task, or moving
    # a value: each task numbers its rows, sorted by topic partition. The counts per
    # (topic partition, task) then tell where each task's part of a log begins.
    values = values.sortWithinPartitions("partition").withColumn("_row", F.monotonically_increasing_id())
    values = values.withColumn("_task", F.spark_partition_id()).checkpoint(eager=True)
    counts = values.groupBy("partition", "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_start"))
    earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    out = values.join(F.broadcast(counts.drop("_n")), ["partition", "_task"])
    if existing is not None:
        # Only the two position columns are read to continue each partition's log.
        base = existing.groupBy("partition").agg((F.max("offset") + 1).alias("base")).checkpoint(eager=True)
        out = out.join(F.broadcast(base), "partition", "left")
    else:
        out = out.withColumn("base", F.lit(None).cast("long"))
    out = out.select(
        F.lit(topic).alias("topic"),
        F.col("partition"),
        (F.coalesce(F.col("base"), F.lit(0)) + F.col("_before") + F.col("_row") - F.col("_start")).alias("offset"),
        F.col("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value"),
    )
    out.write.mode("append").parquet(path)
    return out


def unsent(values: DataFrame, sent: DataFrame | None) -> DataFrame:
    """Each value of ``values`` once, without those in ``sent``.

    Only digests are compared across tasks. Repeats are rare unless a sweep was
    interrupted, so the values themselves mostly stay where they are.
    """
    digest = F.sha2(F.col("value"), 256).alias("digest")
    values = values.select("value", digest, F.monotonically_increasing_id().alias("_row")).checkpoint(eager=True)
    rows = values.select("digest", "_row")
    if sent is not None:
        rows = rows.union(sent.select(digest, F.lit(-1).cast("long")))  # before every new row
    found = rows.groupBy("digest").agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"))
    repeated = found.where(F.col("_first") < F.col("_last")).drop("_last").checkpoint(eager=True)
    kept = values.join(broadcast_if_small(repeated), "digest", "left")
    return kept.where(F.col("_first").isNull() | (F.col("_first") == F.col("_row"))).select("value")


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    return read_messages(spark, path) if path_exists(spark, path) else None
