"""Streaming ingest: message topic -> parse, key, judge -> post table.

The consumer is a ``foreachBatch`` query. Every micro-batch is judged once
(checkpointed), counted, its rejects are quarantined and its valid rows are
upserted into the post table with the batch step of ``operators.table_jobs``.
Progress lives in the query's checkpoint folder; a replayed batch repeats the
same upsert. The latest message per KEY wins, in whatever order batches arrive,
so the table ends the same.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import ingest as ing
from ..schemas import POSITION_COLUMNS
from ..sources.post_table import PostTable
from . import sinks

BATCH_COUNTS = T.StructType([
    T.StructField("messages", T.LongType()),
    T.StructField("valid", T.LongType()),
    T.StructField("rejected", T.LongType()),
])


def ingest_stream(
    messages: DataFrame,
    table: PostTable | None,
    checkpoint: str,
    counts_path: str,
    quarantine_path: str,
    ingest_ts=None,
    mode: str = "event",
    trigger: dict | None = None,
    applied_path: str | None = None,
):
    """Start the ingest query; returns the ``StreamingQuery``.

    Without a ``table`` the batches are only judged, counted and logged.
    ``ingest_ts`` is the clock used when a message carries no time of its own.
    ``applied_path``, when given, receives the rows each batch upserts (one per
    KEY), an append-only change log that downstream streams can follow.
    When ``ingest_ts`` is None the micro-batch's own clock is used (``current_timestamp``
    is fixed per micro-batch and recorded in the offset log, so a replayed
    batch gets the same keys).
    """
    stream = messages.withColumn("_clock", F.current_timestamp())

    def apply(batch: DataFrame, batch_id: int) -> None:
        first = batch.select(F.unix_micros("_clock")).limit(1).collect()
        if not first:
            return  # empty micro-batch: nothing to count or write
        clock = F.timestamp_micros(F.lit(first[0][0])) if ingest_ts is None else ingest_ts
        judged = ing.ingest_rows(batch.drop("_clock"), clock, mode).checkpoint(eager=True)
        counts = judged.agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("reason").isNull()).alias("valid"),
        ).select("messages", "valid", (F.col("messages") - F.col("valid")).alias("rejected"))
        sinks.write_batch(counts, counts_path, batch_id)
        sinks.write_batch(ing.rejected_rows(judged), quarantine_path, batch_id)
        good = ing.latest_per_key(ing.valid_rows(judged)).checkpoint(eager=True)
        if applied_path:
            sinks.write_batch(good.drop(*POSITION_COLUMNS), applied_path, batch_id)
        dates = [r[0] for r in good.select("post_date").distinct().collect()] if table else []
        if dates:
            table.recover()
            table.replace_dates(ing.upsert(table.read_dates(dates), good))

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def batch_counts(spark, counts_path: str) -> DataFrame:
    """Rows per micro-batch as counted before equal keys collapse."""
    return sinks.read_batches(spark, counts_path, BATCH_COUNTS).select("batch_id", "messages", "valid", "rejected")
