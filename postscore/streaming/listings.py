"""Streaming de-duplication of listing snapshots.

``dedup_stream`` is exact: each id is emitted once, from its earliest sighting in
the micro-batch that first shows it. The seen ids are the state of a streaming
aggregate, kept in the query's checkpoint, so a batch's work does not grow with
the ids seen before. The state holds ids and times only; the text of a new post is
looked up among the landed listings. Emitted rows are written per ``batch_id``: a replayed batch
rewrites its own output, and a restart keeps every id seen.

``dedup_within_watermark`` bounds the state instead: Spark keeps an id only until
the watermark on poll time passes it, after which a relisted post is emitted
again.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import listings as ls
from ..operators.sizing import broadcast_if_small
from ..schemas import LISTING
from . import sinks


def first_unseen(listings: DataFrame) -> DataFrame:
    """Streaming rows (update mode): (id, polled_at, poll_id) of the earliest sighting of each id, once, when it is first seen.

    All rows of a micro-batch carry the same clock. An id comes back whenever it
    is listed again; it is new only while its first and latest clock are equal.
    """
    clocked = listings.withColumn("_clock", F.current_timestamp())
    seen = clocked.groupBy("id").agg(
        F.min(F.struct("polled_at", "poll_id")).alias("_first"), F.min("_clock").alias("_since"), F.max("_clock").alias("_until")
    )
    return seen.where(F.col("_since") == F.col("_until")).select("id", "_first.*")


def looked_up(sightings: DataFrame, landed: DataFrame) -> DataFrame:
    """The full listing of each of ``sightings`` (id, polled_at, poll_id). Only landed polls of their time are read."""
    sightings = sightings.checkpoint()
    since, until = sightings.agg(F.min("polled_at"), F.max("polled_at")).first()
    polls = landed.where(F.col("polled_at").between(F.lit(since), F.lit(until)))
    return ls.first_sighting(polls.join(broadcast_if_small(sightings), ["id", "polled_at", "poll_id"]))


def dedup_stream(listings: DataFrame, landed: Callable[[], DataFrame], out_path: str, checkpoint: str, trigger: dict | None = None):
    """Start the exact de-duplication query; emitted rows land under ``out_path``.

    ``landed`` reads the rows of the stream ``listings`` as a table, with those that have arrived by then.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(looked_up(batch, landed()), out_path, batch_id)

    writer = first_unseen(listings).writeStream.outputMode("update").foreachBatch(apply)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def emitted(spark, out_path: str) -> DataFrame:
    """Rows emitted so far, one per id."""
    return sinks.read_batches(spark, out_path, LISTING).select(*LISTING.fieldNames())


def dedup_within_watermark(listings: DataFrame, delay: str = "7 days") -> DataFrame:
    """Streaming rows with each id emitted once while it is within ``delay`` of the poll-time watermark."""
    return listings.withWatermark("polled_at", delay).dropDuplicatesWithinWatermark(["id"])
