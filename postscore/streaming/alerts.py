"""Live alerts for links that spread.

A link is spreading once messages from several communities carry it within a few
hours. It raises an alert at that moment, and then stays silent for a day.

Each micro-batch is reduced to counts per link, time and community, joined by
what is still remembered, and gone through in order of time. Only the last hours
of one link are held in memory at once, so a link that half of all messages
carry needs no more than its own recent counts. What later batches can still
need is written next to the alerts, per ``batch_id``: a replayed batch starts
from the same memory and replaces its own alerts.
"""

from collections import Counter, deque
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import ingest as ing
from ..schemas import MESSAGE
from ..workspace import delete_own
from . import sinks

COMMUNITIES = 3
# Microseconds, as Spark keeps time.
HOUR = 3_600_000_000
WITHIN, SILENCE = 6 * HOUR, 24 * HOUR

ALERT = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("alerted_at", T.TimestampType()),
    T.StructField("communities", T.LongType()),
    T.StructField("messages", T.LongType()),
])
# What is remembered: messages of a link by time and community. A row without a community is an alert raised then.
MEMORY = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("at", T.LongType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("messages", T.LongType()),
])


def link_counts(messages: DataFrame, ingest_ts) -> DataFrame:
    """Valid messages that carry a link and name their community, counted by link, time and community."""
    decoded = ing.decode_messages(messages).where("url != '' and subreddit is not null and timestamp is not null")
    valid = ing.valid_rows(ing.with_reason(ing.project_stored_rows(decoded, ingest_ts)))
    return valid.groupBy("url", F.unix_micros("timestamp").alias("at"), "subreddit").agg(F.count("*").alias("messages"))


def alerts_in_order(rows: Iterable[tuple], communities: int, within: int, silence: int) -> Iterator[tuple]:
    """(url, time, communities, messages) of each alert, from rows (url, at, subreddit, messages, new) ordered by url and time.

    Only times with new rows raise alerts; the other rows were judged before.
    """
    for url, of_link in groupby(rows, key=itemgetter(0)):
        recent, held, last = deque(), Counter(), None
        for at, together in groupby(of_link, key=itemgetter(1)):
            arrived = False
            for _, _, subreddit, messages, new in together:
                if subreddit is None:
                    last = at
                    continue
                recent.append((at, subreddit, messages))
                held[subreddit] += messages
                arrived = arrived or new
            while recent and recent[0][0] <= at - within:
                _, subreddit, messages = recent.popleft()
                held[subreddit] -= messages
                if not held[subreddit]:
                    del held[subreddit]
            if arrived and len(held) >= communities and (last is None or at - last >= silence):
                last = at
                yield url, at, len(held), held.total()


def spreading_links(
    counts: DataFrame, communities: int = COMMUNITIES, within: int = WITHIN, silence: int = SILENCE
) -> DataFrame:
    """Alerts over ``counts`` (the columns of ``MEMORY``, and ``new``)."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(zip(*(f[c].tolist() for c in f.columns), strict=True) for f in frames)
        for some in batched(alerts_in_order(rows, communities, within, silence), 10_000):
            yield pd.DataFrame(some, columns=["url", "at", "communities", "messages"])

    in_order = counts.select(*MEMORY.fieldNames(), "new").repartition("url").sortWithinPartitions("url", "at")
    found = in_order.mapInPandas(find, "url string, at long, communities long, messages long")
    return found.select("url", F.timestamp_micros("at").alias("alerted_at"), "communities", "messages")


def alert_stream(
    messages: DataFrame, out_path: str, memory_path: str, checkpoint: str, ingest_ts, trigger: dict | None = None
):
    """Start the alert query over the stream ``messages``, which arrives in order of time; alerts land under ``out_path``."""
    written = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        remember = lambda i: spark.read.schema(MEMORY).parquet(sinks.batch_path(memory_path, i))
        rows = link_counts(batch, ingest_ts).withColumn("new", F.lit(True))
        if batch_id:
            rows = rows.unionByName(remember(batch_id - 1).withColumn("new", F.lit(False)))
        rows = rows.checkpoint()
        sinks.write_batch(spreading_links(rows), out_path, batch_id)
        raised = spark.read.schema(ALERT).parquet(sinks.batch_path(out_path, batch_id)).select(
            "url", F.unix_micros("alerted_at").alias("at"), F.lit(None).cast("string").alias("subreddit"), "messages"
        )
        now = rows.agg(F.max("at")).first()[0] or 0
        age = F.lit(now) - F.col("at")
        known = rows.drop("new").unionByName(raised)
        kept = known.where(F.when(F.col("subreddit").isNull(), age < SILENCE).otherwise(age < WITHIN))
        sinks.write_batch(kept, memory_path, batch_id)
        written.append(batch_id)
        if len(written) > 2:  # a replay of the next batch needs this one's memory, and nothing older
            delete_own(spark, sinks.batch_path(memory_path, written.pop(0)))

    writer = messages.select(*MESSAGE.fieldNames()).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def raised_alerts(spark, out_path: str) -> DataFrame:
    """All alerts so far."""
    return sinks.read_batches(spark, out_path, ALERT).select(*ALERT.fieldNames())
