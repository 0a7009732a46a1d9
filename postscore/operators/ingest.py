"""Consumer side: parse wire messages, derive keys, validate, and upsert into the post table.

Two modes exist. ``clock`` dates every post by the ingest clock (the
consumer reads a publish field the producer never sends) and stores 0 upvotes.
``event`` dates a post by its publish string, else its creation time, else the
clock, and keeps the sent upvotes when they are a JSON integer.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import keys
from ..functions.messages import decoded_struct
from ..functions.scores import PENDING
from ..schemas import INGEST_WRITTEN, KEY, POSITION_COLUMNS, STORED_COLUMNS
from .sizing import broadcast_if_small

MODES = ("clock", "event")
# Order of messages: the latest send time wins, then partition, then offset.
MESSAGE_ORDER = ["timestamp", "partition", "offset"]


def _ts(value) -> F.Column:
    if isinstance(value, F.Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        micros = int(value.timestamp()) * 1_000_000 + value.microsecond
        return F.timestamp_micros(F.lit(micros))
    raise TypeError("expected a Column or datetime")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Position columns plus the parsed fields (see ``decoded_struct``) and ``corrupt``."""
    return messages.select(
        "partition", "offset", "timestamp", "value", decoded_struct(F.col("value")).alias("m")
    ).select("partition", "offset", "timestamp", "value", "m.*")


def project_stored_rows(decoded: DataFrame, ingest_ts, mode: str = "clock") -> DataFrame:
    """The ten columns written at ingest, plus message position; nothing is dropped."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    clock = _ts(ingest_ts)
    if mode == "event":
        upvotes = F.coalesce("sent_upvotes", F.lit(0))
        post_time = keys.post_time(F.col("published_at"), clock, F.col("sent_created_utc"))
    else:
        upvotes = F.lit(0)
        post_time = keys.post_time(F.col("published_at"), clock)
    return decoded.select(
        "partition",
        "offset",
        "timestamp",
        "corrupt",
        "value",
        "published_at",
        post_time.alias("post_time"),
        keys.post_id(F.col("url"), F.col("title"), F.col("text")).alias("post_id"),
        "title",
        "text",
        "author",
        F.coalesce(F.col("subreddit"), F.lit("unknown")).alias("subreddit"),
        upvotes.cast("int").alias("upvotes"),
        "url",
        F.lit(PENDING).cast("float").alias("prob_fake"),
    ).withColumn("post_date", keys.utc_date(F.col("post_time")))


def rejection_reason(rows: DataFrame) -> F.Column:
    """The first rule a projected message breaks, or null when it is valid."""
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("corrupt"), F.lit("corrupt"))
        .when(F.col("post_id").isNull(), F.lit("null_post_id"))
        .when(F.col("post_time").isNull(), F.lit("null_post_time"))
    )


def with_reason(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", rejection_reason(rows))


def ingest_rows(messages: DataFrame, ingest_ts, mode: str = "clock") -> DataFrame:
    """Decode, key and judge every message: one row per message, with ``reason``."""
    return with_reason(project_stored_rows(decode_messages(messages), ingest_ts, mode))


def valid_rows(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull())


def rejected_rows(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select("partition", "offset", "timestamp", "reason", "value")


def rejection_counts(judged: DataFrame) -> DataFrame:
    """Messages per (UTC day of arrival, reason); valid rows count under ``valid``."""
    return judged.groupBy(
        keys.utc_date(F.col("timestamp")).alias("arrival_date"),
        F.coalesce(F.col("reason"), F.lit("valid")).alias("reason"),
    ).agg(F.count(F.lit(1)).alias("messages"))


def latest_per_key(valid: DataFrame) -> DataFrame:
    """One row per KEY, with its message position: the latest message wins (timestamp, partition, offset).

    ``max_by`` is a partial aggregate, so a KEY shared by a large share of the
    batch (one viral link in one ingest clock tick) is reduced in every task
    before the shuffle instead of landing whole in one task.
    """
    payload = F.struct(*[F.col(c) for c in INGEST_WRITTEN])
    order = F.struct(*[F.col(c).alias(name) for c, name in zip(MESSAGE_ORDER, POSITION_COLUMNS, strict=True)])
    latest = valid.groupBy(*KEY).agg(F.max_by(payload, order).alias("_w"), F.max(order).alias("_at"))
    return latest.select(*KEY, "_w.*", "_at.*")


def upsert(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows after upserting ``batch`` (one row per KEY) into ``current``.

    The batch sets the seven written columns; ``prediction`` and
    ``last_checked`` keep their stored values and are null for new keys.
    ``current`` only needs the rows of the dates the batch touches. Where it has
    message positions, a stored row that comes from a later message stays.

    A micro-batch is small next to a day of stored rows, so its keys are
    broadcast once their number is proven small: stored rows the batch does not
    touch then pass through an anti-join without being shuffled, and only the
    few matched rows are joined to the batch. A batch too large to broadcast is
    joined by shuffle on KEY (one exchange of ``current``, reused by both joins).
    """
    position = [c for c in POSITION_COLUMNS if c in current.columns]
    content = F.struct(*INGEST_WRITTEN, *position)
    b = batch.select(*KEY, content.alias("_new"))
    keys = broadcast_if_small(b.select(*KEY))
    untouched = current.join(keys, KEY, "left_anti")
    kept = current.join(keys, KEY, "left_semi").select(*KEY, "prediction", "last_checked", content.alias("_old"))
    row = F.col("_new")
    if position:
        of = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in position])
        row = F.when(of("_old") > of("_new"), F.col("_old")).otherwise(row)
    written = b.join(kept, KEY, "left").select(*KEY, "prediction", "last_checked", row.alias("_row"))
    columns = [*STORED_COLUMNS, *position]
    written = written.select(*KEY, "prediction", "last_checked", "_row.*")
    return untouched.select(*columns).unionByName(written.select(*columns))
