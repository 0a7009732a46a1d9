"""Streaming scoring of the post table.

The input is a stream of stored rows as they arrive (for example the ingest's
append-only batch log, or landed post files). Each micro-batch keeps its
pending rows, scores them (Arrow-batched model UDF or the JVM stand-in), writes
one update per scored KEY to an update log, and applies the updates to the post
table by key. The update log is written per ``batch_id``, so a replayed batch
replaces its own updates and a restart never emits an update twice. A key that
arrives pending again later (re-ingested) is scored again. The pause between
passes is the trigger (``processingTime``).

The stream never reads the folder it rewrites: date partitions of the post
table are replaced by each batch, and a file stream over them would meet
deleted files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scores import THRESHOLD, is_pending
from ..operators import scoring as sc
from ..operators.table_jobs import classify_scores_into
from ..schemas import KEY
from ..sources.post_table import PostTable
from . import sinks

UPDATE = T.StructType([
    T.StructField("post_date", T.DateType()),
    T.StructField("post_time", T.TimestampType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("prob_fake", T.FloatType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("last_checked", T.TimestampType()),
])


def classify_stream(
    posts: DataFrame,
    table: PostTable,
    updates_path: str,
    checkpoint: str,
    scorer: sc.Scorer = sc.standin_scorer,
    threshold: float = THRESHOLD,
    trigger: dict | None = None,
    apply_to_table: bool = True,
    checked_at=None,
):
    """Start the scoring query; returns the ``StreamingQuery``.

    ``checked_at`` is the check time of every update; by default it is the micro-batch's clock.
    """
    clock = F.current_timestamp() if checked_at is None else F.lit(checked_at)
    stream = posts.where(is_pending(F.col("prob_fake"))).withColumn("_clock", clock)

    def apply(batch: DataFrame, batch_id: int) -> None:
        scored = sc.score_texts(batch, scorer, threshold)
        updates = sc.score_updates(scored, F.col("_clock")).select(*UPDATE.fieldNames())
        # Equal keys within one batch are copies of one stored row.
        sinks.write_batch(updates.dropDuplicates(KEY), updates_path, batch_id)
        if apply_to_table:
            written = sinks.read_batches(batch.sparkSession, updates_path, UPDATE).where(
                F.col("batch_id") == batch_id
            ).select(*UPDATE.fieldNames())
            classify_scores_into(table, written)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def all_updates(spark, updates_path: str) -> DataFrame:
    return sinks.read_batches(spark, updates_path, UPDATE).select(*UPDATE.fieldNames())
