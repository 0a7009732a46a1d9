"""Scoring: pick the work set, turn model outputs into labels, merge them by key.

A scorer is any function ``(DataFrame, text column name) -> DataFrame`` that adds
a ``logits`` column (``array<double>``, class 1 = fake). The default stand-in
runs entirely in the JVM; ``inference.model_scorer`` wraps a real model in an
Arrow-batched pandas UDF.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scores import THRESHOLD, is_pending, is_valid, label, softmax_fake, standin_logits
from ..functions.text import combine_text
from ..schemas import KEY, POSITION_COLUMNS, STORED_COLUMNS
from .sizing import broadcast_if_small

Scorer = Callable[[DataFrame, str], DataFrame]

SCAN_COLUMNS = ["post_id", "title", "text", "prob_fake", "post_time"]
PROCESS_LIMIT = 50
WINDOW_FACTOR = 3


def standin_scorer(df: DataFrame, text_col: str) -> DataFrame:
    """Deterministic test double with no predictive meaning (see ``standin_logits``)."""
    return df.withColumn("logits", standin_logits(F.col(text_col)))


def scan_day(table: DataFrame, day) -> DataFrame:
    """The scoring columns of one day; the equality on the partition column prunes the scan."""
    return table.where(F.col("post_date") == F.lit(day)).select(*SCAN_COLUMNS)


def _recency():
    return [F.col("post_time").desc(), F.col("post_id").asc()]


def topk_recent(day_rows: DataFrame, n: int = PROCESS_LIMIT, factor: int = WINDOW_FACTOR) -> DataFrame:
    """The day's first ``factor * n`` rows in storage order, scored or not, ranked from 1.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its own
    top rows and only those are merged.
    """
    top = day_rows.orderBy(*_recency()).limit(factor * n)
    return _ranked(top)


def select_pending_batch(day_rows: DataFrame, n: int = PROCESS_LIMIT, factor: int = WINDOW_FACTOR) -> DataFrame:
    """The work set: the first ``n`` pending rows among the day's window of ``factor * n``."""
    window = day_rows.orderBy(*_recency()).limit(factor * n)
    work = window.where(is_pending(F.col("prob_fake"))).orderBy(*_recency()).limit(n)
    return _ranked(work)


def _ranked(df: DataFrame) -> DataFrame:
    # The input is already limited to a few hundred rows; one ordered window over
    # them is cheap.
    from pyspark.sql import Window

    return df.withColumn("rank", F.row_number().over(Window.orderBy(*_recency())).cast("int"))


def pending(table: DataFrame) -> DataFrame:
    """Rows that still wait for a score, on every date."""
    return table.where(is_pending(F.col("prob_fake")))


def score_texts(rows: DataFrame, scorer: Scorer = standin_scorer, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``combined_text``, ``logits``, ``prob``, ``valid``, ``prediction`` and ``new_prob``."""
    with_text = rows.withColumn("combined_text", combine_text(F.col("title"), F.col("text")))
    scored = scorer(with_text, "combined_text").withColumn("prob", softmax_fake(F.col("logits")))
    return scored.withColumn("valid", is_valid(F.col("prob"))).withColumn(
        "prediction_new", F.when(F.col("valid"), label(F.col("prob"), threshold))
    ).withColumn("prob_fake_new", F.when(F.col("valid"), F.col("prob").cast("float")))


def score_updates(scored: DataFrame, checked_at) -> DataFrame:
    """Per valid score: KEY, new prob_fake, prediction and last_checked."""
    checked = checked_at if isinstance(checked_at, F.Column) else F.lit(checked_at)
    return scored.where(F.col("valid")).select(
        *KEY,
        F.col("prob_fake_new").alias("prob_fake"),
        F.col("prediction_new").alias("prediction"),
        checked.cast("timestamp").alias("last_checked"),
    )


def latest_model_outputs(outputs: DataFrame) -> DataFrame:
    """Per KEY, the output with the latest ``scored_at``, ties by the higher ``score_id``."""
    payload = F.struct("score_id", "logits", "scored_at", "model_version")
    winner = outputs.groupBy(*KEY).agg(F.max_by(payload, F.struct("scored_at", "score_id")).alias("_w"))
    return winner.select(*KEY, *[F.col("_w").getField(c).alias(c) for c in ["score_id", "logits", "scored_at", "model_version"]])


def valid_scores(outputs: DataFrame) -> DataFrame:
    """Model outputs with a usable probability (neither null nor NaN)."""
    return outputs.withColumn("prob", softmax_fake(F.col("logits"))).where(is_valid(F.col("prob")))


def apply_updates(rows: DataFrame, updates: DataFrame, how: str = "left") -> DataFrame:
    """``rows`` with prob_fake, prediction and last_checked replaced where ``updates`` has the KEY.

    ``updates`` holds at most one row per KEY. Keys absent from ``rows`` are ignored.
    With ``how`` "inner" only updated rows are returned.
    """
    u = updates.select(
        *KEY,
        F.col("prob_fake").alias("_u_prob"),
        F.col("prediction").alias("_u_pred"),
        F.col("last_checked").alias("_u_checked"),
        F.lit(True).alias("_u_hit"),
    )
    # A pass or merge updates few rows of the days it touches: broadcast the
    # updates once their size is proven, so the stored rows are not shuffled.
    joined = rows.join(broadcast_if_small(u), KEY, how)
    hit = F.coalesce(F.col("_u_hit"), F.lit(False))
    out = []
    for c in [*STORED_COLUMNS, *(c for c in POSITION_COLUMNS if c in rows.columns)]:
        if c == "prob_fake":
            out.append(F.when(hit, F.col("_u_prob")).otherwise(F.col(c)).alias(c))
        elif c == "prediction":
            out.append(F.when(hit, F.col("_u_pred")).otherwise(F.col(c)).alias(c))
        elif c == "last_checked":
            out.append(F.when(hit, F.col("_u_checked")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def changed_rows(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Only the stored rows an update changes, with their new values."""
    return apply_updates(rows, updates, "inner")


def pass_report(scored_work: DataFrame) -> DataFrame:
    """One row: attempted, written (valid score) and rejected; zeros for no work."""
    return scored_work.agg(
        F.count(F.lit(1)).cast("long").alias("attempted"),
        F.count_if(F.col("valid")).cast("long").alias("written"),
    ).select(
        F.coalesce("attempted", F.lit(0)).alias("attempted"),
        F.coalesce("written", F.lit(0)).cast("long").alias("written"),
        (F.coalesce("attempted", F.lit(0)) - F.coalesce("written", F.lit(0))).cast("long").alias("rejected"),
    )
