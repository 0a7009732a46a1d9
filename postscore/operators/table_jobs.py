"""Jobs that change the post table: ingest, scoring passes, backfill and model-output merges.

Each job computes the complete new content of the date partitions it touches
and replaces only those partitions (``PostTable.replace_dates``). Inputs that are
used twice (for the report and for the write) are checkpointed once, so a model
runs once per row and a lost executor does not change the result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scores import THRESHOLD, is_scored, label, softmax_fake
from ..functions.text import combine_text
from ..schemas import KEY
from ..sources.post_table import PostTable
from . import ingest as ing
from . import scoring as sc
from .sizing import broadcast_if_small


@dataclass
class PassReport:
    attempted: int
    written: int
    rejected: int
    dates: list


def _report(df: DataFrame) -> tuple[int, int, int]:
    r = sc.pass_report(df).collect()[0]
    return int(r.attempted), int(r.written), int(r.rejected)


def ingest_batch(
    table: PostTable,
    messages: DataFrame,
    ingest_ts,
    mode: str = "clock",
    quarantine_path: str | None = None,
) -> PassReport:
    """Parse, key and validate ``messages``; quarantine rejects; upsert the rest.

    Within the batch the latest message per KEY wins. Re-running the same batch
    leaves the table unchanged.
    """
    table.recover()
    judged = ing.ingest_rows(messages, ingest_ts, mode).checkpoint(eager=True)
    if quarantine_path:
        ing.rejected_rows(judged).write.mode("append").parquet(quarantine_path)
    batch = ing.latest_per_key(ing.valid_rows(judged)).checkpoint(eager=True)
    dates = [r[0] for r in batch.select("post_date").distinct().collect()]
    if dates:
        table.replace_dates(ing.upsert(table.read_dates(dates), batch))
    counts = judged.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason").isNull()).alias("ok")).collect()[0]
    n, ok = int(counts.n), int(counts.ok or 0)
    return PassReport(n, ok, n - ok, dates)


def classify_pass(
    table: PostTable,
    day,
    checked_at,
    scorer: sc.Scorer = sc.standin_scorer,
    n: int = sc.PROCESS_LIMIT,
    factor: int = sc.WINDOW_FACTOR,
    threshold: float = THRESHOLD,
) -> PassReport:
    """One scoring pass over day ``day``: the first ``n`` pending rows of its newest ``factor*n``.

    Only that day's partition is read and, when a score is written, rewritten.
    """
    table.recover()
    work = sc.select_pending_batch(sc.scan_day(table.read(), day), n, factor).withColumn(
        "post_date", F.lit(day).cast("date")
    )
    scored = sc.score_texts(work, scorer, threshold).checkpoint(eager=True)
    attempted, written, rejected = _report(scored)
    dates = []
    if written:
        updates = sc.score_updates(scored, checked_at)
        dates = table.replace_dates(sc.apply_updates(table.read_dates([day]), updates))
    return PassReport(attempted, written, rejected, dates)


def classify_until_drained(table: PostTable, day, checked_at, scorer: sc.Scorer = sc.standin_scorer,
                           n: int = sc.PROCESS_LIMIT, factor: int = sc.WINDOW_FACTOR) -> list[PassReport]:
    """Repeat ``classify_pass`` until a pass writes nothing; one report per pass.

    Each pass writes at least one row or stops, so the loop ends after at most
    ``factor * n + 1`` passes for one day.
    """
    reports = []
    while not reports or reports[-1].written:
        reports.append(classify_pass(table, day, checked_at, scorer, n, factor))
    return reports


def backfill(table: PostTable, checked_at, scorer: sc.Scorer = sc.standin_scorer,
             threshold: float = THRESHOLD, dates: list | None = None) -> PassReport:
    """Score every pending row on every date (or on the given ``dates``), with no limit, and write the scores back."""
    table.recover()
    rows = table.read() if dates is None else table.read_dates(dates)
    scored = sc.score_texts(sc.pending(rows), scorer, threshold).checkpoint(eager=True)
    attempted, written, rejected = _report(scored)
    changed = classify_scores_into(table, sc.score_updates(scored, checked_at)) if written else []
    return PassReport(attempted, written, rejected, changed)


def model_output_updates(outputs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Winning valid model outputs as updates: KEY, prob_fake, prediction, last_checked = scored_at."""
    return sc.valid_scores(sc.latest_model_outputs(outputs)).select(*KEY, *_update_columns(threshold))


def _update_columns(threshold: float) -> list[Column]:
    return [
        F.col("prob").cast("float").alias("prob_fake"),
        label(F.col("prob"), threshold).alias("prediction"),
        F.col("scored_at").alias("last_checked"),
    ]


def apply_model_outputs(table: PostTable, outputs: DataFrame, quarantine_path: str | None = None,
                        threshold: float = THRESHOLD) -> PassReport:
    """Merge external model logits by KEY, the latest output of each key.

    Invalid scores and scores for unknown keys are rejected (and quarantined with
    the reason), never inserted. Only days with a changed row are rewritten.
    """
    table.recover()
    winners = sc.latest_model_outputs(outputs).withColumn("prob", softmax_fake(F.col("logits")))
    keys_held = table.read().join(broadcast_if_small(winners.select(*KEY)), KEY, "left_semi").select(*KEY, F.lit(True).alias("known"))
    judged = winners.join(keys_held, KEY, "left").select(
        *KEY,
        *_update_columns(threshold),
        F.when(F.col("prob").isNull() | F.isnan("prob"), "invalid_score").when(F.col("known").isNull(), "unknown_key").alias("reason"),
    ).checkpoint(eager=True)
    if quarantine_path:
        judged.where(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine_path)
    attempted = judged.count()
    updates = judged.where(F.col("reason").isNull()).drop("reason")
    return PassReport(attempted, written := updates.count(), attempted - written, classify_scores_into(table, updates))


def reuse_known_scores(table: PostTable) -> PassReport:
    """Give pending posts the score of a post with exactly the same text, the one checked last; the model then runs on new texts only.

    Reports the pending rows, those filled and those left. Only days with a filled row are rewritten.
    """
    table.recover()
    posts = table.read().withColumn("_text", F.sha2(combine_text(F.col("title"), F.col("text")), 256))
    scored = posts.where(is_scored(F.col("prob_fake")) & (F.col("prob_fake") <= 1))
    # The smallest comes first: checked last (never checked is earliest), then newest.
    place = F.struct(F.coalesce(-F.unix_micros("last_checked"), F.lit((1 << 63) - 1)), -F.unix_micros("post_time"), "post_id", -F.unix_date("post_date"))
    known = scored.groupBy("_text").agg(F.min_by(F.struct("prob_fake", "prediction", "last_checked"), place).alias("_known"))
    waiting = sc.pending(posts).select(*KEY, "_text")
    updates = waiting.join(known, "_text", "left").select(*KEY, "_known").checkpoint()
    pending, filled = updates.agg(F.count("*"), F.count("_known")).first()
    dates = classify_scores_into(table, updates.where("_known is not null").select(*KEY, "_known.*"))
    return PassReport(pending, filled, pending - filled, dates)


def classify_scores_into(table: PostTable, updates: DataFrame) -> list:
    """Write ready-made score updates (KEY, prob_fake, prediction, last_checked) by key.

    A change that a crash left unfinished is finished first; later it would undo these scores.
    """
    table.recover()
    touched = [r[0] for r in updates.select("post_date").distinct().collect()]
    if not touched:
        return []
    return table.replace_dates(sc.apply_updates(table.read_dates(touched), updates))
