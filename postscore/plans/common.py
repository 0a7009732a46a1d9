"""Shared parameters and helpers of the registered jobs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..sources.post_table import PostTable
from ..sources.tables import read_table
from ..workspace import new_folder

UTC = dt.timezone.utc
# Clock and day used by the registered jobs, so that their results are reproducible:
# the scoring day, the ingest clock and the check time of a scoring pass.
DAY = dt.date(2026, 3, 2)
INGEST_TS = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=UTC)
CHECKED_TS = dt.datetime(2026, 3, 2, 12, 0, 20, tzinfo=UTC)
K_NEWEST = 10
# Topic name of the post messages.
TOPIC = "posts-feed"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def working_copy(spark: SparkSession, data_dir: str, job: str) -> PostTable:
    """A post table that starts as ``stored_posts``; only days that the job changes are written, under the checkpoint folder."""
    return PostTable(spark, new_folder(spark, job), base=table(spark, data_dir, "stored_posts"))


def written_copy(spark: SparkSession, data_dir: str, job: str) -> PostTable:
    """``stored_posts`` written in full as a post table of its own, partitioned and in storage order."""
    return PostTable(spark, new_folder(spark, job)).load(table(spark, data_dir, "stored_posts"))
