"""The post table: Parquet partitioned by ``post_date``, keyed by (post_date, post_time, post_id).

Parquet files are immutable, so updates are expressed as joins that produce the
full new content of the touched date partitions, which then replace those
partitions with a dynamic partition overwrite. Partitions that a change does not
touch are never read or rewritten. The table assumes a single writer.

Spark deletes a day's old files before it moves the new ones in. So a change is
first written in full to a folder under ``_changes``, which readers skip, and then
published from there. After a crash in between, ``recover`` publishes it again.
"""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ranking import ranked_within
from ..operators.sizing import broadcast_if_small
from ..schemas import KEY, POSITION, STORED, STORED_COLUMNS
from ..workspace import create_marker, delete_own, names_in, path_exists

WRITTEN = T.StructType([*STORED.fields, *POSITION.fields])
# Place of a row in storage order: the number of the range it was sorted in, times 2**33, and its place there.
PLACE = T.StructField("_place", T.LongType())
# Folder of changes within a table, and the mark of one that was recovered.
CHANGES, PUBLISHED = "_changes", "_PUBLISHED"


class PostTable:
    """A post table at ``path``, optionally registered in the catalog as ``name``.

    With ``base``, the table starts as those rows without copying them: ``path``
    holds only the days changed since, which hide the same days of the base.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None, base: DataFrame | None = None):
        self.base = base
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name

    # -- lifecycle -----------------------------------------------------------------
    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def create(self, reset: bool = False, database: str | None = None, table: str = "posts") -> "PostTable":
        """Create the table if absent; empty it only when ``reset`` is true.

        When ``database`` is given, the namespace and a catalog table over the
        path are created too, so the table can be queried by name.
        """
        if not self.exists():
            self.spark.createDataFrame([], STORED).write.partitionBy("post_date").parquet(self.path)
        elif reset:
            self.spark.createDataFrame([], STORED).write.mode("overwrite").partitionBy("post_date").parquet(self.path)
        if database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            self.name = f"{database}.{table}"
            ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}" for f in STORED.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({ddl}) USING parquet "
                f"PARTITIONED BY (post_date) LOCATION '{self.path}'"
            )
            # Register partitions already on disk (and any written since) with the catalog.
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
            self.spark.catalog.refreshTable(self.name)
        return self

    # -- reads ---------------------------------------------------------------------
    def read(self) -> DataFrame:
        """All rows, with the twelve declared columns."""
        return self._rows().select(*STORED_COLUMNS)

    def _rows(self) -> DataFrame:
        """All rows, with the declared columns and the message position."""
        if self.base is not None and not self.exists():
            return _with_position(self.base)
        own = self.spark.read.schema(WRITTEN).parquet(self.path).select(*WRITTEN.names)
        if self.base is None:
            return own
        day = F.col("post_date")
        days = [name.partition("=")[2] for name in names_in(self.spark, self.path) if name.startswith("post_date=")]
        unchanged = self.base.where(day.isNull() | ~day.isin([dt.date.fromisoformat(d) for d in days]))
        return _with_position(unchanged).unionByName(own)

    def read_dates(self, dates: list) -> DataFrame:
        """Rows of the given dates only, with their message position; the filter prunes partitions."""
        return self._rows().where(F.col("post_date").isin(dates))

    def ranked(self) -> DataFrame:
        """All rows of a table without a base, with their ``rank`` within the day: newest first, then by post_id.

        The place of each row was written with it, so nothing is sorted again.
        """
        rows = self.spark.read.schema(T.StructType([*STORED.fields, PLACE])).parquet(self.path)
        rows = rows.withColumn("_range", F.shiftright(PLACE.name, 33))
        ranges = rows.groupBy("post_date", "_range").agg(F.min(PLACE.name).alias("_first"), F.count("*").alias("_n"))
        earlier = Window.partitionBy("post_date").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        ranges = ranges.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
        rank = (F.col("_before") + F.col(PLACE.name) - F.col("_first") + 1).cast("int").alias("rank")
        return rows.join(broadcast_if_small(ranges), ["post_date", "_range"]).select(*STORED_COLUMNS, rank)

    # -- writes --------------------------------------------------------------------
    def load(self, rows: DataFrame) -> "PostTable":
        """Replace the whole table with ``rows``, sorted within each day by recency. A null in the key is an error."""
        clustered(_with_position(rows)).write.mode("overwrite").partitionBy("post_date").parquet(self.path)
        return self

    def replace_dates(self, rows: DataFrame) -> list:
        """Replace every date partition present in ``rows`` with those rows.

        ``rows`` must hold the complete new content of each of its dates. They
        are written aside first, so they may be derived from this table.
        A null in the key is an error. Returns the dates written.
        """
        change = f"{self.path}/{CHANGES}/{uuid.uuid4().hex}"
        clustered(_with_position(rows)).write.parquet(change)
        dates = self._publish(change)
        # Without its mark of success, a half-deleted change is never taken for a full one.
        delete_own(self.spark, f"{change}/_SUCCESS")
        delete_own(self.spark, change)
        return dates

    def recover(self) -> None:
        """Publish a change that a crash left written but not, or only partly, in its place.

        Jobs that write call this before they read. A change that was not written in full is ignored.
        """
        folder = f"{self.path}/{CHANGES}"
        for name in names_in(self.spark, folder) if path_exists(self.spark, folder) else []:
            files = names_in(self.spark, f"{folder}/{name}")
            if "_SUCCESS" in files and PUBLISHED not in files:
                self._publish(f"{folder}/{name}")
                create_marker(self.spark, f"{folder}/{name}/{PUBLISHED}")

    def _publish(self, change: str) -> list:
        """Replace the dates of a written change; returns them. Its files are sorted, so the rows are not dealt out again."""
        staged = self.spark.read.schema(T.StructType([*WRITTEN.fields, PLACE])).parquet(change)
        dates = [r[0] for r in staged.select("post_date").distinct().collect()]
        if dates:
            (
                staged.sortWithinPartitions("post_date", PLACE.name)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("post_date")
                .parquet(self.path)
            )
            if self.name:
                self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
                self.spark.catalog.refreshTable(self.name)
        return dates


def _with_position(rows: DataFrame) -> DataFrame:
    """``rows`` with the columns that are written; without a message position it is null. A null in the key is an error."""
    given = lambda c: F.coalesce(F.col(c), F.raise_error(F.lit(f"{c} is null, but part of the post table's key"))).alias(c)
    stored = [given(c) if c in KEY else F.col(c) for c in STORED_COLUMNS]
    position = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in POSITION.fields]
    return rows.select(*stored, *position)


def clustered(rows: DataFrame) -> DataFrame:
    """Storage order: rows of a day together, newest post_time first, then post_id; with each row's place in it.

    Range partitioning on the full order spreads one busy day over many tasks,
    and sorting within partitions keeps each file in clustering order.
    """
    order = [F.col("post_date"), F.col("post_time").desc(), F.col("post_id")]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(PLACE.name, F.monotonically_increasing_id())


def ranked_by_recency(rows: DataFrame) -> DataFrame:
    """Rows in storage order with their ``rank`` within the day.

    Files of a day are not read in the order they were written, so the order is made anew.
    """
    ranked = ranked_within(rows, "post_date", [F.col("post_time").desc(), F.col("post_id")])
    return ranked.orderBy("post_date", "rank")
