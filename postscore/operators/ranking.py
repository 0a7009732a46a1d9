"""Ranks and running totals within large groups."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def ranked_within(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with their ``rank`` within each value of ``group``, from 1; ``order`` should leave no ties.

    Rows are sorted over the cluster. Each task ranks its own range of a group
    and the counts of the ranges before it are added, so no task holds a whole group.
    """
    ranges = rows.repartitionByRange(F.col(group), *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy(group, "_range").orderBy(*order)
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy(group, "_range").count()
    starts = counts.select(group, "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    ranked = ranges.withColumn("_place", F.row_number().over(inside)).join(starts, [group, "_range"])
    return ranked.select(*rows.columns, (F.col("_start") + F.col("_place")).cast("int").alias("rank"))


def totals_before(rows: DataFrame, group: str, time: str, sums: list[str], latest: str) -> DataFrame:
    """``rows`` with ``before``: totals over the rows of the same group with a lower ``time``, a long.

    ``before`` holds the sum of each column of ``sums`` (0 over no rows) and the maximum of ``latest`` (null over none).
    As in ``ranked_within``, no task holds a whole group; only rows with equal group and time stay together.
    """
    ranges = rows.repartitionByRange(group, time).withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy(group, "_range").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = ranges.groupBy(group, "_range").agg(*[F.sum(c).alias(c) for c in sums], F.max(latest).alias(latest))

    def totals(window: WindowSpec) -> Column:
        return F.struct(*[F.coalesce(F.sum(c).over(window), F.lit(0)).alias(c) for c in sums], F.max(latest).over(window).alias(latest))

    starts = whole.select(group, "_range", totals(earlier).alias("_start"))
    found = ranges.withColumn("_own", totals(inside)).join(starts, [group, "_range"])
    both = [(F.col(f"_start.{c}") + F.col(f"_own.{c}")).alias(c) for c in sums]
    return found.select(*rows.columns, F.struct(*both, F.greatest(f"_start.{latest}", f"_own.{latest}").alias(latest)).alias("before"))
