"""Ranks and running totals over a whole table in one order, spread over tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capacity_planner.sources.tables import materialize


def ranked_with_total(rows: DataFrame, group: str, order: Sequence[Column], amount: str, total: str) -> DataFrame:
    """Add `rank` (1, 2, ...) within each value of `group` and the running sum of `amount` as `total`.

    A window over a few groups would sort each in one task.  Here rows are dealt by
    ranges of the order, ranked within each range, and moved on by what the ranges before
    hold; of that, one row per range and group is summed up in one place.
    """
    dealt = rows.repartitionByRange(F.col(group), *order).withColumn("__range", F.spark_partition_id())
    dealt = materialize(dealt, "ranges")  # ranges are drawn from a sample, so they must not be drawn again
    before = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(group, "__range").agg(F.count(F.lit(1)).alias("__n"), F.sum(amount).alias("__sum"))
    sizes = sizes.select(
        F.col(group).alias("__group"),
        F.col("__range").alias("__own"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n"),
        F.coalesce(F.sum("__sum").over(before), F.lit(0.0)).alias("__sum"),
    )
    within = Window.partitionBy(group, "__range").orderBy(*order)
    placed = dealt.withColumns(
        {"rank": F.row_number().over(within), total: F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, 0))}
    )
    joined = placed.join(F.broadcast(sizes), F.col(group).eqNullSafe(F.col("__group")) & (F.col("__range") == F.col("__own")))
    moved = joined.withColumns({"rank": F.col("rank") + F.col("__n"), total: F.col(total) + F.col("__sum")})
    return moved.select(*rows.columns, "rank", total)
