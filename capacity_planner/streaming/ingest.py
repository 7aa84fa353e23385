"""Incremental, restartable ingestion of report deliveries in delivery order.

A delivery is the set of rows with one ``delivered_at``.  Each run applies
the next deliveries in increasing order, as many per batch as a number of
rows allows, so a batch stays the same size however much waits.  A batch is one
Parquet folder, which Spark marks once it is complete: that mark commits
its rows, and their last delivery is where the next batch begins.  A run stopped
mid-batch leaves a folder without the mark, which nobody reads.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capacity_planner.functions.columns import ntz_literal
from capacity_planner.operators.lines import VERSION, current_lines
from capacity_planner.schemas import USAGE_LINE_COLUMNS, USAGE_LINE_SCHEMA
from capacity_planner.sources.tables import complete_versions, materialize, newest_version, write_version

# Days of deliveries in a batch at most, so that a run makes progress it can resume from at any size.
DAYS_PER_BATCH = 14


class DeliveryIngest:
    """Applies report deliveries to a line log under ``state_dir``, one batch at a time."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.path = os.path.join(state_dir, "lines")

    def applied_through(self) -> dt.datetime | None:
        """The last delivery applied; None before any."""
        newest = newest_version(self.spark, self.path)
        return self.spark.read.parquet(newest).agg(F.max(VERSION)).first()[0] if newest else None

    def run(
        self, deliveries: DataFrame, rows_per_batch: int, max_batches: int | None = None, days_per_batch: int = DAYS_PER_BATCH
    ) -> int:
        """Apply pending deliveries in order; stop after ``max_batches``.  Returns batches applied.

        A batch covers at most ``days_per_batch`` days of deliveries and
        ``rows_per_batch`` rows, or one delivery if that alone has more.
        """
        so_far = Window.orderBy(VERSION).rowsBetween(Window.unboundedPreceding, 0)
        # one row per delivery: few, however many lines each has
        counts = deliveries.where(F.col(VERSION).isNotNull()).groupBy(VERSION).agg(F.count(F.lit(1)).alias("rows"))
        counts = materialize(counts, "delivery-sizes")
        applied = 0
        while max_batches is None or applied < max_batches:
            through = self.applied_through()
            after = F.lit(True) if through is None else F.col(VERSION) > ntz_literal(through)
            sizes = counts.where(after).select(VERSION, F.sum("rows").over(so_far).alias("total"), F.min(VERSION).over(so_far).alias("first"))
            in_time = F.col(VERSION) < F.col("first") + F.make_dt_interval(F.lit(days_per_batch))
            fits = F.max(F.when((F.col("total") <= rows_per_batch) & in_time, F.col(VERSION)))
            upper = sizes.agg(F.coalesce(fits, F.min(VERSION))).first()[0]
            if upper is None:
                break
            write_version(deliveries.where(after & (F.col(VERSION) <= ntz_literal(upper))).select(*USAGE_LINE_COLUMNS), self.path)
            applied += 1
        return applied

    def committed_lines(self) -> DataFrame:
        """Every line version of the batches applied so far."""
        folders = complete_versions(self.spark, self.path)
        return self.spark.read.schema(USAGE_LINE_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], USAGE_LINE_SCHEMA)

    def current(self) -> DataFrame:
        """The current line items of every applied delivery."""
        return current_lines(self.committed_lines())
