"""Incremental ingestion of the usage report's deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capacity_planner.plans import inputs
from capacity_planner.sources.tables import scratch_path
from capacity_planner.streaming.ingest import DeliveryIngest

# Rows of a batch at most, and batches after which a run stops; the next run
# goes on after the last delivery applied.
ROWS_PER_BATCH = 50_000_000
BATCHES_PER_RUN = 3


def resume_usage_ingest(spark: SparkSession, tables_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Ingest every delivery in order, in runs that stop and restart, and return the current lines."""
    deliveries = inputs.usage_lines(spark, tables_dir)
    state = scratch_path(spark, "ingest")
    while DeliveryIngest(spark, state).run(deliveries, rows_per_batch, max_batches=BATCHES_PER_RUN) > 0:
        pass
    return DeliveryIngest(spark, state).current()
