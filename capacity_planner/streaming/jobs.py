"""Streaming jobs: a landing folder of delivery files in, maintained tables out.

Each job processes every file available now and returns the maintained table.  Calling it
again with the same `state_dir` goes on from the stream's checkpoint and applies only files
that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capacity_planner.params import STANDARD_PLAN, PlanParams
from capacity_planner.streaming.deliveries import (
    HOURLY_KEYS,
    CurrentLines,
    HourlyUsage,
    Recommendation,
    delivery_stream,
)

#: Hours after the usage hour up to which a delivery counts, where late ones are ignored.
CUTOFF_HOURS = 72


def stream_current_line_items(
    spark: SparkSession, landing_path: str, state_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """The current version of every line item, maintained from the delivery stream."""
    table = CurrentLines(spark, state_dir)
    table.run(delivery_stream(spark, landing_path, files_per_batch))
    return table.result().select(
        "line_item_id",
        "delivered_at",
        "line_item_usage_start_date",
        "line_item_usage_account_id",
        "line_item_usage_amount",
        "line_item_unblended_cost",
        "product_usagetype",
        "product_sku",
    )


def stream_hourly_usage(spark: SparkSession, landing_path: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Hourly capacity usage per account and series, kept current as deliveries stream in."""
    table = HourlyUsage(spark, state_dir)
    table.run(delivery_stream(spark, landing_path, files_per_batch))
    return table.result().select(*HOURLY_KEYS, "usage", "lines")


def stream_hourly_usage_late_cutoff(
    spark: SparkSession, landing_path: str, state_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Hourly capacity usage ignoring versions delivered more than three days after their hour."""
    table = HourlyUsage(spark, state_dir, CUTOFF_HOURS)
    table.run(delivery_stream(spark, landing_path, files_per_batch))
    return table.result().select(*HOURLY_KEYS, "usage", "dropped")


def stream_recommendation_refresh(
    spark: SparkSession,
    landing_path: str,
    state_dir: str,
    offers: DataFrame,
    params: PlanParams = STANDARD_PLAN,
    files_per_batch: int = 1,
) -> DataFrame:
    """The account's recommendation, recomputed and replaced after every delivery batch."""
    table = Recommendation(spark, state_dir, offers, params)
    table.run(delivery_stream(spark, landing_path, files_per_batch))
    return table.result()
