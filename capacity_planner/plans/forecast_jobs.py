"""Forward-looking sizing: forecasts of hourly usage and the level shifts behind them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_planner.functions.joins import join_keys
from capacity_planner.operators.forecast import forecast_errors, forecast_hours, level_shifts
from capacity_planner.operators.series import SERIES, with_window
from capacity_planner.operators.sizing import blocks, level_from_ranked
from capacity_planner.operators.sizing import series_offers as attach_offers
from capacity_planner.params import PlanParams, STANDARD_PLAN
from capacity_planner.plans import inputs
from capacity_planner.plans.series_sets import ACCOUNT_SERIES, history_series

HORIZON_DAYS = 30


def _forecast(spark: SparkSession, tables_dir: str):
    s = history_series(spark, tables_dir)
    horizon_start = s.params.end_ts
    projected = forecast_hours(s.filled, s.params.start_ts, horizon_start, HORIZON_DAYS * 24, ACCOUNT_SERIES)
    return s, projected, horizon_start


def forecast_hourly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly capacity usage of every series for the 30 days after the data, from weekly shape and growth."""
    _, projected, _ = _forecast(spark, tables_dir)
    return projected.select(
        F.col("line_item_usage_account_id").alias("account_id"), *SERIES, "hour", F.col("usage").alias("forecast_usage")
    )


def forecast_based_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks per series and offer sized on the forecast 30 days instead of past usage."""
    s, projected, horizon_start = _forecast(spark, tables_dir)
    horizon = PlanParams(
        start=horizon_start.date(),
        end=horizon_start.date() + dt.timedelta(days=HORIZON_DAYS),
        block_size=STANDARD_PLAN.block_size,
    )
    ranked = F.sort_array(F.collect_list("usage"), asc=False).alias("ranked")
    totals = projected.groupBy(*ACCOUNT_SERIES).agg(F.sum("usage").alias("forecast_total"), ranked)
    summary = join_keys(with_window(s.summary.select(*ACCOUNT_SERIES, "sku"), horizon), totals, ACCOUNT_SERIES)
    offered = attach_offers(summary, inputs.offers(spark, tables_dir), ACCOUNT_SERIES)
    sized = offered.withColumn("level", level_from_ranked()).withColumn("blocks", blocks(F.col("level"), F.col("block_size")))
    return sized.select(
        F.col("line_item_usage_account_id").alias("account_id"),
        *SERIES,
        "sku",
        F.col("o_leaseterm").alias("leaseterm"),
        F.col("o_purchaseoption").alias("purchaseoption"),
        F.col("o_breakevenpercentage").alias("breakevenpercentage"),
        "forecast_total",
        "level",
        "blocks",
    )


def usage_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a series' daily capacity level shifts, so a window can start after the last one."""
    s = history_series(spark, tables_dir)
    shifts = level_shifts(s.filled, ACCOUNT_SERIES)
    return shifts.withColumnRenamed("line_item_usage_account_id", "account_id")


def backtest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far week-ahead forecasts were from actual usage, and how far the last week repeated would have been."""
    s = history_series(spark, tables_dir)
    errors = forecast_errors(s.filled, s.params.start_ts, s.params.hours, ACCOUNT_SERIES)
    return errors.withColumnRenamed("line_item_usage_account_id", "account_id")
