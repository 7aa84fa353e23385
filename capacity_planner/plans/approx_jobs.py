"""Approximate answers with bounded memory: sketches instead of sorts and exact distincts.

Spark's ``percentile_approx`` keeps a Greenwald-Khanna summary per group
and ``approx_count_distinct`` a HyperLogLog++ sketch; both merge partial
sketches across partitions, so no group is ever sorted or collected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_planner.operators.series import SERIES, capacity_lines, hourly_usage, with_window
from capacity_planner.operators.sizing import blocks as blocks_of
from capacity_planner.operators.sizing import breakeven_rank
from capacity_planner.operators.sizing import series_offers as attach_offers
from capacity_planner.params import STANDARD_PLAN, USAGE_SPAN, PlanParams
from capacity_planner.plans import inputs
from capacity_planner.plans.series_sets import ACCOUNT_SERIES, all_accounts_window

# Relative rank error of the quantile summaries: 1 / accuracy.
QUANTILE_ACCURACY = 1_000
# Ascending ranks read from each summary, as fractions of its hours: 0, 1/1000, ..., 1.
RANK_GRID = [i / 1000 for i in range(1001)]
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def usage_sketches(usage: DataFrame, params: PlanParams) -> DataFrame:
    """Per account series of a window: SKU, quantile summary of its billed hours, and how many lie above and below 0.

    Hours without usage are never generated; their number alone places them among the others.
    """
    hourly = hourly_usage(capacity_lines(usage, params), ACCOUNT_SERIES)
    sketches = hourly.groupBy(*ACCOUNT_SERIES).agg(
        F.max("sku").alias("sku"),
        F.count(F.lit(1)).alias("busy_hours"),
        F.count_if(F.col("usage") > 0).alias("above"),
        F.count_if(F.col("usage") < 0).alias("below"),
        F.percentile_approx("usage", RANK_GRID, QUANTILE_ACCURACY).alias("grid"),
    )
    return with_window(sketches, params)


def value_at_rank(rank: Column) -> Column:
    """Estimated usage at an ascending rank among all hours of a sketched series' window.

    Grid spacing and summary error each add at most a thousandth of the hours to the rank.
    """
    idle = F.col("n_hours") - F.col("busy_hours")
    own = F.when(rank <= F.col("below"), rank).when(rank > F.col("n_hours") - F.col("above"), rank - idle)
    at = F.floor(own / F.col("busy_hours") * (len(RANK_GRID) - 1)).cast("int") + 1
    return F.when(own.isNull(), F.lit(0.0)).otherwise(F.element_at("grid", at))


def approx_usage_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated p50, p90 and p99 of every account's hourly series over the whole span."""
    start, end = USAGE_SPAN
    sketches = usage_sketches(inputs.usage_lines(spark, tables_dir), all_accounts_window(start, end))
    return sketches.select(
        F.col("line_item_usage_account_id").alias("account_id"),
        *SERIES,
        *(value_at_rank(F.ceil(F.lit(p / 100) * F.col("n_hours"))).alias(f"p{p}") for p in (50, 90, 99)),
    )


def approx_distinct_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tables and nodes per account."""
    usage = inputs.usage_lines(spark, tables_dir)
    return (
        usage.where(F.col("line_item_resource_id").isNotNull())
        .groupBy(F.col("line_item_usage_account_id").alias("account_id"))
        .agg(F.approx_count_distinct("line_item_resource_id", DISTINCT_RSD).cast("double").alias("resources"))
    )


def approx_hourly_distinct_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts using provisioned capacity per region and hour."""
    lines = capacity_lines(inputs.usage_lines(spark, tables_dir))
    return lines.groupBy("product_region", "hour").agg(
        F.approx_count_distinct("line_item_usage_account_id", DISTINCT_RSD).cast("double").alias("accounts")
    )


def approx_top_tables(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Tables carrying at least one percent of all provisioned capacity, with their totals.

    Per-table totals come from one partially aggregated shuffle; the grand
    total is a scalar subquery over those totals.  The result holds every
    table at or above the share, with exact sums (well within the allowed
    error).
    """
    lines = capacity_lines(inputs.usage_lines(spark, tables_dir))
    per_table = (
        lines.where(F.col("line_item_resource_id").isNotNull())
        .groupBy("line_item_resource_id")
        .agg(F.coalesce(F.sum("line_item_usage_amount"), F.lit(0.0)).alias("units"))
    )
    grand = per_table.agg(F.sum("units")).scalar()
    return per_table.where(F.col("units") >= F.lit(min_share) * grand).select("line_item_resource_id", "units")


def approx_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks for every account from quantile summaries instead of an exact sort of each series.

    The breakeven level is the ceil(b * N)-th largest value, i.e. ascending
    rank N - ceil(b * N) + 1, read from the summary of the series.
    """
    params = all_accounts_window(STANDARD_PLAN.start, STANDARD_PLAN.end)
    sketches = usage_sketches(inputs.usage_lines(spark, tables_dir), params)
    rows = attach_offers(sketches, inputs.offers(spark, tables_dir), ACCOUNT_SERIES).where(F.col("o_sku").isNotNull())
    b = F.col("o_breakevenpercentage")
    rank = F.col("n_hours") - breakeven_rank(b, F.col("n_hours")) + 1
    level = F.when((b > 0) & (b <= 1), value_at_rank(rank))
    return rows.select(
        F.col("line_item_usage_account_id").alias("account_id"),
        *SERIES,
        F.col("o_leaseterm").alias("leaseterm"),
        F.col("o_purchaseoption").alias("purchaseoption"),
        level.alias("level"),
        blocks_of(level, F.col("block_size")).alias("blocks"),
    )
