"""Purchase planning over all accounts: renewals, and which blocks to buy first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_planner.operators.lines import current_lines, with_hour
from capacity_planner.operators.purchases import block_savings, rank_purchases, renewal_blocks
from capacity_planner.operators.series import (
    SERIES,
    capacity_lines,
    capacity_usage_types,
    hourly_usage,
    window_predicate,
)
from capacity_planner.operators.sizing import series_profiles
from capacity_planner.params import STANDARD_PLAN
from capacity_planner.plans import inputs
from capacity_planner.plans.series_sets import ACCOUNT_SERIES, all_accounts_window
from capacity_planner.sources.tables import materialize

WINDOW = all_accounts_window(STANDARD_PLAN.start, STANDARD_PLAN.end)


def plan_reservation_renewal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks each account should hold in all once its reservations run out, per series and offer."""
    billed = capacity_usage_types() & F.col("pricing_term").isin("OnDemand", "Reserved")
    wanted = billed & window_predicate(WINDOW.start_ts, WINDOW.end_ts)
    lines = materialize(with_hour(current_lines(inputs.usage_lines(spark, tables_dir), wanted)), "billed-capacity")
    found = renewal_blocks(lines, inputs.offers(spark, tables_dir), WINDOW, ACCOUNT_SERIES)
    return found.select(
        F.col("line_item_usage_account_id").alias("account_id"), *SERIES, "sku", "leaseterm", "purchaseoption", "covered_peak", "blocks"
    )


def rank_block_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reservation block that saves money, best saving per upfront dollar first, with running cost."""
    lines = capacity_lines(inputs.usage_lines(spark, tables_dir), WINDOW)
    profiles = series_profiles(hourly_usage(lines, ACCOUNT_SERIES), ACCOUNT_SERIES, WINDOW)
    savings = block_savings(profiles, inputs.offers(spark, tables_dir), ACCOUNT_SERIES)
    return rank_purchases(savings, ACCOUNT_SERIES).select(
        "leaseterm", "rank", F.col("line_item_usage_account_id").alias("account_id"), *SERIES,
        "block", "saving", "upfront", "running_upfront",
    )
