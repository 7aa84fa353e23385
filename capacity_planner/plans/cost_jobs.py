"""The bill as a cube: every total by account, region, month and team in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_planner.functions.columns import month_of
from capacity_planner.functions.text import normalized_team
from capacity_planner.operators.lines import current_lines
from capacity_planner.operators.series import capacity_usage_types
from capacity_planner.plans import inputs

# Each dimension with the column that tells where it is summed over.
DIMENSIONS = {"account_id": "all_accounts", "product_region": "all_regions", "month": "all_months", "team": "all_teams"}


def cube_costs(current: DataFrame) -> DataFrame:
    """Totals of current line items for every combination of the dimensions, subtotals and grand total included.

    Lines are first summed up per resource, so what the 16 groupings expand
    and count are rows per resource and month, not line items.
    """
    cost = F.col("line_item_unblended_cost")
    by_tag = current.groupBy(
        F.col("line_item_usage_account_id").alias("account_id"),
        "product_region",
        month_of("line_item_usage_start_date").alias("month"),
        "resource_tags_user_team",
        "line_item_resource_id",
    ).agg(F.sum(cost).alias("cost"), F.sum(F.when(capacity_usage_types(), cost)).alias("capacity_cost"))
    teams = by_tag.withColumn("team", normalized_team("resource_tags_user_team"))
    return (
        teams.cube(*DIMENSIONS)
        .agg(
            *[(F.grouping(dimension) == 1).alias(flag) for dimension, flag in DIMENSIONS.items()],
            F.sum("cost").alias("cost"),
            F.coalesce(F.sum("capacity_cost"), F.lit(0.0)).alias("capacity_cost"),
            F.count_distinct("line_item_resource_id").alias("resources"),
        )
        .select(*DIMENSIONS, *DIMENSIONS.values(), "cost", "capacity_cost", "resources")
    )


def cost_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole bill by account, region, month and team, with every subtotal."""
    return cube_costs(current_lines(inputs.usage_lines(spark, tables_dir)))
