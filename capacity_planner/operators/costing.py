"""What a reservation would have cost over the evaluation window.

With q reserved units, on-demand rate r, reserved hourly cost per unit c
(term cost / term hours) and zero-filled hourly usage u over N hours:

    on-demand cost  = r * sum(u)
    reserved cost   = q * N * c + r * sum(max(u - q, 0))

The reserved cost is convex and piecewise linear in q, with slope
N * c - r * count(u > q); it is lowest where count(u > q) falls to c / r * N.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capacity_planner.functions.joins import join_keys
from capacity_planner.operators.series import SERIES
from capacity_planner.operators.sizing import levels_at_ranks
from capacity_planner.params import HOURS_PER_YEAR

OFFER_KEYS = ["o_leaseterm", "o_purchaseoption"]


def hourly_reserved_cost(sized: DataFrame) -> Column:
    """Reserved cost of one unit per hour of the lease."""
    return F.col("o_reservedinstancecost") / (F.col("o_leaseterm") * F.lit(HOURS_PER_YEAR))


def with_hours(sized: DataFrame, filled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each sized series-offer row repeated for every hour of its series (offers per SKU are few)."""
    return join_keys(sized, filled.select(*keys, "hour", "usage"), keys, "inner")


def window_costs(sized: DataFrame, filled: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """On-demand and reserved cost of the window at the recommended reservation, per priced row."""
    priced = sized.where(F.col("o_sku").isNotNull()).withColumn(
        "__q", (F.col("blocks") * F.col("block_size")).cast("long")
    )
    hours = with_hours(priced, filled, keys)
    over = F.greatest(F.col("usage") - F.col("__q"), F.lit(0.0))
    agg = hours.groupBy(*keys, *OFFER_KEYS).agg(
        F.first("__q").alias("reserved_units"),
        F.first("o_ondemandhourlycost").alias("__r"),
        F.first(hourly_reserved_cost(priced)).alias("__c"),
        F.first("n_hours").alias("__n"),
        F.sum("usage").alias("__su"),
        F.sum(over).alias("__over"),
    )
    on_demand = F.col("__r") * F.col("__su")
    reserved = F.col("reserved_units") * F.col("__n") * F.col("__c") + F.col("__r") * F.col("__over")
    return agg.select(
        *keys,
        F.col("o_leaseterm").alias("leaseterm"),
        F.col("o_purchaseoption").alias("purchaseoption"),
        "reserved_units",
        on_demand.alias("on_demand_cost"),
        reserved.alias("reserved_cost"),
        (on_demand - reserved).alias("savings"),
    )


def cheapest_blocks(sized: DataFrame, filled: DataFrame, ranked: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """The whole number of blocks with the lowest window cost, next to the recommended one.

    Because the cost is convex in q, the cheapest whole block count lies next
    to the smallest q with count(u > q) <= (c / r) * N, the value at
    descending rank floor((c / r) * N) + 1.  Costs are evaluated exactly,
    summing over the hours, at the block counts around it and at the
    recommended count, and the cheapest (smallest on ties) wins.
    """
    priced = sized.where(
        F.col("o_sku").isNotNull() & F.col("o_ondemandhourlycost").isNotNull() & F.col("o_reservedinstancecost").isNotNull()
        & F.col("o_leaseterm").isNotNull()
    ).withColumn("__c", hourly_reserved_cost(sized))
    ratio = F.when(F.col("o_ondemandhourlycost") > 0, F.col("__c") / F.col("o_ondemandhourlycost"))
    demands = priced.withColumn(
        "__k", F.when(ratio.isNotNull(), F.floor(ratio * F.col("n_hours").cast("double")).cast("long") + 1)
    )
    with_turn = levels_at_ranks(demands, ranked, keys, out="__turn")
    # Past the last hour every q is beyond the optimum's turning point: q = 0.
    turn = F.greatest(F.coalesce(F.col("__turn"), F.lit(0.0)), F.lit(0.0))
    k0 = F.floor(turn / F.col("block_size").cast("double")).cast("long")
    candidates = with_turn.select(
        *keys,
        *OFFER_KEYS,
        "block_size",
        "n_hours",
        "__c",
        F.col("o_ondemandhourlycost").alias("__r"),
        F.col("blocks").alias("recommended_blocks"),
        F.explode(
            F.array_distinct(
                F.array(
                    F.greatest(k0 - 1, F.lit(0).cast("long")),
                    k0,
                    k0 + 1,
                    k0 + 2,
                    F.col("blocks"),
                )
            )
        ).alias("k"),
    )
    hours = join_keys(candidates, filled.select(*keys, "hour", "usage"), keys, "inner")
    costs = hours.groupBy(*keys, *OFFER_KEYS, "k").agg(
        F.first("recommended_blocks").alias("recommended_blocks"),
        F.first("n_hours").alias("n"),
        F.first("__c").alias("c"),
        F.first("__r").alias("r"),
        F.first("block_size").alias("b"),
        F.sum(F.greatest(F.col("usage") - (F.col("k") * F.col("block_size")).cast("double"), F.lit(0.0))).alias("over"),
    )
    cost = (F.col("k") * F.col("b")).cast("double") * F.col("n") * F.col("c") + F.col("r") * F.col("over")
    costs = costs.withColumn("cost", cost)
    best = costs.groupBy(*keys, *OFFER_KEYS).agg(
        F.min_by(F.struct("k", "cost"), F.struct("cost", "k")).alias("best"),
        F.first("recommended_blocks").alias("recommended_blocks"),
        F.max(F.when(F.col("k") == F.col("recommended_blocks"), F.col("cost"))).alias("recommended_cost"),
    )
    return best.select(
        *keys,
        F.col("o_leaseterm").alias("leaseterm"),
        F.col("o_purchaseoption").alias("purchaseoption"),
        F.col("best.k").alias("best_blocks"),
        F.col("best.cost").alias("best_cost"),
        "recommended_blocks",
        "recommended_cost",
        (F.col("recommended_cost") - F.col("best.cost")).alias("gap"),
    )


def reservation_utilization(sized: DataFrame, filled: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """How fully the recommended reservation would have been used, per row with blocks > 0."""
    rows = sized.where(F.col("blocks") > 0).withColumn("__q", (F.col("blocks") * F.col("block_size")).cast("double"))
    hours = with_hours(rows, filled, keys)
    agg = hours.groupBy(*keys, *OFFER_KEYS).agg(
        F.sum(F.least(F.col("usage"), F.col("__q"))).alias("__used"),
        F.sum("usage").alias("__su"),
        F.first("__q").alias("__q"),
        F.first("n_hours").alias("__n"),
        F.count(F.when(F.col("usage") >= F.col("__q"), F.lit(1))).alias("full_hours"),
    )
    return agg.select(
        *keys,
        F.col("o_leaseterm").alias("leaseterm"),
        F.col("o_purchaseoption").alias("purchaseoption"),
        (F.col("__used") / (F.col("__q") * F.col("__n"))).alias("utilization"),
        F.when(F.col("__su") != 0, F.col("__used") / F.col("__su")).alias("coverage"),
        "full_hours",
    )


def overage_hours(sized: DataFrame, filled: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Hours in which usage exceeds the recommended reservation, per row with an offer."""
    rows = sized.where(F.col("o_sku").isNotNull()).withColumn(
        "__q", (F.col("blocks") * F.col("block_size")).cast("double")
    )
    hours = with_hours(rows, filled, keys)
    return hours.where(F.col("usage") > F.col("__q")).select(
        *keys,
        F.col("o_leaseterm").alias("leaseterm"),
        F.col("o_purchaseoption").alias("purchaseoption"),
        "hour",
        (F.col("usage") - F.col("__q")).alias("overage"),
    )
