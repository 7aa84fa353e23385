"""What to buy next: renewals of reservations that run out, and blocks ranked by what they save."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capacity_planner.functions.joins import join_keys
from capacity_planner.functions.ranking import ranked_with_total
from capacity_planner.operators.series import hourly_usage
from capacity_planner.operators.sizing import blocks, level_from_ranked, series_offers, series_profiles
from capacity_planner.params import HOURS_PER_YEAR, PlanParams


def renewal_blocks(lines: DataFrame, offers: DataFrame, params: PlanParams, keys: Sequence[str]) -> DataFrame:
    """Blocks to hold in all once today's reservations end, per series and offer.

    `lines` are capacity lines billed on demand or as reserved.  Both count as usage: a
    reservation that runs out leaves its usage to be covered again.  `covered_peak` is the
    most that was billed as reserved in an hour, so at least so many units are held now.
    """
    reserved = lines.where(F.col("pricing_term") == "Reserved")
    covered = hourly_usage(reserved, keys).groupBy(*keys).agg(F.max("usage").alias("covered_peak"))
    priced = series_offers(series_profiles(hourly_usage(lines, keys), keys, params), offers, keys).where("o_sku IS NOT NULL")
    sized = priced.withColumn("blocks", blocks(level_from_ranked(), F.col("block_size")))
    sized = sized.select(*keys, "sku", F.col("o_leaseterm").alias("leaseterm"), F.col("o_purchaseoption").alias("purchaseoption"), "blocks")
    return join_keys(sized, covered, keys, "left").withColumn("covered_peak", F.coalesce("covered_peak", F.lit(0.0)))


def block_savings(profiles: DataFrame, offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every block that saves money over its lease, for the cheapest upfront offer of each series and lease term.

    Block k serves the usage between k - 1 and k whole blocks.  Higher blocks are used
    less, so those that pay off come first and without gaps.  Their number is bounded before
    they are listed: a block can only pay off if usage reaches into it in more than the
    breakeven share of hours.
    """
    priced = offers.where("upfrontfee > 0 AND ondemandhourlycost > 0 AND reservedinstancecost IS NOT NULL AND leaseterm > 0")
    cheapest = Window.partitionBy("sku", "leaseterm").orderBy("reservedinstancecost", "upfrontfee", "purchaseoption")
    best = priced.withColumn("__r", F.row_number().over(cheapest)).where("__r = 1").drop("__r")
    joined = series_offers(profiles.select(*keys, "n_hours", "block_size", "sku", "ranked"), best, keys).where("o_sku IS NOT NULL")
    size = F.col("block_size").cast("double")
    for_term = F.col("o_leaseterm") * F.lit(HOURS_PER_YEAR) * F.col("o_ondemandhourlycost")
    needed = F.floor(F.col("o_reservedinstancecost") / for_term * F.col("n_hours"))
    reached = F.when(needed <= F.col("n_hours"), F.element_at("ranked", F.greatest(needed, F.lit(1)).cast("int")))
    listed = joined.where(reached > 0).withColumn("block", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(reached / size))))
    below = (F.col("block") - 1) * size
    used = F.aggregate("ranked", F.lit(0.0), lambda sum_, u: sum_ + F.least(F.greatest(u - below, F.lit(0.0)), size))
    return listed.select(
        F.col("o_leaseterm").alias("leaseterm"),
        *keys,
        "block",
        (for_term * used / F.col("n_hours") - size * F.col("o_reservedinstancecost")).alias("saving"),
        (size * F.col("o_upfrontfee")).alias("upfront"),
    ).where("saving > 0")


def rank_purchases(savings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Blocks of each lease term by saving per upfront dollar, best first, with what they cost up to there."""
    value = F.round(F.col("saving") / F.col("upfront"), 6)
    return ranked_with_total(savings, "leaseterm", [value.desc(), *map(F.col, keys), F.col("block")], "upfront", "running_upfront")
