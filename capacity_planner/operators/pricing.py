"""Price-list operators: raw rate rows to priced reserved offers.

Every rate of an SKU is one raw row: on-demand tiers, and per reserved
offer an upfront fee and a recurring hourly fee.  Formatting pairs each
reserved offer with the SKU's paid on-demand rate and derives term costs,
savings and the breakeven utilisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capacity_planner.functions.columns import (
    blank_as_empty,
    lease_years,
    offer_key,
    parse_double,
    safe_divide,
)
from capacity_planner.params import HOURS_PER_YEAR
from capacity_planner.schemas import OFFER_COLUMNS
from capacity_planner.sources.regions import attach_region

UPFRONT_FEE_DESCRIPTION = "Upfront Fee"
FREE_TIER_MARKER = "(free tier)"
OPEN_TOP_TIER = "Inf"

# An offer is one group of reserved rate rows equal in these columns.
OFFER_GROUP = ["sku", "usagetype", "leasecontractlength", "purchaseoption", "location", "servicename"]


def normalize_rates(raw: DataFrame) -> DataFrame:
    """NULL and '' alike, and the price as a double (NULL when unparsable)."""
    cols = [c for c in raw.columns]
    return raw.select(
        *[blank_as_empty(c).alias(c) if c != "sku" else F.col("sku") for c in cols],
        parse_double(F.col("priceperunit")).alias("price"),
    )


def reserved_rates(rates: DataFrame) -> DataFrame:
    """Rate rows of reserved-capacity terms."""
    return rates.where(F.col("termtype") == "Reserved")


def is_paid_on_demand(rates_termtype: Column, endingrange: Column, description: Column) -> Column:
    """On-demand top tier ('Inf' ending range) that is not the free tier."""
    return (
        (rates_termtype == "OnDemand")
        & (endingrange == OPEN_TOP_TIER)
        & ~description.contains(FREE_TIER_MARKER)
    )


def paid_on_demand(rates: DataFrame) -> DataFrame:
    """On-demand rate rows that are billed: the open top tier, free tier excluded."""
    return rates.where(
        is_paid_on_demand(
            blank_as_empty("termtype"), blank_as_empty("endingrange"), blank_as_empty("pricedescription")
        )
    )


def on_demand_rate(rates: DataFrame) -> DataFrame:
    """``(sku, rate, n_rates)``: the largest paid top-tier on-demand price per SKU.

    Prices are compared as numbers, so '9.5' does not beat '10.0'.
    Unparsable prices are ignored; the rate is NULL if none parses.
    """
    return paid_on_demand(rates).groupBy("sku").agg(
        F.max("price").alias("rate"), F.count(F.lit(1)).alias("n_rates")
    )


def fee_components(reserved: DataFrame, group: list[str]) -> list[Column]:
    """Aggregates splitting an offer's rows into upfront and recurring fees."""
    upfront = F.col("pricedescription") == UPFRONT_FEE_DESCRIPTION
    return [
        F.max(F.when(upfront, F.col("price"))).alias("upfrontfee"),
        F.max(F.when(~upfront, F.col("price"))).alias("adjustedpriceperunit"),
    ]


def collapse_offers(reserved: DataFrame) -> DataFrame:
    """One row per reserved offer with its fees and the maxima of its descriptive codes.

    The offering class is aggregated, not grouped, so an SKU listed with two
    classes for one term and option still yields one offer.
    """
    return reserved.groupBy(*OFFER_GROUP).agg(
        F.max("offertermcode").alias("offertermcode"),
        F.max("ratecode").alias("ratecode"),
        F.max("group").alias("platform"),
        F.max("offeringclass").alias("offeringclass"),
        *fee_components(reserved, OFFER_GROUP),
    )


def term_costs(offers: DataFrame) -> DataFrame:
    """Add term costs, breakeven utilisation and savings of one unit over the lease."""
    hours = F.col("leaseterm") * F.lit(HOURS_PER_YEAR)
    reserved = hours * F.col("adjustedpriceperunit") + F.col("upfrontfee")
    on_demand = hours * F.col("ondemandhourlycost")
    return (
        offers.withColumn("reservedinstancecost", reserved.cast("double"))
        .withColumn("ondemandcostforterm", on_demand.cast("double"))
        .withColumn(
            "breakevenpercentage",
            safe_divide(F.col("reservedinstancecost"), F.col("ondemandcostforterm")),
        )
        .withColumn("costsavings", F.col("ondemandcostforterm") - F.col("reservedinstancecost"))
        .withColumn(
            "percentsavings",
            safe_divide(F.lit(100.0) * F.col("costsavings"), F.col("ondemandcostforterm")),
        )
    )


def format_price_list(raw: DataFrame, regions: DataFrame) -> DataFrame:
    """Raw rate rows to one priced reserved offer per SKU, term and purchase option.

    The on-demand rate is aggregated per SKU before it is joined, so the
    join cannot fan out; reserved rows are collapsed into offers in one
    aggregation, and the region comes from the usage type's prefix through a
    broadcast lookup.  Repeated raw rows change nothing, as only maxima are
    taken.
    """
    rates = normalize_rates(raw)
    rate = on_demand_rate(rates).select("sku", F.col("rate").alias("ondemandhourlycost"))
    offers = collapse_offers(reserved_rates(rates)).join(rate, "sku", "inner")
    offers = attach_region(offers, regions, "usagetype", "region")
    offers = (
        offers.withColumn("service", F.col("servicename"))
        .withColumn("leaseterm", lease_years("leasecontractlength"))
        .withColumn(
            "key", offer_key(F.col("leaseterm"), F.col("purchaseoption"), F.col("offeringclass"))
        )
    )
    return term_costs(offers).select(*OFFER_COLUMNS)


def unpriced_reserved_skus(raw: DataFrame) -> DataFrame:
    """SKUs with reserved rates but no paid on-demand rate, which therefore get no offer."""
    rates = normalize_rates(raw)
    paid = paid_on_demand(rates).select("sku").distinct()
    return (
        reserved_rates(rates)
        .join(paid, "sku", "left_anti")
        .groupBy("sku")
        .agg(F.max("servicecode").alias("servicecode"), F.count(F.lit(1)).alias("n_reserved_rows"))
    )


def reserved_fee_components(raw: DataFrame) -> DataFrame:
    """Upfront and recurring fee of each reserved offer, and how many offering classes it lists."""
    rates = normalize_rates(raw)
    group = ["sku", "usagetype", "leasecontractlength", "purchaseoption", "location"]
    return (
        reserved_rates(rates)
        .groupBy(*group)
        .agg(
            *fee_components(rates, group),
            F.count_distinct(F.col("offeringclass")).alias("n_classes"),
        )
        .select(*group, "upfrontfee", F.col("adjustedpriceperunit").alias("recurring"), "n_classes")
    )


def best_offer_per_usage_type(offers: DataFrame) -> DataFrame:
    """Per usage type, region and lease term, the offer with the largest percentage saving."""
    from pyspark.sql import Window

    group = ["usagetype", "region", "leaseterm"]
    w = Window.partitionBy(*group).orderBy(
        F.desc("percentsavings"), F.asc("reservedinstancecost"), F.asc("sku"), F.asc("key")
    )
    ranked = offers.where(F.col("percentsavings").isNotNull()).select(
        *group,
        "sku",
        "purchaseoption",
        "offeringclass",
        "percentsavings",
        "breakevenpercentage",
        F.row_number().over(w).alias("__pos"),
        F.count(F.lit(1)).over(Window.partitionBy(*group)).alias("rank_count"),
    )
    return ranked.where(F.col("__pos") == 1).drop("__pos")


def term_comparison(offers: DataFrame) -> DataFrame:
    """One- and three-year offers of the same SKU, usage type and option side by side.

    Several offers of one term (say, two locations) collapse to the one with
    the largest percentage saving.
    """
    from pyspark.sql import Window

    keys = ["sku", "usagetype", "purchaseoption"]
    w = Window.partitionBy(*keys, "leaseterm").orderBy(
        F.desc_nulls_last("percentsavings"), F.asc("breakevenpercentage")
    )
    per_term = (
        offers.where(F.col("leaseterm").isin(1, 3))
        .select(*keys, "leaseterm", "percentsavings", "breakevenpercentage", F.row_number().over(w).alias("__pos"))
        .where(F.col("__pos") == 1)
    )
    one = per_term.where(F.col("leaseterm") == 1).select(
        *keys, F.col("breakevenpercentage").alias("breakeven_1"), F.col("percentsavings").alias("percentsavings_1")
    )
    three = per_term.where(F.col("leaseterm") == 3).select(
        *keys, F.col("breakevenpercentage").alias("breakeven_3"), F.col("percentsavings").alias("percentsavings_3")
    )
    better = (
        F.when(F.col("percentsavings_1").isNull() | F.col("percentsavings_3").isNull(), F.lit(None))
        .when(F.col("percentsavings_3") > F.col("percentsavings_1"), F.lit(3))
        .otherwise(F.lit(1))
        .cast("int")
    )
    return one.join(three, keys, "inner").select(
        *keys, "breakeven_1", "breakeven_3", "percentsavings_1", "percentsavings_3", better.alias("better_term")
    )
