"""Sizing: level curves, breakeven levels and block recommendations.

For hourly values u_1..u_N and a breakeven share b, the recommended level is
the largest value L with count(u_i >= L) >= b * N; for 0 < b <= 1 that is
the ceil(b * N)-th largest value.  Ranking each series' hours once (a window
partitioned by series, at most N rows each) and joining every offer to the
rank it needs replaces the per-offer counter maps of a naive fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capacity_planner.functions.joins import join_keys
from capacity_planner.operators.series import (
    SERIES,
    WINDOW_COLUMNS,
    hour_spine_array,
    series_resources,
    with_window,
)
from capacity_planner.params import PlanParams
from capacity_planner.schemas import OFFER_COLUMNS, RECOMMENDATION_COLUMNS

DOCUMENTED = "documented"
AS_WRITTEN = "as_written"

# Levels that one row of a dense curve is expanded to.
LEVELS_PER_RANGE = 10_000

# SKUs and offers up to which the offers in use are sent to every task.
MOST_SKUS = 5_000
MOST_OFFERS = 50_000


def load_duration_curve(filled: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series and distinct hourly value L: hours with usage >= L."""
    per_level = filled.groupBy(*keys, F.col("usage").alias("level")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys).orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    return per_level.select(*keys, "level", F.sum("n").over(w).alias("hours_at_or_above"))


def dense_level_curve(filled: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series and every whole level from floor(min) to floor(max): hours with usage >= level.

    For a whole level, u >= level exactly when floor(u) >= level, so the count
    only changes at floored values that occur.  The levels down to the next
    lower one share its count and are made in ranges of bounded length,
    which are spread over tasks: one huge hour can't fill a row or a task.
    """
    counts = filled.groupBy(*keys, F.floor("usage").alias("high")).agg(F.count(F.lit(1)).alias("n"))
    falling = Window.partitionBy(*keys).orderBy(F.desc("high"))
    steps = counts.select(
        *keys,
        "high",
        F.coalesce(F.lead("high").over(falling) + 1, "high").alias("low"),
        F.sum("n").over(falling.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("hours_at_or_above"),
    )
    start = F.explode(F.sequence("low", "high", F.lit(LEVELS_PER_RANGE).cast("long")))
    ranges = steps.withColumn("start", start).repartition(*keys, "start")
    levels = F.sequence("start", F.least(F.col("start") + (LEVELS_PER_RANGE - 1), "high"))
    return ranges.select(*keys, F.explode(levels).alias("level"), "hours_at_or_above")


def rank_hours(filled: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Add ``pos``: 1 for the busiest hour of the series, N for the quietest."""
    w = Window.partitionBy(*keys).orderBy(F.desc("usage"), F.asc("hour"))
    return filled.withColumn("pos", F.row_number().over(w))


def breakeven_rank(breakeven: Column, n_hours: Column) -> Column:
    """Rank whose value is the breakeven level: ceil(b * N), at least 1; NULL for a NULL b.

    The threshold b * N is a double product, and a count reaches it when
    count >= b * N, i.e. count >= ceil(b * N).  A rank above N matches no
    hour, so the level is NULL when b > 1.
    """
    threshold = breakeven * n_hours.cast("double")
    return F.when(breakeven.isNull(), F.lit(None).cast("long")).when(threshold <= 0, F.lit(1).cast("long")).otherwise(
        F.ceil(threshold).cast("long")
    )


def levels_at_ranks(
    demands: DataFrame, ranked: DataFrame, keys: Sequence[str], rank_col: str = "__k", out: str = "level"
) -> DataFrame:
    """Attach the value at each demanded rank of the series (NULL when the rank does not exist)."""
    values = ranked.select(*keys, F.col("pos").alias(rank_col), F.col("usage").alias(out))
    return join_keys(demands, values, [*keys, rank_col], "left")


def blocks(level: Column, block_size: Column) -> Column:
    """Whole blocks at a level, rounded down; 0 when there is no level."""
    return F.coalesce(F.floor(level / block_size.cast("double")).cast("long"), F.lit(0).cast("long"))


def offers_in_use(series: DataFrame, offers: DataFrame) -> DataFrame:
    """The offers of the SKUs that series use, broadcast when they are proven few.

    Series rows carry whole windows of hours, and many series share a SKU, so
    they shouldn't be dealt out by it.  Both inputs should be stored tables:
    they are read here to list the SKUs, whose filter then reaches the scan
    of the offers, and to count the offers left.  With more SKUs or offers than
    the bounds, the join is left to Spark, which splits skewed keys.
    """
    found = series.where(F.col("sku").isNotNull()).select("sku").distinct().limit(MOST_SKUS + 1).collect()
    if len(found) > MOST_SKUS:
        return offers
    used = offers.where(F.col("sku").isin([r.sku for r in found]) if found else F.lit(False))
    return F.broadcast(used) if used.limit(MOST_OFFERS + 1).count() <= MOST_OFFERS else used


def series_offers(summary: DataFrame, offers: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Each series with the offers of its SKU; a series with none keeps one row with NULL offer columns."""
    renamed = offers.select(*[F.col(c).alias(f"o_{c}") for c in OFFER_COLUMNS])
    return summary.join(renamed, summary["sku"] == renamed["o_sku"], "left")


def breakeven_levels(
    joined: DataFrame, ranked: DataFrame, keys: Sequence[str] = SERIES, rule: str = DOCUMENTED
) -> DataFrame:
    """Add ``level`` and ``blocks`` to series-offer rows.

    ``rule="as_written"`` counts hours at or *below* a level instead, a
    common slip kept for comparison: the largest level then always
    qualifies when b * N <= N, so it recommends the peak.
    """
    b = F.col("o_breakevenpercentage")
    if rule == AS_WRITTEN:
        n = F.col("n_hours").cast("double")
        with_level = joined.withColumn("level", F.when(b * n <= n, F.col("peak_usage")))
    elif rule == DOCUMENTED:
        demands = joined.withColumn("__k", breakeven_rank(b, F.col("n_hours")))
        with_level = levels_at_ranks(demands, ranked, keys).drop("__k")
    else:
        raise ValueError(f"unknown sizing rule {rule!r}")
    return with_level.withColumn("blocks", blocks(F.col("level"), F.col("block_size")))


def recommendation_columns(keys: Sequence[str] = SERIES) -> list[Column]:
    """The recommendation's output columns from sized series-offer rows; money per block."""
    b = F.col("block_size").cast("double")
    return [
        F.col(keys[-2]).alias("UsageRegion"),
        F.col(keys[-1]).alias("UsageType"),
        F.col("sku").alias("Sku"),
        F.col("o_service").alias("Service"),
        F.col("o_platform").alias("Platform"),
        F.col("o_region").alias("Location"),
        (F.col("o_ondemandhourlycost") * b).alias("OnDemand"),
        (F.col("o_upfrontfee") * b).alias("UpfrontFee"),
        F.col("o_leaseterm").alias("LeaseTerm"),
        F.col("o_purchaseoption").alias("PurchaseOption"),
        F.col("o_offeringclass").alias("OfferingClass"),
        (F.col("o_adjustedpriceperunit") * b).alias("AdjustedPricePerUnit"),
        (F.col("o_reservedinstancecost") * b).alias("AmortizedRICost"),
        (F.col("o_ondemandcostforterm") * b).alias("OnDemandCostForTerm"),
        (F.col("o_costsavings") * b).alias("TotalCostSavingsForTerm"),
        F.col("o_percentsavings").alias("PercentSavings"),
        F.col("o_breakevenpercentage").alias("BreakevenPercentage"),
        F.col("total_usage").alias("TotalUsage"),
        F.col("blocks").alias("ReservedCapacityUnitsOf100"),
        F.col("average_usage").alias("AverageUsagePerHour"),
        F.col("resource_ids").alias("ResourceIds"),
        F.col("usage_per_hour").alias("UsagePerHour"),
    ]


def hours_by_day(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hourly usage with one row per series and day (``__day``), for `series_profiles`.

    Where many windows share hours, a join then repeats a row per day, not one per hour.
    """
    return hourly.groupBy(*keys, F.to_date("hour").alias("__day")).agg(
        F.collect_list(F.struct("hour", "usage")).alias("busy"), *_totals(F.count(F.lit(1)))
    )


def _totals(busy_hours: Column) -> list[Column]:
    return [
        F.sum("usage").alias("usage"),
        busy_hours.alias("busy_hours"),
        F.max("sku").alias("sku"),
        F.max("latest").alias("latest"),
    ]


def series_profiles(
    hourly: DataFrame,
    keys: Sequence[str] = SERIES,
    params: PlanParams | None = None,
    windows: DataFrame | None = None,
    resources: DataFrame | None = None,
) -> DataFrame:
    """One row per series: totals, SKU, resources and the whole zero-filled window as arrays.

    A single aggregation over the hourly table (at most N rows per series), or over
    its days from `hours_by_day`, gathers each series' busy hours; the window's other hours join them with
    zeros in the row, giving the output map ``usage_per_hour`` and
    ``ranked``, the N values in descending order.  Zero filling, ranking and
    the level pick therefore need no further shuffle, cost one sort of N
    values each, and no series holds more than its window's N values.
    """
    if "busy" in hourly.columns:
        totals, busy = _totals(F.sum("busy_hours")), F.flatten(F.collect_list("busy"))
    else:
        totals, busy = _totals(F.count(F.lit(1))), F.collect_list(F.struct("hour", "usage"))
    agg = hourly.groupBy(*keys).agg(*totals, busy.alias("__busy")).withColumnRenamed("usage", "total_usage")
    if params is not None:
        agg = with_window(agg, params)
    else:
        on = [c for c in windows.columns if c in keys]
        agg = agg.join(windows.select(*on, *WINDOW_COLUMNS), on, "inner")
    if resources is not None:
        agg = join_keys(agg, series_resources(resources, keys), keys, "left")
    else:
        agg = agg.withColumn("resource_ids", F.lit(None).cast("array<string>"))
    spine = hour_spine_array(F.col("window_start"), F.col("n_hours"))
    last = F.element_at("__spine", -1)
    busy = F.filter("__busy", lambda x: x["hour"].between(F.col("window_start"), last))
    busy = F.transform(busy, lambda x: F.struct(x["hour"].alias("hour"), F.coalesce(x["usage"], F.lit(0.0)).alias("usage")))
    idle = F.array_except("__spine", F.col("__busy.hour"))
    idle = F.transform(idle, lambda h: F.struct(h.alias("hour"), F.lit(0.0).alias("usage")))
    return (
        agg.withColumn("__spine", spine)
        .withColumn("__hours", F.sort_array(F.concat(busy, idle)))
        .select(
            *keys,
            *WINDOW_COLUMNS,
            "total_usage",
            (F.col("total_usage") / F.col("n_hours")).alias("average_usage"),
            "busy_hours",
            "sku",
            "latest",
            F.coalesce(F.col("resource_ids"), F.array().cast("array<string>")).alias("resource_ids"),
            F.map_from_entries("__hours").alias("usage_per_hour"),
            F.sort_array(F.col("__hours.usage"), asc=False).alias("ranked"),
        )
        .withColumn("peak_usage", F.element_at(F.col("ranked"), 1))
    )


def level_from_ranked(rule: str = DOCUMENTED) -> Column:
    """The breakeven level of a series-offer row that carries its series' descending ``ranked`` values."""
    b = F.col("o_breakevenpercentage")
    n = F.col("n_hours")
    if rule == AS_WRITTEN:
        return F.when(b * n.cast("double") <= n.cast("double"), F.col("peak_usage"))
    if rule != DOCUMENTED:
        raise ValueError(f"unknown sizing rule {rule!r}")
    k = breakeven_rank(b, n)
    return F.when(k <= F.size("ranked"), F.element_at(F.col("ranked"), k.cast("int")))


def recommend(
    hourly: DataFrame,
    offers: DataFrame,
    keys: Sequence[str] = SERIES,
    params: PlanParams | None = None,
    windows: DataFrame | None = None,
    resources: DataFrame | None = None,
    rule: str = DOCUMENTED,
    leading: Sequence[Column] = (),
) -> DataFrame:
    """Recommendation rows: one per series and offer of its SKU (one offerless row if none).

    ``keys`` end with the region and usage-type columns; any columns before
    them (account, request, month) are output through ``leading``.  The
    series come from ``hourly``; their windows from ``params`` or the
    ``windows`` table; their resource ids from ``resources`` (line items).
    """
    profiles = series_profiles(hourly, keys, params, windows, resources)
    joined = series_offers(profiles, offers, keys)
    sized = joined.withColumn("level", level_from_ranked(rule)).withColumn(
        "blocks", blocks(F.col("level"), F.col("block_size"))
    )
    out = sized.select(*leading, *recommendation_columns(keys))
    assert out.columns[len(leading):] == RECOMMENDATION_COLUMNS
    return out
