"""Sizing jobs: how many reserved capacity blocks to buy, and what they would cost."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from capacity_planner.operators import costing
from capacity_planner.operators.series import (
    SERIES,
    capacity_lines,
    current_capacity_lines,
    hourly_usage,
)
from capacity_planner.operators.sizing import (
    AS_WRITTEN,
    DOCUMENTED,
    breakeven_rank,
    hours_by_day,
    levels_at_ranks,
    level_from_ranked,
    offers_in_use,
    rank_hours,
    recommend,
    series_profiles,
)
from capacity_planner.operators.sizing import blocks as blocks_of
from capacity_planner.operators.sizing import breakeven_levels as size_rows
from capacity_planner.operators.sizing import series_offers as attach_offers
from capacity_planner.operators.validation import validate_requests
from capacity_planner.params import STANDARD_PLAN, USAGE_SPAN, PlanParams
from capacity_planner.plans import inputs
from capacity_planner.schemas import RECOMMENDATION_SCHEMA
from capacity_planner.plans import pricing_jobs as pricing_sql
from capacity_planner.plans import usage_jobs as usage_sql
from capacity_planner.plans.report_jobs import curate, read_current_table, write_current_table
from capacity_planner.plans.series_sets import ACCOUNT_SERIES, standard_series, usage_days
from capacity_planner.sources.offers_table import read_offers
from capacity_planner.sources.tables import materialize, new_version, read_table, scratch_path
from capacity_planner.sources.usage_report import read_usage_report


def recommend_for_account(
    usage: DataFrame, offers: DataFrame, params: PlanParams, rule: str = DOCUMENTED
) -> DataFrame:
    """Recommendation rows for one account (or all accounts pooled when it is None) and window.

    One row per series and offer of the series' SKU; a series without an
    offer keeps one row with NULL offer columns and 0 blocks.
    """
    lines = capacity_lines(usage, params)
    return recommend(hourly_usage(lines), offers, params=params, resources=lines, rule=rule)


def recommend_from_stored(spark: SparkSession, current_table: str, offers: DataFrame, params: PlanParams) -> DataFrame:
    """Recommendation rows from a stored table of current line items, kept by usage month, and stored offers.

    The table holds each line item once, so no versions are compared, and
    only the window's months are read.
    """
    last_day = params.end - dt.timedelta(days=1)
    months = (params.start.replace(day=1), last_day.replace(day=1))
    lines = current_capacity_lines(read_current_table(spark, current_table, months), params)
    used = offers_in_use(lines.withColumnRenamed("product_sku", "sku"), offers)
    return recommend(hourly_usage(lines), used, params=params, resources=lines)


def recommend_from_current_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard recommendation, sized from a stored table of current line items."""
    path = scratch_path(spark, "current-lines")
    write_current_table(curate(None, inputs.usage_lines(spark, tables_dir)), path)
    offers = materialize(inputs.offers(spark, tables_dir), "offers")
    return recommend_from_stored(spark, path, offers, STANDARD_PLAN)


def size_reservations(
    spark: SparkSession,
    current_table: str,
    offers_source: str,
    start: dt.date | str,
    end: dt.date | str,
    account_id: str,
    block_size: int = 100,
) -> DataFrame:
    """Entry point: recommend blocks for one account and window from stored tables.

    ``current_table`` is the folder that ``write_current_table`` or a planning
    cycle keeps; ``offers_source`` an offers table's name or path.  Window,
    account and block size are validated before anything is read.  Rows come
    back unordered and nothing is written.
    """
    params = PlanParams(start=start, end=end, account_id=account_id, block_size=block_size)
    return recommend_from_stored(spark, current_table, read_offers(spark, offers_source), params)


def size_from_report(
    spark: SparkSession,
    usage_source: str | DataFrame,
    offers_source: str,
    start: dt.date | str,
    end: dt.date | str,
    account_id: str,
    block_size: int = 100,
    mapping: Mapping[str, str] | None = None,
    rule: str = DOCUMENTED,
) -> DataFrame:
    """Like ``size_reservations``, straight from a raw usage report, read through a column mapping.

    All deliveries' line versions are compared on every call; for repeated
    sizing keep a current table.
    """
    params = PlanParams(
        start=start, end=end, account_id=account_id, block_size=block_size, include_end=rule == AS_WRITTEN
    )
    usage = read_usage_report(spark, usage_source, mapping, with_versions=True)
    return recommend_for_account(usage, read_offers(spark, offers_source), params, rule)


def recommend_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks of reserved read and write capacity for the standard account and window."""
    usage = inputs.sizing_usage(spark, tables_dir)
    offers = inputs.offers(spark, tables_dir)
    return recommend_for_account(usage, offers, STANDARD_PLAN)


def recommend_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The at-or-below rule with a closed hour list, kept for comparison; it recommends the peak."""
    usage = inputs.sizing_usage(spark, tables_dir)
    offers = inputs.offers(spark, tables_dir)
    params = PlanParams(
        start=STANDARD_PLAN.start,
        end=STANDARD_PLAN.end,
        account_id=STANDARD_PLAN.account_id,
        block_size=STANDARD_PLAN.block_size,
        include_end=True,
    )
    return recommend_for_account(usage, offers, params, AS_WRITTEN)


def recommend_all_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations for every account at once over the standard window."""
    usage = inputs.sizing_usage(spark, tables_dir)
    offers = inputs.offers(spark, tables_dir)
    params = PlanParams(start=STANDARD_PLAN.start, end=STANDARD_PLAN.end, block_size=STANDARD_PLAN.block_size)
    lines = materialize(capacity_lines(usage, params), "capacity-lines")
    return recommend(
        hourly_usage(lines, ACCOUNT_SERIES),
        offers,
        ACCOUNT_SERIES,
        params=params,
        resources=lines,
        leading=[F.col("line_item_usage_account_id").alias("AccountId")],
    )


def recommend_pooled_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations for usage pooled over all accounts, per region and usage type."""
    usage = inputs.sizing_usage(spark, tables_dir)
    offers = inputs.offers(spark, tables_dir)
    params = PlanParams(start=STANDARD_PLAN.start, end=STANDARD_PLAN.end, block_size=STANDARD_PLAN.block_size)
    return recommend_for_account(usage, offers, params)


# ---------------------------------------------------------------------------
# Series-offer views of the standard sizing run.

def _sized_standard(spark: SparkSession, tables_dir: str):
    s = standard_series(spark, tables_dir)
    joined = attach_offers(s.summary, inputs.offers(spark, tables_dir))
    ranked = rank_hours(s.filled)
    return s, size_rows(joined, ranked), ranked


def breakeven_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and offer of its SKU: the breakeven level and whole blocks."""
    _, sized, _ = _sized_standard(spark, tables_dir)
    return sized.where(F.col("o_sku").isNotNull()).select(
        *SERIES,
        F.col("o_leaseterm").alias("leaseterm"),
        F.col("o_purchaseoption").alias("purchaseoption"),
        F.col("o_breakevenpercentage").alias("breakevenpercentage"),
        "level",
        "blocks",
    )


def series_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usage series with the offers of its SKU; series without offers keep one row."""
    s = standard_series(spark, tables_dir)
    joined = attach_offers(s.summary, inputs.offers(spark, tables_dir))
    return joined.select(
        *SERIES,
        "sku",
        F.col("o_leaseterm").alias("leaseterm"),
        F.col("o_purchaseoption").alias("purchaseoption"),
        F.col("o_offeringclass").alias("offeringclass"),
        F.col("o_key").alias("key"),
        F.col("o_breakevenpercentage").alias("breakevenpercentage"),
    )


# Breakeven shares of the sensitivity grid: 0.05, 0.10, ..., 1.00.
BREAKEVEN_GRID = [k / 20 for k in range(1, 21)]


def blocks_by_breakeven_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommended blocks of each series for breakeven shares from 0.05 to 1.00."""
    s = standard_series(spark, tables_dir)
    grid = s.summary.select(
        *SERIES, "n_hours", "block_size", F.explode(F.array(*[F.lit(b) for b in BREAKEVEN_GRID])).alias("breakeven")
    )
    demands = grid.withColumn("__k", breakeven_rank(F.col("breakeven"), F.col("n_hours")))
    leveled = levels_at_ranks(demands, rank_hours(s.filled), SERIES)
    return leveled.select(
        *SERIES, "breakeven", "level", blocks_of(F.col("level"), F.col("block_size")).alias("blocks")
    )


def window_cost_at_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window's cost all on demand and with the recommended reservation plus overflow."""
    s, sized, _ = _sized_standard(spark, tables_dir)
    return costing.window_costs(sized, s.filled)


def cheapest_block_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The block count with the cheapest window, next to the rounded-down recommendation."""
    s, sized, ranked = _sized_standard(spark, tables_dir)
    return costing.cheapest_blocks(sized, s.filled, ranked)


def reservation_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fully the recommended reservation would have been used in the window."""
    s, sized, _ = _sized_standard(spark, tables_dir)
    return costing.reservation_utilization(sized, s.filled)


def overage_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose usage exceeds the recommended reservation."""
    s, sized, _ = _sized_standard(spark, tables_dir)
    return costing.overage_hours(sized, s.filled)


# ---------------------------------------------------------------------------
# Many windows in one run: planning requests, calendar months, rolling windows.


def sized_windows(
    hourly: DataFrame, windows: DataFrame, offers: DataFrame, keys: list[str]
) -> DataFrame:
    """Series-offer rows with level and blocks for series that carry their own windows.

    One aggregation per series builds its zero-filled, ranked hours
    (``series_profiles``); every offer then reads its level from the row.
    """
    profiles = series_profiles(hourly, keys, windows=windows)
    joined = attach_offers(profiles, offers, keys)
    return joined.withColumn("level", level_from_ranked()).withColumn(
        "blocks", blocks_of(F.col("level"), F.col("block_size"))
    )


def windows_of(checked: DataFrame) -> DataFrame:
    """Window columns of the requests that can be sized, repeated ones included, from ``validate_requests``."""
    return checked.where(F.col("valid") | (F.col("reason") == "repeat")).select(
        "request_id",
        "account_id",
        F.col("start_date").cast("timestamp_ntz").alias("window_start"),
        F.col("end_date").cast("timestamp_ntz").alias("window_end"),
        (F.datediff("end_date", "start_date") * F.lit(24)).alias("n_hours"),
        "block_size",
    )


def request_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planning requests that can be sized, repeated ones included, with their window columns."""
    requests = read_table(spark, tables_dir, "plan_requests")
    return windows_of(validate_requests(requests, inputs.usage_lines(spark, tables_dir)))


REQUEST_SERIES = ["request_id", *SERIES]


def request_days(windows: DataFrame) -> DataFrame:
    """Each request's account with every day of its window."""
    return windows.select(
        "request_id",
        F.col("account_id").alias("line_item_usage_account_id"),
        F.explode(F.sequence(F.to_date("window_start"), F.date_sub(F.to_date("window_end"), 1))).alias("__day"),
    )


def recommend_all_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations for every planning request that can be sized, each with its own account, window and block.

    Current capacity lines of the requested accounts are written once to
    the shared checkpoint folder, then reduced to one row per account,
    series and day (with its hours' usage) and per account, series, day and resource
    (resource ids); only those small tables meet the requests.  Each request is expanded to the
    days of its window, and the join is on account *and day*, so a hot
    account spreads over one join key per day, and overlapping requests
    replicate days rather than line items.
    """
    usage = inputs.sizing_usage(spark, tables_dir)
    offers = inputs.offers(spark, tables_dir)
    windows = materialize(request_windows(spark, tables_dir), "request-windows")
    days = request_days(windows)
    on = ["line_item_usage_account_id", "__day"]
    requested = days.select("line_item_usage_account_id").distinct()
    lines = materialize(
        capacity_lines(usage).join(requested, "line_item_usage_account_id", "left_semi").select(
            *ACCOUNT_SERIES, "hour", "line_item_usage_amount", "product_sku", "line_item_usage_start_date",
            "line_item_resource_id",
        ),
        "request-lines",
    )
    account_days = hours_by_day(hourly_usage(lines, ACCOUNT_SERIES), ACCOUNT_SERIES)
    account_resources = (
        lines.where(F.col("line_item_resource_id").isNotNull())
        .select(*ACCOUNT_SERIES, F.to_date("hour").alias("__day"), "line_item_resource_id")
        .distinct()
    )
    hourly = account_days.join(days, on, "inner").drop(*on)
    resources = account_resources.join(days, on, "inner").select(*REQUEST_SERIES, "line_item_resource_id")
    results = recommend(
        hourly, offers, REQUEST_SERIES, windows=windows, resources=resources, leading=[F.col("request_id")]
    )
    path = scratch_path(spark, "request-recommendations")
    write_request_results(results, windows.select("request_id"), path)
    return read_request_results(spark, path)


def write_request_results(results: DataFrame, requests: DataFrame, path: str) -> None:
    """Store results keyed by request: a rerun of a request replaces exactly its rows.

    Each run appends one new ``run=`` folder and deletes nothing, then
    stores the ids of all ``requests`` that it covered, with or without
    rows; ``read_request_results`` serves every request from the newest run
    that covered it.  Runs are not partitioned by request, so millions of requests
    do not become millions of directories.
    """
    run = f"run={new_version()}"
    results.write.mode("errorifexists").parquet(os.path.join(path, "rows", run))
    requests.select("request_id").write.mode("errorifexists").parquet(os.path.join(path, "covered", run))


REQUEST_RESULT_SCHEMA = StructType(
    [StructField("request_id", LongType()), *RECOMMENDATION_SCHEMA.fields, StructField("run", StringType())]
)


def read_request_results(spark: SparkSession, path: str, schema: StructType = REQUEST_RESULT_SCHEMA) -> DataFrame:
    """Every request's rows from the newest run that covered it.

    ``schema`` lists the stored columns with ``request_id`` and ``run``.
    """
    stored = spark.read.schema(schema).parquet(os.path.join(path, "rows"))
    covered = spark.read.schema("request_id long, run string").parquet(os.path.join(path, "covered"))
    newest = covered.groupBy("request_id").agg(F.max("run").alias("run"))
    current = stored.join(newest, ["request_id", "run"], "left_semi").drop("run")
    return current.select("request_id", *[c for c in current.columns if c != "request_id"])


def _month_windows(spark: SparkSession, months: list[dt.date], block_size: int) -> DataFrame:
    rows = [(m,) for m in months]
    df = spark.createDataFrame(rows, "month date")
    return F.broadcast(
        df.select(
            "month",
            F.col("month").cast("timestamp_ntz").alias("window_start"),
            (F.datediff(F.add_months("month", 1), F.col("month")) * F.lit(24)).alias("n_hours"),
            F.lit(block_size).alias("block_size"),
        )
    )


MONTH_SERIES = ["month", "line_item_usage_account_id", *SERIES]


def monthly_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks for every account and calendar month of the usage span."""
    usage = inputs.usage_lines(spark, tables_dir)
    offers = inputs.offers(spark, tables_dir)
    start, end = USAGE_SPAN
    months = []
    m = start.replace(day=1)
    while m < end:
        months.append(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    params = PlanParams(start=start, end=end, block_size=STANDARD_PLAN.block_size)
    lines = capacity_lines(usage, params).withColumn("month", F.trunc(F.to_date("hour"), "month"))
    hourly = materialize(hourly_usage(lines, MONTH_SERIES), "monthly-hours")
    windows = _month_windows(spark, months, STANDARD_PLAN.block_size)
    sized = sized_windows(hourly, windows, offers, MONTH_SERIES)
    return sized.select(
        "month",
        F.col("line_item_usage_account_id").alias("account_id"),
        *SERIES,
        F.col("o_leaseterm").alias("leaseterm"),
        F.col("o_purchaseoption").alias("purchaseoption"),
        "level",
        "blocks",
    )


ROLLING_SERIES = ["window_end", *SERIES]


def rolling_window_recommendations(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Breakeven levels over a sliding 30-day window ending on every day of the span.

    Each hour of usage belongs to the ``days`` windows that contain it; the
    hourly series (not the line items) is replicated once per window, and
    every window is then sized like a single one.
    """
    usage = inputs.usage_lines(spark, tables_dir)
    offers = inputs.offers(spark, tables_dir)
    start, end = USAGE_SPAN
    first_end = start + dt.timedelta(days=days)
    params = PlanParams(
        start=start, end=end, account_id=STANDARD_PLAN.account_id, block_size=STANDARD_PLAN.block_size
    )
    hourly = materialize(hourly_usage(capacity_lines(usage, params)), "hourly-usage")
    day = F.to_date("hour")
    lo = F.greatest(F.date_add(day, 1), F.lit(first_end))
    hi = F.least(F.date_add(day, days), F.lit(end))
    replicated = hourly.where(lo <= hi).withColumn("window_end", F.explode(F.sequence(lo, hi)))
    ends = spark.range((end - first_end).days + 1).select(
        F.date_add(F.lit(first_end), F.col("id").cast("int")).alias("window_end")
    )
    windows = F.broadcast(
        ends.select(
            "window_end",
            F.date_sub("window_end", days).cast("timestamp_ntz").alias("window_start"),
            F.lit(days * 24).alias("n_hours"),
            F.lit(STANDARD_PLAN.block_size).alias("block_size"),
        )
    )
    sized = sized_windows(replicated, windows, offers, ROLLING_SERIES)
    return sized.where(F.col("o_sku").isNotNull()).select(
        "window_end",
        *SERIES,
        F.col("o_leaseterm").alias("leaseterm"),
        F.col("o_purchaseoption").alias("purchaseoption"),
        "level",
        "blocks",
    )


def unpriced_usage_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity series that no offer prices, and why."""
    usage = inputs.usage_lines(spark, tables_dir)
    params = PlanParams(start=STANDARD_PLAN.start, end=STANDARD_PLAN.end, block_size=STANDARD_PLAN.block_size)
    lines = capacity_lines(usage, params)
    series = lines.groupBy(*ACCOUNT_SERIES).agg(
        F.max("product_sku").alias("sku"),
        F.sum("line_item_usage_amount").alias("total_usage"),
    )
    offered = inputs.offers(spark, tables_dir).select(F.col("sku").alias("__offer_sku")).distinct()
    listed = inputs.raw_rates(spark, tables_dir).select(F.col("sku").alias("__listed_sku")).distinct()
    unpriced = series.join(offered, series["sku"] == offered["__offer_sku"], "left_anti")
    flagged = unpriced.join(listed, unpriced["sku"] == listed["__listed_sku"], "left")
    reason = (
        F.when(F.col("sku").isNull(), F.lit("no_sku"))
        .when(F.col("__listed_sku").isNull(), F.lit("unknown_sku"))
        .otherwise(F.lit("no_paid_on_demand_rate"))
    )
    return flagged.select(
        F.col("line_item_usage_account_id").alias("account_id"),
        *SERIES,
        "sku",
        reason.alias("reason"),
        "total_usage",
    )


# ---------------------------------------------------------------------------
# SQL (DuckDB, over the tables as views) stating what the jobs above
# return; the test suite compares each job with it.  The breakeven
# level is stated as the ceil(b * N)-th largest hour, independently of the
# window-and-join plan used above.

SERIES_OFFERS_SQL = f"""
WITH {usage_sql.STANDARD_SERIES_SQL}, {pricing_sql.OFFERS_SQL},
sku AS (SELECT product_region, product_usagetype, max(product_sku) AS sku FROM capacity GROUP BY ALL)
SELECT s.product_region, s.product_usagetype, s.sku, o.leaseterm, o.purchaseoption, o.offeringclass, o.key,
       o.breakevenpercentage
FROM sku s LEFT JOIN offers o ON o.sku = s.sku
"""

BREAKEVEN_LEVELS_SQL = f"""
WITH {usage_sql.STANDARD_SERIES_SQL}, {pricing_sql.OFFERS_SQL},
sku AS (SELECT product_region, product_usagetype, max(product_sku) AS sku FROM capacity GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_region, product_usagetype ORDER BY usage DESC) AS pos
    FROM filled
),
demand AS (
    SELECT s.product_region, s.product_usagetype, o.leaseterm, o.purchaseoption, o.breakevenpercentage,
           CASE WHEN o.breakevenpercentage IS NULL THEN NULL
                WHEN o.breakevenpercentage * 720.0 <= 0 THEN 1
                ELSE CAST(ceil(o.breakevenpercentage * 720.0) AS BIGINT) END AS k
    FROM sku s JOIN offers o ON o.sku = s.sku
)
SELECT d.product_region, d.product_usagetype, d.leaseterm, d.purchaseoption, d.breakevenpercentage,
       r.usage AS level, coalesce(CAST(floor(r.usage / 100) AS BIGINT), 0) AS blocks
FROM demand d LEFT JOIN ranked r
  ON r.product_region IS NOT DISTINCT FROM d.product_region
 AND r.product_usagetype IS NOT DISTINCT FROM d.product_usagetype
 AND r.pos = d.k
"""

BLOCKS_BY_BREAKEVEN_GRID_SQL = f"""
WITH {usage_sql.STANDARD_SERIES_SQL},
grid AS (SELECT k / 20 AS breakeven FROM range(1, 21) t(k)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_region, product_usagetype ORDER BY usage DESC) AS pos
    FROM filled
)
SELECT s.product_region, s.product_usagetype, g.breakeven, r.usage AS level,
       coalesce(CAST(floor(r.usage / 100) AS BIGINT), 0) AS blocks
FROM series s CROSS JOIN grid g
LEFT JOIN ranked r
  ON r.product_region IS NOT DISTINCT FROM s.product_region
 AND r.product_usagetype IS NOT DISTINCT FROM s.product_usagetype
 AND r.pos = CAST(ceil(g.breakeven * 720.0) AS BIGINT)
"""


# ---------------------------------------------------------------------------
# Choosing between offers, and how much the evaluation period matters.


def best_reservation_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, the offer whose recommended reservation saves the most over the window.

    Every priced offer is costed at its own recommended block count; the
    series keeps the offer with the largest window saving (ties: shorter
    lease, then purchase option name).  Series whose best saving is not
    positive are kept, flagged ``worth_buying = false``.
    """
    s, sized, _ = _sized_standard(spark, tables_dir)
    costs = costing.window_costs(sized, s.filled)
    w = Window.partitionBy(*SERIES).orderBy(F.desc_nulls_last("savings"), F.asc("leaseterm"), F.asc("purchaseoption"))
    best = costs.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")
    return best.select(
        *SERIES,
        "leaseterm",
        "purchaseoption",
        F.floor(F.col("reserved_units") / F.lit(STANDARD_PLAN.block_size)).cast("long").alias("blocks"),
        "on_demand_cost",
        "reserved_cost",
        "savings",
        F.coalesce(F.col("savings") > 0, F.lit(False)).alias("worth_buying"),
    )


# Lengths, in days, of the evaluation windows compared by the sensitivity report.
WINDOW_LENGTHS = [7, 14, 30, 60, 90]


def window_length_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks per series and offer for windows of 7 to 90 days that all end when the data ends.

    A short window can catch an unusually busy or quiet stretch and a long
    one averages over growth; comparing them shows how robust the
    recommendation is.  Hourly usage is computed once for the longest
    window and replicated to the shorter windows it contains.
    """
    usage = inputs.usage_lines(spark, tables_dir)
    offers = inputs.offers(spark, tables_dir)
    _, end = usage_days(capacity_lines(usage))
    longest = max(WINDOW_LENGTHS)
    params = PlanParams(
        start=end - dt.timedelta(days=longest), end=end, account_id=STANDARD_PLAN.account_id,
        block_size=STANDARD_PLAN.block_size,
    )
    hourly = materialize(hourly_usage(capacity_lines(usage, params)), "hourly-usage")
    lengths = spark.createDataFrame([(d,) for d in WINDOW_LENGTHS], "window_days int")
    windows = F.broadcast(
        lengths.select(
            "window_days",
            F.date_sub(F.lit(end), F.col("window_days")).cast("timestamp_ntz").alias("window_start"),
            (F.col("window_days") * F.lit(24)).alias("n_hours"),
            F.lit(STANDARD_PLAN.block_size).alias("block_size"),
        )
    )
    day = F.to_date("hour")
    fits = F.filter(
        F.array(*[F.lit(d) for d in WINDOW_LENGTHS]), lambda d: day >= F.date_sub(F.lit(end), d)
    )
    replicated = hourly.withColumn("window_days", F.explode(fits))
    keys = ["window_days", *SERIES]
    sized = sized_windows(replicated, windows, offers, keys)
    return sized.where(F.col("o_sku").isNotNull()).select(
        "window_days",
        *SERIES,
        F.col("o_leaseterm").alias("leaseterm"),
        F.col("o_purchaseoption").alias("purchaseoption"),
        "level",
        "blocks",
    )
