"""Hourly capacity series: from current capacity line items to gap-free hourly usage.

A *series* is one group of capacity usage, by default ``(product_region,
product_usagetype)``; jobs that size many accounts, requests or months add
their own leading key columns.  Every series carries its evaluation window as
columns -- ``window_start`` (first hour), ``n_hours`` and ``block_size`` --
so one plan sizes series with different windows side by side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capacity_planner.functions.columns import hour_of, is_capacity_usage_type, ntz_literal
from capacity_planner.functions.joins import join_keys
from capacity_planner.operators.lines import current_lines
from capacity_planner.params import DEFAULT_SERVICE_CODE, PlanParams

SERIES = ["product_region", "product_usagetype"]
WINDOW_COLUMNS = ["window_start", "n_hours", "block_size"]


def hour_step():
    return F.expr("INTERVAL 1 HOUR")


def capacity_predicate(service_code: str = DEFAULT_SERVICE_CODE) -> Column:
    """On-demand provisioned read/write capacity of the sized service (case-sensitive)."""
    return (
        (F.col("pricing_term") == "OnDemand")
        & (F.col("product_servicecode") == service_code)
        & is_capacity_usage_type("product_usagetype")
    )


def capacity_usage_types(service_code: str = DEFAULT_SERVICE_CODE) -> Column:
    """Capacity usage of the sized service under any pricing term."""
    return (F.col("product_servicecode") == service_code) & is_capacity_usage_type("product_usagetype")


def window_predicate(start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """start <= usage start < end, against literals so the bounds reach the Parquet scan."""
    ts = F.col("line_item_usage_start_date")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= ntz_literal(start))
    if end is not None:
        cond = cond & (ts < ntz_literal(end))
    return cond


def capacity_lines(
    usage: DataFrame,
    params: PlanParams | None = None,
    span: tuple[dt.date, dt.date] | None = None,
    service_code: str = DEFAULT_SERVICE_CODE,
    extra: Column | None = None,
) -> DataFrame:
    """Current on-demand capacity line items, with their usage hour.

    ``params`` limits them to its account (when set) and window; ``span``
    limits them to a window for all accounts; neither keeps all the data.
    """
    cond = capacity_predicate(service_code)
    if params is not None:
        cond = cond & window_predicate(params.start_ts, params.end_ts)
        if params.account_id is not None:
            cond = cond & (F.col("line_item_usage_account_id") == params.account_id)
    elif span is not None:
        cond = cond & window_predicate(
            dt.datetime.combine(span[0], dt.time()), dt.datetime.combine(span[1], dt.time())
        )
    if extra is not None:
        cond = cond & extra
    return current_lines(usage, cond).withColumn("hour", hour_of("line_item_usage_start_date"))


def current_capacity_lines(current: DataFrame, params: PlanParams, service_code: str = DEFAULT_SERVICE_CODE) -> DataFrame:
    """Capacity lines of a window, and account if set, from a table that holds only current line items."""
    cond = capacity_predicate(service_code) & window_predicate(params.start_ts, params.end_ts)
    if params.account_id is not None:
        cond = cond & (F.col("line_item_usage_account_id") == params.account_id)
    return current.where(cond).withColumn("hour", hour_of("line_item_usage_start_date"))


def hourly_usage(lines: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One row per series and hour with a line: summed usage, line count, largest SKU, latest start.

    Lines are first added up by SKU as well: sums of numbers and times alone are kept in a hash
    table, while a largest text would have all lines sorted.  Partial aggregation runs before
    the shuffle, and the shuffle is keyed by series *and* hour, so even a series that holds a third
    of all lines is spread over its hours.
    """
    by_sku = lines.groupBy(*keys, "hour", "product_sku").agg(
        F.sum("line_item_usage_amount").alias("usage"),
        F.count(F.lit(1)).alias("lines"),
        F.max("line_item_usage_start_date").alias("latest"),
    )
    return by_sku.groupBy(*keys, "hour").agg(
        F.coalesce(F.sum("usage"), F.lit(0.0)).alias("usage"),
        F.sum("lines").alias("lines"),
        F.max("product_sku").alias("sku"),
        F.max("latest").alias("latest"),
    )


def with_window(df: DataFrame, params: PlanParams) -> DataFrame:
    """Attach one evaluation window to every series, as literal columns."""
    return df.withColumns(
        {
            "window_start": ntz_literal(params.start_ts),
            "n_hours": F.lit(params.hours),
            "block_size": F.lit(params.block_size),
        }
    )


def series_totals(hourly: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series: total, busy hours, busiest hour, SKU and latest usage start."""
    return hourly.groupBy(*keys).agg(
        F.sum("usage").alias("total_usage"),
        F.count(F.lit(1)).alias("busy_hours"),
        F.max("usage").alias("peak_busy"),
        F.max("sku").alias("sku"),
        F.max("latest").alias("latest"),
    )


def series_resources(lines: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series: sorted distinct non-NULL resource ids.

    Pairs are made distinct first (a shuffle keyed by series and resource),
    so each series' list is built from one row per resource.
    """
    pairs = lines.where(F.col("line_item_resource_id").isNotNull()).select(*keys, "line_item_resource_id").distinct()
    return pairs.groupBy(*keys).agg(F.sort_array(F.collect_list("line_item_resource_id")).alias("resource_ids"))


def hour_spine_array(window_start: Column, n_hours: Column) -> Column:
    """The window's hours as an array: ``window_start`` and the ``n_hours - 1`` hours after it."""
    last = window_start + F.make_dt_interval(F.lit(0), n_hours - 1, F.lit(0), F.lit(0))
    return F.sequence(window_start, last, hour_step())


def zero_fill(hourly: DataFrame, params: PlanParams, keys: Sequence[str] = SERIES) -> DataFrame:
    """Lay hourly usage over every hour of the window, with 0 where nothing was billed.

    Each series' busy hours are gathered in a row, bounded by the window, and its
    idle hours are made there.  Only billed hours are shuffled, and the result
    stays dealt out by series, as what follows needs it.
    """
    first, last = ntz_literal(params.start_ts), ntz_literal(params.start_ts + dt.timedelta(hours=params.hours - 1))
    busy = F.when(F.col("hour").between(first, last), F.struct("hour", F.coalesce("usage", F.lit(0.0)).alias("usage")))
    series = hourly.groupBy(*keys).agg(F.collect_list(busy).alias("__busy"))
    idle = F.array_except(hour_spine_array(first, F.lit(params.hours)), F.col("__busy.hour"))
    idle = F.transform(idle, lambda h: F.struct(h.alias("hour"), F.lit(0.0).alias("usage")))
    return series.select(*keys, F.explode(F.concat("__busy", idle)).alias("__at")).select(*keys, "__at.hour", "__at.usage")


def series_summary(
    lines: DataFrame | None,
    hourly: DataFrame,
    windows: DataFrame | None,
    params: PlanParams | None,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """One row per series with a line: totals, peak over the zero-filled hours, SKU, resources.

    The windows come from ``params`` (one window for all) or from a
    ``windows`` table holding ``window_start``, ``n_hours`` and
    ``block_size`` keyed by some of the series keys (a request, a month).
    Without ``lines`` the resource ids are left empty.
    """
    totals = series_totals(hourly, keys)
    if params is not None:
        totals = with_window(totals, params)
    else:
        on = [c for c in windows.columns if c in keys]
        totals = totals.join(windows.select(*on, *WINDOW_COLUMNS), on, "inner")
    if lines is not None:
        totals = join_keys(totals, series_resources(lines, keys), keys, "left")
    else:
        totals = totals.withColumn("resource_ids", F.lit(None).cast("array<string>"))
    peak = F.when(F.col("busy_hours") < F.col("n_hours"), F.greatest(F.col("peak_busy"), F.lit(0.0))).otherwise(
        F.col("peak_busy")
    )
    return totals.select(
        *keys,
        *WINDOW_COLUMNS,
        "total_usage",
        (F.col("total_usage") / F.col("n_hours")).alias("average_usage"),
        peak.alias("peak_usage"),
        "busy_hours",
        "sku",
        "latest",
        F.coalesce(F.col("resource_ids"), F.array().cast("array<string>")).alias("resource_ids"),
    )
