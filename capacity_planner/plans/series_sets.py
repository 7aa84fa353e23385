"""The lazily built stages of a sizing run, shared by the series-level jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_planner.functions.joins import dealt_out
from capacity_planner.operators.series import (
    SERIES,
    capacity_lines,
    hourly_usage,
    series_summary,
    zero_fill,
)
from capacity_planner.params import STANDARD_PLAN, USAGE_SPAN, PlanParams
from capacity_planner.plans import inputs
from capacity_planner.sources.tables import materialize

ACCOUNT_SERIES = ["line_item_usage_account_id", *SERIES]


@dataclass
class SeriesSet:
    """Capacity lines (if kept), hourly usage, series summary and zero-filled hours of one run."""

    lines: DataFrame | None
    hourly: DataFrame
    summary: DataFrame
    filled: DataFrame
    keys: Sequence[str]
    params: PlanParams


def build_series(usage: DataFrame, params: PlanParams, keys: Sequence[str] = SERIES) -> SeriesSet:
    """Capacity lines (written once to shared scratch), hourly usage, summary and zero-filled hours."""
    lines = materialize(capacity_lines(usage, params), "capacity-lines")
    return series_of(hourly_usage(lines, keys), params, keys, lines)


def series_of(hourly: DataFrame, params: PlanParams, keys: Sequence[str] = SERIES, lines: DataFrame | None = None) -> SeriesSet:
    """The stages of a run from its hourly usage; resource ids come from its lines, if given."""
    summary = series_summary(lines, hourly, None, params, keys)
    return SeriesSet(lines, hourly, summary, zero_fill(hourly, params, keys), list(keys), params)


def _account_hours(usage: DataFrame, params: PlanParams | None = None) -> DataFrame:
    """Hourly capacity usage of every account's series, written once to shared scratch."""
    return materialize(hourly_usage(capacity_lines(usage, params), ACCOUNT_SERIES), "account-hours")


def standard_series(spark: SparkSession, tables_dir: str) -> SeriesSet:
    """The standard account and window, per region and usage type."""
    return build_series(inputs.usage_lines(spark, tables_dir), STANDARD_PLAN)


def usage_days(lines: DataFrame) -> tuple[dt.date, dt.date]:
    """The first day of capacity lines, or hours, and the day after their last; the standard span if there are none."""
    first, last = lines.agg(F.min("hour"), F.max("hour")).first()
    return (first.date(), last.date() + dt.timedelta(days=1)) if first else USAGE_SPAN


def history_series(spark: SparkSession, tables_dir: str) -> SeriesSet:
    """Every account over the whole history of capacity usage, per account, region and usage type.

    Only current capacity lines set the history's length: a withdrawn version or
    another service's line with a mistyped year doesn't stretch it.
    """
    hourly = _account_hours(inputs.usage_lines(spark, tables_dir))
    start, end = usage_days(hourly)
    params = PlanParams(start=start, end=end, block_size=STANDARD_PLAN.block_size)
    filled = hourly.select(*ACCOUNT_SERIES).distinct().count() * params.hours
    return series_of(dealt_out(hourly, filled, *ACCOUNT_SERIES), params, ACCOUNT_SERIES)


def span_series(spark: SparkSession, tables_dir: str) -> SeriesSet:
    """Every account over the standard span, per account, region and usage type."""
    params = PlanParams(start=USAGE_SPAN[0], end=USAGE_SPAN[1], block_size=STANDARD_PLAN.block_size)
    return series_of(_account_hours(inputs.usage_lines(spark, tables_dir), params), params, ACCOUNT_SERIES)


def all_accounts_window(start: dt.date, end: dt.date) -> PlanParams:
    return PlanParams(start=start, end=end, block_size=STANDARD_PLAN.block_size)
