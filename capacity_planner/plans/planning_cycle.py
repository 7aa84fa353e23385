"""The whole planning cycle over stored tables.

A cycle takes what has arrived since the last one -- a price-list edition, report
deliveries, planning requests -- and leaves five tables behind:

* the offers with their history, and the latest edition's rates that no offer could use;
* current line items by usage month;
* requests that can't be sized, with their reason;
* the advice, one set of rows per request.

Deliveries are compared with each other once, when they are merged.  Sizing then reads the
stored tables only: the months that the requests' windows touch, and the offers in use.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_planner.functions.columns import hour_of
from capacity_planner.operators.pricing import format_price_list
from capacity_planner.operators.series import capacity_predicate, hourly_usage
from capacity_planner.operators.sizing import hours_by_day, offers_in_use
from capacity_planner.operators.validation import rejected_rate_rows, usable_rate_rows, validate_requests
from capacity_planner.plans.report_jobs import curate, read_current_table, write_current_table
from capacity_planner.plans.series_sets import ACCOUNT_SERIES
from capacity_planner.plans.sizing_jobs import (
    REQUEST_SERIES,
    read_request_results,
    request_days,
    sized_windows,
    windows_of,
    write_request_results,
)
from capacity_planner.sources.offers_table import current_offers, load_edition
from capacity_planner.sources.price_list import read_price_list_csv
from capacity_planner.sources.tables import materialize, newest_version, write_version

ADVICE_SCHEMA = (
    "request_id long, product_region string, product_usagetype string, sku string, leaseterm int, purchaseoption string,"
    " breakevenpercentage double, percentsavings double, total_usage double, blocks long"
)


class PlanningTables(NamedTuple):
    """Folders of a cycle's tables."""

    offers: str
    rejected_rates: str
    lines: str
    rejected_requests: str
    advice: str

    @classmethod
    def under(cls, root: str) -> PlanningTables:
        return cls(*(os.path.join(root, name.replace("_", "-")) for name in cls._fields))


def store_offers(spark: SparkSession, price_files: str, regions: DataFrame, tables: PlanningTables) -> None:
    """Store a price-list edition's unusable rates, and its offers as the current ones."""
    raw = read_price_list_csv(spark, price_files)
    write_version(rejected_rate_rows(raw), tables.rejected_rates)
    load_edition(format_price_list(usable_rate_rows(raw), regions), tables.offers)


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, tables: PlanningTables) -> None:
    """Merge deliveries into the stored current lines; ones merged before change nothing."""
    stored = read_current_table(spark, tables.lines) if newest_version(spark, tables.lines) else None
    write_current_table(curate(stored, deliveries), tables.lines)


def size_requests(spark: SparkSession, requests: DataFrame, tables: PlanningTables) -> DataFrame:
    """Size requests from the stored tables and store the advice, replacing the same requests' earlier rows.

    Returns all advice stored so far: one row per request, series and offer of
    its SKU, or one without an offer.
    """
    checked = materialize(validate_requests(requests, read_current_table(spark, tables.lines)), "request-verdicts")
    write_version(checked.where(~F.col("valid")), tables.rejected_requests)
    windows = windows_of(checked)
    first, last = windows.agg(F.min(F.to_date("window_start")), F.max(F.date_sub("window_end", 1))).first()
    months = (first.replace(day=1), last.replace(day=1)) if first else None
    lines = read_current_table(spark, tables.lines, months).where(capacity_predicate())
    asked = windows.select(F.col("account_id").alias("line_item_usage_account_id")).distinct()
    lines = lines.withColumn("hour", hour_of("line_item_usage_start_date")).join(asked, "line_item_usage_account_id", "left_semi")
    on = ["line_item_usage_account_id", "__day"]
    days = hours_by_day(hourly_usage(lines, ACCOUNT_SERIES), ACCOUNT_SERIES)
    hourly = materialize(days.join(request_days(windows), on).drop(*on), "request-days")
    sized = sized_windows(hourly, windows, offers_in_use(hourly, current_offers(spark, tables.offers)), REQUEST_SERIES)
    offered = [F.col(f"o_{c}").alias(c) for c in ("leaseterm", "purchaseoption", "breakevenpercentage", "percentsavings")]
    advice = sized.select(*REQUEST_SERIES, "sku", *offered, "total_usage", "blocks")
    write_request_results(advice, requests, tables.advice)
    return read_request_results(spark, tables.advice, f"{ADVICE_SCHEMA}, run string")


def run_planning_cycle(
    spark: SparkSession,
    price_files: str,
    regions: DataFrame,
    deliveries: DataFrame,
    requests: DataFrame,
    tables: PlanningTables,
) -> DataFrame:
    """Entry point: store offers, merge deliveries, size the requests and return the stored advice.

    Running a cycle again on the same input changes no table's content.  After
    further deliveries, the result is that of a first cycle over all of them.
    """
    store_offers(spark, price_files, regions, tables)
    merge_deliveries(spark, deliveries, tables)
    return size_requests(spark, requests, tables)
