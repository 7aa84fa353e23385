"""Each job against an SQL statement of what it returns, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from capacity_planner.plans import pricing_jobs, report_jobs, sizing_jobs, usage_jobs
from tests.compare import duck, same_rows, spark_rows, sql_rows
from tests.conftest import data_dir

CASES = {
    "paid_on_demand_rates": (pricing_jobs.paid_on_demand_rates, pricing_jobs.PAID_ON_DEMAND_RATES_SQL),
    "unpriced_reserved_skus": (pricing_jobs.unpriced_reserved_skus, pricing_jobs.UNPRICED_RESERVED_SKUS_SQL),
    "reserved_fee_components": (pricing_jobs.reserved_fee_components, pricing_jobs.RESERVED_FEE_COMPONENTS_SQL),
    "format_price_list": (pricing_jobs.format_price_list, pricing_jobs.FORMAT_PRICE_LIST_SQL),
    "usage_type_regions": (pricing_jobs.usage_type_regions, pricing_jobs.USAGE_TYPE_REGIONS_SQL),
    "capacity_line_items": (usage_jobs.capacity_line_items, usage_jobs.CAPACITY_LINE_ITEMS_SQL),
    "hourly_capacity_usage": (usage_jobs.hourly_capacity_usage, usage_jobs.HOURLY_CAPACITY_USAGE_SQL),
    "zero_filled_usage": (usage_jobs.zero_filled_usage, usage_jobs.ZERO_FILLED_USAGE_SQL),
    "series_summary": (usage_jobs.series_summary, usage_jobs.SERIES_SUMMARY_SQL),
    "load_duration_curve": (usage_jobs.load_duration_curve, usage_jobs.LOAD_DURATION_CURVE_SQL),
    "block_histogram": (usage_jobs.block_histogram, usage_jobs.BLOCK_HISTOGRAM_SQL),
    "usage_percentiles": (usage_jobs.usage_percentiles, usage_jobs.USAGE_PERCENTILES_SQL),
    "peak_hours": (usage_jobs.peak_hours, usage_jobs.PEAK_HOURS_SQL),
    "hour_of_week_profile": (usage_jobs.hour_of_week_profile, usage_jobs.HOUR_OF_WEEK_PROFILE_SQL),
    "top_tables_by_usage": (usage_jobs.top_tables_by_usage, usage_jobs.TOP_TABLES_BY_USAGE_SQL),
    "resource_share_of_series": (usage_jobs.resource_share_of_series, usage_jobs.RESOURCE_SHARE_OF_SERIES_SQL),
    "existing_reservation_coverage": (
        usage_jobs.existing_reservation_coverage,
        usage_jobs.EXISTING_RESERVATION_COVERAGE_SQL,
    ),
    "daily_usage_rollup": (usage_jobs.daily_usage_rollup, usage_jobs.DAILY_USAGE_ROLLUP_SQL),
    "top_accounts_by_capacity": (usage_jobs.top_accounts_by_capacity, usage_jobs.TOP_ACCOUNTS_BY_CAPACITY_SQL),
    "breakeven_levels": (sizing_jobs.breakeven_levels, sizing_jobs.BREAKEVEN_LEVELS_SQL),
    "series_offers": (sizing_jobs.series_offers, sizing_jobs.SERIES_OFFERS_SQL),
    "blocks_by_breakeven_grid": (sizing_jobs.blocks_by_breakeven_grid, sizing_jobs.BLOCKS_BY_BREAKEVEN_GRID_SQL),
    "duplicate_line_items": (report_jobs.duplicate_line_items, report_jobs.DUPLICATE_LINE_ITEMS_SQL),
    "restated_line_items": (report_jobs.restated_line_items, report_jobs.RESTATED_LINE_ITEMS_SQL),
    "report_freshness": (report_jobs.report_freshness, report_jobs.REPORT_FRESHNESS_SQL),
    "late_arrival_profile": (report_jobs.late_arrival_profile, report_jobs.LATE_ARRIVAL_PROFILE_SQL),
    "validate_plan_requests": (report_jobs.validate_plan_requests, report_jobs.VALIDATE_PLAN_REQUESTS_SQL),
    "usage_type_catalog": (report_jobs.usage_type_catalog, report_jobs.USAGE_TYPE_CATALOG_SQL),
    "capacity_cost_by_account_month": (
        report_jobs.capacity_cost_by_account_month,
        report_jobs.CAPACITY_COST_BY_ACCOUNT_MONTH_SQL,
    ),
    "billed_vs_list_cost": (report_jobs.billed_vs_list_cost, report_jobs.BILLED_VS_LIST_COST_SQL),
    "quarantine_usage_lines": (report_jobs.quarantine_usage_lines, report_jobs.QUARANTINE_USAGE_LINES_SQL),
    "curate_usage_report": (report_jobs.curate_usage_report, report_jobs.CURATE_USAGE_REPORT_SQL),
    "table_lifespans": (report_jobs.table_lifespans, report_jobs.TABLE_LIFESPANS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, name, scale):
    job, sql = CASES[name]
    tables = data_dir(scale)
    df = job(spark, tables)
    ok, why = same_rows(spark_rows(df), sql_rows(duck(tables), sql, df.columns))
    assert ok, f"{name} at {scale}: {why}"
