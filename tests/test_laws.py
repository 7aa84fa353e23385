"""Laws that tie the many-window and many-account jobs to single-window sizing, at sf0.01."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from capacity_planner.functions import joins
from capacity_planner.operators import lines, series
from capacity_planner.params import STANDARD_PLAN, PlanParams
from capacity_planner.plans import inputs, report_jobs, sizing_jobs
from capacity_planner.plans.sizing_jobs import recommend_for_account
from tests.builders import line, lines_df
from tests.conftest import data_dir

KEY = ["UsageRegion", "UsageType", "LeaseTerm", "PurchaseOption"]


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_account_rows_of_all_accounts_equal_single_account(spark, tables):
    cols = KEY + ["Sku", "TotalUsage", "ReservedCapacityUnitsOf100"]
    every = sizing_jobs.recommend_all_accounts(spark, tables).where(F.col("AccountId") == STANDARD_PLAN.account_id)
    single = sizing_jobs.recommend_capacity(spark, tables)
    assert _rows(every, cols) == _rows(single, cols)


def test_pooled_blocks_at_least_each_account(spark, tables):
    pooled = {tuple(r[:4]): r[4] for r in _rows(sizing_jobs.recommend_pooled_accounts(spark, tables), KEY + ["ReservedCapacityUnitsOf100"])}
    for r in _rows(sizing_jobs.recommend_all_accounts(spark, tables), KEY + ["ReservedCapacityUnitsOf100"]):
        if r[2] is not None:
            assert pooled[tuple(r[:4])] >= r[4]


def test_each_request_equals_its_own_run(spark, tables):
    got = sizing_jobs.recommend_all_requests(spark, tables)
    valid = report_jobs.validate_plan_requests(spark, tables).where("valid").select("request_id")
    requests = inputs.read_table(spark, tables, "plan_requests").join(valid, "request_id").collect()
    usage = inputs.sizing_usage(spark, tables)
    offers = inputs.offers(spark, tables)
    cols = KEY + ["TotalUsage", "ReservedCapacityUnitsOf100", "AverageUsagePerHour"]
    for req in requests[:4]:
        params = PlanParams(start=req.start_date, end=req.end_date, account_id=req.account_id, block_size=req.block_size)
        want = _rows(recommend_for_account(usage, offers, params), cols)
        have = _rows(got.where(F.col("request_id") == req.request_id), cols)
        assert len(want) == len(have)
        for a, b in zip(want, have):
            assert a[:4] == b[:4] and a[5] == b[5]
            assert math.isclose(a[4], b[4], rel_tol=1e-9) and math.isclose(a[6], b[6], rel_tol=1e-9)


def _levels(spark, tables, params):
    return recommend_for_account(inputs.usage_lines(spark, tables), inputs.offers(spark, tables), params)


@pytest.mark.parametrize("window_end", [dt.date(2026, 1, 31), dt.date(2026, 2, 20), dt.date(2026, 4, 1)])
def test_rolling_window_equals_single_window(spark, tables, window_end):
    rolling = sizing_jobs.rolling_window_recommendations(spark, tables).where(F.col("window_end") == window_end)
    params = PlanParams(start=window_end - dt.timedelta(days=30), end=window_end,
                        account_id=STANDARD_PLAN.account_id, block_size=100)
    single = _levels(spark, tables, params).where(F.col("LeaseTerm").isNotNull())
    assert _rows(rolling, ["product_region", "product_usagetype", "leaseterm", "purchaseoption", "blocks"]) == _rows(
        single, ["UsageRegion", "UsageType", "LeaseTerm", "PurchaseOption", "ReservedCapacityUnitsOf100"]
    )


def test_february_of_monthly_equals_single_window(spark, tables):
    monthly = sizing_jobs.monthly_recommendations(spark, tables).where(F.col("month") == dt.date(2026, 2, 1))
    params = PlanParams(start=dt.date(2026, 2, 1), end=dt.date(2026, 3, 1), block_size=100)
    usage = inputs.usage_lines(spark, tables)
    from capacity_planner.operators.series import capacity_lines, hourly_usage
    from capacity_planner.operators.sizing import recommend

    keys = ["line_item_usage_account_id", "product_region", "product_usagetype"]
    lines = capacity_lines(usage, params)
    single = recommend(hourly_usage(lines, keys), inputs.offers(spark, tables), keys, params=params, resources=lines,
                       leading=[F.col("line_item_usage_account_id").alias("AccountId")])
    assert _rows(monthly, ["account_id", "product_region", "product_usagetype", "leaseterm", "purchaseoption", "blocks"]) == _rows(
        single, ["AccountId", "UsageRegion", "UsageType", "LeaseTerm", "PurchaseOption", "ReservedCapacityUnitsOf100"]
    )


@pytest.mark.parametrize("days", [7, 30, 90])
def test_each_window_length_equals_single_window(spark, tables, days):
    end = dt.date(2026, 4, 1)
    got = sizing_jobs.window_length_sensitivity(spark, tables).where(F.col("window_days") == days)
    params = PlanParams(start=end - dt.timedelta(days=days), end=end, account_id=STANDARD_PLAN.account_id, block_size=100)
    single = _levels(spark, tables, params).where(F.col("LeaseTerm").isNotNull())
    assert _rows(got, ["product_region", "product_usagetype", "leaseterm", "purchaseoption", "blocks"]) == _rows(
        single, ["UsageRegion", "UsageType", "LeaseTerm", "PurchaseOption", "ReservedCapacityUnitsOf100"]
    )


def test_best_reservation_is_the_largest_saving(spark, tables):
    costs = sizing_jobs.window_cost_at_recommendation(spark, tables).collect()
    best = {}
    for r in costs:
        key = (r.product_region, r.product_usagetype)
        if key not in best or r.savings > best[key]:
            best[key] = r.savings
    got = {(r.product_region, r.product_usagetype): r.savings for r in sizing_jobs.best_reservation_per_series(spark, tables).collect()}
    assert got.keys() == best.keys()
    for k in best:
        assert math.isclose(got[k], best[k], rel_tol=1e-12, abs_tol=1e-12)


def test_long_reports_are_dealt_over_more_tasks(spark, monkeypatch):
    """Made-up lines, each restated once: tasks rank a bounded number of versions."""
    start = dt.datetime(2026, 1, 1)
    rows = [line(n, start, 1.0 + i, delivered=start + dt.timedelta(days=i)) for n in range(100) for i in range(2)]
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2)
    for where in (None, F.col("line_item_usage_amount") > 0):
        current = lines.current_lines(lines_df(spark, rows), where)
        assert ", 100), REPARTITION_BY_NUM" in current._jdf.queryExecution().executedPlan().toString()
        assert current.count() == 100 and current.agg(F.sum("line_item_usage_amount")).first()[0] == 200.0


def test_hourly_usage_keeps_sums_in_a_hash_table(spark):
    """Made-up lines of one hour under two SKUs."""
    start = dt.datetime(2026, 1, 1)
    rows = [line(1, start, 1.0, sku="A"), line(2, start, 2.0, sku="B"), line(3, start, None, sku=None)]
    hourly = series.hourly_usage(lines_df(spark, rows).withColumn("hour", F.col("line_item_usage_start_date")))
    assert "HashAggregate(keys=[product_region" in hourly._jdf.queryExecution().executedPlan().toString()
    assert [(r.usage, r.lines, r.sku, r.latest) for r in hourly.collect()] == [(3.0, 3, "B", start)]
