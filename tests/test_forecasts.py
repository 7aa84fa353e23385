"""Forecasts and level shifts recomputed in numpy from the same zero-filled series (sf0.01)."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from capacity_planner.functions import joins
from capacity_planner.operators import forecast
from capacity_planner.operators.forecast import forecast_errors
from capacity_planner.operators.series import zero_fill
from capacity_planner.params import PlanParams
from capacity_planner.plans import forecast_jobs, report_jobs
from capacity_planner.plans.series_sets import ACCOUNT_SERIES, history_series, span_series
from capacity_planner.sources.tables import scratch_path
from tests.conftest import data_dir



@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def span(spark, tables):
    """The first and the last day of capacity usage in these tables, the last one exclusive."""
    current = report_jobs.curate(None, spark.read.parquet(os.path.join(tables, "usage_lines.parquet")))
    used = current.where(
        (F.col("pricing_term") == "OnDemand") & (F.col("product_servicecode") == "KeyValueDB")
        & F.col("product_usagetype").rlike(r"\b(Read|Write)CapacityUnit-Hrs")
    )
    first, last = used.agg(*(f(F.to_date("line_item_usage_start_date")) for f in (F.min, F.max))).first()
    return tuple(dt.datetime.combine(day, dt.time()) for day in (first, last + dt.timedelta(days=1)))


@pytest.fixture(scope="module")
def series(spark, tables, span):
    s = history_series(spark, tables)
    assert (s.params.start_ts, s.params.end_ts) == span
    out = defaultdict(list)
    cols = ["line_item_usage_account_id", "product_region", "product_usagetype", "hour", "usage"]
    for r in s.filled.select(*cols).collect():
        out[(r[0], r[1], r[2])].append((r[3], r[4]))
    return {k: sorted(v) for k, v in out.items()}


def how(h: dt.datetime) -> int:
    return 24 * h.weekday() + h.hour


def fitted(start, points, future):
    """Usage at future hours by least squares: a level for each hour of the week, and one growth rate."""
    def table(hours):
        rows = np.zeros((len(hours), 169))
        rows[range(len(hours)), [how(h) for h in hours]] = 1
        rows[:, 168] = [(h - start).total_seconds() / 360_000 for h in hours]
        return rows

    fit = np.linalg.lstsq(table([h for h, _ in points]), np.array([v for _, v in points]), rcond=None)[0]
    return np.maximum(table(future) @ fit, 0)


def test_forecast_is_weekly_shape_plus_growth(spark, tables, span, series):
    got = defaultdict(dict)
    for r in forecast_jobs.forecast_hourly_usage(spark, tables).collect():
        got[(r.account_id, r.product_region, r.product_usagetype)][r.hour] = r.forecast_usage
    assert got.keys() == series.keys()
    future = [span[1] + dt.timedelta(hours=i) for i in range(30 * 24)]
    for key, points in series.items():
        assert sorted(got[key]) == future
        np.testing.assert_allclose([got[key][h] for h in future], fitted(span[0], points, future), rtol=1e-6, atol=1e-5)


def test_backtest_fits_each_week_from_the_hours_before_it(spark, tables, span, series):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in forecast_jobs.backtest_forecast(spark, tables).collect()}
    assert got.keys() == series.keys()
    for key, points in list(series.items())[::7]:
        usage = np.array([v for _, v in points])
        actual, forecast, repeated = [], [], []
        for at in range(28 * 24, len(points) - 167, 168):
            actual.extend(usage[at : at + 168])
            repeated.extend(usage[at - 168 : at])
            forecast.extend(fitted(span[0], points[:at], [h for h, _ in points[at : at + 168]]))
        errors = [np.abs(np.subtract(x, actual)).mean() for x in (forecast, repeated)]
        np.testing.assert_allclose(got[key], [len(actual) / 168, np.mean(actual), *errors], rtol=1e-6, atol=1e-5)


def test_a_repeating_week_is_forecast_without_error(spark):
    start = dt.datetime(2026, 1, 1)
    weeks = [("a", start + dt.timedelta(hours=i), float(i % 168) ** 2) for i in range(7 * 168)]
    filled = spark.createDataFrame(weeks, "series string, hour timestamp_ntz, usage double")
    row = forecast_errors(filled, start, len(weeks), ["series"]).first()
    assert row.origins == 3 and row.repeat_error == 0 and row.forecast_error < 1e-6
    assert forecast_errors(filled, start, 34 * 24, ["series"]).count() == 0


def test_change_points(spark, tables, series):
    got = defaultdict(set)
    for r in forecast_jobs.usage_change_points(spark, tables).collect():
        got[(r.account_id, r.product_region, r.product_usagetype)].add(r.change_day)
    want = {}
    for key, pts in series.items():
        daily = defaultdict(float)
        for h, v in pts:
            daily[h.date()] += v
        days = sorted(daily)
        vals = np.array([daily[d] for d in days])
        scores = {}
        for i in range(7, len(days) - 6):
            before, after = vals[i - 7:i], vals[i:i + 7]
            se = math.sqrt(before.var() / 7 + after.var() / 7)
            if se > 0:
                scores[i] = round(abs(after.mean() - before.mean()) / se, 6)
        points = set()
        for i, z in scores.items():
            near = [scores[j] for j in range(i - 7, i + 8) if j in scores]
            if z > 4 and z == max(near):
                points.add(days[i])
        if points:
            want[key] = points
    assert dict(got) == want


def test_forecast_uses_the_whole_history(spark, tables, span):
    """Usage before and after the other lines counts; lines of other services don't, whatever their year."""
    folder = scratch_path(spark, "test-longer")
    usage = spark.read.parquet(os.path.join(tables, "usage_lines.parquet"))

    def moved(rows, days, ids):
        rows = rows.withColumn("line_item_id", F.col("line_item_id") + ids)
        times = ("delivered_at", "line_item_usage_start_date", "line_item_usage_end_date")
        return rows.withColumns({c: F.col(c) + F.expr(f"interval {days} days") for c in times})

    other = usage.where("product_servicecode != 'KeyValueDB'").limit(1)
    longer = usage.union(moved(usage, 10, 10**12)).union(moved(usage, -60, 10**13)).union(moved(other, 26_700, 10**14))
    longer.write.parquet(os.path.join(folder, "usage_lines.parquet"))
    hours = forecast_jobs.forecast_hourly_usage(spark, folder).agg(F.min("hour"), F.max("hour")).first()
    assert tuple(hours) == (span[1] + dt.timedelta(days=10), span[1] + dt.timedelta(days=40, hours=-1))
    assert history_series(spark, folder).params.start_ts == span[0] - dt.timedelta(days=60)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def filled_hours(spark):
    """Two made-up series over six weeks, one of them without a region, filled up with idle hours."""
    start = dt.datetime(2026, 1, 1)
    rows = [("1", region, "W", start + dt.timedelta(hours=h), 5.0 + h % 7) for region in ("us", None) for h in range(0, 1008, 3)]
    hourly = spark.createDataFrame(rows, "line_item_usage_account_id string, product_region string, product_usagetype string, hour timestamp_ntz, usage double")
    params = PlanParams(start=start.date(), end=start.date() + dt.timedelta(days=42))
    filled = zero_fill(hourly, params, ACCOUNT_SERIES)
    assert filled.groupBy("product_region").agg(F.count("*"), F.sum("usage"), F.count_distinct("hour")).count() == 2
    assert filled.count() == 2016 and filled.where("usage > 0").count() == 672 and filled.distinct().count() == 2016
    return filled, start


def test_level_shifts_shuffle_billed_hours_only(spark):
    filled, _ = filled_hours(spark)
    assert shuffles(forecast.level_shifts(filled, ACCOUNT_SERIES)) == 1


def test_forecast_errors_shuffle_billed_hours_only(spark):
    filled, start = filled_hours(spark)
    assert shuffles(forecast.forecast_errors(filled, start, 1008, ACCOUNT_SERIES)) == 1


def test_account_hours_are_stored_without_their_lines(spark, sf0001):
    stored = span_series(spark, sf0001).hourly.inputFiles()
    assert "line_item_resource_id" not in spark.read.parquet(*stored).columns


def test_future_hours_need_no_shuffle(spark):
    filled, start = filled_hours(spark)
    future = forecast.forecast_hours(filled, start, start + dt.timedelta(days=42), 720, ACCOUNT_SERIES)
    assert shuffles(future) == 1 and future.count() == 1440


def test_forecast_hours_are_ranked_within_their_series(spark, sf0001):
    sized = forecast_jobs.forecast_based_recommendation(spark, sf0001)
    assert "Window" not in sized._jdf.queryExecution().executedPlan().toString()


def test_long_histories_are_dealt_over_more_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1000)
    plan = history_series(spark, sf0001).filled._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and plan.count("Exchange") == 1
