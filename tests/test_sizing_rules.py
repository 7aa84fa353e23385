"""The sizing rule on hand-sized series, and recommendation edge cases (usage made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from capacity_planner.operators.sizing import AS_WRITTEN, DOCUMENTED, breakeven_levels, load_duration_curve, rank_hours
from capacity_planner.params import PlanParams
from capacity_planner.plans.sizing_jobs import recommend_for_account
from capacity_planner.operators import pricing, sizing
from capacity_planner.sources.regions import region_table
from tests.builders import ACCOUNT, hours, line, lines_df, offer_rates, rates_df

T0 = dt.datetime(2024, 1, 1)
WORKED = [500.0, 600.0, 900.0, 900.0, 300.0, 900.0]


def filled_df(spark, values):
    rows = [("r", "t", h, v) for h, v in zip(hours(T0, len(values)), values)]
    return spark.createDataFrame(rows, "product_region string, product_usagetype string, hour timestamp_ntz, usage double")


def blocks_for(spark, values, breakevens, rule=DOCUMENTED):
    filled = filled_df(spark, values)
    peak = max(values)
    joined = spark.createDataFrame(
        [("r", "t", len(values), 100, peak, b) for b in breakevens],
        "product_region string, product_usagetype string, n_hours int, block_size int, peak_usage double, "
        "o_breakevenpercentage double",
    )
    sized = breakeven_levels(joined, rank_hours(filled), rule=rule).collect()
    return {r.o_breakevenpercentage: r.blocks for r in sized}


def test_worked_example_curve(spark):
    curve = {r.level: r.hours_at_or_above for r in load_duration_curve(filled_df(spark, WORKED)).collect()}
    assert curve == {300.0: 6, 500.0: 5, 600.0: 4, 900.0: 3}


def test_worked_example_blocks(spark):
    got = blocks_for(spark, WORKED, [0.25, 0.5, 0.6, 0.75, 1.0, 1.1, None])
    assert got == {0.25: 9, 0.5: 9, 0.6: 6, 0.75: 5, 1.0: 3, 1.1: 0, None: 0}


def test_worked_example_with_extra_idle_hour(spark):
    got = blocks_for(spark, WORKED + [0.0], [0.25, 0.5, 0.6, 0.75, 1.0, 1.1])
    assert got == {0.25: 9, 0.5: 6, 0.6: 5, 0.75: 3, 1.0: 0, 1.1: 0}


def test_worked_example_as_written_recommends_peak(spark):
    got = blocks_for(spark, WORKED + [0.0], [0.25, 0.5, 0.6, 0.75, 1.0, 1.1, None], rule=AS_WRITTEN)
    assert got == {0.25: 9, 0.5: 9, 0.6: 9, 0.75: 9, 1.0: 9, 1.1: 0, None: 0}


def test_blocks_never_rise_with_breakeven(spark):
    values = [float((i * 37) % 250) for i in range(48)]
    grid = [k / 20 for k in range(1, 21)]
    got = blocks_for(spark, values, grid)
    seq = [got[b] for b in grid]
    assert seq == sorted(seq, reverse=True)


def test_constant_fractional_usage_rounds_down_once(spark):
    assert blocks_for(spark, [199.6] * 10, [0.5]) == {0.5: 1}


@pytest.fixture(scope="module")
def offers(spark):
    rows = offer_rates("SKU1", "USW2-WriteCapacityUnit-Hrs", terms=(("1yr", "1.50", "0.000125"),))
    return pricing.format_price_list(rates_df(spark, rows), region_table(spark))


def recommend(spark, rows, offers, start=dt.date(2024, 1, 1), end=dt.date(2024, 1, 2)):
    params = PlanParams(start=start, end=end, account_id=ACCOUNT, block_size=100)
    return recommend_for_account(lines_df(spark, rows), offers, params).collect()


def test_resources_in_one_hour_add_up_and_null_ids_are_left_out(spark, offers):
    rows = [line(1, T0, 300.0, resource="table/a"), line(2, T0, 400.0, resource="table/b"),
            line(3, T0 + dt.timedelta(hours=1), 50.0, resource=None)]
    (rec,) = recommend(spark, rows, offers)
    assert rec.UsagePerHour[T0] == 700.0
    assert rec.TotalUsage == 750.0
    assert rec.ResourceIds == ["table/a", "table/b"]
    assert len(rec.UsagePerHour) == 24
    assert rec.AverageUsagePerHour == 750.0 / 24


def test_window_is_half_open(spark, offers):
    rows = [line(1, T0, 10.0), line(2, dt.datetime(2024, 1, 2), 99.0)]
    (rec,) = recommend(spark, rows, offers)
    assert rec.TotalUsage == 10.0


def test_only_provisioned_on_demand_capacity_counts(spark, offers):
    rows = [
        line(1, T0, 10.0),
        line(2, T0, 20.0, usagetype="USW2-ReplWriteCapacityUnit-Hrs"),
        line(3, T0, 40.0, term="Reserved"),
        line(4, T0, 80.0, service="OtherService"),
        line(5, T0, 160.0, account="222222222222"),
    ]
    (rec,) = recommend(spark, rows, offers)
    assert rec.TotalUsage == 10.0


def test_restatements_and_repeats(spark, offers):
    first = T0 + dt.timedelta(hours=5)
    later = T0 + dt.timedelta(hours=30)
    rows = [line(1, T0, 100.0, delivered=first), line(1, T0, 250.0, delivered=later),
            line(1, T0, 250.0, delivered=later), line(2, T0, 5.0)]
    (rec,) = recommend(spark, rows, offers)
    assert rec.TotalUsage == 255.0


def test_series_without_offer_keeps_one_row(spark, offers):
    rows = [line(1, T0, 10.0, sku="NOPE")]
    (rec,) = recommend(spark, rows, offers)
    assert rec.LeaseTerm is None and rec.OnDemand is None
    assert rec.ReservedCapacityUnitsOf100 == 0


def test_offers_loaded_twice_give_each_row_twice(spark, offers):
    rows = [line(i + 1, T0 + dt.timedelta(hours=i), 500.0) for i in range(24)]
    once = recommend(spark, rows, offers)
    twice = recommend(spark, rows, offers.unionByName(offers))
    assert len(twice) == 2 * len(once)
    assert {r.ReservedCapacityUnitsOf100 for r in twice} == {r.ReservedCapacityUnitsOf100 for r in once} == {5}


def test_no_usage_in_scope_gives_no_rows_with_full_schema(spark, offers):
    params = PlanParams(start=dt.date(2024, 1, 1), end=dt.date(2024, 1, 2), account_id=ACCOUNT)
    df = recommend_for_account(lines_df(spark, [line(1, T0, 1.0, account="999999999999")]), offers, params)
    assert df.count() == 0
    assert len(df.columns) == 22


def test_plan_params_are_validated_before_reading():
    with pytest.raises(ValueError):
        PlanParams(start="2024-01-02", end="2024-01-01", account_id=ACCOUNT)
    with pytest.raises(ValueError):
        PlanParams(start="2024-01-01", end="2024-01-02", account_id=ACCOUNT, block_size=0)
    with pytest.raises(ValueError):
        PlanParams(start="2024-01-01", end="2024-01-02", account_id="12ab")


def test_hour_truncation_keeps_sub_hour_items_in_their_hour(spark, offers):
    rows = [line(1, T0 + dt.timedelta(minutes=0), 30.0), line(2, T0 + dt.timedelta(minutes=37), 12.0)]
    (rec,) = recommend(spark, rows, offers)
    assert rec.UsagePerHour[T0] == 42.0


def test_profiles_from_days_equal_those_from_hours(spark):
    """Made-up usage over three days; a join with many windows repeats one row per day."""
    start = dt.datetime(2026, 1, 1)
    rows = [("us", "W", start + dt.timedelta(hours=h), float(h), "S", start) for h in range(0, 60, 2)]
    hourly = spark.createDataFrame(
        rows, "product_region string, product_usagetype string, hour timestamp_ntz, usage double, sku string, latest timestamp_ntz"
    )
    days = sizing.hours_by_day(hourly, sizing.SERIES)
    assert days.count() == 3
    params = PlanParams(start=start.date(), end=start.date() + dt.timedelta(days=3))
    found = [sizing.series_profiles(table, params=params).collect() for table in (hourly, days.drop("__day"))]
    assert found[0] == found[1] and found[0][0].total_usage == sum(range(0, 60, 2))
