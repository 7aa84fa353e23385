"""Backtests, charge-back and replays on small made-up series, and results that must not go stale."""

from __future__ import annotations

import datetime as dt

import pytest

from capacity_planner.operators.pricing import format_price_list
from capacity_planner.plans import inputs, sizing_jobs
from capacity_planner.sources.regions import region_table
from capacity_planner.sources.tables import newest_version, scratch_path, write_version
from tests.builders import hours, line, offer_rates, rates_df

JANUARY, FEBRUARY = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
OTHER = "222222222222"


@pytest.fixture(scope="module")
def offers(spark):
    rates = rates_df(spark, offer_rates("SKU1", "USW2-WriteCapacityUnit-Hrs", terms=(("1yr", "1.50", "0.000125"),)))
    return format_price_list(rates, region_table(spark)).cache()


def prices(offers):
    """On-demand rate and hourly reserved cost of one unit."""
    offer = offers.first()
    return offer.ondemandhourlycost, offer.reservedinstancecost / 8760


def steady(first_id, start, n, amount, **kw):
    return [line(first_id + i, hour, amount, **kw) for i, hour in enumerate(hours(start, n))]


def test_stored_current_table_gives_the_same_advice(spark, sf0001):
    def rows(df):
        return sorted(map(str, df.drop("UsagePerHour", "TotalUsage", "AverageUsagePerHour").collect()))

    got = sizing_jobs.recommend_from_current_table(spark, sf0001)
    assert rows(got) == rows(sizing_jobs.recommend_capacity(spark, sf0001)) != []


def test_repeated_requests_are_sized(spark, sf0001):
    checked = sizing_jobs.validate_requests(inputs.read_table(spark, sf0001, "plan_requests"), inputs.usage_lines(spark, sf0001))
    usable = checked.where("valid or reason = 'repeat'").count()
    assert sizing_jobs.request_windows(spark, sf0001).count() == usable


def test_an_empty_version_replaces_the_result_before(spark):
    path = scratch_path(spark, "versions")
    assert newest_version(spark, path) is None
    for rows in (3, 0):
        write_version(spark.range(rows), path)
        assert spark.read.parquet(newest_version(spark, path)).count() == rows
