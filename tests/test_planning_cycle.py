"""The planning cycle over stored tables, offers with history, and what sizing reads of the tables (sf0.001)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from capacity_planner.operators import sizing
from capacity_planner.params import STANDARD_PLAN
from capacity_planner.plans import inputs, planning_cycle, sizing_jobs
from capacity_planner.plans.planning_cycle import PlanningTables, run_planning_cycle
from capacity_planner.plans.report_jobs import curate, write_current_table
from capacity_planner.schemas import OFFER_COLUMNS, RAW_PRICE_COLUMNS
from capacity_planner.sources.offers_table import current_offers, load_edition
from capacity_planner.sources.price_list import write_price_list_csv
from capacity_planner.sources.tables import materialize, read_table, scratch_path, write_version
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def norm(df):
    def value(v):
        return round(v, 6) if isinstance(v, float) else tuple(v) if isinstance(v, list) else str(v) if isinstance(v, dict) else v

    return Counter(tuple(map(value, r)) for r in df.collect())


def test_a_cycle_gives_the_same_advice_again_and_after_late_deliveries(spark):
    tables = data_dir("sf0.01")
    price_files = scratch_path(spark, "price-list")
    broken = inputs.rate_rows(spark, tables).limit(1).withColumn("priceperunit", F.lit("free"))  # made up for the test
    raw = inputs.raw_rates(spark, tables).select(*RAW_PRICE_COLUMNS).union(broken.select(*RAW_PRICE_COLUMNS))
    write_price_list_csv(raw.coalesce(1), price_files)
    regions, usage = inputs.regions(spark, tables), inputs.usage_lines(spark, tables)
    requests = read_table(spark, tables, "plan_requests")
    stored = PlanningTables.under(scratch_path(spark, "cycle"))
    early = usage.where(F.col("delivered_at") < F.lit(dt.datetime(2026, 2, 1)).cast("timestamp_ntz"))
    first = norm(run_planning_cycle(spark, price_files, regions, early, requests, stored))
    second = norm(run_planning_cycle(spark, price_files, regions, usage, requests, stored))
    assert first != second
    assert norm(planning_cycle.size_requests(spark, requests, stored)) == second
    assert spark.read.parquet(stored.rejected_requests).where("reason = 'empty_window' or reason = 'unknown_account'").count()
    assert spark.read.parquet(stored.rejected_rates).where("reason = 'bad_price' and priceperunit = 'free'").count() == 2  # a version for each cycle

    names = ["request_id", "UsageRegion", "UsageType", "Sku", "LeaseTerm", "PurchaseOption", "BreakevenPercentage",
             "PercentSavings", "TotalUsage", "ReservedCapacityUnitsOf100"]
    assert second == norm(sizing_jobs.recommend_all_requests(spark, tables).select(*names))


def test_sizing_from_stored_tables_reads_only_the_windows_months(spark, tables):
    lines, offers = scratch_path(spark, "lines"), scratch_path(spark, "offers")
    write_current_table(curate(None, inputs.usage_lines(spark, tables)), lines)
    inputs.offers(spark, tables).write.parquet(offers)
    plan = STANDARD_PLAN
    found = sizing_jobs.size_reservations(spark, lines, offers, "2026-01-01", "2026-01-31", plan.account_id)
    raw = sizing_jobs.size_from_report(
        spark, inputs.usage_lines(spark, tables), offers, plan.start, plan.end, plan.account_id
    )
    assert norm(found) == norm(raw) and found.count()
    text = found._jdf.queryExecution().executedPlan().toString()
    assert "usage_month" in text and "2026-01-01" in text
    assert "BroadcastHashJoin [sku" in text and "hashpartitioning(sku" not in text
    with pytest.raises(ValueError):
        sizing_jobs.size_reservations(spark, lines, offers, "2026-01-31", "2026-01-01", plan.account_id)


def test_offers_are_broadcast_only_within_the_bounds(spark, tables, monkeypatch):
    offers = materialize(inputs.offers(spark, tables), "offers")
    series = offers.select("sku").distinct().limit(3).union(spark.createDataFrame([(None,), ("none",)], "sku string"))
    series = materialize(series, "series")

    def plan(used):
        return sizing.series_offers(series, used, ["sku"])._jdf.queryExecution().optimizedPlan().toString()

    used = sizing.offers_in_use(series, offers)
    assert "strategy=broadcast" in plan(used)
    joined = norm(sizing.series_offers(series, used, ["sku"]))
    monkeypatch.setattr(sizing, "MOST_OFFERS", 1)
    assert "strategy=broadcast" not in plan(sizing.offers_in_use(series, offers))
    monkeypatch.setattr(sizing, "MOST_SKUS", 1)
    every = sizing.offers_in_use(series, offers)
    assert every.count() == offers.count() and norm(sizing.series_offers(series, every, ["sku"])) == joined
    assert sizing.offers_in_use(series.where("false"), offers).count() == 0


def test_editions_keep_replaced_and_withdrawn_offers(spark, tables):
    path = scratch_path(spark, "history")
    offers = materialize(inputs.offers(spark, tables).dropDuplicates(["sku", "leaseterm", "purchaseoption"]), "offers")
    sku, other = (r.sku for r in offers.select("sku").distinct().orderBy("sku").limit(2).collect())
    load_edition(offers, path)
    changed = offers.where(F.col("sku") != other).withColumn("upfrontfee", F.when(F.col("sku") == sku, -1.0).otherwise(F.col("upfrontfee")))
    history = load_edition(changed.union(changed), path)
    mine, gone = (offers.where(F.col("sku") == s).count() for s in (sku, other))
    counts = Counter((r.since, r.until) for r in history.collect())
    assert counts == {(1, None): offers.count() - mine - gone, (1, 2): mine + gone, (2, None): mine}
    assert norm(load_edition(changed, path)) == norm(history)
    assert norm(current_offers(spark, path)) == norm(changed)
    back = load_edition(offers, path)  # the third load brings the first edition's offers back
    assert back.where("until is null").count() == offers.count() and back.where(F.col("sku") == other).count() == 2 * gone
    assert back.columns == [*OFFER_COLUMNS, "since", "until"]


def test_unfinished_versions_are_passed_over(spark, tables):
    path = scratch_path(spark, "versions")
    write_version(spark.range(3), path)
    # made up for the test: a later version whose write was stopped before its end
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/version=v9")
    from capacity_planner.sources.tables import newest_version

    assert spark.read.parquet(newest_version(spark, path)).count() == 3


def test_dense_levels_of_a_huge_hour_are_made_in_ranges(spark, monkeypatch):
    monkeypatch.setattr(sizing, "LEVELS_PER_RANGE", 7)
    values = {"a": [0.0, 2.5, 2.0, 100.9, 100.0], "b": [-3.2, -1.0], "c": [5.0], None: [1.0, 0.5]}
    rows = [(k, v) for k, own in values.items() for v in own]
    found = sizing.dense_level_curve(spark.createDataFrame(rows, "k string, usage double"), ["k"]).collect()
    want = Counter()
    for k, own in values.items():
        for level in range(int(min(own) // 1), int(max(own) // 1) + 1):
            want[k, level, sum(u >= level for u in own)] += 1
    assert Counter(map(tuple, found)) == want


def test_requests_meet_days_rather_than_hours(spark, monkeypatch):
    tables, stored = data_dir("sf0.01"), {}

    def kept(df, purpose):
        stored[purpose] = materialize(df, purpose)
        return stored[purpose]

    monkeypatch.setattr(planning_cycle, "materialize", kept)
    under = PlanningTables.under(scratch_path(spark, "cycle"))
    write_current_table(curate(None, inputs.usage_lines(spark, tables)), under.lines)
    load_edition(inputs.offers(spark, tables), under.offers)
    planning_cycle.size_requests(spark, read_table(spark, tables, "plan_requests"), under)
    days = stored["request-days"]
    assert 0 < days.count() < days.agg(F.sum("busy_hours")).first()[0]
