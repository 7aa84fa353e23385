"""Plan shape of the sizing jobs, and independence from session settings (sf0.01)."""

from __future__ import annotations

from collections import Counter

import pytest

from capacity_planner.plans import sizing_jobs, usage_jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_capacity_filters_reach_the_scan(tables, spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = usage_jobs.capacity_line_items(spark, tables)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "PushedFilters" in line]
    pushed = " ".join(scans)
    assert "EqualTo(line_item_usage_account_id,704215586031)" in pushed
    assert "EqualTo(pricing_term,OnDemand)" in pushed
    assert "GreaterThanOrEqual(line_item_usage_start_date" in pushed
    # The version check reads only ids and delivery times.
    assert any("ReadSchema: struct<line_item_id:bigint,delivered_at:timestamp_ntz>" in line for line in plan.splitlines())


@pytest.mark.parametrize("job", [sizing_jobs.recommend_capacity, sizing_jobs.recommend_all_accounts])
def test_sizing_runs_in_the_jvm_without_single_partition_steps(tables, spark, job):
    plan = executed_plan(job(spark, tables))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _rows(df):
    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, list):
            return tuple(v)
        if isinstance(v, dict):
            return tuple(sorted(v.items()))
        return v

    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_results_do_not_depend_on_time_zone_or_ansi_mode(tables, spark):
    before = _rows(sizing_jobs.recommend_capacity(spark, tables))
    zone = spark.conf.get("spark.sql.session.timeZone")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        after = _rows(sizing_jobs.recommend_capacity(spark, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    assert before == after
