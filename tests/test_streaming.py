"""Streams and incremental ingest: restarts neither lose nor double line items (sf0.001 tables)."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from capacity_planner.functions.columns import ntz_literal
from capacity_planner.params import STANDARD_PLAN
from capacity_planner.plans import ingest_jobs, inputs, report_jobs
from capacity_planner.schemas import USAGE_LINE_COLUMNS
from capacity_planner.sources.tables import new_version, scratch_path
from capacity_planner.streaming import jobs
from capacity_planner.streaming.ingest import DeliveryIngest
from tests.builders import line, lines_df
from tests.compare import duck, same_rows, spark_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def usage(spark, tables):
    return spark.read.parquet(os.path.join(tables, "usage_lines.parquet")).select(*USAGE_LINE_COLUMNS)


def land(spark, usage, landing, lo, hi):
    """Write the deliveries with lo <= delivered_at < hi as one more file in ``landing``."""
    part = usage.where((F.col("delivered_at") >= ntz_literal(lo)) & (F.col("delivered_at") < ntz_literal(hi)))
    part.coalesce(1).write.parquet(os.path.join(landing, f"delivery-{lo:%Y%m%d%H}"))


def norm(rows):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


BOUNDS = [dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 20), dt.datetime(2026, 2, 20), dt.datetime(2026, 3, 15),
          dt.datetime(2030, 1, 1)]


def test_hourly_stream_restarts_from_its_checkpoint(spark, usage, tables):
    landing = scratch_path(spark, "landing")
    state = scratch_path(spark, "state")
    glob = os.path.join(landing, "*", "*.parquet")
    for lo, hi in zip(BOUNDS[:2], BOUNDS[1:3]):
        land(spark, usage, landing, lo, hi)
    jobs.stream_hourly_usage(spark, glob, state)
    for lo, hi in zip(BOUNDS[2:], BOUNDS[3:]):
        land(spark, usage, landing, lo, hi)
    result = jobs.stream_hourly_usage(spark, glob, state)
    con = duck(tables)
    from capacity_planner.plans.usage_jobs import ALL_CAPACITY_SQL

    want = con.sql(
        "WITH " + ALL_CAPACITY_SQL + " SELECT line_item_usage_account_id AS account_id, product_region, product_usagetype,"
        " hour, coalesce(sum(line_item_usage_amount), 0.0) AS usage, count(*) AS lines FROM all_capacity GROUP BY ALL"
    ).fetchall()
    ok, why = same_rows(spark_rows(result), want)
    assert ok, why


def test_late_cutoff_stream(spark, usage, tables):
    landing = scratch_path(spark, "landing")
    for lo, hi in zip(BOUNDS, BOUNDS[1:]):
        land(spark, usage, landing, lo, hi)
    result = jobs.stream_hourly_usage_late_cutoff(spark, os.path.join(landing, "*", "*.parquet"), scratch_path(spark, "state"))
    con = duck(tables)
    want = con.sql(r"""
        WITH v AS (
            SELECT *, date_trunc('hour', line_item_usage_start_date) AS hour,
                   delivered_at <= date_trunc('hour', line_item_usage_start_date) + INTERVAL 72 HOUR AS on_time
            FROM usage_lines
        ),
        cap AS (SELECT * FROM v WHERE pricing_term = 'OnDemand' AND product_servicecode = 'KeyValueDB'
                AND regexp_matches(product_usagetype, '\b(ReadCapacityUnit-Hrs|WriteCapacityUnit-Hrs)')),
        kept AS (
            SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY delivered_at DESC) rn
                           FROM v WHERE on_time) WHERE rn = 1
        ),
        ids_on_time AS (SELECT DISTINCT line_item_id FROM v WHERE on_time),
        latest AS (
            SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY delivered_at DESC) rn FROM v)
            WHERE rn = 1
        ),
        capkept AS (SELECT * FROM kept WHERE pricing_term = 'OnDemand' AND product_servicecode = 'KeyValueDB'
                    AND regexp_matches(product_usagetype, '\b(ReadCapacityUnit-Hrs|WriteCapacityUnit-Hrs)')),
        dropped AS (SELECT * FROM latest WHERE line_item_id NOT IN (SELECT line_item_id FROM ids_on_time)
                    AND pricing_term = 'OnDemand' AND product_servicecode = 'KeyValueDB'
                    AND regexp_matches(product_usagetype, '\b(ReadCapacityUnit-Hrs|WriteCapacityUnit-Hrs)')),
        u AS (SELECT line_item_usage_account_id a, product_region r, product_usagetype t, hour h,
                     coalesce(sum(line_item_usage_amount), 0.0) usage FROM capkept GROUP BY ALL),
        d AS (SELECT line_item_usage_account_id a, product_region r, product_usagetype t, hour h, count(*) dropped
              FROM dropped GROUP BY ALL),
        k AS (SELECT a, r, t, h FROM u UNION SELECT a, r, t, h FROM d)
        SELECT k.a, k.r, k.t, k.h, coalesce(u.usage, 0.0), coalesce(d.dropped, 0)
        FROM k LEFT JOIN u ON u.a = k.a AND u.r IS NOT DISTINCT FROM k.r AND u.t IS NOT DISTINCT FROM k.t AND u.h = k.h
               LEFT JOIN d ON d.a = k.a AND d.r IS NOT DISTINCT FROM k.r AND d.t IS NOT DISTINCT FROM k.t AND d.h = k.h
    """).fetchall()
    ok, why = same_rows(spark_rows(result), want)
    assert ok, why


def test_ingest_survives_a_stop_inside_a_batch(spark, usage, tables):
    state = scratch_path(spark, "ingest")
    assert DeliveryIngest(spark, state).run(usage, rows_per_batch=600, max_batches=2) == 2
    # A run that dies before all files of its batch are in place leaves a folder without Spark's mark.
    ingest = DeliveryIngest(spark, state)
    pending = usage.where(F.col("delivered_at") > ntz_literal(ingest.applied_through()))
    pending.limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        os.path.join(ingest.path, f"version={new_version()}")
    )
    while DeliveryIngest(spark, state).run(usage, rows_per_batch=600, max_batches=3) > 0:
        pass
    current = DeliveryIngest(spark, state).current()
    curated = report_jobs.curate(None, usage)
    assert norm(current.collect()) == norm(curated.select(*current.columns).collect())


def test_ingest_batches_hold_whole_deliveries_within_the_row_limit(spark, usage, tables):
    state = scratch_path(spark, "ingest")
    ingest = DeliveryIngest(spark, state)
    assert ingest.run(usage, rows_per_batch=600, max_batches=2) == 2
    sizes = {r["delivered_at"]: r["count"] for r in usage.groupBy("delivered_at").count().collect()}
    through = ingest.applied_through()
    assert ingest.committed_lines().count() == sum(n for at, n in sizes.items() if at <= through) <= 1200
    # a limit below any delivery's size still makes progress, one delivery at a time
    assert ingest.run(usage, rows_per_batch=0, max_batches=1) == 1
    assert ingest.applied_through() == min(at for at in sizes if at > through)


def test_ingest_batches_cover_a_bounded_time(spark, usage, tables):
    ingest = DeliveryIngest(spark, scratch_path(spark, "ingest"))
    assert ingest.run(usage, rows_per_batch=10**9, max_batches=2) == 2
    first, last = usage.agg(F.min("delivered_at"), F.max("delivered_at")).first()
    through = ingest.applied_through()
    assert first + dt.timedelta(days=14) <= through < min(last, first + dt.timedelta(days=35))


def test_ingest_job_gives_the_same_lines_for_any_batch_size(spark, usage, tables):
    one, many = (ingest_jobs.resume_usage_ingest(spark, tables, rows) for rows in (10_000, 900))
    assert one.count() > 0 and norm(one.collect()) == norm(many.collect())


def test_a_restatement_after_a_restart_moves_its_amount(spark):
    """Made-up lines: one is restated into another hour, one arrives again, one turns into another service's."""
    start = dt.datetime(2026, 1, 1)
    landing, state = scratch_path(spark, "landing"), scratch_path(spark, "state")
    later = start + dt.timedelta(days=1)
    deliveries = [
        [line(1, start, 5.0), line(2, start, 7.0), line(3, start, None, region=None), line(4, start, 2.0)],
        [line(1, start + dt.timedelta(hours=3), 6.0, delivered=later), line(2, start, 7.0), line(4, start, 2.0, service="Other", delivered=later)],
        [line(1, start, 5.0)],
    ]
    for i, rows in enumerate(deliveries):
        lines_df(spark, rows).coalesce(1).write.parquet(os.path.join(landing, f"delivery-{i}"))
        found = jobs.stream_hourly_usage(spark, os.path.join(landing, "*", "*.parquet"), state)
    got = {(r.product_region, r.hour): (r.usage, r.lines) for r in found.collect()}
    assert got == {
        ("us-west-2", start): (7.0, 1), (None, start): (0.0, 1), ("us-west-2", start + dt.timedelta(hours=3)): (6.0, 1),
    }


def test_hourly_stream_keeps_one_state_row_per_line_item(spark):
    """Made-up lines in two deliveries: only the line items are remembered, not every change to an hour."""
    start = dt.datetime(2026, 1, 1)
    landing, state = scratch_path(spark, "landing"), scratch_path(spark, "state")
    for i in range(2):
        rows = [line(n, start, 1.0 + i, delivered=start + dt.timedelta(days=i)) for n in range(20)]
        lines_df(spark, rows).coalesce(1).write.parquet(os.path.join(landing, f"delivery-{i}"))
    found = jobs.stream_hourly_usage(spark, os.path.join(landing, "*", "*.parquet"), state).collect()
    assert [(r.usage, r.lines) for r in found] == [(40.0, 20)]
    stores = [os.path.join(state, x) for x in os.listdir(state) if os.path.isdir(os.path.join(state, x, "state"))]
    assert sum(spark.read.format("statestore").load(x).count() for x in stores) == 20


def test_recommendation_stream_remembers_only_versions_of_other_lines(spark, tables):
    """Made-up lines of the sized account and of another one."""
    start = dt.datetime(2026, 1, 1)
    landing, state = scratch_path(spark, "landing"), scratch_path(spark, "state")
    rows = [line(1, start, 5.0, account=STANDARD_PLAN.account_id, resource="own"), line(2, start, 7.0, resource="foreign")]
    lines_df(spark, rows).coalesce(1).write.parquet(os.path.join(landing, "delivery-0"))
    jobs.stream_recommendation_refresh(spark, os.path.join(landing, "*", "*.parquet"), state, inputs.offers(spark, tables))
    known = str(spark.read.format("statestore").load(os.path.join(state, "checkpoint")).collect())
    assert "own" in known and "foreign" not in known
    assert known.count("rest=None") == 1


def test_hourly_stream_remembers_only_ranks_of_other_lines(spark):
    """Made-up lines: one of capacity, one of another service."""
    start = dt.datetime(2026, 1, 1)
    landing, state = scratch_path(spark, "landing"), scratch_path(spark, "state")
    rows = [line(1, start, 5.0), line(2, start, 7.0, service="Other", region="foreign")]
    lines_df(spark, rows).coalesce(1).write.parquet(os.path.join(landing, "delivery-0"))
    found = jobs.stream_hourly_usage(spark, os.path.join(landing, "*", "*.parquet"), state).collect()
    known = str(spark.read.format("statestore").load(os.path.join(state, "checkpoint")).collect())
    assert [r.usage for r in found] == [5.0] and "us-west-2" in known and "foreign" not in known


def test_stream_state_lies_on_disk_and_the_session_keeps_its_settings(spark):
    """Made-up lines in one delivery."""
    start = dt.datetime(2026, 1, 1)
    landing, state = scratch_path(spark, "landing"), scratch_path(spark, "state")
    lines_df(spark, [line(n, start, 1.0) for n in range(3)]).coalesce(1).write.parquet(os.path.join(landing, "delivery-0"))
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    jobs.stream_hourly_usage(spark, os.path.join(landing, "*", "*.parquet"), state)
    progress = spark.read.text(os.path.join(state, "checkpoint", "offsets")).collect()
    assert any("RocksDBStateStoreProvider" in r.value for r in progress)
    assert spark.conf.get(provider) == before


def test_current_lines_stream_merges_restatements_without_state(spark):
    """Made-up lines: one is restated, one arrives again in a later delivery."""
    start = dt.datetime(2026, 1, 1)
    landing, state = scratch_path(spark, "landing"), scratch_path(spark, "state")
    deliveries = [
        [line(1, start, 5.0), line(1, start, 5.0), line(2, start, 7.0)],
        [line(1, start, 6.0, delivered=start + dt.timedelta(days=1)), line(2, start, 7.0)],
        [line(1, start, 5.0)],
    ]
    for i, rows in enumerate(deliveries):
        lines_df(spark, rows).coalesce(1).write.parquet(os.path.join(landing, f"delivery-{i}"))
        found = jobs.stream_current_line_items(spark, os.path.join(landing, "*", "*.parquet"), state)
    assert sorted((r.line_item_id, r.line_item_usage_amount) for r in found.collect()) == [(1, 6.0), (2, 7.0)]
    assert not os.path.exists(os.path.join(state, "checkpoint", "state"))


def test_checked_lines_are_stored_once(spark):
    """Made-up lines, one of them without an amount."""
    start = dt.datetime(2026, 1, 1)
    path = scratch_path(spark, "checked")
    lines = lines_df(spark, [line(1, start, 5.0, resource="table"), line(2, start, None, resource="table")])
    stored = report_jobs.publish_checked_lines(lines, path)
    assert sorted((r.line_item_id, r.clean, r.reason) for r in stored.collect()) == [(1, True, None), (2, False, "null_amount")]
    assert set(lines.columns) <= set(stored.columns)
