"""Further jobs checked against DuckDB or Python over the sf0.01 tables, and table round trips."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter

import pytest

from capacity_planner.plans import pricing_jobs, report_jobs, sizing_jobs, usage_jobs
from tests.compare import duck, same_rows, spark_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


def test_rate_rows_numbered_by_position(spark, tables, con):
    path = os.path.join(tables, "rate_card.parquet")
    want = con.sql(
        f"""
        SELECT file_row_number + 1 AS row_number, sku, ratecode,
               CASE WHEN coalesce(termtype, '') NOT IN ('OnDemand', 'Reserved') THEN 'header'
                    WHEN TRY_CAST(coalesce(priceperunit, '') AS DOUBLE) IS NULL THEN 'bad_price'
                    WHEN TRY_CAST(priceperunit AS DOUBLE) < 0 THEN 'negative_price'
                    WHEN termtype = 'Reserved' AND NOT regexp_full_match(coalesce(leasecontractlength, ''), '[0-9]+yr')
                         THEN 'bad_lease'
                    WHEN coalesce(usagetype, '') = '' THEN 'no_usagetype' END AS reason
        FROM read_parquet('{path}', file_row_number = true)
        """
    ).fetchall()
    want = [r for r in want if r[3] is not None]
    ok, why = same_rows(spark_rows(pricing_jobs.validate_rate_card(spark, tables)), want)
    assert ok, why


def canonical(tag):
    if tag is None:
        return "untagged"
    text = unicodedata.normalize("NFC", unicodedata.normalize("NFC", tag).strip().casefold())
    return text or "untagged"


def test_cost_by_team_tag(spark, tables, con):
    sql = "WITH " + report_jobs.CURRENT_LINES_SQL + (
        " SELECT resource_tags_user_team, line_item_unblended_cost, line_item_resource_id FROM current_lines")
    cost, lines, resources = Counter(), Counter(), {}
    for tag, c, rid in con.sql(sql).fetchall():
        team = canonical(tag)
        cost[team] += c
        lines[team] += 1
        resources.setdefault(team, set())
        if rid is not None:
            resources[team].add(rid)
    got = {r.team: r for r in report_jobs.cost_by_team_tag(spark, tables).collect()}
    assert set(got) == set(cost)
    for team, row in got.items():
        assert math.isclose(row.cost, cost[team], rel_tol=1e-9, abs_tol=1e-9)
        assert row.lines == lines[team]
        assert row.resources == len(resources[team])


def test_best_offer_and_term_comparison(spark, tables, con):
    offers = con.sql("WITH " + pricing_jobs.OFFERS_SQL + " SELECT * FROM offers").fetchall()
    cols = con.sql("WITH " + pricing_jobs.OFFERS_SQL + " SELECT * FROM offers").columns
    offers = [dict(zip(cols, r)) for r in offers]
    groups = {}
    for o in offers:
        if o["percentsavings"] is not None:
            groups.setdefault((o["usagetype"], o["region"], o["leaseterm"]), []).append(o)
    best = {r[:3]: r for r in spark_rows(pricing_jobs.best_offer_per_usage_type(spark, tables))}
    assert set(best) == set(groups)
    for key, members in groups.items():
        top = min(members, key=lambda o: (-o["percentsavings"], o["reservedinstancecost"], o["sku"], o["key"]))
        row = best[key]
        assert row[3] == top["sku"] and row[8] == len(members)
    pairs = {}
    for o in offers:
        if o["leaseterm"] in (1, 3):
            pairs.setdefault((o["sku"], o["usagetype"], o["purchaseoption"]), {}).setdefault(o["leaseterm"], []).append(o)
    got = {r[:3]: r for r in spark_rows(pricing_jobs.term_comparison(spark, tables))}
    want_keys = {k for k, v in pairs.items() if 1 in v and 3 in v}
    assert set(got) == want_keys
    for key in want_keys:
        s1 = max((o["percentsavings"] for o in pairs[key][1] if o["percentsavings"] is not None), default=None)
        s3 = max((o["percentsavings"] for o in pairs[key][3] if o["percentsavings"] is not None), default=None)
        row = got[key]
        assert row[5] == s1 and row[6] == s3
        assert row[7] == (None if s1 is None or s3 is None else (3 if s3 > s1 else 1))


def test_unpriced_usage_series(spark, tables, con):
    sql = "WITH " + usage_jobs.ALL_CAPACITY_SQL + ", " + pricing_jobs.OFFERS_SQL + """,
    series AS (
        SELECT line_item_usage_account_id AS account_id, product_region, product_usagetype,
               max(product_sku) AS sku, sum(line_item_usage_amount) AS total_usage
        FROM all_capacity
        WHERE line_item_usage_start_date >= TIMESTAMP '2026-01-01' AND line_item_usage_start_date < TIMESTAMP '2026-01-31'
        GROUP BY ALL
    )
    SELECT account_id, product_region, product_usagetype, sku,
           CASE WHEN sku IS NULL THEN 'no_sku'
                WHEN sku NOT IN (SELECT sku FROM rate_card) THEN 'unknown_sku'
                ELSE 'no_paid_on_demand_rate' END AS reason, total_usage
    FROM series WHERE sku IS NULL OR sku NOT IN (SELECT sku FROM offers)
    """
    ok, why = same_rows(spark_rows(sizing_jobs.unpriced_usage_series(spark, tables)), con.sql(sql).fetchall())
    assert ok, why


def test_dense_curve_agrees_with_observed_levels(spark, tables):
    dense = {tuple(r[:3]): r[3] for r in spark_rows(usage_jobs.dense_level_curve(spark, tables))}
    for region, utype, level, hours in spark_rows(usage_jobs.load_duration_curve(spark, tables)):
        if level == math.floor(level):
            assert dense[(region, utype, int(level))] == hours


def test_offers_table_create_and_append(spark, tables):
    from capacity_planner.sources.offers_table import append_offers, create_offers_table
    from capacity_planner.sources.tables import scratch_path

    offers = pricing_jobs.format_price_list(spark, tables)
    created = create_offers_table(offers, "offers_round_trip", scratch_path(spark, "offers"))
    n = offers.count()
    assert created.count() == n
    with pytest.raises(Exception):
        create_offers_table(offers, "offers_round_trip", scratch_path(spark, "offers"))
    assert spark.table("offers_round_trip").count() == n
    counts = pricing_jobs.append_offers(spark, tables)
    assert {r.dup_count for r in counts.collect()} == {2}
    assert counts.count() == offers.distinct().count()
    assert append_offers(offers, "offers_round_trip", overwrite=True).count() == n


def test_curation_is_idempotent(spark, tables):
    usage = spark.read.parquet(os.path.join(tables, "usage_lines.parquet"))
    once = report_jobs.curate(None, usage)
    again = report_jobs.curate(once, usage)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, again.collect()))


def test_request_results_rerun_replaces_only_its_rows(spark):
    from capacity_planner.plans.sizing_jobs import read_request_results, write_request_results
    from capacity_planner.sources.tables import scratch_path

    path = scratch_path(spark, "request-results")
    first = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (2, "c", 3.0), (3, "d", 4.0)], "request_id long, k string, v double")
    write_request_results(first, spark.range(1, 4).withColumnRenamed("id", "request_id"), path)
    again = spark.createDataFrame([(1, "z", 9.0)], first.schema)
    write_request_results(again, spark.createDataFrame([(1,), (3,)], "request_id long"), path)
    schema = "request_id long, k string, v double, run string"
    got = sorted(tuple(r) for r in read_request_results(spark, path, spark.createDataFrame([], schema).schema).collect())
    assert got == [(1, "z", 9.0), (2, "c", 3.0)]


def test_current_table_versions_and_rerun(spark, tables):
    from capacity_planner.sources.tables import scratch_path

    usage = spark.read.parquet(os.path.join(tables, "usage_lines.parquet"))
    path = scratch_path(spark, "current-table")
    report_jobs.write_current_table(report_jobs.curate(None, usage), path)
    first = Counter(map(tuple, report_jobs.read_current_table(spark, path).collect()))
    merged = report_jobs.curate(report_jobs.read_current_table(spark, path), usage)
    report_jobs.write_current_table(merged, path)
    assert Counter(map(tuple, report_jobs.read_current_table(spark, path).collect())) == first


def test_table_lifespans_rank_the_report_once(spark, sf0001):
    """One scan for the tables' lines, one for the versions of others."""
    plan = report_jobs.table_lifespans(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2 and plan.count("Window ") == 1 and "Join" not in plan
