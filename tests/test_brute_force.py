"""Jobs without an SQL statement, checked against brute-force Python over the same tables at sf0.01."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from capacity_planner.plans import approx_jobs, pricing_jobs, sizing_jobs, usage_jobs
from tests.compare import duck
from tests.conftest import data_dir

N = 720
B = 100


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


@pytest.fixture(scope="module")
def series(con):
    """Zero-filled hourly usage per (region, usage type), in hour order, from its SQL statement."""
    out = defaultdict(list)
    for region, utype, hour, usage in con.sql(usage_jobs.ZERO_FILLED_USAGE_SQL + " ORDER BY hour").fetchall():
        out[(region, utype)].append((hour, usage))
    return out


@pytest.fixture(scope="module")
def offers(con):
    rows = con.sql("WITH " + pricing_jobs.OFFERS_SQL + " SELECT * FROM offers")
    cols = rows.columns
    return [dict(zip(cols, r)) for r in rows.fetchall()]


@pytest.fixture(scope="module")
def series_sku(con):
    sql = "WITH " + usage_jobs.STANDARD_SERIES_SQL + " SELECT product_region, product_usagetype, max(product_sku) FROM capacity GROUP BY ALL"
    return {(r, t): s for r, t, s in con.sql(sql).fetchall()}


def level_by_definition(values, b):
    """Largest L among the hourly values with count(u >= L) >= b * N, by scanning every candidate."""
    if b is None:
        return None
    best = None
    for cand in set(values):
        if sum(1 for u in values if u >= cand) >= b * len(values):
            best = cand if best is None or cand > best else best
    return best


def priced_rows(series, offers, series_sku):
    by_sku = defaultdict(list)
    for o in offers:
        by_sku[o["sku"]].append(o)
    for key, hours in series.items():
        for o in by_sku.get(series_sku[key], []):
            yield key, [u for _, u in hours], o


def test_recommendation_levels_follow_the_definition(spark, tables, series, offers, series_sku):
    got = {
        (r.UsageRegion, r.UsageType, r.LeaseTerm, r.PurchaseOption): r.ReservedCapacityUnitsOf100
        for r in sizing_jobs.recommend_capacity(spark, tables).collect()
    }
    checked = 0
    for key, values, o in priced_rows(series, offers, series_sku):
        level = level_by_definition(values, o["breakevenpercentage"])
        want = 0 if level is None else math.floor(level / B)
        assert got[(*key, o["leaseterm"], o["purchaseoption"])] == want
        checked += 1
    assert checked > 0


def cost(values, q, r, c):
    return q * len(values) * c + r * sum(max(u - q, 0.0) for u in values)


def test_cheapest_block_count_by_brute_force(spark, tables, series, offers, series_sku):
    got = {(r.product_region, r.product_usagetype, r.leaseterm, r.purchaseoption): r
           for r in sizing_jobs.cheapest_block_count(spark, tables).collect()}
    for key, values, o in priced_rows(series, offers, series_sku):
        r, total = o["ondemandhourlycost"], o["reservedinstancecost"]
        if r is None or total is None:
            continue
        c = total / (o["leaseterm"] * 8760)
        costs = [cost(values, k * B, r, c) for k in range(int(max(values) // B) + 3)]
        best = min(range(len(costs)), key=lambda k: (costs[k], k))
        row = got[(*key, o["leaseterm"], o["purchaseoption"])]
        assert math.isclose(row.best_cost, costs[best], rel_tol=1e-9, abs_tol=1e-9)
        assert row.best_blocks == best or math.isclose(costs[row.best_blocks], costs[best], rel_tol=1e-12)
        assert math.isclose(row.recommended_cost, cost(values, row.recommended_blocks * B, r, c), rel_tol=1e-9, abs_tol=1e-9)
        assert row.gap >= -1e-9


def test_window_cost_utilization_and_overage(spark, tables, series, offers, series_sku):
    recs = {(r.UsageRegion, r.UsageType, r.LeaseTerm, r.PurchaseOption): r.ReservedCapacityUnitsOf100
            for r in sizing_jobs.recommend_capacity(spark, tables).collect()}
    costs = {(r.product_region, r.product_usagetype, r.leaseterm, r.purchaseoption): r
             for r in sizing_jobs.window_cost_at_recommendation(spark, tables).collect()}
    util = {(r.product_region, r.product_usagetype, r.leaseterm, r.purchaseoption): r
            for r in sizing_jobs.reservation_utilization(spark, tables).collect()}
    over = defaultdict(float)
    for r in sizing_jobs.overage_hours(spark, tables).collect():
        over[(r.product_region, r.product_usagetype, r.leaseterm, r.purchaseoption)] += r.overage
    for key, values, o in priced_rows(series, offers, series_sku):
        k = (*key, o["leaseterm"], o["purchaseoption"])
        q = recs[k] * B
        r = o["ondemandhourlycost"]
        row = costs[k]
        assert row.reserved_units == q
        assert math.isclose(row.on_demand_cost, r * sum(values), rel_tol=1e-9)
        c = o["reservedinstancecost"] / (o["leaseterm"] * 8760)
        assert math.isclose(row.reserved_cost, cost(values, q, r, c), rel_tol=1e-9)
        assert math.isclose(over[k], sum(max(u - q, 0.0) for u in values), rel_tol=1e-9, abs_tol=1e-9)
        if q > 0:
            used = sum(min(u, q) for u in values)
            assert math.isclose(util[k].utilization, used / (q * N), rel_tol=1e-9)
            assert util[k].full_hours == sum(1 for u in values if u >= q)
        else:
            assert k not in util


def runs(flags):
    out, start = [], None
    for i, f in enumerate(flags + [False]):
        if f and start is None:
            start = i
        if not f and start is not None:
            out.append((start, i - start))
            start = None
    return out


def test_idle_and_busy_runs(spark, tables, series):
    idle = {(r.product_region, r.product_usagetype): r for r in usage_jobs.idle_runs(spark, tables).collect()}
    busy = defaultdict(set)
    for r in usage_jobs.busy_runs(spark, tables).collect():
        busy[(r.product_region, r.product_usagetype)].add((r.run_start, r.hours, r.peak))
    for key, hours in series.items():
        values = [u for _, u in hours]
        zero = runs([u == 0 for u in values])
        row = idle[key]
        assert row.idle_hours == sum(1 for u in values if u == 0)
        if zero:
            start, length = max(zero, key=lambda s: (s[1], -s[0]))
            assert (row.longest, row.longest_start) == (length, hours[start][0])
        else:
            assert (row.longest, row.longest_start) == (0, None)
        avg = sum(values) / len(values)
        want = {(hours[s][0], n, max(values[s:s + n])) for s, n in runs([u >= avg for u in values])}
        assert busy[key] == want


def test_anomalous_hours(spark, tables, series):
    got = {(r.product_region, r.product_usagetype, r.hour): r.z for r in usage_jobs.anomalous_hours(spark, tables).collect()}
    want = {}
    for key, hours in series.items():
        u = np.array([v for _, v in hours])
        mean, sd = u.mean(), u.std()
        if sd > 0:
            for h, v in hours:
                if abs(v - mean) > 3 * sd:
                    want[(*key, h)] = (v - mean) / sd
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-6)


def test_usage_trend_matches_least_squares(spark, tables):
    from capacity_planner.plans.series_sets import span_series

    s = span_series(spark, tables)
    data = defaultdict(list)
    for r in s.filled.select("line_item_usage_account_id", "product_region", "product_usagetype", "hour", "usage").collect():
        data[(r[0], r[1], r[2])].append((r[3], r[4]))
    got = {(r.account_id, r.product_region, r.product_usagetype): r for r in usage_jobs.usage_trend(spark, tables).collect()}
    origin = s.params.start_ts
    for key, pts in data.items():
        t = np.array([(h - origin).total_seconds() / 3600 for h, _ in pts])
        u = np.array([v for _, v in pts])
        slope, intercept = np.polyfit(t, u, 1)
        row = got[key]
        assert math.isclose(row.slope_per_day, 24 * slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(row.intercept, intercept, rel_tol=1e-6, abs_tol=1e-6)
        if u.max() == u.min():
            assert row.r2 is None
        else:
            fit = intercept + slope * t
            r2 = 1 - ((u - fit) ** 2).sum() / ((u - u.mean()) ** 2).sum()
            assert math.isclose(row.r2, r2, rel_tol=1e-6, abs_tol=1e-9)


def test_approximate_recommendation_within_bounds(spark, tables):
    exact = {}
    for r in sizing_jobs.recommend_all_accounts(spark, tables).collect():
        if r.LeaseTerm is not None:
            values = list(r.UsagePerHour.values())
            exact[(r.AccountId, r.UsageRegion, r.UsageType, r.LeaseTerm, r.PurchaseOption)] = (values, r.BreakevenPercentage)
    for r in approx_jobs.approx_recommendation(spark, tables).collect():
        values, b = exact[(r.account_id, r.product_region, r.product_usagetype, r.leaseterm, r.purchaseoption)]
        if b is None or b <= 0 or b > 1:
            assert r.level is None and r.blocks == 0
            continue
        k = math.ceil(b * len(values))
        assert sum(1 for u in values if u > r.level) <= k + 0.005 * len(values)
        assert sum(1 for u in values if u >= r.level) >= k - 0.005 * len(values)


def test_approximate_percentiles_within_bounds(spark, tables):
    from capacity_planner.plans.series_sets import span_series

    s = span_series(spark, tables)
    data = defaultdict(list)
    for r in s.filled.select("line_item_usage_account_id", "product_region", "product_usagetype", "usage").collect():
        data[(r[0], r[1], r[2])].append(r[3])
    for r in approx_jobs.approx_usage_percentiles(spark, tables).collect():
        values = data[(r.account_id, r.product_region, r.product_usagetype)]
        n = len(values)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(p * n)
            assert sum(1 for u in values if u < v) <= rank + 0.01 * n
            assert sum(1 for u in values if u <= v) >= rank - 0.01 * n


def test_approximate_distinct_counts_within_five_percent(spark, tables, con):
    exact = dict(con.sql(
        "SELECT line_item_usage_account_id, count(DISTINCT line_item_resource_id) FROM usage_lines "
        "WHERE line_item_resource_id IS NOT NULL GROUP BY 1").fetchall())
    for r in approx_jobs.approx_distinct_resources(spark, tables).collect():
        assert abs(r.resources - exact[r.account_id]) <= 0.05 * exact[r.account_id]


def test_approximate_top_tables_hold_every_heavy_table(spark, tables, con):
    sql = "WITH " + usage_jobs.ALL_CAPACITY_SQL + (
        " SELECT line_item_resource_id, coalesce(sum(line_item_usage_amount), 0) FROM all_capacity"
        " WHERE line_item_resource_id IS NOT NULL GROUP BY 1")
    exact = dict(con.sql(sql).fetchall())
    total = sum(exact.values())
    got = {r.line_item_resource_id: r.units for r in approx_jobs.approx_top_tables(spark, tables).collect()}
    for rid, units in exact.items():
        if units >= 0.01 * total:
            assert rid in got
    for rid, units in got.items():
        assert exact[rid] >= 0.005 * total
        assert math.isclose(units, exact[rid], rel_tol=0.01)
