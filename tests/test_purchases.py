"""Renewals and ranked purchases against plain Python over the same usage (sf0.01), and made-up cases."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from capacity_planner.functions.ranking import ranked_with_total
from capacity_planner.operators.pricing import format_price_list
from capacity_planner.operators.purchases import renewal_blocks
from capacity_planner.operators.series import SERIES
from capacity_planner.operators.lines import with_hour
from capacity_planner.params import PlanParams
from capacity_planner.plans import inputs, purchase_jobs
from tests.builders import hours, line, lines_df, offer_rates, rates_df
from tests.compare import duck, same_rows, spark_rows

BILLED_SQL = r"""
    SELECT line_item_usage_account_id, product_region, product_usagetype, date_trunc('hour', line_item_usage_start_date),
           pricing_term, coalesce(line_item_usage_amount, 0), product_sku
    FROM (SELECT * FROM usage_lines QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY delivered_at DESC) = 1)
    WHERE product_servicecode = 'KeyValueDB' AND regexp_matches(product_usagetype, '\b(Read|Write)CapacityUnit-Hrs')
      AND line_item_usage_start_date >= '2026-01-01' AND line_item_usage_start_date < '2026-01-31'
"""


@pytest.fixture(scope="module")
def billed(sf001):
    return duck(sf001).sql(BILLED_SQL).fetchall()


@pytest.fixture(scope="module")
def offers(spark, sf001):
    found = defaultdict(list)
    for offer in inputs.offers(spark, sf001).collect():
        found[offer.sku].append(offer)
    return found


def series_of(billed, terms):
    """Per series: its 720 hourly values, its SKU and its largest hour billed as reserved."""
    usage, reserved, skus = defaultdict(lambda: defaultdict(float)), defaultdict(lambda: defaultdict(float)), defaultdict(set)
    for *key, hour, term, amount, sku in billed:
        if term in terms:
            usage[tuple(key)][hour] += amount
            skus[tuple(key)].add(sku or "")
            if term == "Reserved":
                reserved[tuple(key)][hour] += amount
    for key, busy in usage.items():
        yield key, [*busy.values()] + [0.0] * (720 - len(busy)), max(skus[key]), max(reserved[key].values(), default=0.0)


def test_renewal_counts_usage_under_both_terms(spark, sf001, billed, offers):
    want = []
    for key, usage, sku, covered in series_of(billed, ("OnDemand", "Reserved")):
        for o in offers[sku]:
            share = o.breakevenpercentage
            levels = [u for u in set(usage) if share is not None and sum(v >= u for v in usage) >= share * 720]
            want.append((*key, sku, o.leaseterm, o.purchaseoption, covered, math.floor(max(levels) / 100) if levels else 0))
    assert any(row[-2] for row in want)
    ok, why = same_rows(spark_rows(purchase_jobs.plan_reservation_renewal(spark, sf001)), want)
    assert ok, why


def test_purchases_are_ranked_by_saving_per_dollar(spark, sf001, billed, offers):
    found = []
    for key, usage, sku, _ in series_of(billed, ("OnDemand",)):
        upfront = [o for o in offers[sku] if o.reservedinstancecost is not None and o.ondemandhourlycost and (o.upfrontfee or 0) > 0]
        for term in {o.leaseterm for o in upfront}:
            o = min((o for o in upfront if o.leaseterm == term), key=lambda o: (o.reservedinstancecost, o.upfrontfee))
            for block in range(1, math.ceil(max(usage) / 100) + 1):
                used = sum(min(max(u - 100 * (block - 1), 0), 100) for u in usage)
                saving = term * 8760 * o.ondemandhourlycost * used / 720 - 100 * o.reservedinstancecost
                if saving > 0:
                    region = (key[1] is not None, key[1] or "")
                    order = (term, -round(saving / (100 * o.upfrontfee), 6), key[0], region, key[2], block)
                    found.append((order, term, *key, block, saving, 100 * o.upfrontfee))
    want, ranks, paid = [], defaultdict(int), defaultdict(float)
    for _, term, *rest in sorted(found):
        ranks[term] += 1
        paid[term] += rest[-1]
        want.append((term, ranks[term], *rest, paid[term]))
    assert len(want) > 5
    ok, why = same_rows(spark_rows(purchase_jobs.rank_block_purchases(spark, sf001)), want)
    assert ok, why


def test_blocks_do_not_depend_on_how_usage_was_billed(spark):
    """Made-up usage of 250 units an hour, 150 of them billed as reserved or not."""
    start = dt.datetime(2026, 1, 1)
    params = PlanParams(start=start.date(), end=dt.date(2026, 1, 3))
    offers = format_price_list(rates_df(spark, offer_rates("SKU1", "USW2-WriteCapacityUnit-Hrs")), spark.createDataFrame(
        [("USW2", "Oregon", "us-west-2")], "abbr string, location_name string, region_code string"))
    results = []
    for term in ("OnDemand", "Reserved"):
        rows = [line(2 * i + j, h, (100.0, 150.0)[j], term=("OnDemand", term)[j]) for i, h in enumerate(hours(start, 48)) for j in (0, 1)]
        results.append(renewal_blocks(with_hour(lines_df(spark, rows)), offers, params, SERIES).orderBy("leaseterm").collect())
    assert [r.blocks for r in results[0]] == [r.blocks for r in results[1]] == [2, 2]
    assert [r[0].covered_peak for r in results] == [0.0, 150.0]


def test_ranks_go_on_over_ranges_and_ties(spark):
    rows = spark.range(0, 3000, numPartitions=7).select(
        (F.col("id") % 2).alias("side"), F.when(F.col("id") < 2000, 5).otherwise(F.col("id")).alias("value"), "id", F.lit(0.5).alias("cost")
    )
    found = ranked_with_total(rows, "side", [F.col("value").desc(), F.col("id")], "cost", "paid").collect()
    assert len(found) == 3000
    for side in (0, 1):
        own = sorted((r for r in found if r.side == side), key=lambda r: (-r.value, r.id))
        assert [(r.rank, r.paid) for r in own] == [(i, i / 2) for i in range(1, 1501)]
    assert ranked_with_total(rows.limit(0), "side", [F.col("id")], "cost", "paid").count() == 0
