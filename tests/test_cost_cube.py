"""The cost cube against plain sums over every subset of its dimensions (sf0.001 tables)."""

from __future__ import annotations

import itertools
import os
import unicodedata
from collections import defaultdict

import pytest

from capacity_planner.plans import cost_jobs
from tests.conftest import data_dir


def test_every_subtotal_equals_a_plain_sum(spark):
    folder = data_dir("sf0.001")
    newest = {}
    for r in spark.read.parquet(os.path.join(folder, "usage_lines.parquet")).collect():
        if r.line_item_id not in newest or r.delivered_at > newest[r.line_item_id].delivered_at:
            newest[r.line_item_id] = r
    totals, resources = defaultdict(lambda: [0.0, 0.0]), defaultdict(set)
    for r in newest.values():
        team = unicodedata.normalize("NFC", unicodedata.normalize("NFC", r.resource_tags_user_team or "").strip().casefold())
        kind = (r.product_usagetype or "").rpartition("-Hrs")[0].rpartition("-")[2]
        capacity = r.product_servicecode == "KeyValueDB" and kind in ("ReadCapacityUnit", "WriteCapacityUnit")
        values = (r.line_item_usage_account_id, r.product_region, r.line_item_usage_start_date.date().replace(day=1), team or "untagged")
        for summed in itertools.product([False, True], repeat=4):
            key = (*(None if gone else v for v, gone in zip(values, summed, strict=True)), *summed)
            totals[key][0] += r.line_item_unblended_cost
            totals[key][1] += r.line_item_unblended_cost if capacity else 0
            if r.line_item_resource_id is not None:
                resources[key].add(r.line_item_resource_id)
    found = {tuple(r[:8]): r[8:] for r in cost_jobs.cost_cube(spark, folder).collect()}
    assert found.keys() == totals.keys()
    for key, (cost, capacity_cost, n) in found.items():
        assert (cost, capacity_cost, n) == (*map(pytest.approx, totals[key]), len(resources[key]))
