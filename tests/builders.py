"""Small made-up inputs for the tests: rate rows, usage lines and series."""

from __future__ import annotations

import datetime as dt

from capacity_planner.schemas import RAW_PRICE_COLUMNS, RAW_PRICE_SCHEMA, USAGE_LINE_COLUMNS, USAGE_LINE_SCHEMA

ACCOUNT = "111111111111"


def rate(**kw) -> tuple:
    """One raw rate row; unnamed columns are empty."""
    return tuple(kw.get(c, "") for c in RAW_PRICE_COLUMNS)


def rates_df(spark, rows):
    return spark.createDataFrame(rows, RAW_PRICE_SCHEMA)


def offer_rates(sku, usagetype, od="0.00065", terms=(("1yr", "1.50", "0.000125"), ("3yr", "1.80", "0.00008")),
                option="Heavy Utilization", cls="standard"):
    """The rate rows of one SKU: a paid on-demand rate and, per term, an upfront and an hourly fee."""
    rows = [rate(sku=sku, termtype="OnDemand", pricedescription="beyond the free tier", endingrange="Inf",
                 priceperunit=od, usagetype=usagetype, servicename="Key-Value Database", group="WriteUnits")]
    for term, upfront, hourly in terms:
        common = dict(sku=sku, termtype="Reserved", leasecontractlength=term, purchaseoption=option,
                      offeringclass=cls, usagetype=usagetype, servicename="Key-Value Database",
                      group="WriteUnits", offertermcode=f"T{term}", ratecode=f"{sku}.{term}")
        rows.append(rate(pricedescription="Upfront Fee", priceperunit=upfront, **common))
        rows.append(rate(pricedescription="Hourly fee", endingrange="Inf", priceperunit=hourly, **common))
    return rows


def line(line_id, start, amount, *, delivered=None, account=ACCOUNT, region="us-west-2",
         usagetype="USW2-WriteCapacityUnit-Hrs", sku="SKU1", resource="table/a", term="OnDemand",
         service="KeyValueDB", item_type="Usage", cost=0.0, end=None, team=None) -> tuple:
    values = {
        "line_item_id": line_id,
        "delivered_at": delivered or (start + dt.timedelta(hours=10)),
        "line_item_usage_start_date": start,
        "line_item_usage_end_date": end or (start + dt.timedelta(hours=1)),
        "line_item_usage_account_id": account,
        "line_item_line_item_type": item_type,
        "line_item_resource_id": resource,
        "line_item_usage_amount": amount,
        "line_item_unblended_cost": cost,
        "line_item_operation": "",
        "line_item_description": "",
        "product_region": region,
        "product_usagetype": usagetype,
        "product_sku": sku,
        "product_servicecode": service,
        "pricing_term": term,
        "resource_tags_user_team": team,
    }
    return tuple(values[c] for c in USAGE_LINE_COLUMNS)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, USAGE_LINE_SCHEMA)


def hours(start: dt.datetime, n: int) -> list[dt.datetime]:
    return [start + dt.timedelta(hours=i) for i in range(n)]
