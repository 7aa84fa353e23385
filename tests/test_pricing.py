"""Price-list formatting on hand-sized rate rows (all prices made up for the test)."""

from __future__ import annotations

import math

from capacity_planner.operators import pricing
from capacity_planner.sources.regions import region_table
from tests.builders import offer_rates, rate, rates_df


def offers_of(spark, rows):
    return {(r.sku, r.leaseterm, r.purchaseoption): r for r in pricing.format_price_list(rates_df(spark, rows), region_table(spark)).collect()}


def test_term_arithmetic(spark):
    got = offers_of(spark, offer_rates("S1", "USW2-WriteCapacityUnit-Hrs"))
    one = got[("S1", 1, "Heavy Utilization")]
    three = got[("S1", 3, "Heavy Utilization")]
    assert one.region == "us-west-2"
    assert one.key == "1::HEAVYUTILIZATION::STANDARD"
    assert math.isclose(one.reservedinstancecost, 2.595)
    assert math.isclose(one.ondemandcostforterm, 5.694)
    assert math.isclose(one.breakevenpercentage, 0.455743, abs_tol=1e-6)
    assert math.isclose(one.costsavings, 3.099)
    assert math.isclose(one.percentsavings, 54.425711, abs_tol=1e-6)
    assert math.isclose(three.reservedinstancecost, 3.9024)
    assert math.isclose(three.ondemandcostforterm, 17.082)
    assert math.isclose(three.breakevenpercentage, 0.228451, abs_tol=1e-6)
    assert math.isclose(three.costsavings, 13.1796)
    assert math.isclose(three.percentsavings, 77.154900, abs_tol=1e-6)


def test_on_demand_rate_is_numeric_maximum_of_paid_top_tier(spark):
    rows = offer_rates("S1", "USW2-WriteCapacityUnit-Hrs", od="9.5", terms=(("1yr", "1", "0.1"),))
    rows.append(rate(sku="S1", termtype="OnDemand", pricedescription="more", endingrange="Inf", priceperunit="10.0"))
    rows.append(rate(sku="S1", termtype="OnDemand", pricedescription="x (free tier)", endingrange="Inf", priceperunit="99"))
    rows.append(rate(sku="S1", termtype="OnDemand", pricedescription="First tier", endingrange="18600", priceperunit="80"))
    got = offers_of(spark, rows)
    assert len(got) == 1
    assert got[("S1", 1, "Heavy Utilization")].ondemandhourlycost == 10.0


def test_lease_length_digits_and_empty_class(spark):
    got = offers_of(spark, offer_rates("S1", "USW2-WriteCapacityUnit-Hrs", terms=(("10yr", "1", "0.0001"),), cls=""))
    offer = got[("S1", 10, "Heavy Utilization")]
    assert offer.key == "10::HEAVYUTILIZATION::"


def test_regions_from_usage_type_prefix(spark):
    rows = (
        offer_rates("A", "ReadCapacityUnit-Hrs", terms=(("1yr", "1", "0.1"),))
        + offer_rates("B", "EU-ReadCapacityUnit-Hrs", terms=(("1yr", "1", "0.1"),))
        + offer_rates("C", "ZZZ9-ReadCapacityUnit-Hrs", terms=(("1yr", "1", "0.1"),))
    )
    got = {k[0]: v.region for k, v in offers_of(spark, rows).items()}
    assert got == {"A": "us-east-1", "B": "eu-west-1", "C": None}


def test_zero_rate_and_missing_upfront_give_null_breakeven(spark):
    zero = offer_rates("Z", "USW2-WriteCapacityUnit-Hrs", od="0", terms=(("1yr", "1", "0.1"),))
    no_upfront = [r for r in offer_rates("U", "USW2-WriteCapacityUnit-Hrs", terms=(("1yr", "1", "0.1"),))
                  if "Upfront" not in r[4]]
    got = offers_of(spark, zero + no_upfront)
    assert got[("Z", 1, "Heavy Utilization")].breakevenpercentage is None
    assert got[("U", 1, "Heavy Utilization")].breakevenpercentage is None
    assert got[("U", 1, "Heavy Utilization")].reservedinstancecost is None


def test_two_classes_one_offer_and_repeats_change_nothing(spark):
    rows = offer_rates("S1", "USW2-WriteCapacityUnit-Hrs", terms=(("1yr", "1", "0.1"),))
    rows += [r[:13] + ("convertible",) + r[14:] for r in rows if r[3] == "Reserved"]
    once = offers_of(spark, rows)
    twice = offers_of(spark, rows + rows)
    assert len(once) == 1
    assert once == twice


def test_reserved_without_paid_rate_gets_no_offer(spark):
    rows = [r for r in offer_rates("S1", "USW2-WriteCapacityUnit-Hrs") if r[3] == "Reserved"]
    assert offers_of(spark, rows) == {}
    unpriced = pricing.unpriced_reserved_skus(rates_df(spark, rows)).collect()
    assert [(r.sku, r.n_reserved_rows) for r in unpriced] == [("S1", 4)]
