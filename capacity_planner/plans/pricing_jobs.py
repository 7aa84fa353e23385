"""Price-list jobs: load the raw price list, format offers and inspect rates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_planner.functions.columns import region_prefix
from capacity_planner.operators import pricing
from capacity_planner.operators.validation import rejected_rate_rows, usable_rate_rows, validate_rate_rows
from capacity_planner.plans import inputs
from capacity_planner.sources.offers_table import append_offers as append_to_table
from capacity_planner.sources.offers_table import create_offers_table as create_table
from capacity_planner.sources.price_list import read_price_list_csv
from capacity_planner.sources.regions import prefix_lookup
from capacity_planner.sources.tables import scratch_path

# What the price list's column-name row holds in the column `sku`.
COLUMN_NAME_SKU = "SKU"


def load_price_list(
    spark: SparkSession,
    raw_location: str,
    target_table: str,
    regions: DataFrame,
    quarantine_path: str,
    location: str | None = None,
) -> DataFrame:
    """Entry point of a price load: raw CSV files to a stored gzip Parquet offers table.

    Rows that fail validation are written to ``quarantine_path`` with their
    reason and added to what earlier loads put there; the rest are
    formatted.  The table is created at
    ``location`` when it does not exist yet, and appended to by position
    when it does.
    """
    raw = read_price_list_csv(spark, raw_location)
    rejected_rate_rows(raw).write.mode("append").parquet(quarantine_path)
    offers = pricing.format_price_list(usable_rate_rows(raw), regions)
    if spark.catalog.tableExists(target_table):
        return append_to_table(offers, target_table)
    if location is None:
        raise ValueError("a new offers table needs a location")
    return create_table(offers, target_table, location)


def format_price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One priced reserved offer per SKU, term and purchase option."""
    return pricing.format_price_list(inputs.rate_rows(spark, tables_dir), inputs.regions(spark, tables_dir))


def paid_on_demand_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each SKU's paid top-tier on-demand hourly rate."""
    rates = pricing.normalize_rates(inputs.raw_rates(spark, tables_dir))
    return pricing.on_demand_rate(rates)


def reserved_fee_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upfront and recurring fee of every reserved offer."""
    return pricing.reserved_fee_components(inputs.raw_rates(spark, tables_dir))


def unpriced_reserved_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs with reserved rates and no paid on-demand rate."""
    return pricing.unpriced_reserved_skus(inputs.raw_rates(spark, tables_dir))


def best_offer_per_usage_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offer with the largest percentage saving per usage type, region and term."""
    return pricing.best_offer_per_usage_type(inputs.offers(spark, tables_dir))


def term_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One- and three-year offers side by side."""
    return pricing.term_comparison(inputs.offers(spark, tables_dir))


def validate_rate_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rate rows a price load cannot use, with their position and reason."""
    return validate_rate_rows(inputs.raw_rates(spark, tables_dir))


def usage_type_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region of every usage type seen in the rate card or the usage report."""
    rates = inputs.raw_rates(spark, tables_dir)
    rated = rates.where(F.col("sku") != COLUMN_NAME_SKU).select("usagetype")
    billed = inputs.usage_lines(spark, tables_dir).select(F.col("product_usagetype").alias("usagetype"))
    types = rated.union(billed).where(F.col("usagetype") != "").distinct()
    lookup = prefix_lookup(inputs.regions(spark, tables_dir))
    with_abbr = types.withColumn("__abbr", region_prefix("usagetype"))
    out = with_abbr.join(lookup, with_abbr["__abbr"] == lookup["abbr"], "left")
    return out.select(
        "usagetype",
        F.col("__abbr").alias("abbr"),
        "region_code",
        F.col("region_code").isNotNull().alias("known"),
    )


def create_offers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the formatted price list as a new gzip Parquet table and read it back."""
    name = f"offers_{uuid.uuid4().hex}"
    location = scratch_path(spark, "offers-table")
    return create_table(format_price_list(spark, tables_dir), name, location)


def append_offers(spark: SparkSession, tables_dir: str, overwrite: bool = False) -> DataFrame:
    """Load the price list twice into one table; every offer is then stored twice.

    Returns the distinct stored rows with how often each occurs.
    """
    name = f"offers_{uuid.uuid4().hex}"
    offers = format_price_list(spark, tables_dir)
    create_table(offers, name, scratch_path(spark, "offers-table"))
    stored = append_to_table(offers, name, overwrite=overwrite)
    return stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("dup_count"))


# ---------------------------------------------------------------------------
# SQL (DuckDB, over the tables as views) stating what the jobs above
# return; the test suite compares each job with it.

# Rate rows with NULL read as '' and the price parsed.
RATES_SQL = """
rates AS (
    SELECT sku,
           coalesce(termtype, '') AS termtype,
           coalesce(pricedescription, '') AS pricedescription,
           coalesce(endingrange, '') AS endingrange,
           coalesce(offertermcode, '') AS offertermcode,
           coalesce(ratecode, '') AS ratecode,
           coalesce(leasecontractlength, '') AS leasecontractlength,
           coalesce(purchaseoption, '') AS purchaseoption,
           coalesce(offeringclass, '') AS offeringclass,
           coalesce("group", '') AS platform,
           coalesce(usagetype, '') AS usagetype,
           coalesce(location, '') AS location,
           coalesce(servicename, '') AS servicename,
           coalesce(servicecode, '') AS servicecode,
           TRY_CAST(priceperunit AS DOUBLE) AS price
    FROM rate_card
),
paid AS (
    SELECT * FROM rates
    WHERE termtype = 'OnDemand' AND endingrange = 'Inf' AND NOT contains(pricedescription, '(free tier)')
)
"""

PAID_ON_DEMAND_RATES_SQL = f"""
WITH {RATES_SQL}
SELECT sku, max(price) AS rate, count(*) AS n_rates FROM paid GROUP BY sku
"""

UNPRICED_RESERVED_SKUS_SQL = f"""
WITH {RATES_SQL}
SELECT sku, max(servicecode) AS servicecode, count(*) AS n_reserved_rows
FROM rates
WHERE termtype = 'Reserved' AND sku NOT IN (SELECT sku FROM paid)
GROUP BY sku
"""

RESERVED_FEE_COMPONENTS_SQL = f"""
WITH {RATES_SQL}
SELECT sku, usagetype, leasecontractlength, purchaseoption, location,
       max(CASE WHEN pricedescription = 'Upfront Fee' THEN price END) AS upfrontfee,
       max(CASE WHEN pricedescription <> 'Upfront Fee' THEN price END) AS recurring,
       count(DISTINCT offeringclass) AS n_classes
FROM rates WHERE termtype = 'Reserved'
GROUP BY sku, usagetype, leasecontractlength, purchaseoption, location
"""

OFFERS_SQL = f"""
{RATES_SQL},
rate AS (SELECT sku, max(price) AS ondemandhourlycost FROM paid GROUP BY sku),
grouped AS (
    SELECT sku, usagetype, leasecontractlength, purchaseoption, location, servicename,
           max(offertermcode) AS offertermcode, max(ratecode) AS ratecode, max(platform) AS platform,
           max(offeringclass) AS offeringclass,
           max(CASE WHEN pricedescription = 'Upfront Fee' THEN price END) AS upfrontfee,
           max(CASE WHEN pricedescription <> 'Upfront Fee' THEN price END) AS adjustedpriceperunit
    FROM rates WHERE termtype = 'Reserved'
    GROUP BY sku, usagetype, leasecontractlength, purchaseoption, location, servicename
),
priced AS (
    SELECT g.*, r.ondemandhourlycost,
           coalesce(regexp_extract(g.usagetype, '^([A-Za-z]{{2,3}}[0-9]*)-', 1), '') AS abbr,
           TRY_CAST(nullif(regexp_extract(g.leasecontractlength, '^([0-9]+)', 1), '') AS INTEGER) AS leaseterm
    FROM grouped g JOIN rate r USING (sku)
),
costed AS (
    SELECT p.*, rp.region_code AS region,
           p.leaseterm * 8760 * p.adjustedpriceperunit + p.upfrontfee AS reservedinstancecost,
           p.leaseterm * 8760 * p.ondemandhourlycost AS ondemandcostforterm
    FROM priced p LEFT JOIN region_prefixes rp ON rp.abbr = p.abbr
),
offers AS (
    SELECT sku, offertermcode, ratecode, platform, usagetype, region, servicename AS service,
           adjustedpriceperunit, ondemandhourlycost,
           reservedinstancecost / nullif(ondemandcostforterm, 0) AS breakevenpercentage,
           upfrontfee, leaseterm, purchaseoption, offeringclass,
           CAST(leaseterm AS VARCHAR) || '::' || upper(replace(purchaseoption, ' ', '')) || '::' || upper(offeringclass) AS key,
           reservedinstancecost, ondemandcostforterm,
           ondemandcostforterm - reservedinstancecost AS costsavings,
           100.0 * (ondemandcostforterm - reservedinstancecost) / nullif(ondemandcostforterm, 0) AS percentsavings
    FROM costed
)
"""

FORMAT_PRICE_LIST_SQL = f"""
WITH {OFFERS_SQL}
SELECT * FROM offers
"""

USAGE_TYPE_REGIONS_SQL = r"""
WITH types AS (
    SELECT usagetype FROM rate_card WHERE usagetype <> '' AND sku <> 'SKU'
    UNION
    SELECT product_usagetype FROM usage_lines WHERE product_usagetype <> ''
),
parsed AS (
    SELECT usagetype, coalesce(regexp_extract(usagetype, '^([A-Za-z]{2,3}[0-9]*)-', 1), '') AS abbr FROM types
)
SELECT p.usagetype, p.abbr, r.region_code, r.region_code IS NOT NULL AS known
FROM parsed p LEFT JOIN region_prefixes r ON r.abbr = p.abbr
"""
