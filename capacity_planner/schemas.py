"""Fixed schemas, applied on read; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The bulk price list: 24 positional columns, all strings, in file order.
RAW_PRICE_COLUMNS = [
    "sku",
    "offertermcode",
    "ratecode",
    "termtype",
    "pricedescription",
    "effectivedate",
    "startingrange",
    "endingrange",
    "unit",
    "priceperunit",
    "currency",
    "leasecontractlength",
    "purchaseoption",
    "offeringclass",
    "product_family",
    "servicecode",
    "location",
    "location_type",
    "volume_type",
    "group",
    "group_description",
    "usagetype",
    "operation",
    "servicename",
]
RAW_PRICE_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_PRICE_COLUMNS])

# Term types of real rate rows; header lines of a price-list file carry other values.
RATE_TERM_TYPES = ("OnDemand", "Reserved")

# One priced reserved offer, in stored column order.
OFFER_SCHEMA = StructType(
    [
        StructField("sku", StringType()),
        StructField("offertermcode", StringType()),
        StructField("ratecode", StringType()),
        StructField("platform", StringType()),
        StructField("usagetype", StringType()),
        StructField("region", StringType()),
        StructField("service", StringType()),
        StructField("adjustedpriceperunit", DoubleType()),
        StructField("ondemandhourlycost", DoubleType()),
        StructField("breakevenpercentage", DoubleType()),
        StructField("upfrontfee", DoubleType()),
        StructField("leaseterm", IntegerType()),
        StructField("purchaseoption", StringType()),
        StructField("offeringclass", StringType()),
        StructField("key", StringType()),
        StructField("reservedinstancecost", DoubleType()),
        StructField("ondemandcostforterm", DoubleType()),
        StructField("costsavings", DoubleType()),
        StructField("percentsavings", DoubleType()),
    ]
)
OFFER_COLUMNS = [f.name for f in OFFER_SCHEMA.fields]

# The usage-report columns the sizing job reads, with their types.
USAGE_COLUMNS = {
    "line_item_usage_start_date": TimestampNTZType(),
    "line_item_usage_account_id": StringType(),
    "line_item_resource_id": StringType(),
    "line_item_usage_amount": DoubleType(),
    "product_region": StringType(),
    "product_usagetype": StringType(),
    "product_sku": StringType(),
    "product_servicecode": StringType(),
    "pricing_term": StringType(),
}

# Version columns that identify a line item and the delivery that carried it.
LINE_VERSION_COLUMNS = {
    "line_item_id": LongType(),
    "delivered_at": TimestampNTZType(),
}

# Every column of a usage-report delivery, in report order.
USAGE_LINE_SCHEMA = StructType(
    [
        StructField("line_item_id", LongType()),
        StructField("delivered_at", TimestampNTZType()),
        StructField("line_item_usage_start_date", TimestampNTZType()),
        StructField("line_item_usage_end_date", TimestampNTZType()),
        StructField("line_item_usage_account_id", StringType()),
        StructField("line_item_line_item_type", StringType()),
        StructField("line_item_resource_id", StringType()),
        StructField("line_item_usage_amount", DoubleType()),
        StructField("line_item_unblended_cost", DoubleType()),
        StructField("line_item_operation", StringType()),
        StructField("line_item_description", StringType()),
        StructField("product_region", StringType()),
        StructField("product_usagetype", StringType()),
        StructField("product_sku", StringType()),
        StructField("product_servicecode", StringType()),
        StructField("pricing_term", StringType()),
        StructField("resource_tags_user_team", StringType()),
    ]
)
USAGE_LINE_COLUMNS = [f.name for f in USAGE_LINE_SCHEMA.fields]

# The recommendation, in output order.  Money columns are per block.
RECOMMENDATION_SCHEMA = StructType(
    [
        StructField("UsageRegion", StringType()),
        StructField("UsageType", StringType()),
        StructField("Sku", StringType()),
        StructField("Service", StringType()),
        StructField("Platform", StringType()),
        StructField("Location", StringType()),
        StructField("OnDemand", DoubleType()),
        StructField("UpfrontFee", DoubleType()),
        StructField("LeaseTerm", IntegerType()),
        StructField("PurchaseOption", StringType()),
        StructField("OfferingClass", StringType()),
        StructField("AdjustedPricePerUnit", DoubleType()),
        StructField("AmortizedRICost", DoubleType()),
        StructField("OnDemandCostForTerm", DoubleType()),
        StructField("TotalCostSavingsForTerm", DoubleType()),
        StructField("PercentSavings", DoubleType()),
        StructField("BreakevenPercentage", DoubleType()),
        StructField("TotalUsage", DoubleType()),
        StructField("ReservedCapacityUnitsOf100", LongType()),
        StructField("AverageUsagePerHour", DoubleType()),
        StructField("ResourceIds", ArrayType(StringType())),
        StructField("UsagePerHour", MapType(TimestampNTZType(), DoubleType())),
    ]
)
RECOMMENDATION_COLUMNS = [f.name for f in RECOMMENDATION_SCHEMA.fields]

__all__ = [
    "BooleanType",
    "LINE_VERSION_COLUMNS",
    "OFFER_COLUMNS",
    "OFFER_SCHEMA",
    "RATE_TERM_TYPES",
    "RAW_PRICE_COLUMNS",
    "RAW_PRICE_SCHEMA",
    "RECOMMENDATION_COLUMNS",
    "RECOMMENDATION_SCHEMA",
    "USAGE_COLUMNS",
    "USAGE_LINE_COLUMNS",
    "USAGE_LINE_SCHEMA",
]
