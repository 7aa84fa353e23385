"""Jobs over the usage report's line items: curation, quality, freshness and cost views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_planner.functions.columns import capacity_kind, hour_of, month_of
from capacity_planner.functions.text import normalized_team
from capacity_planner.operators import lines as line_ops
from capacity_planner.operators.pricing import normalize_rates, on_demand_rate
from capacity_planner.operators.series import capacity_usage_types
from capacity_planner.operators.validation import validate_requests
from capacity_planner.plans import inputs
from capacity_planner.schemas import USAGE_LINE_COLUMNS
from capacity_planner.sources.tables import newest_version, read_table, scratch_path, table_path, write_version
from capacity_planner.sources.usage_report import read_usage_report

MONTH_PARTITION = "usage_month"
CLEAN_PARTITION = "clean"


def curate(current: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Merge deliveries into a current table: per line item the latest version, each once.

    Merging is an upsert that keeps the newer ``delivered_at``; it is
    commutative and idempotent, so replaying a delivery or merging the same
    input again changes nothing.
    """
    merged = deliveries if current is None else current.select(*deliveries.columns).unionByName(deliveries)
    return line_ops.current_lines(merged)


def write_current_table(current: DataFrame, path: str) -> str:
    """Store a new version of the current table under ``path``, partitioned by usage month.

    Nothing already under ``path`` is touched: every merge writes a version
    folder, and readers take the newest one.  Rerunning the merge over the
    same deliveries writes an equal version.  Returns the version written.
    """
    return write_version(current.withColumn(MONTH_PARTITION, month_of("line_item_usage_start_date")), path, [MONTH_PARTITION])


def read_current_table(spark: SparkSession, path: str, months: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """The newest version of a current table written by ``write_current_table``.

    ``months`` are the first days of the first and last usage month to read; other months' files stay unread.
    """
    newest = newest_version(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no version of a current table under {path}")
    stored = spark.read.parquet(newest)
    if months is not None:
        stored = stored.where(F.col(MONTH_PARTITION).between(*map(F.lit, months)))
    return stored.select(*USAGE_LINE_COLUMNS)


def curate_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All deliveries merged into one current table, stored by usage month and read back."""
    current = curate(None, inputs.usage_lines(spark, tables_dir))
    path = scratch_path(spark, "current-lines")
    write_current_table(current, path)
    return read_current_table(spark, path)


def read_usage_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage report read through the identity mapping into the nine typed columns."""
    return read_usage_report(spark, table_path(tables_dir, "usage_lines"))


def publish_checked_lines(current: DataFrame, path: str) -> DataFrame:
    """Store current lines at a new ``path``: clean ones for downstream jobs, quarantined ones with their reason.

    Every line gets its first failed check (or none) and is written once,
    into the part of the table for clean or for quarantined lines, by usage
    month.  Returns the whole stored table; a reader of one part opens no file of the other.
    """
    reason = line_ops.line_quality_reason()
    checked = current.withColumns(
        {"reason": reason, CLEAN_PARTITION: reason.isNull(), MONTH_PARTITION: month_of("line_item_usage_start_date")}
    )
    checked.write.mode("errorifexists").partitionBy(CLEAN_PARTITION, MONTH_PARTITION).parquet(path)
    return current.sparkSession.read.schema(checked.schema).parquet(path)


def quarantine_usage_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current line items a capacity analysis must not trust, with the first failed check.

    Clean lines are stored for downstream jobs and the quarantined ones
    next to them; the quarantined rows are returned.
    """
    current = line_ops.current_lines(inputs.usage_lines(spark, tables_dir))
    stored = publish_checked_lines(current, scratch_path(spark, "line-checks"))
    return stored.where(~F.col(CLEAN_PARTITION)).select("line_item_id", "line_item_usage_account_id", "reason")


def duplicate_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once with identical content."""
    return line_ops.duplicate_line_items(inputs.usage_lines(spark, tables_dir))


def restated_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items a later delivery restated, with first and last amount and cost."""
    return line_ops.restated_line_items(inputs.usage_lines(spark, tables_dir))


def report_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: how far usage data reaches and when the last delivery arrived."""
    current = line_ops.current_lines(inputs.usage_lines(spark, tables_dir))
    return line_ops.report_freshness(current, capacity_usage_types())


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after the usage hour line items first arrive."""
    return line_ops.late_arrival_profile(inputs.usage_lines(spark, tables_dir))


def write_rejected_requests(checked: DataFrame, path: str) -> None:
    """Store the requests that cannot be sized, with their reason, at a new ``path``."""
    checked.where(~F.col("valid")).write.mode("errorifexists").parquet(path)


def validate_plan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each planning request can be sized, with the first problem found.

    The verdicts are written once; rejected requests are stored with their
    reason, and the returned table is read from the written verdicts.
    """
    requests = read_table(spark, tables_dir, "plan_requests")
    verdicts = scratch_path(spark, "request-verdicts")
    validate_requests(requests, inputs.usage_lines(spark, tables_dir)).write.parquet(verdicts)
    checked = spark.read.parquet(verdicts)
    write_rejected_requests(checked, scratch_path(spark, "rejected-requests"))
    return checked.select("request_id", "valid", "reason")


def usage_type_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage types in the report with their kind, service, volume and accounts."""
    current = line_ops.current_lines(inputs.usage_lines(spark, tables_dir))
    return (
        current.where(F.col("product_usagetype").isNotNull())
        .groupBy("product_usagetype")
        .agg(
            F.max("product_servicecode").alias("servicecode"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("line_item_usage_account_id").alias("accounts"),
            F.sum("line_item_usage_amount").alias("total_amount"),
        )
        .select(
            "product_usagetype",
            capacity_kind("product_usagetype").alias("kind"),
            "servicecode",
            "lines",
            "accounts",
            "total_amount",
        )
    )


def table_lifespans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each key-value table first and last appears in the bill, and its billed hours.

    Lines are first reduced to one row per table, day, account and usage type, whose billed hours are
    the bits of a number: a hash table of numbers, where texts or lists would have all lines sorted.
    """
    usage = inputs.usage_lines(spark, tables_dir)
    current = line_ops.current_lines(
        usage, (F.col("product_servicecode") == "KeyValueDB") & F.col("line_item_resource_id").isNotNull()
    )
    hours = current.withColumn("hour", hour_of("line_item_usage_start_date"))
    span = [F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour")]
    by_type = hours.groupBy(
        "line_item_resource_id", F.to_date("hour").alias("day"), "line_item_usage_account_id", "product_usagetype"
    ).agg(*span, F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("hour"))).alias("billed"))
    by_day = by_type.groupBy("line_item_resource_id", "day").agg(
        F.max("line_item_usage_account_id").alias("account_id"),
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
        # lines without a start share one hour
        F.coalesce(F.bit_count(F.bit_or("billed")), F.lit(1)).alias("hours"),
        F.collect_set("product_usagetype").alias("types"),
    )
    return by_day.groupBy("line_item_resource_id").agg(
        F.max("account_id").alias("account_id"),
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
        F.sum("hours").alias("billed_hours"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("usage_types"),
    )


def capacity_cost_by_account_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's monthly bill and the part spent on provisioned capacity."""
    current = line_ops.current_lines(inputs.usage_lines(spark, tables_dir))
    capacity = capacity_usage_types()
    return current.groupBy(
        F.col("line_item_usage_account_id").alias("account_id"), month_of("line_item_usage_start_date").alias("month")
    ).agg(
        F.sum("line_item_unblended_cost").alias("total_cost"),
        F.coalesce(F.sum(F.when(capacity, F.col("line_item_unblended_cost"))), F.lit(0.0)).alias("capacity_cost"),
        F.coalesce(F.sum(F.when(capacity, F.col("line_item_usage_amount"))), F.lit(0.0)).alias("capacity_units"),
    )


def billed_vs_list_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed on-demand cost against the list price, per account, SKU and month."""
    usage = inputs.usage_lines(spark, tables_dir)
    current = line_ops.current_lines(
        usage,
        (F.col("line_item_line_item_type") == "Usage")
        & (F.col("pricing_term") == "OnDemand")
        & F.col("line_item_usage_amount").isNotNull()
        & F.col("product_sku").isNotNull(),
    )
    rates = on_demand_rate(normalize_rates(inputs.raw_rates(spark, tables_dir))).where(F.col("rate").isNotNull())
    priced = current.join(rates.select(F.col("sku").alias("product_sku"), "rate"), "product_sku", "inner")
    agg = priced.groupBy(
        F.col("line_item_usage_account_id").alias("account_id"),
        "product_sku",
        month_of("line_item_usage_start_date").alias("month"),
    ).agg(
        F.sum("line_item_unblended_cost").alias("billed"),
        F.sum(F.col("line_item_usage_amount") * F.col("rate")).alias("listed"),
    )
    return agg.withColumn("difference", F.col("billed") - F.col("listed"))


def cost_by_team_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost, lines and resources per owning team, with messy team tags normalised.

    Lines are first aggregated per raw tag, so only the distinct tags pass
    through the Python normaliser; tag-resource pairs are made distinct
    before they are mapped to teams and counted.
    """
    tag = "resource_tags_user_team"
    current = line_ops.current_lines(inputs.usage_lines(spark, tables_dir))
    per_tag = current.groupBy(tag).agg(
        F.sum("line_item_unblended_cost").alias("cost"), F.count(F.lit(1)).alias("lines")
    )
    teams = per_tag.select(tag, normalized_team(tag).alias("team"))
    costs = (
        per_tag.join(teams, per_tag[tag].eqNullSafe(teams[tag]))
        .groupBy("team")
        .agg(F.sum("cost").alias("cost"), F.sum("lines").alias("lines"))
    )
    pairs = current.where(F.col("line_item_resource_id").isNotNull()).select(tag, "line_item_resource_id").distinct()
    resources = (
        pairs.join(teams, pairs[tag].eqNullSafe(teams[tag]))
        .select("team", "line_item_resource_id")
        .distinct()
        .groupBy("team")
        .agg(F.count(F.lit(1)).alias("resources"))
    )
    return costs.join(resources, "team", "left").select(
        "team", "cost", F.col("lines").cast("long").alias("lines"),
        F.coalesce(F.col("resources"), F.lit(0)).cast("long").alias("resources"),
    )


# ---------------------------------------------------------------------------
# SQL (DuckDB, over the tables as views) stating what the jobs above
# return; the test suite compares each job with it.

CURRENT_LINES_SQL = """
current_lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY delivered_at DESC) AS rn
        FROM usage_lines
    ) WHERE rn = 1
)
"""

CAPACITY_TYPE_SQL = r"regexp_matches(product_usagetype, '\b(ReadCapacityUnit-Hrs|WriteCapacityUnit-Hrs)')"

CURATE_USAGE_REPORT_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT * FROM current_lines
"""

DUPLICATE_LINE_ITEMS_SQL = """
SELECT line_item_id, delivered_at, count(*) AS copies
FROM usage_lines GROUP BY ALL HAVING count(*) > 1
"""

RESTATED_LINE_ITEMS_SQL = """
WITH versions AS (
    SELECT DISTINCT ON (line_item_id, delivered_at) line_item_id, delivered_at,
           line_item_usage_amount AS amount, line_item_unblended_cost AS cost
    FROM usage_lines
)
SELECT line_item_id, count(*) AS versions,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at,
       arg_min_null(amount, delivered_at) AS first_amount, arg_max_null(amount, delivered_at) AS last_amount,
       arg_min_null(cost, delivered_at) AS first_cost, arg_max_null(cost, delivered_at) AS last_cost,
       arg_max_null(cost, delivered_at) - arg_min_null(cost, delivered_at) AS cost_change
FROM versions GROUP BY line_item_id HAVING count(*) >= 2
"""

REPORT_FRESHNESS_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT line_item_usage_account_id, max(line_item_usage_start_date) AS latest_usage_start,
       max(delivered_at) AS latest_delivery, count(*) AS lines,
       count(*) FILTER (WHERE product_servicecode = 'KeyValueDB' AND {CAPACITY_TYPE_SQL}) AS capacity_lines
FROM current_lines GROUP BY ALL
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH firsts AS (
    SELECT line_item_id, arg_min(line_item_usage_start_date, delivered_at) AS start_date, min(delivered_at) AS first_at
    FROM usage_lines GROUP BY line_item_id
),
lags AS (
    SELECT CAST(floor(date_diff('microsecond', start_date, first_at) / 3600000000.0 / 24.0) AS BIGINT) AS lag_days
    FROM firsts
),
per_lag AS (SELECT lag_days, count(*) AS lines FROM lags GROUP BY lag_days)
SELECT lag_days, lines, lines / sum(lines) OVER () AS share,
       sum(lines) OVER (ORDER BY lag_days) / sum(lines) OVER () AS cumulative_share
FROM per_lag
"""

VALIDATE_PLAN_REQUESTS_SQL = """
WITH known AS (SELECT DISTINCT line_item_usage_account_id AS account_id FROM usage_lines),
ordered AS (
    SELECT r.*, k.account_id IS NOT NULL AS is_known,
           row_number() OVER (PARTITION BY r.account_id, r.start_date, r.end_date, r.block_size
                              ORDER BY r.requested_at, r.request_id) AS nth
    FROM plan_requests r LEFT JOIN known k ON k.account_id = r.account_id
),
reasons AS (
    SELECT request_id,
           CASE WHEN end_date <= start_date THEN 'empty_window'
                WHEN block_size <= 0 THEN 'bad_block'
                WHEN NOT is_known THEN 'unknown_account'
                WHEN nth > 1 THEN 'repeat' END AS reason
    FROM ordered
)
SELECT request_id, reason IS NULL AS valid, reason FROM reasons
"""

USAGE_TYPE_CATALOG_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT product_usagetype,
       CASE WHEN NOT {CAPACITY_TYPE_SQL} THEN 'other'
            WHEN regexp_matches(product_usagetype, '\\bReadCapacityUnit-Hrs') THEN 'read_capacity'
            ELSE 'write_capacity' END AS kind,
       max(product_servicecode) AS servicecode, count(*) AS lines,
       count(DISTINCT line_item_usage_account_id) AS accounts, sum(line_item_usage_amount) AS total_amount
FROM current_lines WHERE product_usagetype IS NOT NULL GROUP BY product_usagetype
"""

CAPACITY_COST_BY_ACCOUNT_MONTH_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT line_item_usage_account_id AS account_id, CAST(date_trunc('month', line_item_usage_start_date) AS DATE) AS month,
       sum(line_item_unblended_cost) AS total_cost,
       coalesce(sum(line_item_unblended_cost) FILTER (WHERE product_servicecode = 'KeyValueDB' AND {CAPACITY_TYPE_SQL}), 0.0) AS capacity_cost,
       coalesce(sum(line_item_usage_amount) FILTER (WHERE product_servicecode = 'KeyValueDB' AND {CAPACITY_TYPE_SQL}), 0.0) AS capacity_units
FROM current_lines GROUP BY ALL
"""

BILLED_VS_LIST_COST_SQL = f"""
WITH {CURRENT_LINES_SQL},
rate AS (
    SELECT sku, max(TRY_CAST(priceperunit AS DOUBLE)) AS rate FROM rate_card
    WHERE coalesce(termtype, '') = 'OnDemand' AND coalesce(endingrange, '') = 'Inf'
      AND NOT contains(coalesce(pricedescription, ''), '(free tier)')
    GROUP BY sku
)
SELECT c.line_item_usage_account_id AS account_id, c.product_sku,
       CAST(date_trunc('month', c.line_item_usage_start_date) AS DATE) AS month,
       sum(c.line_item_unblended_cost) AS billed, sum(c.line_item_usage_amount * r.rate) AS listed,
       sum(c.line_item_unblended_cost) - sum(c.line_item_usage_amount * r.rate) AS difference
FROM current_lines c JOIN rate r ON r.sku = c.product_sku
WHERE c.line_item_line_item_type = 'Usage' AND c.pricing_term = 'OnDemand'
  AND c.line_item_usage_amount IS NOT NULL AND r.rate IS NOT NULL
GROUP BY ALL
"""

QUARANTINE_USAGE_LINES_SQL = f"""
WITH {CURRENT_LINES_SQL},
checked AS (
    SELECT line_item_id, line_item_usage_account_id,
           CASE WHEN line_item_usage_amount IS NULL THEN 'null_amount'
                WHEN regexp_matches(pricing_term, '^\\s*$') THEN 'blank_pricing_term'
                WHEN product_region = '' AND line_item_line_item_type NOT IN ('Tax', 'Credit') THEN 'blank_region'
                WHEN line_item_line_item_type IN ('Usage', 'DiscountedUsage') AND line_item_resource_id IS NULL THEN 'no_resource'
                WHEN line_item_usage_amount < 0 AND line_item_line_item_type <> 'Refund' THEN 'negative_amount'
                WHEN NOT (line_item_usage_end_date > line_item_usage_start_date) THEN 'bad_interval' END AS reason
    FROM current_lines
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

TABLE_LIFESPANS_SQL = f"""
WITH {CURRENT_LINES_SQL},
kv AS (
    SELECT *, date_trunc('hour', line_item_usage_start_date) AS hour FROM current_lines
    WHERE product_servicecode = 'KeyValueDB' AND line_item_resource_id IS NOT NULL
)
SELECT line_item_resource_id, max(line_item_usage_account_id) AS account_id, min(hour) AS first_hour,
       max(hour) AS last_hour, count(DISTINCT hour) AS billed_hours,
       coalesce(list_sort(list(DISTINCT product_usagetype) FILTER (WHERE product_usagetype IS NOT NULL)), []) AS usage_types
FROM kv GROUP BY line_item_resource_id
"""
