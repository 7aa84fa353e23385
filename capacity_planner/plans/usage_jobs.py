"""Jobs over capacity usage series: hourly usage, zero-filled hours and their shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capacity_planner.functions.columns import capacity_kind, day_of, ntz_literal
from capacity_planner.functions.joins import join_keys
from capacity_planner.operators import profiles
from capacity_planner.operators.lines import current_lines
from capacity_planner.operators.series import (
    SERIES,
    capacity_lines,
    capacity_usage_types,
    hourly_usage,
    window_predicate,
)
from capacity_planner.operators.sizing import dense_level_curve as dense_curve
from capacity_planner.operators.sizing import load_duration_curve as duration_curve
from capacity_planner.params import STANDARD_PLAN
from capacity_planner.plans import inputs
from capacity_planner.plans.series_sets import ACCOUNT_SERIES, span_series, standard_series


def capacity_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard account's current on-demand capacity line items in the window."""
    lines = capacity_lines(inputs.usage_lines(spark, tables_dir), STANDARD_PLAN)
    return lines.select(
        "line_item_id",
        "hour",
        "product_region",
        "product_usagetype",
        "product_sku",
        "line_item_resource_id",
        "line_item_usage_amount",
    )


def hourly_capacity_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity usage per region, usage type and hour, summed over the account's tables."""
    s = standard_series(spark, tables_dir)
    return s.hourly.select(*SERIES, "hour", "usage", "lines")


def zero_filled_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour of the window per series, 0 where nothing was billed."""
    s = standard_series(spark, tables_dir)
    return s.filled.select(*SERIES, "hour", "usage")


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: total, average, peak, busy hours, SKU, latest start and contributing tables."""
    s = standard_series(spark, tables_dir)
    return s.summary.select(
        *SERIES,
        "total_usage",
        "average_usage",
        "peak_usage",
        "busy_hours",
        "sku",
        "latest",
        "resource_ids",
    )


def load_duration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and observed hourly level: hours at or above it."""
    return duration_curve(standard_series(spark, tables_dir).filled)


def dense_level_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and every whole level between its minimum and maximum: hours at or above it."""
    return dense_curve(standard_series(spark, tables_dir).filled)


def block_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours each series spends at each whole number of blocks."""
    s = standard_series(spark, tables_dir)
    return profiles.block_histogram(s.filled, STANDARD_PLAN.block_size)


def usage_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank p50, p90, p95 and p99 of each series' hourly usage."""
    s = standard_series(spark, tables_dir)
    return profiles.nearest_rank_percentiles(s.filled, [0.5, 0.9, 0.95, 0.99], ["p50", "p90", "p95", "p99"])


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' peak hourly usage and every hour that reached it."""
    return profiles.peak_hours(standard_series(spark, tables_dir).filled)


def hour_of_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean usage by hour of the week per series."""
    return profiles.hour_of_week_profile(standard_series(spark, tables_dir).filled)


def idle_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' idle hours and its longest stretch without billed capacity."""
    return profiles.idle_runs(standard_series(spark, tables_dir).filled)


def busy_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of consecutive hours at or above each series' window average."""
    return profiles.busy_runs(standard_series(spark, tables_dir).filled)


def anomalous_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours more than three standard deviations from their series' mean."""
    return profiles.anomalous_hours(standard_series(spark, tables_dir).filled)


def usage_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line trend of every account's series over the whole span.

    Fitted from the busy hours with closed-form sums for the idle ones, so
    the span's zero-filled hours are never generated.
    """
    s = span_series(spark, tables_dir)
    trend = profiles.linear_trend_from_busy_hours(
        s.hourly, ntz_literal(s.params.start_ts), F.lit(s.params.hours), ACCOUNT_SERIES
    )
    return trend.withColumnRenamed("line_item_usage_account_id", "account_id")


def top_tables_by_usage(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The five tables with the most capacity usage in each series (a top-k report)."""
    lines = standard_series(spark, tables_dir).lines
    series_total = lines.groupBy(*SERIES).agg(F.sum("line_item_usage_amount").alias("__series_total"))
    per_table = (
        lines.where(F.col("line_item_resource_id").isNotNull())
        .groupBy(*SERIES, "line_item_resource_id")
        .agg(F.sum("line_item_usage_amount").alias("total"))
    )
    w = Window.partitionBy(*SERIES).orderBy(F.desc_nulls_last("total"), F.asc("line_item_resource_id"))
    ranked = per_table.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return join_keys(ranked, series_total, SERIES, "left").select(
        *SERIES,
        F.col("rank").cast("int").alias("rank"),
        "line_item_resource_id",
        "total",
        F.when(F.col("__series_total") != 0, F.col("total") / F.col("__series_total")).alias("share"),
    )


def resource_share_of_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table's share of its series' capacity usage; NULL resource ids form one group."""
    lines = standard_series(spark, tables_dir).lines
    per_table = lines.groupBy(*SERIES, "line_item_resource_id").agg(
        F.coalesce(F.sum("line_item_usage_amount"), F.lit(0.0)).alias("total"),
        F.count_distinct("hour").alias("busy_hours"),
    )
    series_total = F.sum("total").over(Window.partitionBy(*SERIES))
    return per_table.select(
        *SERIES,
        "line_item_resource_id",
        "total",
        F.when(series_total != 0, F.col("total") / series_total).alias("share"),
        "busy_hours",
    )


def existing_reservation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of capacity usage already covered by reservations, per account and series."""
    usage = inputs.usage_lines(spark, tables_dir)
    cond = capacity_usage_types() & window_predicate(STANDARD_PLAN.start_ts, STANDARD_PLAN.end_ts)
    lines = current_lines(usage, cond)
    amount = F.col("line_item_usage_amount")
    agg = lines.groupBy("line_item_usage_account_id", *SERIES).agg(
        F.coalesce(F.sum(F.when(F.col("pricing_term") == "Reserved", amount)), F.lit(0.0)).alias("reserved_amount"),
        F.coalesce(F.sum(F.when(F.col("pricing_term") == "OnDemand", amount)), F.lit(0.0)).alias("on_demand_amount"),
    )
    both = F.col("reserved_amount") + F.col("on_demand_amount")
    return agg.select(
        F.col("line_item_usage_account_id").alias("account_id"),
        *SERIES,
        "reserved_amount",
        "on_demand_amount",
        F.when(both != 0, F.col("reserved_amount") / both).alias("reserved_share"),
    )


def _all_capacity_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = capacity_lines(inputs.usage_lines(spark, tables_dir))
    return hourly_usage(lines, ACCOUNT_SERIES)


def daily_usage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly capacity usage of every account rolled up to UTC days."""
    hourly = _all_capacity_hourly(spark, tables_dir)
    return hourly.groupBy(*ACCOUNT_SERIES, day_of("hour").alias("day")).agg(
        F.sum("usage").alias("total"),
        F.max("usage").alias("peak"),
        F.count(F.lit(1)).alias("busy_hours"),
    ).withColumnRenamed("line_item_usage_account_id", "account_id")


def top_accounts_by_capacity(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The accounts with the most provisioned capacity used over all the data (a top-k report)."""
    lines = capacity_lines(inputs.usage_lines(spark, tables_dir))
    kind = capacity_kind("product_usagetype")
    amount = F.col("line_item_usage_amount")
    per_account = lines.groupBy("line_item_usage_account_id").agg(
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("units"),
        F.coalesce(F.sum(F.when(kind == "read_capacity", amount)), F.lit(0.0)).alias("read_units"),
        F.coalesce(F.sum(F.when(kind == "write_capacity", amount)), F.lit(0.0)).alias("write_units"),
    )
    # One row per account after the aggregation; the global order is a
    # range-partitioned sort whose limit keeps only the top rows per task.
    w = Window.orderBy(F.desc("units"), F.asc("line_item_usage_account_id"))
    top_rows = per_account.orderBy(F.desc("units"), F.asc("line_item_usage_account_id")).limit(top)
    return top_rows.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("line_item_usage_account_id").alias("account_id"),
        "units",
        "read_units",
        "write_units",
    )


# ---------------------------------------------------------------------------
# SQL (DuckDB, over the tables as views) stating what the jobs above
# return; the test suite compares each job with it.

# Current line items: the latest delivery of every line item id, once.
CURRENT_LINES_SQL = """
current_lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY delivered_at DESC) AS rn
        FROM usage_lines
    ) WHERE rn = 1
)
"""

# Current on-demand provisioned capacity lines of every account and hour.
ALL_CAPACITY_SQL = CURRENT_LINES_SQL + r""",
all_capacity AS (
    SELECT *, date_trunc('hour', line_item_usage_start_date) AS hour FROM current_lines
    WHERE pricing_term = 'OnDemand' AND product_servicecode = 'KeyValueDB'
      AND regexp_matches(product_usagetype, '\b(ReadCapacityUnit-Hrs|WriteCapacityUnit-Hrs)')
)
"""

# The standard account's capacity lines in the standard window, hourly sums
# and every hour of the window per series, zero-filled.
STANDARD_SERIES_SQL = ALL_CAPACITY_SQL + """,
capacity AS (
    SELECT * FROM all_capacity
    WHERE line_item_usage_account_id = '704215586031'
      AND line_item_usage_start_date >= TIMESTAMP '2026-01-01'
      AND line_item_usage_start_date < TIMESTAMP '2026-01-31'
),
hourly AS (
    SELECT product_region, product_usagetype, hour,
           coalesce(sum(line_item_usage_amount), 0.0) AS usage, count(*) AS lines
    FROM capacity GROUP BY ALL
),
series AS (SELECT DISTINCT product_region, product_usagetype FROM capacity),
filled AS (
    SELECT s.product_region, s.product_usagetype, h.hour, coalesce(u.usage, 0.0) AS usage
    FROM series s
    CROSS JOIN (SELECT unnest(range(TIMESTAMP '2026-01-01', TIMESTAMP '2026-01-31', INTERVAL 1 HOUR)) AS hour) h
    LEFT JOIN hourly u
      ON u.product_region IS NOT DISTINCT FROM s.product_region
     AND u.product_usagetype IS NOT DISTINCT FROM s.product_usagetype
     AND u.hour = h.hour
)
"""

CAPACITY_LINE_ITEMS_SQL = f"""
WITH {STANDARD_SERIES_SQL}
SELECT line_item_id, hour, product_region, product_usagetype, product_sku, line_item_resource_id,
       line_item_usage_amount
FROM capacity
"""

HOURLY_CAPACITY_USAGE_SQL = f"""
WITH {STANDARD_SERIES_SQL}
SELECT * FROM hourly
"""

ZERO_FILLED_USAGE_SQL = f"""
WITH {STANDARD_SERIES_SQL}
SELECT * FROM filled
"""

SERIES_SUMMARY_SQL = f"""
WITH {STANDARD_SERIES_SQL},
totals AS (
    SELECT product_region, product_usagetype, sum(usage) AS total_usage, max(usage) AS peak_usage
    FROM filled GROUP BY ALL
),
lines AS (
    SELECT product_region, product_usagetype, max(product_sku) AS sku,
           max(line_item_usage_start_date) AS latest, count(DISTINCT hour) AS busy_hours,
           list_sort(list(DISTINCT line_item_resource_id) FILTER (WHERE line_item_resource_id IS NOT NULL)) AS resource_ids
    FROM capacity GROUP BY ALL
)
SELECT t.product_region, t.product_usagetype, t.total_usage, t.total_usage / 720 AS average_usage,
       t.peak_usage, l.busy_hours, l.sku, l.latest, coalesce(l.resource_ids, []) AS resource_ids
FROM totals t JOIN lines l
  ON l.product_region IS NOT DISTINCT FROM t.product_region
 AND l.product_usagetype IS NOT DISTINCT FROM t.product_usagetype
"""

LOAD_DURATION_CURVE_SQL = f"""
WITH {STANDARD_SERIES_SQL},
levels AS (SELECT DISTINCT product_region, product_usagetype, usage AS level FROM filled)
SELECT l.product_region, l.product_usagetype, l.level,
       (SELECT count(*) FROM filled f
         WHERE f.product_region IS NOT DISTINCT FROM l.product_region
           AND f.product_usagetype IS NOT DISTINCT FROM l.product_usagetype
           AND f.usage >= l.level) AS hours_at_or_above
FROM levels l
"""

BLOCK_HISTOGRAM_SQL = f"""
WITH {STANDARD_SERIES_SQL}
SELECT product_region, product_usagetype, CAST(floor(usage / 100) AS BIGINT) AS blocks, count(*) AS hours
FROM filled GROUP BY ALL
"""

USAGE_PERCENTILES_SQL = f"""
WITH {STANDARD_SERIES_SQL},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_region, product_usagetype ORDER BY usage) AS r
    FROM filled
)
SELECT product_region, product_usagetype,
       max(usage) FILTER (WHERE r = CAST(ceil(0.5 * 720) AS BIGINT)) AS p50,
       max(usage) FILTER (WHERE r = CAST(ceil(0.9 * 720) AS BIGINT)) AS p90,
       max(usage) FILTER (WHERE r = CAST(ceil(0.95 * 720) AS BIGINT)) AS p95,
       max(usage) FILTER (WHERE r = CAST(ceil(0.99 * 720) AS BIGINT)) AS p99
FROM ranked GROUP BY ALL
"""

PEAK_HOURS_SQL = f"""
WITH {STANDARD_SERIES_SQL}
SELECT product_region, product_usagetype, hour, usage AS peak FROM filled
QUALIFY usage = max(usage) OVER (PARTITION BY product_region, product_usagetype)
"""

HOUR_OF_WEEK_PROFILE_SQL = f"""
WITH {STANDARD_SERIES_SQL}
SELECT product_region, product_usagetype,
       CAST(24 * (isodow(hour) - 1) + hour(hour) AS INTEGER) AS how,
       avg(usage) AS mean_usage, count(*) AS hours
FROM filled GROUP BY ALL
"""

TOP_TABLES_BY_USAGE_SQL = f"""
WITH {STANDARD_SERIES_SQL},
per_table AS (
    SELECT product_region, product_usagetype, line_item_resource_id, sum(line_item_usage_amount) AS total
    FROM capacity WHERE line_item_resource_id IS NOT NULL GROUP BY ALL
),
series_total AS (
    SELECT product_region, product_usagetype, sum(line_item_usage_amount) AS st FROM capacity GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_region, product_usagetype
                                 ORDER BY total DESC NULLS LAST, line_item_resource_id) AS rank
    FROM per_table
)
SELECT r.product_region, r.product_usagetype, CAST(r.rank AS INTEGER) AS rank, r.line_item_resource_id, r.total,
       r.total / nullif(s.st, 0) AS share
FROM ranked r JOIN series_total s
  ON s.product_region IS NOT DISTINCT FROM r.product_region
 AND s.product_usagetype IS NOT DISTINCT FROM r.product_usagetype
WHERE r.rank <= 5
"""

RESOURCE_SHARE_OF_SERIES_SQL = f"""
WITH {STANDARD_SERIES_SQL},
per_table AS (
    SELECT product_region, product_usagetype, line_item_resource_id,
           coalesce(sum(line_item_usage_amount), 0.0) AS total, count(DISTINCT hour) AS busy_hours
    FROM capacity GROUP BY ALL
)
SELECT product_region, product_usagetype, line_item_resource_id, total,
       total / nullif(sum(total) OVER (PARTITION BY product_region, product_usagetype), 0) AS share, busy_hours
FROM per_table
"""

EXISTING_RESERVATION_COVERAGE_SQL = f"""
WITH {CURRENT_LINES_SQL},
lines AS (
    SELECT * FROM current_lines
    WHERE product_servicecode = 'KeyValueDB'
      AND regexp_matches(product_usagetype, '\\b(ReadCapacityUnit-Hrs|WriteCapacityUnit-Hrs)')
      AND line_item_usage_start_date >= TIMESTAMP '2026-01-01'
      AND line_item_usage_start_date < TIMESTAMP '2026-01-31'
),
agg AS (
    SELECT line_item_usage_account_id AS account_id, product_region, product_usagetype,
           coalesce(sum(line_item_usage_amount) FILTER (WHERE pricing_term = 'Reserved'), 0.0) AS reserved_amount,
           coalesce(sum(line_item_usage_amount) FILTER (WHERE pricing_term = 'OnDemand'), 0.0) AS on_demand_amount
    FROM lines GROUP BY ALL
)
SELECT *, reserved_amount / nullif(reserved_amount + on_demand_amount, 0) AS reserved_share FROM agg
"""

DAILY_USAGE_ROLLUP_SQL = f"""
WITH {ALL_CAPACITY_SQL},
hourly AS (
    SELECT line_item_usage_account_id AS account_id, product_region, product_usagetype, hour,
           coalesce(sum(line_item_usage_amount), 0.0) AS usage
    FROM all_capacity GROUP BY ALL
)
SELECT account_id, product_region, product_usagetype, CAST(hour AS DATE) AS day,
       sum(usage) AS total, max(usage) AS peak, count(*) AS busy_hours
FROM hourly GROUP BY ALL
"""

TOP_ACCOUNTS_BY_CAPACITY_SQL = f"""
WITH {ALL_CAPACITY_SQL},
per_account AS (
    SELECT line_item_usage_account_id AS account_id,
           coalesce(sum(line_item_usage_amount), 0.0) AS units,
           coalesce(sum(line_item_usage_amount) FILTER (WHERE regexp_matches(product_usagetype, '\\bReadCapacityUnit-Hrs')), 0.0) AS read_units,
           coalesce(sum(line_item_usage_amount) FILTER (WHERE NOT regexp_matches(product_usagetype, '\\bReadCapacityUnit-Hrs')), 0.0) AS write_units
    FROM all_capacity GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY units DESC, account_id) AS INTEGER) AS rank, account_id, units, read_units, write_units
FROM per_account
QUALIFY rank <= 20
"""
