"""Line-item curation: current versions, repeats, restatements and quality checks.

A usage report arrives as many deliveries.  A later delivery can restate a
line item (same ``line_item_id``, later ``delivered_at``), and a delivery can
be loaded twice (exact repeats).  The *current* line items are the latest
version of each id, each once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capacity_planner.functions.columns import hour_of, hours_between
from capacity_planner.functions.joins import dealt_out

ID = "line_item_id"
VERSION = "delivered_at"


def current_lines(usage: DataFrame, where: Column | None = None) -> DataFrame:
    """The latest version of every line item, each once; optionally only those matching ``where``.

    One shuffle by line item id brings its versions together, and each task ranks a
    bounded number of them.  With a predicate, which reaches the Parquet reader, matching rows
    are ranked among the ids and delivery times of all versions: a row is current when no later version of its id
    exists, whatever that later version looks like, so the result equals filtering the
    current table.
    """
    latest = F.col(VERSION).desc()
    if where is None:
        w = Window.partitionBy(ID).orderBy(latest)
        ranked = dealt_out(usage, usage.count(), ID).withColumn("__v", F.row_number().over(w))
        return ranked.where(F.col("__v") == 1).drop("__v")
    known = usage.where(F.col(ID).isNotNull() & F.col(VERSION).isNotNull())
    empty = [F.lit(None).cast(f.dataType).alias(f.name) if f.name not in (ID, VERSION) else F.col(f.name) for f in usage.schema]
    versions = known.select(*empty, F.lit(False).alias("__matches"))
    marked = known.where(where).withColumn("__matches", F.lit(True)).union(versions)
    # Rows equal in id and delivery time are copies of one version.
    w = Window.partitionBy(ID).orderBy(latest, F.col("__matches").desc())
    ranked = dealt_out(marked, usage.count(), ID).withColumn("__v", F.row_number().over(w))
    return ranked.where((F.col("__v") == 1) & F.col("__matches")).drop("__v", "__matches")


def duplicate_line_items(usage: DataFrame) -> DataFrame:
    """Line versions delivered more than once; rows equal in id and delivery time are equal throughout."""
    return (
        usage.groupBy(ID, VERSION)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(ID, VERSION, "copies")
    )


def restated_line_items(usage: DataFrame) -> DataFrame:
    """Line items delivered in at least two versions, with the first and last amount and cost."""
    versions = usage.select(ID, VERSION, "line_item_usage_amount", "line_item_unblended_cost").dropDuplicates(
        [ID, VERSION]
    )
    per_id = versions.groupBy(ID).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(F.struct("line_item_usage_amount", "line_item_unblended_cost", VERSION), VERSION).alias("first"),
        F.max_by(F.struct("line_item_usage_amount", "line_item_unblended_cost", VERSION), VERSION).alias("last"),
    )
    return per_id.where(F.col("versions") >= 2).select(
        ID,
        "versions",
        F.col(f"first.{VERSION}").alias("first_delivered_at"),
        F.col(f"last.{VERSION}").alias("last_delivered_at"),
        F.col("first.line_item_usage_amount").alias("first_amount"),
        F.col("last.line_item_usage_amount").alias("last_amount"),
        F.col("first.line_item_unblended_cost").alias("first_cost"),
        F.col("last.line_item_unblended_cost").alias("last_cost"),
        (F.col("last.line_item_unblended_cost") - F.col("first.line_item_unblended_cost")).alias("cost_change"),
    )


def first_deliveries(usage: DataFrame) -> DataFrame:
    """The earliest version of every line item."""
    return usage.groupBy(ID).agg(
        F.min(VERSION).alias(VERSION),
        F.min_by("line_item_usage_start_date", VERSION).alias("line_item_usage_start_date"),
    )


def late_arrival_profile(usage: DataFrame) -> DataFrame:
    """Share of line items by whole days between usage start and first delivery."""
    first = first_deliveries(usage)
    lags = first.select(
        F.floor(hours_between(F.col(VERSION), F.col("line_item_usage_start_date")) / F.lit(24.0)).alias("lag_days")
    )
    per_lag = lags.groupBy("lag_days").agg(F.count(F.lit(1)).alias("lines"))
    total = per_lag.agg(F.sum("lines")).scalar()
    # One row per distinct lag in days: a small table, so the running sum
    # over it in lag order touches at most a few hundred rows.
    running = F.sum("lines").over(Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0))
    return per_lag.select(
        F.col("lag_days").cast("long").alias("lag_days"),
        "lines",
        (F.col("lines") / total).alias("share"),
        (running / total).alias("cumulative_share"),
    )


# Checks of a current line item, in order; the first failure is its reason.
def line_quality_reason() -> Column:
    amount = F.col("line_item_usage_amount")
    item_type = F.col("line_item_line_item_type")
    term = F.col("pricing_term")
    region = F.col("product_region")
    return (
        F.when(amount.isNull(), F.lit("null_amount"))
        .when(F.coalesce(term.rlike(r"^\s*$"), F.lit(False)), F.lit("blank_pricing_term"))
        .when((region == "") & ~F.coalesce(item_type.isin("Tax", "Credit"), F.lit(False)), F.lit("blank_region"))
        .when(
            F.coalesce(item_type.isin("Usage", "DiscountedUsage"), F.lit(False))
            & F.col("line_item_resource_id").isNull(),
            F.lit("no_resource"),
        )
        .when((amount < 0) & ~F.coalesce(item_type == "Refund", F.lit(False)), F.lit("negative_amount"))
        .when(
            ~F.coalesce(F.col("line_item_usage_end_date") > F.col("line_item_usage_start_date"), F.lit(False)),
            F.lit("bad_interval"),
        )
    )


def quarantine_lines(current: DataFrame) -> DataFrame:
    """Current line items that fail a check, with the first failed check."""
    return (
        current.select(ID, "line_item_usage_account_id", line_quality_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def report_freshness(current: DataFrame, capacity: Column) -> DataFrame:
    """Per account: how far usage reaches, the last delivery and line counts."""
    return current.groupBy("line_item_usage_account_id").agg(
        F.max("line_item_usage_start_date").alias("latest_usage_start"),
        F.max(VERSION).alias("latest_delivery"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(capacity, F.lit(1))).alias("capacity_lines"),
    )


def with_hour(lines: DataFrame) -> DataFrame:
    """Adds the usage hour (start time truncated to the hour) of each line."""
    return lines.withColumn("hour", hour_of("line_item_usage_start_date"))
