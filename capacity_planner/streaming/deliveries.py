"""Structured Streaming over usage-report deliveries.

Report files land in a folder and are read as a stream.  What a restatement replaces is
known from Spark's state store, which keeps a row per line item on the executors' disks, so no
micro-batch reads earlier deliveries again and memory doesn't bound the number of line items:

* `CurrentLines` keeps the latest version of every line item.  It needs no state: every micro-batch adds its
  own latest versions, which are merged by line item when the table is read.
* `HourlyUsage` keeps hourly capacity usage.  Every micro-batch adds its changes by hour: a
  restatement takes the old amount out and puts its own in.
* `Recommendation` sizes one account anew after every delivery, from its window's lines alone.

Progress lives in stream checkpoints.  What a micro-batch writes counts once however often it
is there, so a batch written again after a failure changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_planner.functions.columns import hour_of
from capacity_planner.operators.lines import ID, VERSION, current_lines
from capacity_planner.operators.series import capacity_predicate, window_predicate
from capacity_planner.params import DEFAULT_SERVICE_CODE, PlanParams
from capacity_planner.schemas import USAGE_LINE_COLUMNS, USAGE_LINE_SCHEMA
from capacity_planner.sources.tables import newest_version, write_version

BATCH = "batch_id"
HOURLY_KEYS = ["account_id", "product_region", "product_usagetype", "hour"]

# State on disk with a bounded cache; each micro-batch saves only what it changed.
STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}


def delivery_stream(spark: SparkSession, landing_path: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of delivered usage-report rows from Parquet files landing in `landing_path`."""
    source = spark.readStream.schema(USAGE_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    return source.parquet(landing_path)


def run_available(spark: SparkSession, writer, checkpoint: str) -> None:
    """Process everything available now and stop; a later call with this checkpoint goes on from there."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        # a query keeps the settings that it started with
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def _add_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("append").parquet(os.path.join(path, f"{BATCH}={batch_id}"))


class CurrentLines:
    """The latest version of every line item, each once."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir = spark, state_dir
        self.path = os.path.join(state_dir, "lines")

    def run(self, deliveries: DataFrame) -> None:
        def merge(delivered: DataFrame, batch_id: int) -> None:
            _add_batch(current_lines(delivered.select(*USAGE_LINE_COLUMNS)), self.path, batch_id)

        run_available(self.spark, deliveries.writeStream.foreachBatch(merge), os.path.join(self.state_dir, "checkpoint"))

    def result(self) -> DataFrame:
        return current_lines(self.spark.read.parquet(self.path).select(*USAGE_LINE_COLUMNS))


class HourlyUsage:
    """Hourly capacity usage per account, region, usage type and hour.

    With `cutoff_hours`, a version counts only if it was delivered at most so long after its
    usage hour.  A line item without such a version is dropped, and counted as
    dropped in the hour of its latest version.
    """

    def __init__(self, spark: SparkSession, state_dir: str, cutoff_hours: int | None = None, service_code: str = DEFAULT_SERVICE_CODE):
        self.spark, self.state_dir = spark, state_dir
        self.hourly = os.path.join(state_dir, "hourly")
        self.cutoff_hours, self.service_code = cutoff_hours, service_code

    def _versions(self, deliveries: DataFrame) -> DataFrame:
        """Line versions with their rank; versions in time outrank late ones, later versions earlier ones."""
        hour = hour_of("line_item_usage_start_date")
        in_time = F.lit(True)
        if self.cutoff_hours is not None:
            limit = hour + F.make_dt_interval(F.lit(0), F.lit(self.cutoff_hours))
            in_time = F.coalesce(F.col(VERSION) <= limit, F.lit(False))
        capacity = F.coalesce(capacity_predicate(self.service_code), F.lit(False))
        amount = F.coalesce("line_item_usage_amount", F.lit(0.0))
        return deliveries.select(
            ID,
            F.struct(
                F.struct(in_time.alias("in_time"), VERSION).alias("rank"),
                # other lines count nowhere, so their state is the rank alone
                F.when(
                    capacity,
                    F.struct(
                        F.col("line_item_usage_account_id").alias("account_id"),
                        "product_region",
                        "product_usagetype",
                        hour.alias("hour"),
                        F.when(in_time, amount).otherwise(0.0).alias("usage"),
                        in_time.cast("long").alias("lines"),
                        (~in_time).cast("long").alias("dropped"),
                    ),
                ).alias("counts"),
            ).alias("version"),
        )

    def run(self, deliveries: DataFrame) -> None:
        # Spark keeps a micro-batch's time in the checkpoint, so a batch that is run again sees the same
        seen = self._versions(deliveries).withColumn("seen", F.current_timestamp())
        known = seen.groupBy(ID).agg(F.collect_set(F.struct("seen", "version")).alias("known"))

        def add_changes(touched: DataFrame, batch_id: int) -> None:
            now = F.array_max("known.seen")
            old = F.array_max(F.transform(F.filter("known", lambda v: v["seen"] < F.col("now")), lambda v: v["version"]))
            each = touched.withColumn("now", now).select(old.alias("old"), F.array_max("known.version").alias("new"))
            signed = [F.struct(F.lit(sign).alias("sign"), F.col(c).alias("line")) for sign, c in ((-1, "old"), (1, "new"))]
            changes = each.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.inline(F.array(*signed)))
            changes = changes.select("sign", "line.counts.*").where("lines + dropped > 0")
            sums = [F.sum(F.col("sign") * F.col(c)).alias(c) for c in ("usage", "lines", "dropped")]
            _add_batch(changes.groupBy(*HOURLY_KEYS).agg(*sums), self.hourly, batch_id)

        run_available(self.spark, known.writeStream.outputMode("update").foreachBatch(add_changes), os.path.join(self.state_dir, "checkpoint"))

    def result(self) -> DataFrame:
        """Hours with a line: `usage`, `lines` and `dropped`."""
        sums = F.struct("usage", "lines", "dropped")
        once = self.spark.read.parquet(self.hourly).groupBy(*HOURLY_KEYS, BATCH).agg(F.max(sums).alias("sums"))
        totals = [F.sum(f"sums.{c}").alias(c) for c in ("usage", "lines", "dropped")]
        return once.groupBy(*HOURLY_KEYS).agg(*totals).where("lines > 0 OR dropped > 0")


class Recommendation:
    """One account's recommendation, replaced after every delivery."""

    def __init__(self, spark: SparkSession, state_dir: str, offers: DataFrame, params: PlanParams):
        self.spark, self.state_dir, self.offers, self.params = spark, state_dir, offers, params
        self.path = os.path.join(state_dir, "recommendation")

    def run(self, deliveries: DataFrame) -> None:
        from capacity_planner.plans.sizing_jobs import recommend_for_account

        scope = capacity_predicate(self.params.service_code) & window_predicate(self.params.start_ts, self.params.end_ts)
        if self.params.account_id is not None:
            scope = scope & (F.col("line_item_usage_account_id") == self.params.account_id)
        lines = os.path.join(self.state_dir, "lines")

        def size(latest: DataFrame, batch_id: int) -> None:
            # a line item that left the window is kept too, so that its earlier version no longer counts
            touched = latest.where("concerned").select(ID, f"line.{VERSION}", "line.rest.*")
            _add_batch(touched.select(*USAGE_LINE_COLUMNS), lines, batch_id)
            known = self.spark.read.parquet(lines).select(*USAGE_LINE_COLUMNS)
            write_version(recommend_for_account(known, self.offers, self.params), self.path)

        # of other lines, only the version matters: it may replace one in scope.  Their state holds nothing else
        concerned = F.coalesce(scope, F.lit(False))
        rest = F.when(concerned, F.struct(*[c for c in USAGE_LINE_COLUMNS if c not in (ID, VERSION)])).alias("rest")
        versions = deliveries.select(ID, F.struct(VERSION, rest).alias("version"), concerned.alias("concerned"))
        latest = versions.groupBy(ID).agg(F.max("version").alias("line"), F.max("concerned").alias("concerned"))
        run_available(self.spark, latest.writeStream.outputMode("update").foreachBatch(size), os.path.join(self.state_dir, "checkpoint"))

    def result(self) -> DataFrame:
        return self.spark.read.parquet(newest_version(self.spark, self.path))
