"""A price load from two CSV files with header lines to a stored table, rejects included."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from capacity_planner.plans import inputs, pricing_jobs
from capacity_planner.sources.price_list import read_price_list_csv, write_price_list_csv
from capacity_planner.sources.tables import scratch_path


def test_load_creates_then_appends_and_keeps_rejects(spark, sf0001):
    raw = inputs.raw_rates(spark, sf0001)
    broken = inputs.rate_rows(spark, sf0001).limit(1).withColumn("priceperunit", F.lit("free"))  # made up for the test
    raw = raw.union(broken)
    folder = scratch_path(spark, "test-prices")
    for name in "ab":
        write_price_list_csv(raw.coalesce(1), os.path.join(folder, name))
    files = os.path.join(folder, "*")
    assert read_price_list_csv(spark, files).count() == 2 * (inputs.rate_rows(spark, sf0001).count() + 1)
    table, rejects = f"offers_{uuid.uuid4().hex}", os.path.join(folder, "rejected")
    regions = inputs.regions(spark, sf0001)
    pricing_jobs.load_price_list(spark, os.path.join(folder, "a"), table, regions, rejects, os.path.join(folder, "offers"))
    once, rejected = spark.table(table).count(), spark.read.parquet(rejects).count()
    pricing_jobs.load_price_list(spark, os.path.join(folder, "b"), table, regions, rejects)
    assert spark.table(table).count() == 2 * once > 0
    assert spark.read.parquet(rejects).count() == 2 * rejected > 0


def test_outer_spaces_survive_the_files(spark, sf0001):
    one = inputs.rate_rows(spark, sf0001).limit(1).toPandas().assign(pricedescription=' "a", b ')
    path = scratch_path(spark, "test-spaces")
    write_price_list_csv(spark.createDataFrame(one), path)
    assert read_price_list_csv(spark, path).first().pricedescription == ' "a", b '
