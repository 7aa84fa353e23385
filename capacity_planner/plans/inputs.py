"""Inputs shared by the jobs: the tables of one folder, read with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capacity_planner.operators.pricing import format_price_list
from capacity_planner.schemas import RAW_PRICE_SCHEMA
from capacity_planner.sources.price_list import drop_header_lines, empty_for_null
from capacity_planner.sources.tables import read_table, table_path
from capacity_planner.sources.usage_report import read_usage_report


def raw_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rate table with its fixed 24-string schema, header lines included."""
    return spark.read.schema(RAW_PRICE_SCHEMA).parquet(table_path(tables_dir, "rate_card"))


def rate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate rows without the price-list header lines, empty fields as ''."""
    return empty_for_null(drop_header_lines(raw_rates(spark, tables_dir)))


def regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "region_prefixes")


def usage_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered usage-report row, all columns."""
    return read_table(spark, tables_dir, "usage_lines")


def sizing_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage report through the default column mapping, with line versions."""
    return read_usage_report(spark, table_path(tables_dir, "usage_lines"), with_versions=True)


def offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers formatted from the folder's rate card (not stored)."""
    return format_price_list(rate_rows(spark, tables_dir), regions(spark, tables_dir))
