"""The bulk price list: CSV files of rate rows with six header lines each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_planner.functions.columns import blank_as_empty
from capacity_planner.schemas import RAW_PRICE_COLUMNS, RAW_PRICE_SCHEMA, RATE_TERM_TYPES

# CSV dialect of the published price list: every field double-quoted,
# quotes inside a field doubled.
PRICE_LIST_CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "multiLine": "false",
}


def drop_header_lines(raw: DataFrame) -> DataFrame:
    """Keep only rate rows.

    Each price-list file opens with format, disclaimer, publication date,
    version and offer-code lines and a column-name row.  Their term type is
    not a rate term, so a filter removes them whatever the number of files
    or splits, where skipping a fixed number of lines would only work for
    the first split of each file.
    """
    return raw.where(F.col("termtype").isin(*RATE_TERM_TYPES))


def empty_for_null(raw: DataFrame) -> DataFrame:
    """Read empty fields as '' whether the file or table stores them as NULL or ''."""
    return raw.select(*[blank_as_empty(c).alias(c) for c in RAW_PRICE_COLUMNS])


def read_price_list_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read price-list CSV files by position into the 24 string columns, without header lines."""
    raw = spark.read.schema(RAW_PRICE_SCHEMA).options(**PRICE_LIST_CSV_OPTIONS).csv(path)
    return empty_for_null(drop_header_lines(raw))


def write_price_list_csv(raw: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rate rows as quoted CSV in the price-list dialect (no header line)."""
    (
        raw.select(*RAW_PRICE_COLUMNS)
        .write.mode(mode)
        .options(**PRICE_LIST_CSV_OPTIONS)
        .option("quoteAll", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
