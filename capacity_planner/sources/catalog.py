"""Catalog declarations: the database, the raw price-list table over CSV and the offers table."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from capacity_planner.schemas import OFFER_SCHEMA, RAW_PRICE_COLUMNS

RAW_TABLE = "price_list_raw"
OFFERS_TABLE = "price_list_formatted"


def _ddl_columns(names_types: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in names_types)


def register_tables(spark: SparkSession, database: str, root: str) -> dict[str, str]:
    """Declare ``database`` with an external raw table over ``<root>/raw`` (CSV) and an offers
    table over ``<root>/formatted`` (gzip Parquet).  Returns the qualified table names.

    The raw table binds the 24 columns by position as strings, in the price
    list's quoting dialect; header lines are dropped by the readers, not by
    the table.
    """
    raw_cols = _ddl_columns([(c, "STRING") for c in RAW_PRICE_COLUMNS])
    offer_cols = _ddl_columns([(f.name, f.dataType.simpleString()) for f in OFFER_SCHEMA.fields])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{os.path.join(root, 'database')}'")
    raw = f"`{database}`.`{RAW_TABLE}`"
    offers = f"`{database}`.`{OFFERS_TABLE}`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {raw} ({raw_cols}) USING csv "
        f"OPTIONS (header 'false', quote '\"', escape '\"', mode 'PERMISSIVE') "
        f"LOCATION '{os.path.join(root, 'raw')}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {offers} ({offer_cols}) USING parquet "
        f"OPTIONS (compression 'gzip') LOCATION '{os.path.join(root, 'formatted')}'"
    )
    return {"raw": f"{database}.{RAW_TABLE}", "offers": f"{database}.{OFFERS_TABLE}"}
