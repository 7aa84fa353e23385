"""The formatted offers table: gzip Parquet, 19 columns in a fixed order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_planner.schemas import OFFER_COLUMNS, OFFER_SCHEMA
from capacity_planner.sources.tables import newest_version, write_version


def create_offers_table(offers: DataFrame, name: str, location: str) -> DataFrame:
    """Store ``offers`` as a new external table ``name`` at ``location``.

    Fails, and changes nothing, when the table already exists.
    """
    spark = offers.sparkSession
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name} already exists")
    (
        offers.select(*OFFER_COLUMNS)
        .write.format("parquet")
        .option("compression", "gzip")
        .option("path", location)
        .mode("errorifexists")
        .saveAsTable(name)
    )
    return spark.table(name)


def append_offers(offers: DataFrame, name: str, overwrite: bool = False) -> DataFrame:
    """Insert ``offers`` into the existing table ``name`` by column position.

    No key is checked, so loading the same price list twice stores every
    offer twice, as a repeated load does.  ``overwrite`` replaces the table's
    rows instead.
    """
    spark = offers.sparkSession
    offers.select(*OFFER_COLUMNS).write.insertInto(name, overwrite=overwrite)
    return spark.table(name)


def read_offers(spark: SparkSession, source: str) -> DataFrame:
    """Read a stored offers table by catalog name or Parquet path."""
    if "/" in source:
        return spark.read.schema(OFFER_SCHEMA).parquet(source)
    return spark.table(source).select(*OFFER_COLUMNS)


def offer_history(spark: SparkSession, path: str) -> DataFrame | None:
    """All offers stored by ``load_edition``: the 19 columns, the edition that brought each and, if gone, the one that ended it."""
    newest = newest_version(spark, path)
    return None if newest is None else spark.read.parquet(newest)


def current_offers(spark: SparkSession, path: str) -> DataFrame:
    """The offers of the latest edition alone, for sizing."""
    history = offer_history(spark, path)
    if history is None:
        raise FileNotFoundError(f"no price-list edition under {path}")
    return history.where(F.col("until").isNull()).select(*OFFER_COLUMNS)


def load_edition(offers: DataFrame, path: str, edition: int | None = None) -> DataFrame:
    """Make ``offers`` the current ones under ``path``, and keep replaced and withdrawn ones as history.

    Offers are the same when all their columns are equal, so a changed price
    ends one offer and begins another, repeated offers count once, and loading an
    edition again changes nothing.  Editions are numbered on unless told
    otherwise.  Returns the whole history.
    """
    spark = offers.sparkSession
    arriving = offers.select(*OFFER_COLUMNS, F.lit(None).cast("int").alias("since"), F.lit(True).alias("offered"))
    history = offer_history(spark, path)
    if history is None:
        edition, ended, known = edition or 1, None, arriving
    else:
        if edition is None:
            edition = history.agg(F.coalesce(F.max(F.greatest("since", "until")), F.lit(0))).first()[0] + 1
        ended = history.where(F.col("until").isNotNull())
        running = history.where(F.col("until").isNull())
        known = running.select(*OFFER_COLUMNS, "since", F.lit(False).alias("offered")).union(arriving)
    merged = known.groupBy(*OFFER_COLUMNS).agg(
        F.coalesce(F.min("since"), F.lit(edition)).alias("since"),
        F.when(~F.max("offered"), F.lit(edition)).alias("until"),
    )
    write_version(merged if ended is None else merged.union(ended.select(*merged.columns)), path)
    return offer_history(spark, path)
