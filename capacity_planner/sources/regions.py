"""Region lookup: usage-type prefix to region code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_planner.functions.columns import region_prefix

# The provider's published prefixes, as (prefix, region code).  The empty
# prefix stands for usage types without one, billed in us-east-1.  Used when
# a deployment has no region table of its own.
PUBLIC_REGION_PREFIXES = [
    ("", "us-east-1"),
    ("USE1", "us-east-1"),
    ("USE2", "us-east-2"),
    ("USW1", "us-west-1"),
    ("USW2", "us-west-2"),
    ("UGW1", "us-gov-west-1"),
    ("UGE1", "us-gov-east-1"),
    ("CAN1", "ca-central-1"),
    ("AFS1", "af-south-1"),
    ("APN1", "ap-northeast-1"),
    ("APN2", "ap-northeast-2"),
    ("APN3", "ap-northeast-3"),
    ("APS1", "ap-southeast-1"),
    ("APS2", "ap-southeast-2"),
    ("APS4", "ap-southeast-3"),
    ("APS3", "ap-south-1"),
    ("APE1", "ap-east-1"),
    ("SAE1", "sa-east-1"),
    ("EU", "eu-west-1"),
    ("EUC1", "eu-central-1"),
    ("EUW2", "eu-west-2"),
    ("EUW3", "eu-west-3"),
    ("EUN1", "eu-north-1"),
    ("EUS1", "eu-south-1"),
    ("MES1", "me-south-1"),
    ("CNN1", "cn-north-1"),
    ("CNN2", "cn-northwest-1"),
]


def region_table(spark: SparkSession) -> DataFrame:
    """The built-in prefix table as ``(abbr, region_code)``."""
    return spark.createDataFrame(PUBLIC_REGION_PREFIXES, "abbr string, region_code string")


def prefix_lookup(regions: DataFrame) -> DataFrame:
    """``(abbr, region_code)`` from a region table, one row per prefix.

    A region table holds one row per region prefix of the provider, a few
    dozen at most, so it is broadcast to every join that uses it.
    """
    return F.broadcast(regions.select("abbr", "region_code").dropDuplicates(["abbr"]))


def attach_region(df: DataFrame, regions: DataFrame, usage_type_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the region code of the usage type's prefix, NULL for unknown prefixes."""
    lookup = prefix_lookup(regions).withColumnRenamed("region_code", out_col)
    return (
        df.withColumn("__abbr", region_prefix(usage_type_col))
        .join(lookup, F.col("__abbr") == F.col("abbr"), "left")
        .drop("__abbr", "abbr")
    )
