"""Dealing rows out by key columns, and joins on them that treat NULL keys as equal.

Series keys come from the data (a NULL region is its own series), so an
equi-join on them must match NULL with NULL.  Spark plans ``<=>`` conditions
as ordinary hash or sort-merge join keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``left.join(right, keys, how)`` with NULL-safe key equality; keys appear once, from ``left``.

    Supports the join types that keep the left side's keys: inner, left,
    left_semi and left_anti.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti", "semi", "anti"):
        raise ValueError(f"unsupported join type {how!r}")
    keys = list(keys)
    renamed = right.select(*[right[c].alias(f"__rk_{c}") if c in keys else right[c] for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"__rk_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    return joined.drop(*[f"__rk_{k}" for k in keys])


# Rows that a task sorts on average at most, so that sorting them fits in its memory however large the table is.
ROWS_PER_TASK = 500_000


def dealt_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys``, over more tasks than usual if its work, given in ``rows``, needs them."""
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if rows <= usual * ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(-(-rows // ROWS_PER_TASK), *keys)
