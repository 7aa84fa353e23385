"""Text normalisation that Spark's built-in functions do not cover."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

UNTAGGED = "untagged"


def canonical_tag(value: str | None) -> str:
    """NFC form, surrounding white space removed, full Unicode case folding; '' and NULL are untagged."""
    if value is None:
        return UNTAGGED
    text = unicodedata.normalize("NFC", unicodedata.normalize("NFC", value).strip().casefold())
    return text if text else UNTAGGED


def _tag_normaliser():
    """Build the pandas UDF as a closure, so executors unpickle it without importing this package."""

    def canonical(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(v):
            if v is None or (isinstance(v, float) and v != v):
                return UNTAGGED
            text = ud.normalize("NFC", ud.normalize("NFC", v).strip().casefold())
            return text if text else UNTAGGED

        return values.map(one)

    return pandas_udf(canonical, StringType())


_canonical_tags = _tag_normaliser()


def normalized_team(c: str | Column) -> Column:
    """Canonical team tag, evaluated in Arrow batches.

    Spark has no Unicode normalisation or case folding built in, so this is
    a vectorised pandas UDF; callers apply it to distinct tags only.
    """
    col = F.col(c) if isinstance(c, str) else c
    return _canonical_tags(col)
