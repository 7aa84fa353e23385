"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from capacity_planner.params import CAPACITY_USAGE_PATTERN, READ_CAPACITY_PATTERN

# A usage type's region prefix: 2-3 ASCII letters and optional digits before
# its first hyphen, e.g. "NAW2" in "NAW2-ReadCapacityUnit-Hrs".
REGION_PREFIX_PATTERN = r"^([A-Za-z]{2,3}[0-9]*)-"


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp-without-zone literal.

    Built from its text, so the session time zone cannot shift it (a Python
    ``datetime`` literal is a zoned instant, converted again on the cast).
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def blank_as_empty(c: str | Column) -> Column:
    """Treat NULL and '' alike by mapping NULL to ''."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def parse_double(c: str | Column) -> Column:
    """Decimal text as a double; NULL when it does not parse."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("double")


def hour_of(ts: str | Column) -> Column:
    """Truncate a timestamp without time zone to its hour, keeping the type.

    ``date_trunc`` returns a session-zone timestamp and would shift hours
    that fall into a daylight-saving gap; building the value from its parts
    does not depend on the session time zone.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0)
    )


def day_of(ts: str | Column) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col)


def month_of(ts: str | Column) -> Column:
    """First day of the month of a timestamp or date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(col), "month")


def is_capacity_usage_type(c: str | Column = "product_usagetype") -> Column:
    """True for provisioned read or write capacity usage types (case-sensitive)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(CAPACITY_USAGE_PATTERN), F.lit(False))


def capacity_kind(c: str | Column = "product_usagetype") -> Column:
    """'read_capacity', 'write_capacity' or 'other'."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(~is_capacity_usage_type(col), F.lit("other"))
        .when(col.rlike(READ_CAPACITY_PATTERN), F.lit("read_capacity"))
        .otherwise(F.lit("write_capacity"))
    )


def region_prefix(c: str | Column = "usagetype") -> Column:
    """The region prefix of a usage type, or '' when it has none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.regexp_extract(col, REGION_PREFIX_PATTERN, 1), F.lit(""))


def lease_years(c: str | Column = "leasecontractlength") -> Column:
    """Leading digits of a lease length such as '1yr', '3yr' or '10yr'."""
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(col, r"^(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator / denominator)


def offer_key(term: Column, option: Column, offering_class: Column) -> Column:
    """'<years>::<OPTION without spaces>::<CLASS>', e.g. '1::HEAVYUTILIZATION::STANDARD'.

    ``concat`` keeps NULL when any part is NULL, unlike ``concat_ws``.
    """
    return F.concat(
        term.cast("string"),
        F.lit("::"),
        F.upper(F.replace(option, F.lit(" "), F.lit(""))),
        F.lit("::"),
        F.upper(offering_class),
    )


def hours_between(later: Column, earlier: Column) -> Column:
    """Hours, with fraction, from ``earlier`` to ``later`` (timestamps without zone)."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(3_600_000_000.0)


def nearest_rank(p: float, n: int | Column) -> Column:
    """1-based ascending rank ceil(p * n) of the nearest-rank percentile."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.ceil(F.lit(float(p)) * n_col.cast("double")).cast("long")
