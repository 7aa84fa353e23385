"""Forecasts and level shifts of hourly capacity series.

The forecast is each hour of the week's mean usage, moved on by the series'
growth; both come from grouped means and are projected over future hours
generated per series.  Level shifts compare the mean daily usage of the weeks before and
after each day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capacity_planner.functions.columns import ntz_literal, safe_divide

WEEK = 7 * 24

def hour_step():
    return F.expr("INTERVAL 1 HOUR")


def _how(hour_col: str = "hour"):
    return (F.lit(24) * F.weekday(F.col(hour_col)) + F.hour(F.col(hour_col))).cast("int")


def forecast_hours(
    filled: DataFrame, origin: dt.datetime, horizon_start: dt.datetime, horizon_hours: int, keys: Sequence[str]
) -> DataFrame:
    """Projected hourly usage of every series for ``horizon_hours`` hours from ``horizon_start``.

    usage(t) = m + b * (t - c), floored at 0: m and c are the mean usage and time of that hour of
    the week over the history, and b is the series' growth per hour, fitted to the differences between
    equal hours of the week.  A weekly shape therefore never passes for growth.  An hour of
    the week that the history lacks gets the mean of the others.
    """
    t = F.timestamp_diff("HOUR", ntz_literal(origin), F.col("hour")).cast("double")
    slots = filled.groupBy(*keys, _how().alias("how")).agg(
        F.avg("usage").alias("level"),
        F.avg(t).alias("middle"),
        (F.covar_pop(F.col("usage"), t) * F.count(F.lit(1))).alias("together"),
        (F.var_pop(t) * F.count(F.lit(1))).alias("spread"),
    )
    known = F.map_from_entries(F.collect_list(F.struct("how", F.struct("level", "middle"))))
    growth = F.coalesce(safe_divide(F.sum("together"), F.sum("spread")), F.lit(0.0))
    series = slots.groupBy(*keys).agg(growth.alias("growth"), F.avg("level").alias("mean"), known.alias("known"))
    # a series' 168 slots stay in its row, so that future hours need no join
    slot = F.transform(F.sequence(F.lit(0), F.lit(WEEK - 1)), lambda how: F.try_element_at("known", how))
    start = ntz_literal(horizon_start)
    last = ntz_literal(horizon_start + dt.timedelta(hours=horizon_hours - 1))
    future = series.withColumn("slot", slot).select("*", F.explode(F.sequence(start, last, hour_step())).alias("hour"))
    projected = future.withColumn("slot", F.get("slot", _how()))
    value = F.coalesce(F.col("slot.level") + F.col("growth") * (t - F.col("slot.middle")), F.col("mean"))
    return projected.select(*keys, "hour", F.greatest(value, F.lit(0.0)).alias("usage"))


def forecast_errors(filled: DataFrame, origin: dt.datetime, n_hours: int, keys: Sequence[str], least_weeks: int = 4) -> DataFrame:
    """Mean errors of week-long forecasts made at the end of every week, and of repeating the last week.

    Each week from number ``least_weeks`` on (counted from 0 at ``origin``) is forecast by the
    rule of ``forecast_hours`` from the weeks before it alone.  With whole weeks, that fit needs only the running
    sums of each hour of the week, so all forecasts come from one pass over the hours.
    """
    t = F.timestamp_diff("HOUR", ntz_literal(origin), F.col("hour"))
    whole = filled.select(*keys, "usage", F.floor(t / WEEK).alias("week"), (t % WEEK).alias("slot")).where(F.col("week") < n_hours // WEEK)
    past = Window.partitionBy(*keys, "slot").orderBy("week")
    before = past.rowsBetween(Window.unboundedPreceding, -1)
    middle = (F.col("week") - 1) / 2
    known = whole.select(
        "*",
        F.lag("usage").over(past).alias("repeated"),
        F.avg("usage").over(before).alias("level"),
        (F.sum(F.col("week") * F.col("usage")).over(before) - middle * F.sum("usage").over(before)).alias("together"),
    ).where(F.col("week") >= least_weeks)
    # the squared distances of week numbers 0 to w - 1 from their middle add up to w (w^2 - 1) / 12
    spread = WEEK * F.col("week") * (F.col("week") * F.col("week") - 1) / 12
    growth = F.sum("together").over(Window.partitionBy(*keys, "week")) / spread
    forecast = F.greatest(F.col("level") + growth * (F.col("week") - middle), F.lit(0.0))
    return known.withColumn("forecast", forecast).groupBy(*keys).agg(
        F.floor(F.count(F.lit(1)) / WEEK).alias("origins"),
        F.avg("usage").alias("mean_usage"),
        F.avg(F.abs(F.col("forecast") - F.col("usage"))).alias("forecast_error"),
        F.avg(F.abs(F.col("repeated") - F.col("usage"))).alias("repeat_error"),
    )


def level_shifts(filled: DataFrame, keys: Sequence[str], days: int = 7, min_z: float = 4.0) -> DataFrame:
    """Days where the mean daily usage of the next ``days`` days departs from the previous ``days``.

    A day is a change point when the two means differ by more than
    ``min_z`` standard errors and the difference is the largest within
    ``days`` days either side (all tied days are reported).  Windows are range frames over the day
    number, partitioned by series.
    """
    daily = filled.groupBy(*keys, F.to_date("hour").alias("day")).agg(F.sum("usage").alias("daily"))
    daily = daily.withColumn("__d", F.datediff(F.col("day"), F.lit(dt.date(1970, 1, 1))))
    w = Window.partitionBy(*keys).orderBy("__d")
    before = w.rangeBetween(-days, -1)
    after = w.rangeBetween(0, days - 1)
    stats = daily.select(
        *keys,
        "day",
        "__d",
        F.avg("daily").over(before).alias("mean_before"),
        F.avg("daily").over(after).alias("mean_after"),
        F.var_pop("daily").over(before).alias("__vb"),
        F.var_pop("daily").over(after).alias("__va"),
        F.count(F.lit(1)).over(before).alias("__nb"),
        F.count(F.lit(1)).over(after).alias("__na"),
    )
    se = F.sqrt(F.col("__vb") / F.col("__nb") + F.col("__va") / F.col("__na"))
    shift = F.col("mean_after") - F.col("mean_before")
    scored = stats.where((F.col("__nb") == days) & (F.col("__na") == days)).select(
        *keys,
        "day",
        "__d",
        "mean_before",
        "mean_after",
        shift.alias("shift"),
        # Rounded, so days whose scores differ only by floating-point noise tie.
        F.round(F.when(se > 0, F.abs(shift) / se), 6).alias("z"),
    )
    near = Window.partitionBy(*keys).orderBy("__d").rangeBetween(-days, days)
    peaks = scored.withColumn("__best", F.max("z").over(near))
    return peaks.where((F.col("z") > min_z) & (F.col("z") == F.col("__best"))).select(
        *keys, F.col("day").alias("change_day"), "mean_before", "mean_after", "shift", "z"
    )
