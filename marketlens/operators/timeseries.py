"""Daily series: candidate selection, zero-filled calendars, history checks, totals, holidays.

A series is one category (or the whole marketplace) over calendar days, so every
per-series group is bounded by the number of days in the calendar, not by the
number of orders behind it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.lookups import HOLIDAY_LOWER_WINDOW, HOLIDAY_UPPER_WINDOW, to_date

DATE = "order_date"


def top_series(daily: DataFrame, keys: Sequence[str] = ("category",), n: int | None = 5, value: str = "daily_orders") -> DataFrame:
    """The ``n`` series with the largest summed ``value`` (ties by key), with their date span.

    ``n=None`` keeps every series.
    """
    keys = list(keys)
    totals = daily.groupBy(*keys).agg(
        F.sum(value).cast("long").alias("total_orders"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )
    ordered = totals.orderBy(F.col("total_orders").desc(), *[F.col(k).asc_nulls_last() for k in keys])
    return ordered.limit(n) if n is not None else ordered


def by_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows by series key into a fixed number of partitions.

    Per-series work (windows, then a Python model per series) is CPU-heavy on small
    bytes; a fixed count keeps adaptive execution from merging the series into a few
    tasks, and every later per-series step reuses this one shuffle.
    """
    keys = list(keys)
    if not keys:
        return df
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys)


def fill_daily_gaps(
    daily: DataFrame,
    keys: Sequence[str] = ("category",),
    fill: Sequence[str] = ("daily_orders", "daily_revenue"),
    min_days: int | None = None,
) -> DataFrame:
    """Every calendar day from each series' own first to last date; missing values are 0.

    One window pass over the sparse rows: each row emits its own day plus the empty
    days before the series' next row, so no calendar spine is joined back. With
    ``min_days``, series spanning fewer days are dropped in the same pass.
    """
    keys = list(keys)
    by_series_window = Window.partitionBy(*keys) if keys else Window.partitionBy()
    x = by_series(daily, keys).select(
        *keys,
        DATE,
        *fill,
        F.lead(DATE).over(by_series_window.orderBy(DATE)).alias("_next"),
        F.min(DATE).over(by_series_window).alias("_first"),
        F.max(DATE).over(by_series_window).alias("_last"),
    )
    if min_days is not None:
        x = x.where(F.datediff("_last", "_first") + 1 >= min_days)
    upto = F.coalesce(F.date_sub("_next", 1), F.col(DATE))
    x = x.select(*keys, F.col(DATE).alias("_row_date"), *fill, F.explode(F.sequence(F.col(DATE), upto)).alias(DATE))
    types = dict(daily.dtypes)
    own_day = F.col(DATE) == F.col("_row_date")
    return x.select(
        *keys,
        DATE,
        *[F.when(own_day, F.coalesce(F.col(c), F.lit(0).cast(types[c]))).otherwise(F.lit(0).cast(types[c])).alias(c) for c in fill],
    )


def require_history(dense: DataFrame, keys: Sequence[str] = ("category",), min_days: int = 180) -> DataFrame:
    """Drop series with fewer than ``min_days`` days (counted after filling)."""
    keys = list(keys)
    long_enough = dense.groupBy(*keys).agg(F.count(F.lit(1)).alias("_days")).where(F.col("_days") >= min_days)
    return dense.join(long_enough.select(*keys), keys, "left_semi")


def dense_daily_series(daily: DataFrame, n: int | None = 5, min_days: int = 180) -> DataFrame:
    """Zero-filled daily series of the top ``n`` categories with at least ``min_days`` days."""
    if n is not None:
        # At most n keys: a bounded broadcast.
        top = top_series(daily, ["category"], n).select("category")
        daily = daily.join(F.broadcast(top), "category", "left_semi")
    dense = fill_daily_gaps(daily, ["category"], min_days=min_days)
    return dense.select("category", DATE, F.col("daily_orders").cast("long"), F.col("daily_revenue").cast("double"))


def daily_totals(daily: DataFrame) -> DataFrame:
    """Orders and item revenue summed over categories per day, zero-filled over the whole range."""
    totals = daily.groupBy(DATE).agg(
        F.sum("daily_orders").cast("long").alias("daily_orders"),
        F.sum(F.col("daily_revenue").cast(T.DecimalType(20, 2))).alias("daily_revenue"),
    )
    filled = fill_daily_gaps(totals, [], ["daily_orders", "daily_revenue"])
    return filled.select(DATE, F.col("daily_orders").cast("long"), F.col("daily_revenue").cast("double"))


def holidays_frame(
    spark: SparkSession,
    holidays: Sequence[tuple[str, str | dt.date]],
    lower_window: int = HOLIDAY_LOWER_WINDOW,
    upper_window: int = HOLIDAY_UPPER_WINDOW,
) -> DataFrame:
    """The dated holiday list as ``holiday, ds, lower_window, upper_window``."""
    rows = [(name, to_date(day), lower_window, upper_window) for name, day in holidays]
    schema = "holiday string, ds date, lower_window int, upper_window int"
    return spark.createDataFrame(rows, schema)


def holiday_days(holidays: DataFrame) -> DataFrame:
    """Each holiday expanded to the days it affects: ``order_date, holiday`` (distinct)."""
    offsets = F.explode(F.sequence(F.col("lower_window"), F.col("upper_window")))
    expanded = holidays.select("holiday", "ds", offsets.alias("_off"))
    return expanded.select(F.date_add("ds", F.col("_off")).alias(DATE), "holiday").distinct()


def forecast_calendar(dense: DataFrame, keys: Sequence[str] = ("category",), horizon: int = 90) -> DataFrame:
    """Distinct calendar days covered by the series plus each series' ``horizon`` following days."""
    keys = list(keys)
    spans = dense.groupBy(*keys).agg(F.min(DATE).alias("_first"), F.max(DATE).alias("_last"))
    days = spans.select(F.explode(F.sequence("_first", F.date_add("_last", horizon))).alias(DATE))
    return days.distinct()


def holiday_indicators(dense: DataFrame, holidays: DataFrame, keys: Sequence[str] = ("category",), horizon: int = 90) -> DataFrame:
    """Holiday-affected days within the forecast calendar: ``order_date, holiday``."""
    calendar = forecast_calendar(dense, keys, horizon)
    return holiday_days(holidays).join(calendar, DATE, "left_semi").orderBy(DATE, "holiday")
