"""How well the demand forecast would have done at past dates, against repeating the last week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.forecast import DEFAULT_SETTINGS, ForecastSettings, forecast_series
from marketlens.operators.timeseries import DATE


def cutoffs(dense: DataFrame, days_before_end: Sequence[int], min_days: int) -> DataFrame:
    """``category, cutoff_date``: dates so many days before each series' last, where at least
    ``min_days`` days of history end."""
    spans = dense.groupBy("category").agg(F.min(DATE).alias("first"), F.max(DATE).alias("last"))
    at = spans.select("category", "first", F.explode(F.array(*[F.date_sub("last", days) for days in days_before_end])).alias("cutoff_date"))
    return at.where(F.datediff("cutoff_date", "first") + 1 >= min_days).select("category", "cutoff_date")


def forecast_backtest(
    dense: DataFrame, days_before_end: Sequence[int] = (90, 180, 270), min_days: int = 180, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row for each zero-filled series and cutoff: orders in the following ``settings.horizon`` days,
    mean absolute errors of the forecast and of the week before the cutoff repeated, and the percentage
    of days within the forecast's bounds.

    Each cutoff is a series of its own, fitted in parallel with all others. It holds the days up
    to the cutoff only, so no forecast can see later ones.
    """
    at = cutoffs(dense, days_before_end, min_days)
    name = F.concat_ws("|", F.col("cutoff_date").cast("string"), "category")
    history = dense.join(at, "category").where(F.col(DATE) <= F.col("cutoff_date")).withColumn("series", name)
    forecasts = forecast_series(history, key="series", settings=settings).where("is_forecast").select(
        F.substring("category", 1, 10).cast("date").alias("cutoff_date"), F.expr("substring(category, 12)").alias("category"), DATE, "forecast", "lower_bound", "upper_bound"
    )
    weekday = F.pmod(F.datediff(DATE, "cutoff_date") - 1, F.lit(7))
    orders = lambda day, value: dense.select("category", F.col(DATE).alias(day), F.col("daily_orders").alias(value))
    days = forecasts.withColumn("week_before", F.date_add(F.date_sub("cutoff_date", 6), weekday))
    days = days.join(orders(DATE, "actual"), ["category", DATE]).join(orders("week_before", "naive"), ["category", "week_before"])
    return days.groupBy("category", "cutoff_date").agg(
        F.sum("actual").alias("actual_orders"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("model_mae"),
        F.avg(F.abs(F.col("naive") - F.col("actual")).cast("double")).alias("naive_mae"),
        (100.0 * F.count_if(F.col("actual").between(F.col("lower_bound"), F.col("upper_bound"))) / F.count(F.lit(1))).alias("within_bounds_pct"),
    )
