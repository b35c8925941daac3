"""Dashboard datasets derived from the marts: KPI trend and tiles, state and region views,
and the forecast blended with the anomaly flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import expressions as E
from marketlens.operators.base import attach_scalars
from marketlens.operators.stats import rank_desc

DEC2 = T.DecimalType(20, 2)
DEC1 = T.DecimalType(20, 1)


def _units(c, dtype=DEC2, scale=100):
    """A rounded double as exact integer units of its last decimal place."""
    return (F.col(c).cast(dtype) * scale).cast(E.BIG)


def kpi_trend(exec_kpis: DataFrame, on_track: float = 90.0, at_risk: float = 75.0) -> DataFrame:
    """Monthly volume with its overall mean, revenue and an on-time status band."""
    totals = exec_kpis.agg(F.sum("total_orders").alias("_s"), F.count(F.lit(1)).alias("_n")).select(
        E.round_ratio(F.col("_s"), F.col("_n"), 2).alias("mean_monthly_orders")
    )
    rate = F.col("on_time_delivery_rate_pct")
    status = F.when(rate >= on_track, "On Track").when(rate >= at_risk, "At Risk").otherwise("Critical")
    return attach_scalars(exec_kpis, totals).select(
        "order_month", "total_orders", "mean_monthly_orders", "total_revenue", "on_time_delivery_rate_pct",
        status.alias("on_time_status"),
    ).orderBy("order_month")


def kpi_tiles(exec_kpis: DataFrame) -> DataFrame:
    """One row of headline tiles from the monthly mart (rates weighted by delivered orders)."""
    delivered = F.col("delivered_orders")
    rate, lead = F.col("on_time_delivery_rate_pct"), F.col("avg_lead_time_days")
    agg = exec_kpis.agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum(_units("total_revenue")).alias("revenue_cents"),
        F.sum(delivered).alias("delivered"),
        F.sum(F.when(rate.isNotNull(), _units("on_time_delivery_rate_pct") * delivered)).alias("rate_w"),
        F.sum(F.when(rate.isNotNull(), delivered)).alias("rate_n"),
        F.sum(F.when(lead.isNotNull(), _units("avg_lead_time_days", DEC1, 10) * delivered)).alias("lead_w"),
        F.sum(F.when(lead.isNotNull(), delivered)).alias("lead_n"),
    )
    return agg.select(
        F.col("total_orders").cast("long"),
        E.round_ratio(F.col("revenue_cents"), F.lit(100), 2).alias("total_revenue"),
        E.pct(F.col("delivered"), F.col("total_orders")).alias("fulfillment_rate_pct"),
        E.round_ratio(F.col("rate_w"), F.col("rate_n") * F.lit(100), 2).alias("on_time_delivery_rate_pct"),
        E.round_ratio(F.col("lead_w"), F.col("lead_n") * F.lit(10), 1).alias("avg_lead_time_days"),
    )


def state_comparison(regional: DataFrame) -> DataFrame:
    """States ranked by revenue, with late rate against the unweighted national mean."""
    national = regional.agg(
        F.sum(_units("late_delivery_rate_pct")).alias("_s"), F.count("late_delivery_rate_pct").alias("_n")
    ).select(E.round_ratio(F.col("_s"), F.col("_n") * F.lit(100), 2).alias("national_late_rate_pct"))
    ranked = rank_desc(regional, "total_revenue", "revenue_rank", nulls_first=True)
    out = attach_scalars(ranked, national)
    gap = (F.col("late_delivery_rate_pct").cast(DEC2) - F.col("national_late_rate_pct").cast(DEC2)).cast("double")
    return out.select(
        "state", "total_revenue", "revenue_rank", "late_delivery_rate_pct", "national_late_rate_pct",
        gap.alias("late_rate_gap"),
    ).orderBy("revenue_rank", F.col("state").asc_nulls_last())


def region_order_value(regional: DataFrame) -> DataFrame:
    """Order value per region: total revenue over total orders."""
    agg = regional.groupBy("region").agg(
        F.sum("total_orders").alias("total_orders"), F.sum(_units("total_revenue")).alias("revenue_cents")
    )
    return agg.select(
        "region",
        F.col("total_orders").cast("long"),
        E.round_ratio(F.col("revenue_cents"), F.lit(100), 2).alias("total_revenue"),
        E.round_ratio(F.col("revenue_cents"), F.col("total_orders") * F.lit(100), 2).alias("avg_order_value"),
    ).orderBy("region")


def forecast_with_anomalies(forecast: DataFrame, flags: DataFrame, category: str | None = None) -> DataFrame:
    """Forecast rows with that day's anomaly fields and the last actual date of their category."""
    f = forecast if category is None else forecast.where(F.col("category") == category)
    a = flags.select("order_date", "is_anomaly", "anomaly_type", "anomaly_score", "rolling_7d_avg")
    joined = f.join(a, "order_date", "left")
    last_actual = F.max(F.when(~F.col("is_forecast"), F.col("order_date"))).over(Window.partitionBy("category"))
    return joined.withColumn("last_actual_date", last_actual).select(
        "order_date", "actual_orders", "forecast", "lower_bound", "upper_bound", "is_forecast", "category",
        "is_anomaly", "anomaly_type", "anomaly_score", "rolling_7d_avg", "last_actual_date",
    )
