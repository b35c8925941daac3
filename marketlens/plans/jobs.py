"""Runnable jobs: each reads the nine tables under ``data_dir`` and returns one report.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` so a scheduler can
run any of them by name; the operators they call take a :class:`Tables` bundle and
can be composed directly.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.lookups import holidays_around
from marketlens.operators import (
    addresses,
    anomaly,
    backlog,
    backtest,
    categories,
    dashboards,
    delivery,
    delivery_risk,
    forecast,
    fulfillment,
    geography,
    marts,
    orders,
    payments,
    promises,
    quality,
    regional,
    reviews,
    sellers,
    sites,
    stock_classes,
    timeseries,
)
from marketlens.plans import pipeline, quarantine
from marketlens.sources import fs
from marketlens.sources.store import TableStore, written
from marketlens.sources.tables import read_tables
from marketlens.streaming import daily_counts, order_ingest


LOG = logging.getLogger("marketlens")


def _t(spark: SparkSession, data_dir: str):
    return read_tables(spark, data_dir)


# ------------------------------------------------------------------ audits
def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.row_counts(_t(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_violations(_t(spark, data_dir))


def order_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.order_null_profile(_t(spark, data_dir))


def product_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.product_null_profile(_t(spark, data_dir))


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_orders(_t(spark, data_dir))


def multi_review_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.multi_review_orders(_t(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_coverage(_t(spark, data_dir))


def impossible_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.impossible_deliveries(_t(spark, data_dir))


def impossible_carrier_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.impossible_carrier_timing(_t(spark, data_dir))


def orphaned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphaned_items(_t(spark, data_dir))


def items_missing_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.items_missing_product(_t(spark, data_dir))


def items_missing_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.items_missing_seller(_t(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_distribution(_t(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_outliers(_t(spark, data_dir))


def invalid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_amounts(_t(spark, data_dir))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine.quarantine_invalid_rows(_t(spark, data_dir), fs.run_dir(spark, "quarantine_invalid_rows"))


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run keeps its results as a published table of its own."""
    store = TableStore(spark, os.path.join(fs.run_dir(spark, "data_quality_audit"), "store"))
    store.publish("data_quality_audit", quality.data_quality_audit(_t(spark, data_dir)))
    return store.read("data_quality_audit")


# ------------------------------------------------------------------ fulfilment
def fulfillment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.fulfillment_kpis(_t(spark, data_dir))


def monthly_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.monthly_fulfillment(_t(spark, data_dir))


def status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.status_funnel(_t(spark, data_dir))


def lead_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.lead_time_distribution(_t(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.weekend_vs_weekday(_t(spark, data_dir))


# ------------------------------------------------------------------ delivery
def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_performance(_t(spark, data_dir))


def delay_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delay_by_state(_t(spark, data_dir))


def delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delay_by_category(_t(spark, data_dir))


def seasonal_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.seasonal_delays(_t(spark, data_dir))


def delay_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delay_by_weight(_t(spark, data_dir))


def carrier_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.carrier_handoff(_t(spark, data_dir))


# ------------------------------------------------------------------ regional
def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional.revenue_by_state(_t(spark, data_dir))


def monthly_growth_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional.monthly_growth_by_state(_t(spark, data_dir))


def supply_demand_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional.supply_demand_gap(_t(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional.top_cities(_t(spark, data_dir))


def order_value_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional.order_value_by_region(_t(spark, data_dir))


# ------------------------------------------------------------------ categories
def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.top_categories(_t(spark, data_dir))


def category_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_fulfillment(_t(spark, data_dir))


def review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.review_distribution(_t(spark, data_dir))


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.price_bands(_t(spark, data_dir))


def top_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.top_category_trend(_t(spark, data_dir))


# ------------------------------------------------------------------ marts
def exec_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.exec_kpis(_t(spark, data_dir)).orderBy("order_month")


def exec_kpis_one_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.exec_kpis(_t(spark, data_dir), one_review_per_order=True).orderBy("order_month")


def _by_revenue(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("total_revenue").desc(), F.col("state").asc_nulls_last())


def regional_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_revenue(marts.regional_demand(_t(spark, data_dir)))


def regional_demand_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_revenue(marts.regional_demand_named(_t(spark, data_dir)))


def category_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.category_daily_orders(_t(spark, data_dir)).orderBy("order_date", "category")


# ------------------------------------------------------------------ sellers
def seller_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.seller_metrics(_t(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.seller_scorecard(_t(spark, data_dir)).orderBy("performance_rank", "seller_id")


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.top_sellers(_t(spark, data_dir))


def bottom_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.bottom_sellers(_t(spark, data_dir))


def seller_state_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.seller_state_performance(_t(spark, data_dir))


def seller_scorecard_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.seller_scorecard_mart(_t(spark, data_dir)).orderBy("performance_rank", "seller_id")


def seller_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.seller_leaderboard(sellers.seller_scorecard_mart(_t(spark, data_dir)))


def seller_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.seller_quadrants(sellers.seller_scorecard_mart(_t(spark, data_dir)))


def seller_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.seller_distribution(sellers.seller_scorecard_mart(_t(spark, data_dir)))


def approx_unique_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional.approx_unique_customers_by_state(_t(spark, data_dir))


def approx_median_order_value_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional.approx_median_order_value_by_state(_t(spark, data_dir))


# ------------------------------------------------------------------ dashboards
def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.kpi_trend(marts.exec_kpis(_t(spark, data_dir)))


def kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.kpi_tiles(marts.exec_kpis(_t(spark, data_dir)))


def state_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.state_comparison(marts.regional_demand(_t(spark, data_dir)))


def region_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.region_order_value(marts.regional_demand(_t(spark, data_dir)))


# ------------------------------------------------------------------ series and models
def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.category_daily_orders(_t(spark, data_dir))


def top_demand_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.top_series(_daily(spark, data_dir), ["category"], 5)


def dense_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.dense_daily_series(_daily(spark, data_dir), n=5).orderBy("category", "order_date")


def holiday_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    dense = written(timeseries.dense_daily_series(_daily(spark, data_dir), n=5), "daily-series")
    first, last = dense.agg(F.min("order_date"), F.max("order_date")).first()
    return timeseries.holiday_indicators(dense, timeseries.holidays_frame(spark, holidays_around(first, last) if first else []))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_totals(_daily(spark, data_dir)).orderBy("order_date")


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = anomaly.anomaly_features(timeseries.daily_totals(_daily(spark, data_dir)))
    return feats.drop("_rolling_7d_avg_r", "_rolling_30d_avg_r").orderBy("order_date")


def _forecast_or_report(spark: SparkSession, dense: DataFrame) -> DataFrame:
    """The forecast of the dense series; when no series qualifies, an empty result and a warning."""
    dense = written(dense, "daily-series")
    if dense.isEmpty():
        LOG.warning("no category series has enough history to forecast; nothing was forecast")
        return spark.createDataFrame([], forecast.FORECAST_SCHEMA)
    return forecast.demand_forecast(dense)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast_or_report(spark, timeseries.dense_daily_series(_daily(spark, data_dir), n=5))


def forecast_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast_or_report(spark, timeseries.dense_daily_series(_daily(spark, data_dir), n=None))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    dense = written(timeseries.fill_daily_gaps(_daily(spark, data_dir), ["category"]), "daily-series")
    return backtest.forecast_backtest(dense).orderBy("category", "cutoff_date")


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted model stays in the run's folder; see ``delivery_risk`` for scoring with one from before."""
    return delivery_risk.late_delivery_risk(_t(spark, data_dir), os.path.join(fs.run_dir(spark, "late_delivery_risk"), "model"))


def daily_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.anomaly_flags(timeseries.daily_totals(_daily(spark, data_dir)))


def anomaly_flags_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.anomaly_flags_by_series(_daily(spark, data_dir), ["category"], min_days=30)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.anomaly_summary(daily_anomaly_flags(spark, data_dir))


def forecast_with_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = _daily(spark, data_dir)
    fc = forecast.demand_forecast(timeseries.dense_daily_series(daily, n=5))
    flags = anomaly.anomaly_flags(timeseries.daily_totals(daily))
    return dashboards.forecast_with_anomalies(fc, flags)


# ------------------------------------------------------------------ publishing, exports, streams
def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, os.path.join(fs.run_dir(spark, "publish_marts"), "store"))
    return pipeline.publish_marts(_t(spark, data_dir), store)


def export_dashboard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.build_and_export(_t(spark, data_dir), fs.run_dir(spark, "export_dashboard_files"))


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fs.run_dir(spark, "stream_order_ingest")
    source = os.path.join(data_dir, "purchase_orders.parquet")
    order_ingest.ingest_orders(spark, source, os.path.join(run, "orders"), os.path.join(run, "checkpoint"))
    return order_ingest.current_orders(spark, os.path.join(run, "orders"))


def stream_daily_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fs.run_dir(spark, "stream_daily_order_counts")
    source = os.path.join(data_dir, "purchase_orders.parquet")
    daily_counts.stream_daily_counts(spark, source, os.path.join(run, "counts"), os.path.join(run, "checkpoint"))
    return daily_counts.current_counts(spark, os.path.join(run, "counts"))


# ------------------------------------------------------------------ payments, reviews, customers
def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_mix(_t(spark, data_dir))


def review_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_response_time(_t(spark, data_dir))


def repeat_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional.repeat_customers_by_state(_t(spark, data_dir))


def late_dispatch_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.late_dispatch_by_seller(_t(spark, data_dir))


def _zip_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "zip_prefixes.parquet"))


def misplaced_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads table ``zip_prefixes`` (one point for each zip code) beside the marketplace tables."""
    return geography.misplaced_geolocation(_t(spark, data_dir), _zip_prefixes(spark, data_dir))


def warehouse_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads table ``zip_prefixes`` (one point for each zip code) beside the marketplace tables."""
    return sites.warehouse_sites(_t(spark, data_dir), _zip_prefixes(spark, data_dir))


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table is published under its name, replacing an older version, and read back."""
    store = TableStore(spark, os.path.join(fs.run_dir(spark, "order_facts"), "store"))
    store.publish("order_facts", orders.order_table(_t(spark, data_dir)))
    return store.read("order_facts")


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_reconciliation(_t(spark, data_dir))


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.shipping_lanes(_t(spark, data_dir))


def delay_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads table ``zip_prefixes`` (one point for each zip code) beside the marketplace tables."""
    return delivery.delay_by_distance(_t(spark, data_dir), _zip_prefixes(spark, data_dir))


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return backlog.order_backlog(_t(spark, data_dir)).orderBy("day")


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_classes.product_abc_classes(_t(spark, data_dir)).orderBy("revenue_rank")


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_words(_t(spark, data_dir))


def clean_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes ``clean_customers`` and ``clean_sellers`` and returns the addresses of both."""
    store = TableStore(spark, os.path.join(fs.run_dir(spark, "clean_addresses"), "store"))
    parts = []
    for table, rows in addresses.clean_addresses(_t(spark, data_dir)).items():
        store.publish(f"clean_{table}", rows)
        one = table.removesuffix("s")
        columns = [F.col(f"{one}_{name}").alias(name) for name in ("id", *addresses.PLACE)]
        parts.append(store.read(f"clean_{table}").select(F.lit(table).alias("table_name"), *columns))
    return parts[0].unionByName(parts[1])


def promise_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was learned stays published in the run's folder, for ``promises.suggested_dates``."""
    return promises.promise_dates(_t(spark, data_dir), TableStore(spark, os.path.join(fs.run_dir(spark, "promise_dates"), "store")))
