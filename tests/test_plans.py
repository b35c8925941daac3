"""Physical-plan checks: filters and projections reach the scans, Python only in the models."""

import inspect
import os

import pytest

from marketlens.operators import quality
from marketlens.plans import jobs
from marketlens.sources.tables import read_tables

MODEL_JOBS = {
    "demand_forecast", "forecast_all_categories", "daily_anomaly_flags", "anomaly_flags_by_category",
    "anomaly_summary", "forecast_with_anomalies", "forecast_backtest",
}
SIDE_EFFECT_JOBS = {"publish_marts", "export_dashboard_files", "stream_order_ingest", "stream_daily_order_counts", "quarantine_invalid_rows", "order_facts", "data_quality_audit", "clean_addresses", "promise_dates", "warehouse_sites"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def report_jobs():
    return [
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in MODEL_JOBS | SIDE_EFFECT_JOBS
    ]


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", report_jobs())
def test_reports_stay_in_the_jvm(spark, sf, name):
    text = plan(getattr(jobs, name)(spark, sf))
    assert not any(node in text for node in PYTHON_NODES), name


def test_status_filter_is_pushed_to_the_scan(spark, sf):
    text = plan(jobs.delivery_performance(spark, sf))
    scans = [line for line in text.splitlines() if "purchase_orders.parquet" in line]
    assert scans and all("EqualTo(order_status,delivered)" in line.split("PushedFilters:")[1] for line in scans)
    assert all("order_approved_at" not in line.split("ReadSchema:")[1] for line in scans)


def test_unused_columns_are_not_read(spark, sf):
    text = plan(jobs.top_cities(spark, sf))
    scans = [line for line in text.splitlines() if "customers.parquet" in line]
    assert scans and all("customer_zip_code" not in line for line in scans)


def test_models_use_one_python_stage(spark, sf):
    for name in ("demand_forecast", "anomaly_flags_by_category"):
        text = plan(getattr(jobs, name)(spark, sf))
        assert text.count("FlatMapGroupsInPandas") == 1, name


def test_audits_share_their_scans(spark, sf):
    def scans(df, table):
        return sum("FileScan" in line and f"{table}.parquet" in line for line in plan(df).splitlines())

    t = read_tables(spark, sf)
    audits, constraints = quality.data_quality_audit(t), quality.constraint_violations(t)
    assert 0 < scans(audits, "purchase_orders") <= 3
    assert 0 < scans(audits, "order_items") <= 4
    assert 0 < scans(constraints, "purchase_orders") <= 3
    assert 0 < scans(constraints, "order_items") <= 2
