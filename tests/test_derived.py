"""Queries without a reference statement: checked against their parts, brute force or bounds."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import duck, rows_of_duck
from marketlens.operators import anomaly, dashboards, forecast, marts, quality, regional, timeseries
from marketlens.sources.tables import read_tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return read_tables(spark, os.path.join(data_root, "odd"))


def test_audit_table_holds_every_audit_cell(spark, odd):
    cells = {(r.check_name, r.measure): r.value for r in quality.data_quality_audit(odd).collect()}
    status = {r.order_status: r for r in quality.status_distribution(odd).collect()}
    for name, row in status.items():
        key = "null" if name is None else name
        assert cells[("status_distribution", f"order_count|{key}")] == row.order_count
        assert cells[("status_distribution", f"pct_of_total|{key}")] == row.pct_of_total
    coverage = quality.date_coverage(odd).first()
    assert cells[("date_coverage", "earliest_order")] == (coverage.earliest_order - coverage.earliest_order.__class__(1970, 1, 1)).days
    assert cells[("orphaned_items", "orphaned_items")] == quality.orphaned_items(odd).first()[0]
    dups = quality.duplicate_orders(odd).collect()
    assert sum(1 for k in cells if k[0] == "duplicate_orders") == len(dups)


def test_approximate_estimators_stay_within_bounds(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    t = read_tables(spark, path)
    con = duck(path)
    _, exact = rows_of_duck(con, """
        WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled','unavailable'))
        SELECT c.customer_state, count(DISTINCT c.customer_unique_id) FROM o JOIN customers c ON c.customer_id = o.customer_id GROUP BY 1""")
    exact = dict(exact)
    for r in regional.approx_unique_customers_by_state(t).collect():
        true = exact[r.state]
        assert abs(r.approx_unique_customers - true) <= (0.05 * true if true >= 1000 else 50), r
    _, paid = rows_of_duck(con, """
        WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled','unavailable')),
        p AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY 1)
        SELECT c.customer_state, p.paid FROM o JOIN customers c ON c.customer_id = o.customer_id JOIN p ON p.order_id = o.order_id""")
    by_state = {}
    for state, value in paid:
        by_state.setdefault(state, []).append(float(value))
    for r in regional.approx_median_order_value_by_state(t).collect():
        values = sorted(by_state[r.state])
        assert r.orders == len(values)
        below = sum(v < r.approx_median_order_value for v in values)
        at_or_below = sum(v <= r.approx_median_order_value for v in values)
        middle = len(values) / 2
        assert below - 0.01 * len(values) - 1 <= middle <= at_or_below + 0.01 * len(values) + 1, r


def test_features_match_sql_windows(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    t = read_tables(spark, path)
    totals = timeseries.daily_totals(marts.category_daily_orders(t))
    got = {r.order_date: r for r in anomaly.anomaly_features(totals).collect()}
    con = duck(path)
    pdf = totals.toPandas()
    con.register("totals", pdf)
    _, rows = rows_of_duck(con, """
        SELECT order_date,
          avg(daily_orders) OVER w7, avg(daily_orders) OVER w30, coalesce(stddev_samp(daily_orders) OVER w7, 0),
          coalesce(lag(daily_orders, 1) OVER w, 0), coalesce(lag(daily_orders, 7) OVER w, 0), isodow(order_date) >= 6
        FROM totals
        WINDOW w AS (ORDER BY order_date), w7 AS (ORDER BY order_date ROWS 6 PRECEDING),
               w30 AS (ORDER BY order_date ROWS 29 PRECEDING)""")
    assert len(rows) == len(got)
    for d, a7, a30, s7, l1, l7, weekend in rows:
        r = got[d]
        assert r.rolling_7d_avg == pytest.approx(a7) and r.rolling_30d_avg == pytest.approx(a30)
        assert r.rolling_7d_std == pytest.approx(s7) and (r.lag_1d, r.lag_7d) == (l1, l7)
        assert r.is_weekend == int(weekend)
        dev = 0.0 if a7 == 0 else (r.daily_orders - a7) / a7
        assert r.deviation_from_7d == pytest.approx(dev)
    zs = [r.z_daily_orders for r in got.values()]
    assert sum(zs) == pytest.approx(0, abs=1e-6) and sum(z * z for z in zs) / len(zs) == pytest.approx(1)


def test_forecast_blend_keeps_rows_and_marks_last_actual(spark, data_root):
    t = read_tables(spark, os.path.join(data_root, "sf0.01"))
    daily = marts.category_daily_orders(t)
    fc = forecast.demand_forecast(timeseries.dense_daily_series(daily))
    flags = anomaly.anomaly_flags(timeseries.daily_totals(daily))
    blended = dashboards.forecast_with_anomalies(fc, flags)
    assert blended.count() == fc.count()
    last = {r.category: r.d for r in fc.where(~F.col("is_forecast")).groupBy("category").agg(F.max("order_date").alias("d")).collect()}
    rows = blended.collect()
    assert all(r.last_actual_date == last[r.category] for r in rows)
    flagged_until = flags.agg(F.max("order_date")).first()[0]
    assert all((r.is_anomaly is None) == (r.order_date > flagged_until) for r in rows)
    one = dashboards.forecast_with_anomalies(fc, flags, category=rows[0].category)
    assert {r.category for r in one.collect()} == {rows[0].category}


def test_all_category_forecast_on_a_real_holdout(spark, data_root):
    t = read_tables(spark, os.path.join(data_root, "sf0.1"))
    daily = marts.category_daily_orders(t)
    last = daily.agg(F.max("order_date")).first()[0]
    cutoff = last - dt.timedelta(days=90)
    history = daily.where(F.col("order_date") <= cutoff)
    out = forecast.demand_forecast(timeseries.dense_daily_series(history, n=None)).where("is_forecast").toPandas()
    actual = timeseries.dense_daily_series(daily, n=None).toPandas()
    out["order_date"] = pd.to_datetime(out["order_date"])
    actual["order_date"] = pd.to_datetime(actual["order_date"])
    merged = out.merge(actual, on=["category", "order_date"], how="inner")
    assert len(merged) > 0
    ratios, inside = [], []
    hist = actual[actual["order_date"] <= pd.Timestamp(cutoff)]
    for cat, g in merged.groupby("category"):
        last_week = hist[hist["category"] == cat].sort_values("order_date")["daily_orders"].to_numpy()[-7:]
        if len(last_week) < 7:
            continue
        g = g.sort_values("order_date")
        naive = np.tile(last_week, 14)[: len(g)]
        model_err = np.mean(np.abs(g["forecast"] - g["daily_orders"]))
        naive_err = np.mean(np.abs(naive - g["daily_orders"]))
        ratios.append(model_err / naive_err if naive_err else (1.0 if model_err == 0 else 2.0))
        inside.extend(((g["daily_orders"] >= g["lower_bound"]) & (g["daily_orders"] <= g["upper_bound"])).tolist())
    assert np.median(ratios) < 1.0
    assert 0.65 <= np.mean(inside) <= 0.95


def test_anomaly_summary_counts_the_flags(spark, data_root):
    t = read_tables(spark, os.path.join(data_root, "sf0.01"))
    flags = anomaly.anomaly_flags(timeseries.daily_totals(marts.category_daily_orders(t))).cache()
    summary = {r.anomaly_type: r.flagged_days for r in anomaly.anomaly_summary(flags).collect()}
    flagged = [r.anomaly_type for r in flags.where("is_anomaly").collect()]
    assert summary == {k: flagged.count(k) for k in set(flagged)}
    assert abs(len(flagged) / flags.count() - 0.05) < 0.01
    flags.unpersist()


def test_projected_distinct_orders_are_the_distinct_orders(spark, odd):
    cols = ("order_status", "order_purchase_timestamp")
    projected = odd.orders(*cols)
    full = odd.purchase_orders.where(F.col("order_id").isNotNull()).distinct().select("order_id", *cols)
    assert projected.count() == full.count() == projected.select("order_id").distinct().count()
    assert projected.exceptAll(full).count() == 0 and full.exceptAll(projected).count() == 0


def test_distinct_items_keep_quantity_rows(spark):
    from builders import item, make_tables

    t = make_tables(spark, order_items=[item("o1", 1), item("o1", 2), item("o1", 2), item(None, 1)])
    assert t.order_items_distinct().count() == 2
    assert t.order_items_distinct(keep_null_orders=True).count() == 3
