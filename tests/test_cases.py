"""Hand-computed boundary cases and the quirks each report reproduces."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import customer, item, make_tables, order, payment, review, seller
from marketlens.operators import anomaly, fulfillment, marts, quality, regional, timeseries


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_lead_time_bucket_edges_are_inclusive(spark):
    t = make_tables(spark, purchase_orders=[
        order("a", purchase="2018-01-01 00:00:00", delivered="2018-01-04 00:00:00"),
        order("b", purchase="2018-01-01 00:00:00", delivered="2018-01-04 00:00:01"),
        order("c", purchase="2018-01-01 00:00:00", delivered="2018-01-31 00:00:00"),
        order("d", purchase=None, delivered="2018-01-31 00:00:00"),
        order("e", purchase="2018-01-05 00:00:00", delivered="2018-01-04 00:00:00"),
    ])
    got = [(r.lead_time_bucket, r.order_count) for r in fulfillment.lead_time_distribution(t).collect()]
    assert got == [("0-3 days", 2), ("4-7 days", 1), ("22-30 days", 1), ("30+ days", 1)]


def test_two_reviews_double_mart_revenue_but_not_state_revenue(spark):
    t = make_tables(
        spark,
        purchase_orders=[order("o1", customer_id="c1")],
        order_payments=[payment("o1", 60, 1), payment("o1", 40, 2)],
        order_reviews=[review("o1", 5, "r1"), review("o1", 3, "r2")],
        customers=[customer("c1")],
    )
    assert one(regional.revenue_by_state(t)).total_revenue == 100.0
    kpis = one(marts.exec_kpis(t))
    assert kpis.total_revenue == 200.0 and kpis.avg_order_value == 100.0 and kpis.avg_review_score == 4.0
    once = one(marts.exec_kpis(t, one_review_per_order=True))
    assert once.total_revenue == 100.0 and once.avg_review_score == 4.0
    assert one(marts.regional_demand(t)).total_revenue == 200.0
    state = one(marts.regional_demand(t, one_review_per_order=True))
    assert state.total_revenue == 100.0 and state.avg_order_value == 100.0 and state.avg_review_score == 4.0


def test_on_time_rate_can_exceed_100(spark):
    t = make_tables(spark, purchase_orders=[
        order("a", status="delivered", delivered="2018-01-05 00:00:00"),
        order("b", status="canceled", delivered="2018-01-05 00:00:00"),
    ])
    assert one(fulfillment.monthly_fulfillment(t)).on_time_rate_pct == 200.0


def _seller_orders(seller_id, n, start=0):
    return [f"{seller_id}-{i}" for i in range(start, start + n)]


def test_supply_demand_balanced_cases(spark):
    t = make_tables(
        spark,
        purchase_orders=[order("o1", customer_id="c1"), order("o2", customer_id="c2", status="canceled")],
        order_payments=[payment("o1", 100)],
        customers=[customer("c1", state="SP"), customer("c2", state="RJ")],
        order_items=[item("o1", seller_id="s1", price=49, freight=1), item("o2", seller_id="s2", price=10, freight=0)],
        sellers=[seller("s1", state="SP"), seller("s2", state="RJ")],
    )
    got = {r.state: r.supply_demand_classification for r in regional.supply_demand_gap(t).collect()}
    assert got == {"SP": "Balanced", "RJ": "Balanced"}


def test_growth_is_against_previous_month_with_orders(spark):
    orders = [order(f"j{i}", customer_id=f"c{i}", purchase="2018-01-10 10:00:00") for i in range(10)]
    orders += [order(f"m{i}", customer_id=f"c{i}", purchase="2018-03-10 10:00:00") for i in range(15)]
    t = make_tables(spark, purchase_orders=orders, order_payments=[payment(o["order_id"], 10) for o in orders],
                    customers=[customer(f"c{i}") for i in range(15)])
    rows = regional.monthly_growth_by_state(t).collect()
    assert [(r.order_month, r.mom_growth_pct) for r in rows] == [(dt.date(2018, 1, 1), None), (dt.date(2018, 3, 1), 50.0)]


def test_audits_find_planted_defects(spark):
    t = make_tables(
        spark,
        purchase_orders=[order("o1"), order("o1"), order("o2")],
        order_items=[item("o1", price=0), item(None, price=-1), item("o2", 2, price=5, freight=-1)],
    )
    assert [(r.order_id, r.occurrences) for r in quality.duplicate_orders(t).collect()] == [("o1", 2)]
    assert one(quality.orphaned_items(t)).orphaned_items == 1
    assert tuple(one(quality.invalid_amounts(t))) == (1, 1, 1)
    empty = make_tables(spark, purchase_orders=[order("x")])
    assert quality.duplicate_orders(empty).count() == 0




def test_rolling_lag_and_deviation(spark):
    rows = [(dt.date(2018, 1, 1) + dt.timedelta(days=i), v, float(v)) for i, v in enumerate([10] * 6 + [80])]
    daily = spark.createDataFrame(rows, "order_date date, daily_orders long, daily_revenue double")
    last = anomaly.anomaly_features(daily).orderBy("order_date").collect()[-1]
    assert last.rolling_7d_avg == 20.0
    assert last.rolling_7d_std == pytest.approx(26.4575, abs=1e-4)
    assert last.deviation_pct == 300.0
    assert (last.lag_1d, last.lag_7d) == (10, 0)


def test_minor_anomaly_at_label_thresholds(spark):
    df = spark.createDataFrame(
        [(dt.date(2018, 5, 2), True, 50.0, 0, 5), (dt.date(2018, 5, 3), True, -40.0, 0, 5),
         (dt.date(2018, 5, 5), True, 50.1, 1, 5), (dt.date(2017, 11, 24), True, 10.0, 0, 11),
         (dt.date(2018, 12, 4), True, 60.0, 0, 12), (dt.date(2018, 5, 4), False, 90.0, 0, 5)],
        "order_date date, is_anomaly boolean, deviation_pct double, is_weekend int, month int",
    )
    got = [r.anomaly_type for r in anomaly.label_anomalies(df).orderBy("order_date").collect()]
    assert got == ["Black Friday", "Minor Anomaly", "Minor Anomaly", "Normal", "Weekend Demand Spike", "Holiday Season Spike"]


def test_history_requirement_and_forecast_rows(spark):
    start = dt.date(2017, 1, 1)
    rows = [(start + dt.timedelta(days=i), "short", 1, 1.0) for i in (0, 178)]
    rows += [(start + dt.timedelta(days=i), "long", 2, 2.0) for i in (0, 179)]
    daily = spark.createDataFrame(rows, "order_date date, category string, daily_orders long, daily_revenue double")
    dense = timeseries.dense_daily_series(daily, n=None)
    assert {r.category: r.n for r in dense.groupBy("category").agg(F.count("*").alias("n")).collect()} == {"long": 180}
    from marketlens.operators import forecast

    out = forecast.demand_forecast(dense)
    counts = {r.is_forecast: r.n for r in out.groupBy("is_forecast").agg(F.count("*").alias("n")).collect()}
    assert counts == {False: 180, True: 90}


def test_a_lookup_may_have_any_number_of_entries(spark):
    names = {f"state {i}": f"name {i}" for i in range(20_000)}
    states = spark.createDataFrame([("state 19999",), ("other",), (None,)], "state string")
    assert {r.state: r.state_name for r in marts.with_state_names(states, names).collect()} == {"state 19999": "name 19999", "other": "other", None: None}
    assert {r.state_name for r in marts.with_state_names(states, {}).collect()} == {"state 19999", "other", None}
