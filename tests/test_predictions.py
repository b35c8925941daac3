"""Forecasts at past dates and delivery risks: what they may see, and how good they are."""

import datetime as dt
import os
import random
from dataclasses import replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from builders import customer, item, make_tables, order, product, seller
from marketlens.operators.backtest import forecast_backtest
from marketlens.operators.delivery_risk import LATER, late_delivery_risk, late_risk, purchase_features

START = dt.date(2017, 1, 1)


def _series(spark, change=lambda day, orders: orders):
    draw = np.random.default_rng(0)
    days = {"long": 460, "short": 269, "just": 270}
    rows = [(name, START + dt.timedelta(days=i), int(draw.poisson(5 + 3 * (i % 7 == 2)))) for name, n in days.items() for i in range(n)]
    return spark.createDataFrame([(name, day, change(day, orders)) for name, day, orders in rows], "category string, order_date date, daily_orders long").repartition(3)


def _errors(rows):
    return {(r.category, r.cutoff_date): r for r in rows.collect()}


def test_no_backtest_forecast_sees_later_days(spark):
    cutoff = START + dt.timedelta(days=459 - 90)
    changed = _series(spark, lambda day, orders: orders + 1000 if day > cutoff else orders)
    row, other = (_errors(forecast_backtest(dense, [90]))["long", cutoff] for dense in (_series(spark), changed))
    assert other.actual_orders == row.actual_orders + 90_000
    # Forecasts stay far below the raised days, so each misses by 1000 more, less twice what it was above.
    assert 995 < other.model_mae < 1010 and other.within_bounds_pct == 0
    assert forecast_backtest(changed.limit(0)).count() == 0


def _market(spark, n=1500):
    """Made-up orders: those promised for soon are often late."""
    draw, orders = random.Random(4), []
    for i in range(n):
        bought = dt.datetime(2018, 1, 1) + dt.timedelta(days=draw.uniform(0, 300))
        promised, took = draw.randint(5, 40), draw.gauss(12, 5)
        orders.append(order(f"o{i}", purchase=str(bought), delivered=str(bought + dt.timedelta(days=max(1, took))), estimated=str((bought + dt.timedelta(days=promised)).date())))
    return make_tables(
        spark, purchase_orders=[*orders, *orders[:50], order("no time", purchase=None)], customers=[customer(f"c-o{i}", draw.choice(["SP", "RJ"])) for i in range(n)],
        sellers=[seller("s1")], products=[product("p1")], order_items=[item(f"o{i}") for i in range(0, n, 2)],
    )


def _scores(rows):
    return {r.order_id: r.late_risk for r in rows.collect()}


def test_risks_rank_late_orders_first(spark, scratch):
    rows = late_delivery_risk(_market(spark), os.path.join(scratch, "model")).toPandas()
    assert 300 < len(rows) == rows.order_id.nunique() and rows.late_risk.between(0, 1).all()
    late, punctual = (rows[rows.was_late == x].late_risk.to_numpy() for x in (True, False))
    pairs = np.sign(late[:, None] - punctual[None])
    assert (pairs + 1).mean() / 2 >= 0.75


def test_no_risk_depends_on_what_happened_after_the_cutoff(spark, scratch):
    t = _market(spark)
    latest = t.purchase_orders.agg(F.max("order_purchase_timestamp")).head()[0]
    cutoff = F.lit(latest).cast("timestamp_ntz") - F.expr("INTERVAL 90 DAYS")
    orders = t.purchase_orders
    # Later times are unknown at the cutoff, and so is any status that came with them.
    after = F.col("order_delivered_customer_date") > cutoff
    blind = orders.withColumn("order_status", F.when(after, "unavailable").otherwise(F.col("order_status")))
    blind = blind.withColumns({c: F.when(~(F.col(c) > cutoff), F.col(c)) for c in LATER})
    one = _scores(late_delivery_risk(t, os.path.join(scratch, "one")))
    two = _scores(late_delivery_risk(replace(t, purchase_orders=blind), os.path.join(scratch, "two")))
    assert one.keys() == two.keys() and all(abs(one[k] - two[k]) < 1e-9 for k in one)

    # The kept model scores other orders, also with names that it never saw.
    model = PipelineModel.load(os.path.join(scratch, "one"))
    new = make_tables(spark, purchase_orders=[order("soon", estimated="2018-01-06"), order("later", estimated="2018-02-10")], customers=[customer("c-soon", "ZZ")])
    risks = _scores(late_risk(purchase_features(new, new.purchase_orders), model))
    assert risks["soon"] > risks["later"]


def test_without_known_outcomes_there_still_are_risks(spark, scratch):
    few = make_tables(spark, purchase_orders=[order("a", "created")])
    assert [r.was_late for r in late_delivery_risk(few, os.path.join(scratch, "few")).collect()] == [None]
    assert late_delivery_risk(make_tables(spark), os.path.join(scratch, "none")).count() == 0
