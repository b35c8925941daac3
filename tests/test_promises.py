"""Suggested delivery dates: learned before the cutoff only, and kept about as often as asked."""

import os
from dataclasses import replace

from pyspark.sql import functions as F

from builders import make_tables, order
from marketlens.operators.promises import learn_delivery_days, promise_dates, suggested_dates
from marketlens.sources.store import TableStore
from marketlens.sources.tables import read_tables


def test_small_groups_take_the_days_of_wider_ones(spark):
    fast = [("SP", "SP", d) for d in range(1, 11)]
    slow = [("AM", "SP", 30)] * 2
    learned = learn_delivery_days(spark.createDataFrame(fast + slow, "customer_state string, seller_state string, days int"), min_orders=10)
    orders = spark.createDataFrame([("SP", "SP"), ("SP", "RJ"), ("AM", "SP")], "customer_state string, seller_state string")
    dated = suggested_dates(orders.withColumn("order_purchase_timestamp", F.lit("2018-01-01 23:00:00").cast("timestamp_ntz")), learned)
    days = {(r.customer_state, r.seller_state): r.suggested_date.day - 1 for r in dated.collect()}
    assert days == {("SP", "SP"): 9, ("SP", "RJ"): 9, ("AM", "SP"): 10}


def test_without_past_deliveries_nothing_is_suggested(spark, scratch):
    found = promise_dates(make_tables(spark, purchase_orders=[order("a", delivered="2018-01-05 10:00:00")]), TableStore(spark, scratch)).collect()
    assert [(r.order_id, r.suggested_date) for r in found] == [("a", None)]


def test_dates_are_kept_and_ignore_what_came_later(spark, data_root, scratch):
    t = read_tables(spark, os.path.join(data_root, "sf0.1"))
    rows = promise_dates(t, TableStore(spark, scratch)).where("delivered_date IS NOT NULL")
    kept, sooner = rows.agg(F.avg((F.col("delivered_date") <= F.col("suggested_date")).cast("int")), F.avg(F.datediff("promised_date", "suggested_date"))).first()
    assert 0.87 <= kept <= 0.93 and sooner > 0
    latest = t.purchase_orders.agg(F.max("order_purchase_timestamp")).first()[0]
    after = F.col("order_delivered_customer_date") > F.lit(latest).cast("timestamp_ntz") - F.expr("INTERVAL 90 DAYS")
    changed = t.purchase_orders.withColumn("order_delivered_customer_date", F.when(after, F.lit(latest).cast("timestamp_ntz")).otherwise(F.col("order_delivered_customer_date")))
    again = promise_dates(replace(t, purchase_orders=changed), TableStore(spark, f"{scratch}/again"))
    assert not rows.select("order_id", "suggested_date").exceptAll(again.select("order_id", "suggested_date")).count()
