"""The daily category mart kept up to date by deliveries of new and changed orders."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import expressions as E
from marketlens.operators.marts import category_daily_orders
from marketlens.sources.days import DayStore
from marketlens.sources.schemas import TS
from marketlens.sources.tables import Tables

MART = T.StructType().add("order_date", "date").add("category", "string").add("daily_orders", "long").add("daily_revenue", "double")
#: What the mart needs to know of each order received so far.
ORDERS = T.StructType().add("order_id", "string").add("order_status", "string").add("order_purchase_timestamp", TS).add("order_date", "date")


class CategoryMart:
    """The published mart under ``root``, with the newest version of every order received.

    After each delivery the mart equals ``category_daily_orders`` over these orders. A delivery
    computes only the days on which one of its orders was bought, before or after the change.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._store = DayStore(spark, root)

    def read(self) -> DataFrame:
        return self._store.read("mart", MART)

    def receive(self, delivery: str, t: Tables) -> bool:
        """Apply the orders in ``t.purchase_orders``, which replace earlier versions of themselves.

        The other tables are complete. A delivery has one version of an order; copies count once. One
        whose name was received before changes nothing, and False is returned.
        """
        store = self._store
        if store.has_change(delivery):
            return False
        new = t.orders("order_status", "order_purchase_timestamp").withColumn("order_date", E.purchase_date())
        ids = new.select("order_id")
        # A changed order can have moved from another day.
        before = store.read("orders", ORDERS).select("order_id", "order_date").join(ids, "order_id", "left_semi")
        days = [row[0] for row in new.select("order_date").union(before.select("order_date")).distinct().collect()]

        others = store.read("orders", ORDERS, days).join(ids, "order_id", "left_anti")
        orders_folder, orders = store.write("orders", others.unionByName(new))
        # Read back, the orders of these days have a known size, and few of them need no shuffle of all items.
        items = t.order_items.join(orders.select("order_id"), "order_id", "left_semi")
        mart_folder, _ = store.write("mart", category_daily_orders(replace(t, purchase_orders=orders, order_items=items)))
        store.show(delivery, days, {"orders": orders_folder, "mart": mart_folder})
        return True
