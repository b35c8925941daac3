"""Delivery dates that can be promised when an order is bought, learned from past deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import expressions as E
from marketlens.operators.base import attach_scalars
from marketlens.sources.store import TableStore
from marketlens.sources.tables import Tables

LEARNED = "delivery_days"
#: From the narrowest group of orders to all of them.
LEVELS = (("customer_state", "seller_state"), ("customer_state",), ())


def with_states(t: Tables, orders: DataFrame) -> DataFrame:
    """Orders with ``customer_state`` and ``seller_state``, '?' where unknown. Of several sellers' states,
    the first in the alphabet counts."""
    sellers = t.order_items.select("order_id", "seller_id").where(F.col("order_id").isNotNull()).distinct()
    sellers = sellers.join(t.sellers.select("seller_id", F.upper("seller_state").alias("seller_state")), "seller_id")
    rows = orders.join(t.customers.select("customer_id", F.upper("customer_state").alias("customer_state")), "customer_id", "left")
    return rows.join(sellers.groupBy("order_id").agg(F.min("seller_state").alias("seller_state")), "order_id", "left").fillna("?", ["customer_state", "seller_state"])


def learn_delivery_days(deliveries: DataFrame, kept: float = 0.9, min_orders: int = 300) -> DataFrame:
    """``level, customer_state, seller_state, days``: after how many days a share ``kept`` of the deliveries
    of a group had arrived, as near as whole days allow.

    ``deliveries`` has both states and ``days``. Groups are lanes, customer states, and all deliveries;
    those below ``min_orders`` are left to the next wider one. Deliveries are counted per group and
    number of days first, so a large group is a short list.
    """
    levels = [
        F.struct(F.lit(i).alias("level"), *[(F.col(c) if c in level else F.lit("")).alias(c) for c in LEVELS[0]]) for i, level in enumerate(LEVELS)
    ]
    groups = ["level", *LEVELS[0]]
    grouped = deliveries.select(F.explode(F.array(*levels)).alias("g"), "days").select("g.*", "days")
    counted = grouped.groupBy(*groups, "days").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*groups)
    arrived = F.sum("n").over(group.orderBy("days")) / F.sum("n").over(group)
    shares = counted.select(*groups, "days", F.sum("n").over(group).alias("orders"), arrived.alias("arrived"))
    enough = (F.col("orders") >= min_orders) | (F.col("level") == len(LEVELS) - 1)
    return shares.where(enough).groupBy(*groups).agg(F.min_by("days", F.struct(F.abs(F.col("arrived") - kept), F.col("days"))).alias("days"))


def suggested_dates(orders: DataFrame, learned: DataFrame) -> DataFrame:
    """Add ``suggested_date`` to orders with both states and a purchase time, from the narrowest group that
    was learned. Null if nothing was."""
    days = []
    for i, level in enumerate(LEVELS):
        found, name = learned.where(F.col("level") == i), f"days_{i}"
        if level:
            orders = orders.join(found.select(*level, F.col("days").alias(name)), list(level), "left")
        else:
            orders = attach_scalars(orders, found.agg(F.max("days").alias(name)))
        days.append(name)
    return orders.withColumn("suggested_date", F.date_add(E.purchase_date(), F.coalesce(*days))).drop(*days)


def promise_dates(t: Tables, store: TableStore, days: int = 90, settled_days: int = 45) -> DataFrame:
    """Learn from orders before the last ``days`` days, publish what was learned in ``store``, and suggest a
    date for each later order: ``order_id, suggested_date, promised_date, delivered_date``.

    Learns only from deliveries up to the cutoff, of orders bought ``settled_days`` or more before it: of
    later ones, only the fast would have arrived.
    """
    orders = t.orders(*t.purchase_orders.columns).where(F.col("order_purchase_timestamp").isNotNull())
    latest = orders.agg(F.max("order_purchase_timestamp")).head()[0]
    cutoff = F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL {days} DAYS")
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    past = orders.where((bought < cutoff - F.expr(f"INTERVAL {settled_days} DAYS")) & (delivered <= cutoff))
    past = with_states(t, past).withColumn("days", F.greatest(F.datediff(delivered, bought), F.lit(0)))
    store.publish(LEARNED, learn_delivery_days(past))
    new = suggested_dates(with_states(t, orders.where(bought >= cutoff)), store.read(LEARNED))
    return new.select(
        "order_id",
        "suggested_date",
        F.col("order_estimated_delivery_date").alias("promised_date"),
        F.when(E.is_delivered(), E.delivered_date()).alias("delivered_date"),
    )
