"""One row per order with everything around it: the base table for ad hoc analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import expressions as E
from marketlens.sources.tables import Tables


def order_table(t: Tables) -> DataFrame:
    """Every order with its customer, and what its items, payments and reviews add up to.

    Each of these is summed up for an order before it is joined, so they never multiply each other.
    Equal rows count once. Orders without such rows have counts and sums of 0 and no mean score.
    """
    items = t.order_items_distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("seller_id").alias("sellers"), F.sum("price").alias("items_value"), F.sum("freight_value").alias("freight_value")
    )
    paid = t.order_payments.distinct().groupBy("order_id").agg(F.sum("payment_value").alias("paid_value"))
    reviews = t.order_reviews.distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_review_score"))
    customers = t.customers.select("customer_id", "customer_unique_id", "customer_state").distinct()
    rows = t.orders(*t.purchase_orders.columns).join(items, "order_id", "left").join(paid, "order_id", "left").join(reviews, "order_id", "left")
    none = lambda c, kind: F.coalesce(F.col(c).cast(kind), F.lit(0).cast(kind)).alias(c)
    return rows.join(customers, "customer_id", "left").select(
        "order_id",
        "order_status",
        E.purchase_date().alias("purchase_date"),
        "customer_unique_id",
        "customer_state",
        none("items", "long"),
        none("sellers", "long"),
        none("items_value", "double"),
        none("freight_value", "double"),
        none("paid_value", "double"),
        none("reviews", "long"),
        "avg_review_score",
        (E.lead_micros() / E.MICROS_PER_DAY).alias("lead_time_days"),
        E.days_late().alias("days_late"),
    )
