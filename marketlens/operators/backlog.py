"""Open orders day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import expressions as E
from marketlens.sources.tables import Tables

MEASURES = ("open_orders", "awaiting_approval", "awaiting_handoff", "in_transit", "overdue_orders")


def order_backlog(t: Tables) -> DataFrame:
    """For each day from the first to the last purchase: orders bought and not yet delivered, the stage
    that each had reached, and how many could only arrive late.

    Each order adds one where it enters a stage and takes one off where it leaves it. So it costs a few
    rows however long it stays open, and only the sums of each day are added up in order. Canceled and
    unavailable orders are left out, as are delivered ones without a delivery time.
    """
    orders = t.orders(
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_carrier_delivery_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ).where(E.is_valid_status() & F.col("order_purchase_timestamp").isNotNull())
    orders = orders.where(~(E.is_delivered() & F.col("order_delivered_customer_date").isNull())).select(
        E.purchase_date().alias("bought"),
        F.to_date("order_approved_at").alias("approved"),
        F.to_date("order_carrier_delivery_date").alias("handed_over"),
        E.delivered_date().alias("delivered"),
        F.col("order_estimated_delivery_date").alias("promised"),
    )

    def since(day: str) -> Column:
        return F.when(F.col(day).isNotNull(), F.greatest("bought", day))

    # From which day on, and until which (not included), an order counts. Missing ends never come.
    spans = {
        "open_orders": (F.col("bought"), F.col("delivered")),
        "awaiting_approval": (F.col("bought"), F.least("approved", "handed_over", "delivered")),
        "awaiting_handoff": (since("approved"), F.least("handed_over", "delivered")),
        "in_transit": (since("handed_over"), F.col("delivered")),
        "overdue_orders": (since("promised"), F.col("delivered")),
    }
    changes = []
    for measure, (start, end) in spans.items():
        counts = start.isNotNull() & (end.isNull() | (start < end))
        for day, change in ((start, 1), (end, -1)):
            changes.append(F.when(counts, F.struct(day.alias("day"), F.lit(measure).alias("measure"), F.lit(change).alias("change"))))
    changed = orders.select(F.explode(F.array_compact(F.array(*changes))).alias("c")).where("c.day IS NOT NULL").groupBy(F.col("c.day").alias("day"))
    changed = changed.agg(*[F.sum(F.when(F.col("c.measure") == m, F.col("c.change"))).alias(m) for m in MEASURES])
    days = orders.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).where("first IS NOT NULL")
    days = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy().orderBy("day")  # one row a day
    return days.join(changed, "day", "left").select("day", *[F.coalesce(F.sum(m).over(so_far), F.lit(0)).cast("long").alias(m) for m in MEASURES])
