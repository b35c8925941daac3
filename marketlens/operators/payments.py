"""Payment mix: how orders are paid, by payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import expressions as E
from marketlens.sources.tables import Tables


def payment_mix(t: Tables) -> DataFrame:
    """Per payment type: payments, orders, value, share of all value, mean value and instalments.

    Payment rows are unique per (order, sequence), so they are aggregated as stored;
    orders are counted from a (type, order) pre-aggregate rather than a distinct count.
    """
    p = t.order_payments
    per_order = p.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(E.cents("payment_value")).alias("value_cents"),
        F.sum(F.col("payment_installments").cast("long")).alias("installments"),
    )
    agg = per_order.groupBy("payment_type").agg(
        F.sum("payments").alias("payments"),
        F.count("order_id").alias("orders"),
        F.sum("value_cents").alias("value_cents"),
        F.sum("installments").alias("installments"),
    )
    total = F.sum("value_cents").over(Window.partitionBy())
    return agg.select(
        "payment_type",
        F.col("payments").cast("long"),
        F.col("orders").cast("long"),
        E.round_ratio(F.col("value_cents"), F.lit(100), 2).alias("total_value"),
        E.pct(F.col("value_cents"), total).alias("pct_of_value"),
        E.avg_cents(F.col("value_cents"), F.col("payments")).alias("avg_payment_value"),
        E.round_ratio(F.col("installments"), F.col("payments"), 2).alias("avg_installments"),
    ).orderBy(F.col("total_value").desc_nulls_last(), F.col("payment_type").asc_nulls_last())


def payment_reconciliation(t: Tables) -> DataFrame:
    """Orders whose payments don't match the value of their items with freight, to the cent.

    ``issue`` is the first that applies: 'unpaid', 'no_items', 'overpaid', 'underpaid'. Equal rows of
    a table count once, and payments and items of unknown orders play no part.
    """
    value = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    items = t.order_items_distinct().groupBy("order_id").agg(F.sum(value).alias("items_total"))
    paid = t.order_payments.distinct().groupBy("order_id").agg(F.sum(F.coalesce("payment_value", F.lit(0))).alias("paid_total"))
    rows = t.orders("order_status").join(items, "order_id", "left").join(paid, "order_id", "left")
    difference = F.coalesce("paid_total", F.lit(0)) - F.coalesce("items_total", F.lit(0))
    issue = (
        F.when(F.col("paid_total").isNull(), "unpaid").when(F.col("items_total").isNull(), "no_items").when(difference > 0, "overpaid").when(difference < 0, "underpaid")
    )
    amount = lambda c: F.coalesce(c, F.lit(0)).cast("double")
    return rows.where(issue.isNotNull()).select(
        "order_id", "order_status", amount("items_total").alias("items_value"), amount("paid_total").alias("paid_value"), difference.cast("double").alias("difference"), issue.alias("issue")
    )
