"""Dashboard marts: executive KPIs, regional demand and the category daily series.

Marts feed other jobs, so they are returned unsorted; presentation order is applied
by the jobs that print or export them.

The marts reproduce a row-level join to reviews (an order with two reviews
counts twice in revenue and averages) without materialising it: reviews are
rolled up per order and each order carries its row multiplicity ``rows``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import expressions as E
from marketlens.functions.lookups import STATE_NAMES, STATE_REGIONS, with_lookup
from marketlens.operators.base import (
    FACT_COLUMNS,
    categorized_products,
    demand_rows,
    order_facts,
    paid,
    review_rollup,
    with_review_rows,
)
from marketlens.sources.tables import Tables


def _review_aggs(one_review_per_order: bool) -> list:
    """Review totals per group: score sum and count over review rows, or over per-order means."""
    if one_review_per_order:
        order_mean = F.when(
            F.col("score_n") > 0,
            F.col("score_sum").cast(T.DecimalType(20, 0)) / F.col("score_n").cast(T.DecimalType(20, 0)),
        ).cast(T.DecimalType(30, 12))
        return [F.sum(order_mean).alias("score_total"), F.count(order_mean).alias("score_count")]
    return [F.sum("score_sum").alias("score_total"), F.sum("score_n").alias("score_count")]


def _review_average(one_review_per_order: bool):
    if one_review_per_order:
        mean = F.round(F.col("score_total") / F.col("score_count"), 2).cast("double")
        return F.when(F.col("score_count") > 0, mean)
    return E.round_ratio(F.col("score_total"), F.col("score_count"), 2)


def exec_kpis(t: Tables, one_review_per_order: bool = False) -> DataFrame:
    """Monthly executive KPIs over paid orders of every status with a purchase time.

    By default an order appears once per review row (as a row-level left join to
    reviews would give). With ``one_review_per_order`` each order counts once and
    contributes the mean of its review scores.
    """
    orders = t.orders(*FACT_COLUMNS, "customer_id").where(F.col("order_purchase_timestamp").isNotNull())
    o = order_facts(orders.join(paid(t), "order_id"))
    o = with_review_rows(o, review_rollup(t))
    lead = F.col("lead_micros")
    rows = F.lit(1).cast("long") if one_review_per_order else F.col("rows")
    review_aggs = _review_aggs(one_review_per_order)
    monthly = o.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("delivered")).alias("delivered_orders"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled_orders"),
        F.count_if(F.col("on_time")).alias("on_time_orders"),
        F.sum(lead.cast(E.BIG) * rows).alias("lead_sum"),
        F.sum(F.when(lead.isNotNull(), rows)).alias("lead_n"),
        F.sum(F.col("paid_cents") * rows).alias("revenue_cents"),
        F.sum(rows).alias("row_n"),
        *review_aggs,
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    avg_review = _review_average(one_review_per_order)
    return monthly.select(
        "order_month",
        F.col("total_orders").cast("long"),
        F.col("delivered_orders").cast("long"),
        F.col("canceled_orders").cast("long"),
        E.pct(F.col("delivered_orders"), F.col("total_orders")).alias("fulfillment_rate_pct"),
        E.pct(F.col("on_time_orders"), F.col("delivered_orders")).alias("on_time_delivery_rate_pct"),
        E.avg_days(F.col("lead_sum"), F.col("lead_n")).alias("avg_lead_time_days"),
        E.round_ratio(F.col("revenue_cents"), F.lit(100), 2).alias("total_revenue"),
        E.avg_cents(F.col("revenue_cents"), F.col("row_n")).alias("avg_order_value"),
        avg_review.alias("avg_review_score"),
        F.col("unique_customers").cast("long"),
    )


def regional_demand(
    t: Tables, regions: Mapping[str, str] = STATE_REGIONS, one_review_per_order: bool = False
) -> DataFrame:
    """Per customer state: demand, revenue, late rate, lead time and reviews, with region.

    By default an order counts once per review row, as a row-level join to reviews
    gives; with ``one_review_per_order`` each order counts once and contributes the
    mean of its review scores.
    """
    d = with_review_rows(demand_rows(t), review_rollup(t))
    rows = F.lit(1).cast("long") if one_review_per_order else F.col("rows")
    lead = F.col("lead_micros")
    per_state = d.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
        F.sum(F.col("paid_cents") * rows).alias("revenue_cents"),
        F.sum(rows).alias("row_n"),
        F.count_if(F.col("late")).alias("late_orders"),
        F.count_if(F.col("delivered")).alias("delivered_orders"),
        F.sum(lead.cast(E.BIG) * rows).alias("lead_sum"),
        F.sum(F.when(lead.isNotNull(), rows)).alias("lead_n"),
        *_review_aggs(one_review_per_order),
    )
    return with_lookup(per_state, regions, "state", "region").select(
        "state",
        F.coalesce("region", F.lit("Other")).alias("region"),
        F.col("total_orders").cast("long"),
        F.col("unique_customers").cast("long"),
        E.round_ratio(F.col("revenue_cents"), F.lit(100), 2).alias("total_revenue"),
        E.avg_cents(F.col("revenue_cents"), F.col("row_n")).alias("avg_order_value"),
        E.pct(F.col("late_orders"), F.col("delivered_orders")).alias("late_delivery_rate_pct"),
        E.avg_days(F.col("lead_sum"), F.col("lead_n")).alias("avg_lead_time_days"),
        _review_average(one_review_per_order).alias("avg_review_score"),
    )


def with_state_names(regional: DataFrame, names: Mapping[str, str] = STATE_NAMES) -> DataFrame:
    """Append ``state_name``; a code missing from ``names`` keeps the code itself."""
    return with_lookup(regional, names, "state", "state_name").withColumn("state_name", F.coalesce("state_name", "state"))


def regional_demand_named(t: Tables, names: Mapping[str, str] = STATE_NAMES) -> DataFrame:
    return with_state_names(regional_demand(t), names)


def category_daily_orders(t: Tables) -> DataFrame:
    """Valid orders and item revenue per purchase date and category (sparse series)."""
    orders = (
        t.orders("order_status", "order_purchase_timestamp")
        .where(E.is_valid_status() & F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", E.purchase_date().alias("order_date"))
    )
    items = t.order_items_distinct().select("order_id", "product_id", "price")
    products = categorized_products(t).select("product_id", "category")
    rows = items.join(orders, "order_id").join(products, "product_id")
    per_order = rows.groupBy("order_date", "category", "order_id").agg(F.sum("price").alias("price_sum"))
    daily = per_order.groupBy("order_date", "category").agg(
        F.count(F.lit(1)).alias("daily_orders"),
        F.sum("price_sum").alias("revenue"),
    )
    return daily.select(
        "order_date",
        "category",
        F.col("daily_orders").cast("long"),
        E.round_money(F.col("revenue")).alias("daily_revenue"),
    )
