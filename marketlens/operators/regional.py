"""Regional demand over valid, paid orders of known customers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import expressions as E
from marketlens.functions.lookups import STATE_REGIONS, with_lookup
from marketlens.operators.base import demand_rows
from marketlens.operators.stats import median_of_integers
from marketlens.sources.tables import Tables


def _money(cents_col):
    return E.round_ratio(cents_col, F.lit(100), 2)


def revenue_by_state(t: Tables) -> DataFrame:
    """Per customer state: orders, persons, paid revenue, mean and median order value, share."""
    d = demand_rows(t).withColumnRenamed("customer_state", "state")
    agg = d.groupBy("state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
        F.sum("paid_cents").alias("revenue_cents"),
    )
    median = median_of_integers(d, ["state"], "paid_cents", "median_x2")
    joined = agg.join(median, agg["state"].eqNullSafe(median["state"]), "left").drop(median["state"])
    total = F.sum("revenue_cents").over(Window.partitionBy())
    return joined.select(
        "state",
        F.col("total_orders").cast("long"),
        F.col("unique_customers").cast("long"),
        _money(F.col("revenue_cents")).alias("total_revenue"),
        E.avg_cents(F.col("revenue_cents"), F.col("total_orders")).alias("avg_order_value"),
        E.round_ratio(F.col("median_x2"), F.lit(200), 2).alias("median_order_value"),
        E.pct(F.col("revenue_cents"), total).alias("pct_of_total_revenue"),
    ).orderBy(F.col("total_revenue").desc(), F.col("state").asc_nulls_last())


def monthly_growth_by_state(t: Tables) -> DataFrame:
    """Monthly orders and revenue per customer state with growth against the previous month with orders."""
    d = demand_rows(t).withColumnRenamed("customer_state", "state")
    agg = d.groupBy("state", "order_month").agg(
        F.count(F.lit(1)).alias("monthly_orders"),
        F.sum("paid_cents").alias("revenue_cents"),
    )
    w = Window.partitionBy("state").orderBy(F.col("order_month").asc_nulls_last())
    prev = F.lag("monthly_orders").over(w)
    return agg.select(
        "state",
        "order_month",
        F.col("monthly_orders").cast("long"),
        _money(F.col("revenue_cents")).alias("monthly_revenue"),
        E.pct(F.col("monthly_orders") - prev, prev).alias("mom_growth_pct"),
    ).orderBy(F.col("state").asc_nulls_last(), F.col("order_month").asc_nulls_last())


def supply_demand_gap(t: Tables, high: float = 2.0, low: float = 0.5) -> DataFrame:
    """Customer demand against local seller supply per state, with a dependency class.

    Supply counts every distinct item of a seller in the state, any status and any
    destination. A state that has sellers but no demand is ``Balanced``.
    """
    d = demand_rows(t)
    demand = d.groupBy(F.col("customer_state").alias("d_state")).agg(
        F.count(F.lit(1)).alias("demand_orders"),
        F.sum("paid").alias("demand_revenue_raw"),
    )
    items = t.order_items_distinct(keep_null_orders=True).select("order_id", "seller_id", "price", "freight_value")
    # Items are summed per seller, and orders counted per set of sellers, before sellers are joined, so
    # a seller with a large share of all items is a few rows in the join.
    states = t.sellers.select("seller_id", "seller_state")
    per_seller = items.groupBy("seller_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("gross"))
    sellers = per_seller.join(states, "seller_id").groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("local_sellers"), F.sum("gross").alias("supply_revenue_raw")
    )
    seller_sets = (
        items.where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("seller_id")).alias("seller_set"))
        .groupBy("seller_set")
        .agg(F.count(F.lit(1)).alias("set_orders"))
    )
    orders = (
        seller_sets.select("seller_set", "set_orders", F.explode("seller_set").alias("seller_id"))
        .join(states, "seller_id")
        .select("seller_state", "seller_set", "set_orders")
        .distinct()
        .groupBy("seller_state")
        .agg(F.sum("set_orders").alias("locally_fulfilled_orders"))
    )
    supply = sellers.join(orders, sellers["seller_state"].eqNullSafe(orders["seller_state"]), "left").drop(
        orders["seller_state"]
    )
    both = demand.join(supply, demand["d_state"] == supply["seller_state"], "full_outer")
    demand_rev = F.col("demand_revenue_raw")
    supply_rev = F.coalesce(F.col("supply_revenue_raw"), F.lit(0))
    local_sellers = F.coalesce(F.col("local_sellers"), F.lit(0))
    cls = (
        F.when(local_sellers == 0, "No Local Supply")
        .when(demand_rev > F.lit(high) * supply_rev, "High Import Dependency")
        .when(demand_rev < F.lit(low) * supply_rev, "Net Exporter")
        .otherwise("Balanced")
    )
    return both.select(
        F.coalesce(F.col("d_state"), F.col("seller_state")).alias("state"),
        F.coalesce(F.col("demand_orders"), F.lit(0)).cast("long").alias("demand_orders"),
        F.coalesce(E.round_money(demand_rev), F.lit(0.0)).alias("demand_revenue"),
        local_sellers.cast("long").alias("local_sellers"),
        F.coalesce(F.col("locally_fulfilled_orders"), F.lit(0)).cast("long").alias("locally_fulfilled_orders"),
        F.coalesce(E.round_money(F.col("supply_revenue_raw")), F.lit(0.0)).alias("local_supply_revenue"),
        E.round_ratio(F.coalesce(F.col("demand_orders"), F.lit(0)), local_sellers, 1).alias("orders_per_local_seller"),
        cls.alias("supply_demand_classification"),
    ).orderBy(F.col("demand_revenue").desc(), F.col("state").asc_nulls_last())


def top_cities(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` (city, state) groups with the most valid paid orders."""
    d = demand_rows(t)
    agg = d.groupBy(F.col("customer_city").alias("city"), F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
        F.sum("paid_cents").alias("revenue_cents"),
    )
    return agg.select(
        "city",
        "state",
        F.col("total_orders").cast("long"),
        F.col("unique_customers").cast("long"),
        _money(F.col("revenue_cents")).alias("total_revenue"),
        E.avg_cents(F.col("revenue_cents"), F.col("total_orders")).alias("avg_order_value"),
    ).orderBy(
        F.col("total_orders").desc(), F.col("city").asc_nulls_last(), F.col("state").asc_nulls_last()
    ).limit(n)


def order_value_by_region(t: Tables, regions: Mapping[str, str] = STATE_REGIONS) -> DataFrame:
    """Per customer state, labelled with its region: orders, mean order value and revenue."""
    d = demand_rows(t)
    agg = d.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("paid_cents").alias("revenue_cents"),
    )
    return with_lookup(agg, regions, "state", "region").select(
        F.coalesce("region", F.lit("Other")).alias("region"),
        "state",
        F.col("total_orders").cast("long"),
        E.avg_cents(F.col("revenue_cents"), F.col("total_orders")).alias("avg_order_value"),
        _money(F.col("revenue_cents")).alias("total_revenue"),
    ).orderBy("region", F.col("total_revenue").desc(), F.col("state").asc_nulls_last())


def approx_unique_customers_by_state(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons per customer state (HyperLogLog++, relative sd ``rsd``).

    The sketch is merged from per-task partial aggregates, so a state holding a third
    of all orders costs no more memory than a small one.
    """
    orders = t.orders("order_status", "customer_id").where(E.is_valid_status()).select("customer_id")
    customers = t.customers.select("customer_id", "customer_unique_id", "customer_state")
    rows = orders.join(customers, "customer_id")
    return (
        rows.groupBy(F.col("customer_state").alias("state"))
        .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("long").alias("approx_unique_customers"))
        .orderBy(F.col("approx_unique_customers").desc(), F.col("state").asc_nulls_last())
    )


def approx_median_order_value_by_state(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Median paid order value per state from a mergeable quantile sketch (rank error ~1/accuracy)."""
    d = demand_rows(t)
    agg = d.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.percentile_approx("paid", 0.5, accuracy).alias("_median"),
    )
    return agg.select("state", "orders", F.col("_median").cast("double").alias("approx_median_order_value")).orderBy(
        F.col("orders").desc(), F.col("state").asc_nulls_last()
    )


def repeat_customers_by_state(t: Tables) -> DataFrame:
    """Per customer state: persons with valid orders, persons with two or more, and orders per person.

    Orders are first counted per (state, person), so no person's orders are gathered in
    one place; a person with accounts in two states counts in each.
    """
    orders = t.orders("order_status", "customer_id").where(E.is_valid_status()).select("order_id", "customer_id")
    customers = t.customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id", F.col("customer_state").alias("state")
    )
    per_person = orders.join(customers, "customer_id").groupBy("state", "customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    agg = per_person.groupBy("state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
        F.sum("orders").alias("orders"),
    )
    return agg.select(
        "state",
        F.col("customers").cast("long"),
        F.col("repeat_customers").cast("long"),
        E.pct(F.col("repeat_customers"), F.col("customers")).alias("repeat_rate_pct"),
        E.round_ratio(F.col("orders"), F.col("customers"), 2).alias("orders_per_customer"),
    ).orderBy(F.col("customers").desc(), F.col("state").asc_nulls_last())
