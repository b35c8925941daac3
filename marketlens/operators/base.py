"""Building blocks shared by the reports: paid totals, demand rows, review rollups.

Everything here is aggregated *before* it is joined: payments and reviews are
reduced to one row per order, so joins are many-to-one on ``order_id`` and share
the order_id hash partitioning of the distinct orders (no extra exchange).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import expressions as E
from marketlens.sources.tables import Tables


def paid(t: Tables) -> DataFrame:
    """Sum of payments per order: ``order_id, paid, paid_cents``. Unpaid orders are absent."""
    return (
        t.order_payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid"))
        .withColumn("paid_cents", E.cents("paid"))
    )


def review_rollup(t: Tables) -> DataFrame:
    """Reviews per order: review rows, score sum, scored rows and one count per star."""
    r = t.order_reviews.where(F.col("order_id").isNotNull())
    score = F.col("review_score")
    aggs = [
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(score.cast("long")).alias("score_sum"),
        F.count(score).alias("score_n"),
    ]
    aggs += [F.count_if(score == k).alias(f"star_{k}") for k in range(1, 6)]
    return r.groupBy("order_id").agg(*aggs)


def with_review_rows(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left-join the review rollup; ``rows`` is how many rows the order would have after a
    row-level left join to the reviews (1 when it has none)."""
    out = df.join(reviews, "order_id", "left")
    return out.withColumn("rows", F.coalesce(F.col("n_reviews"), F.lit(0)).cast("long")).withColumn(
        "rows", F.when(F.col("rows") == 0, F.lit(1)).otherwise(F.col("rows"))
    ).fillna(0, subset=["n_reviews", "score_sum", "score_n"])


# Order columns the shared facts below are derived from.
FACT_COLUMNS = (
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def order_facts(orders: DataFrame) -> DataFrame:
    """Per-order derived flags and durations used throughout the reports."""
    return orders.select(
        "*",
        E.is_delivered().alias("delivered"),
        F.coalesce(E.is_on_time(), F.lit(False)).alias("on_time"),
        F.coalesce(E.is_late(), F.lit(False)).alias("late"),
        E.lead_micros().alias("lead_micros"),
        E.purchase_month().alias("order_month"),
    )


def demand_rows(t: Tables) -> DataFrame:
    """Valid distinct orders joined to their customer and paid total (inner on both)."""
    orders = t.orders(*FACT_COLUMNS, "customer_id").where(E.is_valid_status())
    with_paid = orders.join(paid(t), "order_id")
    customers = t.customers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state"
    )
    return order_facts(with_paid.join(customers, "customer_id"))


def completed_orders(t: Tables) -> DataFrame:
    """Distinct delivered orders that have a delivery timestamp."""
    return order_facts(
        t.orders(*FACT_COLUMNS, "customer_id").where(E.is_delivered() & F.col("order_delivered_customer_date").isNotNull())
    )


def categorized_products(t: Tables, name: str = "category") -> DataFrame:
    return E.with_category(t.products, t.product_categories, name)


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row.

    ``scalars`` is a global aggregate (exactly one row), so it is broadcast and joined
    on a constant key; the big side is never shuffled or gathered.
    """
    key = "__scalar_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(scalars.withColumn(key, F.lit(1))), key)
        .drop(key)
    )
