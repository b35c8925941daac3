"""Category performance over distinct items joined to orders and categorised products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import expressions as E
from marketlens.operators.base import FACT_COLUMNS, categorized_products, order_facts, review_rollup, with_review_rows
from marketlens.sources.tables import Tables

# Price bands: (label, exclusive upper edge); the last band takes the rest, NULL included.
PRICE_BANDS: tuple[tuple[str, float | None], ...] = (
    ("Budget (<R$50)", 50),
    ("Mid-Range (R$50-200)", 200),
    ("Premium (R$200-500)", 500),
    ("Luxury (R$500+)", None),
)

FULFILLMENT_STATUSES = ("delivered", "shipped", "invoiced")


def _items(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Distinct items, joined (inner) to ``orders`` if given.

    Without ``orders`` every distinct item counts, including those with no order id.
    """
    items = t.order_items_distinct(keep_null_orders=orders is None).select("order_id", "product_id", "seller_id", "price", "freight_value")
    return items if orders is None else items.join(orders, "order_id")


def _with_category(t: Tables, rows: DataFrame) -> DataFrame:
    """Join (inner) rows with a ``product_id`` to the products that have a category."""
    return rows.join(categorized_products(t).select("product_id", "category"), "product_id")


def _item_rows(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """The items of :func:`_items` whose product has a category."""
    return _with_category(t, _items(t, orders))


def _money(c):
    return E.round_money(c)


def top_categories(t: Tables, n: int = 20) -> DataFrame:
    """Top ``n`` categories by gross item revenue over valid orders, with breadth and prices.

    The revenue share is of all categories, taken before the limit.
    """
    orders = t.orders("order_status").where(E.is_valid_status()).select("order_id")
    rows = _item_rows(t, orders)
    price, freight = F.col("price"), F.col("freight_value")
    # Three distinct counts would make Spark expand every item row four times before the
    # shuffle; instead orders are counted from a (category, order) pre-aggregate and
    # sellers from narrow (category, id) distincts. Products are made distinct before their
    # categories are joined: a distinct after it would reuse the join's partitioning, and
    # adaptive execution could then not split a large product's partition.
    per_order = rows.groupBy("category", "order_id").agg(
        F.sum(price).alias("product_revenue"),
        F.sum(freight).alias("freight_revenue"),
        F.sum(price + freight).alias("gross"),
        F.sum(E.cents(price)).alias("price_cents"),
        F.count(price).alias("price_n"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    sums = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("product_revenue").alias("product_revenue"),
        F.sum("freight_revenue").alias("freight_revenue"),
        F.sum("gross").alias("gross"),
        F.sum("price_cents").alias("price_cents"),
        F.sum("price_n").alias("price_n"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )

    products = _with_category(t, _items(t, orders).select("product_id").distinct())
    sellers = rows.where(F.col("seller_id").isNotNull()).select("category", "seller_id").distinct()

    agg = (
        sums.join(products.groupBy("category").agg(F.count(F.lit(1)).alias("unique_products")), "category", "left")
        .join(sellers.groupBy("category").agg(F.count(F.lit(1)).alias("seller_count")), "category", "left")
        .fillna(0, subset=["unique_products", "seller_count"])
    )
    total = F.sum("gross").over(Window.partitionBy())
    out = agg.select(
        "category",
        F.col("total_orders").cast("long"),
        F.col("unique_products").cast("long"),
        F.col("seller_count").cast("long"),
        _money(F.col("product_revenue")).alias("total_product_revenue"),
        _money(F.col("freight_revenue")).alias("total_freight_revenue"),
        _money(F.col("gross")).alias("total_revenue"),
        E.avg_cents(F.col("price_cents"), F.col("price_n")).alias("avg_item_price"),
        _money(F.col("min_price")).alias("min_price"),
        _money(F.col("max_price")).alias("max_price"),
        E.pct(E.cents(F.col("gross")), E.cents(total)).alias("pct_of_total_revenue"),
        F.col("gross").alias("_gross"),
    )
    return out.orderBy(F.col("_gross").desc_nulls_last(), "category").limit(n).drop("_gross")


def category_fulfillment(t: Tables, min_orders: int = 100, n: int = 25) -> DataFrame:
    """The ``n`` categories (with ``min_orders`` orders) with the lowest on-time rate."""
    orders = order_facts(t.orders(*FACT_COLUMNS).where(F.col("order_status").isin(*FULFILLMENT_STATUSES))).select(
        "order_id", "delivered", "on_time", "lead_micros"
    )
    rows = _item_rows(t, orders)
    per_order = rows.groupBy("category", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.first("delivered").alias("delivered"),
        F.first("on_time").alias("on_time"),
        F.first("lead_micros").alias("lead_micros"),
    )
    per_order = with_review_rows(per_order, review_rollup(t))
    items, rows_n = F.col("items"), F.col("rows")
    lead = F.col("lead_micros")
    agg = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(F.when(lead.isNotNull(), lead.cast(E.BIG) * items * rows_n)).alias("lead_sum"),
        F.sum(F.when(lead.isNotNull(), items * rows_n)).alias("lead_n"),
        F.count_if(F.col("on_time")).alias("on_time_orders"),
        F.count_if(F.col("delivered")).alias("delivered_orders"),
        F.sum(F.col("score_sum") * items).alias("score_total"),
        F.sum(F.col("score_n") * items).alias("score_count"),
        F.sum(F.col("n_reviews") * items).alias("review_count"),
    )
    out = agg.where(F.col("total_orders") >= min_orders).select(
        "category",
        F.col("total_orders").cast("long"),
        E.avg_days(F.col("lead_sum"), F.col("lead_n")).alias("avg_lead_time_days"),
        E.pct(F.col("on_time_orders"), F.col("delivered_orders")).alias("on_time_rate_pct"),
        E.round_ratio(F.col("score_total"), F.col("score_count"), 2).alias("avg_review_score"),
        F.col("review_count").cast("long"),
    )
    return out.orderBy(F.col("on_time_rate_pct").asc_nulls_last(), "category").limit(n)


def review_distribution(t: Tables, min_reviews: int = 50) -> DataFrame:
    """Star distribution and mean score per category over item x review pairs of valid orders."""
    orders = t.orders("order_status").where(E.is_valid_status()).select("order_id")
    rows = _item_rows(t, orders).groupBy("category", "order_id").agg(F.count(F.lit(1)).alias("items"))
    pairs = rows.join(review_rollup(t), "order_id")
    items = F.col("items")
    agg = pairs.groupBy("category").agg(
        F.sum(F.col("n_reviews") * items).alias("total_reviews"),
        *[F.sum(F.col(f"star_{k}") * items).alias(f"s{k}") for k in range(1, 6)],
        F.sum(F.col("score_sum") * items).alias("score_total"),
        F.sum(F.col("score_n") * items).alias("score_count"),
    )
    out = agg.where(F.col("total_reviews") >= min_reviews).select(
        "category",
        F.col("total_reviews").cast("long"),
        *[E.pct(F.col(f"s{k}"), F.col("total_reviews"), 1).alias(f"pct_{k}_star") for k in range(1, 6)],
        E.round_ratio(F.col("score_total"), F.col("score_count"), 2).alias("avg_score"),
    )
    return out.orderBy(F.col("avg_score").desc_nulls_last(), "category")


def price_band(price, bands=PRICE_BANDS):
    label = F.lit(bands[-1][0])
    pos = F.lit(len(bands) - 1)
    for i, (name, edge) in reversed(list(enumerate(bands))):
        if edge is None:
            continue
        hit = price < F.lit(edge)
        label = F.when(hit, F.lit(name)).otherwise(label)
        pos = F.when(hit, F.lit(i)).otherwise(pos)
    return label, pos


def price_bands(t: Tables, bands=PRICE_BANDS) -> DataFrame:
    """Items, revenue and mean price per category and price band, over all items."""
    rows = _item_rows(t)
    label, pos = price_band(F.col("price"), bands)
    price = F.col("price")
    agg = rows.groupBy("category", label.alias("price_band"), pos.alias("_pos")).agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum(price).alias("revenue"),
        F.sum(E.cents(price)).alias("price_cents"),
        F.count(price).alias("price_n"),
    )
    return agg.select(
        "category",
        "price_band",
        F.col("item_count").cast("long"),
        _money(F.col("revenue")).alias("revenue_in_band"),
        E.avg_cents(F.col("price_cents"), F.col("price_n")).alias("avg_price"),
        "_pos",
    ).orderBy("category", "_pos").drop("_pos")


def top_category_trend(t: Tables, n: int = 5) -> DataFrame:
    """Monthly valid orders and item revenue for the ``n`` categories with most item revenue."""
    all_rows = _item_rows(t)
    top = (
        all_rows.groupBy("category")
        .agg(F.sum("price").alias("_rev"))
        .orderBy(F.col("_rev").desc_nulls_last(), "category")
        .limit(n)
        .select("category")
    )
    orders = order_facts(t.orders(*FACT_COLUMNS).where(E.is_valid_status())).select("order_id", "order_month")
    rows = _item_rows(t, orders).join(F.broadcast(top), "category", "left_semi")
    per_order = rows.groupBy("category", "order_month", "order_id").agg(F.sum("price").alias("price_sum"))
    agg = per_order.groupBy("category", "order_month").agg(
        F.count(F.lit(1)).alias("monthly_orders"), F.sum("price_sum").alias("revenue")
    )
    return agg.select(
        "category",
        "order_month",
        F.col("monthly_orders").cast("long"),
        _money(F.col("revenue")).alias("monthly_revenue"),
    ).orderBy("category", F.col("order_month").asc_nulls_last())
