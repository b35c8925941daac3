"""Products by their share of revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import expressions as E
from marketlens.operators.base import attach_scalars
from marketlens.sources.store import written
from marketlens.sources.tables import Tables


def product_abc_classes(t: Tables, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Products ranked by item revenue, with the share of revenue up to each and its class: 'A' while
    higher-ranked products make less than ``a_pct`` percent of all revenue, then 'B' up to ``b_pct``, then 'C'.

    Items of canceled and unavailable orders don't count. Products are sorted over many tasks. Each
    task's part is written with its number, ranked on its own, and starts where those before it end.
    """
    valid = t.orders("order_status").where(E.is_valid_status()).select("order_id")
    items = t.order_items_distinct().where(F.col("product_id").isNotNull()).join(valid, "order_id")
    sold = items.groupBy("product_id").agg(F.coalesce(F.sum(E.cents("price")), F.lit(0)).cast(E.BIG).alias("cents"))
    by_revenue = [F.col("cents").desc(), F.col("product_id")]
    parts = written(sold.orderBy(*by_revenue).withColumn("part", F.spark_partition_id()), "products-by-revenue")

    before = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    sums = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum("cents").alias("part_cents"))
    starts = sums.select("part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "part_cents")])
    within = Window.partitionBy("part").orderBy(*by_revenue)
    ranked = parts.select("*", F.row_number().over(within).alias("at"), F.sum("cents").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("up_to"))
    ranked = attach_scalars(ranked.join(starts, "part"), parts.agg(F.sum("cents").cast(E.BIG).alias("total")))

    reached = (F.col("part_cents_before") + F.col("up_to")).cast(E.BIG)
    above = (reached - F.col("cents")).cast(E.BIG) * 100
    return ranked.select(
        "product_id",
        (F.col("cents").cast("double") / 100).alias("revenue"),
        (F.col("n_before") + F.col("at")).cast("long").alias("revenue_rank"),
        F.when(F.col("total") != 0, 100 * reached.cast("double") / F.col("total").cast("double")).alias("cumulative_pct"),
        F.when(above < F.col("total") * a_pct, "A").when(above < F.col("total") * b_pct, "B").otherwise("C").alias("abc_class"),
    )
