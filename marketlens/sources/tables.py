"""The bundle of nine marketplace tables and the shared views over them."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.schemas import SCHEMAS, TABLE_NAMES


@dataclass(frozen=True)
class Tables:
    """The nine tables as DataFrames, read lazily with fixed schemas."""

    customers: DataFrame
    sellers: DataFrame
    product_categories: DataFrame
    products: DataFrame
    purchase_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    geolocation: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.purchase_orders.sparkSession

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}

    # Deduplicated views. Both use Spark's distinct, whose partial aggregation removes
    # repeated rows inside each input partition before anything is shuffled: a hot group
    # of re-sent copies (even a third of all rows under one id) collapses map-side
    # instead of landing in one task. Joins then shuffle the de-duplicated rows by key,
    # where adaptive execution broadcasts small sides and splits skewed partitions.
    def orders(self, *columns: str) -> DataFrame:
        """Distinct purchase orders (one row per order_id).

        Rows with the same order_id are copies, so projecting to ``columns`` (order_id is
        always kept) before the distinct gives the same orders while the scan reads only
        those columns.
        """
        rows = self.purchase_orders.where(F.col("order_id").isNotNull())
        if columns:
            rows = rows.select("order_id", *[c for c in dict.fromkeys(columns) if c != "order_id"])
        return rows.distinct()

    def order_items_distinct(self, keep_null_orders: bool = False) -> DataFrame:
        """Distinct item rows; rows without an order id only with ``keep_null_orders``."""
        items = self.order_items
        if not keep_null_orders:
            items = items.where(F.col("order_id").isNotNull())
        return items.distinct()


def read_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> Tables:
    """Read the nine tables stored as ``<path>/<name>.<fmt>`` (file or folder)."""
    frames = {}
    for name in TABLE_NAMES:
        location = os.path.join(path, f"{name}.{fmt}")
        frames[name] = spark.read.schema(SCHEMAS[name]).format(fmt).load(location)
    return Tables(**frames)


def tables_from_frames(frames: dict[str, DataFrame]) -> Tables:
    """Build a bundle from DataFrames, casting each to its fixed schema."""
    cast = {}
    for name in TABLE_NAMES:
        schema = SCHEMAS[name]
        df = frames[name]
        cast[name] = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return Tables(**cast)
