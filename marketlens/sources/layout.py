"""Tables laid out by order, so that orders and what belongs to them join without a shuffle.

The four tables that carry an order id are written in the same number of buckets by it. Spark then
joins and groups them by order bucket by bucket. The layout is a folder like any other: a later
session opens it by its path and needs no metastore.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import replace

from pyspark.sql import SparkSession

from marketlens.sources import fs
from marketlens.sources.schemas import SCHEMAS, TABLE_NAMES
from marketlens.sources.tables import Tables

BY_ORDER = ("purchase_orders", "order_items", "order_payments", "order_reviews")
BUCKETS_FILE = "_BUCKETS"


def write_by_order(t: Tables, folder: str, buckets: int) -> None:
    """Write all nine tables to a new ``folder``. Choose ``buckets`` so that one of the largest table's
    fits into a task, as each is read by one; a multiple of the cores keeps all of them busy.

    Rows are gathered by order before they are written, so that a bucket has few files. Spark splits
    what is too large for one writer, such as very many copies of one order.
    """
    if fs.exists(t.spark, folder):
        raise FileExistsError(f"{folder} exists; write the layout to a new folder")
    for name in TABLE_NAMES:
        path = os.path.join(folder, name)
        if name in BY_ORDER:
            rows = t.table(name).hint("rebalance", buckets, "order_id")
            table = f"layout_{uuid.uuid4().hex}"
            rows.write.bucketBy(buckets, "order_id").sortBy("order_id").option("path", path).saveAsTable(table)
            t.spark.sql(f"DROP TABLE {table}")  # its files stay, as the table is external
        else:
            t.table(name).write.parquet(path)
    fs.write_text(t.spark, os.path.join(folder, BUCKETS_FILE), str(buckets))


def read_by_order(spark: SparkSession, folder: str) -> Tables:
    """Open a folder written by :func:`write_by_order`. Every report takes the result."""
    buckets = fs.read_text(spark, os.path.join(folder, BUCKETS_FILE))
    if buckets is None:
        raise FileNotFoundError(f"{folder} holds no complete layout")
    tables = Tables(**{name: spark.read.schema(SCHEMAS[name]).parquet(os.path.join(folder, name)) for name in TABLE_NAMES})
    bucketed = {}
    for name in BY_ORDER:
        view = f"{name}_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name])
        where = os.path.join(folder, name).replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {view} ({columns}) USING parquet CLUSTERED BY (order_id) SORTED BY (order_id) INTO {int(buckets)} BUCKETS LOCATION '{where}'"
        )
        bucketed[name] = spark.table(view)
    return replace(tables, **bucketed)
