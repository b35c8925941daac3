"""Tables laid out by order: equal reports, and joins by order without a shuffle."""

import os

import pytest

from compare import diff_rows, rows_of_spark
from marketlens.operators import orders, quality
from marketlens.sources.layout import read_by_order, write_by_order
from marketlens.sources.tables import read_tables


@pytest.fixture(scope="module")
def plain(spark, data_root):
    return read_tables(spark, os.path.join(data_root, "odd"))


@pytest.fixture(scope="module")
def by_order(spark, plain, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("layout") / "tables")
    write_by_order(plain, folder, buckets=8)
    with pytest.raises(FileExistsError):
        write_by_order(plain, folder, buckets=8)
    return read_by_order(spark, folder)


def test_orders_and_items_join_without_a_shuffle(spark, by_order):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = by_order.orders("order_status").join(by_order.order_items_distinct(), "order_id")
        text = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
    assert "Exchange" not in text


def test_reports_do_not_depend_on_the_layout(plain, by_order):
    for report in (quality.row_counts, quality.constraint_violations, orders.order_table):
        assert not diff_rows(rows_of_spark(report(by_order)), rows_of_spark(report(plain))), report.__name__


def test_a_folder_without_a_layout_is_refused(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_by_order(spark, scratch)
