"""Loading source exports, publishing, exporting, the resumable refresh and the streams."""

import os

import pytest
from pyspark.sql import functions as F

from builders import customer, make_tables, order, review
from compare import diff_rows, rows_of_spark
from marketlens.sources import exports, fs, loader, records
from marketlens.sources.exports import export_csv, export_manifest
from marketlens.sources.schemas import SCHEMAS, TABLE_NAMES
from marketlens.sources.store import TableStore
from marketlens.sources.tables import read_tables
from marketlens.streaming import daily_counts, order_ingest


def _write_exports(spark, t, dest):
    for name in TABLE_NAMES:
        folder = os.path.join(dest, f"_{name}")
        loader.write_source_csv(t.table(name), folder, name)
        part = [f for f in os.listdir(folder) if f.endswith(".csv")][0]
        os.rename(os.path.join(folder, part), loader.source_file(dest, name))


def test_csv_round_trip_keeps_zeros_quotes_and_line_breaks(spark, scratch):
    # Made-up review text with a line break, doubled quotes, CRLF and surrounding spaces.
    text = '  Produto "otimo",\nchegou rapido\r\nrecomendo  '
    rv = review("o1", 5, "r1")
    rv["review_comment_message"] = text
    rv["review_comment_title"] = ""
    t = make_tables(spark, customers=[customer("c1")], purchase_orders=[order("o1", customer_id="c1")], order_reviews=[rv])
    src, dest = os.path.join(scratch, "src"), os.path.join(scratch, "tables")
    _write_exports(spark, t, src)
    counts = {r.table_name: r.row_count for r in loader.load_dataset(spark, src, dest).collect()}
    assert counts["order_reviews"] == 1 and counts["customers"] == 1
    loaded = read_tables(spark, dest)
    assert loaded.customers.first().customer_zip_code == "01037"
    got = loaded.order_reviews.first()
    assert got.review_comment_message == text and got.review_comment_title == ""
    for name in TABLE_NAMES:
        assert not diff_rows(rows_of_spark(loaded.table(name)), rows_of_spark(t.table(name)))


def test_one_large_export_with_line_breaks_is_read_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(records, "STRETCH_BITS", 4)
    # Made-up review texts: quotes, commas, blank lines and line breaks of both kinds.
    texts = ['plain', 'a "b",\n\n"c"\r\nd', '\n', '"', '"\n"', 'x,\r\n' * 9, "", None, "\r"]
    rows = [review(f"o{i}", 5, f"r{i}") | {"review_comment_title": texts[i % 7], "review_comment_message": texts[i % 9]} for i in range(500)]
    given = make_tables(spark, order_reviews=rows).order_reviews
    loader.write_source_csv(given, scratch, "order_reviews")
    file = [os.path.join(scratch, f) for f in os.listdir(scratch) if f.endswith(".csv")][0]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        assert spark.read.text(file).rdd.getNumPartitions() > 8
        loaded = loader.read_source_csv(spark, file, "order_reviews")
        whole = [line for line in loaded._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan csv" in line]
        assert not whole and loaded.schema == given.schema
        assert not diff_rows(rows_of_spark(loaded), rows_of_spark(given))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_missing_exports_are_all_named_and_nothing_is_written(spark, scratch):
    os.makedirs(os.path.join(scratch, "src"))
    with pytest.raises(FileNotFoundError) as err:
        loader.load_dataset(spark, os.path.join(scratch, "src"), os.path.join(scratch, "tables"))
    assert all(f"{name}.csv" in str(err.value) for name in TABLE_NAMES)
    assert not os.path.exists(os.path.join(scratch, "tables"))


def test_publish_replaces_versions(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("m", spark.range(3))
    store.publish("m", spark.range(5))
    assert store.read("m").count() == 5
    assert spark.table("m").count() == 5


def test_ingest_stream_upserts_and_restarts_without_duplicates(spark, scratch, data_root):
    src = os.path.join(scratch, "incoming")
    orders = spark.read.parquet(os.path.join(data_root, "odd", "purchase_orders.parquet"))
    first, second = orders.limit(1000), orders
    first.write.parquet(os.path.join(src, "part1"))
    target, ck = os.path.join(scratch, "orders"), os.path.join(scratch, "ck")
    order_ingest.ingest_orders(spark, src + "/*", target, ck)
    assert order_ingest.compact_orders(spark, target) == 0
    second.write.parquet(os.path.join(src, "part2"))
    order_ingest.ingest_orders(spark, src + "/*", target, ck)
    got = order_ingest.current_orders(spark, target)
    expected = orders.where(F.col("order_id").isNotNull()).dropDuplicates(["order_id"])
    assert got.count() == expected.count() == got.select("order_id").distinct().count()
    assert not diff_rows(rows_of_spark(got), rows_of_spark(expected))


def test_daily_counts_stream_matches_batch(spark, scratch, data_root):
    source = os.path.join(data_root, "odd", "purchase_orders.parquet")
    target, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    daily_counts.stream_daily_counts(spark, source, target, ck)
    daily_counts.stream_daily_counts(spark, source, target, ck)
    got = daily_counts.current_counts(spark, target)
    expected = daily_counts.daily_status_counts(spark.read.parquet(source))
    assert not diff_rows(rows_of_spark(got), rows_of_spark(expected))


def test_daily_counts_stream_takes_late_rows_and_copies_over_batches_and_a_restart(spark, scratch, data_root):
    orders = spark.read.parquet(os.path.join(data_root, "odd", "purchase_orders.parquet"))
    is_recent = F.col("order_purchase_timestamp") >= F.lit("2018-03-01").cast("timestamp_ntz")
    recent, late = orders.where(is_recent), orders.where(~is_recent)
    src, target, ck = (os.path.join(scratch, name) for name in ("incoming", "counts", "ck"))

    def arrive(part, rows):
        rows.coalesce(1).write.parquet(os.path.join(src, part))

    def counted():
        daily_counts.stream_daily_counts(spark, src + "/*", target, ck, max_files_per_trigger=1)
        return rows_of_spark(daily_counts.current_counts(spark, target))

    arrive("part1", recent)
    arrive("part2", recent)  # every row is sent again in a batch of its own
    assert recent.count() and late.count()
    assert not diff_rows(counted(), rows_of_spark(daily_counts.daily_status_counts(recent)))
    arrive("part3", late.union(recent))
    assert not diff_rows(counted(), rows_of_spark(daily_counts.daily_status_counts(recent.union(late))))


def _orders(spark, ids, status):
    rows = spark.createDataFrame([(i,) for i in ids], "order_id string")
    return rows.select(*[
        (F.col("order_id") if f.name == "order_id" else F.lit(status if f.name == "order_status" else None)).cast(f.dataType).alias(f.name)
        for f in SCHEMAS["purchase_orders"].fields
    ])


def test_compaction_ignores_a_batch_cut_short(spark, scratch):
    _orders(spark, ["a", "b"], "created").write.parquet(f"{scratch}/batch=0")
    os.makedirs(f"{scratch}/batch=1/_temporary")  # as a stop in mid-batch leaves it
    assert order_ingest.compact_orders(spark, scratch) == 0
    _orders(spark, ["b", "c"], "shipped").write.mode("overwrite").parquet(f"{scratch}/batch=1")
    expected = {"a": "created", "b": "shipped", "c": "shipped"}
    for _ in range(3):
        assert {r.order_id: r.order_status for r in order_ingest.current_orders(spark, scratch).collect()} == expected
        assert order_ingest.compact_orders(spark, scratch) == 1


def test_a_failed_export_is_absent_though_an_old_file_is_there(spark, scratch):
    export_csv({"exec_kpis": spark.range(3)}, scratch)
    errors = export_csv({"exec_kpis": lambda: 1 / 0}, scratch)
    assert errors["exec_kpis"].startswith("ZeroDivisionError")
    assert [tuple(r) for r in export_manifest(spark, scratch, ["exec_kpis"], errors).collect()] == [("exec_kpis", False, None, None)]


def test_a_pointer_is_replaced_whole(spark, scratch):
    for text in ("one", "two"):
        fs.write_text(spark, f"{scratch}/pointer", text)
        assert fs.read_text(spark, f"{scratch}/pointer") == text
    assert [name for name in os.listdir(scratch) if not name.startswith(".")] == ["pointer"]
