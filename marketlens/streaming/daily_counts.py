"""Streaming daily order counts per status, exact under re-sent and late rows.

Re-sent copies are removed by streaming deduplication on order_id with no event
time bound (state lives in the checkpointed RocksDB state store), so a copy is
dropped however late it arrives and a
late original still counts on its own purchase day. Counts are kept in
complete mode; every micro-batch writes a full snapshot (bounded by days x
statuses) into a new folder and then moves the ``_CURRENT`` pointer, so a
restart from the checkpoint never exposes partial or double counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources import fs
from marketlens.sources.schemas import SCHEMAS

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def daily_status_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per purchase date and status (works on batch and streaming frames)."""
    return (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .dropDuplicates(["order_id"])
        .groupBy(F.to_date("order_purchase_timestamp").alias("order_date"), "order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def _snapshot(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"snapshot={batch_id}"
        batch.write.mode("overwrite").parquet(os.path.join(target, folder))
        fs.write_text(spark, os.path.join(target, "_CURRENT"), folder)

    return write


def stream_daily_counts(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    state_store: str | None = ROCKSDB_STATE_STORE,
):
    """Start (or resume) the counting stream from ``source`` into ``target``.

    The de-duplication state holds every order id seen, so by default the query runs
    on the RocksDB state store (kept on local disk, checkpointed with the query)
    rather than in executor memory. The setting is applied for this query's start only.
    """
    reader = spark.readStream.schema(SCHEMAS["purchase_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = daily_status_counts(reader.parquet(fs.stream_source_path(spark, source)))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot(target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    previous = spark.conf.get(STATE_STORE_KEY, None)
    if state_store:
        spark.conf.set(STATE_STORE_KEY, state_store)
    try:
        query = writer.start()
    finally:
        if state_store:
            if previous is None:
                spark.conf.unset(STATE_STORE_KEY)
            else:
                spark.conf.set(STATE_STORE_KEY, previous)
    if available_now:
        query.awaitTermination()
    return query


def current_counts(spark: SparkSession, target: str) -> DataFrame:
    folder = fs.read_text(spark, os.path.join(target, "_CURRENT"))
    if not folder:
        return spark.createDataFrame([], "order_date date, order_status string, orders bigint")
    df = spark.read.parquet(os.path.join(target, folder.strip()))
    return df.select("order_date", "order_status", F.col("orders").cast("long"))
