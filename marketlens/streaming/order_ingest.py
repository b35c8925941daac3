"""Streaming ingest of order rows into a table keyed by order_id (upsert, merge on read).

Each micro-batch is written, deduplicated on order_id, into its own
``batch=<id>`` folder with overwrite: Spark's checkpoint replays an unfinished batch
under the same id after a restart, so a replay replaces its own folder and no batch
is lost or applied twice. The current table resolves every order_id to the row of
its latest batch (a new id is an insert, a known id is replaced). Late rows are
appended like any other; nothing is dropped by event time. ``compact_orders``
bounds the read cost: it snapshots the current rows and later reads skip the batches
the snapshot covers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources import fs
from marketlens.sources.schemas import SCHEMAS

ORDER_COLUMNS = [f.name for f in SCHEMAS["purchase_orders"].fields]


def _upsert_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("order_id").isNotNull()).dropDuplicates(["order_id"])
        rows.write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id}"))

    return write


def ingest_orders(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the ingest stream from ``source`` (a folder or a single file).

    With ``available_now`` the stream processes everything present and stops; the
    returned query has finished when this function returns.
    """
    reader = spark.readStream.schema(SCHEMAS["purchase_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(fs.stream_source_path(spark, source))
    writer = stream.writeStream.foreachBatch(_upsert_batch(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


SNAPSHOT_POINTER = "_SNAPSHOT"


def _latest_batch(spark: SparkSession, target: str) -> int | None:
    """The last batch written completely. One that a stop cut short is written again later."""
    done = [d for d in fs.list_dirs(spark, target) if d.startswith("batch=") and fs.exists(spark, os.path.join(target, d, "_SUCCESS"))]
    ids = [int(d.split("=", 1)[1]) for d in done]
    return max(ids) if ids else None


def current_orders(spark: SparkSession, target: str) -> DataFrame:
    """The keyed table: per order_id, the row from the latest batch that carried it.

    When a compacted snapshot exists, it stands for every batch up to its id and only
    newer batch folders are read (partition pruning on ``batch``).
    """
    snapshot = fs.read_text(spark, os.path.join(target, SNAPSHOT_POINTER))
    upto = int(snapshot.strip()) if snapshot else None
    parts = []
    if upto is not None:
        base = spark.read.parquet(os.path.join(target, "_snapshots", f"upto={upto}"))
        parts.append(base.select(*ORDER_COLUMNS, F.lit(upto).alias("batch")))
    latest = _latest_batch(spark, target)
    if latest is not None and (upto is None or latest > upto):
        log = spark.read.parquet(target).where(F.col("batch") <= latest)
        if upto is not None:
            log = log.where(F.col("batch") > upto)
        parts.append(log.select(*ORDER_COLUMNS, F.col("batch").cast("int").alias("batch")))
    if not parts:
        return spark.createDataFrame([], SCHEMAS["purchase_orders"])
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest_rows = rows.groupBy("order_id").agg(F.max_by(F.struct(*ORDER_COLUMNS), F.col("batch")).alias("_row"))
    return latest_rows.select("_row.*")


def compact_orders(spark: SparkSession, target: str) -> int | None:
    """Write the current table as a snapshot covering every batch so far, then point reads at it.

    Later reads scan the snapshot plus newer batches only. The pointer is replaced only
    after the snapshot is written completely; batch folders are left in place.
    Returns the batch id the snapshot covers (None when nothing was ingested).
    """
    latest = _latest_batch(spark, target)
    if latest is None:
        return None
    snapshot = fs.read_text(spark, os.path.join(target, SNAPSHOT_POINTER))
    if snapshot and int(snapshot.strip()) >= latest:
        return int(snapshot.strip())
    current = current_orders(spark, target)
    current.write.mode("overwrite").parquet(os.path.join(target, "_snapshots", f"upto={latest}"))
    fs.write_text(spark, os.path.join(target, SNAPSHOT_POINTER), str(latest))
    return latest
