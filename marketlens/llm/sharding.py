"""Weighted rendezvous hashing: records to shards by their keys alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of a key.

    Every shard draws a number for the key, scaled by the shard's weight, and the highest wins. A
    shard so gets a share of keys in proportion to its weight. As no draw depends on the other
    shards, one added shard takes keys from all and moves none between them, and a removed one
    leaves its keys to the rest. Rows with equal keys, null included, share a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    draws = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("draw"), F.lit(-shard).alias("shard")))
    return -F.array_max(F.array(*draws))["shard"]


def with_shards(df: DataFrame, key: str, weights: Sequence[float], into: str = "shard") -> DataFrame:
    """Add the shard of each row as column ``into``, replacing one of that name."""
    return df.withColumn(into, shard_of(F.col(key), weights))


def write_shards(df: DataFrame, path: str, shard: str = "shard") -> None:
    """Write one folder for each shard, ``path/shard=N``, with as many files as tasks had its rows."""
    df.write.partitionBy(shard).parquet(path)
