"""Distributed exact order statistics: medians and ranks without gathering a group.

A group's values are first reduced to a frequency table of distinct values, whose
size is bounded by the value domain (cents, hundredths) rather than by the row
count; cumulative counts over that table locate the middle ranks. A hot group
(one state holding a third of the orders) therefore costs one task over its
distinct values, never an in-memory buffer of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import expressions as E


def median_of_integers(df: DataFrame, keys: Sequence[str], value: str | Column, name: str = "median_x2") -> DataFrame:
    """Per group of ``keys``: twice the continuous median of an integer-valued column.

    Returns ``keys..., <name>`` where ``<name>`` = lower middle + upper middle value, so
    the median is ``<name> / 2`` exactly. NULL values are ignored; a group of only
    NULLs yields NULL.
    """
    keys = list(keys)
    v = E.col(value).cast(E.BIG).alias("_v")
    freq = df.select(*keys, v).where(F.col("_v").isNotNull()).groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    ordered = by_group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = freq.select(
        *keys,
        "_v",
        "_c",
        F.sum("_c").over(ordered).alias("_cum"),
        F.sum("_c").over(by_group).alias("_n"),
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    start = F.col("_cum") - F.col("_c")

    def at(rank: Column) -> Column:
        return F.max(F.when((start < rank) & (rank <= F.col("_cum")), F.col("_v")))

    return ranked.groupBy(*keys).agg((at(lo) + at(hi)).alias(name))


def rank_desc(df: DataFrame, value: str, name: str = "rank", nulls_first: bool = True) -> DataFrame:
    """SQL ``RANK() OVER (ORDER BY value DESC)`` without a single-partition sort of all rows.

    Ranks are computed over the table of distinct values (tie groups), which is
    bounded by the value domain, then joined back on the value (NULL-safe); adaptive
    execution broadcasts that table when its measured size allows.
    """
    freq = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    order = F.col(value).desc_nulls_first() if nulls_first else F.col(value).desc_nulls_last()
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = freq.select(
        F.col(value).alias("_rv"), (F.coalesce(F.sum("_c").over(w), F.lit(0)) + 1).cast("int").alias(name)
    )
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_rv"]), "left")
    return joined.drop("_rv")
