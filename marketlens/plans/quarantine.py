"""Raw tables split into clean rows, for which every declared constraint holds, and rejected ones.

Tables are judged in the order of their references, so that a row is only clean if the rows it refers
to are: a rejected order takes its items, payments and reviews with it.
"""

from __future__ import annotations

import os
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.quality import FOREIGN_KEYS, PRIMARY_KEYS
from marketlens.sources.store import written
from marketlens.sources.tables import Tables

#: Rows written for one group of copies by one task.
RUN = 10_000


def _violated_rules(table: str) -> list[tuple[str, Column]]:
    """The rules of a table that one row alone can break."""
    rules = {
        "customers": [("missing_value", F.col("customer_unique_id").isNull())],
        "order_reviews": [("bad_value", F.coalesce(~F.col("review_score").between(1, 5), F.lit(False)))],
    }
    return rules.get(table, [])


def _later_copies(counted: DataFrame, columns: list[str]) -> DataFrame:
    """Every repeat of a row beyond the first. Many copies of one row are written by many tasks."""
    more = F.col("__rows") - 1
    runs = counted.where("__rows > 1").withColumn("__run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((more - 1) / RUN))))
    runs = runs.repartition(int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return runs.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), F.least(more - F.col("__run") * RUN, F.lit(RUN))))).select(*columns)


def split_table(name: str, rows: DataFrame, clean: dict[str, DataFrame], dest: str) -> None:
    """Write all rows of one table to ``dest``, parted by their outcome. ``clean`` has the clean rows of
    the tables that this one refers to."""
    columns, key = rows.columns, list(PRIMARY_KEYS[name])
    counted = written(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("__rows")), "different-rows")
    no_key = reduce(Column.__or__, [F.col(c).isNull() for c in key])
    repeated = counted.where(~no_key).groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(*key, F.lit(True).alias("__repeated"))
    judged = counted.join(written(repeated, "repeated-keys"), key, "left")

    unknown = F.lit(False)
    for i, (table, column, target, target_key) in enumerate(FOREIGN_KEYS):
        if table == name:
            known = clean[target].select(F.col(target_key).alias(f"__key{i}"), F.lit(True).alias(f"__known{i}"))
            judged = judged.join(known, F.col(column) == F.col(f"__key{i}"), "left")
            unknown |= F.col(column).isNotNull() & F.col(f"__known{i}").isNull()
    outcome = F.when(no_key, "null_key").when(F.col("__repeated"), "duplicate_key")
    for reason, broken in [*_violated_rules(name), ("unknown_reference", unknown)]:
        outcome = outcome.when(broken, reason)
    judged = judged.select(*columns, outcome.otherwise("clean").alias("outcome"))
    copies = _later_copies(counted, columns).withColumn("outcome", F.lit("copy"))
    judged.unionByName(copies).write.partitionBy("outcome").parquet(os.path.join(dest, name))


def judged_rows(t: Tables, dest: str, name: str) -> DataFrame:
    """All rows of a table split before, with ``table_name`` and ``outcome``: 'clean' or why it was rejected."""
    schema = T.StructType([*t.table(name).schema.fields, T.StructField("outcome", T.StringType())])
    path = os.path.join(dest, name)
    rows = t.spark.read.schema(schema).parquet(path)
    return rows.select(F.lit(name).alias("table_name"), "*")


def clean_tables(t: Tables, dest: str) -> Tables:
    """``t`` with only the clean rows of the tables split before."""
    clean = {name: judged_rows(t, dest, name).where("outcome = 'clean'").drop("table_name", "outcome") for name in PRIMARY_KEYS}
    return replace(t, **clean)


def quarantine_invalid_rows(t: Tables, dest: str) -> DataFrame:
    """Split the eight tables with keys into new folders under ``dest`` and count the outcomes.

    A row's outcome is the first that applies: 'copy' (of an equal row, beyond the first), 'null_key',
    'duplicate_key' (the key also stands in a different row; all of these are rejected),
    'missing_value', 'bad_value', 'unknown_reference' (to a row that doesn't exist or isn't clean),
    else 'clean'. Every row is written once. Returns ``table_name, outcome, row_count``.
    """
    clean: dict[str, DataFrame] = {}
    for name in PRIMARY_KEYS:
        split_table(name, t.table(name), clean, dest)
        clean[name] = judged_rows(t, dest, name).where("outcome = 'clean'")
    counts = [judged_rows(t, dest, name).groupBy("table_name", "outcome").agg(F.count(F.lit(1)).alias("row_count")) for name in PRIMARY_KEYS]
    return reduce(DataFrame.unionByName, counts)
