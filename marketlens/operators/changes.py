"""What differs between two loads of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_changes(older: DataFrame, newer: DataFrame, key: str = "order_id") -> DataFrame:
    """``key, change, column_name``: a row for each column of each row that differs between the loads.

    ``change`` is 'changed', or 'added' or 'removed' with '*' as the column for rows that only the newer
    or only the older load has. Two nulls are equal. Both loads have the same columns; rows with equal
    keys within a load must be copies, and count once. Rows without a key are left out.
    """
    values = [c for c in older.columns if c != key]

    def keyed(load: DataFrame, name: str) -> DataFrame:
        rows = load.select(key, *values).where(F.col(key).isNotNull()).distinct()
        return rows.select(key, F.struct(*values).alias(name))

    both = keyed(older, "old").join(keyed(newer, "new"), key, "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in values]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = both.select(key, change.alias("change"), differing.alias("differing"))
    return found.select(key, "change", F.explode(F.when(F.col("change") == "changed", F.col("differing")).otherwise(F.array(F.lit("*")))).alias("column_name"))
