"""A folder of named tables published atomically, so readers never see a partial version.

Each publish writes a new version folder and then replaces the table's small
``_CURRENT`` pointer; readers follow the pointer. A failed publish leaves the
previous version current. Publishing also registers a temporary view of the name
so later steps in the same session can ``spark.table(name)``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources import fs

POINTER = "_CURRENT"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a temporary folder and read it back, for results that several later steps use:
    they are computed once and have a known size. The folder goes when the session ends."""
    path = os.path.join(fs.temporary_dir(df.sparkSession, job), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _pointer(self, name: str) -> str:
        return os.path.join(self.root, name, POINTER)

    def publish(self, name: str, df: DataFrame, fmt: str = "parquet") -> str:
        version = f"v-{uuid.uuid4().hex}"
        location = os.path.join(self.root, name, version)
        df.write.mode("errorifexists").format(fmt).save(location)
        fs.write_text(self.spark, self._pointer(name), f"{version}\n{fmt}")
        self.spark.read.format(fmt).load(location).createOrReplaceTempView(name)
        return location

    def location(self, name: str) -> tuple[str, str] | None:
        text = fs.read_text(self.spark, self._pointer(name))
        if not text:
            return None
        version, fmt = text.strip().split("\n")
        return os.path.join(self.root, name, version), fmt

    def read(self, name: str) -> DataFrame:
        found = self.location(name)
        if found is None:
            raise FileNotFoundError(f"table {name!r} has not been published under {self.root}")
        path, fmt = found
        return self.spark.read.format(fmt).load(path)

    def has(self, name: str) -> bool:
        return self.location(name) is not None
