"""Published tables that change by whole days, several tables in one step.

Every change writes the rows of the days it touches into a new folder and then replaces one small
file, which names the current folder of each day. Readers see all of a change or nothing of it, and
the files of other days stay as they are.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources import fs

CURRENT = "_CURRENT_DAYS"
NO_DAY = "null"


class DayStore:
    """Tables under ``root``, each with a column ``order_date``. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _state(self) -> dict:
        text = fs.read_text(self.spark, os.path.join(self.root, CURRENT))
        return json.loads(text) if text else {"changes": [], "folders": {}}

    def has_change(self, name: str) -> bool:
        return name in self._state()["changes"]

    def folders(self, table: str) -> dict[str, str]:
        """Each day of a table, as ISO date or ``null``, and the folder that holds its rows."""
        return self._state()["folders"].get(table, {})

    def _read(self, table: str, schema: T.StructType, folders: Iterable[str]) -> DataFrame:
        """All rows in some folders, with column ``change`` for the folder."""
        placed, base = T.StructType([*schema.fields, T.StructField("change", T.StringType())]), os.path.join(self.root, table)
        paths = [os.path.join(base, f"change={folder}") for folder in sorted(set(folders))]
        return self.spark.read.schema(placed).option("basePath", base).parquet(*paths) if paths else self.spark.createDataFrame([], placed)

    def read(self, table: str, schema: T.StructType, days: Collection[date | None] | None = None) -> DataFrame:
        """The current rows of all days, or of some."""
        folders = self.folders(table)
        if days is not None:
            folders = {day: folders[day] for day in map(_named, days) if day in folders}
        rows, day = self._read(table, schema, folders.values()), F.coalesce(F.col("order_date").cast("string"), F.lit(NO_DAY))
        if days is not None and None not in days:
            rows = rows.where(F.col("order_date").isin(list(days)))  # lets the scan skip parts of files
        return rows.where(F.concat_ws("/", "change", day).isin([f"{folder}/{day}" for day, folder in folders.items()])).select(*schema.names)

    def write(self, table: str, rows: DataFrame) -> tuple[str, DataFrame]:
        """Write rows without showing them yet. Returns their folder and the rows as written."""
        folder = uuid.uuid4().hex
        rows.sortWithinPartitions("order_date").write.parquet(os.path.join(self.root, table, f"change={folder}"))
        return folder, self._read(table, rows.schema, [folder]).select(*rows.columns)

    def show(self, name: str, days: Iterable[date | None], written: Mapping[str, str]) -> None:
        """Let the rows in the folders ``written`` (one for each table) stand for ``days`` from now on.
        Days without rows there have none any more."""
        state = self._state()
        for table, folder in written.items():
            state["folders"].setdefault(table, {}).update({_named(day): folder for day in days})
        state["changes"].append(name)
        fs.write_text(self.spark, os.path.join(self.root, CURRENT), json.dumps(state))


def _named(day: date | None) -> str:
    return day.isoformat() if day else NO_DAY
