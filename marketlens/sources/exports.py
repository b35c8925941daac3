"""Headed CSV exports for the dashboards and a manifest of what was written."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources import fs

LOG = logging.getLogger("marketlens")

EXPORT_NAMES = ("exec_kpis", "seller_scorecard", "regional_demand", "category_daily", "forecast_output", "anomaly_flags")
MANIFEST_SCHEMA = "file_name string, present boolean, row_count bigint, bytes bigint"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """A headed CSV folder with ISO dates; ``single_file`` gathers it into one part."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def export_csv(
    outputs: Mapping[str, Callable[[], DataFrame] | DataFrame],
    dest: str,
    on_error: Callable[[str, Exception], None] | None = None,
) -> dict[str, str | None]:
    """Write each output to ``dest/<name>``; a failing output does not stop the others.

    Values may be DataFrames or callables building them (so a failure while
    planning one output is contained too). Returns name -> error text (None if written).
    """
    errors: dict[str, str | None] = {}
    for name, make in outputs.items():
        try:
            df = make() if callable(make) else make
            write_csv(df, os.path.join(dest, name))
            errors[name] = None
        except Exception as exc:  # one broken output must not stop the rest
            errors[name] = f"{type(exc).__name__}: {exc}"
            LOG.error("export of %s failed: %s", name, errors[name])
            if on_error is not None:
                on_error(name, exc)
    return errors


def export_manifest(spark: SparkSession, dest: str, names=EXPORT_NAMES, errors: Mapping[str, str | None] | None = None) -> DataFrame:
    """Per expected name: written completely (commit marker present), data rows and bytes.

    With ``errors``, the result of ``export_csv``, only what that export wrote counts as
    present; a file left by an earlier one doesn't.
    """
    rows = []
    for name in names:
        path = os.path.join(dest, name)
        written = errors is None or (name in errors and errors[name] is None)
        present = written and fs.exists(spark, os.path.join(path, "_SUCCESS"))
        if present:
            count = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count()
            size = sum(b for _, b in fs.data_files(spark, path))
            rows.append((name, True, count, size))
        else:
            rows.append((name, False, None, None))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)
