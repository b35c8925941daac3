"""Landing the nine source exports (headed UTF-8 CSV) as typed tables.

Each file is read with a fixed schema in the export's own column names and
restored to the table's names; zip codes stay text, so leading zeros survive.
An export is one file, or a folder of several files with a header each. Review texts may
hold quoted line breaks, so that export's records are put together from its lines; files of
any size are thus read by many tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.sources import fs
from marketlens.sources.records import parsed_records, whole_records
from marketlens.sources.schemas import SCHEMAS, SOURCE_HEADERS, TABLE_NAMES, source_columns

MULTILINE_TABLES = frozenset({"order_reviews"})
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# An unquoted empty field is NULL and a quoted one ("") an empty string; no text holds
# this marker, so no other value reads as NULL.
NULL_MARKER = "\u0000"
DATE_FORMAT = "yyyy-MM-dd"


def source_file(src_dir: str, table: str) -> str:
    return os.path.join(src_dir, f"{table}.csv")


def source_schema(table: str) -> T.StructType:
    """The table's schema under the export's column names, in file order."""
    return T.StructType(
        [T.StructField(name, f.dataType, True) for name, f in zip(source_columns(table), SCHEMAS[table].fields)]
    )


def read_source_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One export as a typed DataFrame with the table's column names."""
    schema = source_schema(table)
    options = {
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_MARKER,
        "mode": "FAILFAST",
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "dateFormat": DATE_FORMAT,
    }
    if table in MULTILINE_TABLES:
        df = parsed_records(whole_records(spark, path, schema.names), schema, options)
    else:
        df = spark.read.schema(schema).options(header=True, enforceSchema=False, **options).csv(path)
    renames = SOURCE_HEADERS.get(table, {})
    return df.withColumnsRenamed(renames) if renames else df


def missing_sources(spark: SparkSession, src_dir: str, tables=TABLE_NAMES) -> list[str]:
    return [source_file(src_dir, t) for t in tables if not fs.exists(spark, source_file(src_dir, t))]


def load_dataset(spark: SparkSession, src_dir: str, dest_dir: str, tables=TABLE_NAMES) -> DataFrame:
    """Load every export under ``src_dir`` into ``dest_dir/<table>.parquet``, replacing earlier loads.

    All inputs are checked first; if any is missing nothing is written and the error
    names every missing file. Returns ``table_name, row_count`` of the loaded tables.
    """
    missing = missing_sources(spark, src_dir, tables)
    if missing:
        raise FileNotFoundError("missing source files: " + ", ".join(missing))
    counts = []
    for table in tables:
        target = os.path.join(dest_dir, f"{table}.parquet")
        read_source_csv(spark, source_file(src_dir, table), table).write.mode("overwrite").parquet(target)
        counts.append((table, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def write_source_csv(df: DataFrame, path: str, table: str, single_file: bool = True) -> None:
    """Write a table as a folder of headed export files in the source's column names (inverse of the
    loader); ``single_file`` gathers it into one, by one task."""
    inverse = {col: src for src, col in SOURCE_HEADERS.get(table, {}).items()}
    out = df.withColumnsRenamed(inverse) if inverse else df
    out = out.coalesce(1) if single_file else out
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("dateFormat", DATE_FORMAT)
        .csv(path)
    )
