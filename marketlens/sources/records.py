"""Records of headed CSV files whose quoted values hold line breaks, read by many tasks.

A file is read line by line, so it can be split anywhere. A line with an odd number of quotes opens
or closes a quoted value that goes on over line breaks; how many of these come before a line says
whether it starts a record. They are counted in stretches of lines, then over the stretches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Lines of a stretch, as a power of two.
STRETCH_BITS = 16


def _occurrences(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def whole_records(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """Column ``record``: each record of the file or folder ``path`` as one text, without the header
    line of each file, which must name the columns ``header``."""
    lines = spark.read.text(path, lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (_occurrences(F.col("value"), '"') % 2).alias("odd"),
    )
    stretch = ["file", "block", "stretch"]
    lines = lines.withColumn("stretch", F.shiftright("line", STRETCH_BITS))
    in_file = Window.partitionBy("file").orderBy("block", "stretch")
    stretches = lines.groupBy(*stretch).agg(F.sum("odd").alias("n"), F.min("line").alias("first"))
    stretches = stretches.select(
        *stretch,
        (F.sum("n").over(in_file) - F.col("n")).alias("earlier"),
        F.when(F.row_number().over(in_file) == 1, F.col("first")).alias("header"),
    )
    so_far = F.sum("odd").over(Window.partitionBy(*stretch).orderBy("line")) - F.col("odd")
    lines = lines.withColumn("here", so_far).join(stretches, stretch).withColumn("before", F.col("earlier") + F.col("here"))

    names = F.lower(F.regexp_replace("value", '["\r]', ""))
    wrong = F.raise_error(F.concat(F.lit("unexpected header in "), F.col("file"), F.lit(": "), F.col("value"))).cast("boolean")
    is_header = F.coalesce(F.col("line") == F.col("header"), F.lit(False))
    lines = lines.filter(F.when(~is_header, True).when(names == ",".join(header).lower(), False).otherwise(wrong))

    # The lines of a record over several lines share the number of the odd line that opened it.
    opened = F.when(F.col("before") % 2 == 1, F.col("before")).when(F.col("odd") == 1, F.col("before") + 1)
    lines = lines.withColumn("opened", opened)
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = lines.filter("opened IS NOT NULL").groupBy("file", "opened").agg(F.array_join(parts["value"], "\n").alias("record"))
    records = lines.filter("opened IS NULL").select(F.col("value").alias("record")).union(joined.select("record"))
    return records.select(F.regexp_replace("record", "\r\\z", "").alias("record")).filter("record != ''")


def parsed_records(records: DataFrame, schema: T.StructType, options: dict[str, str]) -> DataFrame:
    """The columns of ``schema`` from column ``record``. Fails where a record's quotes don't pair up,
    as the lines after it would be lost."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    row = F.from_csv("record", columns, options)
    rows = records.select("record", row.alias("row"))
    texts = [F.col("row")[f.name] for f in schema.fields if f.dataType == T.StringType()]
    breaks = sum((F.coalesce(_occurrences(text, "\n"), F.lit(0)) for text in texts), F.lit(0))
    wrong = F.raise_error(F.concat(F.lit("quotes don't pair up in the record "), F.substring("record", 1, 200)))
    # No filter, which Spark might apply before the header lines are gone.
    whole = F.when(breaks == _occurrences(F.col("record"), "\n"), F.col("row")).otherwise(wrong.cast(rows.schema["row"].dataType))
    return rows.select(whole.alias("row")).select("row.*")
