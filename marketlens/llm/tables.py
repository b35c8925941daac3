"""Written intermediate tables and row numbers, shared by the jobs of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.sources import fs


#: With it, Spark deletes a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def working_folder(spark: SparkSession, job: str) -> str:
    """A new folder in the cluster's shared working folder, deleted when the session ends."""
    path = fs.run_dir(spark, job)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither compute it again nor
    depend on the executors that did. Its shuffle files go once it is written."""
    path, conf = working_folder(df.sparkSession, job), df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(work: DataFrame, rows_per_task: int, *by: str) -> DataFrame:
    """Deal out rows that each stand for much work, by columns ``by``, to as many tasks as their number
    asks for. Judged by their own few bytes, Spark would put them all into one."""
    listed = saved(work, "work")
    return listed.repartition(max(1, -(-listed.count() // rows_per_task)), *by)


def numbered(df: DataFrame, group: str, into: str) -> DataFrame:
    """Add a number to each row: 0, 1, 2, ... without gaps within each value of ``group``.

    Rows are numbered within their input partition, and each partition starts where those before
    it end. So a group of any size is numbered by many tasks.
    """
    rows = saved(df.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn("__part", F.shiftright("__row", 33))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "__part").agg(F.count("*").alias("__n"))
    starts = starts.withColumn("__start", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    order = Window.partitionBy(group, "__part").orderBy("__row")
    placed = rows.withColumn("__at", F.row_number().over(order) - 1).alias("r").join(
        starts.alias("s"), F.col(f"r.{group}").eqNullSafe(F.col(f"s.{group}")) & (F.col("r.__part") == F.col("s.__part"))
    )
    number = (F.col("s.__start") + F.col("r.__at")).cast("long").alias(into)
    return placed.select(*[F.col(f"r.`{c}`") for c in df.columns if c != into], number)
