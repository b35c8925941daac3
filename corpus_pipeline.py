"""From raw documents to training batches, in four stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; :func:`run` writes it as
Parquet and hands the next stage what was written. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.packing import packed_texts
from marketlens.llm.passages import remove_repeated_passages
from marketlens.llm.quality import quality_score, train_quality_model
from marketlens.llm.simhash import near_duplicates
from marketlens.llm.tables import saved

MIN_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score is below 0.3. The classifier learns from table ``labels``."""
    scorer = train_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(quality_score(F.col("text"), scorer) >= MIN_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each group of near-duplicates. Rows without an id stay."""
    groups = near_duplicates(docs, shingle_words=3, max_bits=3)
    others = groups.filter(F.col("doc_id") != F.col("component")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once out of the texts. Documents stay,
    also those left without words; ``n_chars`` follows the new text."""
    cut = remove_repeated_passages(docs, window=35)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of UTF-8 bytes in length buckets and batches, each with its stretch of the text as
    binary ``text`` and the document's other columns."""
    return packed_texts(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to table ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
