"""The package's jobs over the corpus tables of a folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.bpe import BytePairCodec
from marketlens.llm.infilling import fill_in_middle, restored
from marketlens.llm.languages import predicted_language, train_language_model
from marketlens.llm.neighbours import nearest_neighbours
from marketlens.llm.packing import packed
from marketlens.llm.passages import remove_repeated_passages
from marketlens.llm.quality import quality_score, train_quality_model
from marketlens.llm.sharding import with_shards
from marketlens.llm.simhash import near_duplicates
from marketlens.llm.tables import numbered, saved, working_folder
from marketlens.llm.token_files import count_tokens, write_token_files
from marketlens.llm.vector_codes import compressed_vectors
from marketlens.llm.vector_duplicates import vector_near_duplicates
from marketlens.llm.warc import read_archives, write_archives

SHARDS = 16
MIN_QUALITY = 0.3
SEPARATOR = 50256


def _vocabulary(path: str | None) -> str:
    """The given vocabulary file, or the 50k byte-level one in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents over 16 equal shards by ``doc_id``: size, checksum, shard, place in the shard, and
    the shard with one more of them. A null text counts as an empty one."""
    text = F.coalesce("text", F.lit(""))
    rows = _read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = with_shards(rows, "doc_id", [1.0] * SHARDS)
    rows = with_shards(rows, "doc_id", [1.0] * (SHARDS + 1), into="grown_shard")
    return numbered(rows, "shard", into="slot")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their SimHash over 3-word shingles and the smallest ``doc_id`` reachable over
    fingerprints that differ in at most 3 bits."""
    found = near_duplicates(_read(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and whether it reaches 0.3. The classifier learns from the
    labels of four fifths of the documents; the rest, by checksum of ``doc_id``, is held out."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scorer = train_quality_model(docs, _read(spark, data_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def encode_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document as token ids and back: number of ids, and digests of the ids and of the text
    that they decode to."""
    codec = BytePairCodec(spark, _vocabulary(vocabulary))
    ids = _read(spark, data_dir, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of each whose ``vec_id`` is divisible by 100."""
    rows = _read(spark, data_dir, "embeddings")
    return nearest_neighbours(rows, rows.filter(F.col("vec_id") % 100 == 0), count=10)


def count_document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokenize all documents into flat token files, then count each document's tokens in these.

    Where a document spells out the separator, that is encoded like any other text. So every token
    counts, and only the ends of documents are separators.
    """
    codec = BytePairCodec(spark, _vocabulary(vocabulary))
    encode = partial(codec.packed, special=False)
    placed = write_token_files(_read(spark, data_dir, "documents"), working_folder(spark, "tokens"), encode, separator=SEPARATOR)
    return placed.join(count_tokens(placed, separator=SEPARATOR), ["file", "number"]).select("doc_id", "n_tokens")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and list what they hold."""
    index = write_archives(_read(spark, data_dir, "pages"), working_folder(spark, "archives"))
    id_ = lambda c: F.when(F.col(c) != "", F.col(c)).cast("long")
    return read_archives(index, payloads=False).select(
        id_("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", id_("refers_to").alias("refers_to")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more: links, groups and which one stays."""
    return vector_near_duplicates(_read(spark, data_dir, "embeddings"), within="label", min_cosine=0.98)


def remove_repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many are in repeated passages, and a digest of the others."""
    cut = remove_repeated_passages(_read(spark, data_dir, "documents").select("doc_id", "text"), window=35)
    kept = F.array_join(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as sequences of the vocabulary's tokens in length buckets and token-budget batches."""
    codec = BytePairCodec(spark, _vocabulary(vocabulary))
    docs = _read(spark, data_dir, "documents").select("doc_id", F.size(codec.encode(F.col("text"))).alias("length"))
    return packed(saved(docs, "lengths"), F.col("length")).drop("length")


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut in three and rearranged for fill-in-the-middle training, as digests of the
    rearranged text and of the text rebuilt from it."""
    docs = fill_in_middle(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings as four-byte codes, with what the codes lose for each vector and each label."""
    codes = compressed_vectors(_read(spark, data_dir, "embeddings"))
    return codes.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeliest language. The classifier learns from four fifths of the documents;
    the rest, by checksum of ``doc_id``, is held out."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
