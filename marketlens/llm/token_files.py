"""Flat token files: token ids of many documents in a row, with nothing but separators between.

Such files have no index. Counting the tokens of each document takes a search for the separators:
files are cut into blocks, each block is searched at once as an array, and a running total over the
blocks' summaries gives each block the documents before it and the start of the document it cuts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import saved, spread

BLOCK_TOKENS = 1 << 22


def write_token_files(
    docs: DataFrame, folder: str, encode: Callable[[pa.Array], Iterable[bytes]], key: str = "doc_id", text: str = "text", separator: int = 50256
) -> DataFrame:
    """Write the token ids of each row and a separator as unsigned 16-bit numbers, one file for each
    task.

    ``encode`` turns a column of texts into each text's ids as packed 32-bit integers. It runs where
    the files are written, so that no ids pass between processes. Returns ``file, number, key``: which
    row is which document of which file. Only files named there count; those of lost tasks aren't
    read. A row without ids writes the separator alone. Ids must be below 65,536 and must not hold
    the separator.
    """
    files, path = pafs.FileSystem.from_uri(folder)
    files.create_dir(path)
    kind = docs.schema[key].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, uri, written = None, os.path.join(folder, f"{uuid.uuid4().hex}.bin"), 0
        for batch in batches:
            if out is None and batch.num_rows:
                files, path = pafs.FileSystem.from_uri(uri)
                out = files.open_output_stream(path, compression=None)
            for packed in encode(batch.column(1)):
                values = np.frombuffer(packed, np.int32)
                if len(values) and (values.max() > 0xFFFF or (values == separator).any()):
                    raise ValueError("token ids must be below 65,536 and other than the separator")
                out.write(np.append(values, separator).astype("<u2").tobytes())
            numbers = np.arange(written, written + batch.num_rows)
            written += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array([uri] * batch.num_rows, pa.string()), pa.array(numbers, pa.int64()), batch.column(0)], ["file", "number", key])
        if out is not None:
            out.close()

    return saved(docs.select(key, text).mapInArrow(write, f"file string, number long, `{key}` {kind}"), "token-files")


def count_tokens(files: DataFrame, separator: int = 50256, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file, number, n_tokens`` for every document of the token files named in column ``file``.

    Documents are numbered from 0 in each file. Tokens after the last separator are a document too.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                source, path = pafs.FileSystem.from_uri(uri)
                size = source.get_file_info(path).size // 2
                starts = np.arange(0, size, block_tokens)
                yield pa.RecordBatch.from_arrays([pa.array([uri] * len(starts), pa.string()), pa.array(starts), pa.array(np.full(len(starts), size))], ["file", "start", "size"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                source, path = pafs.FileSystem.from_uri(block["file"])
                with source.open_input_file(path) as file:
                    tokens = np.frombuffer(file.read_at(2 * min(block_tokens, block["size"] - block["start"]), 2 * block["start"]), "<u2")
                ends = np.flatnonzero(tokens == separator) + block["start"]
                if block["start"] + len(tokens) == block["size"] and tokens[-1] != separator:
                    ends = np.append(ends, block["size"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["file"]]), pa.array([block["start"]], pa.int64()), pa.array([ends.tolist()], pa.list_(pa.int64()))], ["file", "start", "ends"]
                )

    places = files.select("file").distinct().mapInArrow(blocks, "file string, start long, size long")
    found = saved(spread(places, 4, "file", "start").mapInArrow(search, "file string, start long, ends array<long>"), "separators")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("file", "start", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"), F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous")
    )
    rows = found.join(carried, ["file", "start"]).select("file", "first", "previous", "ends", F.posexplode("ends").alias("at", "end"))
    previous = F.when(F.col("at") == 0, F.col("previous")).otherwise(F.element_at("ends", F.greatest(F.col("at"), F.lit(1))))
    return rows.select("file", (F.col("first") + F.col("at")).alias("number"), (F.col("end") - previous - 1).alias("n_tokens"))
