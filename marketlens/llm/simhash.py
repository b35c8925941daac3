"""Near-duplicate documents by SimHash: one 64-bit fingerprint a text, linked at few differing bits.

Search by deletion variants: fingerprints that differ in at most ``max_bits`` bits, cut into
``max_bits // 2 + 1`` segments, have a segment in which they differ in at most one bit. Each
segment is indexed once for each of its bits with that bit masked, so such fingerprints share a
masked segment and an equality join finds them; the whole fingerprints are then compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.graphs import components
from marketlens.llm.tables import saved, spread

BITS = 64
#: Shingles hashed at a time, which bounds a task's memory for one very long text.
CHUNK = 1 << 16
#: Fingerprints that one task indexes, with 64 rows for each.
PRINTS_PER_TASK = 10_000


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """SimHash of a text, signed: a bit is 1 if more than half of the shingles' hashes have it.

    Words are what ASCII white space parts, with A-Z in lower case. A text of fewer words than a
    shingle has one shingle, all of it; a text without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(last), CHUNK):
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(first[at : at + CHUNK], last[at : at + CHUNK])), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(last), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """``bigint`` column of the SimHash of a text column; zero for null and empty texts."""

    @F.arrow_udf(T.LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(text.as_py(), shingle_words) for text in texts], pa.int64())

    return fingerprints(text)


def _masked_segments(max_bits: int) -> Column:
    """Array of (segment and masked bit, segment with that bit masked) of column ``print``."""
    segments = max_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    variants = []
    for low, high in zip(edges, edges[1:]):
        for bit in range(low, high):
            mask = (((1 << high) - 1) ^ ((1 << low) - 1)) & ~(1 << bit)
            signed = mask - (1 << 64) if mask >> 63 else mask
            variants.append(F.struct(F.lit(bit).alias("bit"), F.col("print").bitwiseAND(F.lit(signed)).alias("rest")))
    return F.array(*variants)


def _first_bits(max_bits: int) -> list[int]:
    segments = max_bits // 2 + 1
    return [BITS * i // segments for i in range(segments)]


def linked_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs ``a < b`` of different fingerprints (column ``print``, distinct) that differ in at
    most ``max_bits`` bits."""
    dealt = spread(prints.select("print"), PRINTS_PER_TASK, "print")
    index = dealt.select("print", F.explode(_masked_segments(max_bits)).alias("v")).select("print", "v.bit", "v.rest")
    # Spark judges the index by the fingerprints' few bytes, not by its many rows for each. Sorted and
    # merged it may have any size; sent to all tasks it would have to fit into the driver's memory.
    a, b = index.alias("a"), index.hint("merge").alias("b")
    differing = F.col("a.print").bitwiseXOR(F.col("b.print"))
    # A pair meets under every mask of a segment that it has in common; one of these is enough.
    here = (F.getbit(differing, F.col("a.bit")) == 1) | F.col("a.bit").isin(_first_bits(max_bits))
    pairs = a.join(
        b,
        (F.col("a.bit") == F.col("b.bit"))
        & (F.col("a.rest") == F.col("b.rest"))
        & (F.col("a.print") < F.col("b.print"))
        & (F.bit_count(differing) <= max_bits)
        & here,
    )
    return pairs.select(F.col("a.print").alias("a"), F.col("b.print").alias("b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``key, fingerprint, component`` for every row: its SimHash and the smallest key reachable
    over links of at most ``max_bits`` differing bits, its own included.

    Equal fingerprints are one node of the graph, so a group of copies costs what one text costs.
    Null, empty and word-free texts share fingerprint zero and are linked like any others. Null
    keys are never the smallest; a component of nothing else has a null component.
    """
    rows = saved(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("print")), "simhash")
    classes = rows.groupBy("print").agg(F.min("key").alias("least"))
    roots = components(linked_fingerprints(classes.select("print"), max_bits)).toDF("print", "root")
    classes = classes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = classes.groupBy("root").agg(F.min("least").alias("component"))
    named = classes.select("print", "root").join(least, "root").select("print", "component")
    return rows.join(named, "print").select(F.col("key").alias(key), F.col("print").alias("fingerprint"), "component")
