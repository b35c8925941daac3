"""Texts packed into training batches with little padding.

Sequences are padded to the length of their bucket. Which bucket lengths waste least is found
exactly, by dynamic programming over the histogram of all sequence lengths. Within a bucket,
batches hold as many sequences as the token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import numbered, saved


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` of ``lengths`` (ascending), the last included, such that padding every
    sequence to the next of them adds the fewest tokens."""
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    cost = np.concatenate([[0.0], np.full(n, np.inf)])  # padded tokens of the first i lengths
    choices = []
    for _ in range(min(buckets, n)):
        # Row i: the last bucket ends at length i and starts after length j.
        padded = cost[None, :n] + lengths[:, None] * (rows[1:, None] - rows[None, :n])
        padded[np.arange(n)[:, None] < np.arange(n)[None, :]] = np.inf
        choices.append(padded.argmin(1))
        cost = np.concatenate([[0.0], padded.min(1)])
    out, end = [], n
    for choice in reversed(choices):
        if not end:
            break
        out.append(int(lengths[end - 1]))
        end = int(choice[end - 1])
    return out[::-1]


def packed(
    docs: DataFrame, length: Column, max_length: int = 8192, buckets: int = 16, batch_tokens: int = 131_072, multiple: int = 16
) -> DataFrame:
    """``docs`` as sequences: one row for each stretch of at most ``max_length`` tokens of a text.

    Adds ``sequence`` (0 for a text's first), ``n_tokens``, ``bucket_tokens`` (length after padding,
    a multiple of ``multiple``), ``batch`` (0, 1, ... in each bucket) and ``place`` in the batch,
    replacing columns of these names. A batch has at most ``batch_tokens`` tokens with padding. Every
    token is in one sequence. A text without tokens, or of null length, keeps a row with ``n_tokens``
    0 and no bucket.
    """
    if max_length % multiple or batch_tokens < max_length:
        raise ValueError("max_length must be a multiple of multiple and fit into batch_tokens")
    added = ["sequence", "n_tokens", "bucket_tokens", "batch", "place"]
    total = F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("long")
    last = F.greatest(F.ceil(F.col("__total") / max_length) - 1, F.lit(0)).cast("int")
    rows = docs.withColumn("__total", total).drop(*added).withColumn("sequence", F.explode(F.sequence(F.lit(0), last)))
    rows = rows.withColumn("n_tokens", F.least(F.col("__total") - F.col("sequence").cast("long") * max_length, F.lit(max_length)).cast("int")).drop("__total")
    rounded = (F.ceil(F.col("n_tokens") / multiple) * multiple).cast("int")
    # At most max_length / multiple rows, whatever the corpus.
    histogram = rows.filter("n_tokens > 0").groupBy(rounded.alias("length")).count().orderBy("length").collect()
    bounds = bucket_lengths(np.array([r[0] for r in histogram]), np.array([r[1] for r in histogram]), buckets) if histogram else []
    bucket = F.lit(None).cast("int")
    for bound in reversed(bounds):
        bucket = F.when(F.col("n_tokens") <= bound, F.lit(bound)).otherwise(bucket)
    rows = numbered(rows.withColumn("bucket_tokens", F.when(F.col("n_tokens") > 0, bucket)), "bucket_tokens", into="__at")
    per_batch = F.floor(F.lit(batch_tokens) / F.col("bucket_tokens"))
    batch, place = F.floor(F.col("__at") / per_batch).cast("long"), (F.col("__at") % per_batch).cast("int")
    return rows.withColumn("batch", batch).withColumn("place", place).drop("__at")


def packed_texts(docs: DataFrame, text: str = "text", max_length: int = 8192, **limits: int) -> DataFrame:
    """``docs`` as sequences of UTF-8 bytes, see :func:`packed`, each with its own stretch of the text.

    Column ``text`` becomes binary, as a stretch may end inside a character. A document's stretches
    in the order of ``sequence`` are its whole text. A null text stays null.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(size / max_length) - 1, F.lit(0)).cast("int"))
    # The outer transform turns the text into bytes once, not once for each stretch.
    stretches = F.flatten(
        F.transform(F.array(F.col(text).cast("binary")), lambda data: F.transform(starts, lambda i: F.substring(data, i * max_length + 1, F.lit(max_length))))
    )
    # Ids of documents may be missing or repeat, so rows get a key of their own, written before it is used.
    cut = docs.withColumns({"__doc": F.monotonically_increasing_id(), "__length": size, "__stretches": stretches}).drop(text)
    cut = saved(cut, "stretches")
    rows = packed(cut.drop("__stretches"), F.col("__length"), max_length, **limits).drop("__length")
    own = cut.select("__doc", F.posexplode("__stretches").alias("sequence", text))
    added = [c for c in rows.columns if c not in docs.columns and c != "__doc"]
    return rows.join(own, ["__doc", "sequence"]).select(*docs.columns, *added)
