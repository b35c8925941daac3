"""Near-duplicate vectors by Euclidean locality-sensitive hashing with p-stable projections.

A hash cuts the line of a random Gaussian projection into cells of equal width, at a random
offset. A table joins several hashes into one bucket. Near vectors share a bucket in at least one
of the tables with the probability asked for; those that do are compared exactly (Datar et al.,
2004).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.graphs import components
from marketlens.llm.tables import saved
from marketlens.llm.vectors import comparable, matrix

WIDTH = 2.0


def same_cell(distance: float, width: float = WIDTH) -> float:
    """Probability that two vectors at a distance fall into one cell of a projection."""
    if distance == 0:
        return 1.0
    r = width / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def hashes_needed(rows: int) -> int:
    """Hashes with which a vector meets about one unrelated (orthogonal) one of ``rows`` in a bucket."""
    return max(1, math.ceil(math.log(max(rows, 1)) / -math.log(same_cell(math.sqrt(2)))))


def tables_needed(min_cosine: float, hashes: int, missed: float) -> int:
    """Tables with which a pair at the least cosine shares no bucket with probability ``missed``."""
    together = same_cell(math.sqrt(2 - 2 * min_cosine)) ** hashes
    return 1 if together >= 1 else math.ceil(math.log(missed) / math.log1p(-together))


def _compare(cell: pa.Table, min_cosine: float) -> pa.Table:
    """Links of one cell, summed up: for each vector with links their number, and the smallest id
    that it reaches within the cell.

    A cell has the pairs between two blocks of a bucket, or within one. A pair that shares the
    bucket of an earlier table was counted there.
    """
    ids, blocks, table = cell["vec_id"].to_numpy(), cell["block"].to_numpy(), cell["table"][0].as_py()
    vectors = matrix(cell["vector"])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    buckets = matrix_of_longs(cell["buckets"])
    one, two = (np.flatnonzero(blocks == b) for b in (blocks.min(), blocks.max()))
    a, b = np.nonzero(vectors[one] @ vectors[two].T >= min_cosine)
    a, b = one[a], two[b]
    fresh = (a < b) if blocks.min() == blocks.max() else np.ones(len(a), bool)
    a, b = a[fresh], b[fresh]
    earlier = np.zeros(len(a), bool)
    for t in range(table):
        earlier |= buckets[a, t] == buckets[b, t]
    a, b = a[~earlier], b[~earlier]
    links = np.bincount(np.concatenate([a, b]), minlength=len(ids))
    least = ids.copy()
    while True:
        lower = least.copy()
        np.minimum.at(lower, a, least[b])
        np.minimum.at(lower, b, least[a])
        if (lower == least).all():
            break
        least = lower
    linked = np.flatnonzero(links)
    return pa.table({"vec_id": ids[linked], "links": links[linked].astype(np.int64), "least": least[linked]})


def matrix_of_longs(lists: pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def vector_near_duplicates(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    min_cosine: float = 0.98,
    hashes: int | None = None,
    missed: float = 1e-4,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """``key, n_links, component_id, kept`` for every row: with how many others it has a cosine of at
    least ``min_cosine``, the smallest key reachable over such links, and whether that is its own.

    With ``within``, only rows with equal, non-null values of that column are compared. ``missed`` is
    the chance to miss a pair exactly at ``min_cosine``; it falls fast above. The number of ``hashes``
    grows with the logarithm of the rows by default, so that buckets of unrelated vectors stay small
    at every size. Large buckets are compared in blocks, and only sums leave a block, so a group of
    copies makes no row for each pair. Vectors that can't be compared (see ``comparable``) have no
    links. Keys must be unique.
    """
    rows = df.filter(F.col(key).isNotNull()) if within is None else df.filter(F.col(key).isNotNull() & F.col(within).isNotNull())
    sound = comparable(rows, vector)
    length, n_rows = sound.agg(F.max(F.size(vector)), F.count("*")).first()
    hashes = hashes or hashes_needed(n_rows)
    n_tables = tables_needed(min_cosine, hashes, missed)
    random = np.random.default_rng(seed)
    directions = random.standard_normal((length or 1, n_tables * hashes))
    offsets = random.uniform(0, WIDTH, n_tables * hashes)
    mixers = random.integers(1, 1 << 62, hashes) * 2 + 1

    @F.arrow_udf("array<long>")
    def buckets(vectors: pa.Array) -> pa.Array:
        points = matrix(vectors)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        cells = np.floor((points @ directions + offsets) / WIDTH).astype(np.int64).reshape(len(points), n_tables, hashes)
        with np.errstate(over="ignore"):
            found = (cells * mixers).sum(2)
        flat = pa.array(found.ravel(), pa.int64())
        return pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1) * n_tables, pa.int32()), flat)

    group = (F.lit(0) if within is None else F.xxhash64(within)).alias("group")
    # Written once, as each bucket must be the same wherever it is used.
    placed = saved(sound.select(F.col(key).cast("long").alias("vec_id"), group, F.col(vector).alias("vector"), buckets(F.col(vector)).alias("buckets")), "buckets")
    bucket = ["group", "table", "bucket"]
    members = placed.select("vec_id", "group", F.posexplode("buckets").alias("table", "bucket"))
    shared = members.groupBy(*bucket).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"), F.count("*").alias("n")).filter("n > 1").drop("n")
    member = members.join(shared, bucket).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    member = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    member = member.select("vec_id", *bucket, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    cells = member.join(placed.select("vec_id", "vector", "buckets"), "vec_id").groupBy(*bucket, "low", "high")
    links = saved(cells.applyInArrow(lambda cell: _compare(cell, min_cosine), "vec_id long, links long, least long"), "links")

    roots = components(links.select("vec_id", "least")).toDF("vec_id", "component_id")
    counted = links.groupBy("vec_id").agg(F.sum("links").alias("n_links")).join(roots, "vec_id", "left")
    out = df.select(F.col(key).alias("__key")).join(counted, F.col("__key") == F.col("vec_id"), "left")
    component = F.coalesce("component_id", "__key")
    return out.select(
        F.col("__key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("__key")).alias("kept")
    )
