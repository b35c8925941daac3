"""Vectors compressed to a few bytes: each part of a vector becomes the number of its nearest entry
in a codebook, and the codebooks are fitted to all vectors by exact integer k-means.

Parts are sorted along a Hilbert curve and stored in flat blocks, so that a block's parts lie close
together. A block also stores the box around its parts and their sum. The distances from that box to
all entries leave a shortlist that must hold the nearest entry of every part in it. With a single
entry on the list, the block's sum is all that a round needs; else only the listed entries are
compared with the parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import saved

PARTS = 4
SCALE = 1024
#: Components beyond this, after scaling, count as this; it keeps all sums of squares within 64 bits.
LARGEST = 1 << 26
#: Whole numbers below this are exact in double precision.
EXACT = 1 << 52


def scaled(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of integers, floor(1024 x), in parts: rows, parts, components. Shorter vectors
    are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).clip(-LARGEST, LARGEST)
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows.reshape(len(vectors), PARTS, -1)


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of grid cells, one a row, with coordinates below ``2**bits``
    (Skilling, 2004). Coordinates times bits must not exceed 63."""
    axes = cells.T.astype(np.int64).copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in axes:
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes)
    flip = np.zeros_like(axes[-1])
    for bit in range(1, bits):
        flip ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= flip
    places = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            places = places << 1 | (axis >> bit & 1)
    return places


def _curve(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Hilbert places of parts on a grid over the range of the first entries. Parts beyond it are
    in the cells at its edge."""
    used = min(parts.shape[1], 63)
    bits = min(63 // used, 16)
    low, high = book[:, :used].min(0), book[:, :used].max(0) + 1
    return hilbert_places((((parts[:, :used] - low) << bits) // (high - low)).clip(0, (1 << bits) - 1), bits)


def shortlist(book: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The entries that can be nearest to a point of a box: those whose least distance to the box is
    not above the smallest of all entries' greatest distances."""
    outside = np.maximum(np.maximum(low - book, book - high), 0)
    across = np.maximum(abs(book - low), abs(book - high))
    return np.flatnonzero((outside**2).sum(1) <= (across**2).sum(1).min())


def nearest_entries(points: np.ndarray, book: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the nearest of the listed entries, the first of equally near ones, and its
    squared distance. Exact: where doubles could round, 64-bit integers are multiplied."""
    entries = book[listed]
    peak = int(max(abs(points).max(), abs(entries).max())) + 1
    kind = np.float64 if 4 * points.shape[1] * peak**2 < EXACT else np.int64
    products = points.astype(kind) @ entries.T.astype(kind)
    distances = (entries**2).sum(1) - 2 * products.astype(np.int64)
    best = distances.argmin(1)
    return listed[best], distances[np.arange(len(points)), best] + (points**2).sum(1)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel(), kind))


def _blocks(vectors: DataFrame, books: np.ndarray, width: int, block_rows: int, task_blocks: int) -> DataFrame:
    """All parts of ``vectors`` (columns ``row`` and ``vector``) as written blocks, in curve order."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = scaled(batch.column(1), width)
            for p in range(PARTS):
                columns = [pa.array(np.full(len(parts), p), pa.int32()), pa.array(_curve(parts[:, p], books[p])), batch.column(0), _lists(parts[:, p], pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["position", "place", "row", "part"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, rows = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            parts = batch.column(3).flatten().to_numpy().reshape(len(rows), -1)
            edges = np.union1d(np.arange(0, len(rows), block_rows), np.flatnonzero(np.diff(positions)) + 1)
            for a, b in zip(edges, [*edges[1:], len(rows)]):
                block = parts[a:b]
                lists = [rows[a:b], block.ravel(), block.min(0), block.max(0), block.sum(0, dtype=np.int64)]
                columns = [pa.array([positions[a]], pa.int32())] + [_lists(x[None].astype(np.int64), pa.int64()) for x in lists]
                yield pa.RecordBatch.from_arrays(columns, ["position", "rows", "parts", "low", "high", "total"])

    order = ["position", "place", "row"]  # the row number parts equal parts, so that no group of copies is one task's
    parts = vectors.mapInArrow(split, "position int, place long, row long, part array<int>")
    tasks = max(1, -(-vectors.count() * PARTS // (block_rows * task_blocks)))
    parts = parts.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    lists = ", ".join(f"{name} array<long>" for name in ("rows", "parts", "low", "high", "total"))
    return saved(parts.mapInArrow(gather, f"position int, {lists}"), "blocks")


def _each_block(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple]:
    """Position, rows, parts, sum and shortlist of each block."""
    for batch in batches:
        for i, position in enumerate(batch.column(0).to_pylist()):
            rows, parts, low, high, total = (batch.column(c)[i].values.to_numpy() for c in range(1, 6))
            yield position, rows, parts.reshape(len(rows), -1), total, shortlist(books[position], low, high)


def _sums(books: np.ndarray) -> Callable:
    """The number and the sum of the parts nearest to each entry, once for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for position, rows, parts, total, listed in _each_block(batches, books):
            if len(listed) == 1:
                counts[position, listed[0]] += len(rows)
                sums[position, listed[0]] += total
            else:
                entry, _ = nearest_entries(parts, books[position], listed)
                np.add.at(counts[position], entry, 1)
                np.add.at(sums[position], entry, parts)
        position, entry = np.nonzero(counts)
        columns = [pa.array(position, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[position, entry]), _lists(sums[position, entry], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["position", "entry", "n", "sums"])

    return run


def _codes(books: np.ndarray) -> Callable:
    """Each part's nearest entry, shifted to its place in the code, and squared distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for position, rows, parts, _, listed in _each_block(batches, books):
            entry, error = nearest_entries(parts, books[position], listed)
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(entry << 8 * (PARTS - 1 - position)), pa.array(error)], ["__row", "code", "error"])

    return run


def fit_codebooks(blocks: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """``rounds`` of k-means from ``books``: each entry moves to the mean of the parts nearest to it,
    rounded down; one without parts stays. Only sums for each entry reach the driver."""
    size = books.shape[2]
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sums(books), "position int, entry int, n long, sums array<long>").groupBy("position", "entry")
        found = sums.agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(size)]).collect()
        books = books.copy()
        for position, entry, n, *total in found:
            books[position, entry] = np.array(total, np.int64) // n
    return books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_vectors(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    group: str = "label",
    entries: int = 256,
    rounds: int = 4,
    block_rows: int = 256,
    task_blocks: int = 128,
) -> DataFrame:
    """``df`` with ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` added, replacing
    columns of these names.

    ``code`` has two hex digits for each of the four parts of a vector, ``error`` is the squared
    distance to what they stand for, in units of 1/1024, and ``label_error`` its sum over all
    rows with the same ``group``, null included. Rows whose vector is null or holds null, infinite or
    NaN components are left out. The codebooks start as the vectors with the smallest keys, null keys
    last. Shorter vectors count as ending in zeros, components beyond 65,536 as that number.
    """
    added = ["code", "error", "label_error", "codebooks_sha256"]
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    kept = saved(df.filter(F.col(vector).isNotNull() & finite).withColumn("__row", F.monotonically_increasing_id()), "vectors")
    width = PARTS * max(1, -(-(kept.agg(F.max(F.size(vector))).head()[0] or 0) // PARTS))
    first = kept.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).select(vector).toArrow()[0].combine_chunks()
    books = scaled(first, width).transpose(1, 0, 2) if len(first) else np.zeros((PARTS, 1, width // PARTS), np.int64)

    blocks = _blocks(kept.select(F.col("__row").alias("row"), vector), books, width, block_rows, task_blocks)
    books = fit_codebooks(blocks, books, rounds)
    coded = blocks.mapInArrow(_codes(books), "__row long, code long, error long").groupBy("__row")
    coded = coded.agg(F.lower(F.lpad(F.hex(F.sum("code")), 2 * PARTS, "0")).alias("code"), F.sum("error").alias("error"))

    # Both are written before the last join, so that a group with many rows can be split there.
    others = [c for c in df.columns if c not in added]
    rows = saved(kept.select("__row", *[F.col(f"`{c}`") for c in others], F.col(f"`{group}`").alias("__group")).join(coded, "__row").drop("__row"), "codes")
    sums = saved(rows.groupBy(F.col("__group").alias("__same")).agg(F.sum("error").alias("label_error")), "errors")
    return rows.join(sums, F.col("__group").eqNullSafe(F.col("__same"))).select(*others, *added[:3], F.lit(codebooks_digest(books)).alias(added[3]))
