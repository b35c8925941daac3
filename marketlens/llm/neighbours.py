"""Nearest neighbours with a forest of random-projection trees.

A tree's node sends a vector left or right by its projection on a random direction, cut at the
median, so near vectors mostly share a leaf. The trees are fitted on a bounded sample and small
enough to send to every task; all vectors are then put into their leaves. A query walks all trees
through one priority queue, nearest regions first, until its leaves hold enough rows. How many that
is follows from the recall asked for: it is measured on the sample, so clustered vectors are searched
narrowly and vectors without structure widely. What a query finds is ranked by exact distance.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.vectors import comparable, matrix


class Forest:
    """``trees`` complete binary trees of ``depth`` levels over the rows of ``sample``. A node takes the
    one of ``choices`` random directions along which its rows are spread most."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, choices: int = 16, seed: int = 0):
        random = np.random.default_rng(seed)
        self.depth, self.nodes = depth, (1 << depth) - 1
        self.directions = np.zeros((trees, self.nodes, sample.shape[1]), np.float32)
        self.cuts = np.zeros((trees, self.nodes))
        self.shares = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            at = np.zeros(len(sample), np.int64)
            for node in range(self.nodes):
                here = np.flatnonzero(at == node)
                drawn = random.standard_normal((choices, sample.shape[1]))
                drawn = (drawn / np.linalg.norm(drawn, axis=1, keepdims=True)).astype(np.float32)
                spread = (sample[here] @ drawn.T).var(0) if len(here) else np.zeros(choices)
                self.directions[tree, node] = drawn[spread.argmax()]
                along = sample[here] @ self.directions[tree, node].astype(np.float64)
                self.cuts[tree, node] = np.median(along) if len(here) else 0.0
                at[here] = 2 * node + 1 + (along > self.cuts[tree, node])
            self.shares[tree] = np.bincount(at - self.nodes, minlength=1 << depth) / max(1, len(sample))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree."""
        out = np.zeros((len(vectors), len(self.cuts)), np.int64)
        rows = np.arange(len(vectors))
        for tree in range(len(self.cuts)):
            right = np.einsum("vd,nd->vn", vectors, self.directions[tree].astype(np.float64)) > self.cuts[tree]
            for _ in range(self.depth):
                out[:, tree] = 2 * out[:, tree] + 1 + right[rows, out[:, tree]]
        return out - self.nodes

    def search(self, vector: np.ndarray, share: float) -> list[tuple[int, int]]:
        """(tree, leaf) of the leaves to look in, until they hold ``share`` times the rows. Regions come in
        the order of their squared distance, as far as the borders crossed tell it."""
        margins = np.einsum("tnd,d->tn", self.directions.astype(np.float64), vector) - self.cuts
        queue, found, held = [(0.0, tree, 0) for tree in range(len(self.cuts))], [], 0.0
        while queue and held < share:
            far, tree, node = heapq.heappop(queue)
            if node >= self.nodes:
                found.append((tree, node - self.nodes))
                held += self.shares[tree, node - self.nodes]
                continue
            margin = float(margins[tree, node])
            heapq.heappush(queue, (far, tree, 2 * node + 1 + (margin > 0)))
            heapq.heappush(queue, (far + margin * margin, tree, 2 * node + 1 + (margin <= 0)))
        return found

    def share_for(self, recall: float, sample: np.ndarray, count: int, queries: int = 100) -> float:
        """The share to search so that leaves hold ``recall`` of the ``count`` nearest rows, measured with some
        rows of ``sample`` as queries. Among more rows the nearest are nearer, so recall is higher there."""
        leaves, trees, needed = self.leaves(sample), np.arange(len(self.cuts)), []
        for at in np.random.default_rng(1).permutation(len(sample))[:queries]:
            distance = ((sample - sample[at]) ** 2).sum(1)
            distance[at] = np.inf
            near = np.argsort(distance)[: min(count, len(sample) - 1)]
            tree, leaf = np.array(self.search(sample[at], math.inf)).T
            held = np.zeros(self.shares.shape)
            held[tree, leaf] = np.cumsum(self.shares[tree, leaf])
            needed.append(held[trees, leaves[near]].min(1))
        found = np.concatenate(needed)
        return float(np.quantile(found, recall)) if len(found) else 0.0


def _nearest(queries: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """The ``count`` rows nearest to each query, by exact Euclidean distance."""
    ids, places, scores = [], [], []
    vectors, vec_ids = matrix(rows["vector"]), rows["vec_id"].to_numpy()
    squares = (vectors**2).sum(1)
    for at, (query_id, query) in enumerate(zip(queries["query_id"].to_pylist(), matrix(queries["vector"]))):
        others = np.flatnonzero(vec_ids != query_id)
        rough = squares[others] - 2 * (vectors[others] @ query)
        if len(others) > count:  # rounding moves the rough squares by far less than the margin
            limit = np.partition(rough, count - 1)[count - 1]
            others = others[rough <= limit + 1e-9 * (1 + abs(limit) + 2 * float(query @ query))]
        exact = np.sqrt(((vectors[others] - query) ** 2).sum(1))
        best = np.lexsort((vec_ids[others], exact))[:count]
        ids.append(np.full(len(best), at))
        places.append(others[best])
        scores.append(exact[best])
    if not ids:
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    return pa.table({"query_id": queries["query_id"].to_numpy()[np.concatenate(ids)], "vec_id": vec_ids[np.concatenate(places)], "score": np.concatenate(scores)})


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    count: int = 10,
    trees: int = 4,
    leaf_rows: int = 512,
    recall: float = 0.95,
    least_rows: int = 1000,
    sample_rows: int = 20_000,
    block_rows: int = 4096,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` its ``count`` nearest found in
    ``rows``, itself excepted, by Euclidean distance, ties to the smaller key.

    ``recall`` is the share of the true nearest to find; a query looks in as many leaves as that takes on
    the sample, and in leaves with ``least_rows`` rows or more. ``sample_rows`` bounds the sample that the
    trees are fitted on, and so their depth. A leaf with
    more than ``block_rows`` rows or queries is split over several tasks. Rows with a null key and
    vectors that can't be compared (see ``comparable``) take no part. Repeated rows count once.
    """
    spark = rows.sparkSession
    sound = comparable(rows.filter(F.col(key).isNotNull()), vector).select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    asked = comparable(queries.filter(F.col(key).isNotNull()), vector)
    asked = asked.select(F.col(key).cast("long").alias("query_id"), F.col(vector).alias("vector")).dropDuplicates(["query_id"])
    total = sound.count()
    empty = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], empty)
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < math.ceil((1 << 20) * min(1.0, sample_rows / total))
    sample = matrix(sound.filter(drawn).orderBy("vec_id").select("vector").toArrow()["vector"])
    depth = max(1, min(max(8, math.ceil(math.log2(total / leaf_rows))), int(math.log2(max(2, len(sample) / 4)))))
    fitted = Forest(sample, trees, depth)
    share = max(fitted.share_for(recall, sample, count), max(least_rows, 4 * count * trees) / total)
    forest = spark.sparkContext.broadcast(fitted)

    @F.arrow_udf("array<int>")
    def leaves(vectors: pa.Array) -> pa.Array:
        found = forest.value.leaves(matrix(vectors))
        places = found + np.arange(found.shape[1]) * (forest.value.nodes + 1)
        return pa.array(places.astype(np.int32).tolist(), pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def searched(vectors: pa.Array) -> pa.Array:
        size = forest.value.nodes + 1
        return pa.array([[tree * size + leaf for tree, leaf in forest.value.search(v, share)] for v in matrix(vectors)], pa.list_(pa.int32()))

    placed = sound.withColumn("leaf", F.explode(leaves("vector")))
    looked = asked.withColumn("leaf", F.explode(searched("vector")))
    blocks = lambda df, name: df.groupBy("leaf").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))
    # One row for each leaf of the forest, whose size is bounded by the sample.
    grid = F.broadcast(blocks(placed, "row_blocks").join(blocks(looked, "query_blocks"), "leaf"))
    part = lambda id_, n: F.pmod(F.xxhash64(id_), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    cells = ["leaf", "row_block", "query_block"]
    left = looked.join(grid, "leaf").withColumn("query_block", part("query_id", "query_blocks")).withColumn("row_block", every("row_blocks"))
    right = placed.join(grid, "leaf").withColumn("row_block", part("vec_id", "row_blocks")).withColumn("query_block", every("query_blocks"))
    near = (
        left.select(*cells, "query_id", "vector")
        .groupBy(*cells)
        .cogroup(right.select(*cells, "vec_id", "vector").groupBy(*cells))
        .applyInArrow(lambda q, r: _nearest(q, r, count), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
