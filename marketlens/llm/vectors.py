"""Vectors in tables: which of them can be compared, and how they become matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null, empty nor zero and holds finite numbers only. Of vectors
    of several lengths, those of the most frequent one (the longer of two as frequent) remain."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    sound = df.filter(value.isNotNull() & finite & F.exists(value, lambda x: x != 0))
    sizes = sound.groupBy(F.size(value).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    return sound.filter(F.size(value) == (sizes[0]["size"] if sizes else 0))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
