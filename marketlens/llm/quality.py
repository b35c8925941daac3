"""A document quality classifier with learned subword embeddings.

Words, pairs of words and character runs of a text are hashed into a table of learned vectors. The
mean of a text's vectors goes through a softmax layer (Joulin et al., 2016). Vectors and layer are
trained together by stochastic gradient descent on labelled documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 16
CHARACTER_RUNS = (3, 4)
MIX = np.uint64(0x9E3779B97F4A7C15)


def features(text: str | None) -> np.ndarray:
    """Slots of all words, word pairs and runs of 3 and 4 bytes of a text, repeats included. Runs may
    start or end at white space, which marks the edges of words, but don't cross it. All pairs of one
    word with itself share a slot, so that stuttering texts have something in common."""
    from xxhash import xxh3_64_intdigest

    raw = f" {text or ''} ".encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return np.zeros(0, np.int64)
    data = np.frombuffer(raw, np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    codes, found = np.where(space, 32, data).astype(np.uint64), []
    for size in CHARACTER_RUNS:
        n = max(0, len(codes) - size + 1)
        run, crosses = np.zeros(n, np.uint64), np.zeros(n, bool)
        for i in range(size):
            run = run * np.uint64(257) + codes[i : n + i]
            if 0 < i < size - 1:
                crosses |= space[i : n + i]
        found.append(run[~crosses] + np.uint64(size))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = np.where(hashes[:-1] == hashes[1:], np.uint64(1), hashes[:-1] * np.uint64(31) + hashes[1:])
    found += [hashes, pairs]
    return ((np.concatenate(found) * MIX) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class QualityModel:
    """Learned vectors and softmax layer for two classes, 0 and 1."""

    def __init__(self, size: int = 8, seed: int = 0):
        random = np.random.default_rng(seed)
        self.vectors = random.uniform(-1 / size, 1 / size, (1 << SLOT_BITS, size)).astype(np.float32)
        self.layer = np.zeros((size, 2), np.float32)
        self.bias = np.zeros(2, np.float32)
        self._random = random

    def fit(self, texts: list[str], classes: list[int], steps: int = 20_000, rate: float = 1.0) -> QualityModel:
        """Stochastic gradient descent, one document a step, with a rate that falls to zero. Without
        documents the model stays as it is and can't tell the classes apart."""
        if not texts:
            return self
        rows = []
        for text in texts:
            slots, counts = np.unique(features(text), return_counts=True)
            rows.append((slots.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)))
        order = np.concatenate([self._random.permutation(len(rows)) for _ in range(-(-steps // len(rows)))])
        for step, i in enumerate(order[:steps]):
            now, (slots, shares) = rate * (1 - step / steps), rows[i]
            mean = shares @ self.vectors[slots]
            error = self._softmax(mean @ self.layer + self.bias)
            error[classes[i]] -= 1
            back = self.layer @ error
            self.layer -= now * np.outer(mean, error)
            self.bias -= now * error
            # A slot's gradient has its share of the mean as factor; its root lets rare slots learn too.
            self.vectors[slots] -= (now * np.sqrt(shares))[:, None] * back
        return self

    @staticmethod
    def _softmax(values: np.ndarray) -> np.ndarray:
        powers = np.exp(values - values.max())
        return powers / powers.sum()

    def scorer(self) -> Scorer:
        """The model for scoring only. The mean and the layer are both linear, so each slot's vector
        can go through the layer beforehand."""
        odds = self.vectors.astype(np.float64) @ (self.layer[:, 1] - self.layer[:, 0])
        return Scorer(odds, float(self.bias[1] - self.bias[0]))


class Scorer:
    def __init__(self, odds: np.ndarray, bias: float):
        self._odds, self._bias = odds, bias

    def score(self, text: str | None) -> float:
        """Probability of class 1. A text without words gets what the labels' shares say."""
        slots = features(text)
        log_odds = self._bias + (self._odds[slots].mean() if len(slots) else 0.0)
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, log_odds))))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = 4000
) -> Scorer:
    """Fit the classifier on about ``sample_rows`` of the labelled documents, drawn by key.

    ``label`` is 0 or 1. Rows without label are left out, and so are keys with contradicting labels.
    Without any labelled text, also where no label belongs to a document, all scores are 0.5.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.min(label).alias("class"), F.max(label).alias("other"))
    known = known.filter(F.col("class") == F.col("other")).drop("other")
    total = known.count()
    if not total:
        return QualityModel().scorer()
    drawn = F.pmod(F.xxhash64(F.lit("train"), key), F.lit(1 << 30)) < math.ceil((1 << 30) * min(1.0, sample_rows / total))
    # The sample is bounded by sample_rows, so it may be sent to every task and to the driver.
    rows = docs.select(key, F.col(text).alias("text")).join(F.broadcast(known.filter(drawn)), key).select("text", "class", key).toArrow()
    rows = rows.sort_by([(key, "ascending"), ("text", "ascending")])
    return QualityModel().fit(rows["text"].to_pylist(), rows["class"].to_pylist()).scorer()


def quality_score(text: Column, scorer: Scorer) -> Column:
    """``double`` column, 0 to 1: how likely a whole text is of class 1. Null texts count as empty."""
    from pyspark.sql import SparkSession

    model = SparkSession.getActiveSession().sparkContext.broadcast(scorer)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.value.score(t.as_py()) for t in texts], pa.float64())

    return scores(text)
