"""A language classifier that reads bytes: a small convolutional network trained on labelled texts.

Filters of several widths slide over a window of bytes; each keeps its strongest response in the
window, and a softmax layer turns these into languages. As a byte has 256 values, a filter is a table
with one weight for each byte at each of its places, and its response is a sum of looked-up weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 256
#: Even, as weights are looked up for two bytes at a time.
WIDTHS = (2, 4)
FILTERS = 16
#: Windows put through the network together.
BATCH = 64
SPACE = 32
UNKNOWN = "und"


class ByteNetwork:
    """Filters and softmax layer for a number of classes."""

    def __init__(self, classes: int, seed: int = 0):
        self._random = np.random.default_rng(seed)
        draw = lambda *shape: self._random.normal(0, 0.1, shape).astype(np.float32)
        self.filters = [draw(width, 256, FILTERS) for width in WIDTHS]
        self.layer = draw(len(WIDTHS) * FILTERS, classes)
        self.bias = np.zeros(classes, np.float32)

    def pairs(self) -> list[list[np.ndarray]]:
        """For each width, the filters' weights for every two bytes at places 0 and 1, 2 and 3, ..."""
        return [[(table[i][:, None] + table[i + 1]).reshape(1 << 16, -1) for i in range(0, len(table), 2)] for table in self.filters]

    @staticmethod
    def _responses(pairs: list[list[np.ndarray]], windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width: windows, places, filters."""
        seen = windows[:, :-1].astype(np.int64) << 8 | windows[:, 1:]
        for tables in pairs:
            places = seen.shape[1] - 2 * len(tables) + 2
            found = tables[0].take(seen[:, :places], 0)
            for i, table in enumerate(tables[1:], 1):
                found += table.take(seen[:, 2 * i : 2 * i + places], 0)
            yield found

    def logits(self, pairs: list[list[np.ndarray]], windows: np.ndarray) -> np.ndarray:
        """One row for each window of bytes, one column for each class. ``pairs`` are :meth:`pairs`."""
        strongest = [found.max(1) for found in self._responses(pairs, windows)]
        return np.maximum(np.concatenate(strongest, 1), 0) @ self.layer + self.bias

    def fit(self, texts: list[str], classes: list[int], steps: int = 400, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
        """Stochastic gradient descent on random batches of windows, with steps scaled by past
        gradients (Adam) and a rate that falls to zero."""
        of, found = zip(*_windows(pa.array(texts)))
        windows, classes = np.concatenate(found), np.array(classes)[np.concatenate(of)]
        weights = [*self.filters, self.layer, self.bias]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(steps):
            picked = self._random.integers(0, len(windows), batch)
            gradients = self._gradients(windows[picked], classes[picked])
            now = rate * (1 - step / steps)
            for weight, gradient, mean, square in zip(weights, gradients, means, squares):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                weight -= now * (mean / (1 - 0.9 ** (step + 1))) / (np.sqrt(square / (1 - 0.999 ** (step + 1))) + 1e-8)
        return self

    def _gradients(self, windows: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        n, rows = len(windows), np.arange(len(windows))[:, None]
        places = [found.argmax(1) for found in self._responses(self.pairs(), windows)]
        strongest = [sum(table[i][windows[rows, at + i], np.arange(FILTERS)] for i in range(len(table))) for table, at in zip(self.filters, places)]
        pooled = np.maximum(np.concatenate(strongest, 1), 0)
        error = softmax(pooled @ self.layer + self.bias)
        error[np.arange(n), classes] -= 1
        error /= n
        back = (error @ self.layer.T) * (pooled > 0)
        found = []
        for k, (table, at) in enumerate(zip(self.filters, places)):
            gradient = np.zeros_like(table)
            for i in range(len(table)):
                np.add.at(gradient[i], (windows[rows, at + i], np.arange(FILTERS)[None]), back[:, k * FILTERS : (k + 1) * FILTERS])
            found.append(gradient)
        return [*found, pooled.T @ error, error.sum(0)]


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def _windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of windows over whole texts, each with the number of its text. Every run of bytes that
    a filter can see lies in a window; what a window has beyond its text is white space."""
    column = texts.cast(pa.large_binary())
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b" ", np.uint8) if edges[-1] else np.array([SPACE], np.uint8)
    starts, ends, shared = edges[:-1], edges[1:], max(WIDTHS) - 1
    counts = np.maximum(1, -(-(ends - starts - shared) // (WINDOW - shared)))
    of = np.repeat(np.arange(len(texts)), counts)
    first = starts[of] + (np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)) * (WINDOW - shared)
    for i in range(0, len(of), BATCH):
        text, at = of[i : i + BATCH], first[i : i + BATCH, None] + np.arange(WINDOW)
        yield text, np.where(at < ends[text, None], data[np.minimum(at, len(data) - 1)], SPACE)


def text_logits(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    """One row for each text: the mean of its windows' logits."""
    sums, counts, pairs = np.zeros((len(texts), len(network.bias))), np.zeros((len(texts), 1)), network.pairs()
    for of, windows in _windows(texts):
        np.add.at(sums, of, network.logits(pairs, windows))
        np.add.at(counts, of, 1)
    return sums / counts


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteNetwork | None


def _has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train_language_model(
    docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", rows_per_language: int = 1500, stretches: int = 2
) -> LanguageModel:
    """Fit the classifier on about ``rows_per_language`` texts of each language, drawn by key, and on
    ``stretches`` windows of each text, drawn from all of it. Rows without language or letters are
    left out."""
    known = docs.filter(F.col(language).isNotNull() & _has_letters(F.col(text))).select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))
    # One row for each language.
    counts = known.groupBy("language").count()
    languages = sorted(row["language"] for row in counts.collect())
    if not languages:
        return LanguageModel([], None)
    share = F.least(F.lit(1.0), rows_per_language / F.col("count"))
    draw = lambda name, below: F.pmod(F.xxhash64(F.lit(name), "key", *(["stretch"] if name == "place" else [])), below)
    drawn = known.join(F.broadcast(counts), "language").filter(draw("row", F.lit(1 << 30)) < share * (1 << 30))
    drawn = drawn.withColumn("stretch", F.explode(F.sequence(F.lit(1), F.lit(stretches))))
    start = draw("place", F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1).cast("int") + 1
    # Bounded by the number of languages, rows and stretches, so it may go to the driver.
    sample = drawn.select("language", F.substring("text", start, F.lit(WINDOW)).alias("text")).toArrow()
    sample = sample.sort_by([("language", "ascending"), ("text", "ascending")])
    classes = [languages.index(name) for name in sample["language"].to_pylist()]
    return LanguageModel(languages, ByteNetwork(len(languages)).fit(sample["text"].to_pylist(), classes))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """``struct<language string, score double>``: the likeliest language of a whole text and how likely
    it is, 0 to 1. Texts that are null or have no letters get ``und`` and 0, as do all without a
    language to choose from."""
    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if model.network is None:
        return unknown
    sent = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("language string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        chances = softmax(text_logits(sent.value.network, texts.fill_null("")))
        names = pa.array(sent.value.languages).take(pa.array(chances.argmax(1)))
        return pa.StructArray.from_arrays([names, pa.array(chances.max(1))], names=["language", "score"])

    return F.when(_has_letters(text), predicted(text)).otherwise(unknown)
