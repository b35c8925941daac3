"""Passages repeated anywhere in a corpus, found by seed and extend and cut out of the texts.

A window is a run of ``window`` words. Removed is every word in a window whose words also start
somewhere else, in another document or the same.

* Seed: of the short word runs (``seed`` words) in a window, the one with the lowest hash is the
  window's anchor (winnowing). Equal windows have equal anchors at the same place, so all that
  repeats is found where anchors with equal hashes meet.
* Extend: an anchor's reach is the text around it that its windows cover, on both sides. Places of
  one anchor are grouped by reach. Where a whole reach occurs twice, all its windows repeat. Where
  an anchor has several reaches, a repeat may end inside them; one place of each is compared with
  the others window by window.
* The windows found, joined where they overlap, are the maximal repeats.

Places are grouped, never paired, so a passage in a third of all documents costs one row for each
place. Ranges refer to texts by hash and length; equal texts repeat in equal places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.tables import saved

BASE = 0x9E3779B97F4A7C15
PLACE_BITS = 28

PLACES = T.ArrayType(
    T.StructType([T.StructField("first", T.IntegerType()), T.StructField("windows", T.IntegerType()), T.StructField("anchor", T.LongType()), T.StructField("reach", T.LongType())])
)
WINDOWS = T.ArrayType(
    T.StructType([T.StructField("first", T.IntegerType()), T.StructField("anchor", T.LongType()), T.StructField("words", T.LongType()), T.StructField("known", T.BooleanType())])
)
CUT = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])


class _Powers:
    """Powers of ``BASE`` and of its inverse modulo 2**64, as far as the longest text so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, 1 << 15)
            factors = np.full((2, n), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
            factors[:, 0] = 1
            self.up, self.down = np.cumprod(factors, axis=1, dtype=np.uint64)


_POWERS = _Powers()


class _WordRuns:
    """Hashes of runs of words of one text, from any word to any other, in constant time each."""

    def __init__(self, text: str):
        from xxhash import xxh3_64_intdigest

        words = text.encode("utf-8", "surrogatepass").split()
        self.n = len(words)
        _POWERS.reach(self.n + 1)
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, self.n)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _POWERS.up[: self.n], dtype=np.uint64)])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self._sums[end] - self._sums[start]) * _POWERS.down[start]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])


def _places(text: str | None, window: int, seed: int) -> dict[str, np.ndarray] | None:
    """The anchors of a text, each with the first of its windows and how many it has."""
    if not text or len(text) < 2 * window - 1:
        return None
    runs = _WordRuns(text)
    if runs.n < window:
        return None
    at = np.arange(runs.n - seed + 1)
    seeds = runs.hashes(at, at + seed)
    ranked = (seeds >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | at.astype(np.uint64)
    anchor_at = (_lowest(ranked, window - seed + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchor_at)) + 1])
    windows = np.diff(np.concatenate([first, [len(anchor_at)]]))
    return {"first": first, "windows": windows, "anchor": seeds[anchor_at[first]], "reach": runs.hashes(first, first + windows + window - 1)}


def _structs(parts: list[dict[str, np.ndarray] | None], kind: T.ArrayType) -> pa.Array:
    """One list of structs for each text."""
    fields = kind.elementType.fields
    ends = np.cumsum([0, *(0 if p is None else len(p["first"]) for p in parts)])
    columns = []
    for field in fields:
        values = np.concatenate([np.zeros(0, np.int64), *(p[field.name] for p in parts if p is not None)])
        if field.dataType == T.LongType():
            values = values.astype(np.uint64).view(np.int64) if values.dtype != np.int64 else values
        columns.append(pa.array(values, {T.IntegerType(): pa.int32(), T.LongType(): pa.int64(), T.BooleanType(): pa.bool_()}[field.dataType]))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names=[f.name for f in fields]))


def _cut(text: str | None, ranges: list[dict] | None, window: int) -> dict:
    """The text without the words of the windows in ``ranges``. White space before a removed
    stretch stays, that after it goes."""
    if text is None:
        return {"text": None, "n_words": 0, "n_removed": 0}
    if not ranges:
        return {"text": text, "n_words": len(text.encode("utf-8", "surrogatepass").split()), "n_removed": 0}
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    change = np.zeros(len(starts) + 1, np.int64)
    first, windows = (np.array([r[name] for r in ranges]) for name in ("first", "windows"))
    np.add.at(change, first, 1)
    np.add.at(change, first + windows + window - 1, -1)
    removed = np.cumsum(change[:-1]) > 0
    ends = np.concatenate([starts[1:], [len(data)]])
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, starts[removed], 1)
    np.add.at(edges, ends[removed], -1)
    keep = np.cumsum(edges[:-1]) == 0
    return {"text": data[keep].tobytes().decode("utf-8", "surrogatepass"), "n_words": len(starts), "n_removed": int(removed.sum())}


def _anchors(text: Column, window: int, seed: int) -> Column:
    @F.arrow_udf(PLACES)
    def places(texts: pa.Array) -> pa.Array:
        return _structs([_places(text.as_py(), window, seed) for text in texts], PLACES)

    return places(text)


def _open_windows(text: Column, reaches: Column, window: int) -> Column:
    """Hashes of all windows of some reaches of a text."""

    @F.arrow_udf(WINDOWS)
    def windows_of(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, lists):
            found = found.as_py()
            counts = np.array([r["windows"] for r in found])
            first = np.repeat([r["first"] for r in found], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            of = {name: np.repeat([r[name] for r in found], counts) for name in ("anchor", "known")}
            out.append({"first": first, "words": _WordRuns(text.as_py()).hashes(first, first + window), **of})
        return _structs(out, WINDOWS)

    return windows_of(text, reaches)


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = 35, seed: int = 8) -> DataFrame:
    """``docs`` with repeated passages cut out of column ``text``, and ``n_words`` and ``n_removed``
    (words before, and removed) added, replacing columns of these names.

    Every place of a repeated passage is removed, the first included. Words are what ASCII white
    space parts, compared as they are. Texts of fewer than ``window`` words stay; a null text stays
    null and has no words. Other columns and the number of rows are unchanged.
    """
    if not 0 < seed <= window:
        raise ValueError("seed must have between one word and a window's words")
    of_text = [F.xxhash64(text).alias("__hash"), F.octet_length(text).alias("__size")]
    id_ = ["__hash", "__size"]
    places = saved(docs.select(*of_text, F.explode(_anchors(F.col(text), window, seed)).alias("p")).select(*id_, "p.*"), "anchors")

    # What the joins below look up is written first. Spark then knows its size, and can deal out the
    # places of one very common passage, or the copies of one text, to many tasks.
    often = saved(places.groupBy("anchor").count().filter("count > 1").select("anchor"), "repeated-anchors")
    places = saved(places.join(often, "anchor").select(places.columns), "shared-anchors")
    reaches = saved(places.groupBy("anchor", "reach").agg(F.count("*").alias("n"), F.min(F.struct(*id_, "first", "windows")).alias("one")), "reaches")
    whole = places.join(reaches.filter("n > 1").select("anchor", "reach"), ["anchor", "reach"]).select(*id_, "first", "windows")

    several = saved(reaches.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("anchor"), "open-anchors")
    open_ = reaches.join(several, "anchor").select("one.*", "anchor", (F.col("n") > 1).alias("known"))
    open_ = saved(open_.groupBy(*id_).agg(F.collect_list(F.struct("first", "windows", "anchor", "known")).alias("__reaches")), "open-reaches")
    texts = docs.select(F.col(text).alias("__text"), *of_text)
    windows = texts.join(open_, id_).select(*id_, F.explode(_open_windows(F.col("__text"), F.col("__reaches"), window)).alias("w"))
    windows = saved(windows.select(*id_, "w.*"), "windows")
    twice = windows.groupBy("anchor", "words").agg(F.sum(F.when(F.col("known"), 2).otherwise(1)).alias("n"))
    twice = saved(twice.filter("n > 1").select("anchor", "words"), "repeated-windows")
    single = windows.filter(~F.col("known")).join(twice, ["anchor", "words"]).select(*id_, "first", F.lit(1).alias("windows"))

    ranges = saved(whole.union(single).groupBy(*id_).agg(F.collect_set(F.struct("first", "windows")).alias("__ranges")), "ranges")

    @F.arrow_udf(CUT)
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = [_cut(text.as_py(), found.as_py(), window) for text, found in zip(texts, lists)]
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    joined = docs.withColumns({"__hash": of_text[0], "__size": of_text[1]}).join(ranges, id_, "left")
    joined = joined.withColumn("__cut", cut(F.col(text), F.col("__ranges")))
    new = {text: F.col("__cut.text"), "n_words": F.col("__cut.n_words"), "n_removed": F.col("__cut.n_removed")}
    columns = [new.pop(c).alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*columns, *(v.alias(c) for c, v in new.items()))
