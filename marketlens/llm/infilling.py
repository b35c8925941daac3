"""Texts rearranged for fill-in-the-middle training: a model sees both ends before the middle.

A text is cut at two drawn ranks of its units (words with the white space before them). An indexable
skip list finds the cuts: each link of its lanes knows how many units and how many characters it
spans, so a descent from the top lane adds up to the character where a rank starts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Links of one lane under a link of the next.
SPAN = 16
#: Characters looked at together, which bounds the memory for one very long text.
SLICE = 1 << 20


def unit_ends(text: str) -> np.ndarray:
    """Where each unit of a text ends, in characters. White space at the end of the text is a unit."""
    found = []
    for start in range(0, len(text), SLICE):
        points = np.frombuffer(text[start : start + SLICE + 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        space = (points == 32) | ((points >= 9) & (points <= 13))
        found.append(np.flatnonzero(~space[:-1] & space[1:]) + start + 1)
    return np.concatenate([*found, [len(text)]]) if text else np.zeros(0, np.int64)


class UnitList:
    """An indexable skip list over the units of a text.

    The lowest lane has a link for each unit; each lane above has one for every ``SPAN`` links.
    Every link carries its width in units and in characters.
    """

    def __init__(self, text: str):
        characters = np.diff(unit_ends(text), prepend=0)
        self._lanes = [(np.ones(len(characters), np.int64), characters)]
        while len(self._lanes[-1][0]) > SPAN:
            starts = np.arange(0, len(self._lanes[-1][0]), SPAN)
            self._lanes.append(tuple(np.add.reduceat(widths, starts) for widths in self._lanes[-1]))
        self._length = len(characters)

    def __len__(self) -> int:
        return self._length

    def characters_before(self, rank: int) -> int:
        """Characters of the first ``rank`` units."""
        link = units = characters = 0
        for lane, (unit_widths, character_widths) in reversed(list(enumerate(self._lanes))):
            while link < len(unit_widths) and units + unit_widths[link] <= rank:
                units += int(unit_widths[link])
                characters += int(character_widths[link])
                link += 1
            if lane:
                link *= SPAN
        return characters


def _cuts(text: Column, one: Column, two: Column) -> Column:
    """Number of units of a text, and the characters before the lower and the upper of two ranks,
    which are drawn numbers modulo the number of units plus one."""

    @F.arrow_udf("n long, low int, high int")
    def cuts(texts: pa.Array, ones: pa.Array, twos: pa.Array) -> pa.Array:
        rows = []
        for text, *drawn in zip(texts, ones.to_pylist(), twos.to_pylist()):
            units = UnitList(text.as_py() or "")
            low, high = sorted(number % (len(units) + 1) for number in drawn)
            rows.append({"n": len(units), "low": units.characters_before(low), "high": units.characters_before(high)})
        return pa.array(rows, pa.struct([("n", pa.int64()), ("low", pa.int32()), ("high", pa.int32())]))

    return cuts(text, one, two)


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, rearranged_percent: int = 50, suffix_first_percent: int = 80
) -> DataFrame:
    """``docs`` with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` added,
    replacing columns of these names.

    Form ``psm`` is prefix, suffix, middle, each after its marker; ``spm`` starts with the suffix;
    ``plain`` is the text as it is. Which form a text takes and where it is cut follow from ``seed``
    and its key alone, so equal keys are cut at equal draws; a null key counts as an empty one. Texts
    that are null, empty or spell out a marker stay plain, a null one as an empty text. The
    widths count characters and are null for ``plain``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cut, low, high = F.col("__cut"), F.col("__cut.low"), F.col("__cut.high")
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = F.when((whole == "") | marked | (drawn[2] % 100 >= rearranged_percent), "plain").when(drawn[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = docs.withColumn("__cut", _cuts(whole, drawn[0], drawn[1])).withColumn("__form", form)

    prefix, middle, suffix = F.substring(whole, F.lit(1), low), F.substring(whole, low + 1, high - low), F.substring(whole, high + 1, F.length(whole))
    output = (
        F.when(F.col("__form") == "plain", whole)
        .when(F.col("__form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    rearranged = F.col("__form") != "plain"
    added = {
        "n_units": cut["n"],
        "form": F.col("__form"),
        "prefix_chars": F.when(rearranged, low.cast("long")),
        "middle_chars": F.when(rearranged, (high - low).cast("long")),
        "output": output,
    }
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added], *[value.alias(name) for name, value in added.items()])


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged, from its output and form alone."""
    part = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]), -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2])).otherwise(F.concat(part[2], part[3], part[1]))
