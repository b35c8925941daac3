"""Text without accents, white space at its ends, or runs of white space."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def without_accents(text: Column) -> Column:
    """Letters decomposed and combining marks dropped: 'São' becomes 'Sao'."""

    @F.arrow_udf("string")
    def decomposed(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, form="NFD")

    return F.regexp_replace(decomposed(text), r"\p{M}+", "")


def trimmed(text: Column) -> Column:
    """Text without white space at its ends; null if nothing is left."""
    return F.nullif(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), F.lit(""))


def single_spaced(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)\s+", " ")
