"""Repaired addresses of customers and sellers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import single_spaced, trimmed, without_accents
from marketlens.sources.store import written
from marketlens.sources.tables import Tables

PLACE = ("zip_code", "city", "state")


def _repaired(prefix: str) -> list[Column]:
    """The three address columns of a table, each cleaned on its own."""
    zip_code = trimmed(F.col(f"{prefix}_zip_code"))
    place = {name: single_spaced(trimmed(without_accents(F.col(f"{prefix}_{name}")))) for name in ("city", "state")}
    padded = F.when(F.length(zip_code) < 5, F.lpad(zip_code, 5, "0")).otherwise(zip_code)
    return [padded.alias("zip_code"), F.lower(place["city"]).alias("city"), F.upper(place["state"]).alias("state")]


def usual_places(t: Tables) -> DataFrame:
    """``zip_code, usual_city, usual_state``: the most frequent cleaned values over all rows of customers,
    sellers and geolocation, the first in code-point order of several as frequent.

    Equal raw rows are counted before they are cleaned, and cities and states apart from each other.
    """
    rows = [
        t.table(table).select(*[F.col(f"{prefix}_{name}").alias(f"raw_{name}") for name in PLACE])
        for table, prefix in (("customers", "customer"), ("sellers", "seller"), ("geolocation", "geolocation"))
    ]
    raw = reduce(DataFrame.unionByName, rows).groupBy(*[f"raw_{name}" for name in PLACE]).agg(F.count(F.lit(1)).alias("n"))
    places = raw.select(*_repaired("raw"), "n").where("zip_code IS NOT NULL")
    values = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in ("city", "state")]))
    counted = places.select("zip_code", "n", values.alias("v")).where("v.value IS NOT NULL").groupBy("zip_code", "v.kind", "v.value").agg(F.sum("n").alias("n"))
    best = {kind: F.min(F.when(F.col("kind") == kind, F.struct(-F.col("n"), F.col("value").alias("value")))) for kind in ("city", "state")}
    usual = counted.groupBy("zip_code").agg(*[value.alias(kind) for kind, value in best.items()])
    return usual.select("zip_code", F.col("city.value").alias("usual_city"), F.col("state.value").alias("usual_state"))


def clean_addresses(t: Tables) -> dict[str, DataFrame]:
    """``customers`` and ``sellers`` with repaired zip codes, cities and states; other columns stay.

    Zip codes get their leading zeros back. Cities are in lower case and states in upper case, without
    accents. A missing city or state takes the usual one of the zip code, if there is any.
    """
    usual = written(usual_places(t), "usual-places")
    clean = {}
    for table, prefix in (("customers", "customer"), ("sellers", "seller")):
        rows = t.table(table)
        repaired = rows.select("*", *_repaired(prefix)).join(usual, "zip_code", "left")
        new = {"zip_code": F.col("zip_code"), "city": F.coalesce("city", "usual_city"), "state": F.coalesce("state", "usual_state")}
        columns = {f"{prefix}_{name}": value for name, value in new.items()}
        clean[table] = repaired.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in rows.columns])
    return clean
