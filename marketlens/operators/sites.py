"""Where warehouses would stand closest to demand: medians of places on the globe.

Orders are first counted per place. Several sets of sites then move towards their orders side by side:
each round is one Spark job that assigns every place to its nearest site in every set and returns
a few sums for each site, from which all sites take their next step.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import expressions as E
from marketlens.operators.delivery import EARTH_RADIUS_KM
from marketlens.sources.store import written
from marketlens.sources.tables import Tables

# Ship this module's code to Python workers, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SITES = "site int, latitude double, longitude double, orders long, avg_distance_km double"
SUMS = ("orders", "distance", "orders_here", "stiffness", "pull_x", "pull_y", "pull_z")


def demand_places(t: Tables, zip_prefixes: DataFrame) -> DataFrame:
    """``latitude, longitude, orders``: valid orders at each different place of a customer's zip code."""
    zip_code = F.col("customer_zip_code")
    customers = t.customers.select("customer_id", F.when(F.length(zip_code) < 5, F.lpad(zip_code, 5, "0")).otherwise(zip_code).alias("zip_code"))
    orders = t.orders("order_status", "customer_id").where(E.is_valid_status())
    by_zip = orders.join(customers, "customer_id").groupBy("zip_code").agg(F.count(F.lit(1)).alias("orders"))
    point = [F.col(c).cast("double").alias(c) for c in ("latitude", "longitude")]
    known = zip_prefixes.select("zip_code", *point).where("abs(latitude) <= 90 AND abs(longitude) <= 180")
    return by_zip.join(known, "zip_code").groupBy("latitude", "longitude").agg(F.sum("orders").alias("orders"))


def _on_sphere(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    lat, lng = np.radians(latitude), np.radians(longitude)
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=-1)


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 2 * np.arcsin(np.minimum(np.linalg.norm(a - b, axis=-1) / 2, 1.0))


def _first_sites(places: np.ndarray, orders: np.ndarray, count: int, sets: int, seed: int) -> np.ndarray:
    """``sets`` times ``count`` different places, each drawn by its orders and its distance to those before it."""
    draw, chosen = np.random.default_rng(seed), []
    for _ in range(sets):
        picked, weight = [], orders.astype(float)
        nearest = np.full(len(places), np.inf)
        for _ in range(count):
            picked.append(places[draw.choice(len(places), p=weight / weight.sum())])
            nearest = np.minimum(nearest, _angles(places, picked[-1]))
            weight = orders * nearest
        chosen.append(picked)
    return np.array(chosen)


def _site_sums(places: DataFrame, sites: np.ndarray) -> np.ndarray:
    """The sums named in ``SUMS`` for each site of each set, over the places nearest to it."""
    sets, count, _ = sites.shape

    def sums(batches):
        for batch in batches:
            at = _on_sphere(batch["latitude"].to_numpy(), batch["longitude"].to_numpy())[:, None]
            orders = np.repeat(batch["orders"].to_numpy().astype(float), sets)
            nearest = np.argmax(np.einsum("pi,ski->psk", at[:, 0], sites), axis=2)
            site = sites[np.arange(sets), nearest]
            angle = _angles(at, site).ravel()
            along = (at - (at * site).sum(2, keepdims=True) * site).reshape(-1, 3)
            length = np.linalg.norm(along, axis=1)
            here = angle < 1e-9
            away = np.where(here | (length == 0), 0.0, orders)
            pull = along * (away / np.where(length > 0, length, 1.0))[:, None]
            values = (orders, orders * angle, orders * here, away / np.where(here, 1.0, angle), *pull.T)
            group = (nearest + np.arange(sets) * count).ravel()
            columns = [np.bincount(group, weights=v, minlength=sets * count) for v in values]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sets * count)), *map(pa.array, columns)], ["site", *SUMS])

    parts = places.mapInArrow(sums, "site long, " + ", ".join(f"{name} double" for name in SUMS))
    found = np.zeros((sets * count, len(SUMS)))
    for row in parts.groupBy("site").agg(*[F.sum(name).alias(name) for name in SUMS]).collect():
        found[row["site"]] = row[1:]
    return found.reshape(sets, count, len(SUMS))


def _moved(sites: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each site one step nearer to the median of its orders (Weiszfeld's step along the sphere; orders at
    the site itself hold it back, as Vardi and Zhang showed)."""
    here, stiffness, pull = sums[..., 2], sums[..., 3], sums[..., 4:]
    force = np.linalg.norm(pull, axis=-1)
    held = np.maximum(0.0, 1 - here / np.where(force > 0, force, 1.0)) * (force > 0)
    step = pull * (held / np.where(stiffness > 0, stiffness, 1.0))[..., None]
    far = np.linalg.norm(step, axis=-1, keepdims=True)
    moved = np.cos(far) * sites + np.sinc(far / np.pi) * step
    return moved / np.linalg.norm(moved, axis=-1, keepdims=True)


def closest_sites(
    places: DataFrame, count: int = 5, sets: int = 32, sample_places: int = 5000, min_gain: float = 2e-4, max_rounds: int = 60, seed: int = 42
) -> DataFrame:
    """``count`` sites with the smallest mean great-circle distance from an order to its nearest site:
    ``site`` (1 has most orders), ``latitude, longitude, orders, avg_distance_km``.

    ``places`` has columns ``latitude, longitude, orders``, each place once. With fewer than ``count`` places,
    each is a site; without any, the result is empty. The search starts from ``sets`` sets of sites, drawn
    from at most ``sample_places`` places (those with more orders are likelier), and ends with the best
    set once a round shortens its mean distance by less than the share ``min_gain``. All rounds see all places.
    """
    spark = places.sparkSession
    places = written(places, "demand-places")
    chance = (F.pmod(F.xxhash64("latitude", "longitude", F.lit(seed)), F.lit(1 << 40)) + 1) / float((1 << 40) + 1)
    sample = places.orderBy(-F.log(chance) / F.col("orders"), "latitude", "longitude").limit(sample_places).toPandas()
    if sample.empty:
        return spark.createDataFrame([], SITES)
    points = _on_sphere(sample["latitude"].to_numpy(), sample["longitude"].to_numpy())
    sites = _first_sites(points, sample["orders"].to_numpy(), min(count, len(sample)), sets, seed)
    least, best = np.inf, None
    for _ in range(max_rounds):
        sums = _site_sums(places, sites)
        total = sums[..., 1].sum(1)
        at, before = int(total.argmin()), least
        if total[at] < least:
            least, best = total[at], (sites[at], sums[at])
        if least >= before * (1 - min_gain):
            break
        sites = _moved(sites, sums)
    found, sums = best
    latitude, longitude = np.degrees(np.arcsin(np.clip(found[:, 2], -1, 1))), np.degrees(np.arctan2(found[:, 1], found[:, 0]))
    rows = [
        (number, float(latitude[i]), float(longitude[i]), int(round(sums[i, 0])), float(EARTH_RADIUS_KM * sums[i, 1] / sums[i, 0]) if sums[i, 0] else None)
        for number, i in enumerate(np.argsort(-sums[:, 0], kind="stable"), 1)
    ]
    return spark.createDataFrame(rows, SITES)


def warehouse_sites(t: Tables, zip_prefixes: DataFrame, count: int = 5) -> DataFrame:
    """Sites for ``count`` warehouses, as near as possible to the customers of all valid orders. Orders
    whose zip code has no place in ``zip_prefixes`` are left out."""
    return closest_sites(demand_places(t, zip_prefixes), count)
