"""Warehouse sites against every choice of sites among the places themselves."""

from itertools import combinations

import numpy as np
import pandas as pd

from builders import customer, make_tables, order
from marketlens.operators.sites import closest_sites, warehouse_sites

PLACES = "latitude double, longitude double, orders long"


def _km(a, b):
    """Great-circle distances between all points of ``a`` and of ``b`` (rows of latitude and longitude)."""
    (lat_a, lng_a), (lat_b, lng_b) = np.radians(a).T[..., None], np.radians(b).T[:, None]
    half = np.sin((lat_a - lat_b) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lng_a - lng_b) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(half, 1.0)))


def test_sites_are_as_near_as_the_best_choice_among_the_places(spark):
    draw = np.random.default_rng(3)
    points = np.column_stack([draw.uniform(-30, 0, 16), draw.uniform(175, 195, 16)])  # across the date line
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    orders = draw.integers(1, 100, 16)
    rows = spark.createDataFrame([(float(a), float(b), int(n)) for (a, b), n in zip(points, orders)], PLACES).repartition(3)
    found = closest_sites(rows).toPandas()
    near = _km(points, found[["latitude", "longitude"]].to_numpy())
    between = _km(points, points)
    best = min((between[:, list(chosen)].min(1) * orders).sum() for chosen in combinations(range(16), 5))
    assert (near.min(1) * orders).sum() <= 1.0001 * best
    assert list(found.orders) == sorted(np.bincount(near.argmin(1), weights=orders, minlength=5), reverse=True)
    assert np.isclose((found.avg_distance_km * found.orders).sum(), (near.min(1) * orders).sum())


def test_few_places_are_the_sites_themselves(spark):
    rows = spark.createDataFrame([(-23.5, -46.6, 7), (-3.1, -60.0, 9), (-23.5, -46.7, 1)], PLACES)
    found = closest_sites(rows).toPandas()
    assert list(found.site) == [1, 2, 3] and list(found.orders) == [9, 7, 1] and (found.avg_distance_km < 1e-6).all()
    assert np.allclose(found[["latitude", "longitude"]], [[-3.1, -60.0], [-23.5, -46.6], [-23.5, -46.7]])
    assert closest_sites(rows.limit(0)).count() == 0


def test_only_valid_orders_with_a_known_place_count(spark):
    rows = [order("a"), order("a"), order("b"), order("c", status="canceled"), order("d", status=None), order("e"), order("f")]
    customers = [customer(f"c-{i}") | {"customer_zip_code": z} for i, z in {"a": "1037", "b": "01037", "c": "01037", "d": "01037", "e": "99999", "f": None}.items()]
    places = spark.createDataFrame(pd.DataFrame({"zip_code": ["01037", "99999"], "latitude": [-23.5, None], "longitude": [-46.6, None]}))
    found = warehouse_sites(make_tables(spark, purchase_orders=rows, customers=customers), places).collect()
    assert [(r.site, r.orders) for r in found] == [(1, 2)]
