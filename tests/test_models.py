"""Forecast and anomaly models on planted signals built in the test."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from marketlens.operators import anomaly, forecast
from marketlens.operators.forecast import count_forecast


def _series(days=500, seed=7, level=6.0, growth=0.004):
    rng = np.random.default_rng(seed)
    start = dt.date(2017, 1, 1)
    dates = [start + dt.timedelta(days=i) for i in range(days)]
    weekly = np.array([1.0, 1.1, 1.05, 1.0, 0.95, 0.7, 0.75])
    mean = np.array([level * (1 + growth * i) * weekly[d.weekday()] for i, d in enumerate(dates)])
    return dates, rng.poisson(mean).astype(float)


def test_all_zero_series_forecasts_zero(spark):
    start = dt.date(2017, 1, 1)
    rows = [(start + dt.timedelta(days=i), "quiet", 0, 0.0) for i in range(200)]
    dense = spark.createDataFrame(rows, "order_date date, category string, daily_orders long, daily_revenue double")
    future = forecast.demand_forecast(dense).where("is_forecast").collect()
    assert len(future) == 90
    assert all(r.forecast == 0 and r.lower_bound == 0 and r.upper_bound == 0 and r.actual_orders is None for r in future)


def _daily_with_spikes(spark, days=400, spikes=(50, 150, 250, 350), category=None):
    rng = np.random.default_rng(3)
    start = dt.date(2017, 1, 1)
    y = rng.poisson(40, days)
    for s in spikes:
        y[s] = 200
    rows = [(start + dt.timedelta(days=i), int(v), float(v) * 10) for i, v in enumerate(y)]
    pdf = pd.DataFrame(rows, columns=["order_date", "daily_orders", "daily_revenue"])
    if category is not None:
        pdf.insert(0, "category", category)
    return pdf


def test_isolation_forest_flags_planted_spikes(spark):
    daily = spark.createDataFrame(_daily_with_spikes(spark))
    flags = anomaly.anomaly_flags(daily).collect()
    flagged = {r.order_date for r in flags if r.is_anomaly}
    start = dt.date(2017, 1, 1)
    assert {start + dt.timedelta(days=s) for s in (50, 150, 250, 350)} <= flagged
    assert abs(len(flagged) / len(flags) - 0.05) < 0.01
    scores = [r.anomaly_score for r in flags]
    assert min(scores) == 0.0 and max(scores) == 100.0


def test_flags_do_not_depend_on_partitioning(spark):
    daily = spark.createDataFrame(_daily_with_spikes(spark))
    a = {(r.order_date, r.is_anomaly, r.anomaly_score) for r in anomaly.anomaly_flags(daily).collect()}
    b = {(r.order_date, r.is_anomaly, r.anomaly_score) for r in anomaly.anomaly_flags(daily.repartition(5)).collect()}
    assert a == b


def test_trees_of_one_series_grow_in_several_tasks_with_the_same_flags(spark):
    daily = spark.createDataFrame(_daily_with_spikes(spark))
    features = anomaly.anomaly_features(daily)
    tasks = features.select(F.explode(F.sequence(F.lit(0), F.lit(7))).alias("_group"))
    assert anomaly.by_series(tasks, ["_group"]).select(F.spark_partition_id()).distinct().count() > 1
    flags = lambda rows: {(r.order_date, r.is_anomaly, r.anomaly_score) for r in rows.collect()}
    found = flags(anomaly.isolation_forest(features, trees=60, sample_size=64))
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert flags(anomaly.isolation_forest(features, trees=60, sample_size=64)) == found
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    assert not anomaly.isolation_forest(features.limit(0)).count()


def test_per_series_flags_stay_within_their_series(spark):
    spiky = _daily_with_spikes(spark, category="spiky")
    calm = _daily_with_spikes(spark, spikes=(), category="calm")
    daily = spark.createDataFrame(pd.concat([spiky, calm]))
    flags = anomaly.anomaly_flags_by_series(daily, ["category"]).where(F.col("daily_orders") >= 200).collect()
    assert {r.category for r in flags if r.is_anomaly} == {"spiky"}
    per = anomaly.anomaly_flags_by_series(daily, ["category"]).groupBy("category").agg(
        F.avg(F.col("is_anomaly").cast("double")).alias("share")
    ).collect()
    assert all(abs(r.share - 0.05) < 0.01 for r in per)


def test_forecast_has_no_step_between_volumes():
    means = np.array([49.9, 50.1, 499.0, 501.0])
    point, lower, upper = count_forecast(means, means * 0.8, 0.8)
    assert abs(point[1] / point[0] - 1) <= 0.03 and abs(point[3] / point[2] - 1) <= 0.01
    assert (lower <= point).all() and (point <= upper).all()


def _plain_count_forecast(mean, sd, width):
    """Median and shortest interval from the probabilities of all counts, one by one."""
    variance = max(sd * sd, mean * (1 + 1e-4))
    r, k = mean * mean / (variance - mean), np.arange(int(mean + 40 * variance**0.5 + 200), dtype=float)
    steps = np.log((k[1:] - 1 + r) / k[1:] * mean / (r + mean))
    chances = np.exp(r * np.log(r / (r + mean)) + np.concatenate([[0.0], np.cumsum(steps)]))
    likeliest = np.argsort(-chances, kind="stable")
    held = likeliest[: np.searchsorted(np.cumsum(chances[likeliest]), width) + 1]
    return np.searchsorted(np.cumsum(chances), 0.5), held.min(), held.max()


def test_count_forecasts_equal_a_plain_version_and_scale():
    draw = np.random.default_rng(1)
    means = np.concatenate([draw.uniform(0.001, 3, 100), draw.uniform(3, 2000, 100)])
    spreads = np.sqrt(means * draw.choice([0.5, 1, 1.3, 3, 20], len(means)))
    found = np.stack(count_forecast(means, spreads, 0.8), 1)
    assert [tuple(row) for row in found] == [_plain_count_forecast(m, s, 0.8) for m, s in zip(means, spreads)]
    # At this volume counts are as good as normal.
    (point,), (low,), (high,) = count_forecast(np.array([1e10]), np.array([1.5e5]), 0.8)
    assert abs(point - 1e10) < 2 and abs(high - low - 2 * 1.28155 * 1.5e5) < 10
