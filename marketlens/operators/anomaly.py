"""Anomalous-day detection on daily demand series.

Features (calendar, trailing windows, lags, deviation from the weekly mean and
z-scores) are Spark window expressions over each series in date order. The model
is an isolation forest (Liu, Ting and Zhou, *Isolation Forest*, 2008) fitted and
scored per series inside ``applyInPandas``: a series holds one row per calendar
day, so each group is bounded by its calendar, and many series fit in parallel.
With ``keys=[]`` the whole marketplace is one series.
"""

from __future__ import annotations

import sys

import zlib
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import expressions as E
from marketlens.functions.lookups import KNOWN_EVENTS, to_date, with_lookup
from marketlens.operators.timeseries import DATE, by_series, fill_daily_gaps

# The per-series kernels below run in Python workers; ship this module's code with
# them so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_FEATURES = (
    "daily_orders", "rolling_7d_avg", "rolling_30d_avg", "rolling_7d_std", "deviation_from_7d",
    "lag_1d", "lag_7d", "is_weekend", "month", "week_of_year",
)

def _series_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def calendar_features(df: DataFrame) -> DataFrame:
    d = F.col(DATE)
    return df.withColumns(
        {
            "day_of_week": F.weekday(d),
            "is_weekend": F.when(F.weekday(d) >= 5, 1).otherwise(0),
            "month": F.month(d),
            "day_of_month": F.dayofmonth(d),
            "week_of_year": F.weekofyear(d),
        }
    )


def rolling_features(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Trailing 7- and 30-row means and 7-row sample deviation, including the day itself."""
    base = _series_window(keys).orderBy(DATE)
    w7 = base.rowsBetween(-6, 0)
    w30 = base.rowsBetween(-29, 0)
    orders = F.col("daily_orders")
    return df.withColumns(
        {
            "_sum7": F.sum(orders).over(w7),
            "_n7": F.count(orders).over(w7),
            "_sum30": F.sum(orders).over(w30),
            "_n30": F.count(orders).over(w30),
            "rolling_7d_std": F.coalesce(F.stddev_samp(orders.cast("double")).over(w7), F.lit(0.0)),
        }
    ).withColumns(
        {
            "rolling_7d_avg": F.col("_sum7") / F.col("_n7"),
            "rolling_30d_avg": F.col("_sum30") / F.col("_n30"),
        }
    )


def lag_features(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    w = _series_window(keys).orderBy(DATE)
    orders = F.col("daily_orders")
    return df.withColumns({"lag_1d": F.lag(orders, 1, 0).over(w), "lag_7d": F.lag(orders, 7, 0).over(w)})


def deviation_features(df: DataFrame) -> DataFrame:
    """Deviation from the trailing weekly mean (0 when the mean is 0) and mean order value.

    ``deviation_pct`` is rounded half to even from the exact fraction
    ``(n * orders - sum) / sum`` of the trailing window.
    """
    orders = F.col("daily_orders")
    mean = F.col("rolling_7d_avg")
    exact_num = F.col("_n7") * orders - F.col("_sum7")
    return df.withColumns(
        {
            "deviation_from_7d": F.when(mean > 0, (orders - mean) / mean).otherwise(0.0),
            "deviation_pct": F.when(
                F.col("_sum7") > 0, E.round_ratio_half_even(exact_num, F.col("_sum7"), 1, multiplier=100)
            ).otherwise(0.0),
            "avg_order_value": F.when(orders > 0, F.col("daily_revenue") / orders).otherwise(0.0),
        }
    )


def standardize(df: DataFrame, cols: Sequence[str] = MODEL_FEATURES, keys: Sequence[str] = ()) -> DataFrame:
    """``z_<col>`` = (x - mean) / population sd per series, NULL as 0, constant columns 0."""
    w = _series_window(keys)
    out = {}
    for c in cols:
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        mu = F.avg(x).over(w)
        sd = F.stddev_pop(x).over(w)
        out[f"z_{c}"] = F.when(sd > 0, (x - mu) / sd).otherwise(0.0)
    return df.withColumns(out)


def anomaly_features(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """All features of a dense daily series (columns ``keys..., order_date, daily_orders, daily_revenue``)."""
    keys = list(keys)
    f = calendar_features(daily)
    f = rolling_features(f, keys)
    f = lag_features(f, keys)
    f = deviation_features(f)
    f = standardize(f, MODEL_FEATURES, keys)
    return f.select(
        *keys, DATE,
        F.col("daily_orders").cast("long"), F.col("daily_revenue").cast("double"),
        F.col("day_of_week").cast("int"), F.col("is_weekend").cast("int"), F.col("month").cast("int"),
        F.col("day_of_month").cast("int"), F.col("week_of_year").cast("int"),
        "rolling_7d_avg", "rolling_30d_avg", "rolling_7d_std",
        F.col("lag_1d").cast("long"), F.col("lag_7d").cast("long"),
        "deviation_from_7d", "deviation_pct", "avg_order_value",
        *[f"z_{c}" for c in MODEL_FEATURES],
        E.round_ratio_half_even(F.col("_sum7"), F.col("_n7"), 1).alias("_rolling_7d_avg_r"),
        E.round_ratio_half_even(F.col("_sum30"), F.col("_n30"), 1).alias("_rolling_30d_avg_r"),
    )


# ---------------------------------------------------------------- isolation forest kernel

# Trees of one series that a task grows together.
TREES_PER_TASK = 25


def _c(n: np.ndarray | float) -> np.ndarray:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + np.euler_gamma) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _grow_forest(x: np.ndarray, trees: int, sample_size: int, rng: np.random.Generator):
    """Grow ``trees`` isolation trees at once, level by level.

    Trees are stored as complete binary heaps (root 0, children ``2v+1``/``2v+2``) of
    height ``ceil(log2 m)``: per node the split feature (-1 for a leaf), threshold and,
    for leaves, the number of sample rows that reached it.
    """
    n, p = x.shape
    m = min(sample_size, n)
    max_depth = int(np.ceil(np.log2(max(m, 2))))
    width = 2 ** (max_depth + 1) - 1
    feat = np.full((trees, width), -1, dtype=np.int64)
    thr = np.zeros((trees, width))
    size = np.zeros((trees, width), dtype=np.int64)
    rows = np.stack([rng.choice(n, size=m, replace=False) for _ in range(trees)])
    tree_of = np.repeat(np.arange(trees), m)
    sample_rows = rows.ravel()
    node = np.zeros(trees * m, dtype=np.int64)
    active = np.ones(trees * m, dtype=bool)
    for depth in range(max_depth + 1):
        idx = np.flatnonzero(active)
        if idx.size == 0:
            break
        key = tree_of[idx] * width + node[idx]
        uniq, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
        t_of, v_of = uniq // width, uniq % width
        vals = x[sample_rows[idx]]
        by_node = np.argsort(inverse, kind="stable")
        starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        lo = np.minimum.reduceat(vals[by_node], starts, axis=0)
        hi = np.maximum.reduceat(vals[by_node], starts, axis=0)
        usable = hi > lo
        can_split = (counts > 1) & usable.any(axis=1) & (depth < max_depth)
        # Leaves: remember how many sample rows ended here.
        leaf = ~can_split
        size[t_of[leaf], v_of[leaf]] = counts[leaf]
        # Splits: a random usable feature and a uniform threshold within its range.
        n_usable = usable.sum(axis=1)
        pick = np.minimum((rng.random(uniq.size) * np.maximum(n_usable, 1)).astype(np.int64), np.maximum(n_usable - 1, 0))
        order = np.cumsum(usable, axis=1) - 1
        chosen = np.argmax((order == pick[:, None]) & usable, axis=1)
        frac = rng.random(uniq.size)
        cut = lo[np.arange(uniq.size), chosen] + frac * (hi[np.arange(uniq.size), chosen] - lo[np.arange(uniq.size), chosen])
        feat[t_of[can_split], v_of[can_split]] = chosen[can_split]
        thr[t_of[can_split], v_of[can_split]] = cut[can_split]
        # Move samples of split nodes down; samples of leaves stop.
        splits_here = can_split[inverse]
        go_left = vals[np.arange(idx.size), chosen[inverse]] < cut[inverse]
        moving = idx[splits_here]
        node[moving] = 2 * node[moving] + np.where(go_left[splits_here], 1, 2)
        active[idx[~splits_here]] = False
    return feat, thr, size, m


def _forest_path_lengths(x: np.ndarray, forest) -> np.ndarray:
    """Path lengths of every row of ``x``, summed over the forest's trees."""
    feat, thr, size, _ = forest
    trees = feat.shape[0]
    n = len(x)
    t_idx = np.broadcast_to(np.arange(trees), (n, trees))
    r_idx = np.broadcast_to(np.arange(n)[:, None], (n, trees))
    node = np.zeros((n, trees), dtype=np.int64)
    depth = np.zeros((n, trees))
    while True:
        f = feat[t_idx, node]
        inner = f >= 0
        if not inner.any():
            break
        go_left = x[r_idx, np.maximum(f, 0)] < thr[t_idx, node]
        child = 2 * node + np.where(go_left, 1, 2)
        node = np.where(inner, child, node)
        depth += inner
    return (depth + _c(size[t_idx, node])).sum(axis=1)


def _groups(trees: int) -> int:
    return -(-trees // TREES_PER_TASK)


def _group_paths(x: np.ndarray, group: int, trees: int, sample_size: int, seed: int, stream: int = 0) -> np.ndarray:
    """Path lengths of every row, summed over the trees of one group. A group is seeded on its own, so it
    doesn't matter which task grows it."""
    rng = np.random.default_rng([seed, stream, group])
    return _forest_path_lengths(x, _grow_forest(x, min(TREES_PER_TASK, trees - group * TREES_PER_TASK), sample_size, rng))


def _flagged(pdf: pd.DataFrame, paths: np.ndarray, trees: int, sample_size: int, contamination: float) -> pd.DataFrame:
    """Flags and scores of a series from its path lengths (rows) in each group of trees (columns).

    Abnormality is ``2^(-E[h(x)] / c(m))``: higher is more isolated.
    """
    out = pdf.copy()
    m = min(sample_size, len(pdf))
    s = np.power(2.0, -paths.sum(axis=1) / trees / (_c(np.array([m]))[0] if m > 1 else 1.0))
    lo, hi = (s.min(), s.max()) if len(s) else (0.0, 0.0)
    out["is_anomaly"] = s > (np.percentile(s, 100.0 * (1.0 - contamination)) if len(s) else 0.0)
    out["anomaly_score"] = np.round((s - lo) / (hi - lo) * 100.0, 1) if hi > lo else np.full(len(s), np.nan)
    return out


def isolation_forest(
    features: DataFrame,
    cols: Sequence[str] = tuple(f"z_{c}" for c in MODEL_FEATURES),
    keys: Sequence[str] = (),
    trees: int = 200,
    contamination: float = 0.05,
    seed: int = 42,
    sample_size: int = 256,
) -> DataFrame:
    """Fit and score a forest per series; flag scores strictly above the (1 - contamination) percentile.

    Each tree is grown on ``sample_size`` days. Returns the input columns plus ``is_anomaly`` and
    ``anomaly_score`` (abnormality min-max scaled to 0-100, 1 decimal; NULL when all scores are equal).
    With ``keys``, series are fitted side by side. A single series has its trees grown by several tasks,
    and their path lengths are then added up. Trees are seeded by (seed, series, group of trees) and rows
    sorted by date, so results do not depend on how Spark partitions the input.
    """
    keys, cols, columns, groups = list(keys), list(cols), features.columns, _groups(trees)
    schema = T.StructType(
        features.schema.fields
        + [T.StructField("is_anomaly", T.BooleanType()), T.StructField("anomaly_score", T.DoubleType())]
    )

    def whole_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(DATE).reset_index(drop=True)
        stream = zlib.crc32("\x1f".join(str(pdf[k].iloc[0]) for k in keys).encode()) if len(pdf) else 0
        x = pdf[cols].to_numpy(dtype=float)
        paths = np.column_stack([_group_paths(x, group, trees, sample_size, seed, stream) for group in range(groups)])
        return _flagged(pdf, paths, trees, sample_size, contamination)

    if keys:
        # Keyed input arrives partitioned by series (see timeseries.by_series); grouping
        # on the same keys reuses that partitioning.
        return by_series(features, keys).groupBy(*keys).applyInPandas(whole_series, schema)

    def one_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(DATE).reset_index(drop=True)
        return pdf.assign(_paths=_group_paths(pdf[cols].to_numpy(dtype=float), int(pdf["_group"].iloc[0]), trees, sample_size, seed))

    def all_groups(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_group", DATE]).reset_index(drop=True)
        paths = pdf["_paths"].to_numpy().reshape(groups, -1).T
        return _flagged(pdf[: len(paths)][columns], paths, trees, sample_size, contamination)

    copies = features.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    grown = by_series(copies, ["_group"]).groupBy("_group").applyInPandas(one_group, T.StructType(copies.schema.fields + [T.StructField("_paths", T.DoubleType())]))
    return grown.withColumn("_series", F.lit(0)).groupBy("_series").applyInPandas(all_groups, schema)


# ---------------------------------------------------------------- labels and outputs

def label_anomalies(
    df: DataFrame,
    events: Mapping[str, str] = KNOWN_EVENTS,
    spike: float = 50.0,
    drop: float = -40.0,
) -> DataFrame:
    """``anomaly_type`` from ``is_anomaly``, ``deviation_pct``, ``is_weekend`` and ``month``.

    First match wins: not flagged -> Normal; a known event date -> its name; a spike
    above ``spike`` -> weekend, holiday-season (Nov-Dec) or unusual spike; a drop below
    ``drop`` -> weekend or unusual drop; otherwise a minor anomaly.
    """
    weekend = F.col("is_weekend") == 1
    dev = F.col("deviation_pct")
    event = F.col("_event")
    label = (
        F.when(~F.coalesce(F.col("is_anomaly"), F.lit(False)), "Normal")
        .when(event.isNotNull(), event)
        .when((dev > spike) & weekend, "Weekend Demand Spike")
        .when((dev > spike) & F.col("month").isin(11, 12), "Holiday Season Spike")
        .when(dev > spike, "Unusual Demand Spike")
        .when((dev < drop) & weekend, "Weekend Demand Drop")
        .when(dev < drop, "Unusual Demand Drop")
        .otherwise("Minor Anomaly")
    )
    named = with_lookup(df, {to_date(day): name for day, name in events.items()}, DATE, "_event")
    return named.withColumn("anomaly_type", label).drop("_event")


def anomaly_flags(
    daily: DataFrame,
    keys: Sequence[str] = (),
    trees: int = 200,
    contamination: float = 0.05,
    seed: int = 42,
    events: Mapping[str, str] = KNOWN_EVENTS,
) -> DataFrame:
    """Features, forest, scores and labels for dense daily series: the flags table.

    The result is keyed by ``keys..., order_date`` and left unsorted: a global sort
    would sample, and so re-run, the Python model stage.
    """
    keys = list(keys)
    features = anomaly_features(by_series(daily, keys), keys)
    scored = isolation_forest(features, keys=keys, trees=trees, contamination=contamination, seed=seed)
    labelled = label_anomalies(scored, events)
    return labelled.select(
        *keys,
        DATE,
        "daily_orders",
        "daily_revenue",
        F.col("_rolling_7d_avg_r").alias("rolling_7d_avg"),
        F.col("_rolling_30d_avg_r").alias("rolling_30d_avg"),
        "deviation_pct",
        "is_anomaly",
        "anomaly_score",
        "anomaly_type",
        "is_weekend",
        "month",
    )


def anomaly_summary(flags: DataFrame) -> DataFrame:
    """Flagged days per anomaly type, most first."""
    return (
        flags.where(F.col("is_anomaly"))
        .groupBy("anomaly_type")
        .agg(F.count(F.lit(1)).cast("long").alias("flagged_days"))
        .orderBy(F.col("flagged_days").desc(), "anomaly_type")
    )


def anomaly_flags_by_series(daily: DataFrame, keys: Sequence[str] = ("category",), min_days: int = 30, **kwargs) -> DataFrame:
    """Flags within each series of a sparse daily table: zero-filled per series, short series skipped."""
    keys = list(keys)
    dense = fill_daily_gaps(daily, keys, min_days=min_days)
    return anomaly_flags(dense, keys, **kwargs)
