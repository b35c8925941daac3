"""Per-series demand forecasts fitted in parallel, one fit per series.

Spark builds the dense series, shuffles once by series key and hands each series
(one row per day) to a NumPy kernel through ``applyInPandas``. The model follows
the decomposable form of Taylor and Letham, *Forecasting at Scale* (2018):

    y(t) = g(t) * (1 + weekly(t) + yearly(t) + holidays(t))

with a piecewise-linear trend ``g`` whose slope changes at 25 candidate points in
the first 80% of the history under a Laplace (L1) prior, and Fourier terms of
order 3 (7 days) and 10 (365.25 days). The two factors are fitted by alternating
penalised least squares; the L1 penalty is solved by iteratively reweighted ridge.
The predictive spread combines the recent residual spread (scaled with the level,
as for count data) with the variance of future slope changes, without sampling.
Over the horizon the final slope is damped by half (a damped trend holds up better than
full extrapolation when growth levels off near the end of the history). For count
series the point forecast is the median of a Poisson / negative-binomial
predictive distribution with the model mean, and the interval its shortest run of
counts holding the requested probability.
"""

from __future__ import annotations

import sys

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from marketlens.functions.lookups import HOLIDAY_LOWER_WINDOW, HOLIDAY_UPPER_WINDOW, holidays_around, to_date
from marketlens.operators.timeseries import DATE, by_series

# The per-series kernels below run in Python workers; ship this module's code with
# them so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORECAST_SCHEMA = (
    "order_date date, actual_orders double, forecast double, lower_bound double, "
    "upper_bound double, is_forecast boolean, category string"
)


@dataclass(frozen=True)
class ForecastSettings:
    horizon: int = 90
    interval_width: float = 0.80
    changepoint_prior_scale: float = 0.1
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    weekly_order: int = 3
    yearly_order: int = 10
    # Seasonal terms are shrunk hard: yearly terms fitted to under two years of sparse
    # daily counts otherwise chase noise and extrapolate it.
    seasonality_prior_scale: float = 0.1
    holidays_prior_scale: float = 10.0
    count_data: bool = True
    # Share of the final slope carried into the horizon (1 continues the last trend
    # segment, 0 holds the level).
    trend_damping: float = 0.5


DEFAULT_SETTINGS = ForecastSettings()


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    if order <= 0:
        return np.zeros((len(days), 0))
    k = np.arange(1, order + 1)
    arg = 2.0 * np.pi * np.outer(days, k) / period
    return np.hstack([np.sin(arg), np.cos(arg)])


def _z_value(width: float) -> float:
    """Two-sided normal quantile for a central interval of ``width`` (Acklam's rational approximation)."""
    p = 0.5 + width / 2.0
    a = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02,
         -3.066479806614716e01, 2.506628277459239e00]
    b = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01,
         -1.328068155288572e01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00,
         4.374664141464968e00, 2.938163982698783e00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00]
    if p > 0.97575:
        q = np.sqrt(-2 * np.log(1 - p))
        return float(-(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5])
                     / ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1))
    q = p - 0.5
    r = q * q
    return float((((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q
                 / (((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1))


def fit_and_forecast(
    dates: np.ndarray,
    y: np.ndarray,
    holiday_dates: dict[str, np.ndarray],
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> pd.DataFrame:
    """Fit one daily series and forecast ``settings.horizon`` days after its last date.

    ``dates`` are consecutive days (numpy ``datetime64[D]``), ``y`` the values and
    ``holiday_dates`` maps a holiday name to the days it affects. Returns
    ``order_date, yhat, lower, upper`` for the future days, unclipped.
    """
    n = len(y)
    h = settings.horizon
    day_num = dates.astype("datetime64[D]").astype(np.int64).astype(float)
    future_num = day_num[-1] + np.arange(1, h + 1, dtype=float)
    all_num = np.concatenate([day_num, future_num])
    all_dates = np.concatenate([dates.astype("datetime64[D]"), (dates[-1] + np.arange(1, h + 1)).astype("datetime64[D]")])
    out = pd.DataFrame({"order_date": all_dates[n:]})
    scale = float(np.max(np.abs(y))) if n else 0.0
    if n < 2 or scale == 0.0:
        out["yhat"] = out["lower"] = out["upper"] = 0.0
        return out
    ys = y.astype(float) / scale
    span = day_num[-1] - day_num[0]
    t = (all_num - day_num[0]) / span
    t_hist = t[:n]

    # Trend design: slope, intercept and hinge at each candidate changepoint.
    n_cp = min(settings.n_changepoints, max(0, int(np.floor(n * settings.changepoint_range)) - 1))
    if n_cp > 0:
        cp_idx = np.linspace(0, np.floor(n * settings.changepoint_range) - 1, n_cp + 1).round().astype(int)[1:]
        cps = t_hist[cp_idx]
    else:
        cps = np.zeros(0)
    hinge = np.maximum(t[:, None] - cps[None, :], 0.0) if n_cp else np.zeros((len(t), 0))
    trend_x = np.hstack([t[:, None], np.ones((len(t), 1)), hinge])

    # Multiplicative components: weekly, yearly and holiday indicators.
    season = [_fourier(all_num, 7.0, settings.weekly_order), _fourier(all_num, 365.25, settings.yearly_order)]
    prior = [np.full(2 * settings.weekly_order, settings.seasonality_prior_scale),
             np.full(2 * settings.yearly_order, settings.seasonality_prior_scale)]
    for days in holiday_dates.values():
        col = np.isin(all_dates, days).astype(float)[:, None]
        if col[:n].any():
            season.append(col)
            prior.append(np.array([settings.holidays_prior_scale]))
    seas_x = np.hstack(season)
    seas_prior = np.concatenate(prior)
    tx, sx = trend_x[:n], seas_x[:n]

    # Alternating MAP fit: trend with L1 on slope changes, then multipliers with ridge.
    beta = np.zeros(sx.shape[1])
    theta = np.linalg.lstsq(tx, ys, rcond=None)[0]
    sigma2 = max(float(np.var(ys - tx @ theta)), 1e-6)
    for _ in range(8):
        mult = 1.0 + sx @ beta
        a = tx * mult[:, None]
        delta = theta[2:]
        l1 = sigma2 / settings.changepoint_prior_scale
        pen = np.concatenate([[1e-8, 1e-8], l1 / np.maximum(np.abs(delta), 1e-4)])
        theta = np.linalg.solve(a.T @ a + np.diag(pen), a.T @ ys)
        g = tx @ theta
        safe_g = np.where(np.abs(g) < 1e-6, 1e-6, g)
        w = safe_g**2
        z = ys / safe_g - 1.0
        xw = sx * w[:, None]
        ridge = sigma2 / (seas_prior**2) + 1e-2 * np.mean(w)
        beta = np.linalg.solve(sx.T @ xw + np.diag(ridge), xw.T @ z)
        resid = ys - g * (1.0 + sx @ beta)
        sigma2 = max(float(np.mean(resid**2)), 1e-6)

    g_all = trend_x @ theta
    if settings.trend_damping != 1.0 and len(t) > n:
        slope_end = theta[0] + (theta[2:].sum() if n_cp else 0.0)
        g_all[n:] = g_all[n - 1] + settings.trend_damping * slope_end * (t[n:] - t[n - 1])
    yhat_all = g_all * (1.0 + seas_x @ beta)
    fitted = yhat_all[:n]
    future = yhat_all[n:]

    # Observation spread from all residuals, relative to the root of the level as for counts.
    floor = max(0.25 * float(np.mean(np.maximum(fitted, 0.0))), 1e-6)
    relative = (ys - fitted) / np.sqrt(np.maximum(fitted, floor))
    sd_obs = float(np.std(relative, ddof=1)) * np.sqrt(np.maximum(future, floor))

    # Trend uncertainty: future slope changes at the historical rate with the fitted mean size.
    delta = theta[2:]
    rate = n_cp / max(settings.changepoint_range, 1e-9)
    mean_abs = float(np.mean(np.abs(delta))) if n_cp else 0.0
    dt_future = t[n:] - 1.0
    trend_var = rate * 2.0 * mean_abs**2 * dt_future**3 / 3.0
    sd = np.sqrt(sd_obs**2 + trend_var * (1.0 + seas_x[n:] @ beta) ** 2)

    mean = np.maximum(future, 0.0) * scale
    spread = sd * scale
    if settings.count_data:
        point, lower, upper = count_forecast(mean, spread, settings.interval_width)
    else:
        zq = _z_value(settings.interval_width)
        point, lower, upper = mean, mean - zq * spread, mean + zq * spread
    out["yhat"] = point
    out["lower"] = lower
    out["upper"] = upper
    return out


#: Nodes and weights of Gauss-Legendre quadrature on [-1, 1].
NODES, WEIGHTS = np.polynomial.legendre.leggauss(64)
#: Counts spread at least as in a Poisson distribution, which is the limit for an excess of zero.
LEAST_EXCESS = 1e-4


def count_share(k: np.ndarray, mean: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Probability of at most ``k`` for negative binomial counts with a mean and dispersion ``r``.

    That is the share of a Beta(r, k + 1) distribution below r / (r + mean). On the scale of log odds
    its density is smooth with one peak; it is integrated on both sides of the point, over a
    range that grows with its spread and tails. The work doesn't depend on the size of the numbers.
    """
    a, b = r[:, None], np.maximum(k, 0.0)[:, None] + 1.0
    q, spread = a / (a + b), np.sqrt(1 / a + 1 / b)
    point = np.arcsinh(np.log(b / mean[:, None]) / spread)
    low, high = (side * np.arcsinh(9 + 40 / (rate * spread)) for side, rate in ((-1, a), (1, b)))

    def mass(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        u = (start + end) / 2 + (end - start) / 2 * NODES
        away = spread * np.sinh(u)  # log odds from the peak
        near, close = np.clip(away, -1, 1), abs(away) < 1
        left = np.where(close, np.log1p((1 - q) * np.expm1(-near)), np.logaddexp(np.log(q), np.log1p(-q) - away))
        right = np.where(close, np.log1p(q * np.expm1(near)), np.logaddexp(np.log1p(-q), np.log(q) + away))
        return (np.exp(-a * left - b * right) * np.cosh(u) * WEIGHTS).sum(1) * ((end - start) / 2)[:, 0]

    point = np.clip(point, low, high)
    below, above = mass(low, point), mass(point, high)
    return np.where(k < 0, 0.0, below / (below + above))


def _log_rising(x: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Logarithm of x (x + 1) ... (x + n - 1), by Stirling's series ten steps further on."""
    y = x + 10
    series = n * np.log(y + n) + (y - 0.5) * np.log1p(n / y) - n
    series += (1 / (y + n) - 1 / y) / 12 - (1 / (y + n) ** 3 - 1 / y**3) / 360
    return series + sum(np.log((x + i) / (x + n + i)) for i in range(10))


def _first(holds, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each series the smallest whole number from ``low`` to ``high`` for which ``holds``, by bisection."""
    while (low < high).any():
        middle = np.floor((low + high) / 2)
        held = holds(middle)
        low, high = np.where(held | (low >= high), low, middle + 1), np.where(held & (low < high), middle, high)
    return high


def count_forecast(mean: np.ndarray, sd: np.ndarray, width: float):
    """Point forecast and interval from a count-valued predictive distribution.

    The point is the predictive median (the value that minimises expected absolute error) and the
    interval the shortest run of counts holding ``width`` of the probability. Both are found by
    bisection, so a mean of ten million costs little more than one of ten.
    """
    point, lower, upper = np.zeros_like(mean), np.zeros_like(mean), np.zeros_like(mean)
    some = mean > 1e-9
    if not some.any():
        return point, lower, upper
    mu = mean[some]
    variance = np.maximum(sd[some] ** 2, mu * (1 + LEAST_EXCESS))
    r, zero = mu**2 / (variance - mu), np.zeros_like(mu)
    most = np.ceil(mu + 12 * np.sqrt(variance) + 20)

    def start(length: np.ndarray) -> np.ndarray:
        """Where the likeliest run of ``length`` more counts than one starts: the first count that is no
        less likely than the one after the run."""
        after = lambda low: _log_rising(r + low, length + 1) - _log_rising(low + 1, length + 1) - (length + 1) * np.log1p(r / mu)
        return _first(lambda low: after(low) <= 1e-12, zero, np.ceil(mu) + 1)

    def enough(length: np.ndarray) -> np.ndarray:
        low = start(length)
        return count_share(low + length, mu, r) - count_share(low - 1, mu, r) >= width

    point[some] = _first(lambda k: count_share(k, mu, r) >= 0.5, zero, most)
    length = _first(enough, zero, most)
    lower[some] = start(length)
    upper[some] = lower[some] + length
    return point, lower, upper


def _series_kernel(holidays: Sequence[tuple[str, str | dt.date]] | None, settings: ForecastSettings, key: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(DATE)
        dates = pd.to_datetime(pdf[DATE]).values.astype("datetime64[D]")
        y = pdf["daily_orders"].to_numpy(dtype=float)
        near = holidays_around(dates[0].item(), dates[-1].item()) if holidays is None else holidays
        fc = fit_and_forecast(dates, y, holiday_map(near), settings)
        forecast = np.maximum(fc["yhat"].to_numpy(), 0.0)
        lower = np.minimum(np.maximum(fc["lower"].to_numpy(), 0.0), forecast)
        upper = np.maximum(np.maximum(fc["upper"].to_numpy(), 0.0), forecast)
        history = pd.DataFrame(
            {
                "order_date": pd.to_datetime(pdf[DATE]).dt.date.to_numpy(),
                "actual_orders": y,
                "forecast": y,
                "lower_bound": y,
                "upper_bound": y,
                "is_forecast": False,
            }
        )
        future = pd.DataFrame(
            {
                "order_date": pd.to_datetime(fc["order_date"]).dt.date.to_numpy(),
                "actual_orders": np.full(len(fc), np.nan),
                "forecast": np.round(forecast, 2),
                "lower_bound": np.round(lower, 2),
                "upper_bound": np.round(upper, 2),
                "is_forecast": True,
            }
        )
        out = pd.concat([history, future], ignore_index=True)
        out["category"] = str(pdf[key].iloc[0]) if len(pdf) else None
        return out

    return run


def holiday_map(
    holidays: Sequence[tuple[str, str | dt.date]],
    lower_window: int = HOLIDAY_LOWER_WINDOW,
    upper_window: int = HOLIDAY_UPPER_WINDOW,
) -> dict[str, np.ndarray]:
    """Holiday name -> the days it affects (its day plus the window around it)."""
    out: dict[str, list[dt.date]] = {}
    for name, day in holidays:
        d0 = to_date(day)
        out.setdefault(name, []).extend(d0 + dt.timedelta(days=k) for k in range(lower_window, upper_window + 1))
    return {k: np.array(sorted(set(v)), dtype="datetime64[D]") for k, v in out.items()}


def forecast_series(
    dense: DataFrame,
    holidays: Sequence[tuple[str, str | dt.date]] | None = None,
    key: str = "category",
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """History and future rows for every dense series: one ``applyInPandas`` fit per key.

    History rows copy the actual into the forecast and both bounds; future rows have
    a NULL actual and values clipped below at 0 and rounded half to even to 2 places.
    ``holidays`` is a dated list of (name, day); each affects its day and the next. By default, they are
    those of each series' own years.
    """
    kernel = _series_kernel(holidays, settings, key)
    return by_series(dense.select(key, DATE, "daily_orders"), [key]).groupBy(key).applyInPandas(kernel, FORECAST_SCHEMA)


def demand_forecast(
    dense: DataFrame,
    holidays: Sequence[tuple[str, str | dt.date]] | None = None,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast output for the given dense series (history plus future rows), keyed by
    ``category, order_date`` and left unsorted so the fits run once."""
    return forecast_series(dense, holidays, "category", settings)
