"""Robust seasonal-trend decomposition by LOESS (STL) on one series.

Additive decomposition with a periodic season (Cleveland, Cleveland,
McRae and Terpenning, 1990): inner passes alternate a cycle-subseries
smoothing with a local-linear trend smoothing; outer passes reweight the
rows by a bisquare of the remainder scaled by six median absolute
remainders.  The season is finally averaged per cycle position.
"""

from __future__ import annotations

import numpy as np


def next_odd(x: float) -> int:
    v = int(np.ceil(x))
    return v if v % 2 == 1 else v + 1


def loess_index(y: np.ndarray, q: int, weights: np.ndarray | None = None, degree: int = 1,
                at: np.ndarray | None = None) -> np.ndarray:
    """Local polynomial smooth of ``y`` against its index, ``q`` nearest points.

    ``at`` gives evaluation positions (default: every index); positions may
    lie outside 0..n-1 for extrapolation at the ends.
    """
    n = len(y)
    x = np.arange(n, dtype="float64")
    w0 = np.ones(n) if weights is None else weights
    pos = x if at is None else np.asarray(at, dtype="float64")
    out = np.empty(len(pos))
    q = max(int(q), degree + 1)
    for i, x0 in enumerate(pos):
        d = np.abs(x - x0)
        if q < n:
            h = np.partition(d, q - 1)[q - 1]
        else:
            h = d.max() + (q - n) / 2.0
        h = max(h, 1e-12)
        u = d / h
        w = np.where(u < 1, (1 - u ** 3) ** 3, 0.0) * w0
        keep = w > 0
        if keep.sum() <= degree:
            out[i] = np.average(y, weights=np.maximum(w0, 1e-12))
            continue
        t = x[keep] - x0
        design = np.vander(t, degree + 1, increasing=True)
        sw = np.sqrt(w[keep])
        coef, *_ = np.linalg.lstsq(design * sw[:, None], y[keep] * sw, rcond=None)
        out[i] = coef[0]
    return out


def _position_level(values: np.ndarray, weights: np.ndarray) -> float:
    """Robustness-weighted mean of one cycle position.

    When every row of the position has (almost) zero weight, as when one
    huge spike has pulled the whole position's level away, the median
    stands in so the spike cannot own the season.
    """
    total = weights.sum()
    if total > 1e-9 * len(values):
        return float(np.average(values, weights=weights))
    return float(np.median(values))


def moving_average(x: np.ndarray, k: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([[0.0], x]))
    return (c[k:] - c[:-k]) / k


def stl(y: np.ndarray, period: int, trend_window: float | None = None, robust: bool = True,
        inner: int = 1, outer: int = 15):
    """Return (season, trend, remainder), or None when the series is too short.

    Needs a period of at least 2 and more than two full cycles.
    """
    y = np.asarray(y, dtype="float64")
    n = len(y)
    if period < 2 or n <= 2 * period:
        return None
    nt = next_odd(trend_window if trend_window else 1.5 * period / (1 - 1.5 / (10 * n + 1)))
    nl = next_odd(period)
    rw = np.ones(n)
    trend = np.zeros(n)
    season = np.zeros(n)
    passes = outer + 1 if robust else 1
    cycle = np.arange(n) % period
    for p in range(passes):
        for _ in range(inner):
            detrended = y - trend
            # Periodic cycle-subseries smoothing: a weighted mean per cycle
            # position, extended one cycle at each end.
            means = np.array([_position_level(detrended[cycle == k], rw[cycle == k]) for k in range(period)])
            ext = np.concatenate([means[(np.arange(-period, 0)) % period], means[cycle], means[np.arange(n, n + period) % period]])
            low = moving_average(moving_average(moving_average(ext, period), period), 3)
            low = loess_index(low, nl, degree=1)
            season = ext[period:period + n] - low
            trend = loess_index(y - season, nt, rw, degree=1)
        if robust and p < passes - 1:
            r = np.abs(y - season - trend)
            h = 6.0 * np.median(r)
            if h <= 0:
                break
            u = r / h
            rw = np.where(u < 1, (1 - u ** 2) ** 2, 0.0)
    # Periodic season: average per cycle position.
    pos_mean = np.array([season[cycle == k].mean() for k in range(period)])
    season = pos_mean[cycle]
    return season, trend, y - season - trend
