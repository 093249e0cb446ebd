"""Local quadratic regression (LOESS) on one series."""

from __future__ import annotations

import math

import numpy as np


def loess(x: np.ndarray, y: np.ndarray, at: np.ndarray, span: float = 0.75, degree: int = 2) -> np.ndarray:
    """LOESS fit of ``y`` on ``x`` evaluated at each point of ``at``.

    With ``q = floor(span*n)``, ``h`` is the q-th smallest distance from the
    evaluation point; weights are tricube ``(1-(d/h)^3)^3`` for ``d < h``.
    The value is the intercept of the weighted least-squares polynomial of
    ``degree`` centred at the point; NaN when ``h = 0`` or the fit is not
    unique.
    """
    x = np.asarray(x, dtype="float64")
    y = np.asarray(y, dtype="float64")
    at = np.asarray(at, dtype="float64")
    n = len(x)
    q = int(math.floor(span * n))
    out = np.full(len(at), np.nan)
    if q < 1:
        return out
    for i, x0 in enumerate(at):
        d = np.abs(x - x0)
        h = np.partition(d, q - 1)[q - 1]
        if not h > 0:
            continue
        u = d / h
        w = np.where(u < 1, (1 - u ** 3) ** 3, 0.0)
        keep = w > 0
        if np.unique(x[keep]).size <= degree:
            continue
        t = (x[keep] - x0) / h
        design = np.vander(t, degree + 1, increasing=True)
        sw = np.sqrt(w[keep])
        coef, _, rank, _ = np.linalg.lstsq(design * sw[:, None], y[keep] * sw, rcond=None)
        if rank == degree + 1:
            out[i] = coef[0]
    return out
