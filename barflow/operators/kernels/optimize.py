"""A small Nelder-Mead minimiser for per-series model fits."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np


def nelder_mead(f, x0, step: float = 0.1, max_iter: int = 200, tol: float = 1e-8):
    """Minimise ``f`` from ``x0``; returns (x, f(x))."""
    # Plain floats: for a handful of parameters NumPy's calls cost more than the sums.
    x0 = [float(v) for v in x0]
    k = len(x0)
    simplex = [x0] + [[v + step * (i == j) for j, v in enumerate(x0)] for i in range(k)]
    values = [f(x) for x in simplex]
    for _ in range(max_iter):
        order = np.argsort(values).tolist()
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        if abs(values[-1] - values[0]) <= tol * (abs(values[0]) + tol):
            break
        centroid = [reduce(add, own) / k for own in zip(*simplex[:-1])]
        worst = simplex[-1]
        reflected = [c + (c - w) for c, w in zip(centroid, worst)]
        fr = f(reflected)
        if fr < values[0]:
            expanded = [c + 2 * (c - w) for c, w in zip(centroid, worst)]
            fe = f(expanded)
            simplex[-1], values[-1] = (expanded, fe) if fe < fr else (reflected, fr)
        elif fr < values[-2]:
            simplex[-1], values[-1] = reflected, fr
        else:
            contracted = [c + 0.5 * (w - c) for c, w in zip(centroid, worst)]
            fc = f(contracted)
            if fc < values[-1]:
                simplex[-1], values[-1] = contracted, fc
            else:
                best = simplex[0]
                simplex = [[b + 0.5 * (v - b) for b, v in zip(best, x)] for x in simplex]
                values = [f(x) for x in simplex]
    i = int(np.argmin(values))
    return np.asarray(simplex[i]), values[i]
