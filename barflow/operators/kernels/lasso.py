"""Lasso on sufficient statistics: coordinate descent over a covariance matrix,
with an accelerated proximal-gradient finish for nearly collinear designs."""

from __future__ import annotations

import numpy as np


def kkt_violation(g: np.ndarray, r: np.ndarray, b: np.ndarray, penalty: float) -> float:
    """Largest violation of the lasso optimality conditions at ``b``."""
    grad = g @ b - r
    nonzero = b != 0
    v = np.where(nonzero, np.abs(grad + penalty * np.sign(b)), np.maximum(np.abs(grad) - penalty, 0.0))
    return float(v.max()) if len(v) else 0.0


def _objective(g, r, b, penalty):
    return 0.5 * b @ g @ b - r @ b + penalty * np.abs(b).sum()


def duality_gap(g, r, b, penalty, var_y):
    """Primal-dual gap of the lasso in covariance form (per row of data).

    With ``e`` the residual, ``E = |e|^2/n``, ``C = e'y/n`` and the dual point
    the residual scaled into the feasible set, the gap bounds the objective
    error, and the root mean square fitted-value error by ``sqrt(2*gap)``.
    """
    if var_y is None:
        return np.inf
    gb = g @ b
    e2 = var_y - 2 * r @ b + b @ gb
    c = var_y - r @ b
    worst = np.abs(r - gb).max() if len(b) else 0.0
    s = 1.0 if worst <= penalty else penalty / worst
    return float(0.5 * e2 + penalty * np.abs(b).sum() - s * c + 0.5 * s * s * e2)


def solve_on_support(g, r, b, penalty):
    """The exact minimiser, if its nonzero coefficients and signs are those of ``b``; else None."""
    on = np.flatnonzero(b)
    exact = np.zeros(len(b))
    if len(on):
        try:
            exact[on] = np.linalg.solve(g[np.ix_(on, on)], r[on] - penalty * np.sign(b[on]))
        except np.linalg.LinAlgError:
            return None
    same = (np.sign(exact) == np.sign(b)).all()
    return exact if same and kkt_violation(g, r, exact, penalty) < 1e-10 else None


def _coordinate_descent(g, r, b, penalty, sweeps, tol, var_y=None, gap_tol=0.0):
    rows, own, target, now = list(g), g.diagonal().tolist(), r.tolist(), b.tolist()
    for sweep in range(sweeps):
        if sweep % 5 == 4 and (exact := solve_on_support(g, r, b, penalty)) is not None:
            return exact, True
        biggest = 0.0
        for j, old in enumerate(now):
            rho = target[j] - float(rows[j].dot(b)) + own[j] * old
            size = max(abs(rho) - penalty, 0.0)
            new = (size if rho >= 0 else -size) / own[j]
            biggest = max(biggest, abs(new - old))
            b[j] = now[j] = new
        if biggest < tol:
            return b, True
        if var_y is not None and sweep % 10 == 9 and duality_gap(g, r, b, penalty, var_y) <= gap_tol:
            return b, True
    return b, False


def _fista(g, r, b, penalty, iterations, tol, var_y=None, gap_tol=0.0):
    """Accelerated proximal gradient with gradient-based restarts."""
    step = 1.0 / max(np.linalg.eigvalsh(g).max(), 1e-300)
    x, y, t = b.copy(), b.copy(), 1.0
    for k in range(iterations):
        z = y - step * (g @ y - r)
        new = np.sign(z) * np.maximum(np.abs(z) - step * penalty, 0.0)
        if (y - new) @ (new - x) > 0:
            t = 1.0
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y = new + ((t - 1) / t_next) * (new - x)
        x, t = new, t_next
        if k % 25 == 0 and (kkt_violation(g, r, x, penalty) < tol or
                            (var_y is not None and duality_gap(g, r, x, penalty, var_y) <= gap_tol)):
            break
    return x


def lasso_from_moments(n: int, mean_y: float, means: np.ndarray, cov: np.ndarray, cov_xy: np.ndarray,
                       penalty: float, tol: float = 1e-12, max_sweeps: int = 500, max_fista: int = 300000,
                       var_y: float | None = None, rel_gap: float = 1e-10, start: np.ndarray | None = None):
    """Minimise ``RSS/(2n) + penalty*sum(|beta|)`` on standardised regressors.

    Inputs are the training row count, the mean of ``y``, the regressor
    means, their population covariance matrix and their population
    covariances with ``y``.  Regressors are standardised by population
    deviation; one with zero deviation gets coefficient 0.  Coordinate
    descent runs first, from the standardised coefficients ``start`` if given,
    and ends with an exact solution once it has found the nonzero coefficients
    and their signs; if it has not converged (nearly collinear
    regressors make it zig-zag), accelerated proximal gradient with restarts
    finishes until the optimality conditions hold to ``1e-10``, followed by
    a final coordinate pass.  Given the response variance ``var_y``, both
    stop once the duality gap is below ``rel_gap*var_y``, which bounds the
    root mean square fitted-value error by ``sqrt(2*rel_gap)`` deviations
    of the response.  Returns the raw-scale intercept and slopes, the
    standardised coefficients and whether it converged.
    """
    p = len(means)
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    active = sd > 1e-12 * (1.0 + np.abs(means))
    beta = np.zeros(p)
    converged = True
    if active.any():
        idx = np.flatnonzero(active)
        s = sd[idx]
        g = cov[np.ix_(idx, idx)] / np.outer(s, s)
        r = cov_xy[idx] / s
        gap_tol = rel_gap * var_y if var_y is not None else 0.0
        b = np.zeros(len(idx)) if start is None else start[idx].copy()
        b, converged = _coordinate_descent(g, r, b, penalty, max_sweeps, tol, var_y, gap_tol)
        if not converged:
            b = _fista(g, r, b, penalty, max_fista, 1e-10, var_y, gap_tol)
            converged = (kkt_violation(g, r, b, penalty) < 1e-8 or
                         (var_y is not None and duality_gap(g, r, b, penalty, var_y) <= gap_tol))
        beta[idx] = b
    slopes = np.where(active, beta / np.where(active, sd, 1.0), 0.0)
    intercept = mean_y - float(slopes @ means)
    return intercept, slopes, beta, converged
