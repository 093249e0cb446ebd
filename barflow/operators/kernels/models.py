"""Per-series forecasting models fitted with NumPy inside grouped Spark tasks.

Each ``fit_*`` takes the training values and their dates and returns a
:class:`Fit` whose ``predict(dates, steps)`` gives values at later dates;
``steps`` counts rows after the end of training, which is what the
recursive models (ETS, ARIMA) advance by, while the regression parts read
the dates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from barflow.operators.kernels.optimize import nelder_mead


@dataclass
class Fit:
    desc: str
    params: dict = field(default_factory=dict)
    predictor: object = None
    fitted: np.ndarray | None = None

    def predict(self, dates: np.ndarray, steps: np.ndarray) -> np.ndarray:
        return self.predictor(np.asarray(dates), np.asarray(steps))


def _aicc(loglik: float, k: int, n: int) -> float:
    aic = -2 * loglik + 2 * k
    return aic + (2 * k * (k + 1) / (n - k - 1) if n - k - 1 > 0 else math.inf)


def _gauss_loglik(sse: float, n: int) -> float:
    sigma2 = max(sse / n, 1e-300)
    return -0.5 * n * (math.log(2 * math.pi * sigma2) + 1)


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-x))


# ----------------------------------------------------------------------------
# Exponential smoothing (additive errors): trend none, additive or damped;
# season none or additive.  Ranked by AICc.

def _ets_filter(y, alpha, beta, gamma, phi, trend, season, m, l0, b0, s0):
    """One pass of the additive-component smoothing recursions.

    Runs over plain Python floats, without a season as one expression: the
    recursion is sequential, and float arithmetic is several times faster than
    indexing NumPy scalars.
    """
    ys = y.tolist() if hasattr(y, "tolist") else list(y)
    alpha, beta, gamma, phi = float(alpha), float(beta), float(gamma), float(phi)
    level, slope = float(l0), float(b0)
    seas = [float(v) for v in s0] if season else []
    damp = phi * slope if trend else 0.0
    if season:
        fitted = []
        # The values of a season's places are read one cycle after they were added.
        add, keep = fitted.append, seas.append
        for obs, s in zip(ys, seas):
            base = level + damp
            yhat = base + s
            add(yhat)
            e = obs - yhat
            level = base + alpha * e
            if trend:
                slope = damp + beta * e
                damp = phi * slope
            keep(s + gamma * e)
        seas = [seas[len(ys) + (i - len(ys)) % m] for i in range(m)]
    else:
        yhat = level + damp
        if trend:
            later = [yhat := (level := yhat + alpha * (e := obs - yhat)) + (damp := phi * (slope := damp + beta * e)) for obs in ys]
        else:
            later = [level := level + alpha * (obs - level) for obs in ys]
        fitted = [float(l0) + (phi * float(b0) if trend else 0.0), *later[:-1]]
    return np.asarray(fitted), level, slope, seas


def fit_ets(y: np.ndarray, dates: np.ndarray, period: int = 5) -> Fit:
    """Exponential smoothing chosen by AICc.

    Trend none, additive or damped; season none or additive (periods 2-24
    with two full cycles); additive errors, and for positive data also
    multiplicative errors, whose point forecasts follow the same recursion
    but whose likelihood scales each error by its forecast.
    """
    y = np.asarray(y, dtype="float64")
    n = len(y)
    best = None
    positive = bool(np.all(y > 0))
    candidates = [(e, t, s) for e in ("A", "M") for t in ("N", "A", "Ad") for s in ("N", "A")]
    for error_kind, trend_kind, season_kind in candidates:
        if error_kind == "M" and not positive:
            continue
        trend = trend_kind != "N"
        damped = trend_kind == "Ad"
        season = season_kind == "A" and 2 <= period <= 24 and n >= 2 * period + 2
        if season_kind == "A" and not season:
            continue
        m = period if season else 1
        l0 = y[:m].mean()
        b0 = (y[m:2 * m].mean() - y[:m].mean()) / m if trend and n >= 2 * m else 0.0
        s0 = (y[:m] - l0) if season else []

        def unpack(v, trend=trend, season=season, damped=damped):
            alpha = _sigmoid(v[0])
            beta = _sigmoid(v[1]) * alpha if trend else 0.0
            gamma = _sigmoid(v[2]) * (1 - alpha) if season else 0.0
            phi = 0.8 + 0.18 * _sigmoid(v[3]) if damped else 1.0
            return alpha, beta, gamma, phi

        def neg_loglik(v, trend=trend, season=season, m=m, l0=l0, b0=b0, s0=s0, error_kind=error_kind,
                       unpack=unpack):
            a, b, g, p = unpack(v)
            f, *_ = _ets_filter(y, a, b, g, p, trend, season, m, l0, b0, s0)
            if error_kind == "A":
                return -_gauss_loglik(float(np.sum((y - f) ** 2)), n)
            if np.any(f <= 0):
                return math.inf
            rel = (y - f) / f
            return -(_gauss_loglik(float(rel @ rel), n) - float(np.sum(np.log(f))))

        v, val = nelder_mead(neg_loglik, np.array([0.0, -2.0, -2.0, 1.0]), step=0.5, max_iter=150)
        if not math.isfinite(val):
            continue
        k = 1 + int(trend) + int(season) + int(damped) + 1 + int(trend) + (m - 1 if season else 0)
        score = _aicc(-val, k + 1, n)
        if best is None or score < best[0]:
            best = (score, error_kind, trend_kind, season_kind, unpack(v), m, l0, b0, s0, trend, season)
    score, error_kind, trend_kind, season_kind, (a, b, g, p), m, l0, b0, s0, trend, season = best
    fitted, level, slope, seas = _ets_filter(y, a, b, g, p, trend, season, m, l0, b0, s0)

    def predictor(dates, steps):
        out = []
        for h in steps:
            damp_sum = sum(p ** i for i in range(1, int(h) + 1)) if trend else 0.0
            s = seas[(n + int(h) - 1) % m] if season else 0.0
            out.append(level + damp_sum * slope + s)
        return np.asarray(out)

    desc = f"ETS({error_kind},{trend_kind},{season_kind})"
    params = {"alpha": [a], "beta": [b], "gamma": [g], "phi": [p], "aicc": [score]}
    return Fit(desc, params, predictor, fitted)


# ----------------------------------------------------------------------------
# ARIMA(p, d, 0) with d from repeated KPSS tests and p <= 5 by AICc,
# fitted by conditional least squares; a constant when d <= 1.

def kpss_stat(x: np.ndarray) -> float:
    x = np.asarray(x, dtype="float64")
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(3 * math.sqrt(n) / 13)
    gamma0 = e @ e / n
    lrv = gamma0
    for k in range(1, lags + 1):
        lrv += 2 * (1 - k / (lags + 1)) * (e[k:] @ e[:-k]) / n
    return float(s @ s / (n * n * max(lrv, 1e-300)))


KPSS_CRITICAL_5PCT = 0.463


def _ar_fit(z: np.ndarray, p: int, const: bool):
    n = len(z)
    if n - p < p + 2:
        return None
    cols = [z[p - i - 1:n - i - 1] for i in range(p)]
    if const:
        cols.append(np.ones(n - p))
    target = z[p:]
    if not cols:
        return np.zeros(0), float(np.sum(target ** 2)), target
    x = np.column_stack(cols)
    coef, *_ = np.linalg.lstsq(x, target, rcond=None)
    resid = target - x @ coef
    return coef, float(resid @ resid), resid


def _arma_residuals(z, c, phi, theta):
    """Conditional residuals of an ARMA model, pre-sample residuals zero.

    The AR part is vectorised; the MA part is the short recursion
    ``e[t] = a[t] - sum(theta[j] * e[t-1-j])`` over plain floats.
    """
    p, q = len(phi), len(theta)
    n = len(z)
    a = z[p:] - c
    for i in range(p):
        a = a - phi[i] * z[p - 1 - i:n - 1 - i]
    th = [float(v) for v in theta]
    a = a.tolist()
    if q == 1:
        (th1,), e1 = th, 0.0
        e = [e1 := v - th1 * e1 for v in a]
    elif q == 2:
        (th1, th2), e1, e2 = th, 0.0, 0.0
        e = []
        for v in a:
            e1, e2 = v - th1 * e1 - th2 * e2, e1
            e.append(e1)
    else:
        e = []
        for t, v in enumerate(a):
            for j in range(min(q, t)):
                v -= th[j] * e[t - 1 - j]
            e.append(v)
    resid = np.asarray(e)
    full = np.zeros(n)
    full[p:] = resid
    return resid, full


def _arma_fit(z: np.ndarray, p: int, q: int, const: bool):
    """ARMA(p, q) by conditional sum of squares, started from the AR fit."""
    start = _ar_fit(z, p, const)
    if start is None or len(z) - p < p + q + 3:
        return None
    coef0 = start[0]
    x0 = np.concatenate([coef0[:p], np.zeros(q), coef0[p:] if const else []])

    def unpack(v):
        phi = v[:p]
        theta = np.tanh(v[p:p + q])
        c = v[p + q] if const else 0.0
        return c, phi, theta

    def css(v):
        c, phi, theta = unpack(v)
        r, _ = _arma_residuals(z, c, phi, theta)
        return float(r @ r)

    v, val = nelder_mead(css, x0, step=0.1, max_iter=120 * (p + q + 1))
    c, phi, theta = unpack(v)
    resid, full = _arma_residuals(z, c, phi, theta)
    return c, phi, theta, val, resid, full


def fit_arima(y: np.ndarray, dates: np.ndarray, max_p: int = 5, max_q: int = 2) -> Fit:
    """Automatic ARIMA(p, d, q): d from repeated KPSS tests, then pure AR
    orders up to ``max_p`` and ARMA orders up to (2, ``max_q``) by AICc."""
    y = np.asarray(y, dtype="float64")
    d = 0
    z = y.copy()
    while d < 2 and len(z) > 10 and kpss_stat(z) > KPSS_CRITICAL_5PCT:
        z = np.diff(z)
        d += 1
    const = d <= 1
    best = None
    # Every candidate is scored on the same last rows, so AICc compares like with like.
    common = max(len(z) - max_p, 3)

    def score_of(resid, k):
        tail = resid[-common:]
        return _aicc(_gauss_loglik(float(tail @ tail), len(tail)), k, len(tail))

    for p in range(0, max_p + 1):
        res = _ar_fit(z, p, const)
        if res is None:
            continue
        coef, sse, resid = res
        score = score_of(resid, p + int(const) + 1)
        if best is None or score < best[0]:
            full = np.zeros(len(z))
            full[p:] = resid
            best = (score, p, 0, coef[:p], np.zeros(0), coef[p] if const else 0.0, resid, full)
    for p in range(0, 3):
        for q in range(1, max_q + 1):
            res = _arma_fit(z, p, q, const)
            if res is None:
                continue
            c, phi, theta, sse, resid, full = res
            score = score_of(resid, p + q + int(const) + 1)
            if score < best[0]:
                best = (score, p, q, phi, theta, c, resid, full)
    score, p, q, phi, theta, c, resid, full_resid = best
    history = list(z)
    past_e = list(full_resid)

    def forecast(h):
        hist = list(history)
        errs = list(past_e)
        out = []
        for _ in range(h):
            nxt = c + sum(phi[i] * hist[-1 - i] for i in range(p)) + sum(theta[j] * errs[-1 - j] for j in range(q))
            hist.append(nxt)
            errs.append(0.0)
            out.append(nxt)
        out = np.asarray(out)
        for k in range(d):
            # Integrate once per difference, starting from the last observed level.
            last = np.diff(y, n=d - k - 1)[-1] if d - k - 1 > 0 else y[-1]
            out = last + np.cumsum(out)
        return out

    def predictor(dates, steps):
        steps = np.asarray(steps, dtype=int)
        if len(steps) == 0:
            return np.zeros(0)
        path = forecast(int(steps.max()))
        return path[steps - 1]

    # One-step in-sample fitted values; differencing leaves the errors as they are.
    one_step = np.full(len(y), np.nan)
    offset = len(y) - len(resid)
    one_step[offset:] = y[offset:] - resid
    desc = f"ARIMA({p},{d},{q}){' with constant' if const else ''}"
    params = {"ar": [float(v) for v in phi], "ma": [float(v) for v in theta], "constant": [float(c)],
              "d": [float(d)], "aicc": [float(score)]}
    return Fit(desc, params, predictor, one_step)


# ----------------------------------------------------------------------------
# Gradient-boosted regression trees on residuals (squared loss).

def _grow(x, g, depth, max_depth, min_rows, lam):
    n = len(g)
    G = float(g.sum())
    leaf = {"w": -G / (n + lam)}
    if depth >= max_depth or n < 2 * min_rows:
        return leaf
    best = None
    base = G * G / (n + lam)
    for j in range(x.shape[1]):
        order = np.argsort(x[:, j], kind="mergesort")
        xs, gs = x[order, j], g[order]
        xs, cg = xs.tolist(), np.cumsum(gs).tolist()
        for i in range(min_rows - 1, n - min_rows):
            if xs[i] == xs[i + 1]:
                continue
            gl, nl = cg[i], i + 1
            gain = gl * gl / (nl + lam) + (G - gl) ** 2 / (n - nl + lam) - base
            if best is None or gain > best[0]:
                best = (gain, j, (xs[i] + xs[i + 1]) / 2)
    if best is None or best[0] <= 0:
        return leaf
    _, j, cut = best
    left = x[:, j] <= cut
    return {"j": j, "cut": cut,
            "l": _grow(x[left], g[left], depth + 1, max_depth, min_rows, lam),
            "r": _grow(x[~left], g[~left], depth + 1, max_depth, min_rows, lam)}


def _tree_predict(tree, x):
    out = np.empty(len(x))
    for i, row in enumerate(x.tolist()):
        node = tree
        while "j" in node:
            node = node["l"] if row[node["j"]] <= node["cut"] else node["r"]
        out[i] = node["w"]
    return out


def boost(x, residual, rounds=15, learn_rate=0.015, max_depth=6, min_rows=2, lam=1.0, base_score=0.0):
    pred = np.full(len(residual), base_score)
    trees = []
    for _ in range(rounds):
        tree = _grow(x, pred - residual, 0, max_depth, min_rows, lam)
        trees.append(tree)
        pred = pred + learn_rate * _tree_predict(tree, x)
    return trees, pred


def _date_features(dates):
    d = np.asarray(dates, dtype="datetime64[D]")
    epoch = d.astype("int64").astype("float64")
    month = (d.astype("datetime64[M]").astype("int64") % 12 + 1).astype("float64")
    return np.column_stack([epoch, month])


def fit_arima_boost(y: np.ndarray, dates: np.ndarray, min_rows: int = 2, learn_rate: float = 0.015,
                    rounds: int = 15) -> Fit:
    arima = fit_arima(y, dates)
    resid = np.asarray(y, dtype="float64") - arima.fitted
    ok = ~np.isnan(resid)
    x = _date_features(dates)
    trees, boosted = boost(x[ok], resid[ok], rounds, learn_rate, 6, min_rows, 1.0)

    def predictor(dates_, steps):
        base = arima.predict(dates_, steps)
        xf = _date_features(dates_)
        return base + sum(learn_rate * _tree_predict(t, xf) for t in trees)

    sse_before = float(np.sum(resid[ok] ** 2))
    sse_after = float(np.sum((resid[ok] - boosted) ** 2))
    params = dict(arima.params)
    params.update({"rounds": [float(rounds)], "learn_rate": [learn_rate], "train_sse": [sse_before, sse_after]})
    return Fit(f"{arima.desc} with boosted trees", params, predictor)


# ----------------------------------------------------------------------------
# Piecewise-linear trend with changepoints plus Fourier seasons, fitted as
# a MAP estimate: Laplace prior on slope changes (L1), normal priors on the
# Fourier and base trend terms (L2), noise scale re-estimated between fits.

def _trend_season_design(t, days, changepoints, weekly, yearly):
    cols = [np.ones_like(t), t] + [np.maximum(t - c, 0.0) for c in changepoints]
    kinds = ["base", "base"] + ["delta"] * len(changepoints)
    for period, order, on in ((7.0, 3, weekly), (365.25, 10, yearly)):
        if not on:
            continue
        for k in range(1, order + 1):
            ang = 2 * math.pi * k * days / period
            cols += [np.sin(ang), np.cos(ang)]
            kinds += ["season", "season"]
    return np.column_stack(cols), kinds


def fit_trend_season(y: np.ndarray, dates: np.ndarray, n_changepoints: int = 25, changepoint_range: float = 0.8,
                     changepoint_scale: float = 0.05, season_scale: float = 10.0) -> Fit:
    y = np.asarray(y, dtype="float64")
    d = np.asarray(dates, dtype="datetime64[D]").astype("int64").astype("float64")
    scale = max(np.abs(y).max(), 1e-12)
    ys = y / scale
    t0, span = d[0], max(d[-1] - d[0], 1.0)
    t = (d - t0) / span
    n = len(y)
    k = min(n_changepoints, max(int(changepoint_range * n) - 1, 0))
    idx = np.linspace(0, int(changepoint_range * (n - 1)), k + 1).round().astype(int)[1:] if k > 0 else []
    cps = t[idx] if len(idx) else np.zeros(0)
    weekly = span >= 14
    yearly = span >= 730
    x, kinds = _trend_season_design(t, d, cps, weekly, yearly)
    l1 = np.array([1.0 / changepoint_scale if kd == "delta" else 0.0 for kd in kinds])
    l2 = np.array([1.0 / season_scale ** 2 if kd == "season" else (1.0 / 25.0 if kd == "base" else 0.0)
                   for kd in kinds])
    beta = np.zeros(x.shape[1])
    gram = x.T @ x
    xty = x.T @ ys
    sigma2 = max(np.var(ys), 1e-6)
    rows, own, target = list(gram), gram.diagonal().tolist(), xty.tolist()
    for _ in range(4):
        cut, scaled = (sigma2 * l1).tolist(), (gram.diagonal() + sigma2 * l2).tolist()
        now = beta.tolist()
        for _ in range(200):
            biggest = 0.0
            for j, old in enumerate(now):
                rho = target[j] - float(rows[j].dot(beta)) + own[j] * old
                size = max(abs(rho) - cut[j], 0.0)
                new = (size if rho >= 0 else -size) / scaled[j] if scaled[j] > 0 else 0.0
                biggest = max(biggest, abs(new - old))
                beta[j] = now[j] = new
            if biggest < 1e-8:
                break
        sigma2 = max(float(np.mean((ys - x @ beta) ** 2)), 1e-10)

    def predictor(dates_, steps):
        df = np.asarray(dates_, dtype="datetime64[D]").astype("int64").astype("float64")
        xf, _ = _trend_season_design((df - t0) / span, df, cps, weekly, yearly)
        return scale * (xf @ beta)

    n_delta = int(np.sum(np.abs(beta[2:2 + len(cps)]) > 1e-12))
    final_slope = (beta[1] + beta[2:2 + len(cps)].sum()) * scale / span
    params = {"changepoints": [float(c) for c in cps], "delta": [float(v) for v in beta[2:2 + len(cps)]],
              "final_slope_per_day": [float(final_slope)], "scale": [float(scale)]}
    desc = f"changepoint trend ({n_delta} active of {len(cps)})" + (" + weekly season" if weekly else "") + \
        (" + yearly season" if yearly else "")
    return Fit(desc, params, predictor)
