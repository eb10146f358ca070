"""Non-seasonal ARIMA fitting for many short series at once (NumPy).

This is the numeric kernel of the forecast job.  Spark hands it one Arrow
batch of equal-length histories; every step below is written over the batch
dimension, so a batch of thousands of rows costs a few hundred vectorised
NumPy operations per candidate model instead of thousands of per-row fits.
Each row's arithmetic only ever touches its own row, and iteration counts are
fixed, so a row's result does not depend on the other rows of its batch.

Method (Hyndman and Khandakar 2008, with the tests and estimators cited):

* differencing order ``d <= 2``: difference while the KPSS level statistic
  (Kwiatkowski et al. 1992) exceeds the 5% critical value 0.463; a series
  that is constant after differencing is continued exactly, without a fit;
* ARMA(p, q) on the differenced series, ``p, q <= 5`` and ``p + q <= 5``,
  with a constant when ``d <= 1``: start values by Hannan and Rissanen
  (1982), refined by conditional least squares (Levenberg-Marquardt with the
  analytic Jacobian of the residual recursion);
* stepwise search over the orders by AIC on a common sample; fits that are
  not stationary or not invertible are rejected;
* recursive point forecasts, then the differencing is undone.
"""

from __future__ import annotations

import numpy as np

KPSS_CRITICAL = 0.463      # 5% critical value of the KPSS level-stationarity test
MAX_P = 5
MAX_Q = 5
MAX_ORDER = 5              # largest p + q considered by the search
CONST_TOL = 1e-9           # relative range below which a series counts as constant
LM_ITERATIONS = 25
CONVERGED = 1e-10          # relative SSE gain below which a row stops iterating
BLOCK = 1024               # rows whose residuals and gradients fit into a core's cache
ROOT_LIMIT = 0.9999        # largest modulus of AR / MA companion eigenvalues accepted


def is_constant(y: np.ndarray) -> np.ndarray:
    """Rows whose values are all equal, up to a relative tolerance."""
    hi = y.max(axis=1)
    lo = y.min(axis=1)
    scale = np.maximum(np.abs(hi), np.abs(lo))
    return (hi - lo) <= CONST_TOL * scale


def kpss_level(y: np.ndarray) -> np.ndarray:
    """KPSS level statistic per row, Bartlett weights, lag floor(3 sqrt(m) / 13)."""
    m = y.shape[1]
    e = y - y.mean(axis=1, keepdims=True)
    s = np.cumsum(e, axis=1)
    lags = int(np.floor(3.0 * np.sqrt(m) / 13.0))
    s2 = (e * e).sum(axis=1) / m
    for k in range(1, lags + 1):
        s2 = s2 + (2.0 / m) * (1.0 - k / (lags + 1.0)) * (e[:, k:] * e[:, :-k]).sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        return (s * s).sum(axis=1) / (m * m * s2)


def choose_d(x: np.ndarray, max_d: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Differencing order per row, the KPSS statistic of the raw series, and a
    flag for rows that became constant (continued without a fit)."""
    n = x.shape[0]
    d = np.zeros(n, dtype=np.int64)
    flat = is_constant(x)
    eta0 = np.where(flat, np.nan, kpss_level(x))
    active = ~flat
    cur = x
    for level in range(1, max_d + 1):
        eta = kpss_level(cur) if level > 1 else eta0
        step = active & (eta > KPSS_CRITICAL)
        d = np.where(step, level, d)
        cur = np.diff(cur, axis=1)
        newly_flat = step & is_constant(cur)
        flat = flat | newly_flat
        active = step & ~newly_flat
    return d, eta0, flat


def _batched_ols(X: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Least squares per row: X (N, n, k), y (N, n) -> beta (N, k), lightly ridged."""
    xtx = np.einsum("nij,nik->njk", X, X)
    xty = np.einsum("nij,ni->nj", X, y)
    k = X.shape[2]
    ridge = 1e-10 * (np.trace(xtx, axis1=1, axis2=2)[:, None, None] + 1.0)
    return np.linalg.solve(xtx + ridge * np.eye(k)[None], xty[..., None])[..., 0]


def _lagged(v: np.ndarray, lags: int, start: int) -> np.ndarray:
    """Columns v[t-1], ..., v[t-lags] for t = start .. m-1 -> (N, m-start, lags)."""
    m = v.shape[1]
    return np.stack([v[:, start - i: m - i] for i in range(1, lags + 1)], axis=2) \
        if lags else np.zeros((v.shape[0], m - start, 0))


def _long_lags(m: int) -> int:
    return max(min(8, m // 3), 1)


def _long_shocks(w: np.ndarray, lags: int) -> np.ndarray:
    """Residuals of a long autoregression, which stand in for the unknown shocks."""
    n, m = w.shape
    X = np.concatenate([np.ones((n, m - lags, 1)), _lagged(w, lags, lags)], axis=2)
    beta = _batched_ols(X, w[:, lags:])
    resid = np.zeros_like(w)
    resid[:, lags:] = w[:, lags:] - np.einsum("nij,nj->ni", X, beta)
    return resid


def _start_values(w: np.ndarray, p: int, q: int, const: bool, shocks: np.ndarray | None = None) -> np.ndarray:
    """Hannan-Rissanen start values, packed as [c?, phi..., theta...]."""
    n, m = w.shape
    k_long = max(_long_lags(m), p, q)
    if p == 0 and q == 0:
        return w.mean(axis=1, keepdims=True) if const else np.zeros((n, 0))
    resid = _long_shocks(w, k_long) if shocks is None or k_long > _long_lags(m) else shocks
    start = k_long + q
    if m - start < p + q + 2:
        params = np.zeros((n, int(const) + p + q))
        if const:
            params[:, 0] = w.mean(axis=1)
        return params
    cols = [_lagged(w, p, start), _lagged(resid, q, start)]
    if const:
        cols.insert(0, np.ones((n, m - start, 1)))
    beta = _batched_ols(np.concatenate(cols, axis=2), w[:, start:])
    return np.where(np.isfinite(beta), beta, 0.0)


def _unpack(params: np.ndarray, p: int, q: int, const: bool):
    c = params[:, 0] if const else np.zeros(params.shape[0])
    off = int(const)
    return c, params[:, off:off + p], params[:, off + p:off + p + q]


def _recursion(w, params, p, q, const, jac: bool) -> np.ndarray:
    """CSS residuals (zero before t = p) in row 0 of (max(q - 1, 0) + m, rows, N), with ``jac`` their gradients below.

    The AR part is linear in the data and computed for all t at once; only
    the MA recursion e_t = u_t - sum_j theta_j e_{t-j} runs step by step.
    Time runs along the first axis, so every step works on whole rows of
    memory.  It starts with q - 1 zeros: the gradient for theta_j is that for
    theta_1 (the last row), j - 1 steps later.
    """
    n, m = w.shape
    c, phi, theta = _unpack(params, p, q, const)
    off, lead = int(const) + p, max(q - 1, 0)
    out = np.zeros((lead + m, 1 + off + min(q, 1) if jac else 1, n))
    both, x = out[lead:], np.ascontiguousarray(w.T)
    coef, part = np.ascontiguousarray(phi.T), np.empty((m - p, n))
    u = both[p:, 0]
    np.subtract(x[p:], c, out=u)
    for i in range(p):
        np.multiply(coef[i], x[p - 1 - i:m - 1 - i], out=part)
        np.subtract(u, part, out=u)
    if jac:     # that of u_t is -1 for the constant and -w_{t-i} for phi_i
        if const:
            both[p:, 1] = -1.0
        for i in range(p):
            np.negative(x[p - 1 - i:m - 1 - i], out=both[p:, 1 + int(const) + i])
    coef, part = np.ascontiguousarray(theta.T), np.empty(both.shape[1:])
    for t in range(p, m) if q else ():
        now = both[t]
        if jac and t:
            now[-1] -= both[t - 1, 0]
        for j in range(min(q, t - p)):
            np.multiply(coef[j], both[t - 1 - j], out=part)
            np.subtract(now, part, out=now)
    return out


def _residuals(w, params, p, q, const, jac: bool):
    """CSS residuals e (N, m) (zero before t = p) and optionally de/dparams (N, k, m)."""
    out, m = _recursion(w, params, p, q, const, jac), w.shape[1]
    lead = len(out) - m
    e = np.ascontiguousarray(out[lead:, 0].T)
    if not jac:
        return e, None
    series = [out[lead:, i] for i in range(1, 1 + int(const) + p)] + [out[lead - j:lead - j + m, -1] for j in range(q)]
    return e, np.stack(series, axis=1).transpose(2, 1, 0) if series else np.zeros((len(w), 0, m))


def _normal_equations(w, params, p, q, const, t0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """SSE (N), J'J (N, k, k) and J'e (N, k) of the residuals from ``t0`` on; J holds their gradients.

    Rows are taken ``BLOCK`` at a time, so that all of this stays in a core's cache.
    """
    n, m = w.shape
    if n == 1:      # NumPy would add up a lone row in another order
        return tuple(v[:1] for v in _normal_equations(*(np.repeat(v, 2, axis=0) for v in (w, params)), p, q, const, t0))
    k, off, lead = params.shape[1], int(const) + p, max(q - 1, 0)
    sums = np.empty((k + 1, k + 1, n))
    starts = range(0, max(n - 1, 1), BLOCK)
    for start in starts:
        rows = slice(start, n if start == starts[-1] else start + BLOCK)
        both = _recursion(w[rows], params[rows], p, q, const, jac=True)
        series = [both[lead + t0:, i] for i in range(1 + off)]
        series += [both[lead + t0 - j:lead + m - j, -1] for j in range(q)]
        part = np.empty(series[0].shape)
        for i, one in enumerate(series):
            for j in range(i + 1):
                np.multiply(one, series[j], out=part)
                np.add.reduce(part, axis=0, out=sums[i, j, rows])
                sums[j, i, rows] = sums[i, j, rows]
    return sums[0, 0], np.ascontiguousarray(sums[1:, 1:].transpose(2, 0, 1)), np.ascontiguousarray(sums[0, 1:].T)


def _roots_within(coef: np.ndarray, sign: float) -> np.ndarray:
    """Rows in which all roots of z^k - sign*(c1 z^(k-1) + ... + ck) are smaller than ``ROOT_LIMIT``.

    Schur and Cohn's test: the order is stepped down, and every last
    coefficient on the way must be below 1.
    """
    a = (sign * coef / ROOT_LIMIT ** np.arange(1, coef.shape[1] + 1)).T
    within = np.ones(coef.shape[0], dtype=bool)
    with np.errstate(all="ignore"):
        while len(a):
            last = a[-1]
            within &= np.abs(last) < 1.0
            a = (a[:-1] + last * a[-2::-1]) / (1.0 - last * last) if len(a) > 1 else a[:0]
    return within


def _admissible(params: np.ndarray, p: int, q: int, const: bool) -> np.ndarray:
    """Rows whose AR part is stationary and MA part invertible."""
    _, phi, theta = _unpack(params, p, q, const)
    return _roots_within(phi, 1.0) & _roots_within(theta, -1.0)


def _ar_least_squares(w: np.ndarray, p: int, const: bool, t0: int) -> np.ndarray:
    """Exact conditional-least-squares AR(p) fit (residuals are linear in the parameters)."""
    n, m = w.shape
    cols = [_lagged(w, p, t0)]
    if const:
        cols.insert(0, np.ones((n, m - t0, 1)))
    beta = _batched_ols(np.concatenate(cols, axis=2), w[:, t0:])
    return np.where(np.isfinite(beta), beta, 0.0)


def _lm_refine(w, params, p, q, const, t0):
    """Levenberg-Marquardt on the CSS objective, every accepted step admissible.

    A row stops (is frozen) once an accepted step gains less than
    ``CONVERGED`` relative SSE, once its damping has grown past 1e8 (repeated
    rejected steps), or after at most ``LM_ITERATIONS`` iterations;
    work is done only for rows still moving.  Freezing depends on the row's
    own path alone, so each row's result is independent of its batch.
    """
    k = params.shape[1]
    sse, jtj, jtr = _normal_equations(w, params, p, q, const, t0)
    lam = np.full(len(w), 1e-3)
    active = np.arange(len(w))
    for _ in range(LM_ITERATIONS):
        if not len(active):
            break
        a, b = jtj[active], jtr[active]
        diag = np.einsum("nkk->nk", a)
        diag += lam[active][:, None] * (diag + 1e-12)
        good = np.isfinite(a).all(axis=(1, 2)) & np.isfinite(b).all(axis=1)
        step = np.zeros((len(active), k))
        if good.any():
            try:
                step[good] = -np.linalg.solve(a[good], b[good][..., None])[..., 0]
            except np.linalg.LinAlgError:
                step[good] = -np.einsum("nij,nj->ni", np.linalg.pinv(a[good]), b[good])
        trial = params[active] + step
        sse2, jtj2, jtr2 = _normal_equations(w[active], trial, p, q, const, t0)
        better = np.isfinite(sse2) & (sse2 < sse[active])
        if better.any():
            cand = np.where(better)[0]
            ok = _admissible(trial[cand], p, q, const)
            better[cand[~ok]] = False
        lam[active] = np.where(better, lam[active] * 0.3, lam[active] * 10.0)
        if better.any():
            loc = np.where(better)[0]
            idx = active[loc]
            gain = (sse[idx] - sse2[loc]) / np.maximum(sse[idx], 1e-300)
            params[idx], sse[idx], jtj[idx], jtr[idx] = trial[loc], sse2[loc], jtj2[loc], jtr2[loc]
            lam[idx[gain < CONVERGED]] = np.inf
        active = active[lam[active] <= 1e8]
    return params


def fit_arma(w: np.ndarray, p: int, q: int, const: bool, t0: int, shocks: np.ndarray | None = None):
    """Fit ARMA(p, q) (+constant) to every row of w by conditional least squares.

    ``shocks`` are those of :func:`_long_shocks`, where they are known.
    Returns params (N, k), residuals (N, m), AIC over t >= t0 (inf when the
    fit is not finite, not stationary or not invertible).
    """
    n, m = w.shape
    if q == 0:
        params = _ar_least_squares(w, p, const, t0) if (p or const) else np.zeros((n, 0))
        bad = ~_admissible(params, p, q, const)
        if bad.any():
            # Least squares left the stationary region: refine from zero instead.
            start = np.zeros((int(bad.sum()), params.shape[1]))
            if const:
                start[:, 0] = w[bad].mean(axis=1)
            params[bad] = _lm_refine(w[bad], start, p, q, const, t0)
    else:
        params = _start_values(w, p, q, const, shocks)
        # Start from a stationary, invertible point; every accepted step stays there.
        off = int(const)
        if p:
            bad = ~_roots_within(params[:, off:off + p], 1.0)
            params[bad, off:off + p] = 0.0
        bad = ~_roots_within(params[:, off + p:], -1.0)
        params[bad, off + p:] = 0.0
        params = _lm_refine(w, params, p, q, const, t0)
    e, _ = _residuals(w, params, p, q, const, jac=False)
    sse = (e[:, t0:] ** 2).sum(axis=1)
    k = params.shape[1]
    nobs = m - t0
    with np.errstate(divide="ignore", invalid="ignore"):
        sigma2 = np.maximum(sse / nobs, 1e-300)
        aic = nobs * np.log(sigma2) + 2.0 * (k + 1)
    ok = np.isfinite(aic) & np.isfinite(params).all(axis=1) & _admissible(params, p, q, const)
    return params, e, np.where(ok, aic, np.inf)


def forecast_arma(w, e, params, p, q, const, horizon: int) -> np.ndarray:
    """Recursive point forecasts of the differenced series (future shocks zero)."""
    n, m = w.shape
    c, phi, theta = _unpack(params, p, q, const)
    hist = np.concatenate([w, np.zeros((n, horizon))], axis=1)
    shocks = np.concatenate([e, np.zeros((n, horizon))], axis=1)
    for h in range(horizon):
        t = m + h
        pred = c.copy()
        for i in range(p):
            pred += phi[:, i] * hist[:, t - 1 - i]
        for j in range(q):
            pred += theta[:, j] * shocks[:, t - 1 - j]
        hist[:, t] = pred
    return hist[:, m:]


def undifference(x: np.ndarray, d: int, fw: np.ndarray) -> np.ndarray:
    """Forecasts of the d-times differenced series back on the original scale."""
    if d == 0:
        return fw
    levels = [x]
    for _ in range(d):
        levels.append(np.diff(levels[-1], axis=1))
    out = fw
    for level in range(d - 1, -1, -1):
        out = levels[level][:, -1:] + np.cumsum(out, axis=1)
    return out


def _neighbours(order, d):
    p, q, c = order
    out = []
    for dp, dq in [(1, 0), (-1, 0), (0, 1), (0, -1), (1, 1), (-1, -1), (1, -1), (-1, 1)]:
        np_, nq = p + dp, q + dq
        if 0 <= np_ <= MAX_P and 0 <= nq <= MAX_Q and np_ + nq <= MAX_ORDER:
            out.append((np_, nq, c))
    if d == 1:
        out.append((p, q, not c))
    return out


def stepwise_fit(w: np.ndarray, d: int, horizon: int):
    """Stepwise order search for every row of the differenced series w.

    Starts from (2,2), (0,0), (1,0), (0,1) (and (0,0) without drift when
    d = 1), then moves to the best neighbour (p, q +- 1, both, and toggling
    the drift) while AIC improves.  Returns per row the chosen order
    (p, q, const), its AIC and the forecast of the differenced series.
    """
    n, m = w.shape
    const0 = d <= 1
    t0 = min(MAX_P, max(m - 10, 0))
    best_aic = np.full(n, np.inf)
    best = [(0, 0, const0)] * n
    forecast = np.full((n, horizon), np.nan)
    seen: list[set] = [set() for _ in range(n)]
    shocks = _long_shocks(w, _long_lags(m))

    def evaluate(order, rows):
        p, q, c = order
        params, e, aic = fit_arma(w[rows], p, q, c, t0, shocks[rows])
        improved = aic < best_aic[rows] - 1e-12
        for r in rows:
            seen[r].add(order)
        if improved.any():
            sel = rows[improved]
            best_aic[sel] = aic[improved]
            for r in sel:
                best[r] = order
            forecast[sel] = forecast_arma(w[sel], e[improved], params[improved], p, q, c, horizon)

    starts = [(2, 2, const0), (0, 0, const0), (1, 0, const0), (0, 1, const0)]
    if d == 1:
        starts.append((0, 0, False))
    all_rows = np.arange(n)
    for order in starts:
        evaluate(order, all_rows)
    active = set(range(n))
    for _ in range(30):
        todo: dict = {}
        for r in active:
            for nb in _neighbours(best[r], d):
                if nb not in seen[r]:
                    todo.setdefault(nb, []).append(r)
        if not todo:
            break
        before = list(best)
        for order, rows in todo.items():
            evaluate(order, np.array(rows))
        active = {r for r in active if best[r] != before[r]}
        if not active:
            break
    return best, best_aic, forecast


def fit_order(w: np.ndarray, orders: list, t0: int, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit each row's given order and forecast; rows grouped by order."""
    n = w.shape[0]
    out = np.full((n, horizon), np.nan)
    aic = np.full(n, np.inf)
    groups: dict = {}
    for r, o in enumerate(orders):
        groups.setdefault(o, []).append(r)
    for (p, q, c), rows in groups.items():
        rows = np.array(rows)
        params, e, a = fit_arma(w[rows], p, q, c, t0)
        out[rows] = forecast_arma(w[rows], e, params, p, q, c, horizon)
        aic[rows] = a
    return out, aic


def auto_arima(x: np.ndarray, horizon: int, fixed: tuple | None = None,
               with_constant: bool = True) -> dict:
    """Forecast every row of x (N, n) ``horizon`` steps ahead.

    ``fixed = (p, d, q)`` skips the search.  Returns arrays: forecast (N, h),
    p, d, q, constant, aic, status ("ok", "constant", "failed").
    """
    n, m = x.shape
    res = {"forecast": np.full((n, horizon), np.nan), "p": np.zeros(n, dtype=np.int64),
           "d": np.zeros(n, dtype=np.int64), "q": np.zeros(n, dtype=np.int64),
           "constant": np.zeros(n, dtype=bool), "aic": np.full(n, np.nan),
           "status": np.array(["failed"] * n, dtype=object)}
    finite = np.isfinite(x).all(axis=1)
    if not finite.any():
        return res
    idx = np.where(finite)[0]
    xs = x[idx]
    if fixed is None:
        d, _, flat = choose_d(xs)
    else:
        d = np.full(len(idx), fixed[1], dtype=np.int64)
        flat = is_constant(np.diff(xs, n=fixed[1], axis=1) if fixed[1] else xs)
    res["d"][idx] = d
    for dd in np.unique(d):
        sel = d == dd
        rows = idx[sel]
        xs_d = xs[sel]
        w = np.diff(xs_d, n=int(dd), axis=1) if dd else xs_d
        flat_d = flat[sel]
        if flat_d.any():
            # Constant after differencing: continue it exactly (last value, or mean of the differences).
            fr = np.where(flat_d)[0]
            level = np.repeat(w[fr].mean(axis=1, keepdims=True), horizon, axis=1)
            res["forecast"][rows[fr]] = (undifference(xs_d[fr], int(dd), level) if dd
                                         else np.repeat(w[fr, -1:], horizon, axis=1))
            res["status"][rows[fr]] = "constant"
            res["constant"][rows[fr]] = dd > 0
        fit_rows = np.where(~flat_d)[0]
        if not len(fit_rows):
            continue
        # Fit around the mean, so that the price level cannot sway the coefficients.
        level = w[fit_rows].mean(axis=1, keepdims=True) if dd == 0 else 0.0
        wf = w[fit_rows] - level
        if fixed is None:
            orders, aic, fw = stepwise_fit(wf, int(dd), horizon)
        else:
            orders = [(fixed[0], fixed[2], with_constant and dd <= 1)] * len(fit_rows)
            fw, aic = fit_order(wf, orders, fixed[0], horizon)
        fc = undifference(xs_d[fit_rows], int(dd), fw + level)
        good = np.isfinite(aic) & np.isfinite(fc).all(axis=1)
        target = rows[fit_rows]
        res["forecast"][target] = np.where(good[:, None], fc, np.nan)
        res["aic"][target] = np.where(good, aic, np.nan)
        res["status"][target] = np.where(good, "ok", "failed")
        res["p"][target] = [o[0] for o in orders]
        res["q"][target] = [o[1] for o in orders]
        res["constant"][target] = [o[2] for o in orders]
    return res
