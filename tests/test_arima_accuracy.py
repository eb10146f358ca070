"""ARIMA kernel: coefficient recovery and held-out accuracy on seeded simulations."""

from __future__ import annotations

import numpy as np
import pandas as pd

from barforge.operators import arima, forecast


def _ar1(rng, n_series, length, phi, c):
    x = np.zeros((n_series, length + 100))
    for t in range(1, length + 100):
        x[:, t] = c + phi * x[:, t - 1] + rng.normal(size=n_series)
    return x[:, 100:]


def _ma1(rng, n_series, length, theta, mu):
    e = rng.normal(size=(n_series, length + 1))
    return mu + e[:, 1:] + theta * e[:, :-1]


def test_recovers_seeded_ar_coefficient():
    rng = np.random.default_rng(11)
    x = _ar1(rng, 400, 200, 0.6, 2.0)
    params, _, aic = arima.fit_arma(x, 1, 0, True, 1)
    assert np.isfinite(aic).all()
    phi = params[:, 1]
    assert abs(np.median(phi) - 0.6) < 0.03
    assert abs(np.median(params[:, 0] / (1 - phi)) - 5.0) < 0.2


def test_recovers_seeded_ma_coefficient():
    rng = np.random.default_rng(12)
    x = _ma1(rng, 400, 200, 0.5, 10.0)
    params, _, aic = arima.fit_arma(x, 0, 1, True, 1)
    assert np.isfinite(aic).all()
    assert abs(np.median(params[:, 1]) - 0.5) < 0.05
    assert abs(np.median(params[:, 0]) - 10.0) < 0.05


def test_auto_model_beats_random_walk_on_held_out_points():
    rng = np.random.default_rng(13)
    x = _ar1(rng, 600, 31, 0.3, 7.0)
    history, held_out = x[:, :30], x[:, 30]
    res = arima.auto_arima(history, 1)
    ok = res["status"] != "failed"
    assert ok.mean() > 0.99
    err_model = np.mean((res["forecast"][ok, 0] - held_out[ok]) ** 2)
    err_walk = np.mean((history[ok, -1] - held_out[ok]) ** 2)
    assert err_model < 0.85 * err_walk


def test_differencing_order_of_simulated_series():
    rng = np.random.default_rng(14)
    stationary = _ar1(rng, 300, 30, 0.2, 0.0)
    walks = np.cumsum(rng.normal(size=(300, 30)), axis=1)
    twice = np.cumsum(np.cumsum(rng.normal(size=(300, 30)), axis=1), axis=1)
    d0, _, _ = arima.choose_d(stationary)
    d1, _, _ = arima.choose_d(walks)
    d2, _, _ = arima.choose_d(twice)
    assert (d0 == 0).mean() > 0.85
    assert (d1 >= 1).mean() > 0.6
    assert d2.mean() > d1.mean() > d0.mean()


def test_limit_of_roots_and_gradients():
    """The stability test agrees with the roots themselves, gradients with differences."""
    rng = np.random.default_rng(4)
    for k in range(1, 6):
        coef = rng.normal(size=(300, k)) * 0.6
        largest = [np.abs(np.roots([1, *-c])).max() for c in coef]
        assert (arima._roots_within(coef, 1.0) == (np.array(largest) < arima.ROOT_LIMIT)).all()
    w = rng.normal(size=(3, 20))
    params = rng.normal(size=(3, 6)) * 0.2
    for p, q, const in [(2, 3, True), (0, 2, False), (3, 0, True), (1, 4, True)]:
        k = p + q + const
        _, gradient = arima._residuals(w, params[:, :k], p, q, const, jac=True)
        for i in range(k):
            step = np.eye(k)[i] * 1e-6
            up, down = (arima._residuals(w, params[:, :k] + s, p, q, const, jac=False)[0] for s in (step, -step))
            assert np.allclose(gradient[:, i], (up - down) / 2e-6, atol=1e-6)


def test_small_batches_are_fitted_together():
    """A few histories at a time take longer each."""
    batches = [pd.Series([[float(i)] * 3] * 4) for i in range(5)]
    joined = list(forecast.joined_batches(iter(batches), 8))
    assert [len(b) for b in joined] == [8, 8, 4]
    assert pd.concat(joined).tolist() == pd.concat(batches).tolist()


def test_fits_do_not_depend_on_blocks(monkeypatch):
    x = np.random.default_rng(5).normal(size=(7, 30)).cumsum(axis=1) + 100
    whole = arima.auto_arima(x, 5)["forecast"]
    monkeypatch.setattr(arima, "BLOCK", 2)
    assert np.array_equal(arima.auto_arima(x, 5)["forecast"], whole)
    assert np.array_equal(arima.auto_arima(x[:1], 5)["forecast"], whole[:1])
