"""Forecasts move with the price level and repeat a constant exactly."""

import numpy as np
import pytest

from barforge.operators.arima import auto_arima


@pytest.mark.parametrize("level", [100.0, 1_000.0, 100_000.0])
def test_level_shifts_forecast(level):
    rng = np.random.default_rng(0)
    x, noise = np.zeros((50, 30)), rng.normal(size=(50, 30))
    for t in range(1, 30):
        x[:, t] = 0.5 * x[:, t - 1] + noise[:, t]
    moved = auto_arima(x + level, 30)["forecast"] - level
    np.testing.assert_allclose(moved, auto_arima(x, 30)["forecast"], atol=1e-6)


def test_constant_history():
    assert (auto_arima(np.full((1, 30), 0.1), 30)["forecast"] == 0.1).all()
