import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mikomi.models import trend_fit
from mikomi.models.trend_fit import Equations, TrendSettings, fit_trend
from tests import trend_model


def month_start_dates(n_months):
    return pd.date_range("2019-01-01", periods=n_months, freq="MS").to_numpy(
        "datetime64[D]"
    )


def fit(dates, y, trend_settings=TrendSettings()):
    y = np.asarray(y, float)
    n = len(y)
    equations = Equations(dates, np.ones(n), y, np.empty((n, 0)), n, 0, np.abs(y).max())
    return fit_trend(equations, trend_settings) | {
        "first_ds": dates[0],
        "last_ds": dates[-1],
    }


@pytest.mark.parametrize(
    "signal",
    [
        lambda m: 1000 + 10 * m,
        lambda m: (1000 + 10 * m) * (1 + 0.3 * np.sin(2 * np.pi * m / 12)),
        lambda m: (1000 + 20 * m - 30 * np.maximum(m - 30, 0))
        * (1 + 0.4 * (m % 12 == 11)),
    ],
    ids=["line", "line times wave", "bend and December peak"],
)
def test_extrapolates_known_signals(signal):
    months = np.arange(84)
    dates = month_start_dates(84)
    noisy_y = signal(months) * np.random.default_rng(0).normal(1, 0.005, 84)
    model = fit(dates[:72], noisy_y[:72])
    assert trend_model.predict(model, dates[72:]) == pytest.approx(
        signal(months[72:]), rel=0.03
    )


def test_pure_noise_produces_no_slope_changes():
    y = 1000 + np.random.default_rng(1).normal(0, 100, 72)
    assert not fit(month_start_dates(72), y)["deltas"].any()


@pytest.mark.parametrize("value", [0.0, 70000.0, -0.1])
def test_fits_constant_series_exactly(value):
    model = fit(month_start_dates(30), [value] * 30)
    assert set(trend_model.predict(model, month_start_dates(42))) == {value}


AMOUNTS = st.sampled_from([0.0, 1e5, 1e12]) | st.integers(-(10**6), 10**7).map(float)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(0, 99), AMOUNTS, min_size=2, max_size=80))
def test_fit_converges_on_arbitrary_series(amounts):
    dates = month_start_dates(100)[sorted(amounts)]
    y = [amounts[month] for month in sorted(amounts)]
    trend_model.assert_converged(fit(dates, y), dates, y)


@pytest.mark.parametrize("length", range(2, 50))
def test_fit_converges_on_smooth_series_of_varying_length(length):
    months = np.arange(length)
    y = 1e5 * 1.05 ** (months / 12) * (1 + 0.3 * np.sin(2 * np.pi * months / 12))
    trend_model.assert_converged(
        fit(month_start_dates(length), y), month_start_dates(length), y
    )


def test_fit_evaluates_each_candidate_once(monkeypatch):
    original_error = trend_fit._TrendObjective.error
    evaluated = []

    def error_spy(objective, theta):
        evaluated.append(tuple(theta))
        return original_error(objective, theta)

    monkeypatch.setattr(trend_fit._TrendObjective, "error", error_spy)
    fit(
        month_start_dates(60),
        1000 + np.random.default_rng(2).normal(10, 50, 60).cumsum(),
    )
    *candidates, final_theta = evaluated
    assert len(set(candidates)) == len(candidates) > 2 and final_theta in candidates
