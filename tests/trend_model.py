"""Reference implementation of the trend and seasonality model, used to verify fits and predictions."""

import numpy as np
import pytest


def to_epoch_days(dates):
    return np.asarray(dates, "datetime64[D]").astype(float)


def build_design_matrices(model, dates):
    """Return the design matrices for the trend (m, k, deltas) and the Fourier seasonality (betas)."""
    days, (first_day, last_day) = to_epoch_days(dates), to_epoch_days(
        [model["first_ds"], model["last_ds"]]
    )
    t = (days - first_day) / (last_day - first_day)
    trend_basis = [
        np.ones(len(t)),
        t,
        *(np.maximum(0, t - changepoint) for changepoint in model["changepoints"]),
    ]
    orders = range(1, len(model["betas"]) // 2 + 1)
    fourier_basis = [
        trig_fn(2 * np.pi * i * days / 365.25)
        for i in orders
        for trig_fn in (np.sin, np.cos)
    ]
    return np.column_stack(trend_basis), np.column_stack(fourier_basis)


def predict(model, dates):
    trend_basis, fourier_basis = build_design_matrices(model, dates)
    trend = trend_basis @ [model["m"], model["k"], *model["deltas"]]
    return model["y_scale"] * trend * (1 + fourier_basis @ model["betas"])


def assert_converged(model, dates, y):
    """Assert the reported objective is correct and no single-parameter change lowers it by over 0.01."""
    trend_basis, fourier_basis = build_design_matrices(model, dates)
    y, n_trend = np.asarray(y) / model["y_scale"], trend_basis.shape[1]
    theta = np.array([model["m"], model["k"], *model["deltas"], *model["betas"]])

    def predict_scaled(theta):
        return (trend_basis @ theta[:n_trend]) * (1 + fourier_basis @ theta[n_trend:])

    def objective(theta, sigma=model["sigma"]):
        neg_log_likelihood = ((y - predict_scaled(theta)) ** 2).sum() / (
            2 * sigma**2
        ) + len(y) * np.log(sigma)
        trend_penalty = (theta[:2] ** 2).sum() / 50 + 20 * np.abs(
            theta[2:n_trend]
        ).sum()
        return (
            neg_log_likelihood
            + 2 * sigma**2
            + trend_penalty
            + (theta[n_trend:] ** 2).sum() / 200
        )

    fitted_objective = objective(theta)
    assert model["sigma"] >= 1e-4 and model["objective"] == pytest.approx(
        fitted_objective, abs=1e-6
    )
    assert (
        objective(theta, np.geomspace(1e-4, 10, 4000)).min() > fitted_objective - 0.01
    )
    for i, unit_vector in enumerate(np.eye(len(theta))):
        slope = (predict_scaled(theta + unit_vector) - predict_scaled(theta)) / model[
            "sigma"
        ]
        ridge, lasso = (
            (1 / 25, 0) if i < 2 else (0, 20) if i < n_trend else (1 / 100, 0)
        )
        rho = (
            slope @ (y - predict_scaled(theta)) / model["sigma"]
            + slope @ slope * theta[i]
        )
        optimal_coef = (
            np.sign(rho) * max(abs(rho) - lasso, 0) / (slope @ slope + ridge + 1e-300)
        )
        assert (
            objective(theta + (optimal_coef - theta[i]) * unit_vector)
            > fitted_objective - 0.01
        )
