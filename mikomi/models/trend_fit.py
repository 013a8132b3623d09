"""Fit trend and multiplicative seasonality to one series, in NumPy inside the trend jobs' tasks.

With t scaled from 0 to 1 over the observed days, y / y_scale is modelled as

    (m + k * t + sum(delta_j * max(0, t - changepoint_j))) * (1 + sum(beta_i * term_i))

plus Gaussian noise with standard deviation sigma. The terms are yearly Fourier terms followed by
any regressors. The fit is the maximum a posteriori (MAP) estimate under normal priors on m, k,
sigma and the betas and a Laplace prior on the deltas, which keeps most trend changes at exactly 0.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import NamedTuple

import numpy as np

DAYS_PER_YEAR = 365.25
MIN_SIGMA = 1e-4
# Prior standard deviations of m and k, and of sigma.
_LINE_SCALE, _SIGMA_SCALE = 5.0, 0.5
# The fit has converged once a step lowers the objective by less than this.
_TOLERANCE = 1e-5
_MAX_STEPS = 500
# For ``cautious`` fits: the number of dates required per harmonic, and the weight of the noise
# prior in pseudo-observations.
_DATES_PER_HARMONIC = 7
_NOISE_PRIOR_WEIGHT = 4


class TrendSettings(NamedTuple):
    """Model structure and priors. Changepoints are evenly spaced within ``changepoint_range``.

    Trend and regressors are fitted jointly unless ``trend_first`` is set, which fits the trend
    alone and then holds it fixed. This underestimates the regressor effects, but prevents a
    regressor that increases over time, such as a shop's age, from absorbing growth that would be
    lost when it is held at its mean.

    ``cautious`` adds regularisation for short and noisy series. It caps the harmonics at what the
    series can support and adds a noise prior to prevent overfitting. ``sigma`` becomes the expected
    error of a new observation, and ``slope_error`` widens the prediction intervals as the horizon
    grows.
    """

    harmonics: int = 10
    changepoint_scale: float = 0.05
    season_scale: float = 10.0
    max_changepoints: int = 25
    changepoint_range: float = 0.8
    trend_first: bool = False
    cautious: bool = False


class RegressorScatter(NamedTuple):
    """Scatter matrices of the regressors over the observations aggregated into each equation.

    ``xy[i]`` holds the centred cross-products of the regressors with y. Their cross-products with
    each other are stored as a sparse matrix with entries (equation, a, b, total): the full matrix
    is that matrix plus its transpose, minus the outer product of ``shift[i]`` with itself.
    """

    xy: np.ndarray
    shift: np.ndarray
    equation: np.ndarray
    a: np.ndarray
    b: np.ndarray
    total: np.ndarray

    def times(self, effects: np.ndarray) -> np.ndarray:
        """Multiply each equation's scatter matrix by ``effects``."""
        product = -self.shift * (self.shift @ effects)[:, None]
        for row, column in ((self.a, self.b), (self.b, self.a)):
            flat_idx = self.equation * len(effects) + row
            product.flat += np.bincount(
                flat_idx, self.total * effects[column], product.size
            )
        return product

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the equations' scatter matrices."""
        dim = self.xy.shape[1]
        half = np.bincount(
            self.a * dim + self.b, self.total * weights[self.equation], dim**2
        )
        total = (self.shift.T * -weights) @ self.shift
        total += half.reshape(dim, dim)
        total += half.reshape(dim, dim).T
        return total


class Equations(NamedTuple):
    """A series' ``n`` observations, aggregated into weighted equations with the same squared error.

    Equation i models y[i] as trend(day[i]) * (weight[i] * (1 + season(day[i])) + x[i] @ effects).
    ``scatter`` is the squared error not captured by the equations, and ``peak`` is the largest
    absolute value observed. If ``spread`` is set, the effects can explain part of ``scatter``.
    """

    day: np.ndarray
    weight: np.ndarray
    y: np.ndarray
    x: np.ndarray
    n: int
    scatter: float
    peak: float
    spread: RegressorScatter | None = None


def fit_trend(equations: Equations, settings: TrendSettings) -> dict:
    """Return the parameters that minimise ``objective``, the negative log posterior."""
    if settings.cautious:
        max_harmonics = (len(np.unique(equations.day)) - 3) // _DATES_PER_HARMONIC
        settings = settings._replace(
            harmonics=max(0, min(settings.harmonics, max_harmonics))
        )
    problem = _TrendObjective(equations, settings)
    if settings.trend_first and equations.x.size:
        reduced = _TrendObjective(
            equations._replace(x=equations.x[:, :0], spread=None), settings
        )
        theta, converged = reduced.descend(reduced.start(), reduced.improve)
        padded = np.pad(theta, (0, equations.x.shape[1]))
        theta, effects_converged = problem.descend(padded, problem.improve_betas)
        converged = converged and effects_converged
    else:
        theta, converged = problem.descend(problem.start(), problem.improve)
    (objective, variance), slope_variance = problem.evaluate(theta), 0.0
    if settings.cautious:
        variance, slope_variance = problem.prediction_errors(theta)
    trend_params, betas = np.split(theta, [problem.n_trend])
    return {
        "y_scale": problem.y_scale,
        "changepoints": problem.changepoints,
        "m": trend_params[0],
        "k": trend_params[1],
        "deltas": trend_params[2:],
        "betas": betas[: 2 * settings.harmonics],
        "effects": betas[2 * settings.harmonics :],
        "sigma": max(np.sqrt(variance), MIN_SIGMA),
        "slope_error": np.sqrt(slope_variance),
        "fit_rmse": problem.y_scale * np.sqrt(problem.error(theta) / problem.n),
        "objective": objective,
        "converged": converged,
    }


def _cache_last_result(method: Callable) -> Callable:
    """Cache a method's result for the latest theta, which each step evaluates several times."""

    @wraps(method)
    def wrapper(problem: _TrendObjective, theta: np.ndarray):
        cache_key = theta.tobytes()
        cached = problem.answers.get(method)
        if cached is None or cached[0] != cache_key:
            cached = problem.answers[method] = cache_key, method(problem, theta)
        return cached[1]

    return wrapper


class _TrendObjective:
    """The objective as a function of theta = (m, k, deltas, betas), with sigma profiled out."""

    def __init__(self, equations: Equations, settings: TrendSettings):
        day = equations.day.astype(float)
        self.answers = {}
        days = np.unique(day)
        t = (day - days[0]) / (days[-1] - days[0])
        max_idx = max(int(settings.changepoint_range * len(days)) - 1, 0)
        n_deltas = min(settings.max_changepoints, max_idx)
        indices = np.rint(
            np.arange(1, n_deltas + 1) * max_idx / max(n_deltas, 1)
        ).astype(int)
        self.changepoints = (days[indices] - days[0]) / (days[-1] - days[0])
        self.ramps = np.column_stack(
            [t**0, t, np.maximum(t[:, None] - self.changepoints, 0)]
        )

        angles = np.outer(day, np.arange(1, settings.harmonics + 1)) * (
            2 * np.pi / DAYS_PER_YEAR
        )
        fourier = np.dstack([np.sin(angles), np.cos(angles)]).reshape(
            len(day), 2 * angles.shape[1]
        )
        self.terms = np.hstack([fourier * equations.weight[:, None], equations.x])

        self.y_scale = equations.peak or 1.0
        self.y = equations.y / self.y_scale
        self.weight = equations.weight
        self.n = float(equations.n)
        self.scatter = equations.scatter / self.y_scale / self.y_scale
        self.n_trend, block_sizes = 2 + n_deltas, [2, n_deltas, self.terms.shape[1]]
        self.ridge = np.repeat(
            [_LINE_SCALE**-2, 0, settings.season_scale**-2], block_sizes
        )
        self.lasso = np.repeat([0, 1 / settings.changepoint_scale, 0], block_sizes)

        self.effects = slice(self.n_trend + fourier.shape[1], None)
        self.spread = equations.spread
        if self.spread:
            self.spread = self.spread._replace(xy=self.spread.xy / self.y_scale)

        self.sign = np.sign(self.y @ self.weight)
        constant_sse = np.sum((self.y - self.sign * self.weight) ** 2) + self.scatter
        self.is_constant = constant_sse < 1e-24 * self.n
        self.prior_n = _NOISE_PRIOR_WEIGHT if settings.cautious else 0
        self.prior_error = self.prior_n and self.prior_n * self._rigid_variance()

    def start(self) -> np.ndarray:
        """Return the initial theta: a least-squares line, or an exact fit for a constant series."""
        theta = np.zeros(len(self.ridge))
        if self.is_constant:
            theta[0] = self.sign
        else:
            theta[:2] = np.linalg.lstsq(
                self.ramps[:, :2] * self.weight[:, None], self.y
            )[0]
        return theta

    def error(self, theta: np.ndarray) -> float:
        """Return the sum of squared errors over all observations."""
        trend, factor = self._parts(theta)
        scatter = self.scatter
        effects = theta[self.effects]
        if self.spread:
            explained = 2 * trend @ self.spread.xy - trend**2 @ self._moved(theta)
            scatter = max(scatter - explained @ effects, 0)
        return np.add.reduce(np.square(self.y - trend * factor)) + scatter

    @_cache_last_result
    def evaluate(self, theta: np.ndarray) -> tuple[float, float]:
        """Return the objective and the sigma^2 that minimises it (the root of a quadratic)."""
        sse = self.error(theta) + self.prior_error
        n = self.n + self.prior_n
        optimal_variance = 2 * sse / (n + np.sqrt(n**2 + 4 * sse / _SIGMA_SCALE**2))
        variance = max(optimal_variance, MIN_SIGMA**2)
        noise_term = sse / variance + n * np.log(variance) + variance / _SIGMA_SCALE**2
        return (noise_term + self.ridge @ theta**2) / 2 + self.lasso @ np.abs(
            theta
        ), variance

    def prediction_errors(self, theta: np.ndarray) -> tuple[float, float]:
        """Estimate the predictive variance and slope variance, with regressors at their means.

        Each fitted parameter reduces the residual variance and adds the same amount to the
        predictive variance (Akaike's final prediction error). Growth attributed to regressors is
        omitted from predictions, so it counts as slope error.
        """
        theta_at_means = theta.copy()
        design = self._rigid_columns()
        theta_at_means[self.effects] = 0
        n_params = min(np.count_nonzero(theta_at_means), self.n)
        noise = (self.error(theta_at_means) + self.prior_error) / (
            self.n - n_params + self.prior_n
        )
        variance = noise * (1 + n_params / self.n)
        slope_variance = (
            variance * np.linalg.pinv(design.T @ design, hermitian=True)[1, 1]
        )
        contribution = np.multiply(*self._parts(theta)) - np.multiply(
            *self._parts(theta_at_means)
        )
        slope_bias = np.linalg.lstsq(design[:, :2], contribution)[0][1]
        # The residuals already include 1/12 of the squared bias, but the error at t = 1 is 1/4.
        return variance + slope_bias**2 / 6, slope_variance + slope_bias**2

    def descend(self, theta: np.ndarray, step_fn: Callable) -> tuple[np.ndarray, bool]:
        """Iterate ``step_fn`` until convergence or the step limit; return (theta, converged)."""
        if self.is_constant:
            return theta, True
        objective, variance = self.evaluate(theta)
        for _ in range(_MAX_STEPS):
            theta = step_fn(theta, variance)
            previous = objective
            objective, variance = self.evaluate(theta)
            if previous - objective < _TOLERANCE:
                return theta, True
        return theta, False

    def improve(self, theta: np.ndarray, variance: float) -> np.ndarray:
        """Take one proximal Gauss-Newton step with a backtracking line search."""
        trend, factor = self._parts(theta)
        jac = np.concatenate(
            [self.ramps * factor[:, None], self.terms * trend[:, None]], axis=1
        )
        hessian = jac.T @ jac
        neg_gradient = jac.T @ (self.y - trend * factor)
        if self.spread:
            self._add_spread(theta, hessian, neg_gradient)
        hessian /= variance
        diagonal = _diagonal_view(hessian)
        diagonal += 1e-12 * diagonal + 1e-12
        rhs = neg_gradient / variance + hessian @ theta
        diagonal += self.ridge
        target = self._solve(hessian, rhs, theta)
        del hessian, diagonal
        objective, _ = self.evaluate(theta)
        for halvings in range(30):
            candidate = self.improve_betas(
                theta + (target - theta) / 2**halvings, variance
            )
            if self.evaluate(candidate)[0] <= objective:
                return candidate
        return theta

    def improve_betas(self, theta: np.ndarray, variance: float) -> np.ndarray:
        """Return ``theta`` with the betas refitted by ridge regression, holding the trend fixed."""
        trend, _ = self._parts(theta)
        jac = self.terms * trend[:, None]
        gram = jac.T @ jac
        rhs = jac.T @ (self.y - trend * self.weight)
        if self.spread:
            effect_idx = slice(self.effects.start - self.n_trend, None)
            gram[effect_idx, effect_idx] += self.spread.weighted(trend**2)
            rhs[effect_idx] += trend @ self.spread.xy
        diagonal = _diagonal_view(gram)
        diagonal += variance * self.ridge[self.n_trend :] + 1e-15 * diagonal
        return np.concatenate([theta[: self.n_trend], np.linalg.solve(gram, rhs)])

    def _solve(
        self, hessian: np.ndarray, rhs: np.ndarray, theta: np.ndarray
    ) -> np.ndarray:
        """Return ``theta`` with the optimal trend parameters for this step.

        The betas are eliminated only once, via the Schur complement, regardless of their number.
        """
        trend_idx = slice(self.n_trend)
        beta_idx = slice(self.n_trend, None)
        multipliers = np.linalg.solve(
            hessian[beta_idx, beta_idx], hessian[beta_idx, trend_idx]
        ).T
        reduced_hessian = (
            hessian[trend_idx, trend_idx] - multipliers @ hessian[beta_idx, trend_idx]
        )
        reduced_rhs = rhs[trend_idx] - multipliers @ rhs[beta_idx]
        trend = _solve_lasso(
            reduced_hessian, reduced_rhs, self.lasso[trend_idx], theta[trend_idx]
        )
        return np.concatenate([trend, theta[beta_idx]])

    def _add_spread(
        self, theta: np.ndarray, hessian: np.ndarray, neg_gradient: np.ndarray
    ) -> None:
        """Add the Gauss-Newton terms for within-equation residuals, dy - trend * dx @ effects."""
        (trend, _), trend_idx, effect_idx = (
            self._parts(theta),
            slice(self.n_trend),
            self.effects,
        )
        products = self._moved(theta)
        residual_xy = self.spread.xy - trend[:, None] * products
        cross_block = (self.ramps.T * trend) @ products
        hessian[trend_idx, trend_idx] += (
            self.ramps.T * (products @ theta[effect_idx])
        ) @ self.ramps
        hessian[trend_idx, effect_idx] += cross_block
        hessian[effect_idx, trend_idx] += cross_block.T
        hessian[effect_idx, effect_idx] += self.spread.weighted(trend**2)
        neg_gradient[trend_idx] += self.ramps.T @ (residual_xy @ theta[effect_idx])
        neg_gradient[effect_idx] += trend @ residual_xy

    def _rigid_columns(self) -> np.ndarray:
        fourier = self.terms[:, : self.effects.start - self.n_trend]
        return np.hstack([self.ramps[:, :2] * self.weight[:, None], fourier])

    def _rigid_variance(self) -> float:
        """Estimate the noise variance around a linear trend plus harmonics.

        The number of terms is chosen by generalised cross-validation.
        """
        design, fits = self._rigid_columns(), []
        for n_terms in (1, *range(2, design.shape[1] + 1, 2)):
            if dof := self.n - n_terms:
                fitted = (
                    design[:, :n_terms]
                    @ np.linalg.lstsq(design[:, :n_terms], self.y)[0]
                )
                variance = (np.sum((self.y - fitted) ** 2) + self.scatter) / dof
                fits.append((variance / dof, variance))
        return min(fits)[1]

    @_cache_last_result
    def _moved(self, theta: np.ndarray) -> np.ndarray:
        return self.spread.times(theta[self.effects])

    @_cache_last_result
    def _parts(self, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            self.ramps @ theta[: self.n_trend],
            self.weight + self.terms @ theta[self.n_trend :],
        )


def _diagonal_view(matrix: np.ndarray) -> np.ndarray:
    """Return a writable view of the diagonal of a contiguous square ``matrix``."""
    return matrix.ravel("K")[:: len(matrix) + 1]


def _solve_lasso(hessian, rhs, penalty, start) -> np.ndarray:
    """Minimise x @ hessian @ x / 2 - rhs @ x + penalty @ abs(x) with an active-set method."""
    x = start.copy()
    signs = np.sign(start) * (penalty > 0)
    is_unpenalised = penalty == 0
    for _ in range(4 * len(x)):
        (active,) = np.logical_or(is_unpenalised, signs).nonzero()
        target = np.zeros(len(x))
        active_hessian = hessian.take(active, 0).take(active, 1)
        target[active] = np.linalg.solve(
            active_hessian, (rhs - penalty * signs)[active]
        )
        (sign_changes,) = (target * signs < 0).nonzero()
        if len(sign_changes):
            step_sizes = x[sign_changes] / (x - target)[sign_changes]
            x += step_sizes.min() * (target - x)
            leaving_idx = sign_changes[step_sizes.argmin()]
            x[leaving_idx] = signs[leaving_idx] = 0
            continue
        x, neg_gradient = target, rhs - hessian @ target
        neg_gradient[active] = 0
        entering_idx = (np.abs(neg_gradient) - penalty).argmax()
        if abs(neg_gradient[entering_idx]) <= penalty[entering_idx] * (1 + 1e-4):
            break
        signs[entering_idx] = np.sign(neg_gradient[entering_idx])
    return x
