"""Additive model for a daily series: piecewise linear trend plus weekly and yearly seasonality.

Follows Taylor and Letham, "Forecasting at Scale" (2018). The fit is the posterior mode and the
prediction interval has a closed form, so no sampling is needed and results are deterministic. Dates
are represented as days since 1970-01-01.
"""

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

_WEEK = (7, 3)
_YEAR = (365.25, 10)
_MAX_CHANGEPOINTS = 25
_CHANGEPOINT_HISTORY_SHARE = 0.8

# Prior standard deviations, with demand scaled to at most 1 and the history scaled to length 1.
_LINE_PRIOR = 5.0
_WEEKLY_PRIOR = 10.0
_YEARLY_PRIOR = 0.1

_MIN_VARIANCE = 1e-10
_MIN_RELATIVE_MARGIN = 1e-9
_MAX_VARIANCE_UPDATES = 30
_MAX_LASSO_STEPS = 20 * _MAX_CHANGEPOINTS


@dataclass(frozen=True)
class FittedModel:
    """Fitted parameters for one series, in demand units and days.

    ``converged`` is false if fitting stopped at an iteration limit.
    """

    first_day: int
    last_day: int
    level: float
    slope: float
    changepoints: np.ndarray
    slope_changes: np.ndarray
    weekly: np.ndarray
    yearly: np.ndarray
    residuals: np.ndarray
    converged: bool

    def predict(self, days: np.ndarray, interval_width: float) -> dict[str, np.ndarray]:
        """Return the components, their sum ``yhat`` and its central prediction interval per day."""
        trend_adjustment = _hinge_features(days, self.changepoints) @ self.slope_changes
        trend = self.level + self.slope * (days - self.first_day) + trend_adjustment
        weekly = _fourier_features(days, *_WEEK) @ self.weekly
        yearly = _fourier_features(days, _YEAR[0], len(self.yearly) // 2) @ self.yearly
        yhat = trend + weekly + yearly
        margins = self._margins(days, interval_width)
        lower_margin, upper_margin = np.maximum(
            margins, _MIN_RELATIVE_MARGIN * np.abs(yhat)
        )
        return {
            "yhat": yhat,
            "yhat_lower": yhat - lower_margin,
            "yhat_upper": yhat + upper_margin,
            "trend": trend,
            "weekly": weekly,
            "yearly": yearly,
        }

    def _margins(self, days: np.ndarray, interval_width: float) -> np.ndarray:
        """Return the lower and upper margins of the prediction interval as two rows."""
        z = NormalDist().inv_cdf((1 + interval_width) / 2)
        # Assume Gaussian noise, but widen the interval if residuals would fall outside it at twice
        # the nominal rate. Each side widens only as far as the residuals it has to cover.
        sorted_residuals = self.residuals[
            np.argsort(np.abs(self.residuals), kind="stable")
        ]
        tail_count = min(
            max(int(2 * (1 - interval_width) * len(sorted_residuals)), 1),
            len(sorted_residuals),
        )
        covered = sorted_residuals[: len(sorted_residuals) - tail_count + 1]
        noise_margins = np.maximum(
            [[-covered.min()], [covered.max()]],
            z * np.sqrt(np.mean(sorted_residuals**2)),
        )
        # Assume future slope changes have the historical frequency and magnitude. Laplace changes
        # of mean magnitude b at rate r add a variance of 2 r b^2 h^3 / 3 after h days.
        rate = len(self.changepoints) / max(self.last_day - self.first_day, 1)
        mean_abs_change = np.abs(self.slope_changes).mean() if rate else 0.0
        horizon = np.maximum(days - self.last_day, 0.0)
        return np.hypot(
            noise_margins, z * mean_abs_change * np.sqrt(2 * rate * horizon**3 / 3)
        )


def fit(
    days: np.ndarray, demand: np.ndarray, prior_scale: float, use_yearly: bool
) -> FittedModel:
    """Fit a series sorted by day. A larger ``prior_scale`` makes the trend more flexible."""
    first_day, last_day = int(days[0]), int(days[-1])
    span = max(last_day - first_day, 1)
    y_scale = np.abs(demand).max() or 1.0
    changepoints = _select_changepoints(days)
    yearly_order = _YEAR[1] if use_yearly else 0

    smooth_features = np.column_stack(
        [
            np.ones(len(days)),
            (days - first_day) / span,
            _fourier_features(days, *_WEEK),
            _fourier_features(days, _YEAR[0], yearly_order),
        ]
    )
    # Regularize higher yearly harmonics more strongly to prevent oscillation across data gaps.
    yearly_priors = _YEARLY_PRIOR / np.repeat(np.arange(1, yearly_order + 1), 2)
    priors = np.concatenate(
        [[_LINE_PRIOR] * 2, [_WEEKLY_PRIOR] * (2 * _WEEK[1]), yearly_priors]
    )
    hinge_features = _hinge_features(days, changepoints) / span
    mode = _find_posterior_mode(
        smooth_features, priors, hinge_features, prior_scale, demand / y_scale
    )
    weights, slope_changes, residuals, converged = mode

    (level, slope), weekly, yearly = np.split(weights * y_scale, [2, 2 + 2 * _WEEK[1]])
    return FittedModel(
        first_day=first_day,
        last_day=last_day,
        level=level,
        slope=slope / span,
        changepoints=changepoints,
        slope_changes=slope_changes * y_scale / span,
        weekly=weekly,
        yearly=yearly,
        residuals=residuals * y_scale,
        converged=converged,
    )


def _select_changepoints(days: np.ndarray) -> np.ndarray:
    """Select evenly spaced observed days as changepoints, excluding the most recent history."""
    last_index = max(int(len(days) * _CHANGEPOINT_HISTORY_SHARE) - 1, 0)
    positions = np.linspace(0, last_index, min(_MAX_CHANGEPOINTS, last_index) + 1)
    return days[positions.round().astype(int)[1:]]


def _hinge_features(days: np.ndarray, changepoints: np.ndarray) -> np.ndarray:
    return np.maximum(days[:, None] - changepoints, 0.0)


def _fourier_features(days: np.ndarray, period: float, order: int) -> np.ndarray:
    """Return interleaved cosine and sine columns for the first ``order`` harmonics."""
    fundamental = np.exp(2j * np.pi * (days % period) / period)
    return np.cumprod(np.repeat(fundamental[:, None], order, axis=1), axis=1).view(
        np.float64
    )


def _find_posterior_mode(
    smooth_features: np.ndarray,
    priors: np.ndarray,
    hinge_features: np.ndarray,
    prior_scale: float,
    y: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Return the MAP weights and slope changes, the residuals and whether the fit converged.

    Weights have normal priors and slope changes have a Laplace prior. For a fixed noise variance,
    the smooth terms form a ridge regression and can be eliminated, leaving a small lasso problem in
    the slope changes. The solver alternates between solving it and updating the variance.
    """
    targets = np.column_stack([hinge_features, y])
    smooth_gram = smooth_features.T @ smooth_features
    cross_gram = smooth_features.T @ targets
    targets_gram = targets.T @ targets
    variance = max(y.var(), _MIN_VARIANCE)
    slope_changes = np.zeros(hinge_features.shape[1])
    for _ in range(_MAX_VARIANCE_UPDATES):
        ridge_coefs = np.linalg.solve(
            smooth_gram + np.diag(variance / priors**2), cross_gram
        )
        reduced_gram = targets_gram - cross_gram.T @ ridge_coefs
        slope_changes, is_optimal = _solve_lasso(
            reduced_gram[:-1, :-1],
            reduced_gram[:-1, -1],
            variance / prior_scale,
            slope_changes,
        )
        weights = ridge_coefs[:, -1] - ridge_coefs[:, :-1] @ slope_changes
        residuals = y - smooth_features @ weights - hinge_features @ slope_changes
        previous_variance = variance
        variance = max(residuals @ residuals / len(y), _MIN_VARIANCE)
        if abs(variance - previous_variance) < 0.01 * previous_variance:
            return weights, slope_changes, residuals, is_optimal
    return weights, slope_changes, residuals, False


def _solve_lasso(
    gram: np.ndarray, target: np.ndarray, penalty: float, start: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Minimize ``x'Gx/2 - t'x + penalty * |x|`` by feature-sign search (Lee et al., 2007).

    Returns the final ``x`` and whether it is optimal.
    """
    x, signs = start.copy(), np.sign(start)
    for _ in range(_MAX_LASSO_STEPS):
        active = np.flatnonzero(signs)
        candidate = np.linalg.solve(
            gram[active][:, active], target[active] - penalty * signs[active]
        )
        flips_sign = candidate * signs[active] < 0
        if flips_sign.any():
            current = x[active]
            step_sizes = current[flips_sign] / (current - candidate)[flips_sign]
            x[active] = current + step_sizes.min() * (candidate - current)
            leaving_index = active[flips_sign][step_sizes.argmin()]
            x[leaving_index] = signs[leaving_index] = 0
            continue
        x[active] = candidate
        neg_gradient = np.where(signs == 0, target - gram @ x, 0)
        if np.abs(neg_gradient).max(initial=0) <= penalty * (1 + 1e-6):
            return x, True
        entering_index = np.abs(neg_gradient).argmax()
        signs[entering_index] = np.sign(neg_gradient[entering_index])
    return x, False
