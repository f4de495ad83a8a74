"""Two time-series models, vectorized with NumPy over the batch of series in a Spark task.

``history`` has one row per series and one column per past period. ``regressors`` has one row per past and future
period and is shared by the batch. Both models return one row of forecasts per series, NaN if the history is too short.
"""

import numpy as np

_NUM_CHANGEPOINTS = 12
# Limit changepoints to this leading fraction of the history, so the final slope is estimated from enough periods.
_CHANGEPOINT_RANGE = 0.8


def _standardise(features: np.ndarray, n_observed: int) -> np.ndarray:
    """Standardize features using the observed periods, dropping those that are constant over them."""
    std = features[:n_observed].std(axis=0)
    has_variance = std > 1e-9
    return (
        features[:, has_variance] - features[:n_observed, has_variance].mean(axis=0)
    ) / std[has_variance]


def _fit_ridge(
    history: np.ndarray, design: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit a ridge regression per series and return predictions for all rows of ``design``, including future ones."""
    train_design = design[: history.shape[1]]
    return (history @ train_design) @ np.linalg.solve(
        train_design.T @ train_design + np.diag(penalties), design.T
    )


def seasonal_ar(
    history: np.ndarray, regressors: np.ndarray, season: int, memory: int
) -> np.ndarray:
    """Forecast by modeling seasonal differences with drift, regressors and lagged seasonal differences.

    The regression residuals follow a seasonal AR process with ``memory`` lags, whose own residuals follow an AR(1).
    Both use Yule-Walker estimates, which remain stable however sparse a series is.
    """
    n_series, n_observed = history.shape
    n_diffs = n_observed - season
    if n_diffs < season:
        return np.full((n_series, len(regressors) - n_observed), np.nan)

    seasonal_diffs = history[:, season:] - history[:, :-season]
    regressor_diffs = _standardise(regressors[season:] - regressors[:-season], n_diffs)
    design = np.column_stack([np.ones(len(regressor_diffs)), regressor_diffs])
    fitted = _fit_ridge(
        seasonal_diffs,
        design,
        np.r_[0.0, np.full(regressor_diffs.shape[1], 0.1 * n_diffs)],
    )

    # Left-pad the residuals with zeros so that every lag is defined.
    lags = season * np.arange(1, memory + 1)
    max_lag = lags[-1]
    observed_idx = np.arange(max_lag, max_lag + n_diffs)
    residuals = np.zeros((n_series, max_lag + len(design)))
    residuals[:, observed_idx] = seasonal_diffs - fitted[:, :n_diffs]

    autocovariance = np.stack(
        [
            (residuals[:, observed_idx] * residuals[:, observed_idx - lag]).sum(axis=1)
            for lag in (0, *lags)
        ],
        axis=1,
    )
    autocovariance[:, 0] += 1e-9
    toeplitz = autocovariance[:, abs(np.subtract.outer(range(memory), range(memory)))]
    seasonal_coefs = np.linalg.solve(toeplitz, autocovariance[:, 1:, None])[..., 0]
    shocks = residuals[:, observed_idx] - np.einsum(
        "stl,sl->st", residuals[:, observed_idx[:, None] - lags], seasonal_coefs
    )
    ar1_coef = (shocks[:, 1:] * shocks[:, :-1]).sum(axis=1) / (
        (shocks**2).sum(axis=1) + 1e-9
    )

    extended = np.pad(history, ((0, 0), (0, len(regressors) - n_observed)))
    shock = shocks[:, -1]
    for step in range(n_diffs, len(design)):
        shock = shock * ar1_coef
        residuals[:, max_lag + step] = shock + (
            seasonal_coefs * residuals[:, max_lag + step - lags]
        ).sum(axis=1)
        extended[:, step + season] = (
            extended[:, step] + fitted[:, step] + residuals[:, max_lag + step]
        )
    return extended[:, n_observed:]


def trend_and_seasons(
    history: np.ndarray, regressors: np.ndarray, harmonics: dict[float, int]
) -> np.ndarray:
    """Forecast with an additive model of piecewise linear trend, Fourier seasonality and regressor effects.

    ``harmonics`` maps each seasonal period to its number of sine and cosine pairs.
    """
    n_series, n_observed = history.shape
    if n_observed < int(max(harmonics)):
        return np.full((n_series, len(regressors) - n_observed), np.nan)

    steps = np.arange(len(regressors))
    years = steps / max(harmonics)
    changepoints = np.linspace(
        0, _CHANGEPOINT_RANGE * years[n_observed - 1], _NUM_CHANGEPOINTS + 1
    )[1:]
    angles = np.hstack(
        [
            2 * np.pi * np.outer(steps, range(1, order + 1)) / period
            for period, order in harmonics.items()
        ]
    )
    steps_per_month = max(harmonics) / 12
    penalized_blocks = [
        (np.ones((len(steps), 1)), 0.0),
        (years[:, None], 0.5 * steps_per_month),
        (np.maximum(0.0, years[:, None] - changepoints), 20.0 * steps_per_month),
        (np.hstack([np.sin(angles), np.cos(angles)]), 2.0),
        (_standardise(regressors, n_observed), 5.0),
    ]
    design = np.hstack([block for block, _ in penalized_blocks])
    penalties = np.concatenate(
        [np.full(block.shape[1], penalty) for block, penalty in penalized_blocks]
    )
    return _fit_ridge(history, design, penalties)[:, n_observed:]
