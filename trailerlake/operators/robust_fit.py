"""Sliding-window Huber regression with two predictors and no intercept.

Each iteration of the fit needs a median, which would cost one shuffle per iteration with Spark
aggregates. Instead, Spark groups rows into bounded blocks and NumPy fits each block's windows in
batches. The method and covariance estimate follow Huber, Robust Statistics (1981), chapter 7.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HUBER_THRESHOLD = 1.345
NORMAL_MAD = 0.6744897502
SINGULAR_RATIO = 1e-12
TOLERANCE = 1e-8
MAX_ITERATIONS = 50
# Small enough for one batch's matrices to fit in the CPU cache.
WINDOW_BATCH_SIZE = 128

ESTIMATE_COLUMNS = ("theta_1", "theta_2", "scale", "cov_11", "cov_12", "cov_22")


def fit_sliding_windows(
    blocks: DataFrame,
    keys: Sequence[str],
    order_col: str,
    window_size: int,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Regress `y` on `x1` and `x2` over sliding windows of `window_size` rows.

    A window ends at each row with a non-null `closing_x1`, which replaces that row's `x1` in that
    window only. Returns the row's `passthrough_cols`, a `singular` flag and the `ESTIMATE_COLUMNS`,
    which are null for singular windows.
    """
    input_cols = ("x1", "x2", "y", "closing_x1")
    passthrough_cols = list(passthrough_cols)

    def fit_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(order_col)
        *arrays, closing_x1 = (block[name].to_numpy() for name in input_cols)
        window_ends = np.flatnonzero(~np.isnan(closing_x1))
        estimates = np.empty((len(ESTIMATE_COLUMNS), window_ends.size))
        for batch_start in range(0, window_ends.size, WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + WINDOW_BATCH_SIZE)
            x1, x2, y = (
                sliding_window_view(array, window_size)[
                    window_ends[batch] - window_size + 1
                ]
                for array in arrays
            )
            x1[:, -1] = closing_x1[window_ends[batch]]
            estimates[:, batch] = fit_huber(x1, x2, y)
        singular = np.isnan(estimates[0])
        fits = (
            block.select(passthrough_cols)
            .take(window_ends)
            .append_column("singular", pa.array(singular))
        )
        for name, values in zip(ESTIMATE_COLUMNS, estimates):
            fits = fits.append_column(name, pa.array(values, mask=singular))
        return fits

    output_exprs = (
        "boolean(NULL) AS singular",
        *(f"double(NULL) AS {name}" for name in ESTIMATE_COLUMNS),
    )
    required_cols = dict.fromkeys([*keys, order_col, *input_cols, *passthrough_cols])
    schema = blocks.selectExpr(*passthrough_cols, *output_exprs).schema
    return blocks.select(*required_cols).groupBy(*keys).applyInArrow(fit_block, schema)


def fit_huber(x1: np.ndarray, x2: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit each input row, returning a column of `ESTIMATE_COLUMNS` values (NaN if singular)."""
    s11 = _dot(x1, x1)
    s12 = _dot(x1, x2)
    s22 = _dot(x2, x2)
    determinant = s11 * s22 - s12**2
    nonsingular = determinant > SINGULAR_RATIO * s11 * s22
    x1 = x1[nonsingular]
    x2 = x2[nonsingular]
    y = y[nonsingular]

    theta = _reweighted_least_squares(x1, x2, y)
    abs_residuals, scale = _abs_residuals_and_scale(x1, x2, y, theta)
    inverse = np.stack([s22, -s12, s11])[:, nonsingular] / determinant[nonsingular]

    estimates = np.full((len(ESTIMATE_COLUMNS), nonsingular.size), np.nan)
    estimates[:, nonsingular] = np.vstack(
        [theta, scale, inverse * _covariance_factor(abs_residuals, scale)]
    )
    return estimates


def _reweighted_least_squares(
    x1: np.ndarray, x2: np.ndarray, y: np.ndarray
) -> np.ndarray:
    theta = _least_squares(x1, x2, y, np.ones_like(y))
    active = np.arange(len(y))
    for _ in range(MAX_ITERATIONS):
        abs_residuals, scale = _abs_residuals_and_scale(x1, x2, y, theta[:, active])
        exact_fit = scale == 0
        threshold = HUBER_THRESHOLD * np.where(exact_fit, 1.0, scale)[:, None]
        new_theta = _least_squares(
            x1, x2, y, threshold / np.maximum(abs_residuals, threshold)
        )
        new_theta[:, exact_fit] = theta[:, active[exact_fit]]
        unconverged = np.abs(new_theta - theta[:, active]).max(axis=0) > TOLERANCE
        theta[:, active] = new_theta
        if not unconverged.any():
            break
        if not unconverged.all():
            active = active[unconverged]
            x1 = x1[unconverged]
            x2 = x2[unconverged]
            y = y[unconverged]
    return theta


def _least_squares(
    x1: np.ndarray, x2: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve by orthogonalising x2 against x1, which stays accurate for nearly collinear inputs."""
    weighted_x1 = weights * x1
    squared_norm = _dot(weighted_x1, x1)
    slope = _dot(weighted_x1, x2) / squared_norm
    x2_orth = x2 - slope[:, None] * x1
    weighted_x2_orth = weights * x2_orth
    theta_2 = _dot(weighted_x2_orth, y) / _dot(weighted_x2_orth, x2_orth)
    return np.stack([_dot(weighted_x1, y) / squared_norm - slope * theta_2, theta_2])


def _abs_residuals_and_scale(
    x1: np.ndarray, x2: np.ndarray, y: np.ndarray, theta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the absolute residuals and each row's median absolute deviation (MAD) scale."""
    abs_residuals = np.abs(y - theta[0][:, None] * x1 - theta[1][:, None] * x2)
    num_obs = abs_residuals.shape[1]
    middle_values = np.sort(abs_residuals, axis=1)[
        :, [(num_obs - 1) // 2, num_obs // 2]
    ]
    return abs_residuals, middle_values.mean(axis=1) / NORMAL_MAD


def _covariance_factor(abs_residuals: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Return the factor that scales the inverse of X'X to the coefficient covariance."""
    num_obs, num_params = abs_residuals.shape[1], 2
    threshold = HUBER_THRESHOLD * scale[:, None]
    clipped = np.minimum(abs_residuals, threshold)
    inlier_fraction = (abs_residuals <= threshold).mean(axis=1)
    correction = 1 + num_params / num_obs * (1 - inlier_fraction) / inlier_fraction
    return (
        (correction / inlier_fraction) ** 2
        * _dot(clipped, clipped)
        / (num_obs - num_params)
    )


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)
