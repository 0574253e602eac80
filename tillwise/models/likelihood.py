"""Maximum likelihood estimation for models that MLlib lacks, with Spark doing the aggregation."""

import math
import warnings
from collections.abc import Callable, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.reshape import union_all

# These values are in log-parameter space.
_FINITE_DIFF_STEP = 1e-3
_MAX_STEP_SIZE = 1.0
_PRIOR_VARIANCE = 10.0


class LikelihoodTerm(NamedTuple):
    """Rows with a ``weight``, and their per-row log-likelihood as a function of the parameters."""

    rows: DataFrame
    log_likelihood: Callable[..., Column]


def log_gamma(x: Column) -> Column:
    """Approximate log-gamma for positive x using Stirling's series, with an error below 1e-7."""
    z = x + 4
    series = (
        (z - 0.5) * F.ln(z) - z + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    )
    return series + math.log(2 * math.pi) / 2 - F.ln(x * (x + 1) * (x + 2) * (x + 3))


def _finite_diff_offsets(num_params: int) -> np.ndarray:
    """Return the finite-difference offsets for estimating the gradient and Hessian.

    In order: zero, forward on each axis, backward on each axis, and forward on each pair of axes.
    """
    axes = np.eye(num_params)
    return _FINITE_DIFF_STEP * np.array(
        [np.zeros(num_params), *axes, *-axes, *map(sum, combinations(axes, 2))]
    )


def _newton_step(values: np.ndarray, num_params: int) -> np.ndarray:
    """Compute a Newton ascent step from the objective values at ``_finite_diff_offsets``."""
    (centre,), forward, backward, cross_values = np.split(
        values, [1, 1 + num_params, 1 + 2 * num_params]
    )
    gradient = (forward - backward) / (2 * _FINITE_DIFF_STEP)
    hessian = np.diag(forward - 2 * centre + backward)
    for (i, j), cross_value in zip(combinations(range(num_params), 2), cross_values):
        hessian[i, j] = hessian[j, i] = cross_value - forward[i] - forward[j] + centre
    # Use absolute eigenvalues so that the step is an ascent direction even near a saddle point.
    eigenvalues, eigenvectors = np.linalg.eigh(hessian / _FINITE_DIFF_STEP**2)
    step = eigenvectors @ (
        eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-9)
    )
    return step / max(1.0, np.abs(step).max() / _MAX_STEP_SIZE)


def maximize_likelihood(
    terms: Sequence[LikelihoodTerm],
    start: Sequence[float],
    tolerance: float = 0.01,
    max_passes: int = 30,
) -> list[float]:
    """Find the positive parameters that maximize the likelihood of ``terms`` by Newton's method.

    Each pass evaluates a few nearby points in a single aggregation. A weak prior centred on
    ``start`` keeps the estimates finite when the data is uninformative. If the fit does not
    converge within ``max_passes``, this warns and returns the best parameters so far.
    """
    num_params, log_start = len(start), np.log(start)
    parameters = [F.get("parameters", i) for i in range(num_params)]
    weighted_exprs = [
        (F.col("weight") * t.log_likelihood(*parameters)).alias("height") for t in terms
    ]

    def evaluate_objective(centre: np.ndarray) -> np.ndarray:
        points = centre + _finite_diff_offsets(num_params)
        exploded_points = F.posexplode(F.lit(np.exp(points).tolist())).alias(
            "point", "parameters"
        )
        evaluated = union_all(
            term.rows.select("*", exploded_points).select("point", expr)
            for term, expr in zip(terms, weighted_exprs)
        )
        sums = dict(evaluated.groupBy("point").agg(F.sum("height")).collect())
        penalty = ((points - log_start) ** 2).sum(axis=1) / (2 * _PRIOR_VARIANCE)
        return np.array([sums.get(i, 0.0) for i in range(len(points))]) - penalty

    best_point = log_start
    best_value = -np.inf
    step = np.zeros(num_params)
    for _ in range(max_passes):
        values = evaluate_objective(best_point + step)
        if values[0] >= best_value:
            best_point = best_point + step
            best_value = values[0]
            step = _newton_step(values, num_params)
            if np.abs(step).max() < tolerance:
                return np.exp(best_point + step).tolist()
        else:
            step /= 4
    warnings.warn(
        f"the fit has not converged after {max_passes} passes", RuntimeWarning, 2
    )
    return np.exp(best_point).tolist()
