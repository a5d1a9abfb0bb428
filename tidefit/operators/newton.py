"""Numerical routines for fitting elastic-net logistic regression from aggregated statistics.

A fit needs only two aggregates of the data, ``Moments`` and ``LossTerms``. Tasks compute them per
partition and Spark merges them; ``search`` only does the small-matrix algebra between passes.
The solver is proximal Newton (Lee, Sun and Saunders, 2014), which converges in about five passes
over the data where a quasi-Newton method takes thirty to fifty.

The objective matches MLlib's: the mean log-loss plus ``strength * (l1_share * |v|_1 + (1 - l1_share) *
|v|^2 / 2)``, where v is each weight times its feature's sample standard deviation.

A *block* is a matrix with one column per example: the label in row 0 and the features below.
Coefficient vectors likewise hold the intercept first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator
from typing import NamedTuple

import numpy as np

_STEP_SIZES = [0.5**halvings for halvings in range(20)]
_ROUNDING_TOLERANCE = 1e-13
# Keeps the Newton step finite when features are collinear, without changing the optimum.
_DAMPING = 1e-10


class SolverSettings(NamedTuple):
    """Regularisation parameters and stopping criteria.

    The solver stops after ``max_iter`` iterations, or once the predicted relative improvement is below ``tol``.
    """

    strength: float = 0.01
    l1_share: float = 0.25
    max_iter: int = 100
    tol: float = 1e-7


class Moments(NamedTuple):
    """Row count, means, scatter matrix, minima and maxima of the label and the features."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def positives(self) -> int:
        return round(self.n * self.mean[0])

    @property
    def both_labels(self) -> bool:
        return bool(self.low[0] < self.high[0])


class LossTerms(NamedTuple):
    """The summed log-loss with its gradient and Hessian, for mean-centred features."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


class Solution(NamedTuple):
    """Coefficients on the original feature scale, their mean log-loss and the objective at each iteration."""

    coefficients: list[float]
    log_loss: float | None
    history: list[float]


SolverGenerator = Generator[np.ndarray, LossTerms, Solution]


def compute_moments(block: np.ndarray) -> Moments:
    n = block.shape[1]
    mean = block.sum(axis=1) / max(n, 1)
    centred = block - mean[:, None]
    return Moments(
        n,
        mean,
        centred @ centred.T,
        block.min(1, initial=np.inf),
        block.max(1, initial=-np.inf),
    )


def merge_moments(first: tuple, second: tuple) -> Moments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    a, b = Moments(*first), Moments(*second)
    delta = b.mean - a.mean
    weight_b = b.n / max(a.n + b.n, 1)
    scatter = a.scatter + b.scatter + np.outer(delta, delta) * a.n * weight_b
    return Moments(
        a.n + b.n,
        a.mean + delta * weight_b,
        scatter,
        np.minimum(a.low, b.low),
        np.maximum(a.high, b.high),
    )


def add_sums(first: tuple, second: tuple) -> tuple:
    return tuple(a + b for a, b in zip(first, second))


def compute_margins(block: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return coefficients[0] + coefficients[1:] @ block[1:]


def summed_log_loss(labels: np.ndarray, margins: np.ndarray) -> float:
    return float(
        (
            np.log1p(np.exp(-np.abs(margins)))
            + (np.maximum(margins, 0) - labels * margins)
        ).sum()
    )


def compute_loss_terms(
    block: np.ndarray, coefficients: np.ndarray, mean: np.ndarray
) -> LossTerms:
    labels = block[0]
    margins = compute_margins(block, coefficients)
    probabilities = 0.5 + 0.5 * np.tanh(0.5 * margins)
    design = block - mean[:, None]
    design[0] = 1
    gradient = design @ (probabilities - labels)
    design *= np.sqrt(probabilities * (1 - probabilities))
    return LossTerms(summed_log_loss(labels, margins), gradient, design @ design.T)


def search(
    moments: Moments,
    settings: SolverSettings,
    excluded_indices: tuple[int, ...] = (),
    start: list[float] | None = None,
) -> SolverGenerator:
    """Minimise the objective, yielding coefficients to evaluate and receiving their ``LossTerms`` via ``send``.

    Using a generator lets multiple solver runs share each pass over the data. If ``start`` is omitted,
    the solver starts from the best intercept-only model. Coefficients of constant features and those
    at ``excluded_indices`` are fixed at 0. Single-class data has no minimum, so the result is the
    label's smoothed log-odds with an empty history.
    """
    n, mean = moments.n, moments.mean
    if not moments.both_labels:
        log_odds = math.log((moments.positives + 0.5) / (n - moments.positives + 0.5))
        return Solution([log_odds] + [0.0] * (len(mean) - 1), None, [])

    # Optimise over the standardised coefficients of the intercept and the free features.
    free_indices = np.setdiff1d(
        np.flatnonzero(moments.low < moments.high), excluded_indices
    )
    scale = np.sqrt(np.diag(moments.scatter)[free_indices] / (n - 1))
    scale[0] = 1
    l1 = np.where(free_indices > 0, settings.strength * settings.l1_share, 0)
    l2 = np.where(free_indices > 0, settings.strength * (1 - settings.l1_share), 0)

    def to_original_scale(point: np.ndarray) -> np.ndarray:
        coefficients = np.zeros(len(mean))
        coefficients[free_indices] = point / scale
        coefficients[0] -= coefficients[1:] @ mean[1:]
        return coefficients

    def objective(point: np.ndarray, terms: LossTerms) -> float:
        return float(terms.loss / n + l1 @ np.abs(point) + l2 @ point**2 / 2)

    if start is None:
        point, terms = np.zeros(len(free_indices)), _intercept_only_loss_terms(moments)
        point[0] = math.log(mean[0] / (1 - mean[0]))
    else:
        point = np.array(start)[free_indices] * scale
        point[0] += np.dot(start[1:], mean[1:])
        terms = yield to_original_scale(point)

    history = [objective(point, terms)]
    while len(history) <= settings.max_iter:
        gradient = terms.gradient[free_indices] / scale / n + l2 * point
        hessian = terms.hessian[np.ix_(free_indices, free_indices)] / np.outer(
            scale, scale
        ) / n + np.diag(l2 + _DAMPING)
        step = (
            _minimise_quadratic(hessian, hessian @ point - gradient, l1, point) - point
        )
        predicted_decrease = (
            l1 @ (np.abs(point) - np.abs(point + step))
            - gradient @ step
            - step @ hessian @ step / 2
        )
        tolerance = (
            max(settings.tol, _ROUNDING_TOLERANCE)
            if len(history) > 1
            else _ROUNDING_TOLERANCE
        )
        if not predicted_decrease > tolerance * history[-1]:
            break
        for step_size in _STEP_SIZES:
            trial = point + step_size * step
            trial_terms = yield to_original_scale(trial)
            if objective(trial, trial_terms) < history[-1]:
                break
        else:
            break
        point, terms = trial, trial_terms
        history.append(objective(point, terms))
    return Solution(to_original_scale(point).tolist(), float(terms.loss / n), history)


def complete(
    steps: SolverGenerator, evaluate: Callable[[np.ndarray], LossTerms]
) -> Solution:
    """Run a solver generator to completion and return its solution."""
    terms = None
    try:
        while True:
            terms = evaluate(steps.send(terms))
    except StopIteration as stop:
        return stop.value


def _intercept_only_loss_terms(moments: Moments) -> LossTerms:
    """Derive the intercept-only loss terms from the moments.

    Every row has the same predicted probability, so no pass over the data is needed.
    """
    positive_rate = moments.mean[0]
    gradient = -moments.scatter[0]
    gram_matrix = moments.scatter.copy()
    gradient[0] = gram_matrix[0, :] = gram_matrix[:, 0] = 0
    gram_matrix[0, 0] = moments.n
    entropy = -(
        positive_rate * math.log(positive_rate)
        + (1 - positive_rate) * math.log1p(-positive_rate)
    )
    return LossTerms(
        moments.n * entropy, gradient, positive_rate * (1 - positive_rate) * gram_matrix
    )


def _minimise_quadratic(
    hessian: np.ndarray, linear_term: np.ndarray, l1: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return the x that minimises ``x'Hx/2 - linear_term'x + l1'|x|``.

    A coordinate descent sweep proposes the active set (the nonzero coordinates) and its signs.
    With the signs fixed, the problem is a linear system and is solved directly, which avoids slow
    convergence on correlated features. The step is truncated at the first zero crossing of a
    penalised coordinate.
    """
    x = start.copy()
    for _ in range(20 * len(x)):
        x_prev = x.copy()
        for j, row in enumerate(hessian):
            partial_residual = linear_term[j] - row @ x + row[j] * x[j]
            x[j] = (
                math.copysign(max(abs(partial_residual) - l1[j], 0), partial_residual)
                / row[j]
            )
        active = x != 0
        target = np.zeros_like(x)
        target[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (linear_term - l1 * np.sign(x))[active]
        )
        sign_changes = np.flatnonzero((x * target < 0) & (l1 > 0))
        if sign_changes.size:
            step_limits = x[sign_changes] / (x - target)[sign_changes]
            x += step_limits.min() * (target - x)
            x[sign_changes[step_limits.argmin()]] = 0
        else:
            x = target
        if np.array_equal(x, x_prev):
            break
    return x
