"""Online logistic regression that trains on batches in any order without retaining their rows.

Past rows are summarised by the count, mean and scatter matrix of each (label, stratum) group. Their loss is
approximated by that of a Gaussian with those moments. The approximation is valid for any coefficients, so a
single-class or otherwise skewed batch ends up weighted like any other. Each batch also adds a bias correction:
the difference between its exact gradient and that of its Gaussian approximation. For identically distributed
batches, the result is as good as a single fit on all rows. There is no learning rate to tune.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame

from tidefit.operators import newton
from tidefit.operators.logistic import LogisticModel
from tidefit.operators.newton import LossTerms, Moments, SolverSettings
from tidefit.operators.training import LossRequest, evaluate_loss_requests
from tidefit.operators.training_set import TrainingSet

# A ridge penalty prevents overconfidence on the first few rows, which are often separable.
# Its strength is the row count raised to this power, so it quickly becomes negligible.
_RIDGE_POWER = -1.5
_MAX_ITER = 25
_TOL = 1e-5
# A stratum is a combination of stratification feature values, each bucketed as 0, 1, 2 or 3+.
_STRATUM_VALUES = 4
_NODES, _NODE_WEIGHTS = np.polynomial.hermite_e.hermegauss(24)


@dataclass(frozen=True)
class OnlineLogistic:
    """Complete state of the online learner. Its size depends only on the features."""

    model: LogisticModel
    strata: list[str]
    groups: dict[int, Moments]
    correction: np.ndarray

    @classmethod
    def at_zero(
        cls, features: Sequence[str], strata: Sequence[str] = ()
    ) -> OnlineLogistic:
        """Create an untrained learner with all coefficients set to zero.

        ``strata`` should name at most a few features with small integer values, such as category indexes.
        """
        model = LogisticModel(list(features), 0.0, [0.0] * len(features))
        return cls(model, list(strata), {}, np.zeros(len(features) + 1))

    @property
    def moments(self) -> Moments:
        """The combined moments of all rows seen so far."""
        empty_moments = newton.compute_moments(np.empty((len(self.correction), 0)))
        return reduce(newton.merge_moments, self.groups.values(), empty_moments)

    def learn(
        self, batch_df: DataFrame, label: str, step: Column | int = 0
    ) -> OnlineLogistic:
        """Return the state after training on a batch, applying one update per distinct ``step`` value."""
        key_indices = [
            0,
            *(self.model.features.index(name) + 1 for name in self.strata),
        ]

        def compute_group_moments(
            part: int, block: np.ndarray
        ) -> Iterator[tuple[tuple[int, int], Moments]]:
            values = np.clip(block[key_indices], 0, _STRATUM_VALUES - 1).astype(int)
            group_ids = _STRATUM_VALUES ** np.arange(len(key_indices)) @ values
            return (
                (
                    (part, int(group_id)),
                    newton.compute_moments(block[:, group_ids == group_id]),
                )
                for group_id in np.unique(group_ids)
            )

        learner = self
        with TrainingSet(batch_df, self.model.features, label, step) as training_set:
            summaries = sorted(
                training_set.aggregate(
                    compute_group_moments, newton.merge_moments
                ).items()
            )
            for part in sorted({part for (part, _), _ in summaries}):
                batch_groups = {
                    group_id: Moments(*moments)
                    for (summary_part, group_id), moments in summaries
                    if summary_part == part
                }
                learner = learner._update(training_set, part, batch_groups)
        return learner

    def to_json(self) -> dict[str, Any]:
        return {
            "features": self.model.features,
            "coefficients": self.model.coefficients,
            "strata": self.strata,
            "groups": [
                [key, *(np.asarray(item).tolist() for item in group)]
                for key, group in self.groups.items()
            ],
            "correction": self.correction.tolist(),
        }

    @classmethod
    def from_json(cls, state: dict[str, Any]) -> OnlineLogistic:
        model = LogisticModel(
            state["features"], state["coefficients"][0], state["coefficients"][1:]
        )
        groups = {
            key: Moments(n, *map(np.array, rest)) for key, n, *rest in state["groups"]
        }
        return cls(model, state["strata"], groups, np.array(state["correction"]))

    def _update(
        self, training_set: TrainingSet, part: int, batch_groups: dict[int, Moments]
    ) -> OnlineLogistic:
        """Refit using the exact loss of the new rows plus the Gaussian approximation for past rows."""
        moments = reduce(newton.merge_moments, batch_groups.values(), self.moments)
        centre = np.append(0, moments.mean[1:])

        @cache
        def compute_batch_terms(point: tuple[float, ...]) -> LossTerms:
            return evaluate_loss_requests(
                training_set, [LossRequest((part,), point, tuple(moments.mean))]
            )[0]

        def compute_total_terms(point: np.ndarray) -> LossTerms:
            past_terms = _gaussian_loss_terms(self.groups.values(), point, centre)
            correction = (
                self.correction @ point,
                self.correction - centre * self.correction[0],
                0,
            )
            return LossTerms(
                *reduce(
                    newton.add_sums,
                    [compute_batch_terms(tuple(point)), past_terms, correction],
                )
            )

        settings = SolverSettings(moments.n**_RIDGE_POWER, 0.0, _MAX_ITER, _TOL)
        start = self.model.coefficients if moments.both_labels else None
        coefficients = newton.complete(
            newton.search(moments, settings, start=start), compute_total_terms
        ).coefficients
        bias = (
            compute_batch_terms(tuple(coefficients)).gradient
            - _gaussian_loss_terms(
                batch_groups.values(), np.array(coefficients), centre
            ).gradient
        )

        merged_groups = {
            key: newton.merge_moments(self.groups[key], batch_groups[key])
            for key in batch_groups.keys() & self.groups
        }
        model = LogisticModel(self.model.features, coefficients[0], coefficients[1:])
        # Store the correction for uncentred features, since the running mean changes with each batch.
        correction = self.correction + bias + centre * bias[0]
        return OnlineLogistic(
            model, self.strata, self.groups | batch_groups | merged_groups, correction
        )


def _gaussian_loss_terms(
    groups: Iterable[Moments], coefficients: np.ndarray, centre: np.ndarray
) -> LossTerms:
    """Compute the expected loss terms of single-class groups, assuming normally distributed features.

    The loss depends on a row only through its margin, so one-dimensional Gauss-Hermite quadrature is sufficient.
    """
    size = len(coefficients)
    loss = 0.0
    gradient = np.zeros(size)
    hessian = np.zeros((size, size))
    for group in groups:
        label = group.mean[0]
        mean = np.append(1, group.mean[1:])
        covariance = group.scatter / group.n
        variance = coefficients @ covariance @ coefficients
        direction = (
            covariance @ coefficients / np.sqrt(variance)
            if variance > 1e-12
            else np.zeros(size)
        )
        quadrature_points = mean + np.outer(_NODES, direction)
        weights = group.n * _NODE_WEIGHTS / _NODE_WEIGHTS.sum()
        margins = quadrature_points @ coefficients
        centred = quadrature_points - centre
        probabilities = 0.5 + 0.5 * np.tanh(0.5 * margins)
        curvatures = weights * probabilities * (1 - probabilities)
        loss += weights @ (np.logaddexp(0, margins) - label * margins)
        gradient += (weights * (probabilities - label)) @ centred
        hessian += (centred.T * curvatures) @ centred + curvatures.sum() * (
            covariance - np.outer(direction, direction)
        )
    return LossTerms(loss, gradient, hessian)
