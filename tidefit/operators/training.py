"""Train and evaluate multiple logistic regression models in shared passes over the data.

MLlib fits one model at a time, so a grid of 16 candidates over 3 folds scans the data about 500
times. Here each pass advances every unfinished model by one step, so the same work takes fewer
than ten scans.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tidefit.operators import newton
from tidefit.operators.logistic import LogisticModel
from tidefit.operators.newton import LossTerms, Moments, SolverSettings, Solution
from tidefit.operators.stages import StagePipeline, StageEstimator, Stage, publish_stage
from tidefit.operators.training_set import TrainingSet
from tidefit.sources.storage import Location
from tidefit.sources.versions import committed_versions, new_version


class FitRequest(NamedTuple):
    """A model to fit: solver settings, training splits, excluded features (``without``) and optional warm start."""

    settings: SolverSettings = SolverSettings()
    parts: tuple[int, ...] = (0,)
    without: tuple[str, ...] = ()
    start: LogisticModel | None = None


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its training row counts, feature ``means`` and objective history from iteration 0."""

    model: LogisticModel
    n: int
    positives: int
    log_loss: float | None
    history: list[float]
    means: dict[str, float]

    @property
    def both_labels(self) -> bool:
        """Whether training saw both classes. If not, nothing is optimised and the model predicts the observed class."""
        return bool(self.history)

    @property
    def objective(self) -> float | None:
        return self.history[-1] if self.history else None

    def as_record(self) -> dict[str, float | None]:
        return {"objective": self.objective, **self.model.as_record()}


class EvaluationMetrics(NamedTuple):
    """Confusion matrix counts and total log loss. Derived metrics are None if there are no rows."""

    tp: int = 0
    fp: int = 0
    fn: int = 0
    tn: int = 0
    summed_loss: float = 0.0

    @property
    def n(self) -> int:
        return self.tp + self.fp + self.fn + self.tn

    @property
    def log_loss(self) -> float | None:
        return self._per_row(self.summed_loss)

    @property
    def accuracy(self) -> float | None:
        return self._per_row(self.tp + self.tn)

    @property
    def weighted_f1(self) -> float | None:
        errors = self.fp + self.fn
        classes = [(self.tp + self.fn, self.tp), (self.tn + self.fp, self.tn)]
        return self._per_row(
            sum(
                support * 2 * correct / max(2 * correct + errors, 1)
                for support, correct in classes
            )
        )

    def _per_row(self, total: float) -> float | None:
        return total / self.n if self.n else None


class LossRequest(NamedTuple):
    """A request to compute ``LossTerms`` over the given splits at ``coefficients``, centred on ``mean``."""

    parts: tuple[int, ...]
    coefficients: tuple[float, ...]
    mean: tuple[float, ...]


class FitCache:
    """A persistent cache of completed fits, so a restarted job can skip them.

    An entry is reused only if the request, row count and moments all match.
    """

    def __init__(self, output: Location) -> None:
        self._output = output
        self._entries: dict[str, dict] = {}
        for version in committed_versions(output):
            self._entries = {**version.notes, **self._entries}

    def find(self, examples: TrainingSet, request: FitRequest) -> Solution | None:
        entry = self._entries.get(self._key(examples, request))
        moments = examples.moments(request.parts)
        if entry is None or entry["n"] != moments.n:
            return None
        moments_match = np.allclose(
            entry["moments"], self._summary(moments), rtol=1e-10, atol=1e-12
        )
        return Solution(*entry["solution"]) if moments_match else None

    def record(
        self, examples: TrainingSet, solutions: dict[FitRequest, Solution]
    ) -> None:
        with new_version(self._output) as version:
            for request, solution in solutions.items():
                moments = examples.moments(request.parts)
                entry = {
                    "n": moments.n,
                    "moments": self._summary(moments),
                    "solution": solution,
                }
                version.notes[self._key(examples, request)] = entry
        self._entries.update(version.notes)

    @staticmethod
    def _key(examples: TrainingSet, request: FitRequest) -> str:
        return json.dumps(
            [examples.features, request.settings, request.parts, request.without]
        )

    @staticmethod
    def _summary(moments: Moments) -> list[float]:
        return np.append(moments.mean, moments.scatter / max(moments.n, 1)).tolist()


def fit_models(
    examples: TrainingSet, requests: Sequence[FitRequest], cache: FitCache | None = None
) -> list[FitResult]:
    """Fit all requested models together, using as many passes as the slowest one needs.

    If ``cache`` is given, cached fits are reused and new fits are added as they complete.
    """
    solutions = {
        request: cache.find(examples, request) if cache else None
        for request in requests
    }
    for completed in _search_together(
        examples, [request for request, cached in solutions.items() if not cached]
    ):
        solutions.update(completed)
        if cache:
            cache.record(examples, completed)

    fits = []
    for request in requests:
        (intercept, *weights), log_loss, history = solutions[request]
        moments = examples.moments(request.parts)
        model = LogisticModel(examples.features, intercept, weights)
        means = (
            np.clip(moments.mean, moments.low, moments.high)
            if moments.n
            else moments.mean
        )
        feature_means = dict(zip(examples.features, means[1:].tolist()))
        fits.append(
            FitResult(
                model, moments.n, moments.positives, log_loss, history, feature_means
            )
        )
    return fits


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: SolverSettings = SolverSettings(),
) -> FitResult:
    """Fit a single logistic regression model on all rows."""
    with TrainingSet(df, features, label) as examples:
        return fit_models(examples, [FitRequest(settings)])[0]


def publish_model(
    encoder: Stage, fit: FitResult, output: Location, **notes: Any
) -> bool:
    """Publish the encoder and model as a pipeline if training saw both classes; otherwise keep any existing version."""
    if fit.both_labels:
        publish_stage(StagePipeline([encoder, fit.model]), output, **notes)
    else:
        logging.getLogger(__name__).warning(
            "The %d examples don't hold both labels; %s is unchanged.", fit.n, output
        )
    return fit.both_labels


def evaluate_loss_requests(
    examples: TrainingSet, requests: Sequence[LossRequest]
) -> list[LossTerms]:
    """Compute the loss terms for all requests in one pass. Duplicate requests are computed once."""
    request_ids = {
        request: request_id
        for request_id, request in enumerate(dict.fromkeys(requests))
    }
    requests_by_part: dict[int, list] = {}
    for (parts, coefficients, mean), request_id in request_ids.items():
        for part in parts:
            requests_by_part.setdefault(part, []).append(
                (request_id, np.array(coefficients), np.array(mean))
            )

    def compute_block_losses(
        part: int, block: np.ndarray
    ) -> Iterator[tuple[Hashable, tuple]]:
        for request_id, coefficients, mean in requests_by_part.get(part, ()):
            yield request_id, newton.compute_loss_terms(block, coefficients, mean)

    totals = examples.aggregate(compute_block_losses)
    return [LossTerms(*totals[request_ids[request]]) for request in requests]


def evaluate_models(
    examples: TrainingSet, trials: Sequence[tuple[LogisticModel, int]]
) -> list[EvaluationMetrics]:
    """Evaluate each model on its paired split, all in one pass."""
    coefficients_and_parts = [
        (np.array(model.coefficients), part) for model, part in trials
    ]

    def compute_block_metrics(
        part: int, block: np.ndarray
    ) -> Iterator[tuple[Hashable, tuple]]:
        actual = block[0] == 1
        for trial_id, (coefficients, eval_part) in enumerate(coefficients_and_parts):
            if eval_part == part:
                margins = newton.compute_margins(block, coefficients)
                predicted = margins > 0
                confusion_masks = [
                    predicted & actual,
                    predicted & ~actual,
                    ~predicted & actual,
                    ~predicted & ~actual,
                ]
                yield trial_id, (
                    *(int(mask.sum()) for mask in confusion_masks),
                    newton.summed_log_loss(block[0], margins),
                )

    totals = examples.aggregate(compute_block_metrics)
    return [
        EvaluationMetrics(*totals.get(trial_id, ())) for trial_id in range(len(trials))
    ]


@dataclass(eq=False)
class LogisticEstimator(StageEstimator):
    """Logistic regression on scalar feature columns, used as the final stage of a pipeline."""

    features: Sequence[str]
    label: str
    settings: SolverSettings = SolverSettings()

    def _fit(self, df: DataFrame) -> LogisticModel:
        return fit_logistic(df, self.features, self.label, self.settings).model


def _search_together(
    examples: TrainingSet, requests: Sequence[FitRequest]
) -> Iterator[dict[FitRequest, Solution]]:
    """Run all solvers in lockstep, yielding newly completed solutions before starting the next pass."""
    solvers, means = {}, {}
    for request in requests:
        moments = examples.moments(request.parts)
        excluded_indexes = tuple(
            examples.features.index(name) + 1 for name in request.without
        )
        initial_coefficients = request.start.coefficients if request.start else None
        solvers[request] = newton.search(
            moments, request.settings, excluded_indexes, initial_coefficients
        )
        means[request] = tuple(moments.mean)

    loss_terms: dict[FitRequest, LossTerms | None] = dict.fromkeys(solvers)
    while loss_terms:
        pending, completed = {}, {}
        for request, terms in loss_terms.items():
            try:
                pending[request] = LossRequest(
                    request.parts, tuple(solvers[request].send(terms)), means[request]
                )
            except StopIteration as stop:
                completed[request] = stop.value
        if completed:
            yield completed
        loss_terms = (
            dict(zip(pending, evaluate_loss_requests(examples, list(pending.values()))))
            if pending
            else {}
        )
