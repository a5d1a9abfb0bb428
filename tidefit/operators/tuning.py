"""Hyperparameter tuning by weighted F1 on held-out data."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tidefit.operators.newton import SolverSettings
from tidefit.operators.training import (
    EvaluationMetrics,
    FitResult,
    FitCache,
    FitRequest,
    evaluate_models,
    fit_models,
)
from tidefit.operators.training_set import TrainingSet


def settings_grid(**params: Sequence[float]) -> list[SolverSettings]:
    """Return every combination of the given ``SolverSettings`` values. The last parameter varies fastest."""
    return [
        SolverSettings(**dict(zip(params, values)))
        for values in itertools.product(*params.values())
    ]


class Holdout(NamedTuple):
    """The splits of a ``TrainingSet`` to train on, and the split to validate on."""

    learn_from: tuple[int, ...]
    judge_on: int


def k_folds(k: int) -> list[Holdout]:
    """Return the holdouts for k-fold cross-validation over splits 0 to k - 1."""
    return [
        Holdout(tuple(part for part in range(k) if part != fold), fold)
        for fold in range(k)
    ]


class Trial(NamedTuple):
    """The fit and validation metrics of one candidate on one holdout."""

    fit: FitResult
    held_out: EvaluationMetrics


@dataclass(frozen=True)
class Candidate:
    """A hyperparameter combination with its grid index and one trial per holdout."""

    number: int
    settings: SolverSettings
    trials: list[Trial]

    @property
    def mean_f1(self) -> float | None:
        """The arithmetic mean of weighted F1 across holdouts with a non-empty validation split."""
        scores = [
            trial.held_out.weighted_f1 for trial in self.trials if trial.held_out.n
        ]
        return fmean(scores) if scores else None

    def as_record(self) -> dict[str, float]:
        return {"candidate": self.number, **self.settings._asdict()}


@dataclass(frozen=True)
class TuningResult:
    """All candidates, the best candidate, and its refit on the combined training and validation data."""

    candidates: list[Candidate]
    winner: Candidate
    refit: FitResult


def tune(
    examples: TrainingSet,
    grid: Sequence[SolverSettings],
    holdouts: Sequence[Holdout],
    cache: FitCache | None = None,
) -> TuningResult:
    """Run a grid search over all holdouts and refit the candidate with the best mean F1. Ties go to the first.

    Pass one holdout for a train-validation split, or ``k_folds`` for cross-validation. The refit is
    warm-started from the best candidate's coefficients, so it needs only two or three passes.
    """
    pairs = list(itertools.product(grid, holdouts))
    fits = fit_models(
        examples,
        [FitRequest(settings, holdout.learn_from) for settings, holdout in pairs],
        cache,
    )
    metrics = evaluate_models(
        examples,
        [(fit.model, holdout.judge_on) for fit, (_, holdout) in zip(fits, pairs)],
    )
    trials = map(Trial, fits, metrics)
    candidates = [
        Candidate(index, settings, list(itertools.islice(trials, len(holdouts))))
        for index, settings in enumerate(grid)
    ]

    best = max(candidates, key=lambda candidate: candidate.mean_f1 or 0.0)
    all_parts = tuple(
        sorted(
            {
                part
                for holdout in holdouts
                for part in (*holdout.learn_from, holdout.judge_on)
            }
        )
    )
    (refit,) = fit_models(
        examples,
        [FitRequest(best.settings, all_parts, start=best.trials[0].fit.model)],
        cache,
    )
    return TuningResult(candidates, best, refit)


def tune_on_validation_rows(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    grid: Sequence[SolverSettings],
    is_train: Column,
    cache: FitCache | None = None,
) -> TuningResult:
    """Tune by training on rows where ``is_train`` is true and validating on the rest."""
    with TrainingSet(df, features, label, is_train) as examples:
        return tune(examples, grid, [Holdout(learn_from=(1,), judge_on=0)], cache)
