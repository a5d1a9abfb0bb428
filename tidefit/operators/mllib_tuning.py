"""MLlib-based grid search, for wide feature vectors or when an MLlib model is required.

MLlib's solver needs many more passes than ``tuning.tune``, but each pass is linear in the number of features.
"""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import TrainValidationSplit, TrainValidationSplitModel
from pyspark.sql import Column, DataFrame

from tidefit.operators.newton import SolverSettings
from tidefit.operators.splits import SEED, TRAIN_SHARE
from tidefit.operators.vectors import VECTOR_COLUMN
from tidefit.session import run_concurrently

# Maps SolverSettings fields to MLlib param names.
_PARAMS = {
    "strength": "regParam",
    "l1_share": "elasticNetParam",
    "max_iter": "maxIter",
    "tol": "tol",
}


def build_mllib_tuner(
    label: str, grid: Sequence[SolverSettings], seed: int = SEED, parallelism: int = 8
) -> TrainValidationSplit:
    """Build an estimator that tunes by weighted F1 on a 20% holdout and refits the best candidate on all rows."""
    classifier = LogisticRegression(
        featuresCol=VECTOR_COLUMN, labelCol=label, family="binomial"
    )
    param_maps = [
        {
            classifier.getParam(_PARAMS[field]): value
            for field, value in settings._asdict().items()
        }
        for settings in grid
    ]
    return TrainValidationSplit(
        estimator=classifier,
        estimatorParamMaps=param_maps,
        evaluator=MulticlassClassificationEvaluator(labelCol=label, metricName="f1"),
        trainRatio=TRAIN_SHARE,
        parallelism=parallelism,
        seed=seed,
    )


def fit_on_fixed_split(
    tuner: TrainValidationSplit, vectors_df: DataFrame, is_fit: Column
) -> TrainValidationSplitModel:
    """Run the tuner, training candidates on rows where ``is_fit`` is true and validating where it is false.

    This replaces the tuner's random split, which depends on partitioning, and computes the vectors only once.
    A fit that reaches ``maxIter`` is reused for candidates that differ only by a stricter tolerance, since they
    would stop at the same point.
    """
    classifier = tuner.getEstimator()
    param_maps = tuner.getEstimatorParamMaps()
    resolved_params = [
        classifier.extractParamMap(param_map) for param_map in param_maps
    ]
    cached_df = vectors_df.select(
        VECTOR_COLUMN, classifier.getLabelCol(), is_fit.alias("is_fit")
    ).persist()

    candidate_groups = defaultdict(list)
    for idx in sorted(
        range(len(resolved_params)),
        key=lambda idx: -resolved_params[idx][classifier.tol],
    ):
        params_without_tol = {
            param.name: value
            for param, value in resolved_params[idx].items()
            if param != classifier.tol
        }
        candidate_groups[repr(params_without_tol)].append(idx)

    def evaluate_group(indices_by_tol_desc: list[int]) -> dict[int, float]:
        scores = {}
        for idx in indices_by_tol_desc:
            model = classifier.fit(cached_df.filter("is_fit"), param_maps[idx])
            scores[idx] = tuner.getEvaluator().evaluate(
                model.transform(cached_df.filter("NOT is_fit"))
            )
            if (
                model.summary.totalIterations
                >= resolved_params[idx][classifier.maxIter]
            ):
                return dict.fromkeys(indices_by_tol_desc, scores[idx]) | scores
        return scores

    try:
        scores_by_index = ChainMap(
            *run_concurrently(
                vectors_df.sparkSession,
                *(
                    partial(evaluate_group, group)
                    for group in candidate_groups.values()
                ),
            )
        )
        scores = [scores_by_index[idx] for idx in range(len(param_maps))]
        best_score = (
            max(scores) if tuner.getEvaluator().isLargerBetter() else min(scores)
        )
        return TrainValidationSplitModel(
            classifier.fit(cached_df, param_maps[scores.index(best_score)]), scores
        )
    finally:
        cached_df.unpersist()
