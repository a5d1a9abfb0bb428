"""Jobs that fit, tune and analyze the logistic regression model of survival.

Training examples are the labelled passengers after fixed preprocessing. All models fitted by a
job share one cached copy of the examples and the same few passes over it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.operators.binning import QuantileBinner
from tidefit.operators.curves import ScoreRanking
from tidefit.operators.logistic import LogisticModel, coefficient_schema
from tidefit.operators.newton import SolverSettings
from tidefit.operators.segments import fit_per_segment
from tidefit.operators.splits import KeyedSplit
from tidefit.operators.training import (
    FitCache,
    FitRequest,
    evaluate_models,
    fit_logistic,
    fit_models,
)
from tidefit.operators.training_set import TrainingSet
from tidefit.operators.tuning import (
    TuningResult,
    k_folds,
    settings_grid,
    tune,
    tune_on_validation_rows,
)
from tidefit.passengers.preparation import FEATURES, GRID, FixedPreprocessor
from tidefit.passengers.records import confirmed_outcomes
from tidefit.passengers.tables import KEY, LABEL, read_table
from tidefit.sources.local import create_local_df
from tidefit.sources.storage import Location, output_folder, scratch_tables

__all__ = [
    "logistic_fit",
    "tuning_report",
    "cross_validation_report",
    "penalty_path",
    "training_loss_history",
    "out_of_fold_scores",
    "per_segment_models",
    "feature_ablation",
    "binned_feature_model",
    "retrain_with_outcomes",
]

SETTINGS_SCHEMA = "strength double, max_iter int, tol double, l1_share double"
REGULARIZATION_PATH = settings_grid(
    strength=(0.001, 0.01, 0.1, 1.0), l1_share=(0.25, 0.75)
)
# Part indices of a training set split by KeyedSplit.is_train.
_TEST, _TRAIN = 0, 1


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic-net model to convergence on all examples and return its coefficients."""
    fit = fit_logistic(_build_preprocessor(spark, data_dir).examples(), FEATURES, LABEL)
    records = [{"n": fit.n, **fit.as_record()}] if fit.both_labels else []
    return _model_report(spark, records, "n bigint, objective double")


def tune_and_save(preprocessor: FixedPreprocessor, output: Location) -> TuningResult:
    """Run a grid search on the keyed training split, cache fits in ``finished_fits``, and save ``model``."""
    split = KeyedSplit(KEY)
    fit_cache = FitCache(output / "finished_fits")
    train_df = preprocessor.examples().filter(split.is_train())
    tuning = tune_on_validation_rows(
        train_df, FEATURES, LABEL, GRID, split.is_fit(), fit_cache
    )
    preprocessor.publish(
        tuning.refit, output / "model", chosen=tuning.winner.as_record()
    )
    return tuning


def tuning_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the sixteen candidates on a fixed validation set, report them all and refit the best.

    Each completed fit is checkpointed in ``finished_fits``, so an interrupted run resumes with the
    remaining fits. Saves the refitted model, with its imputation values and category mappings, as ``model``.
    """
    tuning = tune_and_save(
        _build_preprocessor(spark, data_dir), output_folder(spark, output_dir)
    )
    records = [
        {
            **candidate.as_record(),
            **fit.as_record(),
            "n_fit": fit.n,
            "n_validation": validation_metrics.n,
            "validation_f1": validation_metrics.weighted_f1,
            "chosen": candidate is tuning.winner,
        }
        for candidate in tuning.candidates
        for fit, validation_metrics in candidate.trials
    ]
    metrics_schema = "n_fit bigint, n_validation bigint, objective double, validation_f1 double, chosen boolean"
    return _model_report(
        spark, records, f"candidate int, {SETTINGS_SCHEMA}, {metrics_schema}"
    )


def cross_validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the best of the sixteen candidates by three-fold cross-validation and refit it.

    Checkpoints fits in ``finished_fits`` and saves ``model``, as ``tuning_report`` does.
    """
    output = output_folder(spark, output_dir)
    preprocessor = _build_preprocessor(spark, data_dir)
    split = KeyedSplit(KEY)
    with TrainingSet(
        preprocessor.examples().filter(split.is_train()), FEATURES, LABEL, split.fold()
    ) as training_set:
        tuning = tune(
            training_set, GRID, k_folds(split.folds), FitCache(output / "finished_fits")
        )
    preprocessor.publish(
        tuning.refit, output / "model", chosen=tuning.winner.as_record()
    )
    records = [
        {
            **candidate.as_record(),
            **fit.as_record(),
            "fold": fold,
            "n_held_out": validation_metrics.n,
            "fold_f1": validation_metrics.weighted_f1,
            "mean_f1": candidate.mean_f1,
            "chosen": candidate is tuning.winner,
        }
        for candidate in tuning.candidates
        for fold, (fit, validation_metrics) in enumerate(candidate.trials)
    ]
    metrics_schema = "n_held_out bigint, fold_f1 double, mean_f1 double, chosen boolean"
    return _model_report(
        spark, records, f"candidate int, fold int, {SETTINGS_SCHEMA}, {metrics_schema}"
    )


def penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularization path, showing weight shrinkage and sparsity as the penalty increases."""
    with TrainingSet(
        _build_preprocessor(spark, data_dir).examples(), FEATURES, LABEL
    ) as training_set:
        fits = fit_models(
            training_set, [FitRequest(settings) for settings in REGULARIZATION_PATH]
        )
    records = [
        {
            **settings._asdict(),
            **fit.as_record(),
            "n": fit.n,
            "log_loss": fit.log_loss,
            "n_nonzero": sum(weight != 0 for weight in fit.model.weights),
        }
        for settings, fit in zip(REGULARIZATION_PATH, fits)
        if fit.both_labels
    ]
    metrics_schema = "n bigint, objective double, log_loss double, n_nonzero int"
    return _model_report(
        spark, records, f"strength double, l1_share double, {metrics_schema}"
    )


def training_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the objective over ten iterations to check whether the grid's iteration limits are sufficient.

    If the fit converges early, the history is padded with its last value.
    """
    settings = SolverSettings(max_iter=max(candidate.max_iter for candidate in GRID))
    fit = fit_logistic(
        _build_preprocessor(spark, data_dir).examples(), FEATURES, LABEL, settings
    )
    history = fit.history + fit.history[-1:] * (
        settings.max_iter + 1 - len(fit.history)
    )
    records = [
        {
            "iteration": iteration,
            "n": fit.n,
            "start_objective": history[0],
            "objective": objective,
        }
        for iteration, objective in enumerate(history)
    ]
    return create_local_df(
        spark,
        records,
        "iteration int, n bigint, start_objective double, objective double",
    )


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every example with a model fitted on the other two folds, so all scores are out-of-sample."""
    split = KeyedSplit(KEY)
    examples_df = (
        _build_preprocessor(spark, data_dir).examples().withColumn("fold", split.fold())
    )
    with TrainingSet(examples_df, FEATURES, LABEL, F.col("fold")) as training_set:
        fits = fit_models(
            training_set,
            [FitRequest(parts=holdout.learn_from) for holdout in k_folds(split.folds)],
        )
    scored_df = LogisticModel.score_by_number(
        examples_df, [fit.model for fit in fits], F.col("fold")
    )
    return scored_df.select(KEY, "fold", LABEL, "probability", "prediction")


def per_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for each combination of travel class and port."""
    models_df = fit_per_segment(
        _build_preprocessor(spark, data_dir).examples(),
        ["pclass", "embarked"],
        FEATURES,
        LABEL,
    )
    return models_df.withColumnRenamed("positives", "n_survived")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's importance by fitting without it and evaluating on the test set."""
    variants = {"none": (), **{name: (name,) for name in FEATURES}}
    examples_df = _build_preprocessor(spark, data_dir).examples()
    with TrainingSet(
        examples_df, FEATURES, LABEL, KeyedSplit(KEY).is_train()
    ) as training_set:
        fits = fit_models(
            training_set,
            [FitRequest(parts=(_TRAIN,), without=names) for names in variants.values()],
        )
        evaluations = evaluate_models(
            training_set, [(fit.model, _TEST) for fit in fits]
        )
    records = [
        {
            **fit.as_record(),
            "dropped": dropped_feature,
            "n_train": fit.n,
            "n_test": test_metrics.n,
            "test_log_loss": test_metrics.log_loss,
            "test_accuracy": test_metrics.accuracy,
        }
        for dropped_feature, fit, test_metrics in zip(variants, fits, evaluations)
    ]
    metrics_schema = "n_train bigint, n_test bigint, objective double, test_log_loss double, test_accuracy double"
    return _model_report(spark, records, f"dropped string, {metrics_schema}")


def binned_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model using age and fare deciles with one using the raw values."""
    examples_df = _build_preprocessor(spark, data_dir).examples()
    is_train = KeyedSplit(KEY).is_train()
    raw_columns = ("age", "fare")
    bin_columns = ("age_bin", "fare_bin")
    examples_df = (
        QuantileBinner(raw_columns)
        .fit(examples_df.filter(is_train))
        .transform(examples_df)
    )

    # One training set holds both the raw and binned columns, and each variant excludes one group.
    excluded_columns = {"raw": bin_columns, "binned": raw_columns}
    with TrainingSet(
        examples_df, [*FEATURES, *bin_columns], LABEL, is_train
    ) as training_set:
        fits = fit_models(
            training_set,
            [
                FitRequest(parts=(_TRAIN,), without=names)
                for names in excluded_columns.values()
            ],
        )
        evaluations = evaluate_models(
            training_set, [(fit.model, _TEST) for fit in fits]
        )

    test_df = examples_df.filter(~is_train).withColumn(
        "number", F.explode(F.lit(list(range(len(fits)))))
    )
    scored_df = LogisticModel.score_by_number(
        test_df, [fit.model for fit in fits], F.col("number")
    )
    score_label_df = scored_df.selectExpr(
        "number", "margin AS score", f"{LABEL} AS label"
    )
    auc_by_model = dict(
        ScoreRanking(score_label_df, ["number"])
        .areas()
        .select("number", "auc")
        .collect()
    )

    records = []
    for model_index, (variant, fit, test_metrics) in enumerate(
        zip(excluded_columns, fits, evaluations)
    ):
        record = fit.as_record()
        if variant == "binned":
            record.update(
                {f"w_{name}": record[f"w_{name}_bin"] for name in raw_columns}
            )
        metrics = {
            "n_train": fit.n,
            "test_log_loss": test_metrics.log_loss,
            "test_auc": auc_by_model.get(model_index),
        }
        records.append({"variant": variant, **metrics, **record})
    return _model_report(
        spark,
        records,
        "variant string, n_train bigint, objective double, test_log_loss double, test_auc double",
    )


def retrain_with_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the model on the labelled passengers and those whose outcome has since been confirmed.

    Saves it with its category mappings as a new version of ``model``. Earlier versions are retained.
    """
    old_part, added_part = 0, 1
    outcomes_df = confirmed_outcomes(read_table(spark, data_dir, "outcomes"))
    confirmed_df = (
        read_table(spark, data_dir, "new_passengers")
        .join(outcomes_df, KEY)
        .withColumn("part", F.lit(added_part))
    )
    labelled_df = read_table(spark, data_dir, "passengers").withColumn(
        "part", F.lit(old_part)
    )
    # Category encoding and model fitting both read these rows, so materialize the join to avoid running it twice.
    with scratch_tables(spark) as materialize:
        preprocessor = FixedPreprocessor(
            labelled_df.unionByName(materialize(confirmed_df))
        )
        with TrainingSet(
            preprocessor.examples(), FEATURES, LABEL, F.col("part")
        ) as training_set:
            (fit,) = fit_models(
                training_set, [FitRequest(parts=(old_part, added_part))]
            )
            counts = {
                "n_old": training_set.moments([old_part]).n,
                "n_added": training_set.moments([added_part]).n,
            }
    published = preprocessor.publish(fit, output_folder(spark, output_dir) / "model")
    records = [{**counts, **fit.as_record()}] if published else []
    return _model_report(
        spark, records, "n_old bigint, n_added bigint, objective double"
    )


def _build_preprocessor(spark: SparkSession, data_dir: str) -> FixedPreprocessor:
    return FixedPreprocessor(read_table(spark, data_dir, "passengers"))


def _model_report(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], leading_columns: str
) -> DataFrame:
    return create_local_df(
        spark, records, f"{leading_columns}, {coefficient_schema(FEATURES)}"
    )
