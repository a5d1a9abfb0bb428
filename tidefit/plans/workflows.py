"""End-to-end pipelines from raw records to features, a tuned model, its ROC curve and a prediction file.

The first three jobs build on each other. Their input is a data folder containing
``manifest_lines``, or a CSV file or folder of CSV files in the manifest format.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidefit.functions.scores import is_binary_label
from tidefit.operators.confusion import compute_class_metrics, confusion_counts
from tidefit.operators.curves import (
    ScoreRanking,
    with_origin,
    tpr_fpr_columns,
    downsample_roc_curve,
)
from tidefit.operators.impute import ConstantFill
from tidefit.operators.profile import group_means, count_missing
from tidefit.operators.splits import RandomSplit
from tidefit.operators.stages import (
    StagePipeline,
    Stage,
    publish_stage,
    read_published_stage,
)
from tidefit.operators.training import publish_model
from tidefit.operators.tuning import tune_on_validation_rows
from tidefit.operators.vectors import assemble_vector, disassemble_vector
from tidefit.passengers.prediction_file import publish_predictions
from tidefit.passengers.preparation import (
    FEATURES,
    GRID,
    NUMERIC_COLUMNS,
    FixedPreprocessor,
    feature_columns,
    fit_preprocessing_pipeline,
    with_title_only,
)
from tidefit.passengers.tables import KEY, LABEL, read_table
from tidefit.plans.cleaning import port_counts
from tidefit.plans.ingest import load_manifests
from tidefit.session import run_concurrently
from tidefit.sources.local import create_local_df, log_preview
from tidefit.sources.storage import Location, output_folder, scratch_tables
from tidefit.sources.versions import (
    current_version,
    publish,
    publish_all,
    require_version,
)

__all__ = [
    "feature_table_job",
    "model_training_job",
    "roc_evaluation_job",
    "prediction_export_job",
    "model_scoring_job",
    "train_then_score_job",
]

log = logging.getLogger(__name__)

# Manifests can contain duplicate ids, but file name and line number uniquely identify a record.
_SOURCE_POSITION_COLUMNS = ["file_name", "line_no"]
_SCORES_SCHEMA = (
    f"{KEY} bigint, {', '.join(f'{name} double' for name in FEATURES)}, margin double, probability double, "
    f"{LABEL} int, strength double, l1_share double"
)


class _TrainingResult(NamedTuple):
    training_rows: DataFrame
    test_scores: DataFrame
    test_metrics: Row


def feature_table_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a labelled table of ten features from the CSV manifests.

    Writes ``manifests`` (typed records and quarantined lines); ``features`` (feature vectors) and
    the ``encoder`` stage that produced them; the quarantine table ``incomplete_rows``; and
    the reports ``missing_values``, ``age_by_title`` and ``port_counts``.
    """
    output = output_folder(spark, output_dir)
    records_df = load_manifests(data_dir, output)
    with scratch_tables(spark) as materialize:
        titled_df = materialize(with_title_only(records_df))
        preprocessor = FixedPreprocessor(titled_df, titled=True)
        publish_stage(preprocessor.encoder, output / "encoder")
        vectors_df = assemble_vector(
            preprocessor.complete_rows().select(KEY, LABEL, *feature_columns()),
            FEATURES,
        )
        reports = {
            "missing_values": count_missing(records_df.drop(*_SOURCE_POSITION_COLUMNS)),
            "age_by_title": group_means(titled_df, ["title"], "age").drop("total"),
            "port_counts": port_counts(titled_df),
        }
        incomplete_df = preprocessor.incomplete_rows().drop("name")
        published_tables = publish_all(
            output, features=vectors_df, incomplete_rows=incomplete_df, **reports
        )
    for name in reports:
        log_preview(log, name, published_tables[name])
    return disassemble_vector(published_tables["features"], FEATURES)


def model_training_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune and evaluate a model on an 80/20 train/test split of the CSV manifests.

    Returns every example with its split (``side``), plus the test scores, accuracy and
    weighted precision. Writes ``manifests`` (typed records and quarantined lines);
    ``titled_records`` (the compact records read by all downstream steps); the quarantine table
    ``unusable_rows``; ``test_scores``; and, if the training set contains both classes, the ``model`` stage.
    """
    result = _train_on_manifests(data_dir, output_folder(spark, output_dir))
    train_df = result.training_rows.select(KEY, LABEL, F.lit("train").alias("side"))
    metrics = {
        name: F.lit(result.test_metrics[name]).cast("double")
        for name in ("accuracy", "weighted_precision")
    }
    return train_df.unionByName(
        result.test_scores, allowMissingColumns=True
    ).withColumns(metrics)


def roc_evaluation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune a model on the CSV manifests and return its test set ROC curve, downsampled for plotting.

    Writes the same outputs as ``model_training_job``, plus the full curve as ``roc_curve``.
    """
    output = output_folder(spark, output_dir)
    points_df = ScoreRanking(
        _to_score_label_pairs(_train_on_manifests(data_dir, output).test_scores),
        by=["side"],
    ).points()
    curve_df = publish(
        with_origin(points_df, by=[]).select("*", *tpr_fpr_columns()),
        output / "roc_curve",
    )
    return downsample_roc_curve(curve_df, by=[])


def prediction_export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune a model on all labelled passengers and write the prediction file for the unlabelled ones.

    Saves imputation values, category mappings and coefficients together as ``model``, then scores with the
    reloaded copy. ``predictions_csv`` is published only if it contains each id exactly once.
    """
    output = output_folder(spark, output_dir)
    passengers_df = read_table(spark, data_dir, "passengers")
    # A column with no observed values is filled with a constant, which the fit then ignores.
    encoder = StagePipeline(
        [
            fit_preprocessing_pipeline(passengers_df),
            ConstantFill(dict.fromkeys([*NUMERIC_COLUMNS, "family_size"], 0)),
        ]
    )
    examples_df = encoder.transform(passengers_df.filter(is_binary_label(F.col(LABEL))))
    tuning = tune_on_validation_rows(
        examples_df, FEATURES, LABEL, GRID, RandomSplit([KEY]).is_fit()
    )
    best_params = tuning.winner.as_record()
    model = StagePipeline([encoder, tuning.refit.model])
    if publish_model(encoder, tuning.refit, output / "model", chosen=best_params):
        model = read_published_stage(output / "model")
    return _export(model, best_params, data_dir, output).select(
        KEY, LABEL, "probability", "strength", "l1_share"
    )


def model_scoring_job(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prediction file for the unlabelled passengers using a model saved by any training job.

    Nothing is fitted, and rows are scored independently. ``predictions_csv`` is published only if each id
    has exactly one prediction of 0 or 1. ``scores`` contains each passenger's features, margin and probability.
    """
    model_location = Location(spark, model_dir)
    best_params = require_version(model_location).notes.get("chosen", {})
    return _export(
        read_published_stage(model_location),
        best_params,
        data_dir,
        output_folder(spark, output_dir),
    )


def train_then_score_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``model_training_job``, then ``model_scoring_job`` with the current model version.

    If no training run has seen both classes, no model exists and the result is empty.
    """
    output = output_folder(spark, output_dir)
    model_training_job(spark, data_dir, output.path)
    if not current_version(output / "model"):
        return create_local_df(spark, [], _SCORES_SCHEMA)
    return model_scoring_job(spark, data_dir, (output / "model").path, output.path)


def _export(
    model: Stage, chosen: dict[str, float], data_dir: str, output: Location
) -> DataFrame:
    passengers_df = read_table(output.spark, data_dir, "new_passengers")
    penalty_columns = [
        F.lit(chosen.get(name)).cast("double").alias(name)
        for name in ("strength", "l1_share")
    ]
    scored_df = model.transform(passengers_df).select(
        KEY, *feature_columns(), "margin", "probability", "prediction", *penalty_columns
    )
    published_df = publish(
        scored_df.withColumnRenamed("prediction", LABEL), output / "scores"
    )
    publish_predictions(published_df, passengers_df, output / "predictions_csv")
    return published_df


def _train_on_manifests(source: str, output: Location) -> _TrainingResult:
    titled_df = publish(
        with_title_only(load_manifests(source, output)), output / "titled_records"
    )
    preprocessor = FixedPreprocessor(titled_df, titled=True)
    split = RandomSplit(_SOURCE_POSITION_COLUMNS)
    examples_df = preprocessor.examples()
    is_train = split.is_train()
    train_df = examples_df.filter(is_train)
    tuning, _ = run_concurrently(
        output.spark,
        lambda: tune_on_validation_rows(
            train_df, FEATURES, LABEL, GRID, split.is_fit()
        ),
        lambda: publish(
            preprocessor.non_examples().drop("name"), output / "unusable_rows"
        ),
    )

    scored_df = tuning.refit.model.transform(examples_df.filter(~is_train)).withColumn(
        "side", F.lit("test")
    )
    scored_df = publish(
        scored_df.select(KEY, LABEL, "side", "probability", "prediction"),
        output / "test_scores",
    )
    metrics = compute_class_metrics(
        confusion_counts(_to_score_label_pairs(scored_df), by=[]), by=[]
    ).first()
    best_params = tuning.winner.as_record()
    preprocessor.publish(
        tuning.refit, output / "model", chosen=best_params, test=metrics.asDict()
    )
    log.info("Chose %s. On the test rows: %s", best_params, metrics.asDict())
    log_preview(log, "Scored test rows", scored_df, n=10)
    return _TrainingResult(train_df, scored_df, metrics)


def _to_score_label_pairs(scored_df: DataFrame) -> DataFrame:
    return scored_df.selectExpr("side", "probability AS score", f"{LABEL} AS label")
