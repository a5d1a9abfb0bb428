"""Pre-release model validation: holdout evaluation and champion/challenger comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.operators.confusion import (
    calibration,
    calibration_bin,
    compute_class_metrics,
    confusion_counts,
)
from tidefit.operators.curves import ScoreRanking
from tidefit.operators.logistic import LogisticModel, coefficient_schema
from tidefit.operators.splits import KeyedSplit
from tidefit.operators.training import fit_logistic
from tidefit.passengers import saved_models
from tidefit.passengers.preparation import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    FixedPreprocessor,
)
from tidefit.passengers.records import as_score_log, confirmed_outcomes, usable_scores
from tidefit.passengers.saved_models import SavedModel
from tidefit.passengers.tables import KEY, LABEL, SCHEMAS, read_table
from tidefit.plans.evaluation import BY_SCORER
from tidefit.plans.training import tune_and_save
from tidefit.sources.local import create_local_df
from tidefit.sources.storage import output_folder
from tidefit.sources.versions import publish, publish_all

__all__ = ["holdout_score_log_job", "model_promotion_job"]

HOLDOUT_SCORER = "holdout"
_PROMOTION_SCHEMA = "role string, model_id bigint, n_judged bigint, accuracy double, weighted_f1 double, in_use boolean"


def holdout_score_log_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune a model, log its scores on the test set, and evaluate it from that log.

    Writes the same outputs as ``tuning_report``, plus the ``score_log`` table and the ``roc_auc``,
    ``best_threshold`` and ``calibration`` reports. Any other evaluation job can use the output folder as input.
    Returns the logged rows with those metrics. The log is empty unless the candidates were trained on both classes.
    """
    output = output_folder(spark, output_dir)
    preprocessor = FixedPreprocessor(read_table(spark, data_dir, "passengers"))
    tuning = tune_and_save(preprocessor, output)
    test_df = preprocessor.examples().filter(
        ~KeyedSplit(KEY).is_train() & tuning.winner.trials[0].fit.both_labels
    )
    score_log = publish(
        as_score_log(tuning.refit.model.transform(test_df), HOLDOUT_SCORER),
        output / "score_log",
    )

    scores_and_labels = usable_scores(score_log)
    ranking = ScoreRanking(scores_and_labels, BY_SCORER)
    reports = publish_all(
        output,
        roc_auc=ranking.areas(),
        best_threshold=ranking.best_thresholds(),
        calibration=calibration(scores_and_labels, BY_SCORER),
    )
    # One row for each of the ten calibration bins.
    metrics = (
        reports["calibration"]
        .join(reports["roc_auc"], BY_SCORER)
        .join(reports["best_threshold"], BY_SCORER)
    )
    best_params = tuning.winner.settings
    return (
        score_log.selectExpr(
            "scorer", KEY, LABEL, "probability[0] AS p_0", "probability[1] AS p_1"
        )
        .withColumns(
            {
                "strength": F.lit(best_params.strength),
                "l1_share": F.lit(best_params.l1_share),
            }
        )
        .withColumn("bin", calibration_bin(F.col("p_1")))
        .join(F.broadcast(metrics), ["scorer", "bin"])
        .select(
            *("scorer", KEY, LABEL, "p_0", "p_1", "strength", "l1_share"),
            *(
                "auc",
                "threshold",
                "weighted_f1",
                "default_f1",
                "bin",
                F.col("label_rate").alias("survival_rate"),
            ),
        )
    )


def model_promotion_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a challenger and promote it to the saved models only if it outperforms the latest one.

    Both are evaluated by weighted F1 on unlabelled passengers with a confirmed outcome, which are never
    used in training. The model table, including all existing rows, is published as ``saved_models``.
    """
    models = read_table(spark, data_dir, "saved_models")
    candidates = saved_models.get_latest_models(models, 1)
    if candidates and (
        challenger := _train_challenger(
            read_table(spark, data_dir, "passengers"), champion=candidates[0]
        )
    ):
        candidates.append(challenger)

    outcomes = confirmed_outcomes(read_table(spark, data_dir, "outcomes"))
    eval_df = read_table(spark, data_dir, "new_passengers").join(outcomes, KEY)
    scored = saved_models.score_with_models(
        eval_df, create_local_df(spark, candidates, SCHEMAS["saved_models"])
    )
    counts = confusion_counts(
        scored.selectExpr("model_id", "probability AS score", f"{LABEL} AS label"),
        ["model_id"],
    )
    metrics = compute_class_metrics(counts, ["model_id"]).withColumnRenamed(
        "n", "n_judged"
    )
    metrics_by_model = {row.model_id: row.asDict() for row in metrics.collect()}

    records = [
        {"role": role, "model_id": model["model_id"], "n_judged": 0}
        | metrics_by_model.get(model["model_id"], {})
        | LogisticModel(FEATURES, model["intercept"], model["weights"]).as_record()
        for role, model in zip(("champion", "challenger"), candidates)
    ]
    best = max(records, key=lambda record: record.get("weighted_f1", 0.0), default=None)
    promoted = create_local_df(
        spark,
        candidates[1:] if best and best["role"] == "challenger" else [],
        models.schema,
    )
    publish(models.union(promoted), output_folder(spark, output_dir) / "saved_models")
    report = [record | {"in_use": record is best} for record in records]
    return create_local_df(
        spark, report, f"{_PROMOTION_SCHEMA}, {coefficient_schema(FEATURES)}"
    )


def _train_challenger(passengers: DataFrame, champion: SavedModel) -> SavedModel | None:
    """Train the next model version, copying the champion's imputation values. Return None if a class is missing."""
    preprocessor = FixedPreprocessor(passengers)
    fit = fit_logistic(preprocessor.examples(), FEATURES, LABEL)
    if not fit.both_labels:
        return None
    updates = {
        "model_id": champion["model_id"] + 1,
        "intercept": fit.model.intercept,
        "weights": fit.model.weights,
    }
    return (
        champion
        | updates
        | {
            f"{column}_labels": preprocessor.labels(column)
            for column in CATEGORICAL_COLUMNS
        }
    )
