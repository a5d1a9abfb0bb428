"""Diagnostics for the current model that need no labels: prediction explanations and data drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.operators.drift import compute_distribution_distances
from tidefit.operators.logistic import LogisticModel
from tidefit.passengers import saved_models
from tidefit.passengers.preparation import FEATURES
from tidefit.passengers.tables import KEY, read_table
from tidefit.sources.local import create_local_df

__all__ = ["prediction_explanations", "distribution_drift"]

DRIFT_INPUT_COLUMNS = ["age", "sibsp", "parch", "fare"]
_EXPLANATION_SCHEMA = (
    f"{KEY} bigint, feature string, value double, baseline double, contribution double, "
    "position int, base_margin double"
)


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to each unlabelled passenger's margin, using the latest saved model.

    Contributions are relative to the feature means of the labelled table. Returns an empty DataFrame
    if there is no saved model or no labelled data.
    """
    for model in saved_models.get_latest_models(
        read_table(spark, data_dir, "saved_models"), 1
    ):
        labelled_df = saved_models.encode(
            read_table(spark, data_dir, "passengers"), model
        )
        baselines = labelled_df.agg(*map(F.avg, FEATURES)).first()
        if None not in list(baselines):
            unlabelled_df = saved_models.encode(
                read_table(spark, data_dir, "new_passengers"), model, keep=[KEY]
            )
            return LogisticModel(
                FEATURES, model["intercept"], model["weights"]
            ).explain(unlabelled_df, baselines)
    return create_local_df(spark, [], _EXPLANATION_SCHEMA)


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the raw numeric inputs and margins between the labelled and unlabelled passengers.

    The Kolmogorov-Smirnov distance ranges from 0 (identical distributions) to 1. Margins come from
    the latest saved model, if any.
    """
    latest_models = saved_models.get_latest_models(
        read_table(spark, data_dir, "saved_models"), 1
    )
    margin = (
        saved_models.margin(saved_models.model_literal(latest_models[0]))
        if latest_models
        else F.expr("double(NULL)")
    )

    def load_drift_values(table_name: str) -> DataFrame:
        passengers_df = read_table(spark, data_dir, table_name).withColumn(
            "unfilled", F.struct(*DRIFT_INPUT_COLUMNS)
        )
        return saved_models.prepare_for_scoring(passengers_df).select(
            "unfilled.*", margin.alias("margin")
        )

    return compute_distribution_distances(
        load_drift_values("passengers"),
        load_drift_values("new_passengers"),
        [*DRIFT_INPUT_COLUMNS, "margin"],
    )
