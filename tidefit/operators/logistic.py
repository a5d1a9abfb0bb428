"""A fitted logistic regression model that scores rows with native column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidefit.functions.literals import complex_literal, named
from tidefit.functions.scores import predicted_class, probability_of
from tidefit.functions.values import row_sum
from tidefit.operators.stages import Stage


def linear_margin(
    intercept: Column | float,
    weights: Iterable[Column | float],
    features: Iterable[Column],
) -> Column:
    """Compute the log-odds of class 1: the intercept plus the weighted sum of the features."""
    return row_sum(
        F.lit(intercept),
        *(x * weight for x, weight in zip(features, weights, strict=True)),
    )


def with_scores(df: DataFrame, margin: Column) -> DataFrame:
    """Add the ``margin``, the ``probability`` of class 1 and the ``prediction``; all null if the margin is NaN."""
    probability = probability_of(F.col("margin"))
    return df.withColumn("margin", F.nanvl(margin, F.lit(None))).withColumns(
        {"probability": probability, "prediction": predicted_class(probability)}
    )


@dataclass(eq=False)
class LogisticModel(Stage):
    """Scores batch and streaming DataFrames. Rows with a missing feature get null scores."""

    features: Sequence[str]
    intercept: float
    weights: Sequence[float]

    @property
    def coefficients(self) -> list[float]:
        return [self.intercept, *self.weights]

    def as_record(self) -> dict[str, float]:
        """Return the coefficients keyed by their column names in ``coefficient_schema``."""
        return dict(zip(coefficient_names(self.features), self.coefficients))

    @staticmethod
    def score_by_number(
        df: DataFrame, models: Sequence[LogisticModel], model_index: Column
    ) -> DataFrame:
        """Score each row with the model at its ``model_index``. All models must use the same features."""
        selected_coefficients = F.get(
            complex_literal(
                [model.coefficients for model in models], "array<array<double>>"
            ),
            model_index,
        )
        features = models[0].features
        intercept, *weights = (
            F.get("_coefficients", k) for k in range(len(features) + 1)
        )
        margin = linear_margin(intercept, weights, map(named, features))
        return with_scores(
            df.withColumn("_coefficients", selected_coefficients), margin
        ).drop("_coefficients")

    def explain(self, df: DataFrame, baselines: Sequence[float]) -> DataFrame:
        """Unpivot the features to one row each, with their contribution to the margin relative to ``base_margin``.

        ``base_margin`` is the margin at the ``baselines``. ``position`` ranks a row's features from 1 by descending
        absolute ``contribution``, breaking ties by the model's feature order. Requires no shuffle.
        """
        terms = []
        for feature_index, (name, weight, baseline) in enumerate(
            zip(self.features, self.weights, baselines, strict=True)
        ):
            contribution = weight * (named(name) - baseline)
            fields = {
                "feature": name,
                "value": named(name),
                "baseline": baseline,
                "contribution": contribution,
            }
            output_struct = F.struct(
                *(F.lit(value).alias(field) for field, value in fields.items())
            )
            terms.append(
                F.struct(
                    -F.abs(contribution),
                    F.lit(feature_index),
                    output_struct.alias("shown"),
                )
            )
        base_margin = self.intercept + sum(
            weight * baseline for weight, baseline in zip(self.weights, baselines)
        )
        return (
            df.select(
                "*",
                F.posexplode(F.sort_array(F.array(*terms))).alias("_place", "_term"),
            )
            .select("*", "_term.shown.*", (F.col("_place") + 1).alias("position"))
            .withColumn("base_margin", F.lit(base_margin))
            .drop("_place", "_term", *self.features)
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_scores(
            df, linear_margin(self.intercept, self.weights, map(named, self.features))
        )


def coefficient_names(features: Sequence[str]) -> list[str]:
    return ["intercept", *(f"w_{name}" for name in features)]


def coefficient_schema(features: Sequence[str]) -> str:
    """Return the DDL schema for coefficients in reports: ``intercept`` and one ``w_<feature>`` per feature."""
    return ", ".join(f"`{name}` double" for name in coefficient_names(features))
