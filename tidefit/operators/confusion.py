"""Classification and calibration metrics, each computed in a single aggregation.

The input must have a ``score`` (the probability of class 1) and a ``label`` of 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidefit.functions.scores import (
    accuracy,
    predicted_class,
    weighted_f1,
    weighted_precision,
)
from tidefit.functions.values import bin_index

# Confusion matrix cell names, keyed by (label, prediction).
CONFUSION_CELLS = {(1, 1): "tp", (0, 1): "fp", (1, 0): "fn", (0, 0): "tn"}
CALIBRATION_BINS = 10


def confusion_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group. Supports streaming DataFrames."""
    count_exprs = [
        F.expr(f"count_if(label = {label} AND called = {pred}) AS {name}")
        for (label, pred), name in CONFUSION_CELLS.items()
    ]
    return (
        scored_df.withColumn("called", predicted_class(F.col("score")))
        .groupBy(*by)
        .agg(*count_exprs)
    )


def compute_class_metrics(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``accuracy``, ``weighted_precision`` and ``weighted_f1`` from ``confusion_counts``."""
    return counts_df.select(
        *by,
        F.expr("tp + fp + fn + tn AS n"),
        accuracy().alias("accuracy"),
        weighted_precision().alias("weighted_precision"),
        weighted_f1().alias("weighted_f1"),
    )


def unpivot_confusion_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot ``confusion_counts`` to four rows per group, each with its share of the label and prediction totals."""
    cell_structs = ", ".join(
        f"""struct({label} AS label, {pred} AS prediction, {name} AS n,
                   try_divide({name}, {name} + {CONFUSION_CELLS[label, 1 - pred]}) AS share_of_label,
                   try_divide({name}, {name} + {CONFUSION_CELLS[1 - label, pred]}) AS share_of_prediction)"""
        for (label, pred), name in sorted(CONFUSION_CELLS.items())
    )
    return counts_df.select(*by, F.expr(f"inline(array({cell_structs}))"))


def calibration_bin(score: Column, num_bins: int = CALIBRATION_BINS) -> Column:
    """Return the zero-based index of the score's equal-width bin. Boundary values fall in the upper bin."""
    return bin_index(score, [k / num_bins for k in range(1, num_bins)])


def calibration(
    scored_df: DataFrame, by: Sequence[str], num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute ``n``, ``mean_score`` and ``label_rate`` per group and ``calibration_bin``."""
    return scored_df.groupBy(
        *by, calibration_bin(F.col("score"), num_bins).alias("bin")
    ).agg(
        F.count("*").alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("label_rate"),
    )
