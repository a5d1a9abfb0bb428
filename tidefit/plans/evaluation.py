"""Jobs that evaluate each model in the score log on the rows it scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.functions.scores import accuracy, predicted_class
from tidefit.operators.bootstrap import bootstrap_auc
from tidefit.operators.confusion import (
    calibration,
    compute_class_metrics,
    confusion_counts,
    unpivot_confusion_counts,
)
from tidefit.operators.curve_summaries import compute_approx_auc
from tidefit.operators.curves import (
    ScoreRanking,
    precision_recall_auc,
    roc_area,
    downsample_roc_curve,
)
from tidefit.operators.hot_keys import left_join_unique
from tidefit.passengers.records import usable_scores
from tidefit.passengers.tables import KEY, read_table

__all__ = [
    "score_label_pairs",
    "confusion_matrix",
    "class_metrics",
    "roc_curve",
    "roc_curve_thinned",
    "roc_auc",
    "roc_report",
    "precision_recall_curve",
    "binary_metrics",
    "best_threshold",
    "segment_metrics",
    "score_calibration",
    "approx_roc_auc",
    "auc_bootstrap_interval",
]

BY_SCORER = ["scorer"]


def score_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the valid (score, label) pairs from the score log. These are the input to every metric."""
    return usable_scores(read_table(spark, data_dir, "score_log")).drop("scored_at")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix. On the diagonal, the share columns are recall and precision."""
    return unpivot_confusion_counts(
        confusion_counts(score_label_pairs(spark, data_dir), BY_SCORER), BY_SCORER
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, weighted precision and weighted F1."""
    return compute_class_metrics(
        confusion_counts(score_label_pairs(spark, data_dir), BY_SCORER), BY_SCORER
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, with a point for every distinct score."""
    return _load_score_ranking(spark, data_dir).roc_curve()


def roc_curve_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, dropping intermediate points between identical consecutive steps."""
    return _load_score_ranking(spark, data_dir).roc_curve(thinned=True)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return _load_score_ranking(spark, data_dir).areas()


def roc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC curve to 101 points for plotting, skipping models with single-class labels."""
    return (
        downsample_roc_curve(_load_score_ranking(spark, data_dir).points(), BY_SCORER)
        .filter(F.isnotnull("auc"))
        .select(
            "scorer",
            "step",
            "fpr",
            "tpr",
            "chance",
            "auc",
            F.round("auc", 2).alias("auc_shown"),
        )
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve and its AUC."""
    return _load_score_ranking(spark, data_dir).precision_recall_curve()


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC and precision-recall AUC from a single score ranking."""
    points_df = _load_score_ranking(spark, data_dir).points()
    return points_df.groupBy(*BY_SCORER).agg(
        roc_area().alias("roc_auc"), precision_recall_auc().alias("pr_auc")
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises each model's weighted F1, and report the F1 at the default of 0.5."""
    return _load_score_ranking(spark, data_dir).best_thresholds()


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and ROC AUC by passenger class and sex to find underperforming segments."""
    scores_df = score_label_pairs(spark, data_dir)
    group_cols = ["scorer", "pclass", "sex"]
    segments_df = read_table(spark, data_dir, "passengers").select(KEY, "pclass", "sex")
    auc_df = ScoreRanking(
        left_join_unique(scores_df, segments_df, KEY), group_cols
    ).areas(predicted_class(F.col("score")) == 1)
    return auc_df.select(
        *group_cols,
        F.expr("positives + negatives AS n"),
        "positives",
        accuracy().alias("accuracy"),
        "auc",
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean predicted probability with the observed survival rate in ten score bins."""
    return calibration(score_label_pairs(spark, data_dir), BY_SCORER).withColumnRenamed(
        "label_rate", "survival_rate"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.001, in one scan and without shuffling the rows."""
    return compute_approx_auc(score_label_pairs(spark, data_dir), BY_SCORER)


def auc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each model's ROC AUC from 100 bootstrap resamples.

    The intervals help distinguish real differences between models from sampling noise.
    """
    return bootstrap_auc(_load_score_ranking(spark, data_dir))


def _load_score_ranking(spark: SparkSession, data_dir: str) -> ScoreRanking:
    return ScoreRanking(score_label_pairs(spark, data_dir), BY_SCORER)
