"""Streaming model evaluation. State is limited to a few counters per model and day or threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.operators.confusion import compute_class_metrics, confusion_counts
from tidefit.operators.curve_summaries import histogram_roc, score_histogram
from tidefit.passengers.records import usable_scores
from tidefit.passengers.tables import stream_table
from tidefit.sources.storage import output_folder
from tidefit.streaming.runner import StreamJob

__all__ = ["stream_daily_metrics", "stream_roc_curve"]

ROC_STEPS = 128


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each model's daily accuracy, weighted precision and weighted F1 in ``daily_metrics``.

    A late-arriving row updates the metrics for the day on which it was scored.
    """
    group_cols = ["scorer", "scored_day"]
    job = StreamJob(output_folder(spark, output_dir), small_state=True)
    scores = usable_scores(
        stream_table(job.spark, data_dir, "score_log", files_per_batch)
    )
    counts = confusion_counts(
        scores.withColumn("scored_day", F.to_date("scored_at")), group_cols
    )
    read_metrics = job.keep_current(
        "daily_metrics", compute_class_metrics(counts, group_cols)
    )
    job.catch_up()
    return read_metrics()


def stream_roc_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the ``score_histogram`` table and derive each model's ROC curve from it at 129 fixed thresholds."""
    job = StreamJob(output_folder(spark, output_dir), small_state=True)
    scores = usable_scores(
        stream_table(job.spark, data_dir, "score_log", files_per_batch)
    )
    read_histogram = job.keep_current(
        "score_histogram", score_histogram(scores, ["scorer"], ROC_STEPS)
    )
    job.catch_up()
    return histogram_roc(read_histogram(), ["scorer"], ROC_STEPS)
