"""Data quality monitoring for the passenger feed: missing values, age imputation and unseen categories.

Each job counts a message once. Messages are projected to the required columns before deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.functions.missing import is_missing
from tidefit.operators.impute import MAX_MISSING_SHARE
from tidefit.operators.profile import unpivot_columns, group_means, count_missing
from tidefit.operators.rows import filter_without_pushdown
from tidefit.passengers import saved_models
from tidefit.passengers.preparation import CATEGORICAL_COLUMNS, title
from tidefit.passengers.tables import ATTRIBUTES, stream_table
from tidefit.sources.storage import output_folder
from tidefit.streaming.runner import StreamJob

__all__ = [
    "stream_missing_profile",
    "stream_title_age_means",
    "stream_unseen_categories",
]

LATE_THRESHOLD_HOURS = 24


def stream_missing_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count the feed's missing values per day and column, and flag columns that are more than half missing.

    Maintains ``missing_by_day``. Records that have no event time, or arrive more than a day after it, go to
    ``late_records`` instead. Lateness is based on the record's own timestamps, so it is independent of batching.
    """
    job = StreamJob(output_folder(spark, output_dir))
    feed = stream_table(job.spark, data_dir, "passenger_feed", files_per_batch)
    is_late = F.expr(
        f"recorded_at IS NULL OR received_at > recorded_at + INTERVAL {LATE_THRESHOLD_HOURS} HOURS"
    )
    presence_flags = [
        F.when(~is_missing(feed.schema[name]), True).alias(name) for name in ATTRIBUTES
    ]
    on_time_records = _deduplicate_messages(
        feed.filter(~is_late).select(
            "record_id", F.to_date("recorded_at").alias("recorded_day"), *presence_flags
        )
    )
    profile = count_missing(on_time_records.drop("record_id"), by=["recorded_day"])
    is_sparse = F.col("n_missing") > MAX_MISSING_SHARE * F.col("n_rows")

    job.append("late_records", _deduplicate_messages(feed.filter(is_late)))
    read_profile = job.keep_current(
        "missing_by_day", profile.withColumn("sparse", is_sparse)
    )
    job.catch_up()
    return read_profile()


def stream_title_age_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the mean age and the resulting imputation value for each title in ``age_fills``."""
    job = StreamJob(output_folder(spark, output_dir))
    feed = stream_table(job.spark, data_dir, "passenger_feed", files_per_batch)
    means = group_means(
        _deduplicate_messages(feed.select("record_id", title().alias("title"), "age")),
        ["title"],
        "age",
    )
    fill_values = means.selectExpr(
        "title",
        "n",
        "n_finite AS n_aged",
        "mean AS mean_age",
        "round(mean) AS age_fill",
    )
    read_fill_values = job.keep_current("age_fills", fill_values)
    job.catch_up()
    return read_fill_values()


def stream_unseen_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Report categories in the feed that the latest model has not seen, a sign that it needs retraining.

    Maintains ``unseen_values``. Only messages with an unseen category are shuffled or kept in state.
    """
    job = StreamJob(output_folder(spark, output_dir))
    model = saved_models.model_literal(saved_models.load_latest_model(spark, data_dir))
    feed = saved_models.prepare_for_scoring(
        stream_table(job.spark, data_dir, "passenger_feed", files_per_batch)
    )
    unseen_cols = [
        F.when(~F.array_contains(model[f"{c}_labels"], F.col(c)), F.col(c)).alias(c)
        for c in CATEGORICAL_COLUMNS
    ]
    records_with_unseen = filter_without_pushdown(
        feed.select("record_id", "received_at", *unseen_cols),
        F.isnotnull(F.coalesce(*CATEGORICAL_COLUMNS)),
    )
    report = (
        unpivot_columns(
            _deduplicate_messages(records_with_unseen),
            CATEGORICAL_COLUMNS,
            keep=["received_at"],
        )
        .filter(F.isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("n"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    read_report = job.keep_current("unseen_values", report)
    job.catch_up()
    return read_report()


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates(["record_id"])
