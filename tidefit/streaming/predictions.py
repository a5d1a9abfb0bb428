"""Streaming inference on the passenger feed using the latest saved model."""

from __future__ import annotations

from typing import TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.functions.scores import is_binary_label
from tidefit.operators.hot_keys import HotKeys, find_hot_keys
from tidefit.passengers import saved_models
from tidefit.passengers.records import (
    RECORD_ORDER,
    with_null_record_order,
    has_key_and_timestamp,
)
from tidefit.passengers.tables import KEY, LABEL, read_table, stream_table
from tidefit.sources.storage import output_folder
from tidefit.streaming.runner import StreamJob

__all__ = ["stream_scoring", "stream_prediction_upsert", "stream_outcome_match"]

MATCH_WINDOW_DAYS = 7
NUM_SALT_BUCKETS = 4
# Join output can grow quadratically with a passenger's row count, so a key is hot well before its rows fill a task.
_HOT_KEY_SHARE_THRESHOLD = 1 / 16


class BacklogStats(TypedDict):
    """A snapshot of the backlog when the join first started: the feed's latest week and the hot key hashes."""

    open_week: int
    hot_passengers: list[int]


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score the feed and append exactly one row per message to ``scores``, even if a message is redelivered."""
    job = StreamJob(output_folder(spark, output_dir))
    feed = stream_table(job.spark, data_dir, "passenger_feed", files_per_batch)
    scored = saved_models.score(feed, saved_models.load_latest_model(spark, data_dir))
    # Duplicate messages get the same score, so deduplicate after scoring, when the rows are narrow.
    scores = scored.select(
        "record_id", KEY, "probability", "prediction"
    ).dropDuplicates(["record_id"])
    read_scores = job.append("scores", scores)
    job.catch_up()
    return read_scores()


def stream_prediction_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest prediction for each passenger as new, corrected and late records arrive.

    The table is seeded with the scores of ``new_passengers`` and tracks each row's source record, so
    duplicates and older records are ignored. It is stored as streaming state, and each micro-batch publishes
    its upserted rows as a version of ``prediction_changes``. Records without a key or timestamp go to
    ``unplaceable_records``.
    """
    job = StreamJob(output_folder(spark, output_dir))
    feed = stream_table(job.spark, data_dir, "passenger_feed", files_per_batch)
    initial_records = with_null_record_order(
        stream_table(job.spark, data_dir, "new_passengers")
    )
    records = initial_records.unionByName(
        feed.filter(has_key_and_timestamp()).drop("received_at")
    )
    scored = saved_models.score(
        records, saved_models.load_latest_model(spark, data_dir)
    )
    latest = F.max(F.struct(*RECORD_ORDER, "probability", "prediction"))

    read_predictions = job.upsert(
        "prediction_changes", scored.groupBy(KEY).agg(latest.alias("latest"))
    )
    job.append("unplaceable_records", feed.filter(~has_key_and_timestamp()))
    job.catch_up()
    return read_predictions().select(
        KEY, "latest.record_id", "latest.probability", "latest.prediction"
    )


def stream_outcome_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join each record's prediction to the outcomes confirmed up to a week after it. Appends to ``matches``.

    Either side of the join may arrive first, and may be arbitrarily late.
    """
    job = StreamJob(output_folder(spark, output_dir))
    feed = stream_table(job.spark, data_dir, "passenger_feed", files_per_batch).filter(
        has_key_and_timestamp()
    )
    scored = saved_models.score(feed, saved_models.load_latest_model(spark, data_dir))
    predictions = scored.select(
        "record_id", KEY, "recorded_at", "prediction"
    ).dropDuplicates(["record_id"])
    outcomes = (
        stream_table(job.spark, data_dir, "outcomes", files_per_batch)
        .filter(is_binary_label(F.col(LABEL)))
        .distinct()
    )

    backlog = job.choose_once("matches", lambda: compute_backlog_stats(spark, data_dir))
    left, right = add_join_keys(predictions, outcomes, backlog)
    matches = (
        left.join(right, [KEY, "week", "salt"])
        .filter(
            f"confirmed_at BETWEEN recorded_at AND recorded_at + INTERVAL {MATCH_WINDOW_DAYS} DAYS"
        )
        .selectExpr(
            "record_id",
            "confirmed_at",
            LABEL,
            KEY,
            "prediction",
            f"prediction = {LABEL} AS correct",
        )
    )
    read_matches = job.append("matches", matches)
    job.catch_up()
    return read_matches()


def compute_backlog_stats(spark: SparkSession, data_dir: str) -> BacklogStats | None:
    """Compute current backlog statistics from IDs and arrival times only. Return None if the feed hasn't started."""
    feed, outcomes = (
        read_table(spark, data_dir, name) for name in ("passenger_feed", "outcomes")
    )
    (open_week,) = (
        feed.filter("received_at <= localtimestamp()")
        .agg(_week_index(F.max("received_at")))
        .first()
    )
    if open_week is None:
        return None
    (hot_keys,) = find_hot_keys(
        feed.select(KEY).union(outcomes.select(KEY)),
        [KEY],
        task_share=_HOT_KEY_SHARE_THRESHOLD,
    )
    return BacklogStats(open_week=open_week, hot_passengers=hot_keys.hashes)


def add_join_keys(
    predictions: DataFrame, outcomes: DataFrame, backlog: BacklogStats | None = None
) -> tuple[DataFrame, DataFrame]:
    """Add ``week`` and ``salt`` join keys so that a prediction joins to each candidate outcome exactly once.

    Each prediction is bucketed into its own week and the next, which avoids comparing it with a passenger's
    entire history. Predictions are spread across salt buckets, and outcomes are replicated to every salt bucket.

    The join keeps every replica in state, so only hot keys are salted in the ``backlog``'s completed weeks.
    In later weeks any key could become hot, so all keys are salted. The join result is the same for any
    ``backlog``, provided that every micro-batch uses the same one.
    """
    salted_predictions = predictions.withColumn(
        "salt", F.pmod(F.hash("record_id"), F.lit(NUM_SALT_BUCKETS))
    )
    replicated_outcomes = outcomes.withColumn(
        "salt", F.explode(F.lit(list(range(NUM_SALT_BUCKETS))))
    )
    left = salted_predictions.withColumn(
        "week",
        F.explode(F.array(_week_index("recorded_at"), _week_index("recorded_at") + 1)),
    )
    right = replicated_outcomes.withColumn("week", _week_index("confirmed_at"))
    if backlog is None:
        return left, right
    needs_salt = HotKeys([KEY], backlog["hot_passengers"]).holds_row() | (
        F.col("week") >= backlog["open_week"]
    )
    return (
        left.withColumn("salt", F.when(needs_salt, F.col("salt")).otherwise(0)),
        right.filter((F.col("salt") == 0) | needs_salt),
    )


def _week_index(timestamp: Column | str) -> Column:
    return F.floor(F.unix_date(F.to_date(timestamp)) / MATCH_WINDOW_DAYS)
