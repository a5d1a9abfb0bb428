"""Jobs for batch scoring with saved models and upserting the passengers to be scored."""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidefit.functions.scores import (
    is_binary_label,
    predicted_class,
    probability_of,
    weighted_f1,
)
from tidefit.operators.curves import ScoreRanking
from tidefit.operators.rows import latest_per_key, filter_without_pushdown
from tidefit.passengers import saved_models
from tidefit.passengers.records import (
    RECORD_ORDER,
    with_null_record_order,
    has_key_and_timestamp,
    received_day,
)
from tidefit.passengers.tables import ATTRIBUTES, KEY, LABEL, read_table
from tidefit.session import run_concurrently
from tidefit.sources.daily_table import DailyTable, is_within_days
from tidefit.sources.storage import output_folder
from tidefit.sources.versions import current_version, publish, publish_all

__all__ = [
    "saved_model_scores",
    "saved_model_comparison",
    "model_change_flips",
    "top_scored_passengers",
    "passenger_merge",
    "daily_scoring_backfill",
]

TOP_PER_CLASS = 10
BACKFILL_COMMITS = 3


def saved_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every unlabelled passenger with the latest saved model. Writes ``scores``."""
    model = saved_models.load_latest_model(spark, data_dir)
    scores = saved_models.score(
        read_table(spark, data_dir, "new_passengers"), model
    ).select(
        KEY,
        F.lit(model["model_id"]).cast("bigint").alias("model_id"),
        "margin",
        "probability",
        "prediction",
    )
    return publish(scores, output_folder(spark, output_dir) / "scores")


def saved_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on the labelled passengers and flag the one with the most correct predictions."""
    models = read_table(spark, data_dir, "saved_models")
    labelled = read_table(spark, data_dir, "passengers").filter(
        is_binary_label(F.col(LABEL))
    )
    scored = saved_models.score_with_models(labelled, models)
    scores_and_labels = scored.selectExpr(
        "model_id", "margin AS score", f"{LABEL} AS label"
    )
    n_correct = F.col("tp") + F.col("tn")
    # The unpartitioned window is cheap because aggregation leaves one row per model.
    return (
        ScoreRanking(scores_and_labels, ["model_id"])
        .areas(predicted_class(probability_of(F.col("score"))) == 1)
        .join(models.select("model_id"), "model_id", "right")
        .fillna(0, ["tp", "fp", "fn", "tn"])
        .select(
            "model_id",
            F.expr("tp + fp + fn + tn AS n"),
            n_correct.alias("n_correct"),
            F.zeroifnull(weighted_f1()).alias("weighted_f1"),
            "auc",
            (
                F.row_number().over(
                    Window.orderBy(n_correct.desc(), F.desc("model_id"))
                )
                == 1
            ).alias("best"),
        )
    )


def model_change_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the passengers whose predicted class differs between the two latest saved models."""
    models = saved_models.get_latest_models(
        read_table(spark, data_dir, "saved_models"), 2
    )
    new_prob = old_prob = F.expr("double(NULL)")
    if len(models) == 2:
        new_prob, old_prob = (
            probability_of(saved_models.margin(saved_models.model_literal(model)))
            for model in models
        )
    scored = (
        saved_models.prepare_for_scoring(read_table(spark, data_dir, "new_passengers"))
        .select(
            KEY, old_prob.alias("old_probability"), new_prob.alias("new_probability")
        )
        .withColumn("new_prediction", predicted_class(F.col("new_probability")))
    )
    return filter_without_pushdown(
        scored, F.col("new_prediction") != predicted_class(F.col("old_probability"))
    )


def top_scored_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring unlabelled passengers per travel class, using the latest model.

    Spark applies the limit within each task before the shuffle, so a large class does not cause skew.
    """
    model = saved_models.load_latest_model(spark, data_dir)
    rank_window = Window.partitionBy("pclass").orderBy(F.desc("margin"), KEY)
    return (
        saved_models.score(read_table(spark, data_dir, "new_passengers"), model)
        .select(
            "pclass",
            F.row_number().over(rank_window).alias("position"),
            KEY,
            "name",
            "probability",
        )
        .filter(F.col("position") <= TOP_PER_CLASS)
    )


def passenger_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the unlabelled passengers, taking all columns from each passenger's latest record.

    The target, ``passengers``, is seeded from ``new_passengers`` and tracks each row's source record,
    so duplicate or stale records have no effect. The previous version stays readable until the new
    one is complete. Records without an id or timestamp are quarantined in ``unplaceable_records``.
    """
    output = output_folder(spark, output_dir)
    feed = read_table(spark, data_dir, "passenger_feed")
    if previous_version := current_version(output / "passengers"):
        target = previous_version.read_table()
    else:
        target = with_null_record_order(
            read_table(spark, data_dir, "new_passengers")
        ).withColumn("original", F.lit(True))
    changes = (
        feed.filter(has_key_and_timestamp())
        .drop("received_at")
        .withColumn("original", F.lit(False))
    )
    merged = latest_per_key(
        target.unionByName(changes), [KEY], RECORD_ORDER, original=F.bool_or("original")
    )
    published = publish_all(
        output,
        passengers=merged,
        unplaceable_records=feed.filter(~has_key_and_timestamp()),
    )
    action = (
        F.when(F.isnull("record_id"), "kept")
        .when(F.col("original"), "updated")
        .otherwise("inserted")
    )
    return published["passengers"].select(
        KEY, *ATTRIBUTES, "record_id", action.alias("action")
    )


def daily_scoring_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    commits: int = BACKFILL_COMMITS,
) -> DataFrame:
    """Backfill ``predictions`` from the full feed history, partitioned by received day, and summarise it.

    Partitions are written in batches, oldest first, and each batch filters the feed to its own days.
    A rerun skips completed partitions unless more messages have since arrived for them. The table holds
    scores from a single model, so a newer model needs a new output folder.
    """
    feed = read_table(spark, data_dir, "passenger_feed")
    model, daily_counts = run_concurrently(
        spark,
        lambda: saved_models.load_latest_model(spark, data_dir),
        feed.groupBy(received_day()).count().collect,
    )

    def score_days(days: Collection[date]) -> DataFrame:
        scored = saved_models.score(
            feed.filter(is_within_days("received_at", days)), model
        )
        # Duplicate messages get identical scores, so deduplicate after scoring, when the rows are narrow.
        return scored.select(
            "record_id", KEY, "probability", "prediction", received_day()
        ).distinct()

    table = DailyTable(
        output_folder(spark, output_dir) / "predictions",
        score_days([]).schema,
        "received_day",
        "record_id",
    )
    committed_metadata = table.finished_days()
    if any(
        metadata["model_id"] != model["model_id"]
        for metadata in committed_metadata.values()
    ):
        raise ValueError(
            f"{table.output} holds the scores of another model than {model['model_id']}"
        )
    expected_metadata = {
        day: {"deliveries": n, "model_id": model["model_id"]} for day, n in daily_counts
    }
    pending_days = sorted(
        day
        for day, metadata in expected_metadata.items()
        if committed_metadata.get(day) != metadata
    )
    for days in batched(pending_days, math.ceil(len(pending_days) / commits) or 1):
        table.write_days(
            score_days(days), {day: expected_metadata[day] for day in days}
        )

    return (
        table.read()
        .groupBy("received_day")
        .agg(
            F.count("*").alias("n_scored"),
            F.sum("prediction").alias("n_predicted_1"),
            F.avg("probability").alias("mean_probability"),
        )
    )
