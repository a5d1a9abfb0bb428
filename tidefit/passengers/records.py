"""Validation and deduplication rules for feed records, confirmed outcomes and logged scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidefit.functions.scores import is_binary_label
from tidefit.functions.values import flag
from tidefit.passengers.tables import KEY, LABEL

# Ordering columns that determine each passenger's latest record, regardless of arrival time.
RECORD_ORDER = ["recorded_at", "record_id"]


def has_key_and_timestamp() -> Column:
    """Return whether a feed record has a non-null passenger key and event timestamp."""
    return F.isnotnull(KEY) & F.isnotnull("recorded_at")


def received_day() -> Column:
    """Return the date a message was first received, which is the same for all its duplicates."""
    return F.to_date("received_at").alias("received_day")


def with_null_record_order(passengers_df: DataFrame) -> DataFrame:
    """Add null ``RECORD_ORDER`` columns to non-feed rows, so any feed record takes precedence."""
    return passengers_df.selectExpr(
        "*", "cast(NULL AS timestamp_ntz) AS recorded_at", "bigint(NULL) AS record_id"
    )


def confirmed_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Return each passenger's latest binary outcome as ``(passenger_id, survived)``. Ties resolve to 1."""
    latest_positive_at = F.max(F.when(F.col(LABEL) == 1, F.col("confirmed_at")))
    return (
        outcomes_df.filter(is_binary_label(F.col(LABEL)))
        .groupBy(KEY)
        .agg(flag(latest_positive_at == F.max("confirmed_at")).alias(LABEL))
    )


def as_score_log(scored_df: DataFrame, scorer: str) -> DataFrame:
    """Convert newly scored, labelled rows to the ``score_log`` table schema."""
    return scored_df.select(
        F.lit(scorer).alias("scorer"),
        KEY,
        F.array(1 - F.col("probability"), "probability").alias("probability"),
        LABEL,
        F.localtimestamp().alias("scored_at"),
    )


def usable_scores(score_log_df: DataFrame) -> DataFrame:
    """Return score log rows with a binary ``label`` and a ``score`` (positive-class probability) in [0, 1]."""
    return (
        score_log_df.filter(is_binary_label(F.col(LABEL)))
        .selectExpr(
            "scorer",
            KEY,
            "get(probability, 1) AS score",
            f"double({LABEL}) AS label",
            "scored_at",
        )
        .filter("score BETWEEN 0 AND 1")
    )
