"""Row-level operators: filtering without predicate pushdown, validation and deduplication by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidefit.functions.values import all_true


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Predicate pushdown inlines a column's full expression at every reference. Spark can't push down
    a filter on a generator's output, so the condition is wrapped in ``explode``.
    """
    return (
        df.withColumn("_keep", F.explode(F.array(condition)))
        .filter("_keep")
        .drop("_keep")
    )


def find_invalid_rows(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return rows where any check is false or null, with the names of the failed checks in ``problems``."""
    failed_checks = F.array(
        *(F.when(condition, None).otherwise(name) for name, condition in checks.items())
    )
    return filter_without_pushdown(df, ~all_true(checks.values())).withColumn(
        "problems", F.array_compact(failed_checks)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Nulls sort lowest.

    Columns named in ``aggregates`` are instead aggregated over all rows for the key. Each task
    shuffles only one row per key, regardless of how often the key occurs.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(
            latest.alias("_latest"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(
            *(f"_latest.{name}" if name in value_cols else name for name in df.columns)
        )
    )
