"""Scalable drift detection between two DataFrames using the exact Kolmogorov-Smirnov distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidefit.functions.literals import named
from tidefit.functions.missing import is_finite
from tidefit.operators.ordering import (
    RANGE_COLUMN,
    ROWS_PER_RANGE,
    assign_range_buckets,
    with_running_totals,
)
from tidefit.sources.local import create_local_df

_SIDES = ["train", "new"]
_GAP_TIE_TOLERANCE = 1e-12


def compute_distribution_distances(
    train_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Compute the KS ``distance`` per numeric column, with each input's count and mean of finite values.

    The distance is the maximum gap between the empirical CDFs, or null if either input has no finite values.
    ``at_value`` is the smallest value at which it occurs. Each input is scanned once, equal values are
    aggregated before the shuffle, and only each range bucket's largest gaps are shuffled further.
    """
    numeric_cols = [named(name).cast("double").alias(name) for name in columns]
    tagged_train_df, tagged_new_df = (
        df.select(F.lit(side).alias("side"), *numeric_cols)
        for side, df in zip(_SIDES, (train_df, new_df))
    )
    counts_df = (
        tagged_train_df.union(tagged_new_df)
        .unpivot("side", None, "column_name", "value")
        .filter(is_finite(F.col("value")))
        .groupBy("column_name", "value")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in _SIDES))
    )
    totals_df = with_running_totals(
        assign_range_buckets(counts_df, "value", rows_per_range),
        ["column_name"],
        "value",
        _SIDES,
    )

    def keep_near_max_gap(*partition_cols: str) -> Column:
        return F.when(
            F.col("gap")
            >= F.max("gap").over(Window.partitionBy(*partition_cols))
            - _GAP_TIE_TOLERANCE,
            F.col("gap"),
        )

    train_cdf, new_cdf = (
        F.try_divide(f"running_{side}", f"total_{side}") for side in _SIDES
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("train", "new", "mean_train", "mean_new")
    ]
    distances_df = (
        totals_df.withColumn("gap", F.abs(train_cdf - new_cdf))
        .withColumns(
            {
                f"mean_{side}": F.col("value") * F.try_divide(side, f"total_{side}")
                for side in _SIDES
            }
        )
        .withColumn("gap", keep_near_max_gap(RANGE_COLUMN, "column_name"))
        .groupBy(RANGE_COLUMN, "column_name", "gap")
        .agg(F.min("value").alias("value"), *sum_exprs)
        .withColumn("gap", keep_near_max_gap("column_name"))
        .groupBy("column_name")
        .agg(
            *sum_exprs,
            F.max("gap").alias("distance"),
            F.expr("min(value) FILTER (WHERE gap IS NOT NULL) AS at_value"),
        )
    )
    column_names_df = create_local_df(
        train_df.sparkSession,
        [{"column_name": name} for name in columns],
        "column_name string",
    )
    report_df = column_names_df.join(distances_df, "column_name", "left").fillna(
        0, _SIDES
    )
    return report_df.withColumnsRenamed({side: f"n_{side}" for side in _SIDES})
