"""Exact data profiling: missing values, value counts, group means and feature statistics.

Each summary scans its input once and partially aggregates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidefit.functions.literals import named
from tidefit.functions.missing import finite_or_null, is_missing
from tidefit.sources.local import create_local_df


def count_missing(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(column_name, n_rows, n_missing)`` per group for every column not in ``by``, regardless of type."""
    fields = [field for field in df.schema if field.name not in by]
    column_stats = [
        F.struct(F.lit(field.name), F.count("*"), F.count_if(is_missing(field)))
        for field in fields
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*column_stats).alias("_columns"))
        .select(*by, F.inline("_columns").alias("column_name", "n_rows", "n_missing"))
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``keep`` columns, ``column_name`` and ``value`` cast to string."""
    value_cols = [named(name).cast("string").alias(name) for name in columns]
    return df.unpivot(list(keep), value_cols, "column_name", "value")


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value, n)`` for each distinct value of the columns, including null."""
    return (
        unpivot_columns(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )


def group_means(df: DataFrame, by: Sequence[str | Column], column: str) -> DataFrame:
    """Return each group's row count ``n`` and the count (``n_finite``), ``total`` and ``mean`` of its finite values."""
    value = finite_or_null(named(column).cast("double"))
    return df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.count(value).alias("n_finite"),
        F.sum(value).alias("total"),
        F.try_divide(F.sum(value), F.count(value)).alias("mean"),
    )


def compare_categories(
    train_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each value's count and relative frequency in both DataFrames, flagging values ``unseen`` in training."""
    values_df = unpivot_columns(train_df, columns).withColumn("is_new", F.lit(False))
    values_df = values_df.unionByName(
        unpivot_columns(new_df, columns).withColumn("is_new", F.lit(True))
    )
    return (
        values_df.groupBy("column_name", "value")
        .agg(
            F.count_if(~F.col("is_new")).alias("n_train"),
            F.count_if("is_new").alias("n_new"),
        )
        .withColumns(
            {
                "share_train": F.try_divide(
                    "n_train", train_df.agg(F.count("*")).scalar()
                ),
                "share_new": F.try_divide("n_new", new_df.agg(F.count("*")).scalar()),
                "unseen": F.col("n_train") == 0,
            }
        )
    )


def describe_features(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute each feature's range, mean, sample standard deviation and Pearson correlation with the label."""
    value_cols = [named(name).cast("double").alias(name) for name in features]
    both_non_constant = "min(value) < max(value) AND min(label) < max(label)"
    correlation = "try_divide(covar_samp(value, label), stddev(value) * stddev(label))"
    long_df = df.unpivot(
        [named(label).cast("double").alias("label")], value_cols, "feature", "value"
    )
    # Add a null row per feature so it is reported even for empty input. The aggregates ignore nulls.
    placeholders_df = create_local_df(
        df.sparkSession, [{"feature": name} for name in features], "feature string"
    )
    return (
        long_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.count("value").alias("n"),
            F.count_if(F.col("value") != 0).alias("n_nonzero"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean"),
            F.stddev("value").alias("stddev"),
            F.when(F.expr(both_non_constant), F.expr(correlation)).alias(
                "label_correlation"
            ),
        )
    )
