"""Approximate summaries that use bounded memory and don't shuffle input rows.

Each task builds one sketch. A large table produces too many sketches to merge in a single task,
so they are merged in two stages: in parallel within merge buckets, then across buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidefit.functions.literals import named
from tidefit.functions.missing import finite_or_null, is_missing

NUM_MERGE_BUCKETS = 256
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14


def merge_bucket() -> Column:
    """Return a grouping column that assigns each partition's sketch to a merge bucket."""
    return (F.spark_partition_id() % NUM_MERGE_BUCKETS).alias("_lane")


def estimate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Return ``(column_name, n_present, approx_distinct)`` for every column, excluding missing values."""
    bucket_aggs, column_stats = [], []
    for k, field in enumerate(rows.schema):
        # Hash the values first, because the sketch supports few types and ignores empty strings.
        value_hash = F.when(~is_missing(field), F.xxhash64(named(field.name)))
        bucket_aggs += [
            F.count(value_hash).alias(f"n_{k}"),
            F.hll_sketch_agg(value_hash, _HLL_BITS).alias(f"sketch_{k}"),
        ]
        n = F.zeroifnull(F.sum(f"n_{k}"))
        estimate = F.hll_sketch_estimate(F.hll_union_agg(f"sketch_{k}"))
        column_stats.append(F.struct(F.lit(field.name), n, F.least(estimate, n)))
    return (
        rows.groupBy(merge_bucket())
        .agg(*bucket_aggs)
        .agg(F.array(*column_stats).alias("_columns"))
        .select(
            F.inline("_columns").alias("column_name", "n_present", "approx_distinct")
        )
    )


def find_frequent_values(rows: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return values found in at least a ``min_support`` fraction of the ``n`` non-null rows, with their ``approx_count``.

    Values with a frequency below ``min_support / 2`` are never reported. Merge buckets that omit a value
    from their top-k contribute a frequency error of at most ``min_support / 8``, and the sketch's own error
    is smaller still, so the total stays within the ``min_support / 4`` margin on either side of the cutoff.
    """
    top_k = math.ceil(8 / min_support)
    max_items_tracked = math.ceil(32 / min_support)
    non_null_df = rows.filter(F.isnotnull(named(column)))
    return (
        non_null_df.groupBy(merge_bucket())
        .agg(
            F.call_function(
                "approx_top_k", named(column), F.lit(top_k), F.lit(max_items_tracked)
            ).alias("_top")
        )
        .select(F.inline("_top").alias(column, "_count"))
        .groupBy(named(column))
        .agg(F.sum("_count").alias("approx_count"))
        .withColumn("n", non_null_df.agg(F.count("*")).scalar())
        .filter(F.col("approx_count") >= 0.75 * min_support * F.col("n"))
    )


def approx_quantiles(
    rows: DataFrame, columns: Sequence[str], bins: int, rank_error: float = 2e-4
) -> dict[str, list[float]]:
    """Return each column's approximate quantiles at 1/bins, 2/bins and so on.

    Only finite values are used. A column with no finite values maps to an empty list.
    """
    finite_df = rows.select(
        *(
            finite_or_null(named(name).cast("double")).alias(f"x{k}")
            for k, name in enumerate(columns)
        )
    )
    return dict(
        zip(
            columns,
            finite_df.approxQuantile(
                finite_df.columns, [k / bins for k in range(1, bins)], rank_error
            ),
        )
    )
