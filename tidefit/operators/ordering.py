"""Distributed row numbers and running totals for data too large to sort in one task.

Spark processes each window partition in a single task. These operators split the sort key into
ranges, process the ranges in parallel, and then offset each range by the totals of the preceding ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidefit.functions.literals import complex_literal
from tidefit.sources.local import sample_columns
from tidefit.sources.storage import materialized

RANGE_COLUMN = "_range"
# Many small ranges distribute evenly across tasks and sort fastest. Their boundaries are a constant in the query plan.
ROWS_PER_RANGE = 2048
_MAX_RANGES = 65_536
_SAMPLES_PER_RANGE = 8
# monotonically_increasing_id() stores the row number in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers in sort order. Return the DataFrame, backed by shared storage, and its row count."""
    sorted_df = materialized(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(p, 0) for p in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    index_in_partition = F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    return (
        sorted_df.withColumn(
            output_col,
            F.get(complex_literal(offsets, "array<bigint>"), partition_id)
            + index_in_partition,
        ),
        offsets[-1],
    )


def assign_range_buckets(
    df: DataFrame, column: str, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Materialize the DataFrame and add a range bucket index based on a numeric column.

    The index increases with the value. Boundaries come from a sample, so buckets are similar in size
    regardless of the distribution. They only affect load balancing, not downstream results.
    """
    materialized_df = materialized(df)
    # This reads only file footers. In Spark 4.1, an Observation would make every later MLlib model unserializable.
    n_rows = materialized_df.count()
    n_ranges = min(n_rows // rows_per_range, _MAX_RANGES)
    boundaries = []
    if n_ranges > 1:
        (sample,) = sample_columns(
            materialized_df,
            _SAMPLES_PER_RANGE * n_ranges / n_rows,
            F.col(column).cast("double"),
        )
        boundaries = np.sort(sample[np.isfinite(sample)])[
            :: max(len(sample) // n_ranges, 1)
        ].tolist()
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol=column, outputCol=RANGE_COLUMN, handleInvalid="keep"
    ).transform(materialized_df)
    return bucketed_df.withColumn(RANGE_COLUMN, F.col(RANGE_COLUMN).cast("int"))


def with_running_totals(
    bucketed_df: DataFrame,
    by: Sequence[str],
    order_by: str,
    value_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Compute running totals of ``value_cols`` within each group, ordered by a numeric column.

    The input must come from ``assign_range_buckets`` and have one row per group and non-null ``order_by`` value.
    Three columns are added for each value column ``x``: ``running_x``, the sum through the current row;
    ``total_x``, the group total; and ``next_x``, the value in the group's next row.

    Each range bucket gets an offset row holding the totals of the preceding buckets. That row is
    shuffled together with its bucket, so no join or broadcast is needed.
    """
    direction = F.desc_nulls_first if descending else F.asc_nulls_first
    first_by = F.max_by if descending else F.min_by

    group_window = Window.partitionBy(*by).orderBy(direction(RANGE_COLUMN))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*by, RANGE_COLUMN)
        .agg(
            *(F.sum(x).alias(f"sum_{x}") for x in value_cols),
            *(first_by(x, order_by).alias(f"first_{x}") for x in value_cols),
        )
        .select(
            *by,
            RANGE_COLUMN,
            *(F.sum(f"sum_{x}").over(preceding_window).alias(x) for x in value_cols),
            *(
                F.sum(f"sum_{x}").over(full_window).alias(f"total_{x}")
                for x in value_cols
            ),
            *(
                F.lead(f"first_{x}").over(group_window).alias(f"next_{x}")
                for x in value_cols
            ),
        )
    )

    bucket_window = Window.partitionBy(RANGE_COLUMN, *by).orderBy(direction(order_by))
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_cols = {}
    for x in value_cols:
        new_cols[f"running_{x}"] = F.sum(x).over(running_window)
        new_cols[f"total_{x}"] = F.first(f"total_{x}").over(running_window)
        new_cols[f"next_{x}"] = F.coalesce(
            F.lead(x).over(bucket_window), F.first(f"next_{x}").over(running_window)
        )
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(new_cols)
        .filter(F.isnotnull(order_by))
    )
