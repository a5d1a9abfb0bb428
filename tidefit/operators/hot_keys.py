"""Skew-aware joins and group aggregates.

Hot keys, which would overload a task, are detected from a small sample. There can only be a few
per shuffle partition, so their lookup rows and aggregates can be broadcast. All other keys use a
regular shuffle. Sampling only affects the execution strategy; results are exact and complete.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidefit.session import shuffle_width, within_broadcast_threshold
from tidefit.sources.local import sample_columns

# A key with fewer rows than this won't overload a task, regardless of its share of the data.
MIN_HOT_ROWS = 1000
# Expected sample count for a key right at the hot threshold. Keys that reach half this count are treated as hot.
_EXPECTED_SAMPLES_PER_HOT_KEY = 40
_SALTS_PER_TASK = 8
# Must differ from the seed of ``sample_columns``, which samples the subsample again.
_SUBSAMPLE_SEED = 2**20


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns, identified by hash."""

    keys: Sequence[str]
    hashes: list[int]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds_row(self) -> Column:
        return F.xxhash64(*self.keys).isin(self.hashes)

    def salt(self, id_cols: Sequence[str], num_salts: int) -> Column:
        """Return a salt in ``[0, num_salts)`` hashed from ``id_cols`` for hot-key rows, and 0 for other rows."""
        return F.when(
            self.holds_row(), F.pmod(F.hash(*id_cols), F.lit(num_salts))
        ).otherwise(0)


def find_hot_keys(
    df: DataFrame, *key_sets: Sequence[str], task_share: float = 0.5
) -> list[HotKeys]:
    """For each set of key columns, find the values that alone would fill ``task_share`` of a shuffle partition.

    Scans the input once and caches the key hashes of a few percent of the rows. This sample is used to estimate
    the row count, and about ``40 / task_share`` hashes per shuffle partition are then collected to the driver.
    """
    fraction = min(_EXPECTED_SAMPLES_PER_HOT_KEY / MIN_HOT_ROWS, 1.0)
    key_hashes = (
        F.xxhash64(*keys).alias(f"hash_{i}") for i, keys in enumerate(key_sets)
    )
    sampled_df = df.sample(fraction, seed=_SUBSAMPLE_SEED).select(*key_hashes).persist()
    try:
        hot_threshold = max(
            task_share * sampled_df.count() / fraction / shuffle_width(df.sparkSession),
            MIN_HOT_ROWS,
        )
        samples = sample_columns(
            sampled_df,
            _EXPECTED_SAMPLES_PER_HOT_KEY / (fraction * hot_threshold),
            *map(F.col, sampled_df.columns),
        )
    finally:
        sampled_df.unpersist()
    hot_keys = []
    for keys, sample in zip(key_sets, samples):
        hashes, counts = np.unique(sample, return_counts=True)
        hot_keys.append(
            HotKeys(keys, hashes[counts >= _EXPECTED_SAMPLES_PER_HOT_KEY / 2].tolist())
        )
    return hot_keys


def left_join_unique(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join a table of any size that has one row per join key, using null-safe equality.

    A table within Spark's broadcast threshold uses a regular join. For a larger one, hot-key rows are
    broadcast joined to just the matching table rows, and only the remaining rows are shuffled.
    """

    def join_null_safe(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        right_df = right_df.withColumnRenamed(key, "_table_key")
        return left_df.join(
            right_df, F.equal_null(F.col(key), F.col("_table_key")), "left"
        ).drop("_table_key")

    _require_same_type(df, table, key)
    hot_keys = (
        None
        if df.isStreaming or within_broadcast_threshold(table)
        else find_hot_keys(df, [key])[0]
    )
    if not hot_keys:
        return join_null_safe(df, table)
    is_hot = hot_keys.holds_row()
    return join_null_safe(df.filter(~is_hot), table).unionByName(
        join_null_safe(df.filter(is_hot), F.broadcast(table.filter(is_hot)))
    )


def with_group_aggregates(
    df: DataFrame,
    hot: HotKeys,
    unique_id: str,
    source: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-group aggregates to each row, grouping by ``hot.keys``.

    Regular groups use a window. Hot groups are pre-aggregated, from ``source`` if given as a cheaper way to
    read the same rows, and are salted by ``unique_id`` to spread them across window partitions.
    """
    if not hot:
        return df.withColumns(
            {
                name: agg_expr.over(Window.partitionBy(*hot.keys))
                for name, agg_expr in aggregates.items()
            }
        )
    hot_aggregates_df = (
        (df if source is None else source)
        .filter(hot.holds_row())
        .groupBy(F.struct(*hot.keys).alias("_hot_group"))
        .agg(
            F.struct(
                *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
            ).alias("_hot")
        )
    )
    salted_window = Window.partitionBy(*hot.keys, "_salt")
    return (
        df.withColumn(
            "_salt",
            hot.salt([unique_id], _SALTS_PER_TASK * shuffle_width(df.sparkSession)),
        )
        .withColumns(
            {
                name: agg_expr.over(salted_window)
                for name, agg_expr in aggregates.items()
            }
        )
        .join(
            F.broadcast(hot_aggregates_df),
            F.struct(*hot.keys) == F.col("_hot_group"),
            "left",
        )
        .withColumns(
            {name: F.coalesce(F.col("_hot")[name], name) for name in aggregates}
        )
        .drop("_salt", "_hot_group", "_hot")
    )


def with_group_sizes(
    df: DataFrame, groups: Mapping[str, Sequence[str]], unique_id: str
) -> DataFrame:
    """Add a group size column for each entry in ``groups``, which maps output names to grouping columns."""
    result_df = df
    for name, hot_keys in zip(groups, find_hot_keys(df, *groups.values())):
        result_df = with_group_aggregates(
            result_df, hot_keys, unique_id, source=df, **{name: F.count("*")}
        )
    return result_df


def _require_same_type(left_df: DataFrame, right_df: DataFrame, key: str) -> None:
    """Raise if the join key types differ, since equal values would hash differently and hot keys would not match."""
    key_types = {df.schema[key].dataType.simpleString() for df in (left_df, right_df)}
    if len(key_types) > 1:
        raise TypeError(
            f"{key} must have one type on both sides of the join, not {sorted(key_types)}"
        )
