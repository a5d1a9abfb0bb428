"""Assign rows to shards with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no lookup table is needed. Adding
a shard moves a proportional share of the rows to the new shard and leaves all other rows in place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidefit.functions.literals import named
from tidefit.llm.joins import MAX_BROADCAST_ROWS
from tidefit.session import shuffle_width
from tidefit.sources.storage import Location
from tidefit.sources.versions import publish

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
# A key jumps about ln(num_shards) times. Even with 2**31 shards, the chance of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128
_LOW_BITS = 2**32 - 1
_RANGES_PER_TASK = 8


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard ID of a 64-bit key. The result matches the published algorithm."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    def build_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_lcg_state(state["high"], state["low"])
        target = F.floor(
            (state["target"] + 1) * (float(2**31) / (F.shiftright(high, 1) + 1))
        )
        return F.when(
            state["target"] < num_shards,
            build_state(high, low, state["target"], target),
        ).otherwise(state)

    initial = build_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_BITS), F.lit(0), F.lit(0)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS))), initial, jump
    )["shard"].cast("int")


def get_shard_id(key: str, num_shards: int) -> Column:
    """Return the shard ID for each value of the ``key`` column. Null is treated as a regular key."""
    return jump_hash(F.xxhash64(named(key)), num_shards)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within that shard.

    Rows with the same ``key``, including null, share a shard; key on the text to co-locate duplicates.
    Slots are ordered by a hash of the ``identity`` columns, which gives a deterministic pseudorandom order
    with duplicate rows in adjacent slots. Existing ``shard`` and ``slot`` columns are replaced; all others are kept.

    To avoid skew, no single task numbers a whole shard or all rows of a hot key. The hashes are split
    into ranges, and each range is offset by the cumulative row count of the preceding ranges.
    """
    range_bits = max(
        math.ceil(
            math.log2(_RANGES_PER_TASK * shuffle_width(df.sparkSession) / num_shards)
        ),
        1,
    )
    sort_key = F.xxhash64(F.lit("slot"), *map(named, identity))
    sharded_df = df.select(
        F.struct(*map(named, df.drop("shard", "slot").columns)).alias("row"),
        get_shard_id(key, num_shards).alias("shard"),
        sort_key.alias("order"),
        F.shiftright(sort_key, 64 - range_bits).alias("range"),
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("range"))
    counts_df = sharded_df.groupBy("shard", "range").count()
    offsets_df = counts_df.select(
        "shard", "range", (running_count - F.col("count")).alias("start")
    )
    return (
        sharded_df.withColumn(
            "in_range",
            F.row_number().over(Window.partitionBy("shard", "range").orderBy("order")),
        )
        .join(
            (
                F.broadcast(offsets_df)
                if num_shards << range_bits <= MAX_BROADCAST_ROWS
                else offsets_df
            ),
            ["shard", "range"],
            "left",
        )
        .select(
            "row.*", "shard", (F.col("start") + F.col("in_range") - 1).alias("slot")
        )
    )


def publish_shards(
    docs_df: DataFrame, num_shards: int, output: Location, key: str = "doc_id"
) -> DataFrame:
    """Write the documents with their slots, partitioned by shard, and return the written table."""
    return publish(
        assign_shards(docs_df, num_shards, key), output, partition_by=["shard"]
    )


def _next_lcg_state(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``state * _MULTIPLIER + 1`` modulo 2**64, in 32-bit halves because Spark raises on overflow.

    The multiplier's low half is treated as negative, which keeps every product within 63 bits.
    """
    multiplier_high = (_MULTIPLIER >> 32) + 1
    multiplier_low = (_MULTIPLIER & _LOW_BITS) - 2**32
    next_low = low * multiplier_low + 1
    next_high = (
        (high * multiplier_low).bitwiseAND(_LOW_BITS)
        + low * multiplier_high
        + F.shiftright(next_low, 32)
    )
    return next_high.bitwiseAND(_LOW_BITS), next_low.bitwiseAND(_LOW_BITS)
