"""Join helpers that avoid shuffling the large side where possible. The join strategy never affects the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidefit.llm.text import text_hash
from tidefit.session import estimated_bytes

MAX_BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 16 * 2**20
_BITMAP_BITS = 2**26


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its file size and row count are both within the limits.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    is_small = (
        estimated_bytes(materialized_df) <= BROADCAST_BYTES
        and materialized_df.count() <= MAX_BROADCAST_ROWS
    )
    return F.broadcast(materialized_df) if is_small else materialized_df


def prefilter_by_bitmap(
    df: DataFrame, lookup_df: DataFrame, *keys: Column | str
) -> DataFrame:
    """Keep rows whose join keys occur in ``lookup_df``, plus false positives, as a cheap step before an exact join.

    Keys are hashed into a broadcast bitmap of at most 8 MB. The false positive rate rises as the bitmap fills.
    """
    bit_index = F.xxhash64(*keys).bitwiseAND(_BITMAP_BITS - 1)
    cell = F.shiftright(bit_index, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index.bitwiseAND(63).cast("int")
    )
    bitmap = lookup_df.groupBy(cell.alias("_cell")).agg(F.bit_or(mask).alias("_bits"))
    return df.join(
        F.broadcast(bitmap),
        (cell == F.col("_cell")) & (mask.bitwiseAND(F.col("_bits")) != 0),
        "semi",
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join documents to a materialized findings table on ``doc_id`` and ``text_hash``. The join is null-safe.

    Column names may be ambiguous, so select from the result with ``docs[name]`` and ``findings[name]``.
    """
    conditions = [
        docs[name].eqNullSafe(findings[name]) for name in ("doc_id", *also_on)
    ]
    return docs.join(
        broadcast_if_small(findings),
        [*conditions, text_hash(docs["text"]) == findings["text_hash"]],
        how,
    )
