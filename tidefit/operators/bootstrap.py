"""Bootstrap confidence intervals for ROC AUC.

Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each resample draws a row Poisson(1)
times, so k rows with the same score and label are drawn Poisson(k) times. Resampling changes the
counts but not the order, so all resamples share a single sort and no rows are duplicated.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidefit.operators.curves import (
    ScoreRanking,
    merge_concordant_pairs,
    auc_from_concordant_pairs,
)
from tidefit.operators.splits import SEED

Z_95 = 1.96
CHUNK_ROWS = 32_768


def bootstrap_auc(
    ranking: ScoreRanking,
    num_resamples: int = 100,
    seed: int = SEED,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Compute the exact ``auc``, its ``std_error`` and 95% interval (``ci_low``, ``ci_high``) per group.

    The ranking is chunked by exact rank and each chunk is seeded separately, so the result is
    independent of partitioning. Groups and resamples that lack either class are skipped.
    """
    by = ranking.by

    def resample_chunk(key: tuple[pa.Scalar, ...], points: pa.Table) -> pa.Table:
        """Return one partial aggregate per resample for this chunk. Resample 0 is the original data."""
        points = points.sort_by("called")
        counts = np.array([points["pos"].to_numpy(), points["neg"].to_numpy()])
        rng = np.random.default_rng(
            [seed, *(zlib.crc32(repr(key_value.as_py()).encode()) for key_value in key)]
        )
        records = []
        for resample_id in range(num_resamples + 1):
            pos, neg = rng.poisson(counts) if resample_id else counts
            concordant_pairs = neg @ (pos.cumsum() - pos / 2)
            records.append(
                {
                    "resample": resample_id,
                    "pos": pos.sum(),
                    "neg": neg.sum(),
                    "won": concordant_pairs,
                }
            )
        table = pa.Table.from_pylist(records)
        for name, key_value in zip([*by, "chunk"], key):
            table = table.append_column(name, pa.repeat(key_value, len(records)))
        return table

    # Negate the chunk IDs so that they sort in the same order as the scores.
    chunks_df = (
        ranking.points()
        .filter("positives > 0 AND negatives > 0")
        .select(
            *by,
            "pos",
            "neg",
            F.expr("tp + fp AS called"),
            F.expr(f"-((tp + fp) div {chunk_rows}) AS chunk"),
        )
    )
    schema = f"resample bigint, pos bigint, neg bigint, won double, {chunks_df.select(*by, 'chunk').schema.toDDL()}"
    partials_df = chunks_df.groupBy(*by, "chunk").applyInArrow(resample_chunk, schema)
    return (
        merge_concordant_pairs(partials_df, [*by, "resample"], "chunk")
        .withColumn("area", auc_from_concordant_pairs())
        .groupBy(*by)
        .agg(
            F.expr("max(area) FILTER (WHERE resample = 0) AS auc"),
            F.expr("stddev(area) FILTER (WHERE resample > 0) AS std_error"),
        )
        .selectExpr(
            "*",
            f"greatest(auc - {Z_95}D * std_error, 0) AS ci_low",
            f"least(auc + {Z_95}D * std_error, 1) AS ci_high",
        )
    )
