"""Per-segment logistic regression that scales to many segments and skewed segment sizes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidefit.operators import newton
from tidefit.operators.indexing import CategoryIndexer
from tidefit.operators.logistic import coefficient_names, coefficient_schema
from tidefit.operators.newton import SolverSettings
from tidefit.operators.training import FitRequest, fit_models
from tidefit.operators.training_set import TrainingSet
from tidefit.sources.local import create_local_df
from tidefit.sources.storage import materialized

MAX_ROWS_PER_TASK = 20_000
SEGMENTS_PER_BATCH = 512
_SEGMENT_INDEX_COLUMN = "_segment_index"


def fit_per_segment(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    label: str,
    settings: SolverSettings = SolverSettings(),
    task_rows: int = MAX_ROWS_PER_TASK,
    segments_per_wave: int = SEGMENTS_PER_BATCH,
) -> DataFrame:
    """Fit one model per segment and return its row count ``n``, ``positives``, ``objective`` and coefficients.

    The objective and coefficients are null for single-class segments. A segment with at most ``task_rows``
    rows is shuffled to a single task and fitted there. Larger segments are fitted without shuffling their
    rows, in batches of up to ``segments_per_wave`` that share each distributed pass over the data.
    """
    keyed_df = df.select(F.struct(*by).alias("_segment"), label, *features)
    indexer_model = CategoryIndexer(["_segment"]).fit(keyed_df)
    segments_df = indexer_model.table(keyed_df.sparkSession)
    indexed_df = indexer_model.transform(keyed_df).drop("_segment")
    # Segments are indexed by descending row count, so the large ones come first.
    n_large = segments_df.where(F.col("n") > task_rows).count()

    schema = StructType.fromDDL(
        f"idx bigint, positives bigint, objective double, {coefficient_schema(features)}"
    )
    models_df = _fit_in_tasks(
        indexed_df.where(F.col(_SEGMENT_INDEX_COLUMN) >= n_large),
        features,
        label,
        settings,
        schema,
    )
    for batch_start in range(0, n_large, segments_per_wave):
        segment_indices = range(
            batch_start, min(batch_start + segments_per_wave, n_large)
        )
        batch_models_df = _fit_distributed(
            indexed_df, segment_indices, features, label, settings, schema
        )
        models_df = models_df.unionByName(
            materialized(batch_models_df)
            if segment_indices.stop < n_large
            else batch_models_df
        )
    return segments_df.join(models_df, "idx").select("value.*", "n", *schema.names[1:])


def _fit_in_tasks(
    indexed_df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: SolverSettings,
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)
    coefficient_cols = coefficient_names(features)

    def fit_segment(table: pa.Table) -> pa.Table:
        block = np.array(
            [table[name].to_numpy() for name in [label, *features]], dtype=np.float64
        )
        moments = newton.compute_moments(block)
        solver = newton.search(moments, settings)
        solution = newton.complete(
            solver, lambda point: newton.compute_loss_terms(block, point, moments.mean)
        )
        record = {
            "idx": table[_SEGMENT_INDEX_COLUMN][0].as_py(),
            "positives": moments.positives,
        }
        if moments.both_labels:
            record.update(
                zip(coefficient_cols, solution.coefficients),
                objective=solution.history[-1],
            )
        return pa.Table.from_pylist([record], arrow_schema)

    return indexed_df.groupBy(_SEGMENT_INDEX_COLUMN).applyInArrow(fit_segment, schema)


def _fit_distributed(
    indexed_df: DataFrame,
    segment_indices: range,
    features: Sequence[str],
    label: str,
    settings: SolverSettings,
    schema: StructType,
) -> DataFrame:
    # Sorting within partitions keeps the cached blocks large when a partition holds many segments.
    batch_df = indexed_df.where(
        F.col(_SEGMENT_INDEX_COLUMN).between(segment_indices[0], segment_indices[-1])
    ).sortWithinPartitions(_SEGMENT_INDEX_COLUMN)
    with TrainingSet(
        batch_df, features, label, F.col(_SEGMENT_INDEX_COLUMN)
    ) as training_set:
        fits = fit_models(
            training_set, [FitRequest(settings, (idx,)) for idx in segment_indices]
        )
    records = [
        {
            "idx": idx,
            "positives": fit.positives,
            **(fit.as_record() if fit.both_labels else {}),
        }
        for idx, fit in zip(segment_indices, fits)
    ]
    return create_local_df(indexed_df.sparkSession, records, schema)
