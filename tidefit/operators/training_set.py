"""Labelled training data, cached across the cluster as columnar blocks for fast repeated passes."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Collection, Hashable, Iterable, Iterator, Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidefit.functions.literals import named
from tidefit.operators import newton

# Pickle this small module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(newton)

# Maximum number of partial aggregates collected to the driver per pass. Above this, executors merge them first.
FAN_IN = 64

BlockMapper = Callable[[int, np.ndarray], Iterable[tuple[Hashable, tuple]]]
BlockReducer = Callable[[tuple, tuple], tuple]


class TrainingSet:
    """Examples divided into splits numbered by ``part``, such as folds or train/validation. Use as a context manager.

    Each task packs its rows into columnar blocks of a few thousand rows, grouped by split, with each
    column downcast to the smallest lossless dtype. Blocks are cached in memory or on disk and are
    recomputed from lineage if an executor is lost. No rows are shuffled.

    Labels must be 0 or 1 and features must be finite. The per-row cost of a pass is quadratic in the
    number of features, so this suits tens of features; for thousands use MLlib's ``LogisticRegression``.
    """

    def __init__(
        self, df: DataFrame, features: Sequence[str], label: str, part: Column | int = 0
    ) -> None:
        self.features = list(features)
        values = F.array(*map(named, [label, *features])).cast("array<double>")
        self._blocks = _pack_blocks(
            df.select(F.lit(part).cast("int").alias("part"), values.alias("values"))
        )

    def __enter__(self) -> TrainingSet:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def moments(self, parts: Collection[int]) -> newton.Moments:
        """Return the combined moments of the given splits. Per-split moments are computed in one pass and cached."""
        part_moments = (
            self._moments_by_part[part]
            for part in sorted(parts)
            if part in self._moments_by_part
        )
        return reduce(
            newton.merge_moments,
            part_moments,
            newton.compute_moments(np.empty((len(self.features) + 1, 0))),
        )

    def aggregate(
        self, mapper: BlockMapper, reducer: BlockReducer = newton.add_sums
    ) -> dict[Hashable, tuple]:
        """Map every block to key-value pairs with ``mapper(part, block)`` and reduce them by key, in one pass."""

        def reduce_by_key(
            items: Iterable[tuple[Hashable, tuple]],
        ) -> dict[Hashable, tuple]:
            totals: dict[Hashable, tuple] = {}
            for key, value in items:
                totals[key] = tuple(
                    reducer(totals[key], value) if key in totals else value
                )
            return totals

        def map_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[Hashable, tuple]]:
            for batch in batches:
                for part, pickled in zip(batch["part"].to_pylist(), batch["block"]):
                    yield from mapper(
                        part,
                        np.array(pickle.loads(pickled.as_buffer()), dtype=np.float64),
                    )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"totals": [pickle.dumps(reduce_by_key(map_blocks(batches)))]}
            )

        def merge_partials(partials: Iterable[bytes]) -> dict[Hashable, tuple]:
            return reduce_by_key(
                item for pickled in partials for item in pickle.loads(pickled).items()
            )

        def merge_partition_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials = (
                pickled.as_py() for batch in batches for pickled in batch["totals"]
            )
            yield pa.record_batch({"totals": [pickle.dumps(merge_partials(partials))]})

        partials_df = self._blocks.mapInArrow(aggregate_partition, "totals binary")
        if self._tasks > FAN_IN:
            partials_df = partials_df.repartition(FAN_IN).mapInArrow(
                merge_partition_partials, "totals binary"
            )
        return merge_partials(row.totals for row in partials_df.collect())

    @cached_property
    def _tasks(self) -> int:
        return self._blocks.rdd.getNumPartitions()

    @cached_property
    def _moments_by_part(self) -> dict[Hashable, tuple]:
        return self.aggregate(
            lambda part, block: [(part, newton.compute_moments(block))],
            newton.merge_moments,
        )


def _pack_blocks(df: DataFrame) -> DataFrame:
    """Validate each row's split, label and features, and pack the rows into ``(part, block)`` records."""

    def downcast(values: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):
            candidates = (values.astype(dtype) for dtype in (np.int8, np.float32))
            return next(
                (
                    candidate
                    for candidate in candidates
                    if np.array_equal(candidate, values)
                ),
                values,
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].to_numpy(zero_copy_only=False)
            values = (
                batch["values"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
            )
            if batch["part"].null_count or not (
                np.isin(values[:, 0], (0, 1)).all() and np.isfinite(values).all()
            ):
                raise ValueError(
                    "every example needs a part, a label of 0 or 1 and finite features"
                )
            for part in np.unique(parts):
                block = pickle.dumps(
                    [downcast(column) for column in values[parts == part].T.copy()]
                )
                yield pa.record_batch(
                    {"part": pa.array([part], pa.int32()), "block": [block]}
                )

    return df.mapInArrow(pack_partition, "part int, block binary")
