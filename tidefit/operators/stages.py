"""Base classes for implementing Spark ML pipeline stages as dataclasses.

Stages can be combined with MLlib stages in a ``Pipeline`` and use the same persistence API. A
stage is saved as one JSON file, plus a Parquet table for each large fitted table.
"""

from __future__ import annotations

import dataclasses
import importlib
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidefit.sources.storage import Location
from tidefit.sources.versions import new_version, require_version

# Spark ML reads the class name of a saved stage from this file.
_METADATA_FILE = "metadata/part-00000"


class StageEstimator(Estimator):
    """Base class for stages that must be fitted on training data. ``_fit`` returns a ``Stage``."""

    def __post_init__(self) -> None:
        super().__init__()


class Stage(Transformer, MLWritable, MLReadable):
    """Base class for transformers that can be saved and loaded."""

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


@dataclass(eq=False)
class StagePipeline(Stage):
    """Stages that are applied in order and saved together."""

    stages: list[Stage]

    @classmethod
    def fit(
        cls, stages: Sequence[Stage | StageEstimator], df: DataFrame
    ) -> StagePipeline:
        """Fit each estimator on the output of the preceding stages."""
        return cls(Pipeline(stages=list(stages)).fit(df).stages)

    def _transform(self, df: DataFrame) -> DataFrame:
        for stage in self.stages:
            df = stage.transform(df)
        return df


def publish_stage(stage: Stage, output: Location, **metadata: Any) -> None:
    """Save the stage as a new version of ``output`` with provenance metadata. Previous versions are retained."""
    with new_version(output) as version:
        stage.write().session(output.spark).save(version.folder.path)
        version.notes.update(metadata)


def read_published_stage(output: Location) -> Stage:
    """Load the most recently published stage from ``output``."""
    return Stage.read().session(output.spark).load(require_version(output).folder.path)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        folder = Location(self.sparkSession, path)
        (folder / _METADATA_FILE).write_json(
            _serialize(self._stage, folder, itertools.count())
        )


class _StageReader(MLReader):
    def load(self, path: str) -> Stage:
        folder = Location(self.sparkSession, path)
        return _deserialize((folder / _METADATA_FILE).read_json(), folder)


def _serialize(value: Any, folder: Location, table_ids: Iterator[int]) -> Any:
    """Convert a value to JSON-compatible types. DataFrames are written to ``folder`` and referenced by name."""
    if dataclasses.is_dataclass(value):
        fields = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }
        qualified_name = f"{type(value).__module__}.{type(value).__name__}"
        return {
            "class": qualified_name,
            "fields": _serialize(fields, folder, table_ids),
        }
    if isinstance(value, DataFrame):
        name = f"table_{next(table_ids)}"
        value.write.parquet((folder / name).path)
        return {"table": name}
    if isinstance(value, StructType):
        return {"schema": value.jsonValue()}
    if isinstance(value, dict):
        return {
            "entries": {
                key: _serialize(item, folder, table_ids) for key, item in value.items()
            }
        }
    if isinstance(value, (list, tuple)):
        return [_serialize(item, folder, table_ids) for item in value]
    return value


def _deserialize(serialized: Any, folder: Location) -> Any:
    match serialized:
        case {"class": name, "fields": fields}:
            module, _, class_name = name.rpartition(".")
            cls = getattr(importlib.import_module(module), class_name)
            if not dataclasses.is_dataclass(cls):
                raise TypeError(f"{name} is not part of a saved stage")
            return cls(**_deserialize(fields, folder))
        case {"table": name}:
            return folder.spark.read.parquet((folder / name).path)
        case {"schema": schema}:
            return StructType.fromJson(schema)
        case {"entries": entries}:
            return {key: _deserialize(item, folder) for key, item in entries.items()}
        case list():
            return [_deserialize(item, folder) for item in serialized]
    return serialized
