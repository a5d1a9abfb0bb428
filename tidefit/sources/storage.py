"""Utilities for paths on Hadoop-compatible file systems and for the cluster's shared folder."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import partial
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Evaluates a DataFrame once and returns a materialized copy that survives executor loss.
Materializer = Callable[[DataFrame], DataFrame]


class Location:
    """A file or folder accessed through the Hadoop FileSystem API, which Spark's own readers also use."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __repr__(self) -> str:
        return self.path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def read_json(self) -> Any:
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, value: Any) -> None:
        """Write a small JSON file atomically. An existing file is never overwritten."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(value).encode())
        if not fs.rename(temp_path, path):
            raise OSError(f"could not create {self.path}")

    def move_to(self, target: Location) -> None:
        """Move the file within its file system, creating the target's parent folder if needed."""
        (fs, path), (_, target_path) = self._resolve(), target._resolve()
        if not (fs.mkdirs(target_path.getParent()) and fs.rename(path, target_path)):
            raise OSError(f"could not move {self.path} to {target.path}")

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        fs, path = self._resolve()
        return fs.makeQualified(path).depth()

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors, which must be configured when running on a cluster.

    In local mode, it defaults to the session's temporary folder, which Spark deletes when the
    session ends.
    """
    sc = spark.sparkContext
    if path := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return Location(spark, path)
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Location(spark, f"file://{SparkFiles.getRootDirectory()}")


def output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return a job's output location: ``output_dir`` if given, otherwise a unique path in the shared folder."""
    if output_dir is not None:
        return Location(spark, output_dir)
    return shared_folder(spark) / f"tidefit-{uuid.uuid4().hex}"


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder, so it is computed once and survives executor loss.

    The files are kept because a lazy result may read them at any time. Prefer ``scratch_tables`` for intermediate data.
    """
    return _materialize_in(shared_folder(rows.sparkSession), rows)


@contextmanager
def scratch_folder(parent: Location) -> Iterator[Location]:
    """Create a temporary folder under ``parent`` and delete it on exit. Nothing else is ever deleted."""
    folder = _new_scratch_location(parent)
    fs, path = folder._resolve()
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``Materializer`` that writes temporary tables to the shared folder. They are deleted on exit."""
    with scratch_folder(shared_folder(spark)) as folder:
        yield partial(_materialize_in, folder)


def _new_scratch_location(folder: Location) -> Location:
    return folder / f"tidefit-scratch-{uuid.uuid4().hex}"


def _materialize_in(folder: Location, rows: DataFrame) -> DataFrame:
    path = _new_scratch_location(folder).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
