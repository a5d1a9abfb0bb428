"""Versioned outputs that a rerun replaces atomically.

An output is a folder of numbered versions: ``v000001``, ``v000002`` and so on. A version is committed
once its commit file exists, and readers use the latest committed version. Readers therefore never
see partial results, an interrupted run leaves the previous version current, and nothing is ever deleted.
Each output supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidefit.session import run_concurrently
from tidefit.sources.storage import Location

COMMIT_FILE = "_COMMITTED"
_VERSION_NAME = re.compile(r"v(\d{6,})")


@dataclass
class Version:
    """A version's folder and the metadata (``notes``) stored in its commit file."""

    folder: Location
    notes: dict[str, Any] = field(default_factory=dict)

    def write_table(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        rows.write.parquet(self.folder.path, partitionBy=list(partition_by))
        self.notes["schema"] = rows.schema.jsonValue()

    def read_table(self) -> DataFrame:
        schema = StructType.fromJson(self.notes["schema"])
        return self.folder.spark.read.schema(schema).parquet(self.folder.path)


@contextmanager
def new_version(output: Location) -> Iterator[Version]:
    """Yield the output's next version, and commit it if the block exits without an exception."""
    version = Version(
        _version_folder(output, max(_version_numbers(output), default=0) + 1)
    )
    yield version
    (version.folder / COMMIT_FILE).write_json(version.notes)


def committed_versions(output: Location) -> Iterator[Version]:
    """Yield the output's committed versions, newest first."""
    for version_number in sorted(_version_numbers(output), reverse=True):
        folder = _version_folder(output, version_number)
        if (folder / COMMIT_FILE).exists():
            yield Version(folder, (folder / COMMIT_FILE).read_json())


def current_version(output: Location) -> Version | None:
    """Return the latest committed version, or None if there isn't one."""
    return next(committed_versions(output), None)


def require_version(output: Location) -> Version:
    """Return the latest committed version, or raise ``FileNotFoundError`` if there isn't one."""
    version = current_version(output)
    if version is None:
        raise FileNotFoundError(f"nothing has been published in {output}")
    return version


def publish(
    rows: DataFrame, output: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows to Parquet as a new version of the output, and return the written table."""
    with new_version(output) as version:
        version.write_table(rows, partition_by)
    return version.read_table()


def publish_all(folder: Location, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish several tables concurrently, each to a subfolder named after the table."""
    writes = [partial(publish, df, folder / name) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(folder.spark, *writes)))


def read_published(output: Location) -> DataFrame:
    """Read the table from the output's latest committed version."""
    return require_version(output).read_table()


def _version_numbers(output: Location) -> list[int]:
    return [
        int(match[1])
        for name in output.names()
        if (match := _VERSION_NAME.fullmatch(name))
    ]


def _version_folder(output: Location, version_number: int) -> Location:
    return output / f"v{version_number:06d}"
