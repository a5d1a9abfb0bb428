"""A plain Parquet table that is partitioned by day and loaded incrementally."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidefit.sources.local import create_local_df
from tidefit.sources.storage import Location, scratch_folder
from tidefit.sources.versions import committed_versions, new_version

# Spark readers ignore folders whose names start with an underscore.
_DAY_MARKERS_FOLDER = "_finished_days"


def is_within_days(time_column: str, days: Collection[date]) -> Column:
    """Check whether a TIMESTAMP_NTZ column falls on one of the days, using ranges to allow predicate pushdown."""
    one_day = timedelta(days=1)
    starts = sorted(day for day in days if day - one_day not in days)
    ends = sorted(day + one_day for day in days if day + one_day not in days)
    predicates = (
        f"{time_column} >= TIMESTAMP_NTZ '{start}' AND {time_column} < TIMESTAMP_NTZ '{end}'"
        for start, end in zip(starts, ends)
    )
    return F.expr(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class DailyTable:
    """An append-only table with one row per ``key``.

    Each completed day has a marker with metadata about its input, so a job can detect whether
    more data has arrived since. Days with late data or an interrupted write are backfilled by
    appending the missing keys.
    """

    output: Location
    schema: StructType
    day_column: str
    key: str

    def finished_days(self) -> dict[date, Any]:
        """Return the latest marker metadata for each completed day."""
        metadata_by_day: dict[date, Any] = {}
        for marker in committed_versions(self.output / _DAY_MARKERS_FOLDER):
            for day, metadata in marker.notes.items():
                metadata_by_day.setdefault(date.fromisoformat(day), metadata)
        return metadata_by_day

    def write_days(self, df: DataFrame, metadata_by_day: Mapping[date, Any]) -> None:
        """Given all rows for the days in ``metadata_by_day``, append the missing ones and mark the days complete."""
        existing_df = self.read().filter(
            F.col(self.day_column).isin(list(metadata_by_day))
        )
        # Appending in place would also commit any orphaned files left by a killed write.
        with scratch_folder(self.output / "_incoming") as staging_dir:
            new_df = df.join(existing_df, self.key, "anti")
            new_df.write.partitionBy(self.day_column).parquet(
                staging_dir.path, mode="append"
            )
            for partition in _list_data_entries(staging_dir):
                for file in _list_data_entries(staging_dir / partition):
                    (staging_dir / partition / file).move_to(
                        self.output / partition / file
                    )
        with new_version(self.output / _DAY_MARKERS_FOLDER) as marker:
            marker.notes.update(
                {day.isoformat(): metadata for day, metadata in metadata_by_day.items()}
            )

    def read(self) -> DataFrame:
        spark = self.output.spark
        if not _list_data_entries(self.output):
            return create_local_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(self.output.path)


def _list_data_entries(folder: Location) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]
