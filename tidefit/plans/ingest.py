"""Jobs that ingest and export passenger records as CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidefit.passengers.tables import (
    MANIFEST_HEADER,
    manifest_format,
    read_manifest_lines,
    read_table,
)
from tidefit.sources.csv_files import publish_csv
from tidefit.sources.csv_records import STATUS, infer_file_schemas
from tidefit.sources.csv_tables import read_by_header, with_inferred_types
from tidefit.sources.local import log_preview
from tidefit.sources.storage import Location, output_folder
from tidefit.sources.versions import publish

__all__ = [
    "csv_ingest_job",
    "manifest_csv_load",
    "manifest_rejects",
    "manifest_schema_inference",
    "passenger_csv_export",
]

log = logging.getLogger(__name__)


def csv_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    line_breaks_in_fields: bool = True,
) -> DataFrame:
    """Load CSV files with arbitrary headers into one typed table, matching columns by name.

    Each column gets the narrowest of int, bigint, double and string that fits its values in all files.
    Writes ``table``, with each record's source file in ``_source_file``.
    """
    typed_df = with_inferred_types(
        read_by_header(spark, data_dir, line_breaks_in_fields)
    )
    return publish(typed_df, output_folder(spark, output_dir) / "table")


def load_manifests(source: str, output: Location) -> DataFrame:
    """Validate all records, write them to ``manifests`` partitioned by status, and return the accepted ones."""
    record_format = manifest_format()
    validated_df = record_format.judge(read_manifest_lines(output.spark, source))
    published_df = publish(validated_df, output / "manifests", partition_by=[STATUS])
    log_preview(log, "Manifest records", published_df.groupBy(STATUS, "reason").count())
    return record_format.accepted(published_df)


def manifest_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV manifests into a typed table, and quarantine lines that fail validation.

    Writes the ``status=accepted`` and ``status=rejected`` partitions of ``manifests``. They are
    committed atomically, so their row counts always reconcile. Duplicate records are kept.
    """
    return load_manifests(data_dir, output_folder(spark, output_dir)).drop("line_no")


def manifest_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each rejected manifest line with its file, line number and reason, for the data provider to review.

    Writes ``rejected_lines``.
    """
    record_format = manifest_format()
    rejected_df = record_format.rejected(
        record_format.judge(read_manifest_lines(spark, data_dir))
    )
    return publish(rejected_df, output_folder(spark, output_dir) / "rejected_lines")


def manifest_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types separately for each manifest file to detect schema drift."""
    return infer_file_schemas(
        read_manifest_lines(spark, data_dir), len(MANIFEST_HEADER)
    )


def passenger_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled passengers in the manifest format, and return the data read back from the files.

    Writes ``passengers_csv``. The round trip is lossless, except that empty strings become null.
    """
    passengers_df = read_table(spark, data_dir, "passengers")
    return publish_csv(
        passengers_df,
        output_folder(spark, output_dir) / "passengers_csv",
        MANIFEST_HEADER,
    )
