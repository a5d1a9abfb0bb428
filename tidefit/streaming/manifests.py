"""Streaming ingestion of manifest files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.functions.missing import is_missing
from tidefit.passengers.tables import LABEL, manifest_format, stream_table
from tidefit.sources.csv_records import STATUS
from tidefit.sources.storage import output_folder
from tidefit.streaming.runner import StreamJob

__all__ = ["stream_manifest_load"]


def stream_manifest_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append incoming manifest records to the typed table or the quarantine, and return counts per file.

    These are the ``status=accepted`` and ``status=rejected`` partitions of ``manifests``. Each line is
    validated independently, so the job is stateless.
    """
    validated = manifest_format().judge(
        stream_table(spark, data_dir, "manifest_lines", files_per_batch)
    )
    job = StreamJob(output_folder(spark, output_dir))
    read_manifests = job.append("manifests", validated, partition_by=[STATUS])
    job.catch_up()
    return (
        read_manifests()
        .groupBy("file_name")
        .agg(
            F.count_if(F.col(STATUS) == "accepted").alias("n_accepted"),
            F.count_if(F.col(STATUS) == "rejected").alias("n_rejected"),
            F.count_if(F.col(LABEL) == 1).alias("n_survived"),
            F.count_if(
                (F.col(STATUS) == "accepted") & is_missing(validated.schema["age"])
            ).alias("n_missing_age"),
        )
    )
