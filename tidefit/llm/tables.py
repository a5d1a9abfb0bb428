"""Corpus tables. Each is stored in the data directory as ``<name>.parquet``, either a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.session import estimated_bytes
from tidefit.sources.storage import Location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}
# Spark's minimum split size is 4 MiB, but text processing is expensive enough to justify a task per 1 MiB.
_SPARK_TASK_BYTES = 4 * 2**20
_TEXT_TASK_BYTES = 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Repartition ``documents`` if it has too few splits to use every core."""
    df = spark.read.schema(SCHEMAS[name]).parquet(
        _get_table_path(spark, data_dir, name)
    )
    size_bytes = estimated_bytes(df)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        name == "documents"
        and 2 * _TEXT_TASK_BYTES <= size_bytes < num_cores * _SPARK_TASK_BYTES
    ):
        return df.repartition(min(num_cores, size_bytes // _TEXT_TASK_BYTES))
    return df


def fingerprint_tables(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only file metadata."""
    paths = [_get_table_path(spark, data_dir, name) for name in names]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    count, digest = files_df.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()
    return f"{count} files, {digest}"


def _get_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return (Location(spark, data_dir) / f"{name}.parquet").path
