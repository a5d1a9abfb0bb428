"""Load CSV files with arbitrary schemas by header name, and infer column types."""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidefit.functions.literals import named
from tidefit.session import first_row_per_task, packs_files, session_with_task_per_file
from tidefit.sources.csv_files import DIALECT, decoded_uri, relative_path
from tidefit.sources.csv_records import TYPES, narrowest_type
from tidefit.sources.storage import Location

SOURCE_FILE = "_source_file"

_GLOB_CHARACTERS = r"[\\*?\[\]{}]"
_BYTE_ORDER_MARK = "\ufeff"
# A full scan of a file this size costs about as much as scheduling a dedicated task for it.
_SMALL_FILE_BYTES = 2**18


def read_by_header(
    spark: SparkSession, path: str, line_breaks_in_fields: bool = True
) -> DataFrame:
    """Read all CSV files under a path as string columns, with each row's relative file path in ``SOURCE_FILE``.

    Columns are matched by name, regardless of order. Missing columns and empty fields are null.
    Malformed records raise an error. Without ``line_breaks_in_fields``, large files can be split across tasks.
    """
    dfs = []
    for header, files in _files_by_header(spark, path):
        (column_names,) = csv.reader([header.removeprefix(_BYTE_ORDER_MARK)])
        schema = StructType(
            [
                StructField(name or f"_c{i}", StringType())
                for i, name in enumerate(column_names)
            ]
        )
        reader = spark.read.options(**DIALECT, header=True, mode="FAILFAST")
        if line_breaks_in_fields:
            reader = reader.options(
                multiLine=True, lineSep="\r\n" if header.endswith("\r") else "\n"
            )
        source_file = relative_path(Location(spark, path), F.col("_metadata.file_path"))
        dfs.append(
            reader.csv(files, schema=schema).withColumn(SOURCE_FILE, source_file)
        )
    if not dfs:
        raise FileNotFoundError(f"there is no CSV file with a header in {path}")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast each column from ``read_by_header`` to the narrowest type that fits. All-null columns remain strings."""
    column_names = [name for name in raw_df.columns if name != SOURCE_FILE]
    type_indices = raw_df.agg(
        *(F.max(narrowest_type(named(name), infinities=True)) for name in column_names)
    ).first()
    column_types = {
        name: TYPES[index]
        for name, index in zip(column_names, type_indices)
        if index is not None
    }
    return raw_df.withColumns(
        {name: named(name).cast(data_type) for name, data_type in column_types.items()}
    )


def apply_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, all of which are required. Name matching ignores case and underscores."""

    def normalize_name(name: str) -> str:
        return name.replace("_", "").lower()

    source_columns = {normalize_name(name): name for name in raw_df.columns}
    if missing_columns := [
        name for name in schema.names if normalize_name(name) not in source_columns
    ]:
        raise ValueError(f"the CSV header has no column for {missing_columns}")
    return raw_df.select(
        *(
            named(source_columns[normalize_name(field.name)])
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def _files_by_header(spark: SparkSession, path: str) -> list[tuple[str, list[str]]]:
    """Group files by their header line.

    Each large file gets a dedicated task that reads only the header. Small files share tasks and are fully scanned.
    """
    session = session_with_task_per_file(spark)
    has_own_task = (
        F.lit(False) if packs_files(session) else F.col("file_size") > _SMALL_FILE_BYTES
    )
    lines_df = _read_first_split_lines(session, path)
    groups = _group_files_by_line(first_row_per_task(lines_df.filter(has_own_task)))
    if sum(len(group.files) for group in groups) < len(lines_df.inputFiles()):
        groups += _group_files_by_line(
            _read_first_split_lines(spark, path)
            .filter(~has_own_task)
            .withColumn("read_order", F.monotonically_increasing_id())
            .groupBy("file_path")
            .agg(F.min_by("line", "read_order").alias("line"))
        )
    header_to_files = defaultdict(list)
    for file, header in sorted(
        (file, group.line) for group in groups for file in group.files
    ):
        header_to_files[header].append(file)
    return list(header_to_files.items())


def _read_first_split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines of each file's first split."""
    return (
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        .filter(
            (F.col("_metadata.file_block_start") == 0) & ~F.col("value").isin("", "\r")
        )
        .select(
            "_metadata.file_path", "_metadata.file_size", F.col("value").alias("line")
        )
    )


def _group_files_by_line(headers_df: DataFrame) -> list[Row]:
    """Collect each distinct ``line`` with its ``files``, as glob-escaped paths that can be passed to a reader."""
    escaped_path = F.regexp_replace(
        decoded_uri(F.col("file_path")), _GLOB_CHARACTERS, r"\\$0"
    )
    return (
        headers_df.groupBy("line")
        .agg(F.collect_list(escaped_path).alias("files"))
        .collect()
    )
