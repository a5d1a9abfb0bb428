"""Read and write CSV files with a header and embedded quotes escaped by doubling (RFC 4180)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidefit.sources.storage import Location
from tidefit.sources.versions import new_version

# By default, Spark escapes quotes with a backslash and trims whitespace on write.
DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_breaks_in_fields: bool = False,
) -> DataFrame:
    """Read CSV files, failing on any malformed record. Empty fields are read as null.

    An explicit schema is applied by position. Otherwise, names come from the header and types are
    inferred in an extra pass over the data. With ``line_breaks_in_fields``, records must end in LF
    rather than CRLF, and files are not splittable.
    """
    reader = spark.read.options(**DIALECT, header=True, mode="FAILFAST")
    if line_breaks_in_fields:
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, one per task and each with a header."""
    df.write.options(**DIALECT).csv(path, header=True, emptyValue="", lineSep="\n")


def publish_csv(
    df: DataFrame,
    output: Location,
    header: Sequence[str],
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Publish a folder of CSV files as the new output version and return the data read back from it.

    Empty strings are read back as null; all other values round-trip unchanged. ``check`` receives the
    data read back and can abort publishing by raising an exception.
    """
    with new_version(output) as version:
        write_csv(df.toDF(*header), version.folder.path)
        written_df = read_csv(
            output.spark, version.folder.path, df.schema, line_breaks_in_fields=True
        )
        if check is not None:
            check(written_df)
    return written_df


def decoded_uri(uri: Column) -> Column:
    """Percent-decode a file URI without converting plus signs to spaces."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def relative_path(source: Location, uri: Column) -> Column:
    """Return a file's path relative to ``source``, or its name if ``source`` is the file itself."""
    segments = F.split(F.regexp_replace(uri, "^[^/]*(//[^/]*)?/", ""), "/")
    relative_segments = F.slice(
        segments, F.least(F.lit(source.depth() + 1), F.size(segments)), F.size(segments)
    )
    return decoded_uri(F.array_join(relative_segments, "/"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder as ``(file_name, line_no, line)``, with 1-based line numbers per file.

    ``file_name`` is the file's ``relative_path``. Large files are read in parallel. Lines are numbered within each
    split and offset by the line counts of the preceding splits, so no task has to process a whole file.
    """
    split_keys = ["file_path", "file_block_start"]
    text_df = spark.read.text(path, recursiveFileLookup=True)
    lines_df = text_df.select(
        *(f"_metadata.{name}" for name in split_keys), F.col("value").alias("line")
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .count()
        .select(
            *split_keys,
            (F.sum("count").over(cumulative_window) - F.col("count")).alias(
                "lines_before"
            ),
        )
    )
    split_line_no = F.row_number().over(
        Window.partitionBy(*split_keys).orderBy("read_order")
    )
    file_name = relative_path(Location(spark, path), F.col("file_path")).alias(
        "file_name"
    )
    return (
        lines_df.withColumn("read_order", F.monotonically_increasing_id())
        .withColumn("in_split", split_line_no)
        .join(offsets_df, split_keys)
        .select(
            file_name,
            (F.col("lines_before") + F.col("in_split")).alias("line_no"),
            "line",
        )
    )
