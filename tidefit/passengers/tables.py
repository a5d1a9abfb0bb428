"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidefit.sources.csv_files import read_lines
from tidefit.sources.csv_records import RecordFormat
from tidefit.sources.csv_tables import read_by_header, apply_schema
from tidefit.sources.storage import Location
from tidefit.sources.versions import current_version

KEY = "passenger_id"
LABEL = "survived"

_ATTRIBUTE_TYPES = {
    "pclass": "int",
    "name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}
ATTRIBUTES = list(_ATTRIBUTE_TYPES)
_ATTRIBUTE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _ATTRIBUTE_TYPES.items()
)

SCHEMAS = {
    "passengers": f"passenger_id bigint, survived int, {_ATTRIBUTE_SCHEMA}",
    "new_passengers": f"passenger_id bigint, {_ATTRIBUTE_SCHEMA}",
    "manifest_lines": "file_name string, line_no bigint, line string",
    "passenger_feed": (
        "record_id bigint, passenger_id bigint, recorded_at timestamp_ntz, received_at timestamp_ntz, "
        + _ATTRIBUTE_SCHEMA
    ),
    "outcomes": "passenger_id bigint, survived int, confirmed_at timestamp_ntz",
    "submissions": "submission string, passenger_id bigint, survived int",
    "score_log": (
        "scorer string, passenger_id bigint, probability array<double>, survived int, scored_at timestamp_ntz"
    ),
    "saved_models": (
        "model_id bigint, intercept double, weights array<double>, "
        "sex_labels array<string>, embarked_labels array<string>, title_labels array<string>, "
        "fill_pclass double, fill_age double, fill_sibsp double, fill_parch double, fill_fare double"
    ),
}

# CSV headers for manifest and prediction files.
MANIFEST_HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked".split(
    ","
)
PREDICTION_HEADER = "PassengerId,Survived".split(",")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    If ``<name>.parquet`` does not exist, fall back to ``<name>.csv`` (flat schemas only, with columns
    matched by header), then to another job's published output ``<name>``.
    """
    base_dir = Location(spark, data_dir)
    parquet = base_dir / f"{name}.parquet"
    csv = base_dir / f"{name}.csv"
    if not parquet.exists():
        if csv.exists():
            return apply_schema(
                read_by_header(spark, csv.path), StructType.fromDDL(SCHEMAS[name])
            )
        if version := current_version(base_dir / name):
            parquet = version.folder
    return spark.read.schema(SCHEMAS[name]).parquet(parquet.path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming source that picks up new Parquet files as they arrive."""
    location = Location(spark, data_dir) / f"{name}.parquet"
    if location.is_file():
        # Spark only streams from directories and globs, so match a single file with a glob pattern.
        location = Location(spark, data_dir) / f"{{{name}.parquet}}"
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location.path)


def read_manifest_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read numbered manifest lines from the ``manifest_lines`` table, falling back to raw CSV files."""
    if (Location(spark, source) / "manifest_lines.parquet").exists():
        return read_table(spark, source, "manifest_lines")
    return read_lines(spark, source)


def manifest_format() -> RecordFormat:
    """Return the manifest record format, which uses the ``passengers`` schema."""
    return RecordFormat(StructType.fromDDL(SCHEMAS["passengers"]), MANIFEST_HEADER)


def read_all_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labelled and unlabelled passengers, dropping the label and adding the table name as ``source``."""
    labelled_df, unlabelled_df = (
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("source"), KEY, *ATTRIBUTES
        )
        for name in ("passengers", "new_passengers")
    )
    return labelled_df.union(unlabelled_df)
