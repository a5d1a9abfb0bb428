"""Tests for CSV sources, versioned outputs and the tables built on them."""

import csv
import gzip
import io
import random
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import column, create_df
from tidefit.operators.vectors import assemble_vector
from tidefit.session import build_session, clone_session
from tidefit.sources.csv_files import publish_csv, read_csv, read_lines
from tidefit.sources.csv_records import TYPES, RecordFormat, narrowest_type
from tidefit.sources.csv_tables import read_by_header, with_inferred_types, apply_schema
from tidefit.sources.daily_table import DailyTable, is_within_days
from tidefit.sources.local import Preview, collect_if_small
from tidefit.sources.storage import (
    SHARED_FOLDER_SETTING,
    Location,
    materialized,
    scratch_tables,
    shared_folder,
)
from tidefit.sources.versions import (
    current_version,
    new_version,
    publish,
    read_published,
)

LINES_SCHEMA = "file_name string, line_no bigint, line string"
RECORD_SCHEMA = "id bigint, a string, b string"


def generate_noisy_records(extra_chars):
    """Generate synthetic records from characters that CSV parsers often mishandle."""
    rng, alphabet = random.Random(1), "a\", \\\t#'é\0\r\ufeff\uffff " + extra_chars
    return [
        (k, *("".join(rng.choices(alphabet, k=rng.randrange(5))) or None for _ in "ab"))
        for k in range(4000)
    ]


def test_read_csv_infers_types_and_unescapes_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Id,Name,Age,Ticket\n1,"Doe, Mrs. Ann (Annie"")"" ",22,7\n2,,0.5,A 7\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("Id", "int"),
        ("Name", "string"),
        ("Age", "double"),
        ("Ticket", "string"),
    ]
    assert df.collect() == [
        (1, 'Doe, Mrs. Ann (Annie")" ', 22.0, "7"),
        (2, None, 0.5, "A 7"),
    ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    records = generate_noisy_records("\n")
    assert (
        sorted(
            publish_csv(
                create_df(spark, RECORD_SCHEMA, *records),
                Location(spark, tmp_path),
                "IAB",
            ).collect()
        )
        == records
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parses_python_csv_writer_output(spark, quoting):
    records = [*generate_noisy_records(""), (4000, '"' * 50_000, "x" * 500_000)]
    lines = []
    for record in records:
        csv.writer(buffer := io.StringIO(), quoting=quoting).writerow(record)
        lines.append(("f", record[0] + 2, buffer.getvalue().removesuffix("\r\n")))
    record_format = RecordFormat(StructType.fromDDL(RECORD_SCHEMA))
    accepted_df = record_format.accepted(
        record_format.judge(create_df(spark, LINES_SCHEMA, *lines))
    )
    assert sorted(accepted_df.select("id", "a", "b").collect()) == records


def test_accepts_integers_only_within_type_range(spark):
    near_limits = [
        sign * 2**bits + offset
        for bits in (31, 63)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    numbers = [
        base + sign * 10**exponent
        for base in near_limits
        for sign in (0, 1, -1)
        for exponent in range(19)
    ]
    lines_df = create_df(
        spark,
        LINES_SCHEMA,
        *[
            ("f", 2, f"{number:+025d}" if number % 3 else str(number))
            for number in numbers
        ],
    )
    for dtype, bits in [("int", 31), ("bigint", 63)]:
        record_format = RecordFormat(StructType.fromDDL(f"id {dtype}"))
        accepted = column(record_format.accepted(record_format.judge(lines_df)), "id")
        assert accepted == [
            number for number in numbers if -(2**bits) <= number < 2**bits
        ]


def infer_value_types(spark, values, infinities=False):
    df = create_df(spark, "text string", *zip(values)).select(
        "text", narrowest_type(F.col("text"), infinities)
    )
    return {
        value: None if type_index is None else TYPES[type_index]
        for value, type_index in df.collect()
    }


@pytest.mark.parametrize("infinities", [False, True])
def test_infers_narrowest_type_for_edge_case_values(spark, infinities):
    values_by_type = {
        None: [None],
        "int": ["0", "9", "-0", "+7", "007", "-2147483648"],
        "bigint": ["2147483648", "-9223372036854775808"],
        "double": ["9223372036854775808", "1.", ".5", "-1.5E3", "1e3", "NaN"],
        "string": [
            "",
            ".",
            "-",
            ":",
            " 1",
            "1\n",
            "1.2.3",
            "1d",
            "0x1",
            "A 7",
            "nan",
            "-NaN",
            "Infant",
            "é",
            "٣",
        ],
    }
    values_by_type["double" if infinities else "string"] += [
        "Inf",
        "Infinity",
        "-Inf",
        "+Infinity",
    ]
    expected = {
        value: dtype for dtype, values in values_by_type.items() for value in values
    }
    assert infer_value_types(spark, expected, infinities) == expected


def test_type_inference_skips_regex_for_words_and_single_digits(spark, monkeypatch):
    monkeypatch.setattr(
        type(F.col("text")), "rlike", lambda col, _: F.raise_error(col).cast("boolean")
    )
    expected = {"female": "string", "No. 7": "string", "0": "int", "9": "int"}
    assert infer_value_types(spark, expected, infinities=True) == expected


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    sizes = {"a": 3000, "b +%20.csv": 2, "day=1/m.csv": 3, "day=2/m.csv": 4}
    files = {
        name: [f"{name} {k}" if k % 7 else "" for k in range(size)]
        for name, size in sizes.items()
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        actual = sorted(read_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (name, *numbered_line)
        for name, lines in files.items()
        for numbered_line in enumerate(lines, 1)
    ]
    assert actual == expected


def test_rejects_file_with_reordered_header(spark):
    record_format = RecordFormat(
        StructType.fromDDL(RECORD_SCHEMA), header=["Id", "A", "B"]
    )
    valid_lines = [("f", 1, '\ufeff"id", "a", "b"'), ("f", 2, "1,x,y")]
    assert column(
        record_format.judge(create_df(spark, LINES_SCHEMA, *valid_lines)), "id"
    ) == [1]
    with pytest.raises(
        PySparkException, match="the header of g is Id,B,A instead of Id,A,B"
    ):
        record_format.judge(
            create_df(
                spark, LINES_SCHEMA, *valid_lines, ("g", 1, "Id,B,A"), ("g", 2, "2,y,x")
            )
        ).collect()


def test_merges_files_with_different_schemas_by_column_name(spark, tmp_path):
    (tmp_path / "sub [1]").mkdir()
    (tmp_path / "a.csv").write_bytes(
        b'Id,Full_Name,n.b.,Blank\n1,"two\r\nlines",7,\n2,"",-Infinity,""\n'
    )
    (tmp_path / "sub [1]/a.csv").write_bytes(
        b'\xef\xbb\xbf"n.b.",Id,Code\r\n0.5,3000000000,007\r\n'
    )
    df = with_inferred_types(read_by_header(spark, str(tmp_path)))
    expected_types = {
        "Id": "bigint",
        "Full_Name": "string",
        "n.b.": "double",
        "Blank": "string",
        "Code": "int",
    }
    assert dict(df.dtypes) == expected_types | {"_source_file": "string"}
    assert sorted(df.collect()) == [
        (1, "two\r\nlines", 7.0, None, "a.csv", None),
        (2, None, float("-inf"), None, "a.csv", None),
        (3000000000, None, 0.5, None, "sub [1]/a.csv", 7),
    ]
    assert sorted(
        apply_schema(df, StructType.fromDDL("id bigint, fullname string")).collect()
    )[1] == (2, None)
    with pytest.raises(ValueError, match="no column for"):
        apply_schema(df, StructType.fromDDL("id bigint, age double"))


def test_header_discovery_avoids_full_scan_of_large_files(spark, tmp_path):
    def get_bytes_read():
        file_system_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        return sum(
            stats.getBytesRead() for stats in file_system_class.getAllStatistics()
        )

    records = "1,2\n" * 500_000
    for i in range(12):
        (tmp_path / f"{i}.csv").write_text(("A,B\n" if i % 2 else "B,C\n") + records)
    (tmp_path / "small.csv").write_text("D\n1\n")
    (tmp_path / "empty.csv").touch()
    bytes_before = get_bytes_read()
    conf_before = spark.conf.getAll
    df = read_by_header(spark, str(tmp_path))
    assert get_bytes_read() - bytes_before < len(records)
    assert df.columns == ["B", "C", "_source_file", "A", "D"]
    assert len(df.inputFiles()) == 13
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("pinned_settings", [False, True])
def test_edge_case_files_load_consistently_across_sizes(
    spark, tmp_path, monkeypatch, pinned_settings
):
    if pinned_settings:
        partition_conf = {
            "minPartitionNum": "1",
            "maxPartitionBytes": "1m",
            "openCostInBytes": "0",
        }
        spark = clone_session(
            spark,
            {
                f"spark.sql.files.{name}": value
                for name, value in partition_conf.items()
            },
        )
        monkeypatch.setattr(type(spark.conf), "set", lambda *_: None)
    # Synthetic files with blank lines, duplicate records, empty fields and special characters in their names.
    files = {"empty.csv": "", "header.csv": "Unused\n"}
    expected = []
    for size in (1, 400_000, 700_000):
        text = random.Random(size).randbytes(size).hex()
        data_files = {
            f"{size} +%20[x].csv": f"Id,Text\n1,{text}\n\n1,\n1,\n",
            f"{size}-windows.csv": f'\ufeffText,Id\r\n{text},1\r\n,1\r\n"",1',
            f"{size}.csv.gz": f"\n\nId,Text\n1,{text}\n1,\n1,\n",
        }
        files |= data_files | {f"{size}-blank.csv": "\n" * size}
        expected += [
            (name, "1", value, None)
            for name in data_files
            for value in (text, None, None)
        ]
    for name, content in files.items():
        (tmp_path / name).write_bytes(
            gzip.compress(content.encode())
            if name.endswith(".gz")
            else content.encode()
        )
    df = read_by_header(spark, str(tmp_path)).select(
        "_source_file", "Id", "Text", "Unused"
    )
    assert Counter(map(tuple, df.collect())) == Counter(expected)
    with pytest.raises(FileNotFoundError, match="no CSV file with a header"):
        read_by_header(spark, str(tmp_path / "400000-blank.csv"))


def test_interrupted_write_keeps_previous_version_until_rerun(spark, tmp_path):
    output = Location(spark, tmp_path)
    (tmp_path / "notes.txt").write_text("someone else's file")
    publish(spark.range(1), output)
    with pytest.raises(InterruptedError), new_version(output) as version:
        version.write_table(spark.range(2))
        raise InterruptedError
    assert read_published(output).count() == 1
    publish(spark.range(3), output)
    assert read_published(output).count() == 3
    assert output.names() == ["notes.txt", "v000001", "v000002", "v000003"]


def test_csv_is_not_published_when_validation_fails(spark, tmp_path):
    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} rows")

    with pytest.raises(ValueError, match="3 rows"):
        publish_csv(
            spark.range(3), Location(spark, tmp_path), ["Id"], check=fail_validation
        )
    assert current_version(Location(spark, tmp_path)) is None


def test_rewriting_daily_partition_adds_only_missing_rows(spark, tmp_path):
    schema = "id int, day date"
    day1 = date(2025, 3, 1)
    day2 = date(2025, 3, 2)
    table = DailyTable(
        Location(spark, tmp_path), StructType.fromDDL(schema), "day", "id"
    )
    table.write_days(
        create_df(spark, schema, (1, day1), (2, day2)), {day1: "old", day2: "old"}
    )
    table.write_days(create_df(spark, schema, (2, day2), (4, day2)), {day2: "new"})
    assert sorted(spark.read.parquet(str(tmp_path)).collect()) == [
        (1, day1),
        (2, day2),
        (4, day2),
    ]
    assert table.finished_days() == {day1: "old", day2: "new"}


def test_is_within_days_selects_full_days(spark):
    hours_df = spark.range(24 * 6).selectExpr(
        "id", "TIMESTAMP_NTZ '2025-03-07' + make_dt_interval(0, int(id)) AS time"
    )
    filtered_df = hours_df.where(
        is_within_days("time", [date(2025, 3, day) for day in (8, 9, 11)])
    )
    assert column(filtered_df, "id") == [*range(24, 72), *range(96, 120)]


def test_scratch_tables_are_cleaned_up_on_error(spark):
    names_before = shared_folder(spark).names()
    with pytest.raises(InterruptedError), scratch_tables(spark) as materialize:
        assert materialize(spark.range(3)).count() == 3
        raise InterruptedError
    assert shared_folder(spark).names() == names_before


def test_materialized_tables_are_written_to_shared_folder(spark):
    files = materialized(spark.range(3)).inputFiles()
    assert files
    assert all(
        shared_folder(spark).path.removeprefix("file:") in file for file in files
    )


def test_cloned_session_inherits_shared_folder_configured_after_startup(
    spark, tmp_path
):
    original_folder = shared_folder(spark).path
    try:
        reused_session = build_session(settings={SHARED_FOLDER_SETTING: str(tmp_path)})
        assert shared_folder(clone_session(reused_session, {})).path == str(tmp_path)
    finally:
        build_session(
            spark.sparkContext.appName, {SHARED_FOLDER_SETTING: original_folder}
        )


def test_cluster_requires_shared_folder_setting():
    def mock_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        shared_folder(mock_cluster_session({SHARED_FOLDER_SETTING: "/mnt/shared"})).path
        == "/mnt/shared"
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(mock_cluster_session({}))


def test_shared_folder_defaults_to_spark_temp_dir_in_local_mode(spark):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert shared_folder(session).path.endswith(SparkFiles.getRootDirectory())


def test_collect_and_preview_respect_row_limits(spark):
    assert collect_if_small(spark.range(3), 3) == [{"id": 0}, {"id": 1}, {"id": 2}]
    assert collect_if_small(spark.range(10**12), 3) is None

    df = assemble_vector(
        spark.range(10**12).select("id", F.repeat(F.lit("x"), 300).alias("text")),
        ["id"],
    )
    preview = Preview(df, n=2)
    assert preview.rows() == [("x" * 300, [0.0]), ("x" * 300, [1.0])]
    assert preview.pandas().shape == (2, 2)
    assert preview.text().count("x" * 300) == 2
