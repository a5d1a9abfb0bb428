"""Strict parsing of CSV lines that may be malformed.

Spark's CSV parser is lenient: it repairs stray quotes, pads short records and trims numbers. This
module validates each line with a regex first, and only valid lines reach the parser. Lines are
validated independently, so validation needs no shuffle, supports streaming, and prevents a
malformed line from corrupting adjacent records.

The input is always ``(file_name, line_no, line)``, with the header as line 1 of each file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidefit.functions.literals import complex_literal
from tidefit.sources.csv_files import DIALECT

STATUS = "status"


def _integer_pattern(bits: int) -> str:
    """Build a regex matching optionally signed digits within the range of a signed integer of the given bit width."""
    max_value = str(2 ** (bits - 1) - 1)
    shorter_pattern = f"[0-9]{{1,{len(max_value) - 1}}}+"
    same_length_patterns = [
        f"{max_value[:position]}[0-{int(digit) - 1}][0-9]{{{len(max_value) - position - 1}}}"
        for position, digit in enumerate(max_value)
        if digit != "0"
    ]
    return f"[+-]?+0*(?:{'|'.join([shorter_pattern, *same_length_patterns, max_value])})|-0*+{2 ** (bits - 1)}"


# Numeric types from narrowest to widest: a value that matches one also matches all later ones.
_NUMERIC_PATTERNS = {
    "int": _integer_pattern(32),
    "bigint": _integer_pattern(64),
    "double": r"[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+|NaN",
}
TYPES = [*_NUMERIC_PATTERNS, "string"]
_INFINITY = "[+-]?Inf(?:inity)?"
_ANY_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_EMPTY_FIELD = r'(?:"")?+(?:,|\z)'
# from_csv treats this character as a line terminator, and then misparses the next line as well.
_PARSER_LINE_END = "\uffff"


@dataclass(frozen=True)
class RecordFormat:
    """A CSV record format with fields typed by ``schema`` and a required id as the first field.

    Fields are mapped by position, so if ``header`` is given, a file with a different header raises an error.
    """

    schema: StructType
    header: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if unsupported_types := set(self._types.values()) - set(TYPES):
            raise ValueError(
                f"CSV fields must be one of {TYPES}, not {sorted(unsupported_types)}"
            )

    def judge(self, lines_df: DataFrame) -> DataFrame:
        """Validate records in one pass, returning each with its source position and ``status``.

        Accepted records have their typed fields. Rejected records have the raw ``line`` and the first
        ``reason`` that applies: malformed, missing_id or bad_number.
        """
        line, is_valid = F.col("line"), F.col("sound")
        reason = (
            F.when(~_has_fields(line, len(self.schema)), "malformed")
            .when(line.rlike(rf"\A{_EMPTY_FIELD}"), "missing_id")
            .otherwise("bad_number")
        )
        fields = [
            (
                _restore_line_end_char(F.col(f"record.{name}"), line)
                if data_type == "string"
                else F.col(f"record.{name}")
            ).alias(name)
            for name, data_type in self._types.items()
        ]
        return (
            self._checked_records(lines_df)
            .withColumn("sound", line.rlike(self._pattern()))
            .withColumn(
                "record", F.when(is_valid, _parse_line(line, self.schema.toDDL()))
            )
            .select(
                "file_name",
                "line_no",
                *fields,
                F.when(~is_valid, line).alias("line"),
                F.when(~is_valid, reason).alias("reason"),
                F.when(is_valid, "accepted").otherwise("rejected").alias(STATUS),
            )
        )

    def accepted(self, validated_df: DataFrame) -> DataFrame:
        return validated_df.filter(F.col(STATUS) == "accepted").select(
            "file_name", "line_no", *self.schema.names
        )

    def rejected(self, validated_df: DataFrame) -> DataFrame:
        return validated_df.filter(F.col(STATUS) == "rejected").select(
            "file_name", "line_no", "line", "reason"
        )

    def _checked_records(self, lines_df: DataFrame) -> DataFrame:
        """Return the data lines. If ``header`` is set, validate headers, ignoring case, quotes, spaces and any BOM."""
        if self.header is None:
            return _filter_data_lines(lines_df)
        expected_header = ",".join(self.header)
        actual, expected = (
            F.lower(F.regexp_replace(text, '["\ufeff ]', ""))
            for text in ("line", F.lit(expected_header))
        )
        error_message = F.format_string(
            "the header of %s is %s instead of %s",
            "file_name",
            "line",
            F.lit(expected_header),
        )
        is_record = F.when(F.col("line_no") != 1, F.col("line") != "").when(
            actual != expected, F.raise_error(error_message)
        )
        return lines_df.filter(is_record)

    @property
    def _types(self) -> dict[str, str]:
        return {field.name: field.dataType.simpleString() for field in self.schema}

    def _pattern(self) -> str:
        """Build the regex for a valid record. Atomic groups prevent backtracking into earlier fields."""
        *leading_patterns, last_pattern = (
            (
                '(?:{0}|"(?:{0})?"|)'.format(_NUMERIC_PATTERNS[data_type])
                if data_type in _NUMERIC_PATTERNS
                else _ANY_FIELD
            )
            for data_type in self._types.values()
        )
        return (
            rf"\A(?!{_EMPTY_FIELD})"
            + "".join(f"(?>{pattern},)" for pattern in leading_patterns)
            + last_pattern
            + r"\z"
        )


def narrowest_type(text: Column, infinities: bool = False) -> Column:
    """Return the ``TYPES`` index of a value's narrowest type, or null for null. ``infinities`` treats Inf as double."""
    is_double = (
        _matches_type(text, "double") | text.rlike(rf"\A{_INFINITY}\z")
        if infinities
        else _matches_type(text, "double")
    )
    # Cheap comparisons let most fields skip the regexes. Only these three numeric literals start with a letter.
    is_word = (text >= "A") & ~text.isin("NaN", "Inf", "Infinity")
    type_index = (
        F.when(F.isnull(text), None)
        .when(text.isin(*digits), TYPES.index("int"))
        .when(is_word | ~is_double, TYPES.index("string"))
        .when(text.contains("."), TYPES.index("double"))
    )
    for data_type in ("int", "bigint"):
        type_index = type_index.when(
            _matches_type(text, data_type), TYPES.index(data_type)
        )
    return type_index.otherwise(TYPES.index("double"))


def infer_file_schemas(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Infer, per file, the narrowest type that fits all values in each of the ``num_fields`` columns.

    Returns ``(file_name, position, column_name, data_type, n_values)``. Malformed lines are
    ignored, and all-null columns default to string. Each task partially aggregates its split to one row
    per column before the shuffle, so a large file costs no more than many small ones.
    """
    line, text = F.col("line"), F.col("text")
    field_names = [f"field_{position}" for position in range(num_fields)]

    def explode_fields(df: DataFrame) -> DataFrame:
        record = _parse_line(line, ", ".join(f"{name} string" for name in field_names))
        return df.select("file_name", record.alias("record")).select(
            "file_name",
            F.posexplode(F.array(*(f"record.{name}" for name in field_names))).alias(
                "pos", "text"
            ),
        )

    column_types_df = (
        explode_fields(
            _filter_data_lines(lines_df).filter(_has_fields(line, num_fields))
        )
        .filter(F.isnotnull(text))
        .groupBy("file_name", "pos")
        .agg(F.max(narrowest_type(text)).alias("type"), F.count("*").alias("n"))
    )
    return (
        explode_fields(lines_df.filter("line_no = 1"))
        .join(column_types_df, ["file_name", "pos"], "left")
        .select(
            "file_name",
            (F.col("pos") + 1).alias("position"),
            text.alias("column_name"),
            F.coalesce(
                F.get(complex_literal(TYPES, "array<string>"), "type"), F.lit("string")
            ).alias("data_type"),
            F.zeroifnull("n").alias("n_values"),
        )
    )


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("line_no != 1 AND line != ''")


def _has_fields(line: Column, num_fields: int) -> Column:
    """Check that the line has exactly ``num_fields`` fields, each either fully quoted or free of quotes."""
    return line.rlike(rf"\A{_ANY_FIELD}(?:,{_ANY_FIELD}){{{num_fields - 1}}}\z")


def _matches_type(text: Column, data_type: str) -> Column:
    return text.rlike(rf"\A(?:{_NUMERIC_PATTERNS[data_type]})\z")


def _parse_line(line: Column, schema: str) -> Column:
    """Parse a line into a struct. U+FFFF breaks the parser, so it is replaced with LF, which no line contains."""
    return F.from_csv(
        F.replace(line, F.lit(_PARSER_LINE_END), F.lit("\n")), schema, DIALECT
    )


def _restore_line_end_char(text: Column, line: Column) -> Column:
    return F.when(
        line.contains(_PARSER_LINE_END), F.translate(text, "\n", _PARSER_LINE_END)
    ).otherwise(text)
