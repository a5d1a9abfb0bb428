"""DuckDB reference queries for the ``ingest`` jobs."""

_FIELD = '"(?:[^"]|"")*"|[^",]*'


def _is_valid_integer(expr: str, data_type: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS {data_type}) IS NOT NULL)"


def _is_valid_double(expr: str) -> str:
    return f"regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN')"


_SPLIT_LINES = f"""(
SELECT *, regexp_full_match(line || ',', '(?:(?:{_FIELD}),){{12}}') AS well_formed,
       [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        FOR x IN regexp_extract_all(line || ',', '({_FIELD}),', 1)] AS f
FROM manifest_lines)"""

VALIDATED_RECORDS = f"""(
SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
               WHEN f[1] IS NULL THEN 'missing_id'
               WHEN NOT {_is_valid_integer("f[1]", "BIGINT")}
                 OR len([x FOR x IN [f[2], f[3], f[7], f[8]] IF x IS NOT NULL AND NOT {_is_valid_integer("x", "INT")}]) > 0
                 OR NOT {_is_valid_double("f[6]")} OR NOT {_is_valid_double("f[10]")} THEN 'bad_number' END AS reason
FROM {_SPLIT_LINES} WHERE line_no > 1 AND line <> '')"""

ACCEPTED_RECORDS = f"""
SELECT file_name, try_cast(f[1] AS BIGINT) AS passenger_id, try_cast(f[2] AS INT) AS survived,
       try_cast(f[3] AS INT) AS pclass, f[4] AS name, f[5] AS sex, try_cast(f[6] AS DOUBLE) AS age,
       try_cast(f[7] AS INT) AS sibsp, try_cast(f[8] AS INT) AS parch, f[9] AS ticket,
       try_cast(f[10] AS DOUBLE) AS fare, f[11] AS cabin, f[12] AS embarked
FROM {VALIDATED_RECORDS} WHERE reason IS NULL
"""

REJECTED_RECORDS = f"SELECT file_name, line_no, line, reason FROM {VALIDATED_RECORDS} WHERE reason IS NOT NULL"

INFERRED_SCHEMAS = f"""
WITH fields AS (
    SELECT file_name, line_no, unnest(f) AS value, generate_subscripts(f, 1)::INT AS position
    FROM {_SPLIT_LINES} WHERE well_formed
)
SELECT file_name, position, header.value AS column_name,
       CASE WHEN bool_and({_is_valid_integer("body.value", "INT")}) THEN 'int'
            WHEN bool_and({_is_valid_integer("body.value", "BIGINT")}) THEN 'bigint'
            WHEN bool_and({_is_valid_double("body.value")}) THEN 'double' ELSE 'string' END AS data_type,
       count(body.value) AS n_values
FROM (SELECT * FROM fields WHERE line_no = 1) header
     LEFT JOIN (SELECT * FROM fields WHERE line_no > 1 AND value IS NOT NULL) body USING (file_name, position)
GROUP BY file_name, position, header.value
"""

EXPORTED_PASSENGERS = """
SELECT * REPLACE (nullif(name, '') AS name, nullif(sex, '') AS sex, nullif(ticket, '') AS ticket,
                  nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked)
FROM passengers
"""
