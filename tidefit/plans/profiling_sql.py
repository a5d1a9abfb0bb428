"""DuckDB reference queries for the ``profiling`` jobs."""

from tidefit.passengers import sql

_COLUMNS = {
    "passengers": f"passenger_id, survived, {sql.ATTRIBUTES}".split(", "),
    "new_passengers": f"passenger_id, {sql.ATTRIBUTES}".split(", "),
    "passenger_feed": f"record_id, passenger_id, recorded_at, received_at, {sql.ATTRIBUTES}".split(
        ", "
    ),
}

TITLE_SURVIVAL_SUMMARY = f"""
WITH filled AS (
    SELECT *, CASE WHEN isfinite(age) THEN age END AS known_age,
           coalesce(known_age, round(avg(known_age) OVER (PARTITION BY title))) AS filled_age
    FROM {sql.with_title("passengers")}
)
SELECT title, count(*) AS n, count(filled_age) - count(known_age) AS n_imputed, avg(filled_age) AS avg_age,
       count(*) FILTER (sibsp::BIGINT + parch = 0) AS n_alone,
       avg(survived) FILTER (survived IN (0, 1)) AS survival_rate
FROM filled GROUP BY title
"""

FIRST_PASSENGERS = """
SELECT (row_number() OVER (ORDER BY passenger_id))::INT AS position, * FROM passengers
ORDER BY passenger_id LIMIT 20
"""

MISSING_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) FILTER ({sql.is_missing(column)}) AS n_missing FROM {table}"""
    for table, columns in _COLUMNS.items()
    for column in columns
)

SURVIVAL_BY_CATEGORY = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column}::VARCHAR AS value, count(*) AS n,
               count(*) FILTER (survived IN (0, 1)) AS n_labelled,
               avg(survived) FILTER (survived IN (0, 1)) AS survival_rate
        FROM passengers GROUP BY {column}"""
    for column in ["pclass", "sex", "sibsp", "parch", "embarked", "ticket"]
)

TITLE_AGE_MEANS = f"""
WITH ages AS (
    SELECT {sql.RAW_TITLE} AS raw_title, title, CASE WHEN isfinite(age) THEN age END AS known_age,
           avg(known_age) OVER (PARTITION BY title) AS title_mean
    FROM {sql.with_title("passengers")}
)
SELECT raw_title, title, count(*) AS n, count(known_age) AS n_aged, avg(known_age) AS raw_mean_age,
       max(title_mean) AS title_mean_age
FROM ages GROUP BY raw_title, title
"""

CATEGORY_SHIFTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column}::VARCHAR AS value,
               count(*) FILTER (source = 'passengers') AS n_train,
               count(*) FILTER (source = 'new_passengers') AS n_new,
               n_train / (SELECT nullif(count(*), 0) FROM passengers) AS share_train,
               n_new / (SELECT nullif(count(*), 0) FROM new_passengers) AS share_new, n_train = 0 AS unseen
        FROM {sql.with_title(sql.ALL_PASSENGERS)} GROUP BY {column}"""
    for column in ["pclass", "sex", "embarked", "title"]
)
