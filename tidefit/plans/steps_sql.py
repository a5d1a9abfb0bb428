"""DuckDB reference queries for the ``steps`` jobs."""

from tidefit.passengers import sql
from tidefit.plans.evaluation_sql import CLASS_METRICS

_CLEANED = sql.cleaned("passengers")

NUMERIC_INPUTS = "SELECT passenger_id, survived AS label, pclass, age, sibsp, parch, fare FROM passengers"

WITHOUT_FREE_TEXT = "SELECT * EXCLUDE (name, ticket, cabin) FROM passengers"

MISSING_FLAGS = "SELECT passenger_id, {} FROM passengers".format(
    ", ".join(
        f"{sql.is_missing(name)} AS {name}_missing"
        for name in f"survived, {sql.ATTRIBUTES}".split(", ")
    )
)

ALL_NEGATIVE_BASELINE = "SELECT passenger_id, survived, 0 AS prediction FROM passengers"

RAW_TITLES = f"SELECT passenger_id, name, {sql.RAW_TITLE} AS raw_title FROM passengers"

RECODED_TITLES = f"SELECT passenger_id, {sql.RAW_TITLE} AS raw_title, {sql.TITLE} AS title FROM passengers"

MEAN_AGE_BY_TITLE = f"""
SELECT title, count(*) AS n, avg(age) FILTER (isfinite(age)) AS mean_age
FROM {sql.with_title("passengers")} GROUP BY title
"""

AGES_FILLED_BY_TITLE = f"""
SELECT passenger_id, title, age, coalesce(age, {sql.AGE_BY_TITLE}) AS filled_age FROM {sql.with_title("passengers")}
"""

AGES_FILLED_BY_CLASS = f"""
SELECT passenger_id, pclass,
       CASE WHEN NOT {sql.is_missing("age")} THEN age
            ELSE round(coalesce(avg(age) FILTER (isfinite(age)) OVER (PARTITION BY pclass),
                                avg(age) FILTER (isfinite(age)) OVER ())) END AS age
FROM passengers
"""

PORT_COUNTS = """
SELECT 'before' AS stage, embarked, count(*) AS n FROM passengers GROUP BY ALL
UNION ALL
SELECT 'after', coalesce(embarked, 'S'), count(*) FROM passengers GROUP BY ALL
"""

PORTS_FILLED = f"SELECT passenger_id, embarked FROM {_CLEANED}"

FAMILY_SIZES = f"SELECT passenger_id, sibsp, parch, family_size FROM {_CLEANED}"

ALONE_FLAGS = f"SELECT passenger_id, family_size, alone FROM {_CLEANED}"

CABIN_CODES = """
SELECT passenger_id, (generate_subscripts(codes, 1) - 1)::INT AS position, unnest(codes) AS code
FROM (SELECT passenger_id, regexp_extract_all(cabin, '[^ ]+') AS codes FROM passengers)
"""

AGE_QUARTILES = f"""
SELECT passenger_id, age, CASE WHEN isfinite(age) THEN count(boundary) END::INT AS age_bin
FROM new_passengers LEFT JOIN {sql.boundaries("passengers", "age", 4)} ON boundary <= age
GROUP BY passenger_id, age
"""

INDEXED_CATEGORIES = f"""
SELECT passenger_id, sex, embarked, title, CASE WHEN sex IS NOT NULL THEN sex_index END AS sex_index,
       embarked_index, CASE WHEN title IS NOT NULL THEN title_index END AS title_index
FROM {sql.with_category_indexes(_CLEANED, _CLEANED)}
"""

DECODED_CATEGORIES = f"""
SELECT passenger_id, CASE WHEN sex IN (SELECT sex FROM passengers) THEN sex END AS sex,
       CASE WHEN embarked IN (SELECT embarked FROM passengers) THEN embarked END AS embarked,
       sex_index, embarked_index
FROM {sql.with_category_indexes(sql.with_title("new_passengers"), sql.with_title("passengers"))}
"""

ENCODED_NEW_PASSENGERS = f"""
SELECT passenger_id, {sql.FEATURES} FROM {sql.with_category_indexes(sql.cleaned("new_passengers"), _CLEANED)}
"""

EXAMPLE_FEATURES = (
    f"SELECT passenger_id, survived, {sql.FEATURES} FROM {sql.examples()}"
)

FEATURE_SAMPLE = f"{EXAMPLE_FEATURES} ORDER BY passenger_id LIMIT 3"

FIRST_SCORES = f"""
SELECT passenger_id, probability, prediction FROM {sql.with_scores("new_passengers")} ORDER BY passenger_id LIMIT 10
"""

LATEST_MODEL_PREDICTIONS = f"SELECT passenger_id, prediction AS survived FROM {sql.with_scores('new_passengers')}"

ACCURACY = f"SELECT scorer, n, accuracy FROM ({CLASS_METRICS})"

WEIGHTED_PRECISION = f"SELECT scorer, n, weighted_precision FROM ({CLASS_METRICS})"

WEIGHTED_F1 = f"SELECT scorer, n, weighted_f1 FROM ({CLASS_METRICS})"
