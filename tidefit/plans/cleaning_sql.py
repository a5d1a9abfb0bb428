"""DuckDB reference queries for the ``cleaning`` jobs."""

from tidefit.passengers import sql
from tidefit.plans.profiling_sql import MISSING_PROFILE

CLEANED_PASSENGERS = f"SELECT * EXCLUDE (cabin) FROM {sql.cleaned('passengers')}"

SPARSE_COLUMN_DECISIONS = f"""
WITH profile AS ({MISSING_PROFILE})
SELECT table_name, column_name, n_missing / nullif(n_rows, 0) AS missing_share,
       column_name NOT IN (
           SELECT column_name FROM profile WHERE table_name = 'passengers' AND 2 * n_missing > n_rows
       ) AS kept
FROM profile WHERE table_name <> 'passenger_feed'
"""

AGES_IMPUTED_BY_TITLE = f"""
SELECT source, passenger_id, title, CASE WHEN {sql.is_missing("age")} THEN age_fill ELSE age END AS age,
       {sql.is_missing("age")} AS imputed
FROM {sql.with_age_fill(sql.ALL_PASSENGERS, "passengers")}
"""

FARES_IMPUTED_BY_TICKET = f"""
WITH priced AS (SELECT * FROM passengers WHERE isfinite(fare))
SELECT source, passenger_id,
       CASE WHEN {sql.is_missing("fare")} THEN coalesce(mean, (SELECT avg(fare) FROM priced))
            ELSE fare END AS fare,
       CASE WHEN NOT {sql.is_missing("fare")} THEN 'none' WHEN mean IS NOT NULL THEN 'ticket'
            ELSE 'overall' END AS filled_from
FROM {sql.ALL_PASSENGERS} LEFT JOIN (SELECT ticket, avg(fare) AS mean FROM priced GROUP BY ticket) USING (ticket)
"""

MODES_IMPUTED = f"""
WITH filled AS (
    SELECT *, coalesce(embarked, {sql.mode("passengers", "embarked")}) AS new_port,
           coalesce(sex, {sql.mode("passengers", "sex")}) AS new_sex,
           coalesce(pclass, {sql.mode("passengers", "pclass")}) AS new_class
    FROM {sql.ALL_PASSENGERS}
)
SELECT source, passenger_id, new_port AS embarked, new_sex AS sex, new_class AS pclass,
       (new_port IS DISTINCT FROM filled.embarked)::INT + (new_sex IS DISTINCT FROM filled.sex)::INT
       + (new_class IS DISTINCT FROM filled.pclass)::INT AS n_filled
FROM filled
"""

UNUSABLE_VALUES = " UNION ALL ".join(
    f"SELECT passenger_id, '{check_name}' AS problem FROM {sql.with_title('passengers')} WHERE {condition}"
    for check_name, condition in {
        "survived": "survived IS NULL OR survived NOT IN (0, 1)",
        **{
            column: f"{column} IS NULL"
            for column in ["pclass", "sibsp", "parch", "sex", "name"]
        },
        "fare": "fare IS NULL OR NOT isfinite(fare)",
        "age": f"NOT isfinite(age) OR (age IS NULL AND {sql.AGE_BY_TITLE} IS NULL)",
    }.items()
)
