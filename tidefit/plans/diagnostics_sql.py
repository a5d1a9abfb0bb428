"""DuckDB reference queries for the ``diagnostics`` jobs."""

from tidefit.passengers import sql
from tidefit.passengers.preparation import CATEGORICAL_COLUMNS, FEATURES

_DRIFT_COLUMNS = "['age', 'sibsp', 'parch', 'fare', 'margin']"


def _feature_values(table_name: str) -> str:
    category_indexes = ", ".join(map(sql.label_position, CATEGORICAL_COLUMNS))
    return f"""(
    SELECT passenger_id, intercept, unnest(range(10)) AS number, unnest({FEATURES}) AS feature,
           unnest(weights) AS weight,
           unnest([x1, x2, x3, x4, x5, x3 + x4, (x3 + x4 = 0)::INT, {category_indexes}]::DOUBLE[]) AS value
    FROM {sql.with_scores(table_name)})"""


def _drift_values(table_name: str) -> str:
    return f"""
    SELECT '{table_name}' = 'passengers' AS is_train, unnest({_DRIFT_COLUMNS}) AS column_name,
           unnest([p.age, p.sibsp, p.parch, p.fare, margin]::DOUBLE[]) AS value
    FROM {table_name} p LEFT JOIN {sql.with_scores(table_name)} USING (passenger_id)"""


FEATURE_CONTRIBUTIONS = f"""
WITH baselines AS (
    SELECT feature, avg(value) AS baseline, sum(any_value(weight) * avg(value)) OVER () AS weighted
    FROM {_feature_values("passengers")} GROUP BY feature
)
SELECT passenger_id, feature, value, baseline, weight * (value - baseline) AS contribution,
       (row_number() OVER (PARTITION BY passenger_id ORDER BY abs(contribution) DESC, number))::INT AS position,
       intercept + weighted AS base_margin
FROM {_feature_values("new_passengers")} JOIN baselines USING (feature)
"""

DISTRIBUTION_DISTANCES = f"""
WITH numbers AS (
    SELECT * FROM ({_drift_values("passengers")} UNION ALL {_drift_values("new_passengers")}) WHERE isfinite(value)
), gaps AS (
    SELECT *, abs(sum(is_train::INT) OVER so_far / nullif(sum(is_train::INT) OVER whole, 0)
                  - sum(1 - is_train::INT) OVER so_far / nullif(sum(1 - is_train::INT) OVER whole, 0)) AS gap
    FROM numbers WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name, count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_new,
       avg(value) FILTER (is_train) AS mean_train, avg(value) FILTER (NOT is_train) AS mean_new,
       max(gap) AS distance, min(value) FILTER (gap >= largest - 1e-12) AS at_value
FROM (SELECT unnest({_DRIFT_COLUMNS}) AS column_name)
     LEFT JOIN (SELECT *, max(gap) OVER (PARTITION BY column_name) AS largest FROM gaps) USING (column_name)
GROUP BY column_name
"""
