"""Expected results of the streaming jobs, expressed as batch queries in DuckDB SQL."""

from tidefit.passengers import sql
from tidefit.plans.ingest_sql import ACCEPTED_RECORDS, REJECTED_RECORDS
from tidefit.plans.scoring_sql import MERGED_PASSENGERS

RECORDS_BY_FILE = f"""
SELECT file_name, count(*) - count(reason) AS n_accepted, count(reason) AS n_rejected,
       count(*) FILTER (survived = 1) AS n_survived,
       count(*) FILTER (reason IS NULL AND {sql.is_missing("age")}) AS n_missing_age
FROM (({ACCEPTED_RECORDS}) UNION ALL BY NAME ({REJECTED_RECORDS})) GROUP BY file_name
"""

MESSAGE_SCORES = f"SELECT record_id, passenger_id, probability, prediction FROM {sql.with_scores(sql.DISTINCT_MESSAGES)}"

CURRENT_PREDICTIONS = f"""
SELECT passenger_id, record_id, probability, prediction FROM {sql.with_scores(f"({MERGED_PASSENGERS})")}
"""

OUTCOME_MATCHES = f"""
SELECT record_id, confirmed_at, survived, passenger_id, prediction, prediction = survived AS correct
FROM {sql.with_scores(sql.DISTINCT_MESSAGES)} JOIN (SELECT DISTINCT * FROM outcomes) USING (passenger_id)
WHERE survived IN (0, 1) AND confirmed_at BETWEEN recorded_at AND recorded_at + INTERVAL 168 HOUR
"""

MISSING_BY_DAY = " UNION ALL ".join(
    f"""SELECT recorded_at::DATE AS recorded_day, '{column}' AS column_name, count(*) AS n_rows,
               count(*) FILTER ({sql.is_missing(column)}) AS n_missing, 2 * n_missing > n_rows AS sparse
        FROM {sql.DISTINCT_MESSAGES} WHERE received_at <= recorded_at + INTERVAL 24 HOUR GROUP BY recorded_day"""
    for column in sql.ATTRIBUTES.split(", ")
)

AGE_IMPUTATION_STATS = f"""
SELECT title, count(*) AS n, count(*) FILTER (isfinite(age)) AS n_aged,
       avg(age) FILTER (isfinite(age)) AS mean_age, round(mean_age) AS age_fill
FROM {sql.with_title(sql.DISTINCT_MESSAGES)} GROUP BY title
"""

UNSEEN_VALUES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS value, count(*) AS n, min(received_at) AS first_seen,
               max(received_at) AS last_seen
        FROM {sql.cleaned(sql.DISTINCT_MESSAGES)}, {sql.LATEST_MODEL}
        WHERE NOT list_contains({column}_labels, {column}) GROUP BY {column}"""
    for column in ["sex", "embarked", "title"]
)

DAILY_METRICS = f"""
WITH pairs AS (SELECT *, scored_at::DATE AS scored_day FROM {sql.USABLE_SCORES})
SELECT * FROM {sql.class_metrics("pairs", "scorer, scored_day")}
"""

ROC_AT_FIXED_THRESHOLDS = f"""
SELECT scorer, step::INT AS step, step / 128 AS threshold,
       count(*) FILTER (label = 1 AND score >= step / 128) AS tp,
       count(*) FILTER (label = 0 AND score >= step / 128) AS fp,
       tp / nullif(count(*) FILTER (label = 1), 0) AS tpr, fp / nullif(count(*) FILTER (label = 0), 0) AS fpr
FROM (SELECT *, unnest(range(129)) AS step FROM {sql.USABLE_SCORES}) GROUP BY scorer, step
"""
