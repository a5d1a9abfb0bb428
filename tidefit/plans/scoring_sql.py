"""DuckDB reference queries for the ``scoring`` jobs."""

from tidefit.passengers import sql

_PREVIOUS_MODEL = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1 OFFSET 1)"

LATEST_MODEL_SCORES = f"""
SELECT passenger_id, model_id, margin, probability, prediction FROM {sql.with_scores("new_passengers")}
"""

MODEL_COMPARISON = f"""
WITH pairs AS (
    SELECT model_id, margin AS score, survived AS label, prediction
    FROM {sql.with_scores("passengers", "saved_models")} WHERE survived IN (0, 1)
)
SELECT model_id, coalesce(n, 0) AS n, coalesce(n_correct, 0) AS n_correct, coalesce(weighted_f1, 0) AS weighted_f1,
       auc, row_number() OVER (ORDER BY n_correct DESC, model_id DESC) = 1 AS best
FROM saved_models LEFT JOIN {sql.class_metrics("pairs", "model_id")} USING (model_id)
     LEFT JOIN {sql.areas("pairs", "model_id")} USING (model_id)
"""

FLIPPED_PREDICTIONS = f"""
SELECT passenger_id, previous.probability AS old_probability, newest.probability AS new_probability,
       newest.prediction AS new_prediction
FROM {sql.with_scores("new_passengers")} newest JOIN {sql.with_scores("new_passengers", _PREVIOUS_MODEL)} previous
     USING (passenger_id)
WHERE newest.prediction <> previous.prediction
"""

TOP_SCORED_PASSENGERS = f"""
SELECT pclass, (row_number() OVER (PARTITION BY pclass ORDER BY margin DESC, passenger_id))::INT AS position,
       passenger_id, name, probability
FROM {sql.with_scores("new_passengers")} QUALIFY position <= 10
"""

MERGED_PASSENGERS = f"""
SELECT passenger_id, {sql.ATTRIBUTES}, record_id,
       CASE WHEN passenger_id IN (SELECT passenger_id FROM new_passengers) THEN 'updated'
            ELSE 'inserted' END AS action
FROM {sql.CURRENT_RECORDS}
UNION ALL
SELECT passenger_id, {sql.ATTRIBUTES}, NULL, 'kept'
FROM new_passengers ANTI JOIN {sql.CURRENT_RECORDS} USING (passenger_id)
"""

SCORES_BY_DAY = f"""
SELECT received_at::DATE AS received_day, count(*) AS n_scored, sum(prediction)::BIGINT AS n_predicted_1,
       avg(probability) AS mean_probability
FROM {sql.with_scores(sql.DISTINCT_MESSAGES)} GROUP BY received_day
"""
