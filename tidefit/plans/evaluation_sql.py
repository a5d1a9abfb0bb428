"""DuckDB reference queries for the ``evaluation`` jobs."""

from tidefit.passengers import sql

_POINTS = f"""(
SELECT DISTINCT scorer, score AS threshold,
       (sum(label) OVER falling)::BIGINT AS tp, (sum(1 - label) OVER falling)::BIGINT AS fp,
       (sum(label) OVER whole)::BIGINT AS positives, (sum(1 - label) OVER whole)::BIGINT AS negatives
FROM {sql.USABLE_SCORES}
WINDOW falling AS (PARTITION BY scorer ORDER BY score DESC), whole AS (PARTITION BY scorer))"""


def _roc_curve_with_origin(points: str) -> str:
    return f"""
    SELECT scorer, threshold, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
    FROM (SELECT * FROM {points} UNION SELECT scorer, NULL, 0, 0, positives, negatives FROM {points})"""


SCORE_LABEL_PAIRS = f"SELECT scorer, passenger_id, score, label::DOUBLE AS label FROM {sql.USABLE_SCORES}"

CONFUSION_MATRIX = f"""
SELECT scorer, cell.label, cell.prediction,
       count(*) FILTER (pairs.label = cell.label AND pairs.prediction = cell.prediction) AS n,
       n / nullif(count(*) FILTER (pairs.label = cell.label), 0) AS share_of_label,
       n / nullif(count(*) FILTER (pairs.prediction = cell.prediction), 0) AS share_of_prediction
FROM {sql.USABLE_SCORES} pairs, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell (label, prediction)
GROUP BY scorer, cell.label, cell.prediction
"""

CLASS_METRICS = f"SELECT * FROM {sql.class_metrics(sql.USABLE_SCORES, 'scorer')}"

ROC_CURVE = _roc_curve_with_origin(_POINTS)

DOWNSAMPLED_ROC_CURVE = _roc_curve_with_origin(f"""(
SELECT * FROM {_POINTS} WINDOW falling AS (PARTITION BY scorer ORDER BY threshold DESC)
QUALIFY (tp - lag(tp) OVER falling = lead(tp) OVER falling - tp
         AND fp - lag(fp) OVER falling = lead(fp) OVER falling - fp) IS NOT TRUE)""")

ROC_AUC = f"SELECT scorer, positives, negatives, auc FROM {sql.areas(sql.USABLE_SCORES, 'scorer')}"

ROC_PLOT = f"""
SELECT scorer, step::INT AS step, step / 100 AS fpr,
       coalesce(max(tp / points.positives) FILTER (fp * 100 <= step * points.negatives), 0) AS tpr,
       step / 100 AS chance, auc, round(auc, 2) AS auc_shown
FROM (SELECT *, unnest(range(101)) AS step FROM {_POINTS}) points JOIN ({ROC_AUC}) USING (scorer)
WHERE auc IS NOT NULL GROUP BY scorer, step, auc
"""

PRECISION_RECALL_CURVE = f"""
WITH points AS (
    SELECT scorer, threshold, tp + fp AS n_called, tp, tp / (tp + fp) AS precision,
           tp / nullif(positives, 0) AS recall
    FROM {_POINTS}
), strips AS (
    SELECT *, (recall - lag(recall, 1, 0) OVER falling)
              * (precision + coalesce(lag(precision) OVER falling, precision)) / 2 AS strip
    FROM points WINDOW falling AS (PARTITION BY scorer ORDER BY threshold DESC)
)
SELECT * EXCLUDE (strip), sum(strip) OVER (PARTITION BY scorer) AS pr_auc FROM strips
"""

ROC_AND_PR_AUC = f"""
SELECT scorer, max(auc) AS roc_auc, max(pr_auc) AS pr_auc
FROM ({ROC_AUC}) JOIN ({PRECISION_RECALL_CURVE}) USING (scorer) GROUP BY scorer
"""

BEST_THRESHOLDS = f"""
WITH candidates AS (
    SELECT *, negatives - fp AS tn, fp + positives - tp AS wrong,
           (coalesce(positives * 2 * tp / nullif(2 * tp + wrong, 0), 0)
            + coalesce(negatives * 2 * tn / nullif(2 * tn + wrong, 0), 0)) / (positives + negatives) AS f1
    FROM {_POINTS}
), near_best AS (
    SELECT * FROM candidates QUALIFY f1 >= max(f1) OVER (PARTITION BY scorer) - 1e-12
)
SELECT scorer, threshold, tp, fp, f1 AS weighted_f1, usual.weighted_f1 AS default_f1
FROM near_best JOIN ({CLASS_METRICS}) usual USING (scorer)
QUALIFY threshold = max(threshold) OVER (PARTITION BY scorer)
"""

SEGMENT_METRICS = f"""
WITH pairs AS (SELECT * FROM {sql.USABLE_SCORES} LEFT JOIN passengers USING (passenger_id))
SELECT scorer, pclass, sex, positives + negatives AS n, positives, n_correct / n AS accuracy, auc
FROM {sql.areas("pairs", "scorer, pclass, sex")}
"""

CALIBRATION = f"""
SELECT scorer, len([k FOR k IN range(1, 10) IF k / 10 <= score])::INT AS bin, count(*) AS n,
       avg(score) AS mean_score, avg(label) AS survival_rate
FROM {sql.USABLE_SCORES} GROUP BY scorer, bin
"""
