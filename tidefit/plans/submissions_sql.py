"""DuckDB SQL reference queries for the ``submissions`` jobs."""

from tidefit.passengers import sql

SEX_BASELINE = """
SELECT passenger_id, CASE WHEN sex = 'female' THEN 1 ELSE 0 END AS survived FROM new_passengers
"""

SUBMISSION_ERRORS = """
WITH marked AS (
    SELECT *, coalesce(passenger_id IN (SELECT passenger_id FROM new_passengers), false) AS known,
           count(*) OVER (PARTITION BY submission, passenger_id) AS copies
    FROM submissions
), faults AS (
    SELECT submission, count(*) AS n_rows,
           (SELECT count(*) FROM new_passengers) - count(DISTINCT passenger_id) FILTER (known) AS n_missing,
           count(*) FILTER (NOT known) AS n_unknown,
           count(DISTINCT passenger_id) FILTER (copies > 1) AS n_repeated,
           count(*) FILTER (survived IS NULL OR survived NOT IN (0, 1)) AS n_bad_class
    FROM marked GROUP BY submission
)
SELECT *, n_missing = 0 AND n_unknown = 0 AND n_repeated = 0 AND n_bad_class = 0 AS valid FROM faults
"""

SUBMISSION_GRADES = f"""
WITH graded AS (
    SELECT passenger_id, outcome.survived AS outcome, baseline.survived AS baseline
    FROM {sql.CONFIRMED_OUTCOMES} outcome JOIN ({SEX_BASELINE}) baseline USING (passenger_id)
), answers AS (
    SELECT submission, passenger_id, min(survived) AS answer FROM submissions WHERE survived IN (0, 1)
    GROUP BY submission, passenger_id HAVING count(DISTINCT survived) = 1
), tallies AS (
    SELECT submission, (SELECT count(*) FROM graded) AS n_graded, count(answer) AS n_answered,
           count(*) FILTER (answer = outcome) AS n_correct
    FROM (SELECT DISTINCT submission FROM submissions)
         LEFT JOIN (SELECT * FROM answers JOIN graded USING (passenger_id)) USING (submission)
    GROUP BY submission
)
SELECT *, n_correct / nullif(n_graded, 0) AS accuracy, (rank() OVER (ORDER BY n_correct DESC))::INT AS place,
       n_correct > (SELECT count(*) FROM graded WHERE baseline = outcome) AS beats_baseline
FROM tallies
"""
