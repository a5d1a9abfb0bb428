"""DuckDB reference queries for the ``splits`` jobs."""

from tidefit.passengers import sql

KEYED_SPLIT = f"""
SELECT passenger_id, {sql.bucket("outer")} AS bucket,
       CASE WHEN bucket >= 8000 THEN 'test' WHEN {sql.bucket("inner")} < 8000 THEN 'fit'
            ELSE 'validation' END AS role,
       {sql.bucket("fold")} % 3 AS fold
FROM passengers
"""
