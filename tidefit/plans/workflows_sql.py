"""DuckDB SQL reference queries for the ``workflows`` jobs."""

from tidefit.passengers import sql
from tidefit.plans.ingest_sql import ACCEPTED_RECORDS

FEATURE_TABLE = f"""
WITH records AS ({ACCEPTED_RECORDS})
SELECT passenger_id, survived, {sql.FEATURES} FROM {sql.complete_rows("records")}
"""
