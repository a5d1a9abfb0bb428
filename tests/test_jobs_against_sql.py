"""Every job with an exact result returns what its SQL statement does, on typical, awkward and no rows."""

from functools import partial

import pytest

from tests.job_statements import BATCH_STATEMENTS, STREAMING_STATEMENTS
from tests.support import assert_matches_sql
from tidefit.session import run_concurrently

STATEMENTS = BATCH_STATEMENTS | STREAMING_STATEMENTS


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_its_statement(spark, job, typical, awkward, empty):
    def check(folder):
        assert_matches_sql(job(spark, folder), folder, STATEMENTS[job])

    run_concurrently(
        spark, *(partial(check, folder) for folder in (typical, awkward, empty))
    )
