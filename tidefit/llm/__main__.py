"""Command-line interface for the corpus jobs: ``python -m tidefit.llm JOB --input FOLDER --output FOLDER``."""

from tidefit.cli import JOB_OPTIONS, main
from tidefit.llm import jobs, queries

JOBS = {
    name: getattr(module, name) for module in (queries, jobs) for name in module.__all__
}
OPTIONS = JOB_OPTIONS | jobs.OPTIONS

if __name__ == "__main__":
    main(jobs=JOBS, job_options=OPTIONS)
