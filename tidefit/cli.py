"""Command-line interface: ``python -m tidefit JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tidefit.plans import (
    cleaning,
    diagnostics,
    evaluation,
    features,
    ingest,
    profiling,
    releases,
    scoring,
    splits,
    steps,
    submissions,
    training,
    workflows,
)
from tidefit.session import build_session
from tidefit.sources.local import PREVIEW_ROWS, Preview
from tidefit.sources.storage import Location
from tidefit.sources.versions import current_version, publish
from tidefit.streaming import learning, manifests, metrics, monitoring, predictions

_BATCH_MODULES = [
    *(workflows, releases, ingest, profiling, cleaning, features, splits),
    *(training, scoring, diagnostics, submissions, evaluation, steps),
]
_STREAMING_MODULES = [manifests, predictions, monitoring, metrics, learning]

Jobs = Mapping[str, Callable[..., DataFrame]]
Options = Mapping[str, Mapping[str, Any]]
JOBS: Jobs = {
    name: getattr(module, name)
    for module in [*_BATCH_MODULES, *_STREAMING_MODULES]
    for name in module.__all__
}

# Job-specific options, keyed by the job's parameter name.
JOB_OPTIONS = {
    "model_dir": {
        "required": True,
        "help": "the model folder that a training job wrote",
    },
    "commits": {"type": int, "help": "how many steps to write the days in"},
    "files_per_batch": {
        "type": int,
        "help": "the most input files to take into one batch",
    },
    "steps": {"type": int, "help": "how many updates to learn each batch in"},
    "line_breaks_in_fields": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether quoted fields may span lines, which is the default; if not, large files can be split",
    },
}


def build_parser(
    jobs: Jobs = JOBS, job_options: Options = JOB_OPTIONS
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidefit", description="Run one job, and show its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input",
            required=True,
            help="the folder of the input tables, or the CSV manifests",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder to write in; reuse it to resume or rerun",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=PREVIEW_ROWS,
            help="how many rows of the result to print",
        )
        subparser.add_argument(
            "--result",
            action=argparse.BooleanOptionalAction,
            default=inspect.getmodule(job) not in _STREAMING_MODULES,
            help="also publish a copy of what the job returns; the default for batch jobs",
        )
        for parameter, option_kwargs in job_options.items():
            if parameter in inspect.signature(job).parameters:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **option_kwargs,
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Jobs = JOBS,
    job_options: Options = JOB_OPTIONS,
) -> None:
    args = build_parser(jobs, job_options).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tidefit").setLevel(logging.INFO)

    job = jobs[args.job]
    available_kwargs = {**vars(args), "output_dir": args.output}
    job_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in available_kwargs
    }
    spark = build_session(f"tidefit {args.job}")
    result_df = job(spark, args.input, **job_kwargs)
    output = Location(spark, args.output)
    if args.result:
        result_df = publish(result_df, output / "result")
    print(Preview(result_df, args.show).text())
    for name in output.names():
        if version := current_version(output / name):
            print(f"The current {name} is in {version.folder}")
