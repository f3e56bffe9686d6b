"""Run any job from the command line: `python -m aislerank <job> --source ... --output ...`."""

from __future__ import annotations

import argparse
import ast
import inspect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, fields, is_dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from aislerank import campaigns, jobs, models, reports, streaming
from aislerank.session import build_session
from aislerank.settings import Settings
from aislerank.sinks.tables import publish
from aislerank.sources.warehouse import Warehouse
from aislerank.streaming.runner import StreamConfig

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (jobs, reports, campaigns, models, streaming)
    for name in package.__all__
}

# Parameters supplied by the session or by dedicated flags rather than by --set.
PARAMS_WITH_FLAGS = {"spark", "source", "output_dir", "run_day", "backdated"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, publish its result unless it writes its own tables, and print a preview."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job, options = JOBS[args.job], dict(args.set)
    job_params = inspect.signature(job).parameters
    spark = build_session(f"aislerank {args.job}")

    if "settings" in job_params:
        today = Warehouse.open(spark, args.source).today()
        run_day = args.run_day or today
        overrides = {
            "run_day": run_day,
            "backdated": run_day < today,
        } | _pop_dataclass_options(options, Settings)
        options["settings"] = Settings(**overrides)
    if "pace" in job_params:
        options["pace"] = StreamConfig(**_pop_dataclass_options(options, StreamConfig))
    if unknown_options := options.keys() - (job_params.keys() - PARAMS_WITH_FLAGS):
        parser.error(f"{args.job} has no setting {', '.join(sorted(unknown_options))}")

    if "output_dir" in job_params:
        result = job(spark, args.source, output_dir=args.output, **options)
    else:
        result = publish(
            job(spark, args.source, **options), f"{args.output}/{args.job}"
        )
    result.show(args.show)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aislerank", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            epilog="\n  ".join(
                ["names for --set, with their defaults:", *_list_job_options(job)]
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.add_argument(
            "--source", required=True, help="folder or JDBC URL of the inputs"
        )
        job_parser.add_argument(
            "--output", required=True, help="folder of the stored results"
        )
        job_parser.add_argument(
            "--run-day", type=date.fromisoformat, help="by default, today in dim_date"
        )
        job_parser.add_argument(
            "--set",
            type=_parse_assignment,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a threshold or a parameter of the job; may be repeated",
        )
        job_parser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
    return parser


def _list_job_options(job: Callable[..., DataFrame]) -> Iterator[str]:
    """Yield NAME=DEFAULT for each job parameter and settings field that --set accepts."""
    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        option_defaults = asdict(default) if is_dataclass(default) else {name: default}
        yield from (
            f"{key}={value!r}"
            for key, value in option_defaults.items()
            if key not in PARAMS_WITH_FLAGS
        )


def _parse_assignment(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _pop_dataclass_options(
    options: dict[str, Any], dataclass_type: type
) -> dict[str, Any]:
    """Remove and return the options that are fields of a dataclass."""
    field_names = [field.name for field in fields(dataclass_type)]
    return {name: options.pop(name) for name in field_names if name in options}
