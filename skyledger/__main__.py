"""CLI entry point: ``python -m skyledger JOB --data DIR [options]``. Options are derived from job parameters."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Mapping, Sequence

from skyledger.jobs import Job, discover_jobs
from skyledger.session import build_session


def _parse_timestamp(text: str) -> dt.datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


# argparse settings keyed by the type of an option's default value. Other types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    tuple: {"type": int, "nargs": "+"},
    dt.date: {"type": dt.date.fromisoformat},
    dt.datetime: {"type": _parse_timestamp},
}

# Help text for options shared across jobs.
_SHARED_HELP = {
    "out": "folder for the stored tables; give it again to resume (default: a new one in spark.checkpoint.dir)",
    "every": "keep running and look for new files this often, such as '5 minutes' (default: stop when done)",
    "namespace": "catalog namespace of the warehouse tables (default: derived from the folder)",
}


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument("--data", required=True, help="folder of the input tables")
    subparser.add_argument(
        "--save",
        help="new folder for the result as Parquet; without it, a preview is shown",
    )
    subparser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting as NAME=VALUE",
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            default=parameter.default,
            help=_SHARED_HELP.get(name, "default: %(default)s"),
            **_ARGPARSE_KWARGS_BY_TYPE.get(type(parameter.default), {}),
        )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Run a Spark job over a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job from ``jobs`` (the flight jobs by default) and save or preview its result."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    options = vars(build_parser(jobs).parse_args(argv))
    job, data_dir, output_path, settings = (
        options.pop(name) for name in ("job", "data", "save", "conf")
    )
    result = job(build_session(settings=dict(settings)), data_dir, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
