"""Run a job from the command line, with its folders and thresholds taken from a configuration file."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Collection, Sequence
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from portillon.jobs import Job, discover_jobs
from portillon.session import build_session
from portillon.settings import Configuration, load_configuration

log = logging.getLogger("portillon")


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    return name, value


def parse_parameter_value(job: Job, name: str, text: str) -> Any:
    """Parse a command-line value according to the job parameter's type hint.

    Strings are returned unchanged, collections accept a TOML array or comma-separated values, and anything else is
    parsed as TOML. An empty value sets an optional parameter to None.
    """
    type_hints = get_type_hints(job)
    if name not in type_hints:
        raise ValueError(f"{job.__name__} has no parameter {name!r}")
    member_types = (
        get_args(type_hints[name])
        if isinstance(type_hints[name], UnionType)
        else [type_hints[name]]
    )
    allowed_types = {
        get_origin(member_type) or member_type for member_type in member_types
    }
    if not text and NoneType in allowed_types:
        return None
    if str in allowed_types:
        return text
    if allowed_types & {Collection, Sequence} and not text.startswith("["):
        return text.split(",") if text else []
    value = tomllib.loads(f"value = {text}")["value"]
    if not isinstance(
        value, tuple(allowed_types | {int} if float in allowed_types else allowed_types)
    ):
        raise ValueError(f"{name} must be {type_hints[name]}, not {text!r}")
    return value


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="portillon", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument("--config", required=True, help="TOML configuration file")
    run_parser.add_argument(
        "--set",
        type=_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run_parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if there is no --output",
    )
    return parser


def _get_configured_parameters(job: Job, config: Configuration) -> dict[str, Any]:
    """Return the config values a job accepts: all settings for table writers, individual thresholds for reports."""
    settings = config.settings
    available = {
        "source_dir": config.source_dir,
        "settings": settings,
        **vars(settings),
    }
    return {
        name: available[name]
        for name in inspect.signature(job).parameters
        if name in available
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command and return the exit status: 0 on success, 1 if the job failed."""
    jobs = discover_jobs()
    args = _build_parser(sorted(jobs)).parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        config = load_configuration(args.config)
        spark = build_session(f"portillon {args.job}", config.spark_options)
        job = jobs[args.job]
        overrides = {
            name: parse_parameter_value(job, name, text) for name, text in args.set
        }
        result = job(spark, **_get_configured_parameters(job, config) | overrides)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    except Exception:
        log.exception("%s failed", args.job)
        return 1
    return 0
