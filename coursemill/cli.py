"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from coursemill.jobs import JOBS, Job
from coursemill.session import build_session
from coursemill.streaming.runner import TriggerConfig

# Option parsers by parameter type. Parameters of other types can only be set from Python.
_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the requested job, then save its result or show the first rows."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job, kwargs = jobs[args.job], dict(vars(args))
    if kwargs.get("table"):
        kwargs["raw"] = dict(args.table)
    kwargs["pace"] = TriggerConfig(**_filter_kwargs(TriggerConfig, kwargs))
    result = job(build_session(args.job), **_filter_kwargs(job, kwargs))
    if result is None:
        return
    if args.save_result:
        result.write.parquet(args.save_result)
    else:
        result.show()


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="coursemill")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    if "raw" in parameters:
        input_group = parser.add_mutually_exclusive_group(required=True)
        input_group.add_argument(
            "--raw", metavar="FOLDER", help="holds <table>.parquet for each table"
        )
        input_group.add_argument(
            "--table",
            nargs=2,
            action="append",
            metavar=("NAME", "PATH"),
            help="once per table",
        )
    parser.add_argument(
        "--save-result", metavar="PATH", help="a new folder for the returned rows"
    )
    _add_function_arguments(parser, job)
    if "pace" in parameters:
        _add_function_arguments(parser, TriggerConfig)


def _add_function_arguments(
    parser: argparse.ArgumentParser, function: Callable
) -> None:
    hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        argparse_kwargs = _get_argparse_kwargs(hints[name])
        if argparse_kwargs is None:
            continue
        required = _is_required(parameter)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            help=None if required else f"default: {parameter.default}",
            **argparse_kwargs,
        )


def _is_required(parameter: inspect.Parameter) -> bool:
    """Return True for ``output`` and for parameters with no default or a date default.

    This stops a scheduled run from accidentally using a scratch output or a hard-coded date.
    """
    has_no_default = parameter.default is parameter.empty
    return (
        has_no_default
        or parameter.name == "output"
        or isinstance(parameter.default, date)
    )


def _get_argparse_kwargs(hint: Any) -> dict[str, Any] | None:
    """Return the ``add_argument`` kwargs for a type hint, or None if the type is unsupported."""
    type_args = [arg for arg in get_args(hint) if arg is not NoneType]
    if get_origin(hint) is UnionType:
        return _get_argparse_kwargs(type_args[0]) if len(type_args) == 1 else None
    if get_origin(hint) is Sequence:
        return {"type": _CONVERTERS[type_args[0]], "nargs": "+"}
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": _CONVERTERS[hint]} if hint in _CONVERTERS else None


def _filter_kwargs(function: Callable, kwargs: Mapping[str, Any]) -> dict[str, Any]:
    return {
        name: kwargs[name]
        for name in inspect.signature(function).parameters
        if name in kwargs
    }
