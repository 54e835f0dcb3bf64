"""Command-line interface to list jobs, or run one and display or save its result."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame

from faultcast.functions.clock import UNITS
from faultcast.plans.catalog import JOBS
from faultcast.session import build_session

_VALUE_FORMAT_HELP = (
    "Durations look like 3d, 6h, 30m or 60s, times like 2024-02-08 (UTC by default), "
    "lists like 1d,3d and settings with parts like step=6h,warmup=1d."
)


def parse_option_value(default: object, text: str) -> object:
    """Parse a command-line value, inferring its type from the option's default."""
    if isinstance(default, bool):
        return ("false", "true").index(text.lower()) == 1
    if isinstance(default, timedelta):
        match = re.fullmatch(r"(\d+)([a-z]+)", text)
        if not match or match[2] not in UNITS:
            raise ValueError(text)
        return int(match[1]) * UNITS[match[2]]
    if isinstance(default, datetime):
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    if isinstance(default, date):
        return date.fromisoformat(text)
    if isinstance(default, tuple):
        return tuple(parse_option_value(default[0], item) for item in text.split(","))
    if isinstance(default, Mapping):
        return {
            name: float(value) for name, value in _parse_key_value_pairs(text).items()
        }
    if dataclasses.is_dataclass(default):
        pairs = _parse_key_value_pairs(text).items()
        overrides = {
            name: parse_option_value(getattr(default, name, None), value)
            for name, value in pairs
        }
        return dataclasses.replace(default, **overrides)
    return text if default is None else type(default)(text)


def _parse_key_value_pairs(text: str) -> dict[str, str]:
    return dict(item.split("=", 1) for item in text.split(","))


def _parse_cli_argument(default: object, text: str) -> object:
    try:
        return parse_option_value(default, text)
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot read {text!r}. {_VALUE_FORMAT_HELP}"
        ) from error


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("--result", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--master", help="a Spark master, if not run through spark-submit"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=partial(_parse_cli_argument, parameter.default),
                default=parameter.default,
            )


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    """Parse the command-line arguments and run the selected job from ``jobs``."""
    parser = argparse.ArgumentParser(prog="faultcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(
                name, help=summary, description=description, epilog=_VALUE_FORMAT_HELP
            ),
            job,
        )

    options = vars(parser.parse_args(argv))
    logging.basicConfig()
    logging.getLogger("faultcast").setLevel(logging.INFO)
    job, master, result_path = (
        options.pop(name) for name in ("job", "master", "result")
    )
    result_df = jobs[job](build_session(master), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=80)
