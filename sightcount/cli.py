"""Command-line interface: ``python -m sightcount <job> --data DIR [options]``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from fractions import Fraction
from functools import partial
from typing import Any

from sightcount.catalog import JOBS, Job
from sightcount.functions.keys import DAY_KEY, ORG_DAY_KEY, RAW_KEY, CountKey
from sightcount.session import build_session
from sightcount.settings import PRESETS
from sightcount.sinks.files import replace_table
from sightcount.sources.captures import PARSE_TASKS_CONF
from sightcount.sources.feed import BACKLOG, Feed
from sightcount.sources.kafka import Broker


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def count_key(text: str) -> CountKey:
    for key in (RAW_KEY, DAY_KEY, ORG_DAY_KEY):
        if key.name == text:
            return key
    raise ValueError(text)


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def topic(text: str) -> tuple[str, int | None]:
    name, _, partitions = text.partition("=")
    return name, int(partitions) if partitions else None


# Job parameters with one of these types are exposed as CLI options.
_PARSERS: dict[str, Callable[[str], Any]] = {
    "int": int,
    "str": str,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "timedelta": seconds,
    "Fraction": Fraction,
    "CountKey": count_key,
}

# These parameters are dataclasses, whose fields are exposed as individual options.
_DATACLASS_PARAMS = ("feed", "settings")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sightcount", description="Run a job or a report."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        docstring, parameters = inspect.getdoc(job), _get_job_parameters(job)
        configs = [
            parameters[name].default for name in _DATACLASS_PARAMS if name in parameters
        ]
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            epilog="\n\n".join(map(inspect.getdoc, configs)),
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        command.add_argument(
            "--data", default=".", help="the folder of the input tables"
        )
        command.add_argument(
            "--result", default=None, help="write the returned rows to this table"
        )
        command.add_argument(
            "--master", default=None, help="unless spark-submit sets it"
        )
        command.add_argument("--shuffle-partitions", type=int, default=None)
        command.add_argument(
            "--parse-tasks", type=int, help="for a table with few row groups"
        )
        _add_job_options(command, job)
    return parser


def get_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    """Build a job's keyword arguments from the parsed CLI arguments."""
    cli_args, kwargs = vars(args), {}
    for name, parameter in _get_job_parameters(job).items():
        if name in cli_args:
            kwargs[name] = cli_args[name]
        elif name in _DATACLASS_PARAMS:
            field_names = {
                field.name for field in dataclasses.fields(parameter.default)
            }
            overrides = {
                field: cli_args[field] for field in field_names.intersection(cli_args)
            }
            preset = PRESETS.get(cli_args.get("preset")) if name == "settings" else None
            kwargs[name] = dataclasses.replace(preset or parameter.default, **overrides)
    if "brokers" in cli_args:
        topics = dict(cli_args.get("topic", []))
        broker = Broker(args.brokers, topics, dict(cli_args.get("kafka_option", [])))
        kwargs["feed"] = dataclasses.replace(kwargs["feed"], broker=broker)
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its output to ``--result``, or show the first rows if that is unset."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "brokers" in args and "topic" not in args:
        parser.error("--brokers needs at least one --topic")
    job = JOBS[args.job]
    kwargs = get_job_kwargs(job, args)
    if kwargs.get("feed", BACKLOG).follow and "out_dir" not in kwargs:
        parser.error(
            "following a feed needs --out, or the progress would be lost at the end"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sightcount").setLevel(logging.INFO)
    conf = {PARSE_TASKS_CONF: str(args.parse_tasks)} if "parse_tasks" in args else {}
    spark = build_session(
        f"sightcount {args.job}", args.master, args.shuffle_partitions, conf
    )
    result = job(spark, args.data, **kwargs)
    if args.result is None:
        result.show(truncate=60)
    else:
        replace_table(result, args.result)


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's parameters after ``spark`` and ``data_dir``."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _add_job_options(command: argparse.ArgumentParser, job: Job) -> None:
    parameters = _get_job_parameters(job)
    for name, parameter in parameters.items():
        if name in _DATACLASS_PARAMS:
            for field in dataclasses.fields(parameter.default):
                # A counting job's own batch interval overrides the feed's.
                if field.name != "interval" or "settings" not in parameters:
                    default = getattr(parameter.default, field.name)
                    _add_option(command, field.name, field.type, default)
        elif name == "out_dir":
            command.add_argument(
                "--out", dest=name, help="where the job keeps tables and progress"
            )
        else:
            _add_option(command, name, parameter.annotation, parameter.default)
        if name == "settings":
            command.add_argument(
                "--preset", choices=PRESETS, help="start from these settings"
            )
        if isinstance(parameter.default, Feed):
            add_repeatable = partial(command.add_argument, action="append")
            command.add_argument(
                "--brokers", help="read the messages from these Kafka servers"
            )
            add_repeatable("--topic", metavar="NAME[=PARTITIONS]", type=topic)
            add_repeatable("--kafka-option", metavar="NAME=VALUE", type=assignment)


def _add_option(
    command: argparse.ArgumentParser, name: str, annotation: str, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    type_name = annotation.removesuffix(" | None")
    help_text = f"default: {getattr(default, 'name', default)}"
    if type_name == "bool":
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, help=help_text
        )
    elif type_name in _PARSERS:
        metavar = "SECONDS" if type_name == "timedelta" else type_name.upper()
        command.add_argument(
            flag, type=_PARSERS[type_name], metavar=metavar, help=help_text
        )
