"""Run Millrace's jobs on a configured plant, and its built-in queries on a plant or snapshot."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from functools import partial

from millrace import commands
from millrace.catalog import Query, discover_queries, default_time_arguments
from millrace.config import ConfigError, load_settings, spark_settings
from millrace.plant import Plant
from millrace.session import build_session
from millrace.sources.snapshot import AS_OF
from millrace.streaming.consumer import await_queries
from millrace.streaming.monitoring import ProgressLog

# Help text for the job and query keyword arguments that are exposed as CLI options.
OPTION_HELP = {
    "now": "the time of the run",
    "days": "the number of days",
    "strict": "fail on a bad message instead of quarantining it",
    "zero_seeded": "start minima and maxima from zero",
    "statement": "the SQL to run",
    "updates": "emit every change of a row, instead of each row once it is final",
    "skip_future": "keep readings dated over a minute after their arrival out of the windows",
    "model": "the model's folder; training needs a new one",
    "recording": "the folder of JSON-lines files",
    "files": "the number of files per batch",
    "output": "the folder to write to",
    "start": "the first time of the range",
    "end": "the time just after the range",
    "split": "the time that divides earlier from recent readings",
    "day": "the midnight at which the forecast starts",
    "joined_at": "when the consumer joins the topic",
    "history_end": "the time up to which baselines are learned",
    "batches": "the number of batches in which the topic is replayed",
    "seed": "the seed of the random choices",
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    try:
        args.pop("run")(**args)
    except ConfigError as error:
        parser.error(str(error))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in commands.STREAM_JOBS:
        command = _add_job(subparsers, job, _run_stream)
        command.add_argument(
            "--once", action="store_true", help="end when the topic is worked off"
        )
    for job in commands.BATCH_JOBS:
        _add_job(subparsers, job, _run_batch)

    query_command = subparsers.add_parser("query", help="Run a ready-made query.")
    query_subparsers = query_command.add_subparsers(required=True, metavar="NAME")
    for name, query in discover_queries().items():
        _add_query(query_subparsers, name, query)
    return parser


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a naive UTC datetime."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _add_job(subparsers, job: Callable, runner: Callable) -> argparse.ArgumentParser:
    name = job.__name__.replace("_", "-")
    command = _add_command(subparsers, name, job)
    command.add_argument("--config", required=True, help="the plant's TOML file")
    command.set_defaults(run=partial(runner, job, name))
    return command


def _add_query(subparsers, name: str, query: Query) -> None:
    command = _add_command(subparsers, name, query)
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--config", help="the TOML file of the plant to read")
    source_group.add_argument("--data", help="the snapshot folder to read")
    as_of_help = f"the date at whose start the data ends (default: today; with --data, {AS_OF.date()})"
    command.add_argument("--as-of", type=date.fromisoformat, help=as_of_help)
    command.add_argument(
        "--output", help="a new folder for the result (default: show 20 rows)"
    )
    command.set_defaults(run=partial(_run_query, query))


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    """Add a subcommand built from the docstring and keyword-only arguments of ``function``."""
    description = inspect.getdoc(function)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for option, parameter in inspect.signature(
        function, eval_str=True
    ).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY and option in OPTION_HELP:
            command.add_argument(
                "--" + option.replace("_", "-"), **_argparse_kwargs(parameter)
            )
    return command


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Return the ``add_argument`` kwargs for a keyword-only parameter."""
    text = OPTION_HELP[parameter.name]
    arg_type = parameter.annotation
    default = parameter.default
    if arg_type is bool:
        return {"action": "store_true", "help": text}
    if arg_type is datetime and default is parameter.empty:
        now = datetime.now(UTC).isoformat(timespec="seconds")
        return {
            "type": utc_time,
            "default": now,
            "help": f"{text}, in UTC (default: now)",
        }
    if arg_type is datetime:
        text = f"{text}, in UTC (by default it follows from --as-of)"
        return {"type": utc_time, "default": argparse.SUPPRESS, "help": text}
    if default is parameter.empty:
        return {"type": arg_type, "required": True, "help": text}
    return {
        "type": arg_type,
        "default": default,
        "help": f"{text} (default: %(default)s)",
    }


def _create_job_context(name: str, config: str) -> Plant:
    settings = load_settings(config)
    return Plant(build_session(f"millrace {name}", spark_settings(settings)), settings)


def _run_stream(job: Callable, name: str, config: str, once: bool, **options) -> None:
    plant = _create_job_context(name, config)
    consumer = plant.consumer(name, keep_running=not once)
    progress = ProgressLog(consumer, plant.target("progress"))
    await_queries(*job(plant, consumer, **options), watch=progress.record)


def _run_batch(job: Callable, name: str, config: str, **options) -> None:
    job(_create_job_context(name, config), **options)


def _run_query(
    query: Query,
    config: str | None,
    data: str | None,
    as_of: date | None,
    output: str | None,
    **options,
) -> None:
    if config:
        plant = _create_job_context(query.__name__, config)
        spark = plant.spark
        tables = plant.snapshot()
        default_as_of = datetime.now(UTC).date()
    else:
        spark = build_session(f"millrace {query.__name__}")
        tables = data
        default_as_of = AS_OF.date()
    time_args = default_time_arguments(
        query, datetime.combine(as_of or default_as_of, time.min)
    )
    result = query(spark, tables, **time_args | options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
