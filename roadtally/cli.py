"""Command-line interface: `run` a batch job over tables, or `follow` live feeds with a streaming job.

A job's options are generated from its function's keyword arguments, so the two stay in sync.
"""

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from roadtally.plans.catalogue import JOBS
from roadtally.session import build_session
from roadtally.sinks.kafka import KafkaTopic
from roadtally.sinks.runs import OnError, get_latest_run_folder, new_run
from roadtally.sources.jdbc import JdbcTable
from roadtally.sources.streams import read_file_stream, kafka_feed, build_kafka_options
from roadtally.sources.tables import SCHEMAS, resolve_table
from roadtally.streaming import counters, monitors, positions, tracks

CONTINUOUS_JOBS = {
    "position_feed": positions.start_position_feed,
    "fuel_rates": positions.start_fuel_rates,
    "notification_counts": counters.start_notification_counts,
    "partition_takeover": counters.start_partition_takeover,
    "packet_counts": counters.start_packet_counts,
    "statements": counters.start_statements,
    "statement_consumer": counters.start_statement_consumer,
    "deduplication": counters.start_deduplication,
    "latest_positions": tracks.start_latest_positions,
    "trips": tracks.start_trips,
    "fault_bursts": monitors.start_fault_bursts,
    "silence_alerts": monitors.start_silence_alerts,
    "heartbeat_match": monitors.start_heartbeat_match,
    "throughput": monitors.start_throughput,
}

_KAFKA_PREFIX = "kafka://"
_CONVERTERS = {str: str, int: int, float: float, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(spark or build_session(settings=dict(args.conf)), args)


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        name: getattr(args, name)
        for name in inspect.signature(args.job).parameters
        if name in args
    }
    result = args.job(spark, **options | {"tables": _tables(args)})
    if "output" not in options:
        with new_run(spark, args.output) as run:
            run.write_table("result", result)
    print(get_latest_run_folder(spark, args.output).path)


def _run_streaming(spark: SparkSession, args: argparse.Namespace) -> None:
    feeds = _NamedInputs(
        "--feed",
        {
            name: _open_feed_stream(spark, name, place, args)
            for name, place in args.feed
        },
    )
    resolvers = {
        "feeds": lambda: feeds,
        "bundles": lambda: {
            name.removesuffix("_bundles"): feeds[name]
            for name in feeds
            if name.endswith("_bundles")
        },
        "tables": lambda: _tables(args),
        "counters": lambda: _resolve_location(args.counters, args),
    }
    options = {}
    for name, parameter in inspect.signature(args.job).parameters.items():
        if name in resolvers:
            options[name] = resolvers[name]()
        elif name in args:
            options[name] = getattr(args, name)
        elif parameter.default is parameter.empty:
            options[name] = feeds[name]
    args.job(**options).awaitTermination()


class _NamedInputs(dict):
    """Named command-line inputs. Looking up a missing key exits with a message naming the required option."""

    def __init__(self, option: str, inputs: Mapping[str, Any]):
        super().__init__(inputs)
        self.option = option

    def __missing__(self, name: str):
        raise SystemExit(f"this job needs {self.option} {name}=LOCATION")


def _tables(args: argparse.Namespace) -> Mapping[str, str | JdbcTable]:
    table_names = [
        *SCHEMAS,
        *(f"{feed}_bundles" for feed in getattr(args, "feeds", ())),
    ]
    default_paths = (
        {name: resolve_table(args.tables, name) for name in table_names}
        if args.tables
        else {}
    )
    return _NamedInputs(
        "--table",
        default_paths
        | {name: _resolve_location(place, args) for name, place in args.table},
    )


def _resolve_location(place: str, args: argparse.Namespace) -> str | JdbcTable:
    if not place.startswith("jdbc:"):
        return place
    url, _, table = place.rpartition("#")
    return JdbcTable(
        url,
        table,
        json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {},
    )


def _parse_kafka_topic(place: str) -> KafkaTopic:
    brokers, topic = place.removeprefix(_KAFKA_PREFIX).split("/")
    return KafkaTopic(brokers, topic)


def _open_feed_stream(
    spark: SparkSession, name: str, place: str, args: argparse.Namespace
) -> DataFrame:
    options = {key: value for key, value in args.feed_option if ":" not in key}
    options |= {
        key.removeprefix(f"{name}:"): value
        for key, value in args.feed_option
        if key.startswith(f"{name}:")
    }
    if not place.startswith(_KAFKA_PREFIX):
        return read_file_stream(spark, name, place, options)
    source, start_offsets = _parse_kafka_topic(place), (
        vars(args).get("offsets") or {}
    ).get(name.removesuffix("_bundles"))
    return kafka_feed(
        spark,
        name,
        build_kafka_options(spark, source.brokers, source.topic, start_offsets)
        | options,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    repeatable = {"action": "append", "default": [], "type": _parse_key_value}
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--output", required=True, help="folder for the job's results")
    common.add_argument(
        "--tables", help="folder that holds <name>.parquet for each input table"
    )
    common.add_argument(
        "--table",
        metavar="NAME=LOCATION",
        help="one table's path, or jdbc:<url>#<table>",
        **repeatable,
    )
    common.add_argument(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="JSON file with the login and other options",
    )
    common.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        help="a Spark setting, over the library's own",
        **repeatable,
    )
    streaming = argparse.ArgumentParser(add_help=False, parents=[common])
    streaming.add_argument(
        "--feed",
        metavar="NAME=LOCATION",
        help="a folder, or kafka://<brokers>/<topic>",
        **repeatable,
    )
    streaming.add_argument(
        "--feed-option",
        metavar="[NAME:]KEY=VALUE",
        help="for all feeds' sources, or one",
        **repeatable,
    )
    streaming.add_argument(
        "--checkpoint", required=True, help="folder from which the job resumes"
    )

    parser = argparse.ArgumentParser(
        prog="roadtally", description="Truck-fleet telemetry on Spark."
    )
    commands = parser.add_subparsers(required=True)
    for name, command, jobs, parent, summary in (
        ("run", _run_batch, JOBS, common, "run a standard job over tables"),
        (
            "follow",
            _run_streaming,
            CONTINUOUS_JOBS,
            streaming,
            "follow live feeds; without --interval, stop once caught up",
        ),
    ):
        job_parsers = commands.add_parser(name, help=summary).add_subparsers(
            required=True, metavar="JOB"
        )
        for job_name, job in jobs.items():
            description = inspect.getdoc(job)
            help_text = description.splitlines()[0].replace("%", "%%")
            job_parser = job_parsers.add_parser(
                job_name, parents=[parent], help=help_text, description=description
            )
            job_parser.set_defaults(command=command, job=job)
            _add_job_options(job_parser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        annotation = parameter.annotation
        if name == "counters":
            parser.add_argument(
                flag,
                required=True,
                help="the counter table's folder, or jdbc:<url>#<table>",
            )
        elif name == "forward":
            parser.add_argument(
                flag,
                type=_parse_kafka_topic,
                help="also publish to kafka://<brokers>/<topic>",
            )
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif (
            parameter.kind is parameter.KEYWORD_ONLY
            and name != "output"
            and (type_kwargs := _get_argparse_kwargs(annotation))
        ):
            has_default = parameter.default is not parameter.empty
            default_kwargs = (
                {"default": parameter.default, "help": "default: %(default)s"}
                if has_default
                else {}
            )
            parser.add_argument(
                flag, required=not has_default, **type_kwargs, **default_kwargs
            )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any] | None:
    """Return the `add_argument` kwargs for a type annotation, or None if the type can only be passed from Python."""
    if annotation == OnError:
        return {"choices": typing.get_args(OnError)}
    inner_type = (typing.get_args(annotation) or [annotation])[0]
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+", "type": inner_type}
    if Mapping in (typing.get_origin(annotation), typing.get_origin(inner_type)):
        return {"type": json.loads, "metavar": "JSON"}
    return next(
        (
            {"type": converter}
            for known_type, converter in _CONVERTERS.items()
            if inner_type is known_type
        ),
        None,
    )
