"""Command-line interface: argument parsing and job execution for `eventworks.commands`."""

from __future__ import annotations

import hashlib
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from eventworks import commands
from eventworks.functions import file_names, times
from eventworks.functions.draws import DEFAULT_SEED
from eventworks.plans import catalogue
from eventworks.session import build_session
from eventworks.sinks.catalog import resolve_table_location
from eventworks.sources.topics import KAFKA_SCHEME, Start
from eventworks.storage import CHECKPOINT_SETTING, CHECKPOINTS_FOLDER
from eventworks.synth.faults import Faults


def start_position(text: str) -> Start:
    if text in ("earliest", "latest"):
        return text
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def duration(text: str) -> timedelta:
    return timedelta(microseconds=times.parse_duration(text))


def key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


OPTIONS = {
    "--rate": dict(type=int, required=True, help="records per second"),
    "--spec": dict(required=True, help="JSON file that describes the records"),
    "--postal-areas": dict(
        help="Parquet table of zip, latitude and longitude, if the spec has a zip field"
    ),
    "--seed": dict(
        type=int, default=DEFAULT_SEED, help="give each producer of one topic its own"
    ),
    "--output-directory": dict(
        required=True, help="YYYY, MM, DD and HH in it are filled from the window's end"
    ),
    "--prefix": dict(
        default=file_names.DEFAULT_PREFIX, help="start of each file name (%(default)s)"
    ),
    "--suffix": dict(default=file_names.DEFAULT_SUFFIX, help="end of each file name"),
    "--shard-template": dict(
        default=file_names.DEFAULT_TEMPLATE,
        help="window, pane, shard, count (%(default)s)",
    ),
    "--shards": dict(
        type=int,
        default=file_names.DEFAULT_SHARDS,
        help="most files per window (%(default)s)",
    ),
    "--window": dict(
        default=file_names.DEFAULT_WINDOW,
        help="a length such as 30s, 10m or 2h (%(default)s)",
    ),
    "--topic": dict(required=True, help="kafka://host:port/name, or a folder"),
    "--broker-option": dict(
        type=key_and_value,
        action="append",
        default=[],
        help="KEY=VALUE for the Kafka client",
    ),
    "--start": dict(
        type=start_position,
        help="earliest (the default), latest, or a time like 2025-01-01T00:00Z",
    ),
    "--retention": dict(
        type=duration,
        help="remove this run's messages from a folder topic at an age such as 24h",
    ),
    "--table": dict(
        required=True,
        help="folder of the table, or catalog:NAME for one that only grows",
    ),
    "--quarantine": dict(help="table for unusable input (TABLE_quarantine)"),
    "--strict": dict(
        action="store_true",
        help="fail on an unusable message instead of setting it aside",
    ),
    "--warm-start-from": dict(
        help="an earlier totals table whose lifetime totals to go on from"
    ),
    "--pattern": dict(
        required=True, help="a glob of files; root/**/name matches at any depth"
    ),
    "--data-dir": dict(required=True, help="folder of recorded tables"),
    "--producers": dict(
        required=True,
        help="Parquet table of producer_id, qps, start_time and run_seconds",
    ),
    "--day": dict(
        type=date.fromisoformat,
        action="append",
        default=[],
        help="write only this day; may be repeated",
    ),
    "--lost": dict(
        type=float,
        default=Faults.lost,
        help="share of messages never delivered (%(default)s)",
    ),
    "--repeated": dict(
        type=float, default=Faults.repeated, help="share delivered twice (%(default)s)"
    ),
    "--cut": dict(type=float, default=Faults.cut, help="share cut off (%(default)s)"),
    "--late": dict(type=float, default=Faults.late, help="share delayed (%(default)s)"),
    "--max-delay": dict(
        default=Faults.max_delay, help="the longest delay (%(default)s)"
    ),
    "--archive": dict(required=True, help="root folder of windowed text files"),
    "--names": dict(default="*", help="a glob that file names must match"),
    "--output": dict(help="a new folder for the result"),
    "name": dict(
        choices=sorted(catalogue()), metavar="NAME", help="one of: %(choices)s"
    ),
    "--checkpoint": dict(
        help="where the job resumes from (in spark.checkpoint.dir, or else hidden in its output)"
    ),
    "--interval": dict(
        default="10 seconds",
        help="least time between batches, which each add files (%(default)s)",
    ),
    "--seconds": dict(
        type=float, help="end after this long instead of running for ever"
    ),
    "--catch-up": dict(
        action="store_true", help="end as soon as the input that is there now is done"
    ),
}

_RECORD_OPTIONS = ("--spec", "--postal-areas", "--seed")
_FILE_OPTIONS = (
    "--output-directory",
    "--prefix",
    "--suffix",
    "--shard-template",
    "--shards",
    "--window",
)
_TOPIC_OPTIONS = ("--topic", "--broker-option")
_PUBLISHING = (*_TOPIC_OPTIONS, "--retention")
_SUBSCRIBING = (*_TOPIC_OPTIONS, "--start")
_FAULT_OPTIONS = ("--lost", "--repeated", "--cut", "--late", "--max-delay")
_RUN_OPTIONS = ("--checkpoint", "--interval", "--seconds", "--catch-up")
# Options that can change between runs without affecting the job's default checkpoint path.
_CHECKPOINT_IGNORED_OPTIONS = (
    *_RUN_OPTIONS,
    "--action",
    "--strict",
    "--quarantine",
    "--broker-option",
    "--retention",
)

COMMANDS: dict[Callable, Sequence[str]] = {
    commands.generate_files: (
        "--rate",
        *_RECORD_OPTIONS,
        *_FILE_OPTIONS,
        *_RUN_OPTIONS,
    ),
    commands.generate_topic: ("--rate", *_RECORD_OPTIONS, *_PUBLISHING, *_RUN_OPTIONS),
    commands.keep_totals: (
        *_SUBSCRIBING,
        "--table",
        "--quarantine",
        "--strict",
        "--warm-start-from",
        *_RUN_OPTIONS,
    ),
    commands.replay_files: ("--pattern", *_PUBLISHING, *_RUN_OPTIONS),
    commands.land_topic: (*_SUBSCRIBING, "--table", "--quarantine", *_RUN_OPTIONS),
    commands.continue_table: (
        *_TOPIC_OPTIONS,
        "--table",
        "--quarantine",
        *_RUN_OPTIONS,
    ),
    commands.archive_topic: (*_SUBSCRIBING, *_FILE_OPTIONS, *_RUN_OPTIONS),
    commands.drive_fleet: (
        "--data-dir",
        "--seed",
        *_PUBLISHING,
        "--table",
        *_RUN_OPTIONS,
    ),
    commands.publish_faults: ("--data-dir", "--seed", *_FAULT_OPTIONS, *_TOPIC_OPTIONS),
    commands.export_table: ("--table", *_FILE_OPTIONS),
    commands.backfill: ("--producers", *_RECORD_OPTIONS, "--table", "--day"),
    commands.compact_files: ("--archive", "--table"),
    commands.rebuild_totals: ("--archive", "--names", "--table", "--quarantine"),
    commands.query: ("name", "--data-dir", "--output"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("eventworks").setLevel(logging.INFO)
    spark = spark or build_session(f"eventworks {args.command}")
    try:
        if "checkpoint" in args and args.checkpoint is None:
            args.checkpoint = _default_checkpoint(spark, args)
        job = args.action(spark, args)
    except (ValueError, FileNotFoundError) as exc:
        parser.error(f"{type(exc).__name__}: {exc}")
    if job:
        (
            job.catch_up() if args.catch_up else job.run(args.seconds, args.interval)
        ).finish()


def _default_checkpoint(spark: SparkSession, args: Namespace) -> str:
    """Derive a durable checkpoint path from the job's options that is stable across processes and runs."""
    options = (
        (name, value)
        for name, value in vars(args).items()
        if f"--{name.replace('_', '-')}" not in _CHECKPOINT_IGNORED_OPTIONS
    )
    job_id = f"{args.command}-{hashlib.sha256(repr(sorted(options)).encode()).hexdigest()[:16]}"
    if checkpoint_root := spark.conf.get(CHECKPOINT_SETTING, None):
        return f"{checkpoint_root}/{job_id}"
    if "output_directory" in args:
        output, _ = file_names.split_dated_folder(args.output_directory)
    else:
        output = args.table if "table" in args else args.topic
    if output.startswith(KAFKA_SCHEME):
        raise ValueError(
            f"give --checkpoint or set {CHECKPOINT_SETTING}, or the job could not resume"
        )
    return (
        resolve_table_location(spark, output) / f"{CHECKPOINTS_FOLDER}/{job_id}"
    ).uri


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="eventworks", description="Generate, move, total and study event streams."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for action, options in COMMANDS.items():
        name = action.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser
