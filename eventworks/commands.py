"""CLI command handlers. Streaming commands return a job for the CLI to run."""

from __future__ import annotations

import hashlib
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from eventworks import schemas
from eventworks.functions.file_names import FileLayout, split_dated_folder
from eventworks.maintenance import archive, stored_tables
from eventworks.plans import catalogue
from eventworks.plans.reporting import report_problems
from eventworks.sinks.catalog import parse_table_name
from eventworks.sinks.tables import AppendTable, SnapshotTable
from eventworks.sinks.totals_log import TotalsLog
from eventworks.sources.tables import read_tables
from eventworks.sources.text_files import FileTree, stream_lines
from eventworks.sources.ticks import live_ticks
from eventworks.sources.topics import Topic, open_topic
from eventworks.streaming import load_test, producing, running_totals, transport
from eventworks.streaming.jobs import Job
from eventworks.synth.faults import Faults
from eventworks.synth.fleet import Fleet
from eventworks.synth.generator import PLANNED_TICKS, RecordGenerator, read_spec


def generate_files(spark: SparkSession, args: Namespace) -> Job:
    """Generate JSON events at a fixed rate and write them to time-windowed, sharded files."""
    root, layout = _build_layout(args)
    generator = RecordGenerator(
        read_spec(spark, args.spec), _read_postal_areas(spark, args), args.seed
    )
    return producing.file_producer(
        live_ticks(spark, args.rate), generator, root, layout, args.checkpoint
    )


def generate_topic(spark: SparkSession, args: Namespace) -> Job:
    """Generate JSON events at a fixed rate and publish them to a topic."""
    ticks = live_ticks(spark, args.rate)
    generator = RecordGenerator(
        read_spec(spark, args.spec), _read_postal_areas(spark, args), args.seed
    )
    return producing.build_producer_job(
        ticks, generator, _open_topic(spark, args), args.checkpoint
    )


def keep_totals(spark: SparkSession, args: Namespace) -> Job:
    """Maintain a running total of v1 per user from a topic, appending every update to a table."""
    if args.warm_start_from and not args.start:
        raise ValueError(
            "a warm start needs --start, since messages that are in the earlier totals would count again"
        )
    deliveries = _subscribe(spark, args)
    on_invalid = (
        "fail"
        if args.strict
        else AppendTable(spark, _quarantine_path(args), schemas.QUARANTINE_SCHEMA)
    )
    if args.warm_start_from is None:
        return running_totals.totals_keeper(
            deliveries, TotalsLog(spark, args.table), on_invalid, args.checkpoint
        )
    previous_totals = _read_table(spark, args.warm_start_from)
    totals_log = TotalsLog(spark, args.table, running_totals.WARM_TOTALS_LOG)
    return running_totals.warm_totals_keeper(
        deliveries, previous_totals, totals_log, on_invalid, args.checkpoint
    )


def replay_files(spark: SparkSession, args: Namespace) -> Job:
    """Publish every line of existing and new files that match the pattern to a topic."""
    return transport.build_line_publisher_job(
        stream_lines(spark, args.pattern), _open_topic(spark, args), args.checkpoint
    )


def land_topic(spark: SparkSession, args: Namespace) -> Job:
    """Ingest events from a topic into the nested raw table."""
    table = AppendTable(spark, args.table, schemas.LANDED_EVENTS_SCHEMA)
    quarantine = AppendTable(spark, _quarantine_path(args), schemas.QUARANTINE_SCHEMA)
    return transport.build_ingestion_job(
        _subscribe(spark, args), table, quarantine, args.checkpoint
    )


def continue_table(spark: SparkSession, args: Namespace) -> Job:
    """Incrementally ingest a topic into a raw table populated by another tool, starting after its latest row."""
    table = AppendTable(spark, args.table, schemas.RAW_EVENTS_SCHEMA)
    quarantine = AppendTable(spark, _quarantine_path(args), schemas.QUARANTINE_SCHEMA)
    return transport.build_incremental_ingestion_job(
        _open_topic(spark, args), table, quarantine, args.checkpoint
    )


def archive_topic(spark: SparkSession, args: Namespace) -> Job:
    """Archive a topic as time-windowed, sharded text files."""
    root, layout = _build_layout(args)
    return transport.archiver(_subscribe(spark, args), root, layout, args.checkpoint)


def drive_fleet(spark: SparkSession, args: Namespace) -> Job:
    """Publish to a topic using each stored producer's rate and spec, logging each batch to a table."""
    producers, specs, postal_areas = read_tables(
        spark, args.data_dir, "producers", "record_specs", "postal_areas"
    )
    fleet = Fleet(producers, specs, postal_areas, args.seed)
    report_problems(
        load_test.idle_producers(producers, fleet),
        "idle producers",
        f"{args.table.rstrip('/')}_problems",
    )
    batch_log = AppendTable(spark, args.table, load_test.PUBLISHED_BATCHES)
    return load_test.fleet_producer(
        producers, fleet, _open_topic(spark, args), batch_log, args.checkpoint
    )


def publish_faults(spark: SparkSession, args: Namespace) -> None:
    """Publish one record per stored tick, dropping, duplicating, truncating and delaying messages at given rates."""
    injector = Faults(
        args.lost, args.repeated, args.cut, args.late, args.max_delay, args.seed
    )
    *fleet_tables, ticks = read_tables(
        spark, args.data_dir, "producers", "record_specs", "postal_areas", "ticks"
    )
    fleet = Fleet(*fleet_tables, args.seed)
    report_problems(fleet.invalid_specs, "invalid specs")
    commit_id = hashlib.sha256(repr((args.data_dir, injector)).encode()).hexdigest()[
        :16
    ]
    _open_topic(spark, args).deliver(
        injector.deliveries(fleet.messages(ticks)), commit_id
    )


def export_table(spark: SparkSession, args: Namespace) -> None:
    """Export a raw table to time-windowed, sharded JSON files that can be replayed."""
    archive.export(_read_table(spark, args.table), *_build_layout(args))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a table partitioned by day with every producer's planned events, without rate limiting."""
    generator = RecordGenerator(
        read_spec(spark, args.spec),
        _read_postal_areas(spark, args),
        args.seed,
        PLANNED_TICKS,
    )
    stored_tables.backfill(
        spark.read.parquet(args.producers), generator, args.table, args.day
    )


def compact_files(spark: SparkSession, args: Namespace) -> None:
    """Compact an archive's small files into a few files per prefix and day."""
    archive.compact(
        FileTree(spark, args.archive).lines(), archive.DailyFiles(spark, args.table)
    )


def rebuild_totals(spark: SparkSession, args: Namespace) -> None:
    """Recompute totals from an archive and overwrite the totals table."""
    totals = SnapshotTable(spark, args.table, archive.REBUILT_TOTALS_SCHEMA)
    bad_lines = SnapshotTable(spark, _quarantine_path(args), archive.BAD_LINES_SCHEMA)
    archive.rebuild_totals(
        FileTree(spark, args.archive).lines(args.names), totals, bad_lines
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on recorded tables."""
    result = catalogue()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _open_topic(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(
        spark, args.topic, dict(args.broker_option), getattr(args, "retention", None)
    )


def _subscribe(spark: SparkSession, args: Namespace) -> DataFrame:
    return _open_topic(spark, args).subscribe(args.start or "earliest", args.checkpoint)


def _read_table(spark: SparkSession, table: str) -> DataFrame:
    name = parse_table_name(table)
    return (
        spark.table(name)
        if name
        else spark.read.parquet(table, recursiveFileLookup=True)
    )


def _read_postal_areas(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return spark.read.parquet(args.postal_areas) if args.postal_areas else None


def _build_layout(args: Namespace) -> tuple[str, FileLayout]:
    root, folder_template = split_dated_folder(args.output_directory)
    return root, FileLayout(
        folder_template,
        args.prefix,
        args.suffix,
        args.shard_template,
        args.shards,
        args.window,
    )


def _quarantine_path(args: Namespace) -> str:
    return args.quarantine or f"{args.table.rstrip('/')}_quarantine"
