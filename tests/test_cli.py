"""End-to-end CLI tests that chain commands into typical workflows, using wall-clock time."""

import json
import os
import subprocess
import sys
from importlib import resources

import pytest

from eventworks import cli
from eventworks.maintenance import archive
from eventworks.sinks.catalog import create_scratch_database
from eventworks.sinks.tables import SnapshotTable
from tests.support import read_published_files, collect_rows

SPEC_PATH = resources.files("eventworks.synth") / "example_specs" / "skewed_users.json"


@pytest.fixture
def command(spark, monkeypatch):
    # Store checkpoints under each job's output, as in the default configuration, to keep test runs isolated.
    monkeypatch.setattr(cli, "CHECKPOINT_SETTING", "spark.eventworks.neverSet")

    def run_command(name, *flags, **options):
        option_args = [
            f"--{option.replace('_', '-')}={value}" for option, value in options.items()
        ]
        cli.main(
            [
                name,
                *flags,
                *option_args,
                *["--interval=1 second"] * ("seconds" in options),
            ],
            spark,
        )

    return run_command


def test_ingest_and_export_of_topic_with_duplicates_are_idempotent(
    spark, command, awkward, tmp_path
):
    topic_dir, raw_dir, output_dir = (
        tmp_path / name for name in ("topic", "raw", "out")
    )
    for _ in range(2):
        command(
            "publish-faults",
            data_dir=awkward,
            topic=topic_dir,
            lost=0,
            repeated=1,
            cut=0,
            late=0,
        )
        command("continue-table", "--catch-up", topic=topic_dir, table=raw_dir)
        command(
            "export-table",
            table=raw_dir,
            output_directory=output_dir,
            shard_template="SSS-NNN",
            shards=2,
        )
    ingested_ids = [
        message_id
        for (message_id,) in collect_rows(
            spark.read.parquet(str(raw_dir)).select("message_id")
        )
    ]
    exported_ids = [
        json.loads(line)["message_id"]
        for lines in read_published_files(output_dir).values()
        for line in lines
    ]
    assert exported_ids and sorted(exported_ids * 2) == sorted(ingested_ids)


def test_generate_topic_resumes_and_archives_without_gaps_or_duplicates(
    command, tmp_path
):
    spec_path = tmp_path / "spec.json"
    topic_dir = tmp_path / "topic"
    spec_path.write_text(
        '[{"name": "count", "class": "random-walk", "mean": 1, "sd": 0}]'
    )
    for _ in range(2):
        command("generate-topic", rate=10, spec=spec_path, topic=topic_dir, seconds=2)
    command(
        "archive-topic",
        "--catch-up",
        topic=topic_dir,
        output_directory=tmp_path / "archive",
    )
    counts = sorted(
        json.loads(line)["count"]
        for lines in read_published_files(tmp_path / "archive").values()
        for line in lines
    )
    assert len(counts) >= 30 and counts == list(range(1, len(counts) + 1))


@pytest.mark.parametrize(
    "bad",
    [
        {"rate": 0},
        {"window": "5x"},
        {"shards": 0},
        {"spec": "missing.json"},
        {"spec": __file__},
    ],
)
def test_rejects_invalid_options_before_writing_output(command, awkward, tmp_path, bad):
    options = {
        "rate": 1,
        "spec": SPEC_PATH,
        "postal_areas": f"{awkward}/postal_areas.parquet",
    } | bad
    with pytest.raises(SystemExit):
        command(
            "generate-files", "--catch-up", **options, output_directory=tmp_path / "out"
        )
    assert list(tmp_path.iterdir()) == []


def test_replay_files_rejects_missing_source_directory_and_non_resumable_job(
    command, tmp_path
):
    for source_dir, topic in (
        (tmp_path / "missing", tmp_path / "topic"),
        (tmp_path, "kafka://broker:9092/events"),
    ):
        with pytest.raises(SystemExit):
            command(
                "replay-files", "--catch-up", pattern=f"{source_dir}/**/*", topic=topic
            )


def test_keep_totals_requires_topic_and_table(command, tmp_path):
    for option in ("topic", "table"):
        with pytest.raises(SystemExit):
            command("keep-totals", **{option: tmp_path})


def test_backfill_writes_only_requested_day_partition(
    spark, command, awkward, tmp_path
):
    table_paths = {
        name: f"{awkward}/{name}.parquet" for name in ("producers", "postal_areas")
    }
    command(
        "backfill",
        **table_paths,
        spec=SPEC_PATH,
        table=tmp_path / "events",
        day="2025-01-01",
    )
    assert [path.name for path in (tmp_path / "events").glob("day=*")] == [
        "day=2025-01-01"
    ]


def test_query_writes_result_to_table(spark, command, awkward, tmp_path):
    command(
        "query", "out_of_order_profile", data_dir=awkward, output=tmp_path / "result"
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 6


def test_drive_fleet_resumes_random_walks_after_restart(
    spark, command, awkward, tmp_path
):
    for _ in range(2):
        command(
            "drive-fleet",
            data_dir=awkward,
            topic=tmp_path / "topic",
            table=tmp_path / "report",
            seconds=1,
        )
    records = [
        json.loads(payload)
        for (payload,) in collect_rows(
            spark.read.parquet(str(tmp_path / "topic")).select("payload")
        )
    ]
    assert (
        len(records)
        == spark.read.parquet(str(tmp_path / "report"))
        .groupBy()
        .sum("published")
        .first()[0]
    )
    # Only one producer emits the "buoy" actor, and its v6 increases by about 10 per record.
    positions = [
        v6
        for _, v6 in sorted(
            (record["ts"], record["v6"])
            for record in records
            if record.get("actor") == "buoy"
        )
    ]
    assert len(positions) >= 6 and all(
        0 < curr - prev < 20 for prev, curr in zip([0, *positions], positions)
    )
