"""Tests for file naming, the windowed file sink, and archive jobs."""

from collections import Counter
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import lit, timestamp_micros

from eventworks.functions import file_names, times
from eventworks.functions.file_names import FileLayout
from eventworks.maintenance import archive
from eventworks.operators import file_layout
from eventworks.plans import files, sql
from eventworks.sinks.tables import VerificationFailed
from eventworks.sinks.windowed_files import WindowedFileSink
from eventworks.sources.tables import read_table
from eventworks.sources.text_files import FileTree, RestoredTree
from eventworks.storage import SharedPath
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    read_published_files,
    collect_rows,
    run_sql,
)

LINES_SCHEMA = "line string, event_time timestamp, line_id bigint"
FIRST = "output20250101T000000Z-20250101T000500Z"
SECOND = "output20250101T000500Z-20250101T001000Z"


def to_epoch_micros(dt):
    return int(dt.timestamp()) * times.SECOND


@pytest.mark.parametrize(
    ("time", "folder"),
    [
        ("2024-02-05 10:00:00", "2024/02/05/10"),
        ("2024-02-05 10:54:59", "2024/02/05/10"),
        ("2024-02-05 10:55:00", "2024/02/05/11"),
        ("2024-02-28 23:59:59", "2024/02/29/00"),
        ("2023-12-31 23:57:00", "2024/01/01/00"),
    ],
)
def test_files_are_partitioned_by_window_end(time, folder):
    layout = FileLayout("YYYY/MM/DD/HH")
    window_index = (
        to_epoch_micros(datetime.fromisoformat(f"{time}Z")) // layout.window_micros
    )
    assert layout.relative_path(window_index, 0, 0).rpartition("/")[0] == folder


@pytest.mark.parametrize(
    "template", ["W-P-SS-of-NN", "W_S_of_N", "P-W-SSSSS", "-SNS.WW+"]
)
def test_file_layout_and_manifest_produce_same_path(spark, template):
    layout = FileLayout(
        "SUMMARY/dt=YYYY-MM-DD/HH", "NEWS-", ".S", template, shards=120, window="7m"
    )
    window_index = to_epoch_micros(at()) // layout.window_micros
    start, end = (
        timestamp_micros(lit(i * layout.window_micros))
        for i in (window_index, window_index + 1)
    )
    rendered_template = file_names.render_template(
        lit(template),
        file_names.format_window_label(start, end),
        lit(0),
        lit(17),
        lit(120),
    )
    folder, rendered_template = (
        spark.range(1)
        .select(
            file_names.format_dated_folder(lit(layout.folders), end), rendered_template
        )
        .first()
    )
    assert (
        layout.relative_path(window_index, 0, 17)
        == f"{folder}/NEWS-{rendered_template}.S"
    )
    assert folder == "SU01ARY/dt=2025-01-01/00"


@pytest.mark.parametrize(
    "options",
    [
        {"window": "0s"},
        {"window": "10M"},
        {"window": ""},
        {"shards": 0},
        {"folders": "YYYYMMDD", "window": "24h", "prefix": "", "template": ""},
        {"template": "W", "shards": 2},
        {"prefix": "_hidden"},
        {"folders": "../YYYY"},
    ],
)
def test_rejects_invalid_layouts(options):
    with pytest.raises(ValueError):
        FileLayout(**options)


@pytest.mark.parametrize(
    ("folders", "window", "path"),
    [
        ("YYYY/MM/DD/HH", "1h", "1970/01/01/01/output003-005"),
        ("YYYY/MM/DD", "24h", "1970/01/02/output003-005"),
        (
            "YYYY/MM/DD/HH",
            "59m",
            "1970/01/01/00/output003-005-19700101T000000Z-19700101T005900Z",
        ),
        (
            "YYYY/DD/HH",
            "1h",
            "1970/01/01/output003-005-19700101T000000Z-19700101T010000Z",
        ),
    ],
)
def test_appends_window_label_when_file_names_could_collide(folders, window, path):
    assert (
        FileLayout(folders, template="SSS-NNN", shards=5, window=window).relative_path(
            0, 0, 3
        )
        == path
    )


def test_launch_error_matches_file_layout_validation(spark):
    def is_valid_layout(directory, *options):
        try:
            return bool(
                FileLayout(file_names.split_dated_folder(directory)[1], *options)
            )
        except ValueError:
            return False

    directories = [
        "out",
        "s3://_b/YYYY/MM/DD/HH/",
        "out/YYYY/.MM",
        "out/_YYYY",
        "out/HH:00",
    ]
    templates = ["", "W", "SSS-NNN", "_S", "W/", "S/.W"]
    windows = ["5m", "2h", "0s"]
    configs = list(
        product(
            directories,
            ["", "p", ".p", "/"],
            ["", ".json", ":"],
            templates,
            [0, 1, 2],
            windows,
        )
    )
    schema = (
        "output_directory string, filename_prefix string, filename_suffix string, shard_template string, "
        "num_shards int, window_duration string"
    )
    producers_df = create_df(spark, schema, configs)
    validation_df = producers_df.withColumn("qps", lit(1)).select(
        *producers_df.columns, file_layout.launch_error().isNull()
    )
    assert [
        row
        for row in collect_rows(validation_df)
        if row[-1] != is_valid_layout(*row[:-1])
    ] == []


def test_output_directory_splits_at_first_segment_with_date_placeholder():
    assert file_names.split_dated_folder("hdfs://host/out/dt=YYYY-MM/x/") == (
        "hdfs://host/out",
        "dt=YYYY-MM/x",
    )
    assert file_names.split_dated_folder("/out/") == ("/out", "")
    assert file_names.split_dated_folder("YYYY") == (".", "YYYY")


def make_sink(spark, tmp_path, layout=FileLayout()):
    """Create a new sink on the same output and journal directories to simulate a restart."""
    return WindowedFileSink(spark, tmp_path / "out", layout, tmp_path / "journal")


def test_sink_publishes_at_window_end_and_writes_late_data_to_new_pane(spark, tmp_path):
    make_sink(spark, tmp_path).write(
        create_df(spark, LINES_SCHEMA, [("a", at(minutes=1), 1)]),
        0,
        to_epoch_micros(at(minutes=4)),
    )
    assert read_published_files(tmp_path / "out") == {}

    for _ in range(2):
        make_sink(spark, tmp_path).write(
            create_df(spark, LINES_SCHEMA, [("", at(), 2), ("c", at(minutes=5), 3)]),
            1,
            to_epoch_micros(at(minutes=5)),
        )
    assert read_published_files(tmp_path / "out") == {
        f"{FIRST}-pane-0-00-of-01": ["", "a"]
    }

    make_sink(spark, tmp_path).write(
        create_df(spark, LINES_SCHEMA, [("late", at(minutes=2), 4)]), 2, None
    )
    for _ in range(2):
        make_sink(spark, tmp_path).close()
    assert read_published_files(tmp_path / "out") == {
        f"{FIRST}-pane-0-00-of-01": ["", "a"],
        f"{FIRST}-pane-1-00-of-01": ["late"],
        f"{SECOND}-pane-0-00-of-01": ["c"],
    }


def test_sink_recovers_from_partial_publish_after_restart(spark, tmp_path, monkeypatch):
    layout = FileLayout(shards=3)
    original_move_to = SharedPath.move_to
    lines_df = create_df(
        spark, LINES_SCHEMA, [(str(i), at(seconds=i), i) for i in range(600)]
    )

    def move_with_shard_failure(source, target):
        if target.name.endswith("01-of-03"):
            raise OSError("made-up failure")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(SharedPath, "move_to", move_with_shard_failure)
        make_sink(spark, tmp_path, layout).write(
            lines_df, 0, to_epoch_micros(at(hours=1))
        )
    make_sink(spark, tmp_path, layout).write(lines_df, 0, to_epoch_micros(at(hours=1)))

    lines_by_file = read_published_files(tmp_path / "out")
    assert set(lines_by_file) == {
        f"{window}-pane-0-0{shard}-of-03"
        for window in (FIRST, SECOND)
        for shard in range(3)
    }
    assert sorted(
        int(line) for lines in lines_by_file.values() for line in lines
    ) == list(range(600))


def test_archiving_and_compaction_preserve_leading_byte_order_marks(spark, tmp_path):
    texts_by_time = {
        at(): ["\ufeffa", "\ufeff\ufeffb", "\ufeff"],
        at(days=2): ["\ufeffc", "d"],
    }
    for batch_id in range(2):
        rows = [
            (text, event_time, 0)
            for event_time, texts in texts_by_time.items()
            for text in texts
        ]
        make_sink(spark, tmp_path, FileLayout(suffix=".json")).write(
            create_df(spark, LINES_SCHEMA, rows), batch_id, to_epoch_micros(at())
        )
    make_sink(spark, tmp_path, FileLayout(suffix=".json")).close()
    archived_df = FileTree(spark, tmp_path / "out").lines()
    target = archive.DailyFiles(spark, tmp_path / "daily")
    archive.compact(archived_df, target)
    for actual_df in (archived_df, target.lines()):
        assert_same_rows(actual_df.select("line_text"), [row[:1] for row in rows] * 2)


def test_file_listing_prunes_partitions_before_start_time(spark, tmp_path):
    pruned_folders = [
        "a/2023/12/31/23",
        "a/2024/11/30/23",
        "a/2024/12/30/23",
        "a/2024/12/31/22",
    ]
    listed_folders = [
        "a/2024/12/31/23",
        "a/2025/01/01/00/_late",
        "a/2024/12/31",
        "a/.temp-1",
        "b",
    ]
    for folder in pruned_folders + listed_folders:
        (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / folder / "lines.json").write_text(folder)
    lines_df = FileTree(spark, tmp_path).lines(dated_from=at(minutes=-35))
    assert len(lines_df.inputFiles()) == len(listed_folders)
    assert_same_rows(lines_df.select("line_text"), zip(listed_folders))
    (tmp_path / "old/1999").mkdir(parents=True)
    assert collect_rows(FileTree(spark, tmp_path / "old").lines(dated_from=at())) == []


def test_detects_file_in_partition_earlier_than_window_end(spark):
    for folder, expected in (
        ("a/2025/01/01/00", True),
        ("2025", True),
        ("a/2024/12/31/23", False),
        ("2024/b", False),
    ):
        paths_df = create_df(
            spark,
            "file_path string",
            [(f"{folder}/{FIRST}-pane-0-00-of-01.json",), ("1999/other",)],
        )
        assert archive.is_partitioned_by_window_end(paths_df) == expected


def test_restored_tree_round_trips_lines(spark, awkward):
    lines_df = read_table(spark, awkward, "file_lines")
    assert_same_rows(
        RestoredTree(lines_df).lines().select("file_path", "line_text"),
        lines_df.select("file_path", "line_text"),
    )


def test_files_outside_time_range_are_not_read(spark, tmp_path):
    in_range_file, out_of_range_file = (
        tmp_path / f"{window}-pane-0-00-of-01.json" for window in (FIRST, SECOND)
    )
    in_range_file.write_text("wanted\n")
    out_of_range_file.write_text("unwanted\n")
    lines_df = FileTree(spark, tmp_path).lines()
    # Delete the file after it has been listed, so any attempt to read it fails.
    out_of_range_file.unlink()
    assert collect_rows(
        archive.lines_between(lines_df, at(minutes=4), at(minutes=5)).select(
            "line_text"
        )
    ) == [("wanted",)]


@pytest.mark.parametrize("data", ["recorded", "awkward", "empty"])
def test_compaction_preserves_all_lines_in_one_file_per_prefix_and_day(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    compacted_df = files.compact_windowed_files(spark, data_dir)
    expected_sql = f"SELECT prefix, CAST(window_end AS DATE), line_text FROM ({sql.load_sql('shared/published_lines')})"
    assert_same_rows(
        compacted_df.drop("file_path"), collect_rows(run_sql(data_dir, expected_sql))
    )
    groups = set(collect_rows(compacted_df.drop("line_text")))
    assert (
        len(groups)
        == len({(prefix, day) for prefix, day, _ in groups})
        == len({path for *_, path in groups})
    )


def test_compaction_splits_large_partitions_and_is_idempotent(spark, awkward, tmp_path):
    lines_df = RestoredTree(read_table(spark, awkward, "file_lines")).lines()
    target = archive.DailyFiles(spark, tmp_path)
    for _ in range(2):
        archive.compact(lines_df, target, lines_per_file=50)
    assert target.read().count() == archive.published(lines_df).count()
    line_counts = Counter(
        path
        for (path,) in collect_rows(
            target.lines().filter("prefix = 'events-x-'").select("file_path")
        )
    )
    assert 1 < len(line_counts) <= -(-line_counts.total() // 50)


def test_compaction_splits_large_file_without_broadcast_join(
    spark, as_if_huge, tmp_path
):
    name_format = "events-20250101T000000Z-20250101T001000Z-pane-0-0%d-of-02.json"
    path_expr = f"format_string('{name_format}', int(id < 3)) AS file_path"
    lines_df = spark.range(20_000).selectExpr(
        path_expr, "0 AS split_start", "string(id) AS line_text"
    )
    target = archive.DailyFiles(spark, tmp_path)
    archive.compact(lines_df, target, lines_per_file=5_000)
    assert_same_rows(target.lines().select("line_text"), lines_df.select("line_text"))
    assert target.lines().select("file_path").distinct().count() == 4


def test_compaction_does_not_publish_on_line_count_mismatch(
    spark, awkward, tmp_path, monkeypatch
):
    lines_df = RestoredTree(read_table(spark, awkward, "file_lines")).lines()
    target = archive.DailyFiles(spark, tmp_path)
    original_join = archive.lookup_join
    monkeypatch.setattr(
        archive,
        "lookup_join",
        lambda *args, like: original_join(*args, like=like).filter("line_text != ''"),
    )
    with pytest.raises(VerificationFailed):
        archive.compact(lines_df, target)
    assert target.read().count() == 0
