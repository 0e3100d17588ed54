"""Tests that table writes are atomic, are idempotent and preserve existing data."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from eventworks import schemas
from eventworks.maintenance import stored_tables
from eventworks.operators import log_views
from eventworks.sinks import catalog, tables
from eventworks.sources.tables import read_table
from eventworks.storage import SharedPath
from tests.support import assert_same_rows, at, create_df, collect_rows

SCHEMA = "key string, value bigint"


def read_data_files(directory):
    return {path: path.read_bytes() for path in directory.rglob("*.parquet")}


def make_failing_df(spark):
    return spark.range(100).selectExpr(
        "'x' AS key", "IF(id = 99, raise_error('made-up failure'), id) AS value"
    )


def test_append_ignores_duplicate_commit_and_preserves_existing_files(spark, tmp_path):
    table = tables.AppendTable(spark, tmp_path / "new", SCHEMA)
    assert table.read().count() == 0
    table.append(create_df(spark, SCHEMA, [("a", 1)]), "first")
    original_files = read_data_files(tmp_path)
    assert collect_rows(
        table.append(create_df(spark, SCHEMA, [("again", 9)]), "first")
    ) == [("a", 1)]
    table.append(create_df(spark, "value bigint, key string", [(2, "b")]), "second")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "new")),
        [("a", 1, "first"), ("b", 2, "second")],
    )
    assert original_files.items() <= read_data_files(tmp_path).items()


@pytest.mark.parametrize(
    "other",
    ["key string, value double", "key string", "key string, value bigint, more int"],
)
def test_rejects_mismatched_dataframe_and_table_schemas(spark, tmp_path, other):
    tables.AppendTable(spark, tmp_path, SCHEMA).append(
        create_df(spark, SCHEMA, []), "first"
    )
    for declared_schema in (SCHEMA, other):
        with pytest.raises(tables.SchemaMismatch):
            tables.AppendTable(spark, tmp_path, declared_schema).append(
                create_df(spark, other, []), "second"
            )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    append_table = tables.AppendTable(spark, tmp_path / "log", SCHEMA)
    upsert_table = tables.UpsertTable(spark, tmp_path / "keyed", SCHEMA, ["key"])
    for table, write in (
        (append_table, append_table.append),
        (upsert_table, upsert_table.upsert),
    ):
        write(create_df(spark, SCHEMA, [("x", 1)]), "first")
        with pytest.raises(Exception, match="made-up failure"):
            write(make_failing_df(spark), "second")
        assert collect_rows(table.read()) == [("x", 1)] and not table.has("second")


def test_additive_table_accumulates_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 3)
    tables.UpsertTable(spark, tmp_path, SCHEMA, ["key"]).replace(
        create_df(spark, SCHEMA, [("untouched", 5)])
    )
    previous_run_files = read_data_files(tmp_path)
    table = tables.AdditiveTable(spark, tmp_path, SCHEMA, ["key"])
    expected = {"untouched": 5}
    for batch_index in range(11):
        increments = [
            (None, 1),
            (f"k{batch_index % 4}", batch_index),
            (f"k{batch_index % 4}", 1),
        ]
        for _ in range(2):
            table.upsert(create_df(spark, SCHEMA, increments), f"batch-{batch_index}")
        for key, value in increments:
            expected[key] = expected.get(key, 0) + value
        assert_same_rows(table.read(), expected.items())
    assert len(table.path.names()) <= 8
    assert previous_run_files.items() <= read_data_files(tmp_path).items()


def test_small_changes_are_compacted_without_rewriting_large_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 3)
    table = tables.UpsertTable(spark, tmp_path, SCHEMA, ["key"])
    expected = {str(n): n for n in range(20_000)}
    table.replace(create_df(spark, SCHEMA, expected.items()), "snapshot")
    for batch_index in range(9):
        changes = {None: batch_index, str(batch_index % 4): -batch_index}
        table.upsert(create_df(spark, SCHEMA, changes.items()), f"batch-{batch_index}")
        expected |= changes
    assert dict(collect_rows(table.read())) == expected
    assert [name for name in table.path.names() if "full" in name] == [
        "0000000000-full-snapshot"
    ]


def test_append_to_externally_written_table_keeps_all_rows_visible(
    spark, tmp_path, monkeypatch
):
    table_path = str(tmp_path / "plain")
    original_move_to = SharedPath.move_to
    create_df(spark, SCHEMA, [("old", -1)]).write.parquet(table_path)
    original_files = read_data_files(tmp_path)
    df = spark.range(4, numPartitions=4).selectExpr("'new' AS key", "id AS value")

    def move_with_injected_failure(source, target):
        if target.name.startswith("part-00002"):
            raise OSError("made-up failure")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(SharedPath, "move_to", move_with_injected_failure)
        tables.AppendTable(spark, table_path, SCHEMA).append(df, "batch")
    for _ in range(2):
        assert_same_rows(
            tables.AppendTable(spark, table_path, SCHEMA).append(df, "batch"), df
        )
    assert_same_rows(spark.read.parquet(table_path), [("old", -1), *collect_rows(df)])
    assert original_files.items() <= read_data_files(tmp_path).items()


def test_catalog_tables_are_created_appended_to_or_rejected(spark):
    database = catalog.create_scratch_database(spark, "test")
    df = create_df(spark, SCHEMA, [("a", 1)])
    df.select("value", "key").write.saveAsTable(f"{database}.old")
    for name, expected_count in (("new", 1), ("old", 2)):
        for _ in range(2):
            tables.AppendTable(spark, f"catalog:{database}.{name}", SCHEMA).append(
                df, "batch"
            )
            assert (
                collect_rows(spark.table(f"{database}.{name}").select("key", "value"))
                == [("a", 1)] * expected_count
            )

    df.write.saveAsTable(f"{database}.json", format="json")
    df.write.saveAsTable(f"{database}.partitioned", partitionBy="key")
    df.write.bucketBy(2, "key").saveAsTable(f"{database}.bucketed")
    df.drop("value").write.saveAsTable(f"{database}.narrow")
    for name in ("json", "partitioned", "bucketed", "narrow", "no name"):
        with pytest.raises(ValueError):
            tables.AppendTable(spark, f"catalog:{database}.{name}", SCHEMA)


def test_rejects_partitioned_directory(spark, tmp_path):
    create_df(spark, SCHEMA, [("a", 1)]).write.partitionBy("key").parquet(
        str(tmp_path / "by_key")
    )
    with pytest.raises(ValueError, match="partitions"):
        tables.AppendTable(spark, tmp_path / "by_key", SCHEMA)


def test_retention_removes_only_expired_commits_from_current_writer(spark, tmp_path):
    tables.AppendTable(spark, tmp_path, SCHEMA).append(
        create_df(spark, SCHEMA, [("earlier run", 0)]), "0"
    )
    table = tables.AppendTable(spark, tmp_path, SCHEMA, retention=timedelta(0))
    for batch_index in (1, 2):
        table.append(create_df(spark, SCHEMA, [("own", batch_index)]), str(batch_index))
    assert_same_rows(table.read(), [("earlier run", 0), ("own", 2)])


@pytest.fixture
def stored_log(spark, awkward, tmp_path):
    log_table = tables.SnapshotTable(
        spark, tmp_path, stored_tables.COMPACTABLE_LOG_SCHEMA
    )
    log_table.replace(
        read_table(spark, awkward, "totals_log").withColumn(
            "updates", lit(1).cast("bigint")
        )
    )
    return log_table


def test_log_compaction_is_idempotent(stored_log):
    stored_tables.compact_log(stored_log)
    first_run_rows = collect_rows(stored_log.read())
    stored_tables.compact_log(stored_log)
    assert_same_rows(stored_log.read(), first_run_rows)


def test_compaction_that_loses_a_total_is_not_committed(stored_log, monkeypatch):
    original_rows = collect_rows(stored_log.read())
    original_last_row_per_day = log_views.last_row_per_day
    monkeypatch.setattr(
        log_views,
        "last_row_per_day",
        lambda log_df: original_last_row_per_day(log_df).filter("user_id != '3'"),
    )
    with pytest.raises(tables.VerificationFailed):
        stored_tables.compact_log(stored_log)
    assert_same_rows(stored_log.read(), original_rows)


def test_merge_deliveries_is_idempotent(spark, awkward, tmp_path):
    table = tables.UpsertTable(
        spark, tmp_path / "raw", schemas.LANDED_EVENTS_SCHEMA, ["message_id"]
    )
    quarantine = tables.AppendTable(
        spark, tmp_path / "quarantine", schemas.QUARANTINE_SCHEMA
    )
    deliveries_df = read_table(spark, awkward, "topic_messages")
    stored_tables.merge_deliveries(table, deliveries_df, quarantine, "load")
    merged_rows = collect_rows(table.read())
    quarantined_count = quarantine.read().count()
    stored_tables.merge_deliveries(table, deliveries_df, quarantine, "load")
    assert quarantine.read().count() == quarantined_count > 0
    stored_tables.merge_deliveries(table, deliveries_df, quarantine, "another-load")
    assert_same_rows(table.read(), merged_rows)


def test_write_typed_table_is_idempotent(spark, awkward, tmp_path):
    events_df = read_table(spark, awkward, "raw_events")
    first_run_rows = collect_rows(
        stored_tables.write_typed_table(events_df, tmp_path).read()
    )
    assert_same_rows(
        stored_tables.write_typed_table(events_df, tmp_path).read(), first_run_rows
    )
    assert (tmp_path / "day=1969-12-31").is_dir()
