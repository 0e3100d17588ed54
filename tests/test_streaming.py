"""Tests that streaming results are independent of micro-batch boundaries and injected crashes."""

import json

import pytest

from eventworks import schemas
from eventworks.functions.file_names import FileLayout
from eventworks.plans import sql
from eventworks.sinks.tables import (
    AppendTable,
    UpsertTable,
    SnapshotTable,
    AdditiveTable,
)
from eventworks.sinks.windowed_files import WindowedFileSink
from eventworks.sources.tables import DECLARED_SCHEMAS, read_table
from eventworks.streaming import activity, producing, transport, window_totals
from eventworks.streaming.jobs import Job
from eventworks.synth import specs
from eventworks.synth.generator import RecordGenerator
from tests.support import (
    ManualStream,
    assert_same_rows,
    at,
    run_with_injected_crash,
    read_published_files,
    collect_rows,
    run_sql,
)

NUM_BATCHES = 4


class CrashRecoveryHarness:
    """Replays an edge-case table through a job in micro-batches, injecting a crash into two of them.

    Rows with the same timestamp may be split across batches.
    """

    def __init__(self, spark, data_dir, folder, table, order=()):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.checkpoint = folder / "checkpoint"
        self.table = read_table(spark, data_dir, table)
        self._rows = collect_rows(self.table.orderBy(*order) if order else self.table)
        self._inbox = ManualStream(spark, folder / "inbox", DECLARED_SCHEMAS[table])
        self.stream = self._inbox.stream

    def appended(self, name, schema):
        return AppendTable(self.spark, self.folder / name, schema)

    def keyed(self, schema, *key_columns):
        return UpsertTable(self.spark, self.folder / "keyed", schema, key_columns)

    def run(self, job_factory, *args, crash_at):
        """Run the job, crashing once just before and once just after the ``crash_at`` method.

        The job is rebuilt for every start.
        """

        def build_job():
            return job_factory(self.stream, *args, self.checkpoint)

        batch_size = -(-len(self._rows) // NUM_BATCHES)
        for batch_index in range(NUM_BATCHES):
            self._inbox.add(
                self._rows[batch_index * batch_size : (batch_index + 1) * batch_size]
            )
            if batch_index in (1, 2):
                run_with_injected_crash(
                    build_job(), *crash_at, after_call=batch_index == 2
                )
            job = build_job().catch_up()
        job.finish()

    def expected(self, sql_or_name):
        return collect_rows(
            run_sql(
                self.data_dir,
                sql_or_name if " " in sql_or_name else sql.load_sql(sql_or_name),
            )
        )


@pytest.fixture
def deliveries(spark, awkward, tmp_path):
    return CrashRecoveryHarness(
        spark, awkward, tmp_path, "topic_messages", schemas.DELIVERY_ORDER
    )


@pytest.fixture
def unordered_deliveries(spark, awkward, tmp_path):
    return CrashRecoveryHarness(spark, awkward, tmp_path, "topic_messages")


@pytest.fixture
def events(spark, awkward, tmp_path):
    return CrashRecoveryHarness(spark, awkward, tmp_path, "raw_events")


@pytest.fixture
def ticks(spark, awkward, tmp_path):
    return CrashRecoveryHarness(spark, awkward, tmp_path, "ticks", schemas.TICK_ORDER)


@pytest.fixture
def generator(spark, awkward):
    return RecordGenerator(
        specs.load_example_spec("even_users"),
        read_table(spark, awkward, "postal_areas"),
    )


def make_delivery(delivery_id, user_id, v1, published=at(), delivered=at()):
    return (
        delivery_id,
        delivery_id,
        None,
        published,
        delivered,
        json.dumps({"user_id": user_id, "v1": v1}),
    )


def test_state_partition_count_uses_default_parallelism_unless_configured(
    spark, tmp_path
):
    session = spark.newSession()
    config_key = "spark.sql.shuffle.partitions"
    source = ManualStream(session, tmp_path / "inbox", "key int")
    partition_counts = []
    source.add([(1,)])

    def count_partitions(batch):
        partition_counts.append(len(batch.rows.rdd.glom().collect()))

    def run_job(checkpoint):
        counts_df = source.stream.groupBy("key").count()
        Job(session, checkpoint).output(
            counts_df, count_partitions, "update"
        ).catch_up()

    session.conf.unset(config_key)
    run_job(tmp_path / "unset")
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, 3)
    run_job(tmp_path / "set")
    assert partition_counts == [spark.sparkContext.defaultParallelism, 3]


def test_late_deliveries_update_windows_or_are_recorded_as_dropped(deliveries):
    harness = deliveries
    windows = harness.keyed(
        window_totals.LATE_WINDOW_TOTALS_SCHEMA, "window_start", "user_id"
    )
    dropped = harness.appended("dropped", window_totals.DROPPED_DELIVERIES_SCHEMA)
    harness.run(
        window_totals.late_window_keeper,
        windows,
        dropped,
        crash_at=(UpsertTable, "upsert"),
    )
    expected = harness.expected("stream_window_totals_late")
    assert_same_rows(windows.read(), expected)
    assert dropped.read().count() == sum(row[4] for row in expected) > 0


def test_totals_with_idle_expiry(deliveries):
    harness = deliveries
    updates = deliveries.appended("updates", activity.ACTIVE_TOTALS_SCHEMA)
    harness.run(
        activity.expiring_totals_keeper, updates, crash_at=(SnapshotTable, "replace")
    )
    assert_same_rows(
        activity.get_latest_updates(updates.read()),
        harness.expected("stream_totals_idle_expiry"),
    )


def test_user_state_expires_only_after_more_than_one_idle_day(spark, tmp_path):
    source = ManualStream(spark, tmp_path / "inbox", schemas.DELIVERIES_SCHEMA)
    updates = AppendTable(spark, tmp_path / "out", activity.ACTIVE_TOTALS_SCHEMA)
    job = activity.expiring_totals_keeper(source.stream, updates, tmp_path / "job")
    state = SnapshotTable(spark, tmp_path / "job/active", activity.ACTIVE_TOTALS_SCHEMA)
    source.add(
        [
            make_delivery(1, "idle", 1, delivered=at(microseconds=-1)),
            make_delivery(2, "edge", 1),
        ]
    )
    source.add([make_delivery(3, "new", 1, delivered=at(days=1))])
    job.catch_up()
    assert_same_rows(state.read().select("user_id"), [("edge",), ("new",)])
    source.add(
        [
            make_delivery(4, "idle", 5, delivered=at(days=1)),
            make_delivery(5, "edge", 5, delivered=at(days=1)),
        ]
    )
    job.catch_up()
    totals_df = activity.get_latest_updates(updates.read()).select(
        "user_id", "v1_total"
    )
    assert_same_rows(totals_df, [("idle", 5.0), ("edge", 6.0), ("new", 1.0)])


def test_sessionizes_out_of_order_events(spark, events):
    sessions = activity.SessionTable(spark, events.folder / "sessions")
    events.run(activity.session_keeper, sessions, crash_at=(UpsertTable, "upsert"))
    assert_same_rows(sessions.read(), events.expected("stream_user_sessions"))


def run_materialized_view(harness, aggregated_df, *key_columns):
    def build_view():
        return window_totals.build_materialized_view(
            aggregated_df, key_columns, harness.folder / "table", harness.checkpoint
        )

    harness.run(lambda *_: build_view()[0], crash_at=(UpsertTable, "upsert"))
    return build_view()[1].read()


def test_sliding_totals(events):
    totals_df = run_materialized_view(
        events, window_totals.sliding_totals(events.stream), "window_start", "actor"
    )
    assert_same_rows(totals_df, events.expected("stream_sliding_totals"))


def test_area_totals(spark, awkward, events):
    totals = events.keyed(window_totals.AREA_TOTALS_SCHEMA, *window_totals.AREA_KEY)
    areas_df = read_table(spark, awkward, "postal_areas")
    events.run(
        window_totals.area_totals_keeper,
        areas_df,
        totals,
        crash_at=(UpsertTable, "upsert"),
    )
    assert_same_rows(totals.read(), events.expected("stream_area_totals"))


def test_hourly_user_counts_are_exact_at_low_cardinality(unordered_deliveries):
    harness = unordered_deliveries
    expected_sql = f"""
        SELECT time_bucket(INTERVAL 1 HOUR, publish_time), count(*), count(DISTINCT user_id)
        FROM ({sql.load_sql('shared/usable_deliveries')}) GROUP BY 1
    """
    assert_same_rows(
        run_materialized_view(
            harness, window_totals.hourly_users(harness.stream), "hour_start"
        ),
        harness.expected(expected_sql),
    )


def test_produced_files_match_generated_table(ticks, generator):
    root = ticks.folder / "out"
    layout = FileLayout("YYYY", shards=2, window="2m")
    ticks.run(
        producing.file_producer,
        generator,
        root,
        layout,
        crash_at=(SnapshotTable, "replace"),
    )
    published = read_published_files(root)
    assert all("-pane-0-" in path for path in published)
    expected_df = generator.messages(ticks.table).select("payload")
    assert_same_rows(
        [(line,) for lines in published.values() for line in lines], expected_df
    )


def test_archiver_writes_late_deliveries_to_additional_panes(deliveries):
    harness = deliveries
    root = deliveries.folder / "out"
    harness.run(
        transport.archiver,
        root,
        FileLayout(window="12h"),
        crash_at=(WindowedFileSink, "write"),
    )
    published = read_published_files(root)
    assert any("-pane-2-" in path for path in published)
    expected_sql = r"SELECT regexp_replace(payload, '[\r\n]', ' ', 'g') FROM topic_messages WHERE payload IS NOT NULL"
    assert_same_rows(
        [(line,) for lines in published.values() for line in lines],
        harness.expected(expected_sql),
    )
