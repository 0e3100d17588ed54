"""Edge case tests for the report queries, using small input tables and hand-calculated expected results."""

import json
import math
from datetime import date
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventworks.plans import catalogue
from eventworks.sources.tables import DECLARED_SCHEMAS
from tests.support import assert_same_rows, at

FIRST, SECOND, THIRD = (date(2025, 1, day) for day in (1, 2, 3))
SCHEMAS = DECLARED_SCHEMAS | {
    "events": "event_id long, ts timestamp, user_id long, event_type string, value double"
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables given as (column names, rows). Omitted columns are null."""

    def run_query(query_name, **tables):
        for table, (columns, rows) in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{table}.parquet"
            )
        return catalogue()[query_name](spark, str(tmp_path))

    return run_query


def make_location(latitude, longitude, zip_code=None):
    return {"latitude": latitude, "longitude": longitude, "zip": zip_code}


def deliveries_from_amounts(*rows):
    """Build deliveries from (message_id, user_id, v1, publish_time, delivery_time) tuples."""
    columns = "delivery_id message_id payload publish_time delivery_time"
    return columns, [
        (
            delivery_id,
            message_id,
            json.dumps({"user_id": user_id, "v1": v1}),
            *timestamps,
        )
        for delivery_id, (message_id, user_id, v1, *timestamps) in enumerate(rows)
    ]


def deliveries_from_payloads(*payloads):
    """Build one delivery per payload at hourly intervals, each delivered at its publish time."""
    columns = "delivery_id message_id payload publish_time delivery_time"
    return columns, [
        (i, i, payload, at(hours=i), at(hours=i)) for i, payload in enumerate(payloads)
    ]


def make_walk_events(measure, *steps_by_producer):
    """Build random walk events. Producer n (1-based) uses the n-th list of steps, with message IDs from 100 * n."""
    return f"message_id producer_id publish_time {measure}", [
        (100 * producer_id + i, producer_id, at(), position)
        for producer_id, steps in enumerate(steps_by_producer, 1)
        for i, position in enumerate(accumulate(steps, initial=0.0))
    ]


EVENTS = (
    "message_id user_id actor publish_time v1",
    [
        (1, 59, "a", at(), 2.0),
        (1, 59, "a", at(), 2.0),
        (2, 59, "a", at(hours=1, microseconds=-1), math.inf),
        (3, 59, "a", at(hours=3), -5.0),
        (4, 7, "a", at(), None),
        (5, None, None, at(), 9.0),
    ],
)
TOTALS_LOG_DATA = (
    "user_id launch_id batch_id ts v1_total",
    [
        ("59", 1, 0, at(), 10.0),
        ("59", 1, 0, at(), 10.0),
        ("59", 2, 0, at(), 1.0),
        ("59", 2, 1, at(days=2), 8.0),
        ("59", 2, 2, at(hours=3), 4.0),
        ("007", 1, 0, at(days=1), 3.0),
    ],
)


def test_sum_per_user_includes_duplicates_and_treats_missing_values_as_zero(run):
    assert_same_rows(
        run("sum_per_user", raw_events=EVENTS), [(59, 4, -1.0), (7, 1, 0.0)]
    )


def test_running_totals_accumulate_across_panes_and_skip_empty_hours(run):
    expected = [
        (59, at(), 0, 4.0, 4.0),
        (59, at(hours=3), 1, -5.0, -1.0),
        (7, at(), 0, 0.0, 0.0),
    ]
    assert_same_rows(run("running_totals_by_pane", raw_events=EVENTS), expected)


def test_daily_top_users_and_rollup_deduplicate_messages(run):
    expected_top_users = [("a", FIRST, 1, 7, 1, 0.0), ("a", FIRST, 2, 59, 3, -3.0)]
    assert_same_rows(run("top_users_per_day", raw_events=EVENTS), expected_top_users)
    groups = [(FIRST, "a", None, 4, 2, -3.0), (FIRST, None, None, 1, 0, 9.0)]
    expected = [(level, *group) for level in (2, 3) for group in groups]
    expected += [(1, FIRST, None, None, 5, 2, 6.0), (0, None, None, None, 5, 2, 6.0)]
    assert_same_rows(run("totals_rollup"), expected)


def test_append_totals_increments_max_launch_id_and_preserves_duplicates(run):
    existing_rows = [
        (user, total, ts, launch, batch)
        for user, launch, batch, ts, total in TOTALS_LOG_DATA[1]
    ]
    new_rows = [
        (user, total, at(days=4, hours=12), 3, 0)
        for user, total in (("59", -1.0), ("7", 0.0))
    ]
    assert_same_rows(
        run("append_totals_table", raw_events=EVENTS, totals_log=TOTALS_LOG_DATA),
        existing_rows + new_rows,
    )


def test_as_of_join_includes_equal_timestamps_and_prefers_latest_launch(run):
    totals_log = (
        TOTALS_LOG_DATA[0],
        [*TOTALS_LOG_DATA[1], ("007", 3, 0, at(days=-1), 6.0)],
    )
    expected = [
        (1, 59, 1.0, at()),
        (2, 59, 1.0, at()),
        (3, 59, 4.0, at(hours=3)),
        (4, 7, None, None),
    ]
    assert_same_rows(
        run("total_as_of_event", raw_events=EVENTS, totals_log=totals_log),
        [*expected, (5, None, None, None)],
    )


def test_totals_log_is_ordered_by_batch_id_not_timestamp(run):
    current_totals = [
        ("59", 2, 4.0, at(hours=3), 2, 14.0),
        ("007", 1, 3.0, at(days=1), 1, 3.0),
    ]
    assert_same_rows(
        run("current_totals_from_log", totals_log=TOTALS_LOG_DATA), current_totals
    )
    deltas = zip(dict.fromkeys(TOTALS_LOG_DATA[1]), [10.0, 1.0, 7.0, -4.0, 3.0])
    assert_same_rows(run("totals_log_deltas"), [(*row, delta) for row, delta in deltas])
    snapshots = [
        ("59", FIRST, 14.0, 3),
        ("59", SECOND, 14.0, 0),
        ("59", THIRD, 14.0, 1),
    ]
    assert_same_rows(
        run("totals_daily_snapshots"),
        [*snapshots, ("007", SECOND, 3.0, 1), ("007", THIRD, 3.0, 0)],
    )


def test_tumbling_windows_are_half_open_and_epoch_aligned(run):
    producers = (
        "producer_id window_duration",
        [(1, None), (2, "7m"), (3, " 5m"), (4, "0s")],
    )
    ticks = (
        "tick_id producer_id tick_time",
        [(0, 1, at(microseconds=-1)), *((key, key, at()) for key in range(1, 6))],
    )
    # 2025-01-01 is 28,928,160 minutes after the epoch (7 * 4,132,594 + 2), so it falls 2 minutes into a 7m window.
    expected = [
        (0, 1, at(minutes=-5), at()),
        (1, 1, at(), at(minutes=5)),
        (2, 2, at(minutes=-2), at(minutes=5)),
    ]
    expected += [(key, key, None, None) for key in (3, 4, 5)]
    assert_same_rows(
        run("assign_tumbling_windows", producers=producers, ticks=ticks), expected
    )


def test_manifest_expands_placeholders_in_folders_and_templates_but_not_prefixes(run):
    columns = "producer_id output_directory num_shards filename_prefix shard_template"
    producers = (
        columns,
        [
            (1, "YYYY/SUMMARY", None, None, None),
            (2, "HH", 2, "NEWS-", "SSS/N"),
            (3, "x", 0, "", ""),
        ],
    )
    ticks = (
        "tick_id producer_id tick_time",
        [(key, key // 2, at(seconds=-1)) for key in range(3, 10)],
    )
    window_start = at(minutes=-5)
    expected = [
        (
            1,
            window_start,
            0,
            "2025/SU01ARY",
            "output20241231T235500Z-20250101T000000Z-pane-0-00-of-01",
            1,
        )
    ]
    expected += [
        (2, window_start, shard, "00", f"NEWS-00{shard}/2", 2) for shard in (0, 1)
    ]
    assert_same_rows(
        run("shard_file_manifest", producers=producers, ticks=ticks), expected
    )


def test_tick_sequence_and_rate_attainment(run):
    producers = (
        "producer_id qps run_seconds start_time",
        [(1, 3, 1, at()), (2, 5, None, at()), (3, -1, -1, at())],
    )
    expected_ticks = [
        (1, seq, at(microseconds=micros))
        for seq, micros in enumerate([0, 333_333, 666_666])
    ]
    assert_same_rows(run("tick_sequence", producers=producers), expected_ticks)
    ticks = (
        "tick_id producer_id tick_time",
        [(n, 1, at(seconds=s)) for n, s in enumerate([-0.1, 0, 0, 1])],
    )
    expected = [
        (1, 3, 4, 2, 2 / 3, 2),
        (2, None, 0, None, None, 0),
        (3, None, 0, None, None, 0),
    ]
    assert_same_rows(run("rate_attainment", ticks=ticks), expected)


def test_backlog_includes_empty_windows_and_ignores_redeliveries(run):
    deliveries = deliveries_from_amounts(
        (1, 1, 1, at(), at(minutes=15)),
        (1, 1, 1, at(), at(days=1)),
        (2, 1, 1, at(minutes=5), at()),
    )
    expected = [
        (at(), 1, 0, 1),
        (at(minutes=5), 1, 1, 1),
        (at(minutes=10), 0, 0, 1),
        (at(minutes=15), 0, 1, 0),
    ]
    assert_same_rows(run("topic_backlog", topic_messages=deliveries), expected)


def test_undetected_redelivery_resets_deduplication_ttl(run):
    arrivals = [(1, 0), (1, 100), (1, 101), (2, 111), (3, 111.000001), (4, 300)]
    deliveries = deliveries_from_amounts(
        *(
            (message_id, 1, 1, at(), at(seconds=second))
            for message_id, second in arrivals
        )
    )
    profile_df = run("redelivery_profile", topic_messages=deliveries).where(
        "memory_seconds <= 600"
    )
    assert_same_rows(profile_df, [(10, 2, 1, 2), (60, 2, 1, 3), (600, 2, 0, 4)])


def test_delivery_exactly_at_allowed_lateness_is_not_late(run):
    deliveries = deliveries_from_amounts(
        *(
            (key, 1, 1, at(seconds=second), at())
            for key, second in ((1, 0), (2, 5), (1, 0), (3, 0))
        )
    )
    profile_df = run("out_of_order_profile", topic_messages=deliveries).where(
        "allowed_seconds <= 5"
    )
    assert_same_rows(profile_df, [(0, 2, 0.5, 1), (5, 0, 0.0, 0)])


def test_delivery_is_late_at_window_end_and_dropped_after_one_day(run):
    delivery_times = [
        at(days=days, minutes=5, microseconds=micros)
        for days in (0, 1)
        for micros in (-1, 0)
    ]
    deliveries = deliveries_from_amounts(
        *((1, "a", 10**power, at(), ts) for power, ts in enumerate(delivery_times))
    )
    assert_same_rows(
        run("stream_window_totals_late", topic_messages=deliveries),
        [(at(), "a", 1, 2, 1, 111.0)],
    )


def test_decreasing_totals_reset_alerts_and_let_inactive_users_rank_first(run):
    next_day = at(days=1)
    changes = [
        (1, "a", 3, at()),
        (2, "b", 2, at()),
        (3, "a", -1, next_day),
        (1, "a", 1, next_day),
        (4, "a", -9, next_day),
    ]
    deliveries = deliveries_from_amounts(*((*change, change[-1]) for change in changes))
    expected_alerts = [(0, "a", at(), 3.0, 1), (3, "a", next_day, 3.0, 2)]
    assert_same_rows(
        run("stream_threshold_alerts", topic_messages=deliveries), expected_alerts
    )
    expected_top_users = [
        (FIRST, 1, "a", 3.0),
        (FIRST, 2, "b", 2.0),
        (SECOND, 1, "b", 2.0),
        (SECOND, 2, "a", -6.0),
    ]
    assert_same_rows(run("stream_top_users"), expected_top_users)
    assert_same_rows(run("stream_dedup_totals"), [("a", 3, -7.0), ("b", 1, 2.0)])


def test_key_skew_profile_with_one_hot_key(run):
    events = (
        "message_id user_id",
        [(1, 9), (1, 9), (2, 9), (3, 9), (4, 2), (5, 3), (6, None)],
    )
    assert_same_rows(
        run("key_skew_profile", raw_events=events), [(None, 5, 3, 9, 0.6, 1, 8 / 30)]
    )


def test_replay_schedule_respects_rate_limit_and_due_times(run):
    events = (
        "message_id publish_time",
        [(2, at()), (1, at()), (1, at()), (3, at(seconds=3.6)), (4, at(hours=1))],
    )
    expected = [
        (1, 0, 0, 0),
        (2, 1, 0, 1_000),
        (3, 2, 1_000, 2_000),
        (4, 3, 1_000_000, 1_000_000),
    ]
    assert_same_rows(run("throttled_replay_schedule", raw_events=events), expected)


def test_spec_conformance_counts_violations_independently(run):
    spec = [
        {"name": "actor", "dist": {"a": 1, "never": 0}},
        {"name": "location", "near": "0,0", "milesFrom": 70},
    ]
    # One degree along the equator is 69.09 miles.
    events = [
        ("a", make_location("0", "1")),
        ("never", make_location("0", "1.1")),
        ("a", make_location("91", "0")),
        (None, None),
    ]
    result_df = run(
        "spec_conformance",
        raw_events=(
            "message_id producer_id actor location",
            [(key, 1, *event) for key, event in enumerate(events)],
        ),
        producers=("producer_id spec_id", [(1, 5)]),
        record_specs=("spec_id spec_json", [(5, json.dumps(spec))]),
    )
    assert_same_rows(result_df, [(1, 5, 4, 2, 2, 1, 1)])


def test_nearest_postal_area_handles_antimeridian_and_ties(run):
    areas = [
        ("east", "0", "-179.99"),
        ("9", "0", "0.01"),
        ("10", "0", "-0.01"),
        ("unplaced", "", "0"),
    ]
    points = [
        make_location("0", "179.99", "x"),
        make_location("0", "0"),
        make_location("0", "0.1"),
        make_location("1e0", "0"),
    ]
    result_df = run(
        "nearest_postal_area",
        raw_events=("message_id location", enumerate(points)),
        postal_areas=("zip latitude longitude", areas),
    )
    assert_same_rows(
        result_df,
        [(0, "x", "east", 1.382), (1, None, "10", 0.691), (2, None, None, None)],
    )


def test_audit_and_reconciliation_report_missing_shards_and_unsent_lines(run):
    shard_name = "p-20241231T235500Z-20250101T000000Z-pane-0-{}-of-3.json".format
    lines = [
        (shard_name("01"), 1, text, at(seconds=1.9))
        for text in ("once", "once", "twice", "Once")
    ]
    columns = "file_path line_no line_text modified_time"
    audit_df = run(
        "audit_shard_completeness",
        file_lines=(columns, [*lines, (shard_name(3), 1, "", at())]),
    )
    assert_same_rows(audit_df, [("p-", at(minutes=-5), at(), 0, 3, 1, "0,2", 5, 1)])
    messages = [
        (1, "once", at()),
        (1, "once", at()),
        (2, "twice", at()),
        (3, "twice", at(hours=1)),
        (4, None, at()),
    ]
    reconciled_df = run(
        "reconcile_files_with_topic",
        topic_messages=("message_id payload publish_time", messages),
    )
    assert_same_rows(
        reconciled_df,
        [
            (shard_name("01"), 4, 1, 2, 1, at(hours=1)),
            (shard_name(3), 1, 1, 0, 0, None),
        ],
    )


def test_log_compaction_keeps_latest_batch_per_day(run):
    expected = [
        ("59", 1, FIRST, 0, 10.0, at(), 1),
        ("59", 2, FIRST, 2, 4.0, at(hours=3), 2),
        ("59", 2, THIRD, 1, 8.0, at(days=2), 1),
        ("007", 1, SECOND, 0, 3.0, at(days=1), 1),
    ]
    assert_same_rows(run("compact_totals_log", totals_log=TOTALS_LOG_DATA), expected)


def test_measure_profile_treats_infinity_as_missing_and_keeps_null_actor_group(run):
    expected = [
        ("a", "v1", 2, 2, -5.0, 2.0, -1.5, 7 / math.sqrt(2)),
        (None, "v1", 1, 0, 9.0, 9.0, 9.0, None),
    ]
    for actor, message_count in (("a", 4), (None, 1)):
        expected += [
            (actor, f"v{i}", 0, message_count, None, None, None, None)
            for i in range(2, 7)
        ]
    assert_same_rows(run("measure_profile", raw_events=EVENTS), expected)


def test_distribution_drift_groups_ties_and_ignores_unrelated_fields(run):
    deliveries = deliveries_from_payloads(
        '{"actor":"a","v1":"2","v2":"n/a"}',
        '{"actor":"a","v1":0,"v1":3}',
        '{"actor":"A","v1":1}',
        '{"actor":"a","V1":-9,"v5":1}',
    )
    assert_same_rows(
        run("distribution_drift", raw_events=EVENTS, topic_messages=deliveries),
        [("a", "v1", 3, 2, 0.5)],
    )


def test_walk_step_fit_orders_by_time_then_id_and_is_offset_invariant(run):
    later, offset = at(seconds=1), 1e12
    rows = [
        (3, 1, at(), offset),
        *[(1, 1, later, offset + 1)] * 2,
        (2, 1, later, math.nan),
        (4, 1, later, offset + 4),
    ]
    rows += [
        (5, 2, at(), 0.0),
        (6, 2, at(), 1.0),
        *((message_id, None, at(), 0.0) for message_id in (7, 8, 9)),
    ]
    fits_df = run(
        "fit_walk_steps", raw_events=("message_id producer_id publish_time v2", rows)
    )
    assert_same_rows(fits_df, [(1, "v2", 2, 2.0, math.sqrt(2))])


def test_jump_outliers_require_twenty_steps_nonzero_spread_and_score_above_ten(run):
    events = make_walk_events(
        "v4", [0, 2] * 9 + [-9, 12], [0, 1, 2] * 6 + [500], [0] * 19 + [500]
    )
    assert_same_rows(
        run("walk_jump_outliers", raw_events=events), [(120, 1, 12.0, 11.0)]
    )


def test_autocorrelation_is_perfect_for_alternating_steps_and_null_for_constant_steps(
    run,
):
    result_df = run(
        "walk_step_autocorrelation",
        raw_events=make_walk_events("v2", [1, -1] * 11, [2] * 21),
    )
    assert_same_rows(result_df, [(1, 1, 21, -1.0), (1, 2, 20, 1.0), (2, 1, 20, None)])


def test_field_profile_uses_last_value_of_each_top_level_key(run):
    deliveries = deliveries_from_payloads(
        '{"v1":"1","V1":true,"x":[{"ts":1}]}',
        '{"v1":null,"v1":"2","location":{"zip":1}}',
        '{"v1":1e3,"ts":null}',
        '[{"v1":1}]',
        '{"v1":1',
    )
    first_ts, second_ts, third_ts = (at(hours=hour) for hour in range(3))
    expected = [
        ("v1", "string", 2, first_ts, second_ts, True),
        ("V1", "boolean", 1, first_ts, first_ts, False),
        ("x", "array", 1, first_ts, first_ts, False),
        ("location", "object", 1, second_ts, second_ts, True),
        ("v1", "number", 1, third_ts, third_ts, True),
        ("ts", "null", 1, third_ts, third_ts, True),
    ]
    assert_same_rows(run("message_field_profile", topic_messages=deliveries), expected)


def test_typed_table_falls_back_to_broker_time_and_nulls_invalid_coordinate_pairs(run):
    rows = [
        *[(1, at(), "2025-01-02 23:59:59.999", make_location("90", "-180"))] * 2,
        (2, at(), "2025-01-03T00:00:00Z", make_location("91", "0")),
        (3, at(), "2025-02-30 00:00:00.000", make_location("1e1", "0")),
        (4, at(), "2025-01-02 08:15:02", None),
    ]
    typed_df = run(
        "raw_to_typed_table", raw_events=("message_id publish_time ts location", rows)
    )
    expected = [
        (1, SECOND, at(days=2, milliseconds=-1), "payload", 90.0, -180.0),
        (2, THIRD, at(days=2), "payload", None, None),
        (3, FIRST, at(), "broker", None, None),
        (4, FIRST, at(), "broker", None, None),
    ]
    assert_same_rows(
        typed_df.select(
            "message_id", "day", "event_time", "time_source", "latitude", "longitude"
        ),
        expected,
    )


def test_merge_upserts_full_rows_from_latest_valid_delivery(run):
    deliveries = deliveries_from_amounts(
        (1, "8", None, at(), at()),
        (1, "guest", 1.0, at(), at(hours=1)),
        (3, 59, "NaN", at(), at()),
        (6, None, 1.0, at(), at()),
        (6, None, "2", at(), at()),
    )
    merged_df = run(
        "merge_topic_into_raw", raw_events=EVENTS, topic_messages=deliveries
    )
    unchanged_rows = [
        (message_id, "kept", user, actor, v1)
        for message_id, user, actor, _, v1 in EVENTS[1][2:]
    ]
    expected = [
        (1, "updated", 8, None, None),
        *unchanged_rows,
        (6, "inserted", None, None, 2.0),
    ]
    assert_same_rows(
        merged_df.select("message_id", "action", "user_id", "actor", "v1"), expected
    )


def test_subscriptions_start_from_publish_time_or_delivery_time(run):
    deliveries = deliveries_from_amounts(
        (1, "u", 1.0, at(microseconds=-1), at()),
        (2, "u", 2.0, at(), at(days=1, microseconds=-1)),
        (3, "u", 4.0, at(days=-2), at(days=1)),
    )
    expected = [
        ("totals_earliest", "u", 7.0),
        ("totals_since", "u", 2.0),
        ("totals_latest", "u", 4.0),
    ]
    assert_same_rows(run("fan_out_subscriptions", topic_messages=deliveries), expected)


def test_updates_are_emitted_on_delivery_date_even_if_total_is_unchanged(run):
    deliveries = deliveries_from_amounts(
        *[(1, "u", 2.0, at(), at())] * 2,
        (2, "v", 1.0, at(), at(days=1)),
        (3, "u", None, at(days=-9), at(days=2)),
    )
    expected = [("u", FIRST, 2, 4.0), ("v", SECOND, 1, 1.0), ("u", THIRD, 1, 4.0)]
    assert_same_rows(run("stream_total_updates", topic_messages=deliveries), expected)


def test_table_to_topic_totals_count_nulls_and_exclude_infinite_values(run):
    rows = [
        (1, 2**53 + 1, 0.25),
        (1, 2**53 + 1, 0.25),
        (2, 7, None),
        (3, 7, math.inf),
        (4, None, 1.0),
    ]
    totals_df = run("table_to_topic_totals", events=("event_id user_id value", rows))
    assert_same_rows(totals_df, [("9007199254740993", 2, 0.5), ("7", 1, 0.0)])


def test_time_range_includes_overlapping_windows_and_excludes_adjacent_windows(run):
    paths = {
        "before": "2024/12/31/23/events-20241231T232000Z-20241231T232500Z-pane-0-00-of-01.json",
        "across": "2024/12/31/23/trial-20241231T232000Z-20241231T233000Z-pane-1-00-of-01.json",
        "last": "2025/01/01/00/events-20241231T235000Z-20250101T000000Z-pane-0-00-of-01.json",
        "after": "2025/01/01/00/events-20250101T000000Z-20250101T001000Z-pane-0-00-of-01.json",
        "unpublished": "2025/01/01/00/events-20241231T235000Z-20250101T000000Z-pane-1-00-of-01.JSON",
    }
    lines = (
        "file_path line_no line_text",
        [(f"archive/{path}", 1, text) for text, path in paths.items()],
    )
    result_df = run("read_archive_time_range", file_lines=lines).drop("file_path")
    assert_same_rows(
        result_df,
        [(at(minutes=-40), at(minutes=-30), "across"), (at(minutes=-10), at(), "last")],
    )


def test_timestamps_are_truncated_and_sine_phase_is_preserved_for_large_ids(run):
    tick_id = 149 * 360 * 10**14 + 149 * 90
    result_df = run(
        "synth_time_and_sine",
        ticks=("tick_id producer_id tick_time", [(tick_id, 1, at(microseconds=-1))]),
    )
    assert_same_rows(result_df, [(tick_id, "2024-12-31 23:59:59.999", 1.0, 0.0)])
