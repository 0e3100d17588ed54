"""Jobs that backfill, repair and compact the raw table and the totals log."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from eventworks.functions import times
from eventworks.operators import log_views, messages
from eventworks.operators.events import typed_events
from eventworks.operators.shaping import cached
from eventworks.schemas import DELIVERY_ORDER, TOTALS_LOG_SCHEMA
from eventworks.sinks.tables import (
    AppendTable,
    DailyTable,
    UpsertTable,
    SnapshotTable,
    require_same_rows,
)
from eventworks.sources.ticks import planned_ticks
from eventworks.storage import PathLike
from eventworks.synth.generator import RecordGenerator

COMPACTABLE_LOG_SCHEMA = f"{TOTALS_LOG_SCHEMA}, updates bigint"


def backfill(
    producers: DataFrame,
    generator: RecordGenerator,
    path: PathLike,
    days: Collection[date] = (),
) -> DailyTable:
    """Generate each producer's planned run into a table partitioned by day. If ``days`` is given, regenerate only those.

    The generator must be built for `eventworks.synth.generator.PLANNED_TICKS`.
    """
    ticks = planned_ticks(producers, resolution_micros=times.MILLISECOND)
    ticks = ticks.select(
        "producer_id", "seq", "tick_time", times.utc_day("tick_time").alias("day")
    )
    if days:
        # Earlier days only contribute their final random walk state, which is a sum and needs no generated records.
        progress = generator.progress(ticks.filter(col("day") < min(days)))
        records = generator.records(
            ticks.filter(col("day").between(min(days), max(days))), progress
        )
        records = records.filter(col("day").isin(*days))
    else:
        records = generator.records(ticks)
    return _write_daily_partitions(
        records.select("producer_id", "seq", "day", "record.*"), path
    )


def write_typed_table(events: DataFrame, path: PathLike) -> DailyTable:
    """Write `typed_events` partitioned by event day. Rebalancing keeps file sizes reasonable at any daily volume."""
    return _write_daily_partitions(typed_events(events).hint("rebalance", "day"), path)


def _write_daily_partitions(df: DataFrame, path: PathLike) -> DailyTable:
    table = DailyTable(df.sparkSession, path, df.schema)
    table.replace_days(df)
    return table


def merge_deliveries(
    table: UpsertTable, deliveries: DataFrame, quarantine: AppendTable, commit_id: str
) -> None:
    """Upsert each message's latest delivery that conforms to the raw schema. Only the merged rows are written."""
    with cached(
        messages.drop_valid_payloads(messages.read_raw_rows(deliveries))
    ) as parsed_rows:
        quarantine.append(
            messages.filter_rejected(parsed_rows).select(*quarantine.schema.names),
            commit_id,
        )
        latest_delivery = max_by(
            struct(*table.schema.names), struct(*DELIVERY_ORDER)
        ).alias("last")
        table.upsert(
            messages.filter_valid(parsed_rows)
            .groupBy("message_id")
            .agg(latest_delivery)
            .select("last.*"),
            commit_id,
        )


def compact_log(log_table: SnapshotTable) -> None:
    """Compact a stored log to one row per user, launch and day. Abort if any user's latest total would change."""
    original_log = log_table.read()

    def validate_latest_totals(compacted_log: DataFrame) -> None:
        require_same_rows(
            log_views.get_latest_rows(compacted_log),
            log_views.get_latest_rows(original_log),
            "compaction changed a last total",
        )

    log_table.replace(
        log_views.last_row_per_day(original_log).drop("day"),
        check=validate_latest_totals,
    )
