"""Basic views of the raw event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from eventworks.functions import geo, times
from eventworks.functions.columns import ColumnOrName
from eventworks.schemas import MEASURES


def deduplicate_messages(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``message_id`` and the given columns, deduplicated to one row per message.

    Duplicates of a message are identical. Partial aggregation removes them before the shuffle, so they cause no skew.
    """
    return events.select("message_id", *columns).distinct()


def typed_events(events: DataFrame) -> DataFrame:
    """Return one row per message with a parsed timestamp and numeric coordinates.

    ``event_time`` is the payload's ``ts`` if it parses, otherwise the broker's time; ``time_source`` records which.
    """
    messages = deduplicate_messages(
        events,
        "publish_time",
        "user_id",
        "actor",
        "location.zip",
        times.parse_utc_timestamp("ts").alias("payload_time"),
        geo.parse_point("location.latitude", "location.longitude").alias("point"),
        *MEASURES,
    )
    event_time = coalesce("payload_time", "publish_time")
    return messages.select(
        "message_id",
        times.utc_day(event_time).alias("day"),
        event_time.alias("event_time"),
        when(col("payload_time").isNull(), "broker")
        .otherwise("payload")
        .alias("time_source"),
        "user_id",
        "actor",
        "zip",
        "point.*",
        *MEASURES,
    )
