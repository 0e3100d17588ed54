"""Encoding, decoding and inspecting JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_json

from eventworks.operators import messages
from eventworks.operators.shaping import repartition_small_input
from eventworks.operators.totals import user_totals
from eventworks.schemas import MEASURES, QUARANTINE_SCHEMA
from eventworks.sinks.tables import AppendTable
from eventworks.sources.tables import read_table
from eventworks.sources.topics import FolderTopic
from eventworks.storage import materialize, create_scratch_folder


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each row of the raw table as a JSON message, ready to publish."""
    events = repartition_small_input(read_table(spark, data_dir, "raw_events"))
    return events.select("message_id", messages.event_payload().alias("payload"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid delivery into a typed event, defaulting missing measures to 0."""
    events = messages.filter_valid(
        messages.read_events(_read_deliveries(spark, data_dir))
    )
    location_cols = ("location.zip", "location.latitude", "location.longitude")
    return events.select(
        "delivery_id", "ts", "user_id", "actor", *MEASURES, *location_cols
    )


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine deliveries that are invalid for totals, with the rejection reason. If ``strict``, fail instead."""
    deliveries = _read_deliveries(spark, data_dir)
    if strict:
        messages.require_valid(messages.read_events(deliveries, [])).count()
    return _write_quarantine(messages.unusable_events(deliveries))


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types on the topic, and when each was first seen, to detect schema drift."""
    return messages.profile_payload_fields(_read_deliveries(spark, data_dir))


def table_to_topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rows of the ``events`` table as messages, then compute per-user totals from the topic."""
    events = repartition_small_input(read_table(spark, data_dir, "events"))
    # Publish non-finite values unchanged so that the consumer quarantines the row instead of counting it as 0.
    message = expr(
        "struct(user_id, event_type AS actor, string(ts) AS ts, value AS v1)"
    )
    topic = FolderTopic(spark, create_scratch_folder(spark, "topic"))
    topic.publish(events.select(to_json(message).alias("payload")), "events")
    decoded = messages.drop_valid_payloads(
        messages.read_events(topic.read(), ["user_id", "v1"])
    )
    decoded = materialize(
        decoded.select(
            "delivery_id", "message_id", "reason", "payload", "user_id", "v1"
        ),
        "decoded",
    )
    _write_quarantine(messages.filter_rejected(decoded))
    return user_totals(messages.filter_valid(decoded)).withColumnRenamed(
        "events", "messages"
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "topic_messages"))


def _write_quarantine(rejected: DataFrame) -> DataFrame:
    spark = rejected.sparkSession
    quarantine = AppendTable(
        spark, create_scratch_folder(spark, "quarantine"), QUARANTINE_SCHEMA
    )
    return quarantine.append(rejected.select(*quarantine.schema.names), "topic")
