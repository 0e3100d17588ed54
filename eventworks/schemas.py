"""Field names and table schemas shared across jobs."""

MEASURES = ("v1", "v2", "v3", "v4", "v5", "v6")

# Fields of an event message and its location struct, in the order producers write them.
EVENT_FIELDS = ("user_id", "actor", "ts", *MEASURES, "location")
LOCATION_FIELDS = ("latitude", "longitude", "zip")

# The raw table orders event and location fields differently, so fields are always resolved by name.
RAW_FIELDS = ("ts", "user_id", "actor", "location", *MEASURES)
RAW_LOCATION_FIELDS = ("longitude", "latitude", "zip")
RAW_EVENT_PAYLOAD_SCHEMA = (
    "ts string, user_id bigint, actor string, location struct<longitude: string, latitude: string, zip: string>, "
    "v1 double, v2 double, v3 double, v4 double, v5 double, v6 double"
)

TICKS_SCHEMA = "tick_id bigint, producer_id bigint, tick_time timestamp"
DELIVERIES_SCHEMA = (
    "delivery_id bigint, message_id bigint, producer_id bigint, publish_time timestamp, delivery_time timestamp, "
    "payload string"
)
RAW_EVENTS_SCHEMA = f"message_id bigint, producer_id bigint, publish_time timestamp, {RAW_EVENT_PAYLOAD_SCHEMA}"
LANDED_EVENTS_SCHEMA = f"delivery_id bigint, {RAW_EVENTS_SCHEMA}"
TOTALS_LOG_SCHEMA = (
    "user_id string, v1_total double, ts timestamp, launch_id bigint, batch_id bigint"
)
QUARANTINE_SCHEMA = (
    "delivery_id bigint, message_id bigint, reason string, payload string"
)

# Sort keys that define the canonical order of each record type.
TICK_ORDER = ("tick_time", "tick_id")
DELIVERY_ORDER = ("delivery_time", "delivery_id")
MESSAGE_ORDER = ("publish_time", "message_id")
