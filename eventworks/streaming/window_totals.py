"""Jobs that incrementally maintain tables of windowed totals. A window is written as soon as its first row arrives.

Totals are held in Spark's state store. Each batch upserts the windows it changes without reading stored windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    theta_sketch_estimate,
    when,
    window,
)

from eventworks.functions import times
from eventworks.operators import messages
from eventworks.operators.joins import lookup_join
from eventworks.operators.shaping import with_reusable_exchange
from eventworks.operators.sketches import user_sketch
from eventworks.operators.totals import count_and_total
from eventworks.sinks.tables import AppendTable, UpsertTable
from eventworks.storage import PathLike
from eventworks.streaming.jobs import MicroBatch, Branch, Job

AREA_TOTALS_SCHEMA = "hour_start timestamp, zip string, latitude string, longitude string, events bigint, v1_total double"
AREA_KEY = ("hour_start", "zip", "latitude", "longitude")
LATE_WINDOW_TOTALS_SCHEMA = "window_start timestamp, user_id string, on_time bigint, late bigint, dropped bigint, v1_total double"
DROPPED_DELIVERIES_SCHEMA = "delivery_id bigint, message_id bigint, publish_time timestamp, delivery_time timestamp, user_id string, v1 double"


def sliding_totals(
    events: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "10 minutes",
) -> DataFrame:
    """Return each actor's event count and ``v1`` total over sliding windows of ``publish_time``."""
    totals = events.groupBy(
        window("publish_time", window_duration, slide_duration), "actor"
    ).agg(*count_and_total())
    return totals.select(
        col("window.start").alias("window_start"), "actor", "events", "v1_total"
    )


def hourly_users(deliveries: DataFrame) -> DataFrame:
    """Count valid deliveries and approximate distinct users per hour. State is one bounded-size sketch per hour."""
    return (
        messages.user_amounts(deliveries)
        .groupBy(times.window_start("publish_time", times.HOUR).alias("hour_start"))
        .agg(
            count("*").alias("deliveries"),
            theta_sketch_estimate(user_sketch()).alias("users"),
        )
    )


def build_materialized_view(
    agg_df: DataFrame, key_columns: Sequence[str], path: PathLike, checkpoint: PathLike
) -> tuple[Job, UpsertTable]:
    """Return a job that upserts a streaming aggregation's changed groups in each batch, and its target table."""
    job = Job(agg_df.sparkSession, checkpoint)
    table = UpsertTable(job.spark, path, agg_df.schema, key_columns)
    return job.mirror(agg_df, table), table


def area_totals_keeper(
    events: DataFrame,
    postal_areas: DataFrame,
    totals: UpsertTable,
    checkpoint: PathLike,
) -> Job:
    """Build a job that maintains hourly event counts and totals per postal area, enriched with coordinates.

    Unmatched events are grouped under a null zip. Events are joined only to the list of zips; coordinates are joined
    after aggregation, to the totals that each batch changed.
    """
    known_zips = postal_areas.selectExpr("zip", "zip AS given_zip")
    hour_start = times.window_start("publish_time", times.HOUR).alias("hour_start")

    def upsert_totals(batch: MicroBatch) -> None:
        totals.upsert(
            batch.rows.join(postal_areas, "zip", "left").select(*totals.schema.names),
            batch.commit,
        )

    input_df = events.select(
        hour_start, col("location.zip").alias("given_zip"), "message_id", "v1"
    )
    joined_df = lookup_join(input_df, known_zips, ["given_zip"], ["message_id"], "left")
    agg_df = joined_df.groupBy("hour_start", "zip").agg(*count_and_total())
    return Job(events.sparkSession, checkpoint).output(
        agg_df, upsert_totals, "update", last_table=totals
    )


def late_window_keeper(
    deliveries: DataFrame,
    windows: UpsertTable,
    dropped: AppendTable,
    checkpoint: PathLike,
    window_micros: int = 5 * times.MINUTE,
    lateness_micros: int = times.DAY,
) -> Job:
    """Build a job that maintains totals per window and user, updating them for late deliveries.

    Deliveries past the allowed lateness are appended to ``dropped``. A watermark would advance per batch and drop
    rows silently. Instead, each delivery is classified by its own ``delivery_time``, so results are independent of
    batch boundaries and every delivery is accounted for.
    """
    window_start = times.window_start("publish_time", window_micros)
    delay = times.micros_between(window_start, "delivery_time") - window_micros
    status = (
        when(delay < 0, "on_time")
        .when(delay < lateness_micros, "late")
        .otherwise("dropped")
    )
    windowed_df = messages.user_amounts(deliveries).select(
        *dropped.schema.names, window_start.alias("window_start")
    )
    windowed_df = with_reusable_exchange(windowed_df)
    is_dropped = status == "dropped"
    totals = windowed_df.groupBy("window_start", "user_id").agg(
        *(
            count_if(status == name).alias(name)
            for name in ("on_time", "late", "dropped")
        ),
        F.sum(when(is_dropped, 0.0).otherwise(col("v1"))).alias("v1_total"),
    )
    branches = [
        Branch.appending(windowed_df.filter(is_dropped), dropped),
        Branch(totals, lambda batch: windows.upsert(batch.rows, batch.commit)),
    ]
    return Job(deliveries.sparkSession, checkpoint).outputs(
        branches, "update", last_table=windows
    )
