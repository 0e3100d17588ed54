"""Traffic diagnostics and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, zeroifnull

from eventworks.operators import (
    file_layout,
    nearest,
    profiles,
    sketches,
    traffic,
    walk_steps,
)
from eventworks.sinks.tables import UpsertTable
from eventworks.sources.tables import read_table, read_tables
from eventworks.storage import create_scratch_folder
from eventworks.synth.fleet import Fleet


def rate_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each producer's actual rate with its target rate."""
    return traffic.rate_attainment(*read_tables(spark, data_dir, "producers", "ticks"))


def launch_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each producer can launch, with any spec or option errors and its recorded tick count."""
    producers, specs, areas, ticks = read_tables(
        spark, data_dir, "producers", "record_specs", "postal_areas", "ticks"
    )
    validated = Fleet(producers, specs, areas).spec_problems(producers)
    validated = validated.withColumn("option_problem", file_layout.launch_error())
    return validated.join(
        ticks.groupBy("producer_id").count(), "producer_id", "left"
    ).select(
        "producer_id",
        "spec_id",
        coalesce("spec_problem", "option_problem").isNull().alias("ready"),
        "spec_problem",
        "option_problem",
        zeroifnull("count").alias("ticks"),
    )


def topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic's backlog in five-minute windows to show consumer lag."""
    return traffic.compute_backlog(read_table(spark, data_dir, "topic_messages"))


def out_of_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data a watermark would drop at each allowed lateness."""
    return traffic.simulate_watermark_drops(
        read_table(spark, data_dir, "topic_messages")
    )


def redelivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missed redeliveries and peak state size for each deduplication TTL."""
    return traffic.simulate_dedup_misses(read_table(spark, data_dir, "topic_messages"))


def throttled_replay_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute send times that replay one hour of raw events per second, capped at 1,000 messages per second."""
    return traffic.build_replay_schedule(read_table(spark, data_dir, "raw_events"))


def delivery_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly median and tail delivery latency."""
    return sketches.latency_quantiles(read_table(spark, data_dir, "topic_messages"))


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of each actor's events across its users."""
    return profiles.compute_key_skew(read_table(spark, data_dir, "raw_events"))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range, mean and standard deviation of all six measures for each actor."""
    return profiles.summarize_measures(read_table(spark, data_dir, "raw_events"))


def spec_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each producer's raw events that do not conform to its spec."""
    return profiles.check_spec_conformance(
        *read_tables(spark, data_dir, "raw_events", "producers", "record_specs")
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's distribution drift between the measures on the topic and those in the raw table."""
    return profiles.compute_measure_drift(
        *read_tables(spark, data_dir, "raw_events", "topic_messages")
    )


def walk_step_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each producer's steps for autocorrelation, which can indicate mixed or restarted samplers."""
    return walk_steps.compute_autocorrelation(read_table(spark, data_dir, "raw_events"))


def walk_jump_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier steps in each producer's heavy-tailed walk."""
    return walk_steps.find_outlier_steps(read_table(spark, data_dir, "raw_events"))


def nearest_postal_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each event's nearest postal area within five miles, to fill in or verify its postal code."""
    return nearest.verify_postal_codes(
        *read_tables(spark, data_dir, "raw_events", "postal_areas")
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of every measure for each actor, since means are unreliable for heavy-tailed data."""
    return sketches.measure_quantiles(read_table(spark, data_dir, "raw_events"))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (users with at least 0.5% of all rows) without computing a count for every user."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "raw_events"))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each actor's daily, weekly and all-time distinct users from stored daily sketches."""
    sketch_table = UpsertTable(
        spark,
        create_scratch_folder(spark, "sketches"),
        sketches.DAILY_USER_SKETCHES_SCHEMA,
        ["actor", "day"],
    )
    sketch_table.replace(
        sketches.daily_user_sketches(read_table(spark, data_dir, "raw_events"))
    )
    return sketches.estimate_active_users(sketch_table.read())
