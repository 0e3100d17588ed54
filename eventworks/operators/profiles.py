"""Exact data profiles for checking landed events against their specs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    from_json,
    get,
    greatest,
    inline,
    lit,
    map_filter,
    map_keys,
    max_by,
    size,
    split_part,
    stddev_samp,
    struct,
    transform,
    trim,
    when,
)

from eventworks.functions import geo, json_text
from eventworks.functions.columns import finite, floor_div
from eventworks.operators.events import deduplicate_messages
from eventworks.operators.joins import lookup_join
from eventworks.operators.ordered import OrderedBlocks, running_sum
from eventworks.operators.shaping import evaluate_once
from eventworks.schemas import MEASURES
from eventworks.storage import materialize


def compute_activity_histogram(
    events: DataFrame, is_deduplicated: bool = False
) -> DataFrame:
    """Count the ``users`` with each number of ``messages`` per actor, and the users and events ranked above them.

    An actor with n events has fewer than sqrt(2n) distinct message counts, so ranking these avoids sorting users.
    """
    events = events.filter(col("user_id").isNotNull())
    messages = (
        events if is_deduplicated else deduplicate_messages(events, "actor", "user_id")
    )
    histogram = (
        messages.groupBy("actor", "user_id")
        .agg(count("*").alias("messages"))
        .groupBy("actor", "messages")
        .agg(
            count("*").alias("users"),
            F.sum("messages").alias("events"),
            F.min("user_id").alias("first_user"),
        )
    )
    rank_window = Window.partitionBy("actor").orderBy(desc("messages"))
    counts_above = {
        f"{name}_above": F.sum(name).over(rank_window) - col(name)
        for name in ("users", "events")
    }
    return histogram.withColumns(counts_above)


def compute_key_skew(events: DataFrame) -> DataFrame:
    """Measure the skew of each actor's messages across its users."""
    actor_totals = {
        f"all_{name}": F.sum(name).over(Window.partitionBy("actor"))
        for name in ("users", "events")
    }
    histogram = compute_activity_histogram(events).withColumns(actor_totals)
    messages = col("messages")
    users = col("users")
    users_above = col("users_above")
    all_users = col("all_users")
    all_events = col("all_events")
    # Events still needed to reach 50%, doubled so that the value stays an integer when the total is odd.
    doubled_shortfall = all_events - 2 * col("events_above")
    users_needed = floor_div(doubled_shortfall + 2 * messages - 1, 2 * messages)
    users_below = all_users - users_above - users
    # Gini numerator: each user's count is added once per lower-ranked user and subtracted once per higher-ranked user.
    pairwise_diff_sum = F.sum(
        col("events").cast("double") * (users_below - users_above)
    )
    summary = histogram.groupBy("actor", "all_events", "all_users").agg(
        max_by("first_user", "messages").alias("top_user"),
        (F.max("messages") / all_events).alias("top_share"),
        F.min(when(users_needed.between(1, users), users_above + users_needed)).alias(
            "users_for_half"
        ),
        (pairwise_diff_sum / all_users / all_events).alias("gini"),
    )
    return summary.withColumnsRenamed({"all_events": "events", "all_users": "users"})


def summarize_measures(events: DataFrame) -> DataFrame:
    """Return the count, range, mean and sample standard deviation of each measure's finite values, per actor."""
    messages = deduplicate_messages(
        events, "actor", *(finite(name).alias(name) for name in MEASURES)
    )
    summaries = (
        struct(
            lit(name).alias("measure"),
            count(name).alias("present"),
            count_if(col(name).isNull()).alias("missing"),
            F.min(name).alias("minimum"),
            F.max(name).alias("maximum"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("deviation"),
        )
        for name in MEASURES
    )
    return (
        messages.groupBy("actor")
        .agg(array(*summaries).alias("summaries"))
        .select("actor", inline("summaries"))
    )


def compute_measure_drift(
    events: DataFrame, deliveries: DataFrame, measures: Sequence[str] = ("v1", "v5")
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` between landed and topic values, per actor and measure."""
    keys, sides = ["actor", "measure"], ("old", "new")
    payloads = evaluate_once(
        deliveries,
        members=json_text.parse_string_fields(col("payload"), ["actor", *measures]),
    )
    fields = col("members")
    incoming = payloads.select(
        when(
            json_text.is_string(fields["actor"], col("payload"), "actor"),
            fields["actor"],
        ).alias("actor"),
        lit("new").alias("side"),
        *(json_text.to_number(fields[name]).alias(name) for name in measures),
    )
    baseline = events.select(
        "actor",
        lit("old").alias("side"),
        *(finite(name).alias(name) for name in measures),
    )
    values = (
        baseline.unionByName(incoming)
        .unpivot(["actor", "side"], list(measures), "measure", "value")
        .dropna()
    )
    counts = values.groupBy(*keys, "value").agg(
        *(count_if(col("side") == side).alias(side) for side in sides)
    )
    counts = materialize(counts, "drift")

    sample_sizes = counts.groupBy(*keys).agg(
        *(F.sum(side).alias(f"{side}_count") for side in sides)
    )
    sample_sizes = materialize(
        sample_sizes.filter("old_count > 0 AND new_count > 0"), "drift-sizes"
    )
    blocks = OrderedBlocks(counts, keys, ["value"])
    cumulative_counts = blocks.scan(
        counts, old_seen=running_sum("old"), new_seen=running_sum("new")
    )
    cdf_difference = F.abs(
        col("old_seen") / col("old_count") - col("new_seen") / col("new_count")
    )
    with_sample_sizes = lookup_join(
        cumulative_counts, sample_sizes, keys, ["value"], like=counts
    )
    return with_sample_sizes.groupBy(*keys, "old_count", "new_count").agg(
        F.max(cdf_difference).alias("distance")
    )


def check_spec_conformance(
    events: DataFrame, producers: DataFrame, record_specs: DataFrame
) -> DataFrame:
    """Count the messages per producer whose actor or location violates the producer's spec."""
    point = geo.parse_point("location.latitude", "location.longitude").alias("point")
    messages = deduplicate_messages(events, "producer_id", "actor", point)
    producer_specs = producers.select("producer_id", "spec_id")
    with_spec_id = lookup_join(
        messages, producer_specs, ["producer_id"], ["message_id"], like=events
    )
    with_constraints = lookup_join(
        with_spec_id,
        _extract_spec_constraints(record_specs),
        ["spec_id"],
        ["message_id"],
    )
    violations = {
        "wrong_actor": ~coalesce(array_contains("actors", col("actor")), lit(False)),
        "unplaced": col("point").isNull(),
        "too_far": coalesce(
            geo.haversine_miles("point", "centre") > col("miles"), lit(False)
        ),
    }
    flagged = with_constraints.withColumns(violations)
    return flagged.groupBy("producer_id", "spec_id").agg(
        count("*").alias("events"),
        *(count_if(name).alias(name) for name in violations),
        count_if(~greatest(*violations)).alias("conforming"),
    )


def _extract_spec_constraints(record_specs: DataFrame) -> DataFrame:
    """Extract allowed ``actors``, ``centre`` and ``miles`` from specs that define them once, even if otherwise invalid."""
    wrapped_json = concat(lit('{"entries":'), "spec_json", lit("}"))
    entries = transform(
        from_json(
            json_text.parse_string_fields(wrapped_json, ["entries"])["entries"],
            "array<string>",
        ),
        lambda entry: from_json(
            entry, "name string, dist string, near string, milesFrom string"
        ),
    )

    def get_unique_entry(name: str) -> Column:
        matches = F.filter(entries, lambda entry: entry["name"] == name)
        return when(size(matches) == 1, get(matches, 0))

    parsed_specs = evaluate_once(
        record_specs,
        actor=get_unique_entry("actor"),
        place=get_unique_entry("location"),
    )
    weights = from_json("actor.dist", "map<string, string>")
    centre_coords = (
        trim(split_part("place.near", lit(","), lit(part))) for part in (1, 2)
    )
    return parsed_specs.dropna(
        subset=["actor.dist", "place.near", "place.milesFrom"]
    ).select(
        "spec_id",
        map_keys(
            map_filter(weights, lambda _, weight: json_text.to_number(weight) > 0)
        ).alias("actors"),
        geo.parse_point(*centre_coords).alias("centre"),
        json_text.to_number(col("place.milesFrom")).alias("miles"),
    )
