"""Load test metrics for producers and their topic: throughput, backlog and late data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from eventworks.functions import times
from eventworks.functions.columns import floor_div
from eventworks.operators.joins import lookup_join
from eventworks.operators.ordered import (
    OrderedBlocks,
    previous_non_null,
    row_index,
    running_max,
    running_sum,
    preceding_sum,
)
from eventworks.operators.shaping import replicate_rows
from eventworks.schemas import DELIVERY_ORDER, MESSAGE_ORDER
from eventworks.sources.ticks import planned_count
from eventworks.storage import materialize

ALLOWED_LATENESS_SECONDS = (0, 5, 60, 300, 3_600, 86_400)
DEDUP_TTL_SECONDS = (10, 60, 600, 3_600, 86_400, 604_800)


def rate_attainment(producers: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each producer's peak QPS and its counts of ticks planned, fired, and fired within its run."""
    runs = producers.select("producer_id", "start_time", "run_seconds")
    elapsed_seconds = floor_div(
        times.micros_between("start_time", "tick_time"), times.SECOND
    )
    within_run = (elapsed_seconds >= 0) & (elapsed_seconds < col("run_seconds"))
    tick_counts = (
        lookup_join(ticks, runs, ["producer_id"], ["tick_id"])
        .groupBy("producer_id", unix_seconds("tick_time"))
        .agg(count("*").alias("fired"), count_if(within_run).alias("in_time"))
        .groupBy("producer_id")
        .agg(
            F.sum("fired").alias("fired"),
            F.sum("in_time").alias("in_time"),
            F.max("fired").alias("peak_qps"),
        )
    )
    in_time = when(col("planned").isNotNull(), zeroifnull("in_time"))
    return (
        producers.select("producer_id", planned_count().alias("planned"))
        .join(tick_counts, "producer_id", "left")
        .select(
            "producer_id",
            "planned",
            zeroifnull("fired").alias("fired"),
            in_time.alias("in_time"),
            (in_time / col("planned")).alias("attainment"),
            zeroifnull("peak_qps").alias("peak_qps"),
        )
    )


def compute_backlog(
    deliveries: DataFrame, window_micros: int = 5 * times.MINUTE
) -> DataFrame:
    """Count published, consumed and pending messages per window of the topic's history, including empty windows."""
    messages = deliveries.groupBy("message_id").agg(
        F.min("publish_time").alias("published_at"),
        F.min("delivery_time").alias("delivered_at"),
    )
    increments = [
        struct(
            times.window_index(time, window_micros).alias("window"),
            lit(published).alias("published"),
            lit(1 - published).alias("consumed"),
        )
        for time, published in (
            ("published_at", 1),
            (greatest("published_at", "delivered_at"), 0),
        )
    ]
    counts = (F.sum(name).alias(name) for name in ("published", "consumed"))
    active_windows = materialize(
        messages.select(inline(array(*increments))).groupBy("window").agg(*counts),
        "backlog",
    )
    backlog_delta = col("published") - col("consumed")
    active_windows = OrderedBlocks(active_windows, [], ["window"]).scan(
        active_windows,
        waiting=preceding_sum(backlog_delta),
        last_busy=previous_non_null("window"),
    )
    # Fill gaps by replicating each active window's row for the empty windows that precede it.
    windows = replicate_rows(
        active_windows, coalesce(col("window") - col("last_busy"), lit(1)), "back"
    ).withColumns(
        {
            name: when(col("back") == 0, col(name)).otherwise(0)
            for name in ("published", "consumed")
        }
    )
    return windows.select(
        timestamp_micros((col("window") - col("back")) * window_micros).alias(
            "window_start"
        ),
        "published",
        "consumed",
        (col("waiting") + backlog_delta).alias("backlog"),
    )


def simulate_watermark_drops(
    deliveries: DataFrame, lateness_seconds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the deliveries and entire messages a ``publish_time`` watermark would drop at each allowed lateness."""
    rows = deliveries.select(*DELIVERY_ORDER, "message_id", "publish_time")
    with_max_time = OrderedBlocks(rows, [], DELIVERY_ORDER).scan(
        rows, newest=running_max("publish_time")
    )
    lag = times.micros_between("publish_time", "newest")
    messages = with_max_time.groupBy("message_id").agg(
        count("*").alias("deliveries"),
        *(
            count_if(lag > seconds * times.SECOND).alias(f"late_{seconds}")
            for seconds in lateness_seconds
        ),
    )
    drop_stats = (
        struct(
            lit(seconds).alias("allowed_seconds"),
            zeroifnull(F.sum(f"late_{seconds}")).alias("late_deliveries"),
            (F.sum(f"late_{seconds}") / F.sum("deliveries")).alias("late_share"),
            count_if(col(f"late_{seconds}") == col("deliveries")).alias(
                "lost_messages"
            ),
        )
        for seconds in lateness_seconds
    )
    return messages.agg(array(*drop_stats).alias("losses")).select(inline("losses"))


def simulate_dedup_misses(
    deliveries: DataFrame, ttl_seconds: Sequence[int] = DEDUP_TTL_SECONDS
) -> DataFrame:
    """Return the ``redeliveries``, ``missed`` duplicates and peak state size (``peak_ids``) per deduplication TTL.

    Every delivery resets the TTL of its message id, whether or not the id was already in the consumer's state.
    """
    rows = deliveries.select(
        "message_id", *DELIVERY_ORDER, unix_micros("delivery_time").alias("micros")
    )
    arrivals = OrderedBlocks(rows, ["message_id"], DELIVERY_ORDER).scan(
        rows, before=previous_non_null("micros")
    )
    arrivals = materialize(arrivals.select("micros", "before"), "arrivals")
    micros = col("micros")
    prev_micros = col("before")

    def build_delta(time: Column, amounts: dict[int, Column]) -> Column:
        delta_cols = (
            amounts.get(ttl, lit(0)).alias(name) for ttl, name in state_cols.items()
        )
        return struct(time.alias("time"), *delta_cols)

    # A delivery adds its id to the state or, if the id is still there, cancels its pending expiry.
    state_cols = {ttl: f"held_{ttl}" for ttl in ttl_seconds}
    in_state = {
        ttl: when(micros - prev_micros <= ttl * times.SECOND, 1).otherwise(0)
        for ttl in state_cols
    }
    deltas = [build_delta(micros, {ttl: 1 - in_state[ttl] for ttl in state_cols})]
    for ttl in state_cols:
        expiry_offset = ttl * times.SECOND + 1
        deltas += [
            build_delta(micros + expiry_offset, {ttl: lit(-1)}),
            build_delta(prev_micros + expiry_offset, {ttl: in_state[ttl]}),
        ]
    net_deltas = arrivals.select(inline(array(*deltas))).dropna().groupBy("time")
    net_deltas = materialize(
        net_deltas.agg(*(F.sum(name).alias(name) for name in state_cols.values())),
        "remembered",
    )
    state_sizes = OrderedBlocks(net_deltas, [], ["time"]).scan(
        net_deltas, **{f"{n}_now": running_sum(n) for n in state_cols.values()}
    )
    peaks = state_sizes.agg(
        array(*(zeroifnull(F.max(f"{name}_now")) for name in state_cols.values()))
    ).first()[0]
    profile = (
        struct(
            lit(ttl).alias("memory_seconds"),
            count(prev_micros).alias("redeliveries"),
            count_if(micros - prev_micros > ttl * times.SECOND).alias("missed"),
            lit(peak).cast("bigint").alias("peak_ids"),
        )
        for ttl, peak in zip(state_cols, peaks)
    )
    return arrivals.agg(array(*profile).alias("profile")).select(inline("profile"))


def build_replay_schedule(
    events: DataFrame, speed_up: int = 3_600, max_per_second: int = 1_000
) -> DataFrame:
    """Compute each message's send time in an accelerated, rate-limited replay that preserves message order.

    Each send time depends on the previous one, but no sequential pass is needed: a message's delay relative to the
    fastest possible schedule is the running maximum of those delays, which can be computed in parallel.
    """
    if speed_up < 1 or max_per_second < 1:
        raise ValueError("the speed-up and the rate limit must be at least 1")
    min_interval = -(-times.SECOND // max_per_second)
    first_time = events.agg(F.min("publish_time")).scalar()
    blocks = OrderedBlocks(events, [], MESSAGE_ORDER)
    numbered = blocks.scan_distinct(events.select(*MESSAGE_ORDER), seq=row_index())
    scheduled = numbered.withColumn(
        "due_micros",
        floor_div(times.micros_between(first_time, "publish_time"), speed_up),
    )
    earliest_send = col("seq") * min_interval
    throttled = blocks.scan(
        scheduled, delay=running_max(col("due_micros") - earliest_send)
    )
    return throttled.select(
        "message_id",
        "seq",
        "due_micros",
        (earliest_send + col("delay")).alias("send_micros"),
    )
