"""Least-squares fits whose normal equations are plain aggregates: periodic signals and hourly volume."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    explode,
    greatest,
    hypot,
    lit,
    min_by,
    pmod,
    sin,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    zeroifnull,
)

from eventworks.functions import times
from eventworks.functions.columns import folded_literal, finite
from eventworks.operators.events import deduplicate_messages
from eventworks.operators.walk_steps import number_messages_with_steps

MIN_PERIOD = 4
# Errors are compared as shares of the signal's energy at this many decimals, so that rounding cannot break a tie.
ERROR_DECIMALS = 12

HOURS_PER_WEEK = 168
# Hour 0 of the epoch began a Thursday, so these hours of each epoch-aligned week are Saturday and Sunday.
WEEKEND_HOURS = range(48, 96)


def fit_sine(
    events: DataFrame, measure: str = "v1", cycle: int = 360, min_values: int = 40
) -> DataFrame:
    """Per producer, the sine over its message numbers that fits best, among the periods that divide ``cycle``."""
    return fit_sine_from_numbered(
        number_messages_with_steps(events, [], keep=[measure]),
        measure,
        cycle,
        min_values,
    )


def fit_sine_from_numbered(
    messages: DataFrame, measure: str = "v1", cycle: int = 360, min_values: int = 40
) -> DataFrame:
    """`sine_fit` of `numbered_messages`.

    Every such period repeats within the cycle, so messages are first summed by their place in it. Trying all the
    periods then costs a fixed amount per producer.
    """
    numbered = messages.withColumn("value", finite(measure))
    periods = [period for period in range(MIN_PERIOD, cycle + 1) if cycle % period == 0]
    phases = (
        numbered.filter(col("value").isNotNull())
        .groupBy("producer_id", (col("number") % cycle).alias("phase"))
        .agg(
            F.count("*").alias("count"),
            F.sum("value").alias("sum"),
            F.sum(F.pow("value", 2)).alias("squares"),
        )
        .repartition("producer_id")
        .withColumn("period", explode(folded_literal(periods, "array<int>")))
    )
    angle = math.tau * (col("phase") % col("period")) / col("period")
    sine = sin(angle)
    cosine = cos(angle)
    count = col("count")
    # Sine and cosine cannot be told apart if all angles are equal or opposite.
    direction = 2 * col("phase") % col("period")
    sums = phases.groupBy("producer_id", "period").agg(
        F.sum(count).alias("value_count"),
        F.sum("squares").alias("energy"),
        F.sum(count * sine * sine).alias("ss"),
        F.sum(count * sine * cosine).alias("sc"),
        F.sum(count * cosine * cosine).alias("cc"),
        F.sum(col("sum") * sine).alias("vs"),
        F.sum(col("sum") * cosine).alias("vc"),
        (F.min(direction) < F.max(direction)).alias("is_unique"),
    )
    ss, sc, cc, vs, vc, energy = map(col, ("ss", "sc", "cc", "vs", "vc", "energy"))
    determinant = ss * cc - sc * sc
    a = (vs * cc - vc * sc) / determinant
    b = (vc * ss - vs * sc) / determinant
    error = greatest(energy - a * vs - b * vc, lit(0.0))
    fit = struct(
        "period",
        hypot(a, b).alias("amplitude"),
        sqrt(error / col("value_count")).alias("rmse"),
    )
    return (
        sums.filter(col("is_unique") & (col("value_count") >= min_values))
        .groupBy("producer_id", "value_count")
        .agg(
            min_by(
                fit,
                struct(F.round(try_divide(error, energy), ERROR_DECIMALS), "period"),
            ).alias("fit")
        )
        .select("producer_id", "value_count", "fit.*")
    )


def forecast_volume(
    events: DataFrame, hours_ahead: int = 24, min_events: int = 100
) -> DataFrame:
    """Each actor's expected messages in the coming hours, from a trend, a daily wave and a weekend level.

    History ends before the table's last, incomplete hour and must span a week. All actors share the same hours and so
    the same design matrix, which makes a forecast a fixed combination of five sums over the actor's messages.
    """
    hour = times.window_index("publish_time", times.HOUR)
    first, end = events.agg(zeroifnull(F.min(hour)), zeroifnull(F.max(hour))).first()
    length = max(end - first, HOURS_PER_WEEK)
    history = events.filter(
        col("actor").isNotNull() & (hour < end) & lit(end - first >= HOURS_PER_WEEK)
    )

    def features(hour_number: Column) -> list[Column]:
        angle = math.tau * pmod(hour_number, 24) / 24
        weekend = pmod(hour_number, HOURS_PER_WEEK).between(
            WEEKEND_HOURS[0], WEEKEND_HOURS[-1]
        )
        return [
            lit(1.0),
            (hour_number - end) / length,
            sin(angle),
            cos(angle),
            weekend.cast("double"),
        ]

    design = features(col("id"))
    products = (
        events.sparkSession.range(end - length, end)
        .agg(*(F.sum(x * y) for x in design for y in design))
        .first()
    )
    inverse = np.linalg.inv(np.reshape(products, (len(design), len(design))))

    sums = (
        deduplicate_messages(history, "actor", hour.alias("hour"))
        .groupBy("actor")
        .agg(
            F.count("*").alias("events"),
            array(*map(F.sum, features(col("hour")))).alias("sums"),
        )
        .filter(col("events") >= min_events)
    )
    coefficients = [
        sum(float(weight) * col("sums")[index] for index, weight in enumerate(row))
        for row in inverse
    ]
    fitted = sum(
        coefficient * x for coefficient, x in zip(coefficients, features(col("hour")))
    )
    return sums.withColumn(
        "hour",
        explode(folded_literal(list(range(end, end + hours_ahead)), "array<bigint>")),
    ).select(
        "actor",
        timestamp_micros(col("hour") * times.HOUR).alias("hour_start"),
        greatest(fitted, lit(0.0)).alias("expected_events"),
    )
