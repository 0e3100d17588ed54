"""Synthetic columns and tables, generated without rate limiting from recorded or planned ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from eventworks.functions.draws import DEFAULT_SEED, RandomSampler
from eventworks.maintenance.stored_tables import backfill
from eventworks.operators.messages import flatten_location
from eventworks.operators.shaping import repartition_small_input
from eventworks.plans.reporting import report_problems
from eventworks.sources.tables import read_table, read_tables
from eventworks.sources.ticks import planned_ticks
from eventworks.storage import PathLike, create_scratch_folder
from eventworks.synth import specs
from eventworks.synth.existing_keys import with_existing_key
from eventworks.synth.fleet import Fleet
from eventworks.synth.generator import PLANNED_TICKS, RecordGenerator
from eventworks.synth.lookalike import EventProfile
from eventworks.synth.walks import Steps, Walks


def tick_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each producer's planned run into numbered, evenly spaced ticks."""
    return planned_ticks(read_table(spark, data_dir, "producers")).select(
        "producer_id", "seq", "tick_time"
    )


def synth_skewed_keys(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate three foreign keys per tick, with no, moderate and extreme skew, to stress joins and aggregations."""
    skews = {"key_flat": 0, "key_skewed": 1, "key_hot": 3}
    return _generate_per_tick(
        spark,
        data_dir,
        {name: specs.ForeignKey(10_000, skew) for name, skew in skews.items()},
        seed,
    )


def synth_keys_huge_space(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one skewed key per tick from a key space of five billion values."""
    return _generate_per_tick(
        spark, data_dir, {"user_id": specs.ForeignKey(5_000_000_000, 0.8)}, seed
    )


def synth_keys_from_table(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one user per tick from the raw table, skewed toward low IDs, so generated rows join to real ones."""
    ticks, events = read_tables(spark, data_dir, "ticks", "raw_events")
    sampled = with_existing_key(ticks, events, "user_id", skew=1.0, seed=seed)
    return sampled.select("tick_id", "user_id", col("rank").alias("user_rank"))


def synth_weighted_labels(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample two weighted labels per tick: one of four actors, and one of 5,000 labels weighted by their number."""
    spec = {
        "actor": specs.Label({"actor1": 1, "actor2": 3, "actor3": 0, "actor4": 6}),
        "label": specs.Label({f"label{number}": number for number in range(1, 5_001)}),
    }
    return _generate_per_tick(spark, data_dir, spec, seed)


def synth_time_and_sine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a timestamp string for each tick and two sine waves over the tick counter."""
    spec = {
        "ts": specs.CurrentTime(),
        "v1": specs.Sine(),
        "wave": specs.Sine(period=149, amplitude=2.5),
    }
    return _generate_per_tick(spark, data_dir, spec, DEFAULT_SEED)


def synth_gamma(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate three gamma-distributed measures per tick, ranging from highly to moderately skewed."""
    spec = {
        "spiky": specs.Gamma(0.1, 0.1),
        "smooth": specs.Gamma(2.5, 0.5),
        "by_dof": specs.Gamma.from_dof(3),
    }
    return _generate_per_tick(spark, data_dir, spec, seed)


def synth_nearby_locations(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one postal area per tick from within a one-mile radius of a fixed point."""
    area = specs.PostalArea(
        37.77, -122.41, miles=1, parts=("zip", "latitude", "longitude")
    )
    return flatten_location(
        _generate_per_tick(spark, data_dir, {"location": area}, seed)
    )


def synth_random_walk(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a single Gaussian random walk across the ticks of all producers."""
    steps = _steps("position", specs.RandomWalk(scale=2), seed)
    positions = Walks({"position": steps}, keys=()).positions(
        read_table(spark, data_dir, "ticks")
    )
    return positions.select("tick_id", steps.size().alias("step"), "position")


def synth_drift_walk(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a random walk with positive drift for each producer, simulating a meter reading."""
    steps = _steps("reading", specs.RandomWalk(mean=100, scale=5), seed)
    positions = Walks({"position": steps}).positions(
        read_table(spark, data_dir, "ticks")
    )
    seq = col("step_no").alias("seq")
    return positions.select(
        "tick_id", "producer_id", seq, steps.size().alias("step"), "position"
    )


def synth_heavy_tail_walk(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate three heavy-tailed random walks for each producer, with 1, 2 and 3 degrees of freedom."""
    steps, row_structs = {}, []
    for dof in (1, 2, 3):
        name = f"walk{dof}"
        steps[name] = _steps(
            name, specs.RandomWalk.with_precision(specs.Gamma.from_dof(dof)), seed
        )
        step = steps[name].size().alias("step")
        position = col(name).alias("position")
        row_structs.append(struct(lit(dof).alias("dof"), "producer_id", step, position))
    return (
        Walks(steps)
        .positions(read_table(spark, data_dir, "ticks"))
        .select("tick_id", inline(array(*row_structs)))
    )


def generate_from_stored_specs(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    problems: PathLike | None = None,
) -> DataFrame:
    """Generate one JSON record per tick from its producer's stored spec. Invalid specs are reported and skipped."""
    fleet = Fleet(
        *read_tables(spark, data_dir, "producers", "record_specs", "postal_areas"), seed
    )
    report_problems(fleet.invalid_specs, "invalid specs", problems)
    return fleet.messages(read_table(spark, data_dir, "ticks")).select(
        "tick_id", "producer_id", "spec_id", "payload"
    )


def generate_backfill_table(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Backfill a table partitioned by day with events for every producer's full planned run, then read it back."""
    producers, areas = read_tables(spark, data_dir, "producers", "postal_areas")
    generator = RecordGenerator(
        specs.load_example_spec("hot_user"), areas, seed, PLANNED_TICKS
    )
    table = backfill(producers, generator, create_scratch_folder(spark, "backfill"))
    return flatten_location(table.read())


def synthesize_lookalike(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one synthetic event per tick from a stored statistical profile of the landed events."""
    profile = EventProfile.learn(
        read_table(spark, data_dir, "raw_events"),
        create_scratch_folder(spark, "profile"),
    )
    return profile.generate(read_table(spark, data_dir, "ticks"), seed)


def _generate_per_tick(
    spark: SparkSession, data_dir: str, spec: specs.Spec, seed: int
) -> DataFrame:
    needs_areas = any(isinstance(field, specs.PostalArea) for field in spec.values())
    generator = RecordGenerator(
        spec, read_table(spark, data_dir, "postal_areas") if needs_areas else None, seed
    )
    return generator.records(
        repartition_small_input(read_table(spark, data_dir, "ticks"))
    ).select("tick_id", "record.*")


def _steps(name: str, walk_spec: specs.RandomWalk, seed: int) -> Steps:
    return Steps.drawn(walk_spec, RandomSampler(seed, name, ["tick_id"]))
