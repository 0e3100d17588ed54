"""Generate synthetic records from ticks according to a spec."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from eventworks.functions import times
from eventworks.functions.columns import folded_literal
from eventworks.functions.draws import DEFAULT_SEED, RandomSampler, sine_wave
from eventworks.schemas import TICK_ORDER
from eventworks.storage import SharedPath
from eventworks.synth import specs
from eventworks.synth.places import NearbyAreas
from eventworks.synth.walks import Steps, Walks


@dataclass(frozen=True)
class TickColumns:
    """Column names for a tick's unique key, its counter for periodic signals, and its sort order within a producer."""

    identity: tuple[str, ...]
    counter: str
    order: tuple[str, ...]


RECORDED_TICKS = TickColumns(identity=("tick_id",), counter="tick_id", order=TICK_ORDER)
PLANNED_TICKS = TickColumns(
    identity=("producer_id", "seq"), counter="seq", order=("seq",)
)


def read_spec(spark: SparkSession, path: str) -> specs.Spec:
    """Read and validate a spec from any file system accessible to Spark."""
    return specs.parse_spec(SharedPath(spark, path).read_text())


class RecordGenerator:
    """Generates one record per tick, with separate random walks for each producer.

    Output is deterministic for a given seed and set of ticks, regardless of input order, partitioning or micro-batch
    boundaries. An unsatisfiable spec raises `specs.SpecError` on construction, before any data is generated.
    """

    def __init__(
        self,
        spec: specs.Spec,
        postal_areas: DataFrame | None = None,
        seed: int = DEFAULT_SEED,
        tick_columns: TickColumns = RECORDED_TICKS,
    ):
        self._columns = tick_columns
        self._areas: dict[str, tuple[NearbyAreas, RandomSampler]] = {}
        self._fields: dict[str, Column] = {}
        self._steps: dict[str, Steps] = {}
        for index, (name, field) in enumerate(spec.items()):
            # Field names can be arbitrary strings, so intermediate columns are named by index.
            sampler = RandomSampler(seed, name, tick_columns.identity)
            column = f"_field{index}"
            self._fields[name] = col(column)
            if isinstance(field, specs.RandomWalk):
                self._steps[column] = Steps.drawn(field, sampler)
            elif isinstance(field, specs.PostalArea):
                if postal_areas is None:
                    raise specs.SpecError(
                        f"field {name!r} needs a table of postal areas"
                    )
                self._areas[column] = NearbyAreas(postal_areas, field), sampler
            else:
                self._fields[name] = _generate_independent_value(
                    field, sampler, tick_columns.counter
                )
        self._walks = Walks(self._steps, order=tick_columns.order)

    def records(
        self, ticks: DataFrame, walk_state: DataFrame | None = None
    ) -> DataFrame:
        """Add a ``record`` struct column. Walks resume from ``walk_state``; a spec without walks needs no shuffle."""
        return self._prepared(ticks, walk_state).select(
            *ticks.columns, _build_struct(self._fields).alias("record")
        )

    def messages(
        self, ticks: DataFrame, walk_state: DataFrame | None = None
    ) -> DataFrame:
        """Add a ``payload`` column with the record as single-line JSON, with the tick's key first for traceability."""
        fields = {name: col(name) for name in self._columns.identity} | self._fields
        return self._prepared(ticks, walk_state).select(
            *ticks.columns, to_json(_build_struct(fields)).alias("payload")
        )

    def progress(
        self, ticks: DataFrame, previous_state: DataFrame | None = None
    ) -> DataFrame:
        """Return each producer's random walk state after processing ``ticks``."""
        return self._walks.progress(ticks, previous_state)

    def _prepared(self, ticks: DataFrame, walk_state: DataFrame | None) -> DataFrame:
        df = self._walks.positions(ticks, walk_state) if self._steps else ticks
        for column, (areas, sampler) in self._areas.items():
            df = areas.attach(df, column, sampler, self._columns.identity)
        return df


def _build_struct(fields: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _generate_independent_value(
    field: specs.Field, sampler: RandomSampler, counter_column: str
) -> Column:
    match field:
        case specs.ForeignKey(size, skew):
            return sampler.power_law(size, skew)
        case specs.Gamma(shape, rate):
            return sampler.gamma(shape, rate)
        case specs.Sine(period, amplitude):
            return sine_wave(counter_column, period, amplitude)
        case specs.CurrentTime():
            return times.format_utc_timestamp("tick_time")
        case specs.Label():
            slots = field.alias_table()
            slot = folded_literal(
                slots, "array<struct<keep: double, own: string, other: string>>"
            )[sampler.index(len(slots))]
            return sampler.from_alias_slot(slot)
    raise TypeError(f"{field!r} is not a field")
