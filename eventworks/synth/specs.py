"""Record specs that define the fields of a synthetic record and how each is generated.

A spec file is a JSON array with one ``{"name": ..., "class": ..., parameters}`` entry per field, in record order.
In Python a spec is a dict from field name to one of the classes below, each of which validates its parameters.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from importlib import resources

from eventworks.functions.draws import MIN_DOF
from eventworks.schemas import LOCATION_FIELDS

MAX_KEY_SPACE = 2**62


class SpecError(ValueError):
    """Raised when a spec cannot be used to generate records."""


def _require(condition: object, message: str) -> None:
    if not condition:
        raise SpecError(message)


@dataclass(frozen=True)
class ForeignKey:
    """``foreign-key``: a key k in 0..size-1 with weight (k+1)^-skew."""

    size: int
    skew: float = 0.0

    def __post_init__(self) -> None:
        _require(
            1 <= self.size <= MAX_KEY_SPACE,
            f"size must be from 1 to 2^62, not {self.size}",
        )


@dataclass(frozen=True)
class Label:
    """``string``: a label sampled by weight. Weights need not sum to 1, and zero-weight labels are never sampled."""

    weights: Mapping[str, float]

    def __post_init__(self) -> None:
        _require(
            all(weight >= 0 for weight in self.weights.values()),
            "dist has a negative weight",
        )
        _require(
            any(weight > 0 for weight in self.weights.values()),
            "dist has no label of positive weight",
        )

    def alias_table(self) -> list[dict]:
        """Build an alias table (Walker, 1977) for O(1) weighted sampling.

        Slots are sampled uniformly. Each yields ``own`` with probability ``keep``, and ``other`` otherwise.
        """
        max_weight = max(self.weights.values())
        weights = {
            label: weight / max_weight
            for label, weight in self.weights.items()
            if weight > 0
        }
        mean = math.fsum(weights.values()) / len(weights)
        scaled_probs = {label: weight / mean for label, weight in weights.items()}
        underfull = [label for label in scaled_probs if scaled_probs[label] < 1]
        overfull = [label for label in scaled_probs if scaled_probs[label] >= 1]
        slots = []
        while underfull and overfull:
            primary, alias = underfull.pop(), overfull[-1]
            slots.append(
                {"keep": scaled_probs[primary], "own": primary, "other": alias}
            )
            scaled_probs[alias] -= 1 - scaled_probs[primary]
            if scaled_probs[alias] < 1:
                underfull.append(overfull.pop())
        return slots + [
            {"keep": 1.0, "own": label, "other": label}
            for label in underfull + overfull
        ]


@dataclass(frozen=True)
class CurrentTime:
    """``current-time``: the tick's time as UTC text, cut to milliseconds."""


@dataclass(frozen=True)
class Sine:
    """``sin``: a sine wave over the tick counter, rounded to six decimal places."""

    period: float = 360.0
    amplitude: float = 1.0

    def __post_init__(self) -> None:
        _require(self.period > 0, f"period must be positive, not {self.period}")


@dataclass(frozen=True)
class Gamma:
    """``gamma``: a gamma distribution with shape ``alpha`` and rate ``beta``, or with both set to ``dof / 2``."""

    shape: float
    rate: float

    def __post_init__(self) -> None:
        _require(
            self.shape > 0, f"the shape (alpha) must be positive, not {self.shape}"
        )
        _require(self.rate > 0, f"the rate (beta) must be positive, not {self.rate}")

    @classmethod
    def from_dof(cls, dof: float) -> Gamma:
        _require(dof > 0, f"dof must be positive, not {dof}")
        return cls(dof / 2, dof / 2)


@dataclass(frozen=True)
class RandomWalk:
    """``random-walk``: a running sum of steps ``mean + scale * x``; x is normal, or Student's t if ``dof`` is set."""

    mean: float = 0.0
    scale: float = 1.0
    dof: float | None = None

    def __post_init__(self) -> None:
        _require(
            self.scale >= 0, f"the deviation must not be negative, not {self.scale}"
        )
        _require(
            self.dof is None or self.dof >= MIN_DOF,
            f"dof must be at least {MIN_DOF}, not {self.dof}",
        )

    @classmethod
    def with_precision(cls, precision: Gamma, mean: float = 0.0) -> RandomWalk:
        """Create a walk of normal steps with per-step gamma precision, equivalent to scaled Student's t steps."""
        return cls(
            mean, math.sqrt(precision.rate / precision.shape), 2 * precision.shape
        )


@dataclass(frozen=True)
class PostalArea:
    """``zip``: selected fields of a postal area, sampled uniformly from the areas within a radius of a point."""

    latitude: float
    longitude: float
    miles: float
    parts: tuple[str, ...] = LOCATION_FIELDS

    def __post_init__(self) -> None:
        _require(
            abs(self.latitude) <= 90 and abs(self.longitude) <= 180,
            "near is not a place on Earth",
        )
        _require(self.miles >= 0, f"milesFrom must not be negative, not {self.miles}")
        _require(
            self.parts and set(self.parts) <= set(LOCATION_FIELDS),
            f"fields must be among {LOCATION_FIELDS}",
        )


Field = ForeignKey | Label | CurrentTime | Sine | Gamma | RandomWalk | PostalArea
Spec = Mapping[str, Field]


def parse_spec(spec_json: str) -> Spec:
    """Parse a spec from a JSON string. Raises `SpecError` on the first parsing or validation error."""
    try:
        entries = json.loads(spec_json)
    except (ValueError, RecursionError) as error:
        raise SpecError(f"malformed JSON: {error}") from None
    _require(isinstance(entries, list), "a spec is a JSON array")
    spec = {}
    for entry in entries:
        _require(
            isinstance(entry, dict) and isinstance(entry.get("name"), str),
            "every entry needs a name",
        )
        name = entry["name"]
        _require(name not in spec, f"the name {name!r} is repeated")
        try:
            spec[name] = _parse_field(entry)
        except SpecError as error:
            raise SpecError(f"field {name!r}: {error}") from None
    return spec


def load_example_spec(name: str) -> Spec:
    """Load a bundled event spec from ``example_specs``."""
    return parse_spec(
        (resources.files(__package__) / "example_specs" / f"{name}.json").read_text(
            "utf-8"
        )
    )


def _parse_field(entry: dict) -> Field:
    match entry.get("class"):
        case "foreign-key":
            _require(
                _parse_number(entry, "size").is_integer(), "size must be a whole number"
            )
            return ForeignKey(
                int(entry["size"]), _parse_number(entry, "skew", ForeignKey.skew)
            )
        case "string":
            _require(
                isinstance(entry.get("dist"), dict), "dist must map labels to weights"
            )
            return Label(
                {label: _parse_number(entry["dist"], label) for label in entry["dist"]}
            )
        case "current-time":
            return CurrentTime()
        case "sin":
            return Sine(
                _parse_number(entry, "period", Sine.period),
                _parse_number(entry, "amplitude", Sine.amplitude),
            )
        case "gamma" if "dof" in entry:
            return Gamma.from_dof(_parse_number(entry, "dof"))
        case "gamma":
            return Gamma(_parse_number(entry, "alpha"), _parse_number(entry, "beta"))
        case "random-walk" if "precision" in entry:
            precision = (
                _parse_field(entry["precision"])
                if isinstance(entry["precision"], dict)
                else None
            )
            _require(isinstance(precision, Gamma), "precision must be a gamma entry")
            return RandomWalk.with_precision(
                precision, _parse_number(entry, "mean", RandomWalk.mean)
            )
        case "random-walk":
            stddev = _parse_number(
                entry, "s" if "s" in entry else "sd", RandomWalk.scale
            )
            return RandomWalk(_parse_number(entry, "mean", RandomWalk.mean), stddev)
        case "zip":
            return _parse_postal_area(entry)
        case unknown:
            raise SpecError(f"unknown class {unknown!r}")


def _parse_postal_area(entry: dict) -> PostalArea:
    try:
        latitude, longitude = map(float, str(entry.get("near")).split(","))
    except ValueError:
        raise SpecError('near must be given as "latitude,longitude"') from None
    fields = str(entry["fields"]).split(",") if "fields" in entry else LOCATION_FIELDS
    return PostalArea(
        latitude,
        longitude,
        _parse_number(entry, "milesFrom"),
        tuple(dict.fromkeys(map(str.strip, fields))),
    )


def _parse_number(entry: dict, name: str, default: float | None = None) -> float:
    value = entry.get(name, default)
    _require(
        type(value) in (int, float) and abs(value) < 1e308,
        f"{name!r} must be a finite number",
    )
    return float(value)
