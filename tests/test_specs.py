import json
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventworks.synth import specs


def single_field_spec(**entry):
    return json.dumps([{"name": "x", "class": entry.pop("kind"), **entry}])


@pytest.mark.parametrize(
    ("name", "skew", "actor", "v3_deviation", "dof", "shape", "v6_step"),
    [
        ("even_users", 0, "actor1", 1, 1, 0.1, (100, 5)),
        ("skewed_users", 1, "actor1", 2, 2, 0.2, (200, 10)),
        ("hot_user", 3, "actor1", 3, 3, 0.3, (300, 1)),
        ("even_users_other_actor", 0, "actor4", 1, 1, 0.1, (100, 5)),
    ],
)
def test_example_specs(name, skew, actor, v3_deviation, dof, shape, v6_step):
    assert specs.load_example_spec(name) == {
        "user_id": specs.ForeignKey(10_000, skew),
        "actor": specs.Label({actor: 1}),
        "ts": specs.CurrentTime(),
        "v1": specs.Sine(360, 1),
        "v2": specs.RandomWalk(0, 1),
        "v3": specs.RandomWalk(0, v3_deviation),
        "v4": specs.RandomWalk(0, 1, dof),
        "v5": specs.Gamma(shape, shape),
        "v6": specs.RandomWalk(*v6_step),
        "location": specs.PostalArea(37.77, -122.41, 1),
    }


@pytest.mark.parametrize(
    ("text", "field"),
    [
        (single_field_spec(kind="sin"), specs.Sine(360, 1)),
        (single_field_spec(kind="random-walk"), specs.RandomWalk(0, 1)),
        (single_field_spec(kind="random-walk", s=3), specs.RandomWalk(0, 3)),
        (
            single_field_spec(
                kind="random-walk", precision={"class": "gamma", "alpha": 2, "beta": 8}
            ),
            specs.RandomWalk(0, 2, 4),
        ),
        (single_field_spec(kind="gamma", dof=3), specs.Gamma(1.5, 1.5)),
        (
            single_field_spec(kind="zip", near=" 1.5, -2", milesFrom=3, fields="zip"),
            specs.PostalArea(1.5, -2, 3, ("zip",)),
        ),
    ],
)
def test_defaults_and_alternative_parameters(text, field):
    assert specs.parse_spec(text) == {"x": field}


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ('[{"name": "x", "class": "', "malformed"),
        ('{"name": "x", "class": "sin"}', "array"),
        ('[{"class": "sin"}]', "needs a name"),
        ('[{"name": "x", "class": "sin"}, {"name": "x", "class": "sin"}]', "repeated"),
        (single_field_spec(kind="sawtooth"), "unknown class"),
        (single_field_spec(kind="foreign-key", size=0), "size"),
        (single_field_spec(kind="foreign-key", size=2.5), "size"),
        (single_field_spec(kind="foreign-key", size=True), "size"),
        (single_field_spec(kind="string", dist={}), "positive weight"),
        (single_field_spec(kind="string", dist={"a": 0}), "positive weight"),
        (single_field_spec(kind="string", dist={"a": 2, "b": -1}), "negative weight"),
        (single_field_spec(kind="sin", period=0), "period"),
        (single_field_spec(kind="gamma", alpha=-0.5, beta=1), "alpha"),
        (single_field_spec(kind="gamma", alpha=1, beta=0), "beta"),
        (single_field_spec(kind="gamma", alpha=float("nan"), beta=1), "finite"),
        (
            single_field_spec(
                kind="random-walk", precision={"class": "gamma", "dof": 0}
            ),
            "dof",
        ),
        (
            single_field_spec(
                kind="random-walk", precision={"class": "gamma", "dof": 0.1}
            ),
            "at least",
        ),
        (
            single_field_spec(kind="random-walk", precision={"class": "sin"}),
            "precision",
        ),
        (single_field_spec(kind="zip", near="north", milesFrom=1), "near"),
        (
            single_field_spec(kind="zip", near="1,2", milesFrom=1, fields="city"),
            "fields",
        ),
    ],
)
def test_invalid_specs_raise_descriptive_errors(text, problem):
    with pytest.raises(specs.SpecError, match=problem):
        specs.parse_spec(text)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=40).filter(any))
def test_alias_table_probabilities_match_label_weights(weights):
    slots = specs.Label(
        {str(label): weight for label, weight in enumerate(weights)}
    ).alias_table()
    probabilities = Counter()
    for slot in slots:
        probabilities[slot["own"]] += slot["keep"] / len(slots)
        probabilities[slot["other"]] += (1 - slot["keep"]) / len(slots)
    expected = {
        str(label): weight / sum(weights)
        for label, weight in enumerate(weights)
        if weight
    }
    assert dict(probabilities) == pytest.approx(expected, abs=1e-12)
