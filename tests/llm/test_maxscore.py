"""Test MaxScore top-k retrieval against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from eventworks.llm import maxscore
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_id, query, candidates, k):
    scores = (
        (-sum(a * b for a, b in zip(query, vector)), key)
        for key, vector in candidates
        if key != query_id
    )
    return [
        (query_id, rank, key, -score)
        for rank, (score, key) in enumerate(sorted(scores)[:k], 1)
    ]


@pytest.mark.parametrize(
    ("low", "high", "density"),
    [
        (-30, 30, 1),
        (0, 2, 1),
        (-9, 0, 1),
        (0, 99, 0.1),
        (-(10**5), 10**5, 1),
        (-(10**8), 10**8, 1),
    ],
)
def test_shard_index_returns_exact_top_k(monkeypatch, low, high, density):
    monkeypatch.setattr(maxscore, "FIRST_STRETCH", 4)
    rng = np.random.default_rng(high)
    vectors = rng.integers(low, high, (400, 12)) * (rng.random((400, 12)) < density)
    queries = np.vstack([vectors[:15], -vectors[:15], np.zeros((1, 12), int)])
    index = maxscore.ShardIndex(np.arange(400), vectors, queries)
    for query_id, query in enumerate(queries):
        expected = brute_force_top_k(
            query_id, query.tolist(), enumerate(vectors.tolist()), 5
        )
        assert list(zip(*index.best(query, 5, skip_id=query_id))) == [
            row[2:] for row in expected
        ]


def test_non_essential_terms_are_probed_without_full_scan():
    vectors = np.random.default_rng(0).integers(0, 100, (20_000, 32))
    query = np.array([1_000] * 2 + [1] * 30)
    index = maxscore.ShardIndex(np.arange(20_000), vectors, query[None])
    index.best(query, 10, skip_id=-1)
    assert index.weights_read < 0.15 * vectors.size


def test_top_k_is_exact_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    rows = [
        (key, [3] * 6 if key % 3 == 0 else rng.integers(-4, 5, 6).tolist())
        for key in range(-100, 400)
    ]
    df = create_df(spark, VECTORS_SCHEMA, rows)
    top_k_df = maxscore.top_k(df.filter("vec_id % 4 = 0"), df, k=7, shard_weights=500)
    assert_same_rows(
        top_k_df, [hit for row in rows[::4] for hit in brute_force_top_k(*row, rows, 7)]
    )


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    valid_rows = [(1, [2, 3]), (2, [5]), (3, []), (4, [1, 1, 9])]
    rows = [
        *valid_rows,
        (1, [2, 3]),
        (4, [0, 7]),
        (None, [9, 9]),
        (5, None),
        (6, [9, None]),
    ]
    df = with_conflicting_columns(create_df(spark, VECTORS_SCHEMA, rows))
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    expected = [
        hit for row in valid_rows for hit in brute_force_top_k(*row, valid_rows, 20)
    ]
    assert_same_rows(maxscore.top_k(df, df, k=20), expected)
    assert (
        collect_rows(maxscore.top_k(df, empty_df, k=1))
        == collect_rows(maxscore.top_k(empty_df, df, k=1))
        == []
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors_df = create_df(
        spark, "v array<float>", [([0.5, -0.001, 0.0, math.nan, -math.inf, None],)]
    )
    assert collect_rows(vectors_df.select(maxscore.quantize("v", 64))) == [
        ([32, -1, 0, None, None, None],)
    ]


def test_raises_on_potential_score_overflow():
    large_vectors = np.full((1, 2), 2**31)
    with pytest.raises(OverflowError):
        maxscore.ShardIndex(np.arange(1), large_vectors, large_vectors)
