"""Test that the Feistel shuffle is an invertible permutation and determines shard assignment."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from eventworks.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, assert_uncorrelated, collect_rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, seed=-5)
    positions = permutation.forward(range(size))
    assert (
        sorted(positions) == list(permutation.backward(positions)) == list(range(size))
    )


def test_supports_large_domains_and_rejects_out_of_range_indices():
    permutation = FeistelPermutation(2**62 + 1)
    indices = [0, 1, 10**15, 2**62]
    assert list(permutation.backward(permutation.forward(indices))) == indices
    for invalid_index in (-1, 2**62 + 1):
        with pytest.raises(ValueError):
            permutation.forward([invalid_index])


def test_positions_are_uncorrelated_across_indices_and_seeds():
    indices = np.arange(20_000)
    perm_a, perm_b = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    for left, right in (
        (indices, perm_a),
        (perm_a[:-1], perm_a[1:]),
        (perm_a, perm_b),
        (indices % 16, perm_a % 16),
    ):
        assert_uncorrelated(left, right)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_number_determines_shard_and_slot(spark, as_if_huge, partitions):
    sharded_df = assign_shards(
        make_corpus(spark, [(n * n, "") for n in range(500)], partitions),
        shards=16,
        seed=3,
    )
    positions = FeistelPermutation(500, seed=3).forward(range(500)).tolist()
    assert_same_rows(
        sharded_df,
        [(n * n, "", n, pos % 16, pos // 16) for n, pos in enumerate(positions)],
    )


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark, as_if_huge):
    rows = edge_case_rows() + [(None, "nameless")] * 100 + [(5, "repeated")] * 100
    sharded_df = assign_shards(
        with_conflicting_columns(make_corpus(spark, rows)), shards=4
    )
    assert_conflicting_columns_preserved(sharded_df)
    assert_same_rows(sharded_df.select("doc_id", "text"), rows)
    assert_same_rows(
        sharded_df.select("slot", "shard"), [divmod(pos, 4) for pos in range(len(rows))]
    )
    assert collect_rows(assign_shards(make_corpus(spark, []), shards=4)) == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(300).toDF("doc_id"), shards=3), tmp_path / "shards"
    )
    for shard in range(3):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))
