"""Test SimHash fingerprints against per-bit majority voting, and duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from eventworks.llm import queries, simhash
from eventworks.llm.components import connected_components
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows, run_sql

ALL_BITS = 2**64 - 1


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[start : start + 3] for start in range(len(words) - 2)] or [
        words
    ] * bool(words)
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return to_signed_int64(
        int(
            "0"
            + "".join(
                str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)
            ),
            2,
        )
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def group_by_hamming_distance(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return reference_connected_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance),
    )


def brute_force(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = group_by_hamming_distance([fp for _, fp in fingerprints])
    for doc_id, fp in fingerprints:
        yield doc_id, fp, min(
            (
                other_id
                for other_id, other_fp in fingerprints
                if other_fp in groups[fp] and other_id is not None
            ),
            default=None,
        )


def make_near_duplicates():
    words = random_text("original", 400).split()
    copies = [
        (doc_id, " ".join([*words[:doc_id], "edit", *words[doc_id + 2 :]]))
        for doc_id in range(150)
    ]
    return [
        *copies,
        (200, "one"),
        (201, "ONE"),
        (202, "two words"),
        (203, "a b c d"),
        (None, "nameless"),
        *edge_case_rows(),
    ]


def test_matches_brute_force_on_near_duplicates_and_edge_case_rows(spark, as_if_huge):
    assert_same_rows(
        simhash.find_near_duplicates(make_corpus(spark, make_near_duplicates())),
        brute_force(make_near_duplicates()),
    )


def test_matches_brute_force_on_recorded_documents(spark, recorded):
    expected = brute_force(
        collect_rows(run_sql(recorded, "SELECT doc_id, text FROM documents"))
    )
    expected = [
        (doc_id, f"{fp & ALL_BITS:016x}", canonical_id)
        for doc_id, fp, canonical_id in expected
    ]
    assert_same_rows(queries.simhash_near_dedup(spark, recorded), expected)


@pytest.mark.parametrize(
    ("distance", "slice_size"),
    [(0, 4096), (1, 4096), (3, 4096), (3, 10), (4, 50), (6, 4096)],
)
def test_index_connects_all_pairs_within_max_distance(
    spark, monkeypatch, distance, slice_size
):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 500)
    rng, fingerprints = random.Random(distance), set()
    for base_fp in (rng.getrandbits(64) for _ in range(150)):
        # Pairs with bit flips spread across different bytes are the hardest to find.
        flip_mask = sum(
            1 << (8 * byte + rng.randrange(8))
            for byte in rng.sample(range(8), distance + rng.randrange(2))
        )
        sparse_fp = sum(1 << bit for bit in rng.sample(range(64), 3))
        fingerprints |= {
            to_signed_int64(base_fp),
            to_signed_int64(base_fp ^ flip_mask),
            to_signed_int64(sparse_fp),
        }
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(fp,) for fp in fingerprints]
    )
    edges = collect_rows(
        simhash.find_spanning_edges(fingerprints_df, distance, slice_size)
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == group_by_hamming_distance(fingerprints, distance)


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 700)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-9, -9),
    ]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(create_df(spark, "one bigint, other bigint", edges)),
        expected,
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, as_if_huge):
    deduped_df = simhash.drop_near_duplicates(
        with_conflicting_columns(make_corpus(spark, make_near_duplicates()))
    )
    assert_conflicting_columns_preserved(deduped_df)
    expected = list(brute_force(make_near_duplicates()))
    groups = group_by_hamming_distance([fp for _, fp, _ in expected])
    canonical_ids = {min(groups[fp]): canonical_id for _, fp, canonical_id in expected}
    actual = [
        (min(groups[reference_simhash(text)]), doc_id)
        for doc_id, text in collect_rows(deduped_df.select("doc_id", "text"))
    ]
    assert_same_rows(actual, canonical_ids.items())


def test_handles_empty_input(spark):
    assert collect_rows(simhash.find_near_duplicates(make_corpus(spark, []))) == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="from 0 to 6"):
        simhash.find_spanning_edges(
            create_df(spark, "fingerprint bigint", []), max_distance=7
        )
